"""Unit conversions for discharge and nutrient concentrations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.numbers import col_of

# Discharge unit codes and their factor to cubic metres per second (codes compare exactly).
FLOW_FACTORS = {"cms": 1.0, "cfs": 0.0283, "Ls": 0.001, "cmd": 1.15741e-5}

# Element weights (g/mol) used to turn micromolar nutrients into mg/L of the element for the model.
MODEL_WEIGHTS = {"NO3": 14.0067, "NOx": 14.0067, "NH4": 14.0067,
                 "PO4": 30.973762, "SRP": 30.973762, "DSi": 28.0855}

# Rounded weights the published reports use for mg/L -> micromolar (kept apart on purpose).
REPORT_WEIGHTS = {"DSi": 28.0, "NO3": 14.0, "NOx": 14.0, "NH4": 14.0, "TN": 14.0,
                  "PO4": 30.9, "SRP": 30.9, "TP": 30.9}

# The nutrients the model is fitted for.
MODEL_VARIABLES = ("NO3", "NOx", "NH4", "PO4", "SRP", "DSi")

# Detection-limit column of the site sheet used for each nutrient.
MDL_COLUMNS = {"NO3": "mdl_nox_mgl", "NOx": "mdl_nox_mgl", "NH4": "mdl_nh4_mgl",
               "PO4": "mdl_po4_mgl", "SRP": "mdl_po4_mgl", "DSi": "mdl_si_mgl"}


def _lookup(key: Column, table: dict) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr


def flow_factor(unit) -> Column:
    """Factor to m3/s of a discharge unit code; NULL for codes outside the rule set."""
    return _lookup(col_of(unit), FLOW_FACTORS)


def to_cms(flow, unit) -> Column:
    """Discharge in m3/s; NULL for NULL/NaN flow or an unknown unit."""
    flow = col_of(flow)
    return F.when(~F.isnan(flow), flow * flow_factor(unit))


def model_weight(variable) -> Column:
    return _lookup(col_of(variable), MODEL_WEIGHTS | {"P": MODEL_WEIGHTS["PO4"]})


def report_weight(variable) -> Column:
    return _lookup(col_of(variable), REPORT_WEIGHTS | {"P": REPORT_WEIGHTS["PO4"]})


def micromolar_to_mgl(value, variable) -> Column:
    """uM of a nutrient to mg/L of its element (model weights)."""
    return col_of(value) * model_weight(variable) / 1000.0


def mgl_to_micromolar_report(value, variable) -> Column:
    """mg/L to uM with the rounded report weights."""
    return col_of(value) * 1000.0 / report_weight(variable)


def output_variable(variable) -> Column:
    """Name a variable reports under: PO4 and SRP both report as P."""
    v = col_of(variable)
    return F.when(v.isin("PO4", "SRP"), F.lit("P")).otherwise(v)


def mdl_variable(variable) -> Column:
    """Name used to look up a variable's detection limit: NO3 shares the NOx limit."""
    v = col_of(variable)
    return F.when(v == "NO3", F.lit("NOx")).otherwise(v)


def site_mdl(variable) -> Column:
    """The site sheet's detection limit (mg/L) for a nutrient, from its lookup-group column."""
    v = col_of(variable)
    expr = None
    for name, column in (MDL_COLUMNS | {"P": MDL_COLUMNS["PO4"]}).items():
        expr = F.when(v == name, F.col(column)) if expr is None else expr.when(v == name, F.col(column))
    return expr
