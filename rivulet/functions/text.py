"""Text rules for names, tokens and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.numbers import col_of, strip


def site_group_from_file(source_file) -> Column:
    """Site-group code carried in a provider file name: the text before the first '_'."""
    return F.substring_index(col_of(source_file), "_", 1)


def unit_token(c) -> Column:
    """Unit text made safe for a column name: each '/', blank and '-' becomes '_'."""
    return F.regexp_replace(col_of(c), "[/ -]", "_")


def solute_token(c) -> Column:
    """Analyte text made safe as a header: each blank, '+', '(', ')', '/' and '-' becomes '.'."""
    return F.regexp_replace(col_of(c), r"[ +()/-]", ".")


def stream_id(lter, stream_name) -> Column:
    """Stream identifier used by the model run diary: site group and stream joined by '__'."""
    return F.concat(col_of(lter), F.lit("__"), col_of(stream_name))


def canonical_stream(site_name, alias_new_name) -> Column:
    """Synonym sheet name when one matched, else the written name without outer white space."""
    return F.coalesce(col_of(alias_new_name), strip(site_name))


# Standard variables shown under a fixed display spelling (molecules and mixed-case names).
DISPLAY_NAMES = {
    "alkalinity": "Alkalinity", "conductivity": "Conductivity", "temperature": "Temperature",
    "doc": "DOC", "dsi": "DSi", "nox": "NOx", "srp": "SRP", "tn": "TN", "tp": "TP",
    "no3": "NO3", "nh4": "NH4", "po4": "PO4", "so4": "SO4", "ph": "pH",
}


def display_variable(c) -> Column:
    """Display spelling: fixed names first, then one letter upper case, two letters title case,
    names with a digit (molecules) upper case, anything else unchanged."""
    name = col_of(c)
    low = F.lower(name)
    expr = None
    for key, shown in DISPLAY_NAMES.items():
        expr = (F.when(low == key, F.lit(shown)) if expr is None else expr.when(low == key, F.lit(shown)))
    return (expr.when(F.length(name) == 1, F.upper(name))
            .when(F.length(name) == 2, F.initcap(name))
            .when(name.rlike("[0-9]"), F.upper(name))
            .otherwise(name))
