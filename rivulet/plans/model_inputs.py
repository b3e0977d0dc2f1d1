"""The three model inputs: daily discharge, samples with censoring remarks, and stream info.

Chemistry is year-cropped by the crop sheet and kept strictly inside the discharge record of streams
selected in the site sheet (use_model 'yes').  Series with at least 45 sampled days left, less than a
third of them below the detection limit, are eligible.  Discharge is cropped to their windows and
gap-filled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import units as U
from rivulet.functions.text import stream_id
from rivulet.operators.joins import broadcast_if_small
from rivulet.plans import discharge as dq
from rivulet.plans import harmonize as hz
from rivulet.plans.basins import find_drainage_areas
from rivulet.session import checkpoint_dir
from rivulet.sources.tables import read_table, written

STREAM = ["lter", "stream_name"]
SERIES = ["lter", "stream_name", "variable"]


@dataclass
class ModelInputs:
    chemistry: DataFrame   # lter, stream_name, variable, date, value_mgl, mdl_mgl, remarks
    discharge: DataFrame   # lter, stream_name, date, q_cms, indicate


def build_inputs(spark: SparkSession, folder: str) -> ModelInputs:
    checkpoint_dir(spark)
    sites = read_table(spark, folder, "sites")
    master = hz.harmonize_chemistry(spark, folder, U.MODEL_VARIABLES)
    # discharge feeds several branches below: materialize it once in the checkpoint folder
    disc = written(dq.harmonize_discharge(spark, folder), "discharge")
    measured = disc.where(F.col("q_cms").isNotNull())

    chosen = sites.where(F.col("use_model") == "yes").select(*STREAM)
    streams = chosen.intersect(measured.select(*STREAM))

    # chemistry: year crop, nutrients in uM, mean over files per day, mg/L, remarks
    chem = hz.with_rules(master, spark, folder).where(hz.inside_limits()).drop("rules")
    chem = chem.where(F.col("units") == "uM").join(streams, STREAM, "left_semi")
    # phosphate and soluble reactive phosphorus are one series
    chem = chem.withColumn("variable", U.output_variable("variable")).groupBy(*SERIES, "date").agg(F.avg("value").alias("um"))
    mdl = broadcast_if_small(sites.select(F.col("lter").alias("s_lter"), F.col("stream_name").alias("s_stream"),
                                          *sorted(set(U.MDL_COLUMNS.values()))))
    chem = chem.join(mdl, (chem["lter"] == mdl["s_lter"]) & (chem["stream_name"] == mdl["s_stream"]), "left")
    chem = chem.select(*SERIES, "date", U.micromolar_to_mgl("um", "variable").alias("value_mgl"),
                       U.site_mdl("variable").alias("mdl_mgl"))
    chem = chem.withColumn("remarks", F.when(F.col("value_mgl") < F.col("mdl_mgl"), "<").otherwise(""))
    # strictly inside the stream's measured discharge record
    rec = measured.groupBy(*STREAM).agg(F.min("date").alias("q0"), F.max("date").alias("q1"))
    chem = chem.join(rec, STREAM).where((F.col("date") > F.col("q0")) & (F.col("date") < F.col("q1"))).drop("q0", "q1")
    # what is left must suffice for a fit; values of 0 stay, as they lie below any detection limit
    chem = written(chem.where(F.col("value_mgl") >= 0), "samples")
    elig = chem.groupBy(*SERIES).agg(F.count("*").alias("n"), F.avg((F.col("remarks") == "<").cast("int")).alias("share"))
    elig = elig.where((F.col("n") >= hz.MIN_SAMPLE_DAYS) & (F.col("share") < hz.CENSORED_SHARE)).select(*SERIES)
    chem = written(chem.join(elig, SERIES, "left_semi"), "samples")

    # discharge: crop to the series windows, then fill gaps
    lim = hz.series_limits(spark, folder, chem)
    lim = lim.select(F.col("lter").alias("l_lter"), F.col("stream_name").alias("l_stream"), "disc_start", "disc_end")
    cond = ((measured["lter"] == lim["l_lter"]) & (measured["stream_name"] == lim["l_stream"])
            & (measured["date"] >= lim["disc_start"]) & (measured["date"] <= lim["disc_end"]))
    cropped = measured.join(lim, cond, "left_semi")
    filled = dq.fill_daily(cropped)

    return ModelInputs(chemistry=chem, discharge=filled)


def model_input_chemistry(spark: SparkSession, folder: str) -> DataFrame:
    """Samples per eligible stream and nutrient: mg/L value, detection limit and '<' remark."""
    return build_inputs(spark, folder).chemistry


def model_input_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily discharge per modelled stream: cropped to the chemistry windows and gap-filled."""
    return build_inputs(spark, folder).discharge


def model_input_info(spark: SparkSession, folder: str) -> DataFrame:
    """Per modelled stream: identifiers, units label, drainage area and station name."""
    inputs = build_inputs(spark, folder)
    areas = find_drainage_areas(spark, folder).select(*STREAM, F.col("area_sqkm").alias("drain_sqkm"))
    streams = inputs.chemistry.select(*STREAM).distinct().join(inputs.discharge.select(*STREAM).distinct(), STREAM)
    return streams.join(areas, STREAM, "left").select(
        stream_id("lter", "stream_name").alias("stream_id"), *STREAM,
        F.col("stream_name").alias("station_nm"), F.lit("mg/L").alias("param_units"), "drain_sqkm")
