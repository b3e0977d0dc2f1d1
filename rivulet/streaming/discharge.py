"""Keep the daily discharge master current from a stream of gauge rows.

The per-(gauge, day) sums and counts are a Structured Streaming aggregation in update mode:
Spark keeps them in its state store (checkpointed), so a late or re-reported row updates its
day's totals however late it comes.  Each micro-batch adds the updated gauge days to a log that keeps
only the latest of each day when it is merged; the master is read as the latest totals per gauge day,
fanned out to the streams the site sheet names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.functions.dates import parse_flow_date
from rivulet.functions.numbers import clean_flow
from rivulet.functions.units import to_cms
from rivulet.plans.discharge import attach_streams
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table
from rivulet.streaming.history import KeyedHistory
from rivulet.streaming.sources import stream_table


def run_discharge_ingest(spark: SparkSession, folder: str, state: str, max_files_per_trigger: int | None = None) -> None:
    rows = stream_table(spark, folder, "flow_obs", max_files_per_trigger)
    rows = rows.select("gage_file", parse_flow_date("obs_date").alias("date"),
                       to_cms(clean_flow("flow"), "flow_unit").alias("q")).where(F.col("date").isNotNull())
    totals = rows.groupBy("gage_file", "date").agg(F.sum("q").alias("q_sum"), F.count("q").alias("q_n"))
    log = gauge_day_log(spark, state)

    def handler(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        log.compact(batch_id)

    q = (totals.writeStream.outputMode("update").foreachBatch(handler)
         .option("checkpointLocation", f"{state.rstrip('/')}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def latest_days(log: DataFrame) -> DataFrame:
    """The last reported totals of each gauge day."""
    latest = log.groupBy("gage_file", "date").agg(F.max_by(F.struct("q_sum", "q_n", "batch_id"), F.col("batch_id")).alias("t"))
    return latest.select("gage_file", "date", "t.*")


def gauge_day_log(spark: SparkSession, state: str) -> KeyedHistory:
    """The log of updated gauge days below a state folder."""
    schema = StructType.fromDDL("gage_file string, date date, q_sum double, q_n long")
    return KeyedHistory(spark, f"{state.rstrip('/')}/gauge_days", schema, "gage_file", latest_days)


def read_gauge_days(spark: SparkSession, state: str) -> DataFrame:
    """Latest totals per (gauge, day) across the update log."""
    return latest_days(gauge_day_log(spark, state).read()).drop("batch_id")


def ingest_new_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream flow_obs into a fresh state folder and return the incrementally kept daily master."""
    state = scratch_path(spark, "discharge-ingest")
    run_discharge_ingest(spark, folder, state)
    return attach_streams(read_gauge_days(spark, state), read_table(spark, folder, "sites"))
