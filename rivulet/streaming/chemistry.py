"""Keep the harmonized chemistry master current from a stream of raw chemistry rows.

Per micro-batch:
1. drop rows already seen (exact repeats, in this batch or any earlier one) with an anti join
   against the history of the files the batch touches, the only part of it that is read;
2. append the new distinct rows to the history;
3. recompute the master for the touched source files only (every daily mean and outlier group
   lies inside one file) and add their rows to the log of the master, whose readers take each file's
   latest batch; the log has a folder per hash of the site group, so its number of files doesn't
   follow the number of source files;
4. for the daily collapse, recompute the touched streams and log them under ``batch_id=<id>``;
   readers take each stream's latest batch, so updated days are emitted as late rows arrive.

The stream's checkpoint and the idempotent batch writes make a restart neither lose nor repeat
rows; the master stays readable throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.plans.harmonize import MASTER_KEY, collapse_daily, harmonize_rows
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table
from rivulet.streaming.history import KeyedHistory
from rivulet.streaming.sources import stream_table, write_batch_partition

RAW_COLUMNS = ["source_file", "line_no", "lter", "site_name", "sample_date", "solute", "amount", "units", "loaded_at"]


class ChemistryIngest:
    """foreachBatch handler maintaining raw history, master and daily-collapse log under ``state``."""

    def __init__(self, spark: SparkSession, folder: str, state: str, collapse: bool = False):
        self.spark, self.folder, self.state, self.collapse = spark, folder, state.rstrip("/"), collapse
        self.master = master_log(spark, state)
        self.collapse_path = f"{self.state}/collapse"
        first_batch = lambda rows: rows.groupBy(RAW_COLUMNS).agg(F.min("batch_id").alias("batch_id"))
        self.history = KeyedHistory(spark, f"{self.state}/raw", read_table(spark, folder, "chem_obs").select(RAW_COLUMNS).schema, "source_file", first_batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        buckets = self.history.buckets_of(batch)
        new = batch.select(*RAW_COLUMNS).dropDuplicates()
        seen = self.history.read(buckets, batch_id - 1).join(new.select("source_file").distinct(), "source_file", "left_semi").select(*RAW_COLUMNS)
        cond = reduce(lambda a, b: a & b, [new[c].eqNullSafe(seen[c]) for c in RAW_COLUMNS])
        self.history.append(new.join(seen, cond, "left_anti"), batch_id)
        store = self.history.read(buckets, batch_id)
        touched = store.where(F.col("batch_id") == batch_id).select("source_file").distinct()
        self.master.append(harmonize_rows(self.spark, self.folder, store.join(touched, "source_file", "left_semi").select(*RAW_COLUMNS)), batch_id)
        if self.collapse:
            # a stream's rows may lie in other files of its site group
            streams = self.master.read(upto=batch_id).where(F.col("batch_id") == batch_id).select("lter", "stream_name").distinct().persist()
            current = latest_of_files(self.master.read(self.master.buckets_of(streams), batch_id)).join(streams, ["lter", "stream_name"], "left_semi")
            write_batch_partition(collapse_daily(current), self.collapse_path, batch_id)
            streams.unpersist()
        self.history.compact(batch_id)
        self.master.compact(batch_id)


def latest_of_files(log: DataFrame) -> DataFrame:
    """For each source file of a site group the master rows of the latest batch that recomputed it."""
    latest = log.groupBy("lter", "source_file").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["lter", "source_file", "batch_id"], "left_semi")


def master_log(spark: SparkSession, state: str) -> KeyedHistory:
    """The log of recomputed master rows below a state folder."""
    schema = StructType.fromDDL("source_file string, lter string, stream_name string, date date, variable string, units string, value double")
    return KeyedHistory(spark, f"{state.rstrip('/')}/master", schema, "lter", latest_of_files)


def read_master(spark: SparkSession, state: str) -> DataFrame:
    """The incrementally kept chemistry master (same columns as the batch master)."""
    return latest_of_files(master_log(spark, state).read()).select(*MASTER_KEY, "units", "value")


def read_collapse(spark: SparkSession, state: str) -> DataFrame:
    """Daily collapse: for each stream the rows of the latest batch that recomputed it."""
    log = spark.read.parquet(f"{state.rstrip('/')}/collapse")
    latest = log.groupBy("lter", "stream_name").agg(F.max("batch_id").alias("batch_id"))
    cur = log.join(latest, ["lter", "stream_name", "batch_id"], "left_semi")
    return cur.select("lter", "stream_name", "date", "variable", "units", "value", "n_files")


def run_chemistry_ingest(spark: SparkSession, folder: str, state: str, collapse: bool = False,
                         max_files_per_trigger: int | None = None) -> None:
    """Process every chem_obs row delivered so far (availableNow) and stop; resumable."""
    handler = ChemistryIngest(spark, folder, state, collapse)
    q = (stream_table(spark, folder, "chem_obs", max_files_per_trigger).writeStream
         .foreachBatch(handler).option("checkpointLocation", f"{state.rstrip('/')}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_new_chemistry(spark: SparkSession, folder: str) -> DataFrame:
    """Stream chem_obs into a fresh state folder and return the incrementally kept master."""
    state = scratch_path(spark, "chemistry-ingest")
    run_chemistry_ingest(spark, folder, state)
    return read_master(spark, state)


def daily_collapse_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream chem_obs, emitting updated daily collapses per batch; return the current collapse."""
    state = scratch_path(spark, "chemistry-collapse")
    run_chemistry_ingest(spark, folder, state, collapse=True)
    return read_collapse(spark, state)
