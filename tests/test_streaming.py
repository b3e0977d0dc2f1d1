"""Incremental jobs give the batch result in any batching and across restarts."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, to_pandas
from rivulet.plans import harmonize as hz
from rivulet.plans.discharge import attach_streams, harmonize_discharge
from rivulet.sources.tables import read_table
from rivulet.streaming import chemistry as sch, discharge as sdq

SHEETS = ["sites", "site_aliases", "solute_aliases", "unit_rules", "file_formats", "year_limits"]


def _landing(spark, src, table, parts_first, parts_later):
    """A data folder whose ``table`` is a landing folder filled in two waves of part files."""
    root = tempfile.mkdtemp(prefix="rivulet-land-")
    for s in SHEETS:
        shutil.copy(os.path.join(src, f"{s}.parquet"), os.path.join(root, f"{s}.parquet"))
    rows = read_table(spark, src, table).withColumn("_part", F.abs(F.xxhash64(*read_table(spark, src, table).columns)) % 6)
    landing = os.path.join(root, f"{table}.parquet")
    os.makedirs(landing)

    def deliver(parts):
        for p in parts:
            # A delivery may repeat rows of earlier files: part 5 re-sends part 0's rows.
            chunk = rows.where(F.col("_part").isin(p, 0) if p == 5 else F.col("_part") == p).drop("_part")
            chunk.coalesce(1).write.parquet(os.path.join(root, f"_tmp{p}"))
            for f in os.listdir(os.path.join(root, f"_tmp{p}")):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(root, f"_tmp{p}", f), os.path.join(landing, f"part{p}.parquet"))

    deliver(parts_first)
    return root, lambda: deliver(parts_later)


def test_chemistry_ingest_batches_and_restart(spark, sf001):
    root, later = _landing(spark, sf001, "chem_obs", [0, 1, 2], [3, 4, 5])
    state = tempfile.mkdtemp(prefix="rivulet-state-")
    sch.run_chemistry_ingest(spark, root, state, collapse=True, max_files_per_trigger=1)
    later()
    sch.run_chemistry_ingest(spark, root, state, collapse=True, max_files_per_trigger=1)
    expected = hz.harmonize_chemistry(spark, root)
    assert_same_rows(to_pandas(sch.read_master(spark, state)), to_pandas(expected), date_cols=["date"])
    assert_same_rows(to_pandas(sch.read_collapse(spark, state)), to_pandas(hz.daily_collapse(spark, root)),
                     date_cols=["date"])


def test_stored_master_has_fewer_folders_than_source_files(spark, sf001):
    state = tempfile.mkdtemp(prefix="rivulet-state-")
    sch.run_chemistry_ingest(spark, sf001, state)
    n_files = sch.read_master(spark, state).select("source_file").distinct().count()
    folders = [path for path, names, _ in os.walk(os.path.join(state, "master")) if not names]
    groups = sch.read_master(spark, state).select("lter").distinct().count()
    assert len(folders) <= groups < n_files


def test_discharge_ingest_batches_and_restart(spark, sf001):
    root, later = _landing(spark, sf001, "flow_obs", [0, 1, 2], [3, 4, 5])
    state = tempfile.mkdtemp(prefix="rivulet-state-")
    sdq.run_discharge_ingest(spark, root, state, max_files_per_trigger=1)
    later()
    sdq.run_discharge_ingest(spark, root, state, max_files_per_trigger=2)
    got = attach_streams(sdq.read_gauge_days(spark, state), read_table(spark, root, "sites"))
    assert_same_rows(to_pandas(got), to_pandas(harmonize_discharge(spark, root)), date_cols=["date"])
