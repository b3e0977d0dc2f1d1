"""The history of a stream: batches open only the files of their keys, and merging changes no result."""

from pyspark.sql import functions as F

from rivulet.streaming.history import KeyedHistory


def test_reads_only_the_files_of_its_keys(spark, tmp_path):
    history = KeyedHistory(spark, str(tmp_path / "log"), spark.createDataFrame([], "name string, v long").schema, "name",
                           lambda rows: rows.groupBy("name", "v").agg(F.min("batch_id").alias("batch_id")), buckets=16)
    assert history.read().collect() == [] and history.read([3], 5).collect() == []
    stored = {}
    for batch in range(10):
        rows = [(f"file{(batch * 3 + i) % 40}", i % 2) for i in range(4)] * 2 + [(None, batch)]
        history.append(spark.createDataFrame(rows, "name string, v long"), batch)
        for row in rows:
            stored.setdefault(row, batch)
        history.compact(batch)
    assert {(r.name, r.v) for r in history.read().collect()} == set(stored)
    # one merged segment of 8 batches and two single ones are left to read
    assert len({f.split("/segment=")[1].split("/")[0] for f in history.read().inputFiles()}) == 3

    mine = history.buckets_of(spark.createDataFrame([("file7",)], "name string"))
    opened = history.read(mine)
    assert len(mine) == 1 and 0 < len(opened.inputFiles()) <= 3 < len(history.read().inputFiles())
    assert {r.v for r in opened.where("name = 'file7'").collect()} == {v for name, v in stored if name == "file7"}
    assert {(r.name, r.v) for r in history.read(upto=8).collect()} == {row for row, batch in stored.items() if batch <= 8}


def test_unfinished_segments_do_not_count(spark, tmp_path):
    history = KeyedHistory(spark, str(tmp_path / "log"), spark.createDataFrame([], "name string").schema, "name", lambda rows: rows)
    history.append(spark.createDataFrame([("a",)], "name string"), 0)
    history.append(spark.createDataFrame([("b",)], "name string"), 1)
    history._write(history.read(), 0, 1)
    (tmp_path / "log" / "segment=0-1" / "_SUCCESS").rename(tmp_path / "log" / "moved")
    assert sorted(r.name for r in history.read().collect()) == ["a", "b"]
    assert {f.split("/segment=")[1].split("/")[0] for f in history.read().inputFiles()} == {"0-0", "1-1"}
