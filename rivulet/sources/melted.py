"""Folders of comma-separated files with a header each, melted into one long table of cells.

Files are read in splits, as plain lines. A quoted cell may hold line breaks, so whether a line begins
a record depends on all lines before it. But each line only does one of four things to the state
"inside quotes": set it, clear it, keep it or turn it. Such steps add up, first within a split and then
over the splits of a file, so that every split finds its records and their numbers by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.joins import broadcast_if_small

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"[^,]*+'
_UNCLOSED = r'"[^"]*+(?:""[^"]*+)*+\z'
_CELLS = rf'(?:(?:{_QUOTED}|[^",][^,]*+|),)*+'
# a line that ends inside quotes if it begins outside them, and one that does so if it begins inside
OPENS = rf"\A{_CELLS}{_UNCLOSED}"
STAYS = rf'\A[^"]*+(?:""[^"]*+)*+(?:\z|"[^,]*+,{_CELLS}{_UNCLOSED})'
CELL = rf",({_QUOTED}|[^,]*+)"
FILE, SPLIT = "source_file", "split"


def _state(steps: Window, begin: Column) -> Column:
    """Whether quotes are open after some steps: the last step that sets or clears decides, then turns count."""
    turns = F.coalesce(F.sum("turn").over(steps), F.lit(0))
    decided = F.last(F.when(F.col("fixed").isNotNull(), F.struct("fixed", F.col("turns").alias("turns"))), ignorenulls=True).over(steps)
    return F.pmod(F.coalesce(decided["fixed"] + turns - decided["turns"], begin + turns), F.lit(2))


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files below ``path``: ``source_file``, ``row_num`` (0: the header), ``record`` and ``closed``.

    Empty lines between records are skipped. A record whose last quote is never closed runs to the end of its file; only
    its first line is returned, with ``closed`` false.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias(FILE), F.col("_metadata.file_block_start").alias(SPLIT), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    opens, stays = F.col("line").rlike(OPENS).cast("int"), F.col("line").rlike(STAYS).cast("int")
    lines = lines.withColumns({"opens": opens, "stays": stays}).withColumns({"fixed": F.when(F.col("opens") == F.col("stays"), F.col("opens")), "turn": F.when(F.col("opens") > F.col("stays"), 1).otherwise(0)})
    inside = Window.partitionBy(FILE, SPLIT).orderBy("at")
    lines = lines.withColumn("turns", F.sum("turn").over(inside))
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumns({"from_outside": _state(earlier, F.lit(0)), "from_inside": _state(earlier, F.lit(1))})

    # what a whole split does to the state, and so the state in which each split begins
    after = lambda begin: F.when(F.col(begin) == 1, F.col("stays")).otherwise(F.col("opens"))
    splits = lines.groupBy(FILE, SPLIT).agg(F.max_by(F.struct(after("from_outside").alias("opens"), after("from_inside").alias("stays")), "at").alias("end")).select(FILE, SPLIT, "end.*")
    splits = splits.withColumns({"fixed": F.when(F.col("opens") == F.col("stays"), F.col("opens")), "turn": F.when(F.col("opens") > F.col("stays"), 1).otherwise(0)})
    along = Window.partitionBy(FILE).orderBy(SPLIT)
    splits = splits.withColumn("turns", F.sum("turn").over(along)).withColumn("begin", _state(along.rowsBetween(Window.unboundedPreceding, -1), F.lit(0)))
    splits = splits.select(FILE, SPLIT, "begin").checkpoint()
    lines = lines.join(splits, [FILE, SPLIT]).withColumn("open", F.when(F.col("begin") == 1, F.col("from_inside")).otherwise(F.col("from_outside")))
    lines = lines.select(FILE, SPLIT, "at", "line", "open", after("open").alias("left_open")).withColumn("starts", ((F.col("open") == 0) & (F.col("line") != "")).cast("int"))

    counts = lines.groupBy(FILE, SPLIT).agg(F.sum("starts").alias("n"), F.max_by("left_open", "at").alias("left_open"))
    before = F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = Window.partitionBy(FILE)
    counts = counts.select(FILE, SPLIT, before.alias("before"), (F.sum("n").over(whole) - 1).alias("last"), F.max_by("left_open", SPLIT).over(whole).alias("unclosed")).checkpoint()
    lines = lines.withColumn("row_num", F.sum("starts").over(inside)).join(counts, [FILE, SPLIT]).withColumn("row_num", F.col("row_num") + F.col("before") - 1)

    lost = (F.col("unclosed") == 1) & (F.col("row_num") == F.col("last"))
    alone = (F.col("starts") == 1) & ((F.col("left_open") == 0) | lost)
    single = lines.where(alone).select(FILE, "row_num", F.col("line").alias("record"), (~lost).alias("closed"))
    pieces = lines.where(~alone & ~lost & ((F.col("starts") == 1) | (F.col("open") == 1))).groupBy(FILE, "row_num").agg(F.array_sort(F.collect_list(F.struct(SPLIT, "at", "line"))).alias("lines"))
    return single.unionByName(pieces.select(FILE, "row_num", F.array_join("lines.line", "\n").alias("record"), F.lit(True).alias("closed")))


def record_cells(record: Column) -> Column:
    """The cells of a record: outer quotes removed, doubled quotes in quoted cells made one."""
    def text(cell: Column) -> Column:
        inner = F.regexp_extract(cell, r'\A"([^"]*+(?:""[^"]*+)*+)"', 1)
        return F.when(cell.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.substring(cell, F.length(inner) + 3, F.length(cell)))).otherwise(cell)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), F.lit(1)), text)


def melt_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All cells of a folder of files, and the records set aside.

    Cells: ``source_file``, ``row_num`` (from 1, without gaps, in file order), ``column_no``, ``raw_column`` (the header's
    text) and ``value``: '' if empty, NULL if the record is too short. Set aside, with a ``reason``: records with more
    cells than the header and those with an unclosed quote. They keep their number.
    """
    records = numbered_records(spark, path).withColumn("cells", record_cells(F.col("record"))).checkpoint()
    headers = broadcast_if_small(records.where("row_num = 0 AND closed").select(FILE, F.col("cells").alias("names")))
    rows = records.where("row_num > 0").join(headers, FILE, "left")
    reason = F.when(~F.col("closed"), "unclosed quote").when(F.size("cells") > F.size("names"), "more cells than the header")
    rows = rows.withColumn("reason", reason)
    cells = rows.where("reason IS NULL").select(FILE, "row_num", "cells", F.posexplode("names").alias("place", "raw_column"))
    return (cells.select(FILE, "row_num", (F.col("place") + 1).alias("column_no"), "raw_column", F.get("cells", "place").alias("value")),
            rows.where("reason IS NOT NULL").select(FILE, "row_num", "reason", "record"))
