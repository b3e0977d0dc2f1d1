"""Helpers shared by the text operators: Arrow functions on workers, and numbered rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.session import ship_package
from rivulet.sources.tables import written


def map_arrow(frame: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable by the workers of local sessions."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def numbered(frame: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows 1, 2, 3... in the given order, without sorting them all in one task.

    Tasks sort ranges of the order and count their rows; only one count per task is summed up.
    """
    place = f"{name}_in_task"
    rows = written(frame.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(place, F.monotonically_increasing_id()), "numbered")
    task = F.shiftright(place, 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("task", before.alias("before"))
    return (rows.join(starts, task == starts["task"]).withColumn(name, F.col("before") + F.col(place).bitwiseAND((1 << 33) - 1) + 1)
            .drop(place, "task", "before"))
