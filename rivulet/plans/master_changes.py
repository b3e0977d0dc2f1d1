"""What later deliveries changed in the chemistry master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans import sqlparts as sq
from rivulet.plans.harmonize import MASTER_KEY, harmonize_rows
from rivulet.plans.raw_chemistry import chem

SINCE = "2024-01-01 00:00:00"
# values that differ by less than this share are equal
TOLERANCE = 1e-9


def master_changes(spark: SparkSession, folder: str, since: str = SINCE) -> DataFrame:
    """Master values added, removed or changed by the raw rows loaded at or after ``since``.

    The master of the earlier rows is compared with that of all rows, under today's rule sheets. Every
    step of the harmonizer works within a file, so only files with later rows are harmonized.
    """
    raw = chem(spark, folder)
    later = F.col("loaded_at") >= F.lit(since).cast("timestamp")
    raw = raw.join(raw.where(later).select("source_file").distinct(), "source_file", "left_semi")
    states = [harmonize_rows(spark, folder, rows).select(*MASTER_KEY, F.struct("value", "units").alias(name), F.lit(None).alias(other))
              for rows, name, other in ((raw.where(~later), "old", "new"), (raw, "new", "old"))]
    # grouping, unlike a join, also pairs keys with a NULL
    both = states[0].unionByName(states[1]).groupBy(*MASTER_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old.value"), F.col("new.value")
    differs = (F.col("old.units") != F.col("new.units")) | (F.abs(old - new) > TOLERANCE * F.greatest(F.abs(old), F.abs(new)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *MASTER_KEY, "change", old.alias("old_value"), F.col("old.units").alias("old_units"),
        new.alias("new_value"), F.col("new.units").alias("new_units"))


MASTER_CHANGES_SQL = f"""
WITH old AS (WITH chem_obs AS (SELECT * FROM main.chem_obs WHERE loaded_at < TIMESTAMP '{SINCE}'), {sq.HARMONIZED_CTE}
             SELECT * FROM harmonized),
new AS (WITH {sq.HARMONIZED_CTE} SELECT * FROM harmonized),
b AS (SELECT coalesce(o.source_file, n.source_file) AS source_file, coalesce(o.lter, n.lter) AS lter,
             coalesce(o.stream_name, n.stream_name) AS stream_name, coalesce(o.date, n.date) AS date,
             coalesce(o.variable, n.variable) AS variable,
             CASE WHEN o.variable IS NULL THEN 'added' WHEN n.variable IS NULL THEN 'removed'
                  WHEN o.units <> n.units OR abs(o.value - n.value) > {TOLERANCE} * greatest(abs(o.value), abs(n.value))
                  THEN 'changed' END AS change,
             o.value AS old_value, o.units AS old_units, n.value AS new_value, n.units AS new_units
      FROM old o FULL JOIN new n ON o.source_file = n.source_file AND o.lter IS NOT DISTINCT FROM n.lter
       AND o.stream_name IS NOT DISTINCT FROM n.stream_name AND o.date = n.date AND o.variable = n.variable)
SELECT * FROM b WHERE change IS NOT NULL
"""
