"""The harmonized chemistry master and the jobs that start from it.

Master: one row per (source_file, lter, stream_name, date, variable) with a converted value.
Steps: exact repeats dropped, canonical stream and site group, standard variable, number reading,
per-file date order, unit rules (NULL unit matching a NULL rule), best-ranked rows averaged per
day, then outliers beyond four sd of the group's mean magnitude removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import units as U
from rivulet.functions.dates import parse_flow_date, with_sample_date
from rivulet.functions.numbers import amount_value, safe_divide, strip, with_settled
from rivulet.operators.joins import broadcast_if_small
from rivulet.plans import sqlparts as sq
from rivulet.plans.raw_chemistry import (OUTLIER_SD, chem, file_formats, site_aliases, solute_aliases,
                                         unit_rules, with_stream, with_variable)
from rivulet.sources.tables import read_table, written

MASTER_KEY = ["source_file", "lter", "stream_name", "date", "variable"]
SERIES_KEY = ["lter", "stream_name", "variable"]
FILE_SERIES = ["source_file", *SERIES_KEY]
MIN_SAMPLE_DAYS = 45
CENSORED_SHARE = 0.33


def converted_rows(spark: SparkSession, folder: str, raw: DataFrame | None = None, variables: Sequence[str] | None = None) -> DataFrame:
    """Raw rows (exact repeats counted once) mapped to stream, variable, date and target unit.

    Keeps the ranking columns (alias_priority, unit_priority); drops rows without a unit rule,
    a value or a date.  With ``variables`` only rows of these are shuffled and read.
    """
    raw, aliases = raw if raw is not None else chem(spark, folder), solute_aliases(spark, folder)
    if variables is not None:
        aliases = aliases.where(F.col("variable").isin(*variables))
        raw = raw.join(F.broadcast(aliases.select(F.col("raw_name").alias("solute"))), "solute", "left_semi").select(raw.columns)
    # repeats share file and line: shuffled by these, they are looked for in small parts, not in all that a task reads
    raw = raw.repartition("source_file", "line_no").dropDuplicates()
    rows = with_variable(with_stream(raw, site_aliases(spark, folder)), aliases)
    rows = with_sample_date(rows.join(file_formats(spark, folder), "source_file", "left"),
                            "sample_date", "date_order", "date").where(F.col("date").isNotNull())
    rows = with_settled(rows, "value", amount_value("amount")).where(F.col("value").isNotNull())
    rules = unit_rules(spark, folder)
    rows = rows.join(rules, (rows["variable"] == rules["rule_variable"])
                     & rows["units"].eqNullSafe(rules["source_unit"]), "inner")
    rows = rows.select(
        "source_file", "lter", "stream_name", "date",
        "variable", "alias_priority", "unit_priority", F.col("target_unit").alias("units"),
        (F.col("value") * F.col("factor")).alias("value"))
    return rows.where(F.col("value").isNotNull())


def best_daily_mean(rows: DataFrame) -> DataFrame:
    """Per master key, the mean of the rows of lowest (alias priority, unit priority).

    The rows are shuffled once, by series of a file: both aggregations here and the outlier window
    after them work within such a series, and the second one leaves its days in the window's order.
    ``series_hash`` comes first in that order: it tells most series apart without comparing their names.
    """
    rows = rows.withColumn("series_hash", F.xxhash64(*FILE_SERIES)).repartition(*FILE_SERIES)
    per_rank = (rows.groupBy("series_hash", *FILE_SERIES, "date", "alias_priority", "unit_priority", "units")
                .agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n")))
    best = per_rank.groupBy("series_hash", *FILE_SERIES, "date").agg(
        F.min_by(F.struct("s", "n", "units"), F.struct("alias_priority", "unit_priority")).alias("b"))
    return best.select("series_hash", *MASTER_KEY, F.col("b.units").alias("units"), (F.col("b.s") / F.col("b.n")).alias("value"))


def flag_outlier_days(daily: DataFrame) -> DataFrame:
    """Add ``is_outlier`` by the rule of ``flag_outliers``, per series of a file.

    Such a series has one value a day, so the calendar bounds a window over it, and the steps before run once.
    """
    series = Window.partitionBy("series_hash", *FILE_SERIES)
    limit = F.abs(F.avg("value").over(series)) + OUTLIER_SD * F.stddev_samp("value").over(series)
    return daily.withColumn("is_outlier", F.coalesce(F.abs("value") > limit, F.lit(False)))


def harmonize_chemistry(spark: SparkSession, folder: str, variables: Sequence[str] | None = None) -> DataFrame:
    """The harmonized long chemistry master, or its rows of some variables."""
    return harmonize_rows(spark, folder, chem(spark, folder), variables)


def harmonize_rows(spark: SparkSession, folder: str, raw: DataFrame, variables: Sequence[str] | None = None) -> DataFrame:
    """Harmonize the given raw chemistry rows with the rule sheets of ``folder``.

    Every step works within a variable, so those that a job doesn't use can be left out from the start.
    """
    daily = best_daily_mean(converted_rows(spark, folder, raw, variables))
    flagged = flag_outlier_days(daily)
    return flagged.where(~F.col("is_outlier")).select(*MASTER_KEY, "units", "value")


HARMONIZE_CHEMISTRY_SQL = f"WITH {sq.HARMONIZED_CTE}\nSELECT * FROM harmonized"


def harmonization_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers removed by the harmonizer, counted per (file, stream, variable)."""
    daily = best_daily_mean(converted_rows(spark, folder))
    flagged = flag_outlier_days(daily)
    return (flagged.groupBy("source_file", "lter", "stream_name", "variable")
            .agg(F.count(F.lit(1)).alias("n_days"), F.count_if("is_outlier").alias("n_removed"))
            .where(F.col("n_removed") > 0))


def rule_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw analyte names without an alias, and (variable, unit) pairs without a unit rule."""
    raw = chem(spark, folder)
    al = solute_aliases(spark, folder)
    named = raw.join(al, raw["solute"] == al["raw_name"], "left")
    no_alias = (named.where(F.col("raw_name").isNull()).groupBy("solute")
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit("no_alias").alias("gap"), F.col("solute").alias("name"),
                        F.lit(None).cast("string").alias("units"), "n_rows"))
    rules = unit_rules(spark, folder)
    with_var = named.where(F.col("raw_name").isNotNull())
    no_rule = (with_var.join(rules, (with_var["variable"] == rules["rule_variable"])
                             & with_var["units"].eqNullSafe(rules["source_unit"]), "left_anti")
               .groupBy("variable", "units").agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit("no_unit_rule").alias("gap"), F.col("variable").alias("name"), "units", "n_rows"))
    return no_alias.unionByName(no_rule)


def write_chemistry_master(df: DataFrame, path: str) -> None:
    """Write the master as Parquet partitioned by site group (one folder per lter)."""
    df.write.mode("overwrite").partitionBy("lter").parquet(path)


# ---------------------------------------------------------------------------------------------
def series_days(master: DataFrame) -> DataFrame:
    """Distinct sampled days per (lter, stream_name, variable)."""
    return master.select(*SERIES_KEY, "date").distinct().groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n_days"))


def low_sample_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Series with fewer than 45 sampled days, which the model cannot fit."""
    return series_days(harmonize_chemistry(spark, folder)).where(F.col("n_days") < MIN_SAMPLE_DAYS)


LOW_SAMPLE_STREAMS_SQL = f"""WITH {sq.HARMONIZED_CTE}
SELECT lter, stream_name, variable, count(DISTINCT date) AS n_days FROM harmonized
GROUP BY ALL HAVING count(DISTINCT date) < 45
"""


def sites_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, folder, "sites"))


def censoring(spark: SparkSession, folder: str, master: DataFrame | None = None) -> DataFrame:
    """Per nutrient series at a site: sampled days, days below the site's detection limit, share."""
    master = master if master is not None else harmonize_chemistry(spark, folder)
    nut = master.where(F.col("variable").isin(*U.MODEL_VARIABLES) & (F.col("units") == "uM"))
    daily = nut.groupBy(*SERIES_KEY, "date").agg(F.avg("value").alias("um"))
    sites = sites_sheet(spark, folder).select(
        F.col("lter").alias("s_lter"), F.col("stream_name").alias("s_stream"), *U.MDL_COLUMNS.values())
    sites = sites.select("s_lter", "s_stream", *sorted(set(U.MDL_COLUMNS.values())))
    joined = daily.join(sites, (daily["lter"] == sites["s_lter"]) & (daily["stream_name"] == sites["s_stream"]))
    below = F.coalesce(U.micromolar_to_mgl("um", "variable") < U.site_mdl("variable"), F.lit(False))
    out = joined.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n_days"), F.count_if(below).alias("n_censored"))
    return out.withColumn("share", F.col("n_censored") / F.col("n_days"))


def highly_censored_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrient series where a third or more of sampled days fall below the detection limit."""
    return censoring(spark, folder).where(F.col("share") >= CENSORED_SHARE)


HIGHLY_CENSORED_STREAMS_SQL = f"""WITH {sq.HARMONIZED_CTE},
d AS (SELECT lter, stream_name, variable, date, avg(value) AS um FROM harmonized
      WHERE variable IN ('NO3','NOx','NH4','PO4','SRP','DSi') AND units = 'uM' GROUP BY ALL),
j AS (SELECT d.*, d.um * (CASE WHEN variable IN ('NO3','NOx','NH4') THEN 14.0067
                  WHEN variable IN ('PO4','SRP') THEN 30.973762 ELSE 28.0855 END) / 1000 AS mgl,
             CASE WHEN variable IN ('NO3','NOx') THEN s.mdl_nox_mgl WHEN variable = 'NH4' THEN s.mdl_nh4_mgl
                  WHEN variable IN ('PO4','SRP') THEN s.mdl_po4_mgl ELSE s.mdl_si_mgl END AS mdl
      FROM d JOIN sites s ON s.lter = d.lter AND s.stream_name = d.stream_name)
SELECT lter, stream_name, variable, count(*) AS n_days, count(*) FILTER (WHERE mgl < mdl) AS n_censored,
       count(*) FILTER (WHERE mgl < mdl) / count(*) AS share
FROM j GROUP BY ALL HAVING count(*) FILTER (WHERE mgl < mdl) / count(*) >= 0.33
"""


def eligible_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Every series with its sample-count and censoring flags and whether it is eligible."""
    master = written(harmonize_chemistry(spark, folder).select(*SERIES_KEY, "date", "units", "value"), "chemistry")
    days = series_days(master)
    cens = censoring(spark, folder, master).where(F.col("share") >= CENSORED_SHARE).select(
        *SERIES_KEY, F.lit(True).alias("censored"))
    out = days.join(cens, SERIES_KEY, "left")
    low = F.col("n_days") < MIN_SAMPLE_DAYS
    censored = F.coalesce(F.col("censored"), F.lit(False))
    return out.select(*SERIES_KEY, low.alias("low_n"), censored.alias("censored"), (~low & ~censored).alias("eligible"))


ELIGIBLE_STREAMS_SQL = f"""WITH {sq.HARMONIZED_CTE},
n AS (SELECT lter, stream_name, variable, count(DISTINCT date) AS n_days FROM harmonized GROUP BY ALL),
d AS (SELECT lter, stream_name, variable, date, avg(value) AS um FROM harmonized
      WHERE variable IN ('NO3','NOx','NH4','PO4','SRP','DSi') AND units = 'uM' GROUP BY ALL),
j AS (SELECT d.*, d.um * (CASE WHEN variable IN ('NO3','NOx','NH4') THEN 14.0067
                  WHEN variable IN ('PO4','SRP') THEN 30.973762 ELSE 28.0855 END) / 1000 AS mgl,
             CASE WHEN variable IN ('NO3','NOx') THEN s.mdl_nox_mgl WHEN variable = 'NH4' THEN s.mdl_nh4_mgl
                  WHEN variable IN ('PO4','SRP') THEN s.mdl_po4_mgl ELSE s.mdl_si_mgl END AS mdl
      FROM d JOIN sites s ON s.lter = d.lter AND s.stream_name = d.stream_name),
c AS (SELECT lter, stream_name, variable FROM j GROUP BY ALL
      HAVING count(*) FILTER (WHERE mgl < mdl) / count(*) >= 0.33)
SELECT n.lter, n.stream_name, n.variable, n.n_days < 45 AS low_n, c.variable IS NOT NULL AS censored,
       NOT (n.n_days < 45) AND c.variable IS NULL AS eligible
FROM n LEFT JOIN c ON c.lter = n.lter AND c.stream_name = n.stream_name AND c.variable = n.variable
"""


# ---------------------------------------------------------------------------------------------
def year_bound(c) -> F.Column:
    t = strip(c)
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("int"))


def iso_date(c) -> F.Column:
    return parse_flow_date(F.when(F.col(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col(c)))


def limits_per_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The crop sheet folded to one row per stream with an array of its limit rows.

    The sheet is small (rows per stream); folding it lets every chemistry row test all of its
    stream's limits in one broadcast hash join, without fanning out rows.
    """
    lim = read_table(spark, folder, "year_limits")
    lim = lim.select("lter", "stream_name", F.struct(
        F.col("variable").alias("variable"), year_bound("greater_than").alias("lo"), year_bound("less_than").alias("hi"),
        iso_date("blank_start").alias("b0"), iso_date("blank_end").alias("b1")).alias("rule"))
    folded = lim.groupBy(F.col("lter").alias("l_lter"), F.col("stream_name").alias("l_stream")).agg(
        F.collect_list("rule").alias("rules"))
    return broadcast_if_small(folded)


def with_rules(master: DataFrame, spark, folder) -> DataFrame:
    lim = limits_per_stream(spark, folder)
    out = master.join(lim, (master["lter"] == lim["l_lter"]) & (master["stream_name"] == lim["l_stream"]), "left")
    return out.drop("l_lter", "l_stream")


def inside_limits() -> F.Column:
    """Whether a row with its stream's ``rules`` lies inside every year limit that applies to its variable."""
    return F.forall(F.coalesce(F.col("rules"), F.array()), lambda r: ~(
        (r["variable"].isNull() | (r["variable"] == F.col("variable")))
        & ((r["lo"].isNotNull() & (F.year("date") < r["lo"])) | (r["hi"].isNotNull() & (F.year("date") > r["hi"])))))


def crop_years(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows inside every applicable per-stream year limit of the crop sheet."""
    rows = with_rules(harmonize_chemistry(spark, folder), spark, folder)
    return rows.where(inside_limits()).select(*MASTER_KEY, "units", "value")


def bound_sql(c):
    t = sq.strip(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


CROP_YEARS_SQL = f"""WITH {sq.HARMONIZED_CTE},
lim AS (SELECT lter, stream_name, variable, {bound_sql('greater_than')} AS lo, {bound_sql('less_than')} AS hi FROM year_limits)
SELECT h.* FROM harmonized h
WHERE NOT EXISTS (SELECT 1 FROM lim l WHERE l.lter = h.lter AND l.stream_name = h.stream_name
                  AND (l.variable IS NULL OR l.variable = h.variable)
                  AND ((l.lo IS NOT NULL AND year(h.date) < l.lo) OR (l.hi IS NOT NULL AND year(h.date) > l.hi)))
"""


def blank_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with values blanked inside the applicable blank windows of the crop sheet."""
    rows = with_rules(harmonize_chemistry(spark, folder), spark, folder)
    hit = F.exists(F.coalesce(F.col("rules"), F.array()), lambda r: (
        (r["variable"].isNull() | (r["variable"] == F.col("variable")))
        & r["b0"].isNotNull() & r["b1"].isNotNull() & (F.col("date") >= r["b0"]) & (F.col("date") <= r["b1"])))
    return rows.select(*MASTER_KEY, "units", F.when(~hit, F.col("value")).alias("value"), hit.alias("blanked"))


def iso_sql(c):
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN {sq.flow_date(c)} END)")


BLANK_PERIODS_SQL = f"""WITH {sq.HARMONIZED_CTE},
lim AS (SELECT lter, stream_name, variable, {iso_sql('blank_start')} AS b0, {iso_sql('blank_end')} AS b1 FROM year_limits),
flag AS (SELECT h.*, EXISTS (SELECT 1 FROM lim l WHERE l.lter = h.lter AND l.stream_name = h.stream_name
                  AND (l.variable IS NULL OR l.variable = h.variable) AND l.b0 IS NOT NULL AND l.b1 IS NOT NULL
                  AND h.date BETWEEN l.b0 AND l.b1) AS blanked FROM harmonized h)
SELECT source_file, lter, stream_name, date, variable, units, CASE WHEN blanked THEN NULL ELSE value END AS value, blanked
FROM flag
"""


def series_limits(spark: SparkSession, folder: str, master: DataFrame | None = None) -> DataFrame:
    """Per series: first and last sampled day and the discharge window the model needs."""
    master = master if master is not None else harmonize_chemistry(spark, folder)
    out = master.groupBy(*SERIES_KEY).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return out.withColumns({"disc_start": F.date_sub("first_date", 366), "disc_end": F.date_add("last_date", 91)})


SERIES_LIMITS_SQL = f"""WITH {sq.HARMONIZED_CTE}
SELECT lter, stream_name, variable, min(date) AS first_date, max(date) AS last_date,
       CAST(min(date) - INTERVAL 366 DAY AS DATE) AS disc_start, CAST(max(date) + INTERVAL 91 DAY AS DATE) AS disc_end
FROM harmonized GROUP BY ALL
"""


def suppress_duplicate_analytes(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with values blanked where a rule names their analyte as reported twice.

    A rule's site group and stream each match any row when NULL, so there are four kinds of rules;
    each is one join on exactly the keys it sets.
    """
    rules = read_table(spark, folder, "null_rules").where(F.col("variable").isNotNull())
    rows = harmonize_chemistry(spark, folder)
    hits = []
    for n, keys in enumerate(([], ["lter"], ["stream_name"], ["lter", "stream_name"])):
        kind = [F.col(k).isNotNull() if k in keys else F.col(k).isNull() for k in ("lter", "stream_name")]
        hit = f"_rule{n}"
        chosen = rules.where(kind[0] & kind[1]).select("variable", *keys).distinct().withColumn(hit, F.lit(True))
        rows = rows.join(broadcast_if_small(chosen), ["variable", *keys], "left")
        hits.append(F.col(hit))
    suppressed = F.coalesce(*hits, F.lit(False))
    return rows.select("source_file", "lter", "stream_name", "date", "variable", "units",
                       F.when(~suppressed, F.col("value")).alias("value"), suppressed.alias("suppressed"))


SUPPRESS_DUPLICATE_ANALYTES_SQL = f"""WITH {sq.HARMONIZED_CTE},
s AS (SELECT h.*, EXISTS (SELECT 1 FROM null_rules r WHERE r.variable = h.variable AND COALESCE(r.lter = h.lter, r.lter IS NULL)
                          AND COALESCE(r.stream_name = h.stream_name, r.stream_name IS NULL)) AS suppressed FROM harmonized h)
SELECT source_file, lter, stream_name, date, variable, units, CASE WHEN NOT suppressed THEN value END AS value, suppressed FROM s
"""


RATIO_VARIABLES = ("NO3", "NOx", "NH4", "P", "DSi")


def monthly_chem_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean micromolar nutrients per stream with DIN and Si:DIN, Si:P ratios."""
    m = harmonize_chemistry(spark, folder, (*U.MODEL_VARIABLES, "P")).where(F.col("units") == "uM")
    m = m.withColumn("var", U.output_variable("variable")).where(F.col("var").isin(*RATIO_VARIABLES))
    g = m.groupBy("lter", "stream_name", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *[F.avg(F.when(F.col("var") == v, F.col("value"))).alias(f"{v.lower()}_um") for v in RATIO_VARIABLES])
    din = (F.when(F.col("nox_um").isNotNull() & F.col("nh4_um").isNotNull(), F.col("nox_um") + F.col("nh4_um"))
           .when(F.col("no3_um").isNotNull() & F.col("nh4_um").isNotNull(), F.col("no3_um") + F.col("nh4_um")))
    g = g.withColumn("din_um", din)
    return g.select("lter", "stream_name", "year", "month", "no3_um", "nox_um", "nh4_um", "p_um", "dsi_um",
                    "din_um", safe_divide("dsi_um", "din_um").alias("si_din"),
                    safe_divide("dsi_um", "p_um").alias("si_p"))


MONTHLY_CHEM_RATIOS_SQL = f"""WITH {sq.HARMONIZED_CTE},
m AS (SELECT *, CASE WHEN variable IN ('PO4','SRP') THEN 'P' ELSE variable END AS var FROM harmonized WHERE units = 'uM'),
g AS (SELECT lter, stream_name, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
        avg(value) FILTER (WHERE var = 'NO3') AS no3_um, avg(value) FILTER (WHERE var = 'NOx') AS nox_um,
        avg(value) FILTER (WHERE var = 'NH4') AS nh4_um, avg(value) FILTER (WHERE var = 'P') AS p_um,
        avg(value) FILTER (WHERE var = 'DSi') AS dsi_um
      FROM m WHERE var IN ('NO3','NOx','NH4','P','DSi') GROUP BY ALL),
d AS (SELECT *, CASE WHEN nox_um IS NOT NULL AND nh4_um IS NOT NULL THEN nox_um + nh4_um
                     WHEN no3_um IS NOT NULL AND nh4_um IS NOT NULL THEN no3_um + nh4_um END AS din_um FROM g)
SELECT lter, stream_name, year, month, no3_um, nox_um, nh4_um, p_um, dsi_um, din_um,
       CASE WHEN din_um <> 0 THEN dsi_um / din_um END AS si_din, CASE WHEN p_um <> 0 THEN dsi_um / p_um END AS si_p
FROM d
"""

WIDE_VARIABLES = ("NO3", "NOx", "NH4", "PO4", "SRP", "DSi", "DOC")


def export_wide_chemistry(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per stream and day with a micromolar column per main nutrient."""
    m = harmonize_chemistry(spark, folder, WIDE_VARIABLES).where(F.col("units") == "uM")
    return m.groupBy("lter", "stream_name", "date").agg(
        *[F.avg(F.when(F.col("variable") == v, F.col("value"))).alias(v.lower()) for v in WIDE_VARIABLES])


def write_wide_chemistry(df: DataFrame, path: str) -> None:
    """Write the wide export as CSV, one folder (file set) per site group."""
    df.write.mode("overwrite").partitionBy("lter").option("header", True).csv(path)


EXPORT_WIDE_CHEMISTRY_SQL = f"""WITH {sq.HARMONIZED_CTE}
SELECT lter, stream_name, date,
  avg(value) FILTER (WHERE variable = 'NO3') AS no3, avg(value) FILTER (WHERE variable = 'NOx') AS nox,
  avg(value) FILTER (WHERE variable = 'NH4') AS nh4, avg(value) FILTER (WHERE variable = 'PO4') AS po4,
  avg(value) FILTER (WHERE variable = 'SRP') AS srp, avg(value) FILTER (WHERE variable = 'DSi') AS dsi,
  avg(value) FILTER (WHERE variable = 'DOC') AS doc
FROM harmonized WHERE units = 'uM' AND variable IN ('NO3','NOx','NH4','PO4','SRP','DSi','DOC') GROUP BY ALL
"""


def collapse_daily(master: DataFrame) -> DataFrame:
    """One value per (stream, day, variable, unit) over all files, with the number of files."""
    return (master.groupBy("lter", "stream_name", "date", "variable", "units")
            .agg(F.avg("value").alias("value"), F.count_distinct("source_file").alias("n_files")))


def daily_collapse(spark: SparkSession, folder: str) -> DataFrame:
    return collapse_daily(harmonize_chemistry(spark, folder)).select(
        "lter", "stream_name", "date", "variable", "units", "value", "n_files")


DAILY_COLLAPSE_STREAM_SQL = f"""WITH {sq.HARMONIZED_CTE}
SELECT lter, stream_name, date, variable, units, avg(value) AS value, count(DISTINCT source_file) AS n_files
FROM harmonized GROUP BY ALL
"""
