"""Jobs over raw chemistry rows: number reading, name mapping, unit conversion, duplicates,
outliers, dates and profiling.  Each reads ``chem_obs`` and the rule sheets from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.dates import with_sample_date
from rivulet.functions.numbers import amount_value, is_malformed, strip
from rivulet.functions.text import canonical_stream, display_variable, site_group_from_file, solute_token, unit_token
from rivulet.functions import units as U
from rivulet.operators.joins import broadcast_if_small
from rivulet.plans import sqlparts as sq
from rivulet.sources.tables import read_table


def chem(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chem_obs")


def solute_aliases(spark, folder) -> DataFrame:
    return broadcast_if_small(read_table(spark, folder, "solute_aliases")
                              .select("raw_name", "variable", F.col("priority").alias("alias_priority")))


def site_aliases(spark, folder) -> DataFrame:
    return broadcast_if_small(read_table(spark, folder, "site_aliases").select("old_name", "new_name"))


def unit_rules(spark, folder) -> DataFrame:
    return broadcast_if_small(read_table(spark, folder, "unit_rules")
                              .select(F.col("variable").alias("rule_variable"), "source_unit", "target_unit",
                                      "factor", F.col("priority").alias("unit_priority")))


def file_formats(spark, folder) -> DataFrame:
    return broadcast_if_small(read_table(spark, folder, "file_formats").select("source_file", "date_order"))


def with_variable(df: DataFrame, aliases: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the standard variable and alias priority by exact raw analyte name."""
    return df.join(aliases, df["solute"] == aliases["raw_name"], how).drop("raw_name")


def with_stream(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical stream name (synonym sheet, else trimmed) and site group (else from file name)."""
    out = df.join(aliases, df["site_name"] == aliases["old_name"], "left")
    return (out.withColumn("stream_name", canonical_stream("site_name", "new_name"))
            .withColumn("lter", F.coalesce(F.col("lter"), site_group_from_file("source_file")))
            .drop("old_name", "new_name"))


# ---------------------------------------------------------------------------------------------
def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Amount text read as numbers; codes, blanks, junk and the -9999 code become NULL."""
    return chem(spark, folder).select("source_file", "line_no", "amount",
                                      amount_value("amount").alias("value"))


NULL_SENTINELS_SQL = f"""
SELECT source_file, line_no, amount, {sq.amount('amount')} AS value FROM chem_obs
"""


def malformed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the distinct present-but-not-numeric amount texts and how often each occurs."""
    return (chem(spark, folder).where(is_malformed("amount"))
            .groupBy("source_file", strip("amount").alias("amount_text"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


MALFORMED_NUMBERS_SQL = f"""
SELECT source_file, {sq.strip('amount')} AS amount_text, count(*) AS n_rows
FROM chem_obs
WHERE amount IS NOT NULL AND {sq.strip('amount')} <> '' AND {sq.number('amount')} IS NULL
GROUP BY ALL
"""


def standardize_solute_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw analyte name with its standard variable (exact alias match) and row count."""
    counts = chem(spark, folder).groupBy("solute").agg(F.count(F.lit(1)).alias("n_rows"))
    out = with_variable(counts, solute_aliases(spark, folder), "left")
    return out.select("solute", "variable", F.col("alias_priority").alias("priority"), "n_rows")


STANDARDIZE_SOLUTE_NAMES_SQL = """
SELECT c.solute, a.variable, a.priority, count(*) AS n_rows
FROM chem_obs c LEFT JOIN solute_aliases a ON a.raw_name = c.solute
GROUP BY c.solute, a.variable, a.priority
"""


def convert_to_micromolar(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and variable, the value converted by the most preferred unit rule available.

    Two aggregations instead of a window: rows are first summed per (sample, variable, rule) with
    map-side partial aggregation, then the lowest-priority rule's sums are picked per key, so a
    hot stream never lands whole in one window partition.
    """
    rows = with_variable(chem(spark, folder), solute_aliases(spark, folder))
    rows = rows.withColumn("value", amount_value("amount")).where(F.col("value").isNotNull())
    rules = unit_rules(spark, folder)
    rows = rows.join(rules, (rows["variable"] == rules["rule_variable"])
                     & rows["units"].eqNullSafe(rules["source_unit"]), "inner")
    key = ["source_file", "site_name", "sample_date", "variable"]
    per_rule = (rows.groupBy(*key, "unit_priority", "source_unit", "target_unit")
                .agg(F.sum(F.col("value") * F.col("factor")).alias("s"), F.count(F.lit(1)).alias("n")))
    best = per_rule.groupBy(*key).agg(
        F.min_by(F.struct("s", "n", "source_unit", "target_unit"), F.col("unit_priority")).alias("b"))
    return best.select(*key, F.col("b.source_unit").alias("source_unit"),
                       F.col("b.target_unit").alias("units"), (F.col("b.s") / F.col("b.n")).alias("value"))


CONVERT_TO_MICROMOLAR_SQL = f"""
WITH rows AS (
  SELECT c.source_file, c.site_name, c.sample_date, a.variable, r.source_unit, r.target_unit,
         r.priority, {sq.amount('c.amount')} * r.factor AS v
  FROM chem_obs c JOIN solute_aliases a ON a.raw_name = c.solute
  JOIN unit_rules r ON r.variable = a.variable AND r.source_unit IS NOT DISTINCT FROM c.units
  WHERE {sq.amount('c.amount')} IS NOT NULL
), best AS (
  SELECT *, min(priority) OVER (PARTITION BY source_file, site_name, sample_date, variable) AS pmin FROM rows
)
SELECT source_file, site_name, sample_date, variable, any_value(source_unit) AS source_unit,
       any_value(target_unit) AS units, avg(v) AS value
FROM best WHERE priority = pmin GROUP BY source_file, site_name, sample_date, variable
"""


def _nutrient_rows(spark, folder, unit: str, variables) -> DataFrame:
    rows = with_variable(chem(spark, folder), solute_aliases(spark, folder))
    return (rows.where((F.col("units") == unit) & F.col("variable").isin(*variables))
            .withColumn("v", amount_value("amount")).where(F.col("v").isNotNull()))


def micromolar_to_mgl(spark: SparkSession, folder: str) -> DataFrame:
    """Micromolar nutrient rows as mg/L of the element (the model's weights)."""
    rows = _nutrient_rows(spark, folder, "uM", U.MODEL_VARIABLES)
    return rows.select("source_file", "line_no", "variable", F.col("v").alias("value_um"),
                       U.micromolar_to_mgl("v", "variable").alias("value_mgl"))


MICROMOLAR_TO_MGL_SQL = f"""
SELECT c.source_file, c.line_no, a.variable, {sq.amount('c.amount')} AS value_um,
       {sq.amount('c.amount')} * (CASE WHEN a.variable IN ('NO3','NOx','NH4') THEN 14.0067
            WHEN a.variable IN ('PO4','SRP') THEN 30.973762 WHEN a.variable = 'DSi' THEN 28.0855 END) / 1000 AS value_mgl
FROM chem_obs c JOIN solute_aliases a ON a.raw_name = c.solute
WHERE c.units = 'uM' AND a.variable IN ('NO3','NOx','NH4','PO4','SRP','DSi') AND {sq.amount('c.amount')} IS NOT NULL
"""


def report_unit_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """mg/L nutrient rows as micromolar with the rounded report weights."""
    rows = _nutrient_rows(spark, folder, "mg/L", tuple(U.REPORT_WEIGHTS))
    return rows.select("source_file", "line_no", "variable", F.col("v").alias("value_mgl"),
                       U.mgl_to_micromolar_report("v", "variable").alias("value_um"))


REPORT_UNIT_CONVERSION_SQL = f"""
SELECT c.source_file, c.line_no, a.variable, {sq.amount('c.amount')} AS value_mgl,
       {sq.amount('c.amount')} * 1000 / (CASE WHEN a.variable = 'DSi' THEN 28.0
            WHEN a.variable IN ('NO3','NOx','NH4','TN') THEN 14.0 WHEN a.variable IN ('PO4','SRP','TP') THEN 30.9 END) AS value_um
FROM chem_obs c JOIN solute_aliases a ON a.raw_name = c.solute
WHERE c.units = 'mg/L' AND a.variable IN ('DSi','NO3','NOx','NH4','TN','PO4','SRP','TP')
  AND {sq.amount('c.amount')} IS NOT NULL
"""


def dedupe_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Several values of one stream, day, solute and unit in a file collapsed into their mean."""
    rows = chem(spark, folder).withColumn("v", amount_value("amount"))
    return (rows.groupBy("source_file", "site_name", "sample_date", "solute", "units")
            .agg(F.avg("v").alias("value"), F.count(F.lit(1)).alias("n_rows"), F.count("v").alias("n_values")))


DEDUPE_DAILY_MEAN_SQL = f"""
SELECT source_file, site_name, sample_date, solute, units, avg(v) AS value, count(*) AS n_rows, count(v) AS n_values
FROM (SELECT *, {sq.amount('amount')} AS v FROM chem_obs) GROUP BY ALL
"""


OUTLIER_SD = 4.0


def flag_outliers(rows: DataFrame, keys: list[str], value: str = "value", k: float = OUTLIER_SD) -> DataFrame:
    """Add ``is_outlier``: |value| > |group mean| + k * sample sd (one-row groups are never outliers).

    Group statistics come from a partially aggregated groupBy and are joined back on null-safe
    keys, so skewed groups are combined map-side and the join can be split by adaptive execution.
    """
    stats = rows.groupBy(*keys).agg(F.avg(value).alias("_mu"), F.stddev_samp(value).alias("_sd"))
    stats = stats.select(*[F.col(k_).alias(f"_k_{k_}") for k_ in keys], "_mu", "_sd")
    cond = None
    for k_ in keys:
        c = rows[k_].eqNullSafe(stats[f"_k_{k_}"])
        cond = c if cond is None else cond & c
    out = rows.join(stats, cond, "inner")
    flag = F.coalesce(F.abs(F.col(value)) > F.abs(F.col("_mu")) + F.lit(k) * F.col("_sd"), F.lit(False))
    return out.withColumn("is_outlier", flag).drop(*[f"_k_{k_}" for k_ in keys], "_mu", "_sd")


def drop_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw chemistry values kept after removing those beyond four sd of their group's mean magnitude."""
    keys = ["source_file", "site_name", "solute", "units"]
    rows = chem(spark, folder).withColumn("value", amount_value("amount")).where(F.col("value").isNotNull())
    flagged = flag_outliers(rows, keys)
    return flagged.where(~F.col("is_outlier")).select("source_file", "line_no", "site_name", "solute", "units", "value")


def outlier_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows removed as outliers per (file, stream, solute, unit) group, in percent."""
    keys = ["source_file", "site_name", "solute", "units"]
    rows = chem(spark, folder).withColumn("value", amount_value("amount")).where(F.col("value").isNotNull())
    flagged = flag_outliers(rows, keys)
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_outlier").alias("n_removed"),
        (F.lit(100.0) * F.count_if("is_outlier") / F.count(F.lit(1))).alias("pct_removed"))


DROP_OUTLIERS_SQL = f"""
WITH v AS (SELECT source_file, line_no, site_name, solute, units, {sq.amount('amount')} AS value FROM chem_obs),
s AS (SELECT *, avg(value) OVER w AS mu, stddev_samp(value) OVER w AS sd FROM v WHERE value IS NOT NULL
      WINDOW w AS (PARTITION BY source_file, site_name, solute, units))
SELECT source_file, line_no, site_name, solute, units, value FROM s
WHERE sd IS NULL OR NOT (abs(value) > abs(mu) + 4 * sd)
"""


def apply_site_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Each written stream name with its canonical name and row count."""
    counts = chem(spark, folder).groupBy("site_name").agg(F.count(F.lit(1)).alias("n_rows"))
    al = site_aliases(spark, folder)
    out = counts.join(al, counts["site_name"] == al["old_name"], "left")
    return out.select("site_name", canonical_stream("site_name", "new_name").alias("stream_name"),
                      F.col("old_name").isNotNull().alias("matched"), "n_rows")


APPLY_SITE_SYNONYMS_SQL = f"""
SELECT c.site_name, COALESCE(sa.new_name, {sq.strip('c.site_name')}) AS stream_name,
       sa.old_name IS NOT NULL AS matched, count(*) AS n_rows
FROM chem_obs c LEFT JOIN site_aliases sa ON sa.old_name = c.site_name
GROUP BY ALL
"""


def parse_sample_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sample date text read in each file's declared day-month-year order."""
    rows = chem(spark, folder)
    fmt = file_formats(spark, folder)
    out = with_sample_date(rows.join(fmt, "source_file", "left"), "sample_date", "date_order", "date")
    return out.select("source_file", "line_no", "sample_date", "date_order", "date")


def unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the sample date texts that gave no date, with counts."""
    return (parse_sample_dates(spark, folder).where(F.col("date").isNull())
            .groupBy("source_file", "date_order", "sample_date").agg(F.count(F.lit(1)).alias("n_rows")))


PARSE_SAMPLE_DATES_SQL = f"""
SELECT c.source_file, c.line_no, c.sample_date, f.date_order, {sq.sample_date('c.sample_date', 'f.date_order')} AS date
FROM chem_obs c LEFT JOIN file_formats f ON f.source_file = c.source_file
"""


def safe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unit and analyte text made safe for column names."""
    rows = chem(spark, folder)
    units = (rows.where(F.col("units").isNotNull()).select(F.col("units").alias("text")).distinct()
             .select(F.lit("unit").alias("kind"), "text", unit_token("text").alias("token")))
    solutes = (rows.select(F.col("solute").alias("text")).distinct()
               .select(F.lit("solute").alias("kind"), "text", solute_token("text").alias("token")))
    return units.unionByName(solutes)


SAFE_TOKENS_SQL = """
SELECT DISTINCT 'unit' AS kind, units AS text, regexp_replace(units, '[/ -]', '_', 'g') AS token
FROM chem_obs WHERE units IS NOT NULL
UNION ALL
SELECT DISTINCT 'solute', solute, regexp_replace(solute, '[ +()/-]', '.', 'g') FROM chem_obs
"""


def fill_missing_lter(spark: SparkSession, folder: str) -> DataFrame:
    """Files with rows lacking a site group, the group taken from the file name, and row counts."""
    rows = chem(spark, folder).where(F.col("lter").isNull())
    return (rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_filled"))
            .select("source_file", site_group_from_file("source_file").alias("lter_filled"), "n_filled"))


FILL_MISSING_LTER_SQL = f"""
SELECT source_file, {sq.site_group('source_file')} AS lter_filled, count(*) AS n_filled
FROM chem_obs WHERE lter IS NULL GROUP BY source_file
"""


def value_quantiles(counts: DataFrame, keys: list[str], shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``v`` per ``keys`` from rows (keys, v, count), linear between order statistics.

    A value's rank comes from running counts over coarse bins of its magnitude and then inside its bin, so
    no task holds all values of a group.
    """
    size = F.floor((F.log2(F.abs("v")) + 1100) * 64)
    bins = counts.where("v IS NOT NULL").withColumn("bin", F.when(F.col("v") == 0, 0).otherwise(F.signum("v") * size).cast("long"))
    totals = bins.groupBy(*keys, "bin").agg(F.sum("count").alias("in_bin"))
    whole = Window.partitionBy(*keys)
    totals = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("bin").alias("_bin"), F.sum("in_bin").over(whole).alias("n"),
                           (F.sum("in_bin").over(whole.orderBy("bin")) - F.col("in_bin")).alias("before"))
    same = F.col("bin") == F.col("_bin")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    upto = F.col("before") + F.sum("count").over(Window.partitionBy(*keys, "bin").orderBy("v"))
    ranked = bins.join(totals, same).withColumn("upto", upto)

    def at(place: Column) -> Column:
        return F.max(F.when((place < F.col("upto")) & (place >= F.col("upto") - F.col("count")), F.col("v")))

    def quantile(share: float) -> Column:
        place = (F.col("n") - 1) * share
        low = at(F.floor(place))
        return low + (at(F.ceil(place)) - low) * F.max(place - F.floor(place))

    return ranked.groupBy(*keys).agg(*[quantile(share).alias(name) for name, share in shares.items()])


def profile_values(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of raw values per analyte name and unit, with exact quartiles."""
    keys = ["solute", "units"]
    counts = chem(spark, folder).groupBy(*keys, amount_value("amount").alias("v")).count()
    present = F.when(F.col("v").isNotNull(), F.col("count"))
    out = counts.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"), F.sum(F.when(F.col("v").isNull(), F.col("count")).otherwise(0)).alias("n_null"),
        F.min("v").alias("min"), F.max("v").alias("max"), (F.sum(F.col("v") * F.col("count")) / F.sum(present)).alias("mean"))
    quartiles = value_quantiles(counts, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quartiles = quartiles.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return out.join(quartiles, same, "left").select(*keys, "n_rows", "n_null", "min", "q1", "median", "q3", "max", "mean")


PROFILE_VALUES_SQL = f"""
SELECT solute, units, count(*) AS n_rows, count(*) - count(v) AS n_null, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max, avg(v) AS mean
FROM (SELECT *, {sq.amount('amount')} AS v FROM chem_obs) GROUP BY solute, units
"""


def drop_empty_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, analytes whose rows never carry any amount text (only NULL or blanks)."""
    rows = chem(spark, folder).withColumn("has", F.coalesce(strip("amount") != "", F.lit(False)))
    return (rows.groupBy("source_file", "solute")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("has").alias("any_value"))
            .where(~F.col("any_value")).drop("any_value"))


DROP_EMPTY_VARIABLES_SQL = f"""
SELECT source_file, solute, count(*) AS n_rows FROM chem_obs GROUP BY ALL
HAVING NOT bool_or(COALESCE({sq.strip('amount')} <> '', false))
"""


def file_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Format sheet versus delivered files: 'both', 'missing' (sheet only) or 'extra' (data only)."""
    sheet = read_table(spark, folder, "file_formats").select("source_file").distinct().withColumn("in_sheet", F.lit(True))
    data = chem(spark, folder).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    out = sheet.join(data, "source_file", "full_outer")
    status = (F.when(F.col("in_sheet") & F.col("n_rows").isNotNull(), "both")
              .when(F.col("in_sheet"), "missing").otherwise("extra"))
    return out.select("source_file", status.alias("status"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


FILE_RECONCILE_SQL = """
WITH sheet AS (SELECT DISTINCT source_file FROM file_formats),
data AS (SELECT source_file, count(*) AS n FROM chem_obs GROUP BY 1)
SELECT COALESCE(s.source_file, d.source_file) AS source_file,
       CASE WHEN s.source_file IS NOT NULL AND d.source_file IS NOT NULL THEN 'both'
            WHEN s.source_file IS NOT NULL THEN 'missing' ELSE 'extra' END AS status,
       COALESCE(d.n, 0) AS n_rows
FROM sheet s FULL OUTER JOIN data d ON s.source_file = d.source_file
"""


def files_per_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared date order, the files using it as one sorted '; '-joined string."""
    sheet = read_table(spark, folder, "file_formats")
    return (sheet.groupBy(F.coalesce("date_order", F.lit("UNKNOWN")).alias("date_order"))
            .agg(F.array_join(F.array_sort(F.collect_set("source_file")), "; ").alias("files"),
                 F.count_distinct("source_file").alias("n_files")))


FILES_PER_DATE_ORDER_SQL = """
SELECT COALESCE(date_order, 'UNKNOWN') AS date_order,
       string_agg(DISTINCT source_file, '; ' ORDER BY source_file) AS files, count(DISTINCT source_file) AS n_files
FROM file_formats GROUP BY 1
"""


def analyte_grouping(spark: SparkSession, folder: str) -> DataFrame:
    """Each standard variable with its report name and detection-limit lookup name."""
    v = read_table(spark, folder, "solute_aliases").select("variable").distinct()
    return v.select("variable", U.output_variable("variable").alias("output_variable"),
                    U.mdl_variable("variable").alias("mdl_variable"))


ANALYTE_GROUPING_SQL = """
SELECT DISTINCT variable, CASE WHEN variable IN ('PO4','SRP') THEN 'P' ELSE variable END AS output_variable,
       CASE WHEN variable = 'NO3' THEN 'NOx' ELSE variable END AS mdl_variable
FROM solute_aliases
"""


def display_variable_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each standard variable with its display spelling and the raw names that map to it."""
    al = read_table(spark, folder, "solute_aliases")
    return (al.groupBy("variable")
            .agg(F.array_join(F.array_sort(F.collect_set("raw_name")), "; ").alias("raw_names"))
            .select("variable", display_variable("variable").alias("display_name"), "raw_names"))
