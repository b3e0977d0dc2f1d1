"""Audits before a model run: rules that contradict each other, and where series lose their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import units as U
from rivulet.operators.joins import broadcast_if_small
from rivulet.plans import harmonize as hz
from rivulet.plans import sqlparts as sq
from rivulet.plans.discharge import HARMONIZE_DISCHARGE_SQL, harmonize_discharge
from rivulet.session import scratch_path
from rivulet.sources.files import export_all
from rivulet.sources.tables import read_table

STREAM = ["lter", "stream_name"]


def rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rules of the crop sheet that contradict or overlap each other, or can't take effect; one row per finding.

    Two rules of a stream meet if they are for one variable, or one is for all. Blank windows are dealt to the years
    they touch, so only windows that share a year are compared, and a pair is reported in its first common year.
    """
    sheet = read_table(spark, folder, "year_limits").distinct().withColumn("rule", F.monotonically_increasing_id()).checkpoint()
    rules = sheet.select("rule", *STREAM, "variable", hz.year_bound("greater_than").alias("lo"), hz.year_bound("less_than").alias("hi"),
                         hz.iso_date("blank_start").alias("b0"), hz.iso_date("blank_end").alias("b1"))
    no_years = F.coalesce(F.col("lo") > F.col("hi"), F.lit(False))

    def single(found: DataFrame, problem: str, low, high) -> DataFrame:
        return found.select(F.lit(problem).alias("problem"), *STREAM, F.col("variable").alias("variable_1"), F.lit(None).cast("string").alias("variable_2"),
                            low.cast("string").alias("low"), high.cast("string").alias("high"))

    def pairs(left: DataFrame, right: DataFrame, keys: list[str], meets, problem: str, low, high) -> DataFrame:
        left, right = left.alias("a"), right.alias("b")
        same = (F.col("a.variable") == F.col("b.variable")) | F.col("a.variable").isNull() | F.col("b.variable").isNull()
        on = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
        found = left.join(right, [*on, F.coalesce(same, F.lit(True)), meets])
        names = F.array_sort(F.array_compact(F.array("a.variable", "b.variable")))
        alone = F.size(names) < 2
        return found.select(F.lit(problem).alias("problem"), *[F.col(f"a.{k}").alias(k) for k in STREAM], F.when(~alone, F.get(names, F.lit(0))).alias("variable_1"),
                            F.when(alone, F.get(names, F.lit(0))).otherwise(F.get(names, F.lit(1))).alias("variable_2"), low.cast("string").alias("low"), high.cast("string").alias("high"))

    years = rules.where(~no_years)
    windows = rules.where("b0 <= b1").withColumn("year", F.explode(F.sequence(F.year("b0"), F.year("b1"))))
    first, last = F.greatest("a.b0", "b.b0"), F.least("a.b1", "b.b1")
    known = read_table(spark, folder, "sites").select(*STREAM)
    nothing = F.lit(None)
    return (single(rules.where(no_years), "no_years", F.col("hi"), F.col("lo"))
            .unionByName(single(rules.where("b0 > b1"), "reversed_window", F.col("b1"), F.col("b0")))
            .unionByName(single(rules.join(known, STREAM, "left_anti"), "unknown_stream", nothing, nothing))
            .unionByName(pairs(years.where("lo IS NOT NULL"), years.where("hi IS NOT NULL"), STREAM, F.col("a.lo") > F.col("b.hi"), "no_common_years", F.col("b.hi"), F.col("a.lo")))
            .unionByName(pairs(windows, windows, [*STREAM, "year"], (F.col("a.rule") < F.col("b.rule")) & (first <= last) & (F.col("a.year") == F.year(first)), "shared_window", first, last)))


RULE_CONFLICTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS id, lter, stream_name, variable, {hz.bound_sql('greater_than')} AS lo, {hz.bound_sql('less_than')} AS hi,
                  {hz.iso_sql('blank_start')} AS b0, {hz.iso_sql('blank_end')} AS b1 FROM (SELECT DISTINCT * FROM year_limits)),
p AS (SELECT a.lter, a.stream_name, a.lo AS lo1, a.hi AS hi1, b.lo AS lo2, b.hi AS hi2, a.b0 AS s1, a.b1 AS e1, b.b0 AS s2, b.b1 AS e2,
             CASE WHEN a.variable IS NULL OR b.variable IS NULL THEN NULL ELSE least(a.variable, b.variable) END AS variable_1,
             greatest(a.variable, b.variable) AS variable_2
      FROM r a JOIN r b ON a.id < b.id AND a.lter = b.lter AND a.stream_name = b.stream_name
       AND (a.variable = b.variable OR a.variable IS NULL OR b.variable IS NULL))
SELECT 'no_years' AS problem, lter, stream_name, variable AS variable_1, NULL AS variable_2, CAST(hi AS VARCHAR) AS low, CAST(lo AS VARCHAR) AS high FROM r WHERE lo > hi
UNION ALL SELECT 'reversed_window', lter, stream_name, variable, NULL, CAST(b1 AS VARCHAR), CAST(b0 AS VARCHAR) FROM r WHERE b0 > b1
UNION ALL SELECT 'unknown_stream', lter, stream_name, variable, NULL, NULL, NULL FROM r
  WHERE NOT EXISTS (SELECT 1 FROM sites s WHERE s.lter = r.lter AND s.stream_name = r.stream_name)
UNION ALL SELECT 'no_common_years', lter, stream_name, variable_1, variable_2, CAST(CASE WHEN lo1 > hi2 THEN hi2 ELSE hi1 END AS VARCHAR),
                 CAST(CASE WHEN lo1 > hi2 THEN lo1 ELSE lo2 END AS VARCHAR) FROM p
  WHERE (lo1 > hi2 OR lo2 > hi1) AND NOT COALESCE(lo1 > hi1, false) AND NOT COALESCE(lo2 > hi2, false)
UNION ALL SELECT 'shared_window', lter, stream_name, variable_1, variable_2, CAST(greatest(s1, s2) AS VARCHAR), CAST(least(e1, e2) AS VARCHAR) FROM p
  WHERE s1 <= e1 AND s2 <= e2 AND s1 <= e2 AND s2 <= e1
"""


def series_losses(spark: SparkSession, folder: str, reports: str | None = None) -> DataFrame:
    """Values of every stream and nutrient series after each wrangling stage, and the stage at which it is lost.

    Each value is marked with the stages that keep it, and all are counted in one grouped pass. The report is written
    below ``reports`` (default: a fresh scratch folder) as ``losses``, beside ``stages``: the series and values left after each stage.
    """
    master = hz.harmonize_chemistry(spark, folder)
    values = master.where(F.col("variable").isin(*U.MODEL_VARIABLES) & (F.col("units") == "uM")).groupBy(*hz.SERIES_KEY, "date").agg(F.avg("value").alias("um")).where("um >= 0")
    limits = sorted(set(U.MDL_COLUMNS.values()))
    sites = read_table(spark, folder, "sites").groupBy(*STREAM).agg(F.max(F.col("use_model") == "yes").alias("selected"), *[F.max(c).alias(c) for c in limits])
    record = harmonize_discharge(spark, folder).where("q_cms IS NOT NULL").groupBy(*STREAM).agg(F.min("date").alias("q0"), F.max("date").alias("q1"))
    values = hz.with_rules(values.join(broadcast_if_small(sites), STREAM, "left").join(record, STREAM, "left"), spark, folder)

    selected = F.coalesce("selected", F.lit(False))
    cropped = selected & hz.inside_limits()
    measured = cropped & F.coalesce((F.col("date") > F.col("q0")) & (F.col("date") < F.col("q1")), F.lit(False))
    censored = measured & F.coalesce(U.micromolar_to_mgl("um", "variable") < U.site_mdl("variable"), F.lit(False))
    marked = values.select(*hz.SERIES_KEY, selected.alias("selected"), cropped.alias("cropped"), measured.alias("measured"), censored.alias("censored"))
    counts = marked.withColumn("variable", U.output_variable("variable")).groupBy(*hz.SERIES_KEY).agg(F.count("*").alias("n_start"), F.count_if("selected").alias("n_selected"), F.count_if("cropped").alias("n_cropped"),
                                                F.count_if("measured").alias("n_flow"), F.count_if("censored").alias("n_censored"))
    lost = (F.when(F.col("n_selected") == 0, "selection").when(F.col("n_cropped") == 0, "year_limits").when(F.col("n_flow") == 0, "flow_record")
            .when(F.col("n_flow") < hz.MIN_SAMPLE_DAYS, "few_samples").when(F.col("n_censored") / F.col("n_flow") >= hz.CENSORED_SHARE, "censored"))
    path = reports or scratch_path(spark, "losses")
    export_all({"losses": counts.withColumn("lost_at", lost).drop("n_censored")}, path)
    losses = spark.read.parquet(f"{path.rstrip('/')}/losses")
    stages = ["n_start", "n_selected", "n_cropped", "n_flow"]
    left = losses.select(*STREAM, F.inline(F.array(*[F.struct(F.lit(k).alias("stage_no"), F.lit(c[2:]).alias("stage"), F.col(c).alias("n")) for k, c in enumerate(stages)])))
    export_all({"stages": left.groupBy("stage_no", "stage").agg(F.count_distinct(F.when(F.col("n") > 0, F.struct(*STREAM))).alias("n_streams"),
                                                              F.count_if(F.col("n") > 0).alias("n_series"), F.sum("n").alias("n_values"))}, path)
    return losses


SERIES_LOSSES_SQL = f"""WITH {sq.HARMONIZED_CTE},
lim AS (SELECT lter, stream_name, variable, {hz.bound_sql('greater_than')} AS lo, {hz.bound_sql('less_than')} AS hi FROM year_limits),
q AS (SELECT lter, stream_name, min(date) AS q0, max(date) AS q1 FROM ({HARMONIZE_DISCHARGE_SQL}) WHERE q_cms IS NOT NULL GROUP BY ALL),
s AS (SELECT lter, stream_name, COALESCE(bool_or(use_model = 'yes'), false) AS selected, max(mdl_nox_mgl) AS nox, max(mdl_nh4_mgl) AS nh4, max(mdl_po4_mgl) AS po4,
             max(mdl_si_mgl) AS si FROM sites GROUP BY ALL),
v AS (SELECT lter, stream_name, variable, date, avg(value) AS um FROM harmonized
      WHERE variable IN ('NO3','NOx','NH4','PO4','SRP','DSi') AND units = 'uM' GROUP BY ALL HAVING avg(value) >= 0),
k1 AS (SELECT v.*, q0, q1, COALESCE(s.selected, false) AS selected,
             um * (CASE WHEN variable IN ('NO3','NOx','NH4') THEN 14.0067 WHEN variable IN ('PO4','SRP') THEN 30.973762 ELSE 28.0855 END) / 1000
             < (CASE WHEN variable IN ('NO3','NOx') THEN nox WHEN variable = 'NH4' THEN nh4 WHEN variable IN ('PO4','SRP') THEN po4 ELSE si END) AS below
      FROM v LEFT JOIN s USING (lter, stream_name) LEFT JOIN q USING (lter, stream_name)),
k2 AS (SELECT k1.*, selected AND NOT EXISTS (SELECT 1 FROM lim l WHERE l.lter = k1.lter AND l.stream_name = k1.stream_name
         AND (l.variable IS NULL OR l.variable = k1.variable) AND (year(k1.date) < l.lo OR year(k1.date) > l.hi)) AS cropped FROM k1),
k3 AS (SELECT *, cropped AND COALESCE(date > q0 AND date < q1, false) AS measured FROM k2),
n AS (SELECT lter, stream_name, CASE WHEN variable IN ('PO4', 'SRP') THEN 'P' ELSE variable END AS variable, count(*) AS n_start, count(*) FILTER (WHERE selected) AS n_selected,
             count(*) FILTER (WHERE cropped) AS n_cropped, count(*) FILTER (WHERE measured) AS n_flow, count(*) FILTER (WHERE measured AND below) AS n_below FROM k3 GROUP BY ALL)
SELECT lter, stream_name, variable, n_start, n_selected, n_cropped, n_flow,
       CASE WHEN n_selected = 0 THEN 'selection' WHEN n_cropped = 0 THEN 'year_limits' WHEN n_flow = 0 THEN 'flow_record' WHEN n_flow < 45 THEN 'few_samples'
            WHEN n_below / n_flow >= 0.33 THEN 'censored' END AS lost_at FROM n
"""
