"""Daily discharge: the master in m3/s per stream and day, and jobs built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.dates import dec_year, hydro_day, parse_flow_date, period_rule, period_year, water_year
from rivulet.functions.numbers import clean_flow, safe_divide, with_settled
from rivulet.functions.units import FLOW_FACTORS, to_cms
from rivulet.operators.joins import broadcast_if_small
from rivulet.plans import sqlparts as sq
from rivulet.sources.tables import read_table

STREAM = ["lter", "stream_name"]
# Gaps longer than this many days make a record unsuitable for interpolation.
LONG_GAP_DAYS = 365


def flow(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_obs")


def clean_negative_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Each gauge row with the negative-value policy applied."""
    return flow(spark, folder).select("gage_file", "obs_date", "flow", clean_flow("flow").alias("flow_clean"))


CLEAN_NEGATIVE_FLOW_SQL = """
SELECT gage_file, obs_date, flow,
       CASE WHEN flow IS NULL OR isnan(flow) OR flow = -999999 THEN NULL WHEN flow < 0 THEN 0 ELSE flow END AS flow_clean
FROM flow_obs
"""


def flow_to_cms(spark: SparkSession, folder: str) -> DataFrame:
    """Each gauge row converted to m3/s by its unit code (negatives converted unchanged)."""
    return flow(spark, folder).select("gage_file", "obs_date", "flow_unit", "flow",
                                      to_cms("flow", "flow_unit").alias("q_cms"))


FLOW_TO_CMS_SQL = """
SELECT gage_file, obs_date, flow_unit, flow,
       CASE WHEN NOT isnan(flow) THEN flow * (CASE flow_unit WHEN 'cms' THEN 1.0 WHEN 'cfs' THEN 0.0283
            WHEN 'Ls' THEN 0.001 WHEN 'cmd' THEN 1.15741e-5 END) END AS q_cms
FROM flow_obs
"""


def gauge_days(rows: DataFrame) -> DataFrame:
    """Mean converted flow per (gauge file, day) over all rows, re-reports included."""
    rows = with_settled(rows.select("gage_file", "obs_date", to_cms(clean_flow("flow"), "flow_unit").alias("q")),
                        "date", parse_flow_date("obs_date"))
    return (rows.where(F.col("date").isNotNull())
            .groupBy("gage_file", "date").agg(F.sum("q").alias("q_sum"), F.count("q").alias("q_n")))


def attach_streams(days: DataFrame, sites: DataFrame) -> DataFrame:
    """Fan gauge days out to every stream whose site row names the gauge (many-to-many)."""
    s = broadcast_if_small(sites.where(F.col("gage_file").isNotNull()).select("lter", "stream_name", "gage_file"))
    out = days.join(s, "gage_file", "inner")
    return out.select("lter", "stream_name", "gage_file", "date",
                      (F.col("q_sum") / F.when(F.col("q_n") > 0, F.col("q_n"))).alias("q_cms"))


def harmonize_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily discharge master: one row per (lter, stream_name, date) with the gauge's mean m3/s.

    Flow rows are aggregated per (gauge, day) before the fan-out to streams, so the shuffle
    carries one row per gauge day and the sites sheet joins by broadcast.
    """
    return attach_streams(gauge_days(flow(spark, folder)), read_table(spark, folder, "sites"))


HARMONIZE_DISCHARGE_SQL = f"WITH {sq.DISCHARGE_CTE}\nSELECT * FROM discharge"


def flow_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge rows with unparsed dates, negative flows and unknown units, counted per gauge file."""
    return quality_checks_flow(flow(spark, folder))


def quality_checks_flow(rows: DataFrame) -> DataFrame:
    checks = [
        ("unparsed_flow_date", parse_flow_date("obs_date").isNull()),
        ("negative_flow", F.coalesce(F.col("flow") < 0, F.lit(False))),
        ("unknown_flow_unit", ~F.col("flow_unit").isin(*FLOW_FACTORS) | F.col("flow_unit").isNull()),
    ]
    return _stack_checks(rows, "gage_file", checks)


def _stack_checks(rows: DataFrame, item: str, checks) -> DataFrame:
    """Count rows per item for several named predicates in one pass, one output row per hit."""
    agg = rows.groupBy(F.col(item).alias("item")).agg(
        *[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks])
    names = [name for name, _ in checks]
    long = agg.unpivot("item", names, "check_name", "n_rows")
    return long.where(F.col("n_rows") > 0).select("check_name", "item", "n_rows")


def write_discharge_master(df: DataFrame, path: str) -> None:
    """Write the daily discharge master as Parquet partitioned by site group."""
    df.write.mode("overwrite").partitionBy("lter").parquet(path)


# ---------------------------------------------------------------------------------------------
def measured_days(master: DataFrame) -> DataFrame:
    return master.where(F.col("q_cms").isNotNull())


def fill_daily(measured: DataFrame, keys=STREAM, date: str = "date", value: str = "q_cms") -> DataFrame:
    """Linear gap filling of a daily series between its first and last measured day.

    Each measured day looks ahead to the next measured day of its stream (one window, bounded by
    the days of one stream's record) and emits itself plus the interpolated days up to it, so no
    calendar table has to be joined back.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    nxt = measured.select(*keys, date, value,
                          F.lead(date).over(w).alias("_d1"), F.lead(value).over(w).alias("_q1"))
    span = F.coalesce(F.datediff("_d1", date), F.lit(1))
    rows = nxt.withColumn("_k", F.explode(F.sequence(F.lit(0), span - 1)))
    q = F.when(F.col("_k") == 0, F.col(value)).otherwise(
        F.col(value) + (F.col("_q1") - F.col(value)) * F.col("_k") / span)
    return rows.select(*keys, F.date_add(date, F.col("_k")).alias(date), q.alias(value),
                       F.when(F.col("_k") == 0, F.lit("measured")).otherwise(F.lit("interpolated")).alias("indicate"))


def gap_fill_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each stream's daily discharge completed between its first and last measured day."""
    return fill_daily(measured_days(harmonize_discharge(spark, folder)))


# Gap filling stated with a generated calendar and nearest measured neighbours.
GAP_FILL_CTE = """
m AS (SELECT lter, stream_name, date, q_cms FROM discharge WHERE q_cms IS NOT NULL),
lim AS (SELECT lter, stream_name, min(date) AS d0, max(date) AS d1 FROM m GROUP BY ALL),
cal AS (SELECT lter, stream_name, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM lim),
j AS (SELECT c.lter, c.stream_name, c.date, m.q_cms FROM cal c LEFT JOIN m USING (lter, stream_name, date)),
w AS (SELECT *,
        last_value(CASE WHEN q_cms IS NOT NULL THEN date END IGNORE NULLS) OVER back AS pd,
        last_value(q_cms IGNORE NULLS) OVER back AS pq,
        first_value(CASE WHEN q_cms IS NOT NULL THEN date END IGNORE NULLS) OVER fwd AS nd,
        first_value(q_cms IGNORE NULLS) OVER fwd AS nq
      FROM j
      WINDOW back AS (PARTITION BY lter, stream_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             fwd AS (PARTITION BY lter, stream_name ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT lter, stream_name, date,
         CASE WHEN q_cms IS NOT NULL THEN q_cms ELSE pq + (nq - pq) * (date - pd) / (nd - pd) END AS q_cms,
         CASE WHEN q_cms IS NOT NULL THEN 'measured' ELSE 'interpolated' END AS indicate
  FROM w)"""

GAP_FILL_DAILY_SQL = f"WITH {sq.DISCHARGE_CTE}, {GAP_FILL_CTE}\nSELECT * FROM filled"


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge gaps longer than a year per stream."""
    m = measured_days(harmonize_discharge(spark, folder))
    w = Window.partitionBy(*STREAM).orderBy("date")
    g = m.select(*STREAM, "date", F.lead("date").over(w).alias("next"))
    g = g.withColumn("gap_days", F.datediff("next", "date") - 1).where(F.col("gap_days") > LONG_GAP_DAYS)
    return g.select(*STREAM, F.date_add("date", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
                    F.col("gap_days").cast("int").alias("gap_days"))


GAP_REPORT_SQL = f"""WITH {sq.DISCHARGE_CTE},
m AS (SELECT lter, stream_name, date, lead(date) OVER (PARTITION BY lter, stream_name ORDER BY date) AS nxt
      FROM discharge WHERE q_cms IS NOT NULL)
SELECT lter, stream_name, CAST(date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(nxt - date - 1 AS INTEGER) AS gap_days
FROM m WHERE nxt - date - 1 > 365
"""


def period_of_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Each discharge day with its stream's period-of-analysis year (water year; MCM: Dec-Jan)."""
    m = harmonize_discharge(spark, folder)
    start, length = period_rule(F.col("lter"))
    in_period, pa_year = period_year(F.col("date"), start, length)
    return m.select(*STREAM, "date", in_period.alias("in_period"), pa_year.alias("pa_year"))


PERIOD_OF_ANALYSIS_SQL = f"""WITH {sq.DISCHARGE_CTE},
r AS (SELECT *, CASE WHEN lter = 'MCM' THEN 12 ELSE 10 END AS st, CASE WHEN lter = 'MCM' THEN 2 ELSE 12 END AS len FROM discharge)
SELECT lter, stream_name, date, ((month(date) - st + 12) % 12) < len AS in_period,
       CASE WHEN ((month(date) - st + 12) % 12) < len THEN
         CAST((CASE WHEN month(date) >= st THEN year(date) ELSE year(date) - 1 END) + (st - 1 + len - 1) // 12 AS INTEGER) END AS pa_year
FROM r
"""


def monthly_discharge_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean discharge and runoff depth (mm/day) per stream from gap-filled daily flow."""
    sites = read_table(spark, folder, "sites")
    filled = fill_daily(measured_days(attach_streams(gauge_days(flow(spark, folder)), sites)))
    g = filled.groupBy(*STREAM, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("indicate") == "measured").alias("n_measured"),
        F.avg("q_cms").alias("mean_q_cms"))
    area = broadcast_if_small(sites.select(F.col("lter").alias("a_lter"), F.col("stream_name").alias("a_stream"),
                                           "drain_sqkm"))
    g = g.join(area, (g["lter"] == area["a_lter"]) & (g["stream_name"] == area["a_stream"]), "left")
    return g.select(*STREAM, "year", "month", "n_days", "n_measured", "mean_q_cms",
                    safe_divide(F.col("mean_q_cms") * 86.4, "drain_sqkm").alias("runoff_mm_day"))


MONTHLY_DISCHARGE_YIELD_SQL = f"""WITH {sq.DISCHARGE_CTE}, {GAP_FILL_CTE}
SELECT f.lter, f.stream_name, CAST(year(f.date) AS INTEGER) AS year, CAST(month(f.date) AS INTEGER) AS month,
       count(*) AS n_days, count(*) FILTER (WHERE f.indicate = 'measured') AS n_measured, avg(f.q_cms) AS mean_q_cms,
       CASE WHEN any_value(s.drain_sqkm) <> 0 THEN avg(f.q_cms) * 86.4 / any_value(s.drain_sqkm) END AS runoff_mm_day
FROM filled f LEFT JOIN sites s ON s.lter = f.lter AND s.stream_name = f.stream_name
GROUP BY f.lter, f.stream_name, year(f.date), month(f.date)
"""


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar and hydrological parts of every distinct gauge day."""
    d = flow(spark, folder).select(parse_flow_date("obs_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return d.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                    F.dayofyear("date").alias("day_of_year"), water_year("date").alias("water_year"),
                    hydro_day("date").alias("hydro_day"), dec_year("date").alias("dec_year"))


DATE_PARTS_SQL = f"""
WITH d AS (SELECT DISTINCT {sq.flow_date('obs_date')} AS date FROM flow_obs)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year,
       CAST(date - make_date(CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) - 1, 10, 1) + 1 AS INTEGER) AS hydro_day,
       year(date) + (dayofyear(date) - 0.5) / dayofyear(make_date(CAST(year(date) AS INTEGER), 12, 31)) AS dec_year
FROM d WHERE date IS NOT NULL
"""


def shared_gage_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Gauge files serving several streams and the rows the many-to-many join produces for each."""
    sites = read_table(spark, folder, "sites").where(F.col("gage_file").isNotNull())
    shared = sites.groupBy("gage_file").agg(F.count(F.lit(1)).alias("n_streams")).where(F.col("n_streams") >= 2)
    counts = flow(spark, folder).groupBy("gage_file").agg(F.count(F.lit(1)).alias("n_flow_rows"))
    out = shared.join(counts, "gage_file", "left").withColumn("n_flow_rows", F.coalesce("n_flow_rows", F.lit(0)))
    return out.select("gage_file", "n_streams", "n_flow_rows", (F.col("n_flow_rows") * F.col("n_streams")).alias("n_joined_rows"))


SHARED_GAGE_FANOUT_SQL = """
WITH s AS (SELECT gage_file, count(*) AS n_streams FROM sites WHERE gage_file IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
f AS (SELECT gage_file, count(*) AS n FROM flow_obs GROUP BY 1)
SELECT s.gage_file, s.n_streams, COALESCE(f.n, 0) AS n_flow_rows, COALESCE(f.n, 0) * s.n_streams AS n_joined_rows
FROM s LEFT JOIN f ON f.gage_file = s.gage_file
"""


def first_match_site(spark: SparkSession, folder: str) -> DataFrame:
    """For each gauge file in the discharge data, the site row naming it with the smallest site_id."""
    gauges = flow(spark, folder).select("gage_file").distinct()
    sites = read_table(spark, folder, "sites").where(F.col("gage_file").isNotNull())
    first = sites.groupBy(F.col("gage_file").alias("g")).agg(
        F.min_by(F.struct("site_id", "lter", "stream_name", "flow_unit"), F.col("site_id")).alias("m"))
    out = gauges.join(broadcast_if_small(first), gauges["gage_file"] == first["g"], "left")
    return out.select("gage_file", "m.site_id", "m.lter", "m.stream_name", "m.flow_unit")


FIRST_MATCH_SITE_SQL = """
WITH g AS (SELECT DISTINCT gage_file FROM flow_obs),
s AS (SELECT *, row_number() OVER (PARTITION BY gage_file ORDER BY site_id) AS rn FROM sites WHERE gage_file IS NOT NULL)
SELECT g.gage_file, s.site_id, s.lter, s.stream_name, s.flow_unit FROM g LEFT JOIN s ON s.gage_file = g.gage_file AND s.rn = 1
"""
