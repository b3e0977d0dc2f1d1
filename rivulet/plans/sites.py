"""Jobs over the site sheet: coordinates, seasons, key differences, drop audit, detection limits,
common keys across sources, discharge cropping, and the combined data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import units as U
from rivulet.functions.dates import parse_flow_date, season_label, with_sample_date
from rivulet.functions.numbers import amount_value, clean_flow, parse_number
from rivulet.operators.joins import broadcast_if_small
from rivulet.plans import discharge as dq
from rivulet.plans import harmonize as hz
from rivulet.plans import sqlparts as sq
from rivulet.plans.raw_chemistry import chem, file_formats, site_aliases, solute_aliases, with_stream, with_variable
from rivulet.sources.tables import read_table

STREAM = ["lter", "stream_name"]


def sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites")


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add lat / lon read from the sheet's text columns (NULL for blanks or codes such as NA)."""
    return df.withColumns({"lat": parse_number("latitude"), "lon": parse_number("longitude")})


def coordinate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Site coordinates parsed and flagged 'missing', 'out_of_range' or 'ok'."""
    s = with_coordinates(sites(spark, folder))
    status = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), "missing")
              .when((F.abs("lat") > 90) | (F.abs("lon") > 180), "out_of_range").otherwise("ok"))
    return s.select("site_id", "lat", "lon", status.alias("status"))


COORDINATE_CHECK_SQL = f"""
WITH s AS (SELECT site_id, {sq.number('latitude')} AS lat, {sq.number('longitude')} AS lon FROM sites)
SELECT site_id, lat, lon, CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
  WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range' ELSE 'ok' END AS status FROM s
"""


def season_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Hydrological season of every month for every site group."""
    groups = sites(spark, folder).select("lter").distinct()
    months = groups.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return months.select("lter", "month", season_label("lter", "month").alias("season"))


SEASON_LABELS_SQL = """
WITH g AS (SELECT DISTINCT lter FROM sites), m AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month)
SELECT lter, month, CASE
  WHEN lter = 'MCM' THEN CASE WHEN month = 12 THEN 'freshet' WHEN month = 1 THEN 'growing season' WHEN month = 2 THEN 'fall' ELSE 'winter' END
  WHEN lter = 'LUQ' THEN ''
  ELSE CASE WHEN month <= 3 THEN 'winter' WHEN month <= 6 THEN 'freshet' WHEN month <= 9 THEN 'growing season' ELSE 'fall' END END AS season
FROM g, m
"""


def chemistry_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (lter, stream_name) named by chemistry rows after synonym mapping."""
    return with_stream(chem(spark, folder), site_aliases(spark, folder)).select(*STREAM).distinct()


def site_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Streams only in the site sheet, or only in the chemistry rows."""
    a = sites(spark, folder).select(*STREAM).distinct()
    b = chemistry_streams(spark, folder)
    only_sites = a.join(b, STREAM, "left_anti").withColumn("side", F.lit("only_sites"))
    only_chem = b.join(a, STREAM, "left_anti").withColumn("side", F.lit("only_chemistry"))
    return only_sites.unionByName(only_chem)


SITE_KEY_DIFF_SQL = f"""WITH {sq.MAPPED_CHEM_CTE},
a AS (SELECT DISTINCT lter, stream_name FROM sites),
b AS (SELECT DISTINCT lter_filled AS lter, stream_name FROM mapped)
(SELECT *, 'only_sites' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL (SELECT *, 'only_chemistry' FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
"""


def usable_chemistry(spark: SparkSession, folder: str) -> DataFrame:
    """Chemistry rows with a standard analyte and a number, mapped to (lter, stream_name)."""
    rows = with_variable(with_stream(chem(spark, folder), site_aliases(spark, folder)), solute_aliases(spark, folder))
    return rows.where(amount_value("amount").isNotNull())


def drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For every site row, the stage at which it falls out before modelling."""
    s = sites(spark, folder)
    f = dq.flow(spark, folder)
    good_flow = f.where(parse_flow_date("obs_date").isNotNull() & clean_flow("flow").isNotNull()
                        & F.col("flow_unit").isin(*U.FLOW_FACTORS)).select("gage_file").distinct()
    chem_keys = usable_chemistry(spark, folder).select(*STREAM).distinct()
    out = (s.join(good_flow.withColumn("has_discharge", F.lit(True)), "gage_file", "left")
           .join(chem_keys.withColumn("has_chemistry", F.lit(True)), STREAM, "left"))
    selected = F.coalesce(F.col("use_model") == "yes", F.lit(False))
    has_d = F.coalesce(F.col("has_discharge"), F.lit(False))
    has_c = F.coalesce(F.col("has_chemistry"), F.lit(False))
    stage = (F.when(~selected, "not_selected").when(~has_d, "no_discharge").when(~has_c, "no_chemistry")
             .otherwise("kept"))
    return out.select("site_id", "lter", "stream_name", selected.alias("selected"), has_d.alias("has_discharge"),
                      has_c.alias("has_chemistry"), stage.alias("stage"))


def write_audit(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


DROP_AUDIT_SQL = f"""WITH {sq.MAPPED_CHEM_CTE},
g AS (SELECT DISTINCT gage_file FROM flow_obs WHERE {sq.flow_date('obs_date')} IS NOT NULL AND flow IS NOT NULL
      AND NOT isnan(flow) AND flow <> -999999 AND flow_unit IN ('cms','cfs','Ls','cmd')),
c AS (SELECT DISTINCT lter_filled AS lter, stream_name FROM mapped WHERE variable IS NOT NULL AND value IS NOT NULL),
a AS (SELECT s.site_id, s.lter, s.stream_name, COALESCE(s.use_model = 'yes', false) AS selected,
             g.gage_file IS NOT NULL AS has_discharge, c.lter IS NOT NULL AS has_chemistry
      FROM sites s LEFT JOIN g ON g.gage_file = s.gage_file LEFT JOIN c ON c.lter = s.lter AND c.stream_name = s.stream_name)
SELECT *, CASE WHEN NOT selected THEN 'not_selected' WHEN NOT has_discharge THEN 'no_discharge'
               WHEN NOT has_chemistry THEN 'no_chemistry' ELSE 'kept' END AS stage FROM a
"""


def detection_limit_flags(spark: SparkSession, folder: str) -> DataFrame:
    """mg/L nutrient rows at a site, flagged '<' when below the site's detection limit."""
    rows = usable_chemistry(spark, folder).where((F.col("units") == "mg/L") & F.col("variable").isin(*U.MODEL_VARIABLES))
    s = broadcast_if_small(sites(spark, folder).select(
        F.col("site_id"), F.col("lter").alias("s_lter"), F.col("stream_name").alias("s_stream"),
        *sorted(set(U.MDL_COLUMNS.values()))))
    j = rows.join(s, (rows["lter"] == s["s_lter"]) & (rows["stream_name"] == s["s_stream"]))
    j = j.withColumns({"value": amount_value("amount"), "mdl": U.site_mdl("variable")})
    remark = F.when(F.col("mdl").isNotNull() & (F.col("value") < F.col("mdl")), "<").otherwise("")
    return j.select("source_file", "line_no", "site_id", "variable", "value", "mdl", remark.alias("remark"))


DETECTION_LIMIT_FLAGS_SQL = f"""WITH {sq.MAPPED_CHEM_CTE},
j AS (SELECT m.source_file, m.line_no, s.site_id, m.variable, m.value,
        CASE WHEN m.variable IN ('NO3','NOx') THEN s.mdl_nox_mgl WHEN m.variable = 'NH4' THEN s.mdl_nh4_mgl
             WHEN m.variable IN ('PO4','SRP') THEN s.mdl_po4_mgl WHEN m.variable = 'DSi' THEN s.mdl_si_mgl END AS mdl
      FROM mapped m JOIN sites s ON s.lter = m.lter_filled AND s.stream_name = m.stream_name
      WHERE m.units = 'mg/L' AND m.variable IN ('NO3','NOx','NH4','PO4','SRP','DSi') AND m.value IS NOT NULL)
SELECT *, CASE WHEN mdl IS NOT NULL AND value < mdl THEN '<' ELSE '' END AS remark FROM j
"""


def common_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Streams present in all three model sources: selected sites, discharge and chemistry."""
    chosen = sites(spark, folder).where(F.col("use_model") == "yes").select(*STREAM)
    disc = dq.harmonize_discharge(spark, folder).where(F.col("q_cms").isNotNull()).select(*STREAM)
    chm = hz.harmonize_chemistry(spark, folder).select(*STREAM)
    return chosen.intersect(disc).intersect(chm)


COMMON_KEYS_SQL = f"""WITH {sq.HARMONIZED_CTE}, {sq.DISCHARGE_CTE}
SELECT lter, stream_name FROM sites WHERE use_model = 'yes'
INTERSECT SELECT lter, stream_name FROM discharge WHERE q_cms IS NOT NULL
INTERSECT SELECT lter, stream_name FROM harmonized
"""


def crop_to_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge days inside the discharge window of at least one chemistry series of the stream.

    A semi join on the stream with a range condition: each discharge day is kept once however
    many windows hold it, and the windows (one row per series) are small enough to broadcast.
    """
    disc = dq.harmonize_discharge(spark, folder)
    lim = hz.series_limits(spark, folder).select(F.col("lter").alias("l_lter"), F.col("stream_name").alias("l_stream"),
                                                 "disc_start", "disc_end")
    cond = ((disc["lter"] == lim["l_lter"]) & (disc["stream_name"] == lim["l_stream"])
            & (disc["date"] >= lim["disc_start"]) & (disc["date"] <= lim["disc_end"]))
    return disc.join(lim, cond, "left_semi")


CROP_TO_LIMITS_SQL = f"""WITH {sq.HARMONIZED_CTE}, {sq.DISCHARGE_CTE},
lim AS (SELECT lter, stream_name, CAST(min(date) - INTERVAL 366 DAY AS DATE) AS s, CAST(max(date) + INTERVAL 91 DAY AS DATE) AS e
        FROM harmonized GROUP BY lter, stream_name, variable)
SELECT d.* FROM discharge d WHERE EXISTS (SELECT 1 FROM lim l WHERE l.lter = d.lter AND l.stream_name = d.stream_name
                                          AND d.date BETWEEN l.s AND l.e)
"""


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality findings with counts over raw rows: dates, site groups, units, flows."""
    rows = with_sample_date(chem(spark, folder).join(file_formats(spark, folder), "source_file", "left"),
                            "sample_date", "date_order", "date")
    chem_checks = [("unparsed_sample_date", F.col("date").isNull()),
                   ("missing_lter", F.col("lter").isNull()),
                   ("missing_units", F.col("units").isNull())]
    return dq._stack_checks(rows, "source_file", chem_checks).unionByName(dq.quality_checks_flow(dq.flow(spark, folder)))


QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT c.*, {sq.sample_date('c.sample_date', 'f.date_order')} AS d FROM chem_obs c
           LEFT JOIN file_formats f ON f.source_file = c.source_file)
SELECT 'unparsed_sample_date' AS check_name, source_file AS item, count(*) AS n_rows FROM c WHERE d IS NULL GROUP BY 2
UNION ALL SELECT 'missing_lter', source_file, count(*) FROM chem_obs WHERE lter IS NULL GROUP BY 2
UNION ALL SELECT 'missing_units', source_file, count(*) FROM chem_obs WHERE units IS NULL GROUP BY 2
UNION ALL SELECT 'unparsed_flow_date', gage_file, count(*) FROM flow_obs WHERE {sq.flow_date('obs_date')} IS NULL GROUP BY 2
UNION ALL SELECT 'negative_flow', gage_file, count(*) FROM flow_obs WHERE flow < 0 GROUP BY 2
UNION ALL SELECT 'unknown_flow_unit', gage_file, count(*) FROM flow_obs
          WHERE flow_unit IS NULL OR flow_unit NOT IN ('cms','cfs','Ls','cmd') GROUP BY 2
"""
