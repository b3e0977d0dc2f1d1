"""Shared DuckDB SQL fragments used to write the reference SQL of the jobs.

The reference SQL states each job's result independently of the Spark code; the tests run it in
DuckDB over the same tables and compare.
"""

STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
NUMBER_RE = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(c: str) -> str:
    t = STRIP.format(c=c)
    return (f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def amount(c: str) -> str:
    n = number(c)
    return f"(CASE WHEN {n} <> -9999 THEN {n} END)"


def strip(c: str) -> str:
    return STRIP.format(c=c)


def site_group(c: str) -> str:
    return f"split_part({c}, '_', 1)"


def valid_date(y: str, m: str, d: str) -> str:
    """make_date guarded against impossible days."""
    return (f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
            f"AND {d} <= day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END)")


def sample_date(text: str, order: str) -> str:
    """Mixed-order sample date text, as a DuckDB expression."""
    day = f"regexp_extract({strip(text)}, '^([^ T]*)', 1)"
    parts = f"string_split_regex({day}, '[-/_]')"

    def part(i):
        return f"(CASE WHEN regexp_full_match({parts}[{i}], '[0-9]+') THEN TRY_CAST({parts}[{i}] AS INTEGER) END)"

    def plen(i):
        return f"length({parts}[{i}])"

    y_raw = f"(CASE WHEN {order} = 'ymd' THEN {part(1)} WHEN {order} IN ('mdy','dmy') THEN {part(3)} END)"
    y_len = f"(CASE WHEN {order} = 'ymd' THEN {plen(1)} ELSE {plen(3)} END)"
    m = (f"(CASE WHEN {order} = 'ymd' THEN {part(2)} WHEN {order} = 'mdy' THEN {part(1)} "
         f"WHEN {order} = 'dmy' THEN {part(2)} END)")
    d = (f"(CASE WHEN {order} = 'ymd' THEN {part(3)} WHEN {order} = 'mdy' THEN {part(2)} "
         f"WHEN {order} = 'dmy' THEN {part(1)} END)")
    y = f"(CASE WHEN {y_len} <= 2 THEN (CASE WHEN {y_raw} >= 24 THEN {y_raw} + 1900 ELSE {y_raw} + 2000 END) ELSE {y_raw} END)"
    return f"(CASE WHEN len({parts}) = 3 THEN {valid_date(y, m, d)} END)"


def flow_date(text: str) -> str:
    iso = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})$'"
    us = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"

    def g(p, i):
        return f"TRY_CAST(regexp_extract({text}, {p}, {i}) AS INTEGER)"

    return (f"(CASE WHEN regexp_matches({text}, {iso}) THEN {valid_date(g(iso, 1), g(iso, 2), g(iso, 3))} "
            f"WHEN regexp_matches({text}, {us}) THEN {valid_date(g(us, 3), g(us, 1), g(us, 2))} END)")


def flow_cms(flow: str, unit: str) -> str:
    clean = (f"(CASE WHEN {flow} IS NULL OR isnan({flow}) OR {flow} = -999999 THEN NULL "
             f"WHEN {flow} < 0 THEN 0 ELSE {flow} END)")
    factor = (f"(CASE {unit} WHEN 'cms' THEN 1.0 WHEN 'cfs' THEN 0.0283 WHEN 'Ls' THEN 0.001 "
              f"WHEN 'cmd' THEN 1.15741e-5 END)")
    return f"({clean} * {factor})"


# Chemistry rows with canonical stream, filled site group, and standard variable (NULL if none).
MAPPED_CHEM_CTE = f"""
mapped AS (
  SELECT c.*, COALESCE(sa.new_name, {strip('c.site_name')}) AS stream_name,
         COALESCE(c.lter, {site_group('c.source_file')}) AS lter_filled,
         a.variable, a.priority AS alias_priority, {amount('c.amount')} AS value
  FROM chem_obs c
  LEFT JOIN site_aliases sa ON sa.old_name = c.site_name
  LEFT JOIN solute_aliases a ON a.raw_name = c.solute
)"""

# The harmonized chemistry master (see rivulet.plans.harmonize.harmonize_chemistry).
HARMONIZED_CTE = f"""
raw AS (SELECT DISTINCT * FROM chem_obs),
mapped AS (
  SELECT c.source_file, COALESCE(c.lter, {site_group('c.source_file')}) AS lter,
         COALESCE(sa.new_name, {strip('c.site_name')}) AS stream_name,
         {sample_date('c.sample_date', 'f.date_order')} AS date,
         a.variable, a.priority AS ap, r.priority AS up, r.target_unit AS units,
         {amount('c.amount')} * r.factor AS value
  FROM raw c
  LEFT JOIN site_aliases sa ON sa.old_name = c.site_name
  JOIN solute_aliases a ON a.raw_name = c.solute
  JOIN unit_rules r ON r.variable = a.variable AND r.source_unit IS NOT DISTINCT FROM c.units
  LEFT JOIN file_formats f ON f.source_file = c.source_file
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY source_file, lter, stream_name, date, variable ORDER BY ap, up) AS rk
  FROM mapped WHERE value IS NOT NULL AND date IS NOT NULL
),
daily AS (
  SELECT source_file, lter, stream_name, date, variable, min(units) AS units, avg(value) AS value
  FROM ranked WHERE rk = 1 GROUP BY ALL
),
stats AS (
  SELECT *, avg(value) OVER w AS mu, stddev_samp(value) OVER w AS sd
  FROM daily WINDOW w AS (PARTITION BY source_file, lter, stream_name, variable)
),
harmonized AS (
  SELECT source_file, lter, stream_name, date, variable, units, value FROM stats
  WHERE sd IS NULL OR NOT (abs(value) > abs(mu) + 4 * sd)
)"""

# The daily discharge master (see rivulet.plans.discharge.harmonize_discharge).
DISCHARGE_CTE = f"""
flow_rows AS (
  SELECT gage_file, {flow_date('obs_date')} AS date, {flow_cms('flow', 'flow_unit')} AS q
  FROM flow_obs
),
discharge AS (
  SELECT s.lter, s.stream_name, s.gage_file, f.date, avg(f.q) AS q_cms
  FROM flow_rows f JOIN sites s ON s.gage_file = f.gage_file
  WHERE f.date IS NOT NULL
  GROUP BY s.lter, s.stream_name, s.gage_file, f.date
)"""
