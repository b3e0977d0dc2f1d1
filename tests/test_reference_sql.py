"""Each job compared with its reference SQL (run in DuckDB over the same tables)."""

import pytest
from pyspark.sql import types as T

from conftest import assert_same_rows, run_duckdb, to_pandas
from rivulet.plans import master_changes
from rivulet.plans import raw_chemistry as rc

CASES = [
    ("null_sentinels", rc.null_sentinels, rc.NULL_SENTINELS_SQL),
    ("malformed_numbers", rc.malformed_numbers, rc.MALFORMED_NUMBERS_SQL),
    ("standardize_solute_names", rc.standardize_solute_names, rc.STANDARDIZE_SOLUTE_NAMES_SQL),
    ("convert_to_micromolar", rc.convert_to_micromolar, rc.CONVERT_TO_MICROMOLAR_SQL),
    ("micromolar_to_mgl", rc.micromolar_to_mgl, rc.MICROMOLAR_TO_MGL_SQL),
    ("report_unit_conversion", rc.report_unit_conversion, rc.REPORT_UNIT_CONVERSION_SQL),
    ("dedupe_daily_mean", rc.dedupe_daily_mean, rc.DEDUPE_DAILY_MEAN_SQL),
    ("drop_outliers", rc.drop_outliers, rc.DROP_OUTLIERS_SQL),
    ("apply_site_synonyms", rc.apply_site_synonyms, rc.APPLY_SITE_SYNONYMS_SQL),
    ("parse_sample_dates", rc.parse_sample_dates, rc.PARSE_SAMPLE_DATES_SQL),
    ("safe_tokens", rc.safe_tokens, rc.SAFE_TOKENS_SQL),
    ("fill_missing_lter", rc.fill_missing_lter, rc.FILL_MISSING_LTER_SQL),
    ("profile_values", rc.profile_values, rc.PROFILE_VALUES_SQL),
    ("drop_empty_variables", rc.drop_empty_variables, rc.DROP_EMPTY_VARIABLES_SQL),
    ("file_reconcile", rc.file_reconcile, rc.FILE_RECONCILE_SQL),
    ("files_per_date_order", rc.files_per_date_order, rc.FILES_PER_DATE_ORDER_SQL),
    ("analyte_grouping", rc.analyte_grouping, rc.ANALYTE_GROUPING_SQL),
]


def _date_cols(df):
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    actual = to_pandas(df)
    expected = run_duckdb(folder, sql)
    assert_same_rows(actual, expected, date_cols=_date_cols(df))

from rivulet.plans import harmonize as hz

HARMONIZED = [
    ("harmonize_chemistry", hz.harmonize_chemistry, hz.HARMONIZE_CHEMISTRY_SQL),
    ("low_sample_streams", hz.low_sample_streams, hz.LOW_SAMPLE_STREAMS_SQL),
    ("highly_censored_streams", hz.highly_censored_streams, hz.HIGHLY_CENSORED_STREAMS_SQL),
    ("eligible_streams", hz.eligible_streams, hz.ELIGIBLE_STREAMS_SQL),
    ("crop_years", hz.crop_years, hz.CROP_YEARS_SQL),
    ("blank_periods", hz.blank_periods, hz.BLANK_PERIODS_SQL),
    ("series_limits", hz.series_limits, hz.SERIES_LIMITS_SQL),
    ("suppress_duplicate_analytes", hz.suppress_duplicate_analytes, hz.SUPPRESS_DUPLICATE_ANALYTES_SQL),
    ("monthly_chem_ratios", hz.monthly_chem_ratios, hz.MONTHLY_CHEM_RATIOS_SQL),
    ("export_wide_chemistry", hz.export_wide_chemistry, hz.EXPORT_WIDE_CHEMISTRY_SQL),
    ("daily_collapse_stream", hz.daily_collapse, hz.DAILY_COLLAPSE_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", HARMONIZED, ids=[c[0] for c in HARMONIZED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_harmonized_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    assert_same_rows(to_pandas(df), run_duckdb(folder, sql), date_cols=_date_cols(df))

from rivulet.plans import discharge as dq

from rivulet.streaming import chemistry as sch, discharge as sdq

STREAMS = [
    ("ingest_new_chemistry", sch.ingest_new_chemistry, hz.HARMONIZE_CHEMISTRY_SQL),
    ("daily_collapse_stream", sch.daily_collapse_stream, hz.DAILY_COLLAPSE_STREAM_SQL),
    ("ingest_new_discharge", sdq.ingest_new_discharge, dq.HARMONIZE_DISCHARGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", STREAMS, ids=[c[0] for c in STREAMS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    assert_same_rows(to_pandas(df), run_duckdb(folder, sql), date_cols=_date_cols(df))
