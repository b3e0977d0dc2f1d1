"""What the plans of the chemistry master must not do twice."""

from pyspark.sql import functions as F

from rivulet.plans import harmonize as hz
from rivulet.plans.discharge import harmonize_discharge
from rivulet.plans.sites import crop_to_limits


def test_filters_do_not_repeat_the_reading_of_texts(spark, sf001):
    plan = hz.converted_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(sample_date") == 1


def test_raw_rows_are_harmonized_once_below_a_join(spark, sf001):
    plan = crop_to_limits(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(sample_date") == 1


def test_eligibility_reads_a_stored_master(spark, sf001):
    plan = hz.eligible_streams(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract(sample_date" not in plan


def test_the_master_is_shuffled_once_for_repeats_and_once_by_series(spark, sf001):
    plan = hz.harmonize_chemistry(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_gauge_dates_are_read_once(spark, sf001):
    plan = harmonize_discharge(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("M/d/yyyy") == 1


def below_first_shuffle(frame) -> str:
    """The step whose rows the shuffle of raw rows takes."""
    lines = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    return lines[next(n for n, line in enumerate(lines) if "Exchange hashpartitioning" in line and "line_no" in line) + 1]


def test_repeats_are_looked_for_in_the_parts_of_a_shuffle(spark, sf001):
    assert "Aggregate" not in below_first_shuffle(hz.harmonize_chemistry(spark, sf001))


def test_some_variables_are_harmonized_as_in_the_whole_master(spark, sf001):
    some = hz.harmonize_chemistry(spark, sf001, ("NO3", "PO4"))
    whole = hz.harmonize_chemistry(spark, sf001).where(F.col("variable").isin("NO3", "PO4"))
    key = lambda row: tuple(map(str, row[:5]))
    some, whole = [sorted(df.withColumn("value", F.round("value", 9)).collect(), key=key) for df in (some, whole)]
    assert some and some == whole


def test_rows_of_unused_variables_are_not_shuffled(spark, sf001):
    for job in (hz.monthly_chem_ratios, hz.export_wide_chemistry):
        assert "LeftSemi" in below_first_shuffle(job(spark, sf001))
