import os

from pyspark.sql import functions as F

from rivulet.functions.numbers import parse_number
from rivulet.functions.units import report_weight, site_mdl
from rivulet.operators.wrtds import KEY, prepare_series
from rivulet.plans.model_inputs import build_inputs


def test_series_are_eligible_and_have_their_own_discharge_window(spark):
    inputs = build_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    series = inputs.chemistry.groupBy("lter", "stream_name", "variable").agg(F.count("*").alias("n"), F.countDistinct("date").alias("days")).collect()
    assert series and all(r["n"] == r["days"] >= 45 for r in series)
    assert {r["variable"] for r in series} <= {"NO3", "NOx", "NH4", "P", "DSi"}
    samples, days = prepare_series(inputs.chemistry, inputs.discharge)
    record = samples.groupBy(*KEY).agg(F.min("date").alias("a"), F.max("date").alias("b"))
    assert days.join(record, KEY).where("date < date_sub(a, 500) OR date > date_add(b, 200)").count() == 0


def test_zero_below_the_limit_is_a_censored_sample(spark):
    rows = [("L", "s", "P", f"2001-01-0{i}", v, 0.01, r) for i, (v, r) in enumerate([(0.0, "<"), (0.5, "")], 1)]
    chemistry = spark.createDataFrame(rows, "lter string, stream_name string, variable string, date string, value_mgl double, mdl_mgl double, remarks string").withColumn("date", F.to_date("date"))
    discharge = spark.sql("SELECT 'L' lter, 's' stream_name, explode(sequence(date'1999-01-01', date'2003-01-01')) date, 2.0D q_cms")
    samples, days = prepare_series(chemistry, discharge)
    assert sorted((r["conc"], r["uncen"]) for r in samples.collect()) == [(0.01, False), (0.5, True)]
    assert days.agg(F.min("date").cast("string"), F.max("date").cast("string")).first()[:] == ("2000-01-01", "2001-04-03")


def test_phosphorus_has_a_weight_and_overflow_is_no_number(spark):
    row = spark.sql("SELECT 'P' v, '1e400' t, ' 1e3 ' u, 0.5D mdl_nox_mgl, 0.1D mdl_po4_mgl, 0.2D mdl_nh4_mgl, 0.3D mdl_si_mgl")
    assert row.select(report_weight("v"), site_mdl("v"), parse_number("t"), parse_number("u")).first()[:] == (30.9, 0.1, None, 1000.0)
