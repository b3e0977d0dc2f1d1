"""Model jobs on one synthetic series the test builds: surface, daily estimates, flow-normalized
year means, residual-carrying estimates, block bootstrap, and report ratio rows."""

import datetime as dt
import math
import pathlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from rivulet.operators import wrtds as W
from rivulet.operators.wrtds_math import local_fit
from rivulet.plans import models as M


@pytest.fixture(scope="module")
def series(spark):
    rng = np.random.default_rng(11)
    start = dt.date(2001, 3, 1)
    n_days = 6 * 365 + 40
    dates = [start + dt.timedelta(days=k) for k in range(n_days)]
    doy = np.array([d.timetuple().tm_yday for d in dates])
    q = np.exp(0.8 * np.sin(2 * np.pi * doy / 365.25) + rng.normal(0, 0.3, n_days))
    q[17] = 0.0  # a zero flow day: raised to a small share of the mean flow
    discharge = pd.DataFrame({"lter": "TST", "stream_name": "Test Brook", "date": dates, "q_cms": q})
    picks = np.sort(rng.choice(np.arange(n_days), 150, replace=False))
    conc = np.exp(0.3 * np.log(np.maximum(q[picks], 1e-3)) + rng.normal(0, 0.3, len(picks)))
    mdl = 0.6
    chem = pd.DataFrame({"lter": "TST", "stream_name": "Test Brook", "variable": "NO3",
                         "date": [dates[k] for k in picks], "value_mgl": conc, "mdl_mgl": mdl,
                         "remarks": np.where(conc < mdl, "<", "")})
    samples, days = W.prepare_series(spark.createDataFrame(chem), spark.createDataFrame(discharge))
    samples, days = samples.cache(), days.cache()
    surface, meta = W.fit_surface(samples, days)
    surface, meta = surface.cache(), meta.cache()
    daily = W.daily_estimates(surface, meta, days).cache()
    return samples, days, surface, meta, daily


def test_surface_covers_the_grid(series):
    samples, days, surface, meta, _ = series
    m = meta.first()
    assert surface.count() == m["n_t"] * W.N_LOGQ
    assert surface.where(F.col("censored")).count() > 0
    assert surface.where(~F.col("se").between(0, 10) | F.col("conc_hat").isNull()).count() == 0


def test_daily_rows_and_flux_identity(series):
    _, days, _, _, daily = series
    assert daily.count() == days.count()
    bad = daily.where(F.abs(F.col("flux") - F.col("conc") * F.col("q") * 86.4) > 1e-9 * F.col("flux"))
    assert bad.count() == 0
    assert daily.where((F.col("fn_conc") <= 0) | F.col("fn_conc").isNull()).count() == 0


def test_slabs_of_a_short_record_share_one_copy_and_long_ones_are_dealt_out(series, monkeypatch):
    slabs = series[0].select(*W.KEY, F.floor("t").alias("slab")).distinct()
    years = sorted(r["slab"] for r in slabs.collect())
    whole = W.in_pieces(series[0], slabs)
    assert whole.rdd.getNumPartitions() >= 16 and [r["slabs"] for r in whole.collect()] == [years]
    monkeypatch.setattr(W, "PIECE_SAMPLES", 2 * series[0].count())
    pieces = [r["slabs"] for r in W.in_pieces(series[0], slabs).orderBy("piece").collect()]
    assert len(pieces) == (len(years) + 1) // 2 and sum(pieces, []) == years


def test_kalman_estimates_pass_through_uncensored_samples(series):
    samples, _, _, _, daily = series
    k = W.kalman_daily(daily, samples)
    assert k.count() == daily.count()
    s = samples.where("uncen").select(*W.KEY, "date", "y")
    j = k.join(s, W.KEY + ["date"])
    assert j.count() == s.count()
    assert j.where(F.abs(F.log("conc_kalman") - F.col("y")) > 1e-9).count() == 0
    assert k.where((F.col("conc_kalman") <= 0) | F.col("conc_kalman").isNull()).count() == 0


def test_residuals_are_carried_in_the_daily_pass_but_not_from_blanked_days(series):
    samples, days, surface, meta, daily = series
    apart = W.kalman_daily(daily, samples).select(*W.KEY, "date", F.col("conc_kalman").alias("apart"))
    both = W.daily_estimates(surface, meta, days, samples).join(apart, W.KEY + ["date"])
    assert both.count() == daily.count()
    assert both.where(F.abs(F.col("conc_kalman") / F.col("apart") - 1) > 1e-9).isEmpty()
    none_left = W.daily_estimates(surface, meta, days.withColumn("blanked", F.col("date") < "2100-01-01"), samples)
    assert none_left.where("blanked AND conc IS NULL AND fn_flux IS NULL AND conc_kalman IS NULL").count() == daily.count()


def test_blank_windows_null_the_estimates(spark, tmp_path):
    sheet = spark.createDataFrame(
        [("TST", "Test Brook", None, None, None, "2002-01-01", "2002-01-10"),
         ("TST", "Test Brook", "NH4", None, None, "2003-01-01", "2003-12-31"),
         ("TST", "Test Brook", "NO3", None, None, "NA", "2004-01-01")],
        "lter string, stream_name string, variable string, greater_than string, less_than string, "
        "blank_start string, blank_end string")
    sheet.write.parquet(str(tmp_path / "year_limits.parquet"))
    days = [dt.date(2001, 12, 31), dt.date(2002, 1, 1), dt.date(2002, 1, 10), dt.date(2002, 1, 11),
            dt.date(2003, 6, 1), dt.date(2004, 1, 1)]
    daily = spark.createDataFrame(
        [("TST__Test Brook", "NO3", d, 1.0, 0.1, 0.2, 1.2, 1.3, 1.1, 1.4) for d in days]
        + [("OTHER__River", "NO3", dt.date(2002, 1, 5), 1.0, 0.1, 0.2, 1.2, 1.3, 1.1, 1.4)],
        "stream_id string, variable string, date date, q double, yhat double, se double, conc double, flux double, "
        "fn_conc double, fn_flux double")
    from rivulet.plans.models import blank_estimates
    out = {(r["stream_id"], r["date"]): r for r in blank_estimates(spark, str(tmp_path), daily).collect()}
    assert len(out) == 7
    blanked = {k for k, r in out.items() if r["conc"] is None}
    assert blanked == {("TST__Test Brook", dt.date(2002, 1, 1)), ("TST__Test Brook", dt.date(2002, 1, 10))}
    r = out[("TST__Test Brook", dt.date(2002, 1, 1))]
    assert all(r[c] is None for c in ("yhat", "se", "conc", "flux", "fn_conc", "fn_flux")) and r["q"] == 1.0


def test_estimates_without_the_own_sample(series):
    samples = series[0]
    cv = W.leave_one_out(samples).toPandas().sort_values("date").reset_index(drop=True)
    assert len(cv) == samples.count()
    rows = samples.toPandas().sort_values("date").reset_index(drop=True)
    k = 40
    rest = rows.drop(index=k)
    alone, *_ = local_fit(rows["t"].to_numpy()[[k]], rows["lnq"].to_numpy()[[k]], rest["t"].to_numpy(), rest["lnq"].to_numpy(),
                          rest["y"].to_numpy(), rest["uncen"].to_numpy(bool), W.W_YEARS, W.W_LOGQ, W.W_SEASON, W.MIN_OBS,
                          W.MIN_UNCEN, W.GROWTH)
    assert math.isclose(cv["yhat"][k], alone[0], abs_tol=1e-6)


def test_a_failing_slab_is_marked(series):
    samples, days = series[0], series[1]
    broken = samples.withColumn("y", F.lit(float("nan")))
    marked, _ = W.fit_surface(broken, days, keep_going=True)
    rows = marked.select("i", "yhat").collect()
    assert all(r["i"] == W.FAILED_NODE for r in rows) and rows


def test_daily_estimates_read_once_are_not_stored_and_predictions_are_made_once(series, spark, sf001, monkeypatch):
    stored = []
    monkeypatch.setattr(M, "written", lambda frame, name: stored.append(name) or frame)
    f = M.fit_series(spark, sf001, *series[:2], keep_daily=False)
    assert M.error_stats(f).columns and M.bias(f).columns
    assert "daily" not in stored and stored.count("predictions") == 1
