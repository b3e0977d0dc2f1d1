"""Model jobs per stream and nutrient: surface, daily, flow-normalized and residual-carrying
estimates, goodness of fit, flux bias, annual and monthly results, trends, bootstrap blocks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.dates import dec_year, period_rule, period_year
from rivulet.functions import units as U
from rivulet.functions.numbers import safe_divide
from rivulet.operators import wrtds as W
from rivulet.plans import harmonize as hz
from rivulet.plans.model_inputs import build_inputs
from rivulet.sources.tables import written

KEY = W.KEY
KG_DAY_TO_MKG_YEAR = 365.25 / 1e6
# share of a period's days that need an estimate for the period to count in annual results
COMPLETE_SHARE = 0.9


@dataclass
class Fit:
    samples: DataFrame
    days: DataFrame
    surface: DataFrame
    meta: DataFrame
    daily: DataFrame

    @cached_property
    def predictions(self) -> DataFrame:
        """``_sample_predictions``, made once for all statistics on them."""
        return written(_sample_predictions(self), "predictions")


def prepared_series(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Model samples and days of every eligible series."""
    inputs = build_inputs(spark, folder)
    return W.prepare_series(inputs.chemistry, inputs.discharge)


def sample_outcomes(samples: DataFrame) -> DataFrame:
    """Per series its sample counts and 'ok', or why it can't be fitted ('few_obs', 'few_uncensored')."""
    c = samples.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_samples"), F.count_if("uncen").alias("n_uncensored"))
    return c.withColumn("outcome", F.when(F.col("n_samples") < W.MIN_OBS, "few_obs")
                        .when(F.col("n_uncensored") < W.MIN_UNCEN, "few_uncensored").otherwise("ok"))


def fit_series(spark: SparkSession, folder: str, samples: DataFrame, days: DataFrame, keep_going: bool = False,
               keep_daily: bool = True) -> Fit:
    """Fit the series with enough samples.  With ``keep_going`` those whose fit fails are left out.

    The daily estimates are by far the largest table; a job that reads them once need not store them (``keep_daily``).
    """
    fit_keys = sample_outcomes(samples).where(F.col("outcome") == "ok").select(*KEY)
    samples = written(samples.join(fit_keys, KEY, "left_semi"), "samples")
    days = written(days.join(samples.select(*KEY).distinct(), KEY, "left_semi"), "days")
    surface, meta = W.fit_surface(samples, days, keep_going=keep_going)
    surface = written(surface, "surface")
    if keep_going:
        failed = surface.where(F.col("i") == W.FAILED_NODE).select(*KEY).distinct()
        surface, samples, days, meta = [t.join(failed, KEY, "left_anti") for t in (surface, samples, days, meta)]
    daily = W.daily_estimates(surface, meta, mark_blanked(spark, folder, days), samples)
    return Fit(samples, days, surface, meta, written(daily, "daily") if keep_daily else daily)


def fit(spark: SparkSession, folder: str, keep_daily: bool = True) -> Fit:
    return fit_series(spark, folder, *prepared_series(spark, folder), keep_daily=keep_daily)


def with_stream(df: DataFrame) -> DataFrame:
    """Site group and stream name, split from the stream identifier."""
    return df.withColumns({"lter": F.substring_index("stream_id", "__", 1),
                           "stream_name": F.expr("substr(stream_id, instr(stream_id, '__') + 2)")})


def mark_blanked(spark: SparkSession, folder: str, days: DataFrame) -> DataFrame:
    """Days of series with ``blanked``: whether they lie inside the stream's blank windows of the crop sheet.

    A window applies to one variable or, with no variable, to all; both ends must be dates.  PO4 and
    SRP in the sheet both mean the modelled phosphorus series.
    The sheet is folded to one broadcast row per stream, so no daily row fans out.
    """
    lim = hz.limits_per_stream(spark, folder)
    lim = lim.select(F.concat("l_lter", F.lit("__"), "l_stream").alias("b_sid"), "rules")
    d = days.join(lim, days["stream_id"] == lim["b_sid"], "left")
    hit = F.exists(F.coalesce(F.col("rules"), F.array()), lambda r: (
        (r["variable"].isNull() | (U.output_variable(r["variable"]) == F.col("variable")))
        & r["b0"].isNotNull() & r["b1"].isNotNull() & (F.col("date") >= r["b0"]) & (F.col("date") <= r["b1"])))
    return d.select(*days.columns, hit.alias("blanked"))


def blank_estimates(spark: SparkSession, folder: str, daily: DataFrame) -> DataFrame:
    """Daily estimates set to NULL on the days that ``mark_blanked`` marks."""
    d, estimates = mark_blanked(spark, folder, daily), ["yhat", "se", "conc", "flux", "fn_conc", "fn_flux"]
    return d.select(*KEY, "date", "q", *[F.when(~F.col("blanked"), F.col(c)).alias(c) for c in estimates], "blanked")


def blank_period_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily estimates of every fitted series, NULL and marked inside the blank windows of the crop sheet."""
    return with_stream(fit(spark, folder, keep_daily=False).daily).select(
        "lter", "stream_name", "variable", "date", F.col("q").alias("q_cms"), F.col("conc").alias("conc_mgl"),
        F.col("flux").alias("flux_kg_day"), F.col("fn_conc").alias("fn_conc_mgl"), F.col("fn_flux").alias("fn_flux_kg_day"),
        "blanked")


def regression_surface(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted grid per series: node time and ln Q, estimate, standard error, concentration."""
    f = fit(spark, folder, keep_daily=False)
    s = f.surface.join(f.meta, KEY)
    return s.select(*KEY, "i", "j", (F.col("t_lo") + F.col("i") * W.T_STEP).alias("t"),
                    (F.col("lq_lo") + F.col("j") * F.col("lq_step")).alias("log_q"), "yhat", "se", "conc_hat", "censored")


def censored_node_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Grid nodes whose window holds censored samples, solved by the left-censored likelihood."""
    return regression_surface(spark, folder).where(F.col("censored"))


def daily_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily concentration (mg/L) and flux (kg/day) with standard error per fitted series."""
    return fit(spark, folder, keep_daily=False).daily.select(*KEY, "date", "q", "yhat", "se", "conc", "flux")


def flow_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Flow-normalized daily concentration and flux (same calendar day, eleven years either side)."""
    return fit(spark, folder, keep_daily=False).daily.select(*KEY, "date", "conc", "fn_conc", "flux", "fn_flux")


def kalman(f: Fit) -> DataFrame:
    return f.daily.select(*KEY, "date", "q", "conc_kalman", "flux_kalman")


def kalman_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Residual-carrying daily concentration and flux per fitted series."""
    return kalman(fit(spark, folder, keep_daily=False))


def fit_regression_models(spark: SparkSession, folder: str) -> DataFrame:
    """All daily model results per fitted series: base, flow-normalized and residual-carrying."""
    return _with_kalman(fit(spark, folder, keep_daily=False))


def fit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """One diary row per series: 'ok', or why it was not fitted ('few_obs', 'few_uncensored')."""
    return sample_outcomes(prepared_series(spark, folder)[0])


def _sample_predictions(f: Fit) -> DataFrame:
    """Samples with base and residual-carrying estimates that were made without the sample itself.

    Samples on blanked days are left out.
    """
    d = W.leave_one_out(f.samples).join(f.daily.where("yhat IS NOT NULL").select(*KEY, "date"), KEY + ["date"], "left_semi")
    d = d.withColumn("conc", F.exp(F.col("yhat") + F.col("se") * F.col("se") / 2))
    s = f.samples.groupBy(*KEY, "date").agg(F.avg("y").alias("y"), F.min(F.col("uncen").cast("int")).alias("unc"),
                                              F.first("q").alias("q"), F.first("lnq").alias("lnq"),
                                              F.avg("conc").alias("obs"))
    s = s.join(d, KEY + ["date"])
    s = s.withColumns({"z": safe_divide(F.col("y") - F.col("yhat"), "se"), "dn": F.unix_date("date")})
    w = Window.partitionBy(*KEY).orderBy("date")
    s = s.withColumns({"za": F.lag("z").over(w), "a": F.lag("dn").over(w), "zb": F.lead("z").over(w), "b": F.lead("dn").over(w)})
    r = F.lit(W.RHO)
    ta, tb = F.col("dn") - F.col("a"), F.col("b") - F.col("dn")
    both = F.col("za").isNotNull() & F.col("zb").isNotNull()
    m = (F.when(both, (F.pow(r, ta) * (1 - F.pow(r, 2 * tb)) * F.col("za") + F.pow(r, tb) * (1 - F.pow(r, 2 * ta)) * F.col("zb"))
                / (1 - F.pow(r, 2 * (ta + tb))))
         .when(F.col("za").isNotNull(), F.pow(r, ta) * F.col("za")).when(F.col("zb").isNotNull(), F.pow(r, tb) * F.col("zb"))
         .otherwise(F.lit(0.0)))
    return s.withColumn("yk", F.col("yhat") + F.col("se") * m)


def _fit_stats(df: DataFrame, pred: str, prefix: str) -> list:
    y, p = F.col("y"), F.col(pred)
    lf, pf = y + F.col("lnq"), p + F.col("lnq")
    n = F.count(F.lit(1))
    return [
        (1 - safe_divide(F.sum((y - p) ** 2), F.sum(y * y) - F.sum(y) ** 2 / n)).alias(f"{prefix}rsq_log_conc"),
        (1 - safe_divide(F.sum((lf - pf) ** 2), F.sum(lf * lf) - F.sum(lf) ** 2 / n)).alias(f"{prefix}rsq_log_flux"),
        F.sqrt(F.avg((y - p) ** 2)).alias(f"{prefix}rmse"),
        (100 * F.sqrt(F.exp(F.avg((y - p) ** 2)) - 1)).alias(f"{prefix}sep_pct"),
    ]


def error_stats(f: Fit) -> DataFrame:
    s = f.predictions.where(F.col("unc") == 1)
    return s.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_uncensored"), *_fit_stats(s, "yhat", ""),
                               *_fit_stats(s, "yk", "kalman_"))


def error_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Goodness of fit of the base and residual-carrying models per series (uncensored samples)."""
    return error_stats(fit(spark, folder))


def bias(f: Fit) -> DataFrame:
    s = f.predictions
    est = F.col("conc") * F.col("q")
    low = F.when(F.col("unc") == 1, F.col("obs")).otherwise(F.lit(0.0)) * F.col("q")
    high = F.col("obs") * F.col("q")
    g = s.groupBy(*KEY).agg(F.sum(est).alias("e"), F.sum(low).alias("lo"), F.sum(high).alias("hi"))
    g = g.withColumns({"bias_low": safe_divide(F.col("e") - F.col("hi"), "e"), "bias_high": safe_divide(F.col("e") - F.col("lo"), "e")})
    return g.select(*KEY, "bias_low", "bias_high", ((F.col("bias_low") + F.col("bias_high")) / 2).alias("flux_bias"))


def flux_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Flux bias statistic per series, with bounds from censored samples at zero or at the limit."""
    return bias(fit(spark, folder))


def _with_kalman(f: Fit) -> DataFrame:
    return f.daily.drop("blanked")


def annual(f: Fit, complete_share: float = COMPLETE_SHARE) -> DataFrame:
    """Means per period of analysis with estimates on at least ``complete_share`` of its days (0: any)."""
    d = _with_kalman(f).withColumn("lter", F.substring_index("stream_id", "__", 1))
    start, length = period_rule(F.col("lter"))
    in_p, pa_year = period_year(F.col("date"), start, length)
    d = d.withColumns({"pa_year": pa_year, "in_p": in_p, "_len": length}).where(F.col("in_p"))
    g = d.groupBy(*KEY, "pa_year").agg(
        F.count("conc").alias("n_days"), F.first("_len").alias("_len"), F.avg("q").alias("q_cms"),
        F.avg("conc").alias("conc_mgl"), F.avg("fn_conc").alias("fn_conc_mgl"), F.avg("conc_kalman").alias("kalman_conc_mgl"),
        (F.avg("flux") * KG_DAY_TO_MKG_YEAR).alias("flux_10_6kg_yr"), (F.avg("fn_flux") * KG_DAY_TO_MKG_YEAR).alias("fn_flux_10_6kg_yr"),
        (F.avg("flux_kalman") * KG_DAY_TO_MKG_YEAR).alias("kalman_flux_10_6kg_yr"))
    return g.where(F.col("n_days") >= F.col("_len") * 30.4 * complete_share).drop("_len")


def annual_results(spark: SparkSession, folder: str) -> DataFrame:
    """Annual means over each stream's period of analysis, base, flow-normalized and Kalman."""
    return annual(fit(spark, folder, keep_daily=False))


def monthly(f: Fit) -> DataFrame:
    d = _with_kalman(f)
    g = d.groupBy(*KEY, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("conc").alias("n_days"), F.avg(dec_year("date")).alias("dec_year"), F.avg("q").alias("q_cms"),
        F.avg("conc").alias("conc_mgl"), F.avg("fn_conc").alias("fn_conc_mgl"), F.avg("conc_kalman").alias("kalman_conc_mgl"),
        (F.avg("flux") * KG_DAY_TO_MKG_YEAR).alias("flux_10_6kg_yr"), (F.avg("fn_flux") * KG_DAY_TO_MKG_YEAR).alias("fn_flux_10_6kg_yr"),
        (F.avg("flux_kalman") * KG_DAY_TO_MKG_YEAR).alias("kalman_flux_10_6kg_yr"))
    return g


def monthly_results(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means with day counts and decimal year per series."""
    return monthly(fit(spark, folder, keep_daily=False))


TREND_STEP_YEARS = 5


def trends(ann: DataFrame) -> DataFrame:
    """Flow-normalized change between year points (first year, every five years, last year)."""
    b = ann.groupBy(*KEY).agg(F.min("pa_year").alias("y0"), F.max("pa_year").alias("y1"))
    a = ann.join(b, KEY).where(((F.col("pa_year") - F.col("y0")) % TREND_STEP_YEARS == 0) | (F.col("pa_year") == F.col("y1")))
    a = a.select(*KEY, "pa_year", "fn_conc_mgl", "fn_flux_10_6kg_yr")
    x = a.select(*KEY, F.col("pa_year").alias("year1"), F.col("fn_conc_mgl").alias("c1"), F.col("fn_flux_10_6kg_yr").alias("f1"))
    y = a.select(*KEY, F.col("pa_year").alias("year2"), F.col("fn_conc_mgl").alias("c2"), F.col("fn_flux_10_6kg_yr").alias("f2"))
    p = x.join(y, KEY).where(F.col("year2") > F.col("year1"))
    yrs = F.col("year2") - F.col("year1")
    return p.select(*KEY, "year1", "year2",
                    (F.col("c2") - F.col("c1")).alias("conc_change_mgl"), (100 * (F.col("c2") - F.col("c1")) / F.col("c1")).alias("conc_change_pct"),
                    ((F.col("c2") - F.col("c1")) / yrs).alias("conc_slope_mgl_yr"),
                    (F.col("f2") - F.col("f1")).alias("flux_change_10_6kg_yr"), (100 * (F.col("f2") - F.col("f1")) / F.col("f1")).alias("flux_change_pct"),
                    ((F.col("f2") - F.col("f1")) / yrs).alias("flux_slope_10_6kg_yr_yr"))


def fn_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Change and percent change of flow-normalized concentration and flux between year pairs."""
    return trends(written(annual(fit(spark, folder, keep_daily=False)), "annual"))
