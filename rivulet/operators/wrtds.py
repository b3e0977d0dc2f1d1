"""Weighted regressions on time, discharge and season (WRTDS) as Spark plans.

Per series (stream_id, variable) a grid of estimation nodes spans the record: time in steps of
1/16 year, 14 levels of ln Q.  Each node is fitted from the series' samples with tricube weights
in time (half-window 7 years, widened near the ends of the sample record), ln Q (2) and season
(0.5 year); windows grow by 10 % until at least 45 samples and 45 uncensored samples carry weight.

Work split:
* Spark cuts each series' grid into one-year slabs of nodes and joins the series' record to
  them (a window may grow over the whole record, so each slab sees all of it; a series
  holds at most one sample per day, so this is bounded by the calendar, not by the data size);
  slabs of short records share one copy, those of long ones are dealt out to many tasks;
* a grouped pandas function finds each node's window, the kernel weights
  and the weighted least-squares solution with numpy, and solves nodes whose window holds a
  censored sample by the left-censored likelihood;
* daily and flow-normalized estimates interpolate one series' grid at its days in a cogrouped
  pandas function: a group is one series' grid and calendar, bounded by the record length;
* the residual-carrying (Kalman) estimates are made in the same function, so no day is shuffled again for them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.dates import dec_year
from rivulet.operators.wrtds_math import bilinear, local_fit, mills
from rivulet.session import ship_package

KEY = ["stream_id", "variable"]
W_YEARS, W_LOGQ, W_SEASON = 7.0, 2.0, 0.5
MIN_OBS, MIN_UNCEN = 45, 45
GROWTH = 1.1
T_STEP = 1.0 / 16.0
N_LOGQ = 14
WINDOW_SIDE = 11              # years either side for flow normalization
RHO = 0.9                     # day-to-day correlation of standardized residuals (Kalman variant)


def prepare_series(chemistry: DataFrame, discharge: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model samples and model days.

    samples: stream_id, variable, date, t, lnq, q, y (ln of value, or of the limit when censored),
             uncen, conc (mg/L, the limit when censored)
    days:    stream_id, variable, date, t, lnq, q (zero flows raised to 0.1 % of the stream's mean
             flow), from 366 days before the series' first sample to 91 days after its last
    """
    sid = F.concat(F.col("lter"), F.lit("__"), F.col("stream_name"))
    w = Window.partitionBy("stream_id")
    days = discharge.select(sid.alias("stream_id"), "date", F.col("q_cms").alias("q"))
    days = days.withColumn("_mq", F.avg("q").over(w))
    days = days.withColumn("q", F.when(F.col("q") > 0, F.col("q")).otherwise(F.col("_mq") * 0.001)).drop("_mq")
    days = days.where(F.col("q") > 0).select("stream_id", "date", dec_year("date").alias("t"), F.log("q").alias("lnq"), "q")
    cens = F.col("remarks") == "<"
    conc = F.when(cens, F.col("mdl_mgl")).otherwise(F.col("value_mgl"))
    s = chemistry.select(sid.alias("stream_id"), "variable", "date", conc.alias("conc"), (~cens).alias("uncen"))
    s = s.where("conc > 0")
    record = s.groupBy(*KEY).agg(F.date_sub(F.min("date"), 366).alias("first"), F.date_add(F.max("date"), 91).alias("last"))
    days = days.join(record, "stream_id").where("date BETWEEN first AND last").select(*KEY, "date", "t", "lnq", "q")
    s = s.join(days, [*KEY, "date"]).select(*KEY, "date", "t", "lnq", "q", F.log("conc").alias("y"), "uncen", "conc")
    return s, days


def grid_meta(samples: DataFrame, days: DataFrame) -> DataFrame:
    """Grid extent per series: time from the floor of the first to the ceiling of the last day,
    ln Q from 0.05 below the smallest to 0.05 above the largest daily flow."""
    d = days.groupBy(*KEY).agg(F.floor(F.min("t")).alias("t_lo"), F.ceil(F.max("t")).alias("t_hi"),
                                       (F.min("lnq") - 0.05).alias("lq_lo"), (F.max("lnq") + 0.05).alias("lq_hi"))
    keys = samples.select(*KEY).distinct()
    m = keys.join(d, KEY)
    return m.select(*KEY, F.col("t_lo").cast("double").alias("t_lo"),
                    ((F.col("t_hi") - F.col("t_lo")) * 16 + 1).cast("int").alias("n_t"), "lq_lo",
                    ((F.col("lq_hi") - F.col("lq_lo")) / (N_LOGQ - 1)).alias("lq_step"))


SLAB_STEPS = 16               # time nodes per slab: one year of the grid per task
NODE_SAMPLE_CELLS = 1_000_000  # nodes x samples fitted at once inside a task
PIECE_SAMPLES = 20_000        # samples x slabs that one row of work holds
FAILED_NODE = -1              # time node of the row that stands for a slab whose fit failed


def _needed(uncen: np.ndarray, min_obs: int, min_uncen: int, spare: int = 0, times: np.ndarray | None = None) -> tuple[int, int]:
    """The sample counts a window must reach: no more than the record holds beyond ``spare`` samples."""
    times = np.ones(len(uncen), dtype=int) if times is None else times
    return max(min(min_obs, int(times.sum()) - spare), 1), max(min(min_uncen, int(times[uncen].sum()) - spare), 1)


def fit_nodes(slab, ts: np.ndarray, qs: np.ndarray, y: np.ndarray, uncen: np.ndarray, min_obs: int, min_uncen: int,
              times: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Fit the time nodes i_lo..i_hi of a slab (all ln Q levels) from one record, whose samples count ``times`` times."""
    i = np.arange(max(int(slab["i_lo"]), 0), min(int(slab["i_hi"]), int(slab["n_t"]) - 1) + 1)
    ii, jj = np.repeat(i, N_LOGQ), np.tile(np.arange(N_LOGQ), len(i))
    tn, qn = float(slab["t_lo"]) + ii * T_STEP, float(slab["lq_lo"]) + jj * float(slab["lq_step"])
    # nodes in chunks so the (nodes x samples) work arrays stay small for dense records
    step = max(1, NODE_SAMPLE_CELLS // max(len(ts), 1))
    # a sample exactly half a year from a node has no weight there, so short records can't count on it
    sure = (ts / T_STEP) % 1 != 0
    need = _needed(uncen[sure], min_obs, min_uncen, times=None if times is None else times[sure])
    parts = [local_fit(tn[a:a + step], qn[a:a + step], ts, qs, y, uncen, W_YEARS, W_LOGQ, W_SEASON,
                       *need, GROWTH, times=times) for a in range(0, len(tn), step)]
    yhat, se, cens, fitted = (np.concatenate([p[k] for p in parts]) for k in range(4))
    return {"i": ii[fitted].astype("int32"), "j": jj[fitted].astype("int32"), "yhat": yhat[fitted], "se": se[fitted], "censored": cens[fitted]}


def _columns(row: pd.Series) -> tuple[np.ndarray, ...]:
    """The record in a row of ``in_pieces``: t, lnq, y and uncen."""
    return *[np.asarray(row[c], dtype=float) for c in ("t", "lnq", "y")], np.asarray(row["uncen"], dtype=bool)


def _slab_fitter(min_obs: int, min_uncen: int, keep_going: bool):
    """A grouped function fitting the nodes of some slabs of one series."""
    failed = {"i": [FAILED_NODE], "j": [0], "yhat": [np.nan], "se": [np.nan], "censored": [False]}

    def fit_slab(slab, record) -> dict:
        if not keep_going:
            return fit_nodes(slab, *record, min_obs, min_uncen)
        try:
            nodes = fit_nodes(slab, *record, min_obs, min_uncen)
            return nodes if np.isfinite(nodes["yhat"]).all() else failed
        except (ValueError, ArithmeticError, np.linalg.LinAlgError):
            return failed

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        record = _columns(row)
        parts = [pd.DataFrame(fit_slab(slab, record)) for slab in row["slabs"]]
        return pd.concat(parts, ignore_index=True).assign(**{k: row[k] for k in KEY})[[*KEY, *parts[0].columns]]

    return fit


NODE_SCHEMA = "i int, j int, yhat double, se double, censored boolean"


def _with_conc(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("conc_hat", F.exp(F.col("yhat") + F.col("se") * F.col("se") / 2))


def fit_slabs(samples: DataFrame, slabs: DataFrame, min_obs: int = MIN_OBS, min_uncen: int = MIN_UNCEN, keep_going: bool = False) -> DataFrame:
    """Fit the nodes of the given slabs: rows of grid extents with a time-node range i_lo..i_hi.

    ``min_obs`` and ``min_uncen`` are the sample counts a window must reach; a record with fewer is used whole.
    With ``keep_going`` a slab whose fit fails or is not finite gives one row with i = FAILED_NODE instead of an error.
    Output: stream_id, variable, i, j, yhat, se, censored, conc_hat.
    """
    ship_package(samples.sparkSession)
    work = in_pieces(samples, slabs.select(*KEY, F.struct("i_lo", "i_hi", "n_t", "t_lo", "lq_lo", "lq_step").alias("slab")))
    schema = "stream_id string, variable string, " + NODE_SCHEMA
    return _with_conc(work.groupBy(*KEY, "piece").applyInPandas(_slab_fitter(min_obs, min_uncen, keep_going), schema))


def in_pieces(samples: DataFrame, slabs: DataFrame) -> DataFrame:
    """Rows of a series' record and some of its slabs (``slab``, gathered as ``slabs``), numbered by ``piece``.

    A piece holds at least one slab and otherwise about ``PIECE_SAMPLES`` samples times slabs: a short record
    travels once for all its slabs, a long one is shared out among tasks.
    """
    record = series_records(samples).select(*KEY, *[F.col(f"record.{c}").alias(c) for c in ("date", "t", "lnq", "y", "uncen")])
    work = slabs.groupBy(*KEY).agg(F.array_sort(F.collect_list("slab")).alias("all")).join(record, KEY)
    held = F.greatest(F.lit(1), F.floor(PIECE_SAMPLES / F.size("t"))).cast("int")
    work = work.withColumn("held", held).withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.size("all") - 1) / F.col("held")).cast("int"))))
    work = work.withColumn("slabs", F.slice("all", F.col("piece") * F.col("held") + 1, F.col("held"))).drop("all", "held")
    return spread(work, *KEY, "piece")


def spread(work: DataFrame, *keys: str) -> DataFrame:
    """Deal rows that stand for much work out to all cores; by their few bytes, adaptive execution would merge them."""
    spark = work.sparkSession
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return work.repartition(parts, *keys)


def series_records(samples: DataFrame) -> DataFrame:
    """One row per series: ``record``, its samples by date. A series has at most one a day, so the calendar bounds it."""
    return samples.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("date", "t", "lnq", "y", "uncen"))).alias("record"))


def fit_draws(samples: DataFrame, slabs: DataFrame, draws: DataFrame, min_obs: int = MIN_OBS, min_uncen: int = MIN_UNCEN, batch: int = 10) -> DataFrame:
    """Fit the slabs once per draw of a series' samples.

    ``draws`` has the series key, ``rep`` and ``times``: how often the draw holds each sample, by date. A task fits
    ``batch`` draws of one slab from one copy of the record. Output: as of ``fit_slabs``, and ``rep``.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        t, lnq, y, uncen = (np.asarray(row[k]) for k in ("t", "lnq", "y", "uncen"))
        parts = []
        for draw in row["draws"]:
            times = np.asarray(draw["times"])
            held = times > 0
            nodes = fit_nodes(row, t[held], lnq[held], y[held], uncen[held].astype(bool), min_obs, min_uncen, times[held])
            parts.append(pd.DataFrame({k: row[k] for k in KEY} | {"rep": draw["rep"]} | nodes))
        return pd.concat(parts, ignore_index=True)

    ship_package(samples.sparkSession)
    record = series_records(samples).select(*KEY, *[F.col(f"record.{c}").alias(c) for c in ("t", "lnq", "y", "uncen")])
    batches = draws.groupBy(*KEY, F.floor(F.col("rep") / batch).alias("batch")).agg(F.collect_list(F.struct("rep", "times")).alias("draws"))
    work = spread(slabs.join(batches, KEY).join(record, KEY), *KEY, "batch", "i_lo")
    return _with_conc(work.groupBy(*KEY, "batch", "i_lo").applyInPandas(fit, "stream_id string, variable string, rep int, " + NODE_SCHEMA))


def fit_surface(samples: DataFrame, days: DataFrame, min_obs: int = MIN_OBS,
                min_uncen: int = MIN_UNCEN, keep_going: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fitted grid per series: (surface rows i, j, yhat, se, censored, conc_hat; grid extents).

    Each series' grid is cut into slabs of one year of time nodes, and the series' whole record is
    joined to them (windows may grow over all of it, so no sample is left out).  A long, dense river
    becomes many tasks of a few years instead of one huge task.
    """
    meta = grid_meta(samples, days)
    slabs = meta.withColumn("i_lo", F.explode(F.sequence(F.lit(0), F.col("n_t") - 1, F.lit(SLAB_STEPS))))
    return fit_slabs(samples, slabs.withColumn("i_hi", F.col("i_lo") + SLAB_STEPS - 1), min_obs=min_obs,
                     min_uncen=min_uncen, keep_going=keep_going), meta


def _fit_without_own_sample(pdf: pd.DataFrame) -> pd.DataFrame:
    """Estimates at the samples of some years, each from all other samples of its series."""
    row = pdf.iloc[0]
    ts, qs, y, uncen = _columns(row)
    step = max(1, NODE_SAMPLE_CELLS // len(ts))
    need = _needed(uncen, MIN_OBS, MIN_UNCEN, spare=1)
    out = []
    for year in row["slabs"]:
        own = np.nonzero(np.floor(ts) == year)[0]
        for k in (own[a:a + step] for a in range(0, len(own), step)):
            yhat, se, _, fitted = local_fit(ts[k], qs[k], ts, qs, y, uncen, W_YEARS, W_LOGQ, W_SEASON, *need, GROWTH, left_out=k)
            out.append(pd.DataFrame({"date": np.asarray(row["date"])[k], "yhat": yhat, "se": se})[fitted])
    return pd.concat(out, ignore_index=True).assign(**{k: row[k] for k in KEY})[[*KEY, "date", "yhat", "se"]]


def leave_one_out(samples: DataFrame) -> DataFrame:
    """(stream_id, variable, date, yhat, se): each sample day estimated without its own sample."""
    ship_package(samples.sparkSession)
    work = in_pieces(samples, samples.select(*KEY, F.floor("t").alias("slab")).distinct())
    return work.groupBy(*KEY, "piece").applyInPandas(
        _fit_without_own_sample, "stream_id string, variable string, date date, yhat double, se double")


DAILY_SCHEMA = ("stream_id string, variable string, day int, q double, yhat double, se double, conc double, "
                "flux double, fn_conc double, fn_flux double, conc_kalman double, flux_kalman double, blanked boolean")


def _flow_normalized(conc: np.ndarray, day: np.ndarray, fi: np.ndarray, fj: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per day, the mean concentration and load at its time over the flows of the same calendar day in near years.

    29 February counts as the 28th. The estimate is linear between levels of ln Q, so the flows of a
    calendar day are first summed up as weights of the levels, and no day meets each near year's flow.
    """
    dates = day.astype("datetime64[D]")
    months = dates.astype("datetime64[M]")
    year = dates.astype("datetime64[Y]").astype(int)
    of_month = (dates - months).astype(int)
    month = months.astype(int) % 12
    of_month[(month == 1) & (of_month == 28)] = 27
    year -= year.min()
    n_years = int(year.max()) + 1
    cell = year * 372 + month * 31 + of_month
    fj = np.clip(fj, 0.0, N_LOGQ - 1.0)
    low = np.minimum(np.floor(fj).astype(int), N_LOGQ - 2)
    level = np.concatenate([cell * N_LOGQ + low, cell * N_LOGQ + low + 1])
    share = np.concatenate([1.0 - (fj - low), fj - low])
    near = (np.abs(np.subtract.outer(np.arange(n_years), np.arange(n_years))) <= WINDOW_SIDE).astype(float)

    def around(at: np.ndarray, weights: np.ndarray | None, width: int) -> np.ndarray:
        sums = np.bincount(at, weights=weights, minlength=n_years * 372 * width).reshape(n_years, -1)
        return (near @ sums).reshape(-1, width)[cell]

    i0 = np.minimum(np.floor(np.clip(fi, 0.0, len(conc) - 1.0)).astype(int), len(conc) - 2)
    ai = (np.clip(fi, 0.0, len(conc) - 1.0) - i0)[:, None]
    at_time = (1.0 - ai) * conc[i0] + ai * conc[i0 + 1]
    n = around(cell, None, 1)[:, 0]
    of_flows = [around(level, w, N_LOGQ) for w in (share, share * np.tile(q, 2))]
    return tuple(np.where(w > 0, w * at_time, 0.0).sum(axis=1) / n for w in of_flows)


def _daily_group(surface: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
    """All daily estimates of one series from its grid (numpy, one series); ``days`` also has its samples, as rows with ``y``."""
    samples, days = days[days["y"].notna()], days[days["q"].notna()].sort_values("day")
    if surface.empty or days.empty:
        return pd.DataFrame(columns=DAILY_SCHEMA_COLS)
    n_t, t_lo = int(surface["n_t"].iloc[0]), float(surface["t_lo"].iloc[0])
    lq_lo, lq_step = float(surface["lq_lo"].iloc[0]), float(surface["lq_step"].iloc[0])
    grids = {}
    for col in ("yhat", "se", "conc_hat"):
        g = np.full((n_t, N_LOGQ), np.nan)
        g[surface["i"].to_numpy(), surface["j"].to_numpy()] = surface[col].to_numpy()
        grids[col] = g
    fi = (days["t"].to_numpy() - t_lo) / T_STEP
    fj = (days["lnq"].to_numpy() - lq_lo) / lq_step
    q = days["q"].to_numpy()
    conc = bilinear(grids["conc_hat"], fi, fj)
    fn_c, fn_f = _flow_normalized(grids["conc_hat"], days["day"].to_numpy(), fi, fj, q)
    blanked = days["blanked"].to_numpy() > 0
    known = np.where(blanked, np.nan, 1.0)
    yhat, se = bilinear(grids["yhat"], fi, fj) * known, bilinear(grids["se"], fi, fj) * known
    carried = _carry_residuals(days["day"].to_numpy(), yhat, se, samples)
    return pd.DataFrame({"stream_id": surface["stream_id"].iloc[0], "variable": surface["variable"].iloc[0],
                         "day": days["day"].to_numpy(), "q": q, "yhat": yhat, "se": se, "conc": conc * known, "flux": conc * q * 86.4 * known,
                         "fn_conc": fn_c * known, "fn_flux": fn_f * 86.4 * known, "conc_kalman": carried,
                         "flux_kalman": carried * q * 86.4, "blanked": blanked})


DAILY_SCHEMA_COLS = [c.split()[0] for c in DAILY_SCHEMA.split(", ")]


def daily_estimates(surface: DataFrame, meta: DataFrame, days: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Daily concentration (mg/L), flux (kg/day) and their flow-normalized values per series.

    Estimates are NULL on days marked ``blanked``, if ``days`` has that column. With ``samples``, the output also has the
    residual-carrying estimates of ``kalman_daily``, made in the same pass, and ``blanked``.
    """
    ship_package(surface.sparkSession)
    s = surface.join(meta, KEY)
    blanked = F.col("blanked") if "blanked" in days.columns else F.lit(False)
    d = days.select(*KEY, F.unix_date("date").alias("day"), "t", "lnq", "q", blanked.cast("int").alias("blanked"),
                    F.lit(None).cast("double").alias("y"), F.lit(None).cast("int").alias("uncen"))
    if samples is not None:
        d = d.unionByName(_sample_rows(samples), allowMissingColumns=True)
    daily = spread(s, *KEY).groupBy(*KEY).cogroup(spread(d, *KEY).groupBy(*KEY)).applyInPandas(_daily_group, DAILY_SCHEMA)
    columns = DAILY_SCHEMA_COLS[3:] if samples is not None else DAILY_SCHEMA_COLS[3:-3]
    return daily.select(*KEY, F.date_from_unix_date("day").alias("date"), *columns)


def _sample_rows(samples: DataFrame) -> DataFrame:
    return samples.select(*KEY, F.unix_date("date").alias("day"), "y", F.col("uncen").cast("int").alias("uncen"))


def _carry_residuals(day: np.ndarray, yhat: np.ndarray, se: np.ndarray, samples: pd.DataFrame, rho: float = RHO) -> np.ndarray:
    """Concentration per day (in order of time) with standardized sample-day residuals bridged as AR(1).

    Closed-form conditional mean and variance of the AR(1) bridge between the nearest samples
    before and after each day (one side only at the record ends); the expected concentration is
    exp(yhat + se*m + se^2*v/2).  Censored samples contribute the truncated-normal mean residual.
    """
    z = np.full(len(day), np.nan)
    if len(samples):
        s = samples.groupby("day").agg({"y": "mean", "uncen": "min"}).reindex(day)
        z = (s["y"].to_numpy() - yhat) / np.where(se > 0, se, np.nan)
        z = np.where(s["uncen"].to_numpy() == 0, -_mills(z), z)
    known, at = ~np.isnan(z), np.arange(len(day))
    before = np.maximum.accumulate(np.where(known, at, -1))
    after = np.minimum.accumulate(np.where(known, at, len(day))[::-1])[::-1]
    has_a, has_b = before >= 0, after < len(day)
    a, b = np.maximum(before, 0), np.minimum(after, len(day) - 1)
    # a missing neighbour is infinitely far away and carries nothing
    ra, rb = np.where(has_a, rho ** (day - day[a]), 0.0), np.where(has_b, rho ** (day[b] - day), 0.0)
    za, zb = np.where(has_a, z[a], 0.0), np.where(has_b, z[b], 0.0)
    rest = np.where(known, 1.0, 1.0 - (ra * rb) ** 2)
    m = np.where(known, z, (ra * (1.0 - rb * rb) * za + rb * (1.0 - ra * ra) * zb) / rest)
    v = np.where(known, 0.0, (1.0 - ra * ra) * (1.0 - rb * rb) / rest)
    with np.errstate(over="ignore"):
        return np.exp(yhat + se * m + se * se * v / 2)


def kalman_daily(daily: DataFrame, samples: DataFrame, rho: float = RHO) -> DataFrame:
    """Residual-carrying daily estimates from daily ones: stream_id, variable, date, q, conc_kalman, flux_kalman."""
    def carry(days: pd.DataFrame, samples: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        conc = _carry_residuals(*(days[c].to_numpy() for c in ("day", "yhat", "se")), samples, rho)
        return days[[*KEY, "day", "q"]].assign(conc_kalman=conc, flux_kalman=conc * days["q"].to_numpy() * 86.4)

    ship_package(daily.sparkSession)
    d = daily.select(*KEY, F.unix_date("date").alias("day"), "q", "yhat", "se")
    carried = d.groupBy(*KEY).cogroup(_sample_rows(samples).groupBy(*KEY)).applyInPandas(
        carry, "stream_id string, variable string, day int, q double, conc_kalman double, flux_kalman double")
    return carried.select(*KEY, F.date_from_unix_date("day").alias("date"), "q", "conc_kalman", "flux_kalman")


def _mills(z: np.ndarray) -> np.ndarray:
    """phi(z)/Phi(z); Phi from the Abramowitz & Stegun 26.2.17 polynomial."""
    t = 1 / (1 + 0.2316419 * np.abs(z))
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    pdf = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    cdf = np.where(z >= 0, 1 - pdf * poly, pdf * poly)
    return np.where(cdf > 1e-12, pdf / np.maximum(cdf, 1e-300), -z)


__all__ = ["prepare_series", "fit_surface", "daily_estimates", "kalman_daily", "leave_one_out", "mills"]
