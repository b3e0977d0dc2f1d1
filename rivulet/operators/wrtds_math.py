"""Numerical kernels of the weighted regression model, on numpy arrays (run inside Spark tasks).

Model: ln C = b0 + b1*(t - t_node) + b2*(lnQ - lnQ_node) + b3*sin(2 pi t) + b4*cos(2 pi t) + e.
"""

from __future__ import annotations

import math

import numpy as np

TWO_PI = 2.0 * math.pi
_SQRT2 = math.sqrt(2.0)


def erf(x: np.ndarray) -> np.ndarray:
    """Error function (Abramowitz & Stegun 7.1.26, absolute error below 1.5e-7)."""
    s = np.sign(x)
    a = np.abs(x)
    t = 1.0 / (1.0 + 0.3275911 * a)
    y = 1.0 - (((((1.061405429 * t - 1.453152027) * t) + 1.421413741) * t - 0.284496736) * t + 0.254829592) * t * np.exp(-a * a)
    return s * y


def norm_pdf(z):
    return np.exp(-0.5 * z * z) / math.sqrt(TWO_PI)


def norm_cdf(z):
    return 0.5 * (1.0 + erf(z / _SQRT2))


def mills(z):
    """phi(z) / Phi(z), stable for very negative z (tends to -z)."""
    cdf = norm_cdf(z)
    out = np.where(cdf > 1e-12, norm_pdf(z) / np.maximum(cdf, 1e-300), -z + 1.0 / np.maximum(-z, 1e-12))
    return out


def solve_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Batched solve of (n, 5, 5) symmetric systems; singular ones by least squares."""
    out = np.empty_like(b)
    ok = np.abs(np.linalg.det(a)) > 1e-12
    if ok.any():
        out[ok] = np.linalg.solve(a[ok], b[ok][..., None])[..., 0]
    for i in np.nonzero(~ok)[0]:
        out[i] = np.linalg.lstsq(a[i], b[i], rcond=None)[0]
    return out


def bilinear(grid: np.ndarray, fi: np.ndarray, fj: np.ndarray) -> np.ndarray:
    """Bilinear interpolation of grid[i, j] at fractional indices, clamped to the grid."""
    n_i, n_j = grid.shape
    fi = np.clip(fi, 0.0, n_i - 1.0)
    fj = np.clip(fj, 0.0, n_j - 1.0)
    i0 = np.minimum(np.floor(fi).astype(int), n_i - 2)
    j0 = np.minimum(np.floor(fj).astype(int), n_j - 2)
    ai, aj = fi - i0, fj - j0
    return ((1 - ai) * (1 - aj) * grid[i0, j0] + ai * (1 - aj) * grid[i0 + 1, j0]
            + (1 - ai) * aj * grid[i0, j0 + 1] + ai * aj * grid[i0 + 1, j0 + 1])


def tricube(r: np.ndarray) -> np.ndarray:
    """(1 - |r|^3)^3 for |r| < 1, else 0."""
    a = np.abs(r)
    c = 1.0 - a * a * a
    return np.where(a < 1.0, c * c * c, 0.0)


def _reach(f: np.ndarray, wanted: int, times: np.ndarray | None) -> np.ndarray:
    """Per row, the ``wanted``-th smallest value when each column counts ``times`` times."""
    if times is None:
        return np.partition(f, wanted - 1, axis=1)[:, wanted - 1]
    # most windows need not grow: only the others are sorted
    out = np.zeros(len(f))
    far = np.flatnonzero((f < 1.0) @ times.astype(float) < wanted)
    order = np.argsort(f[far], axis=1)
    last = (np.cumsum(times[order], axis=1) >= wanted).argmax(axis=1)
    out[far] = f[far, order[np.arange(len(far)), last]]
    return out


def growth_steps(f: np.ndarray, usable: np.ndarray, uncen: np.ndarray, min_obs: int, min_uncen: int,
                 growth: float, times: np.ndarray | None = None) -> np.ndarray:
    """Smallest k with at least min_obs usable samples (and min_uncen uncensored) at f < growth**k.

    ``times`` tells how often each sample counts (once by default).

    f is (nodes, samples): the larger of the time and ln Q distances relative to the base window.
    The answer follows from the min_obs-th smallest f (exact; no limit on how far windows grow).
    Nodes that can never reach the counts get -1.
    """
    n_nodes, n_samples = f.shape
    out = np.full(n_nodes, -1, dtype=np.int64)
    counts = np.ones(n_samples, dtype=np.int64) if times is None else times
    if counts.sum() < min_obs or counts[uncen].sum() < min_uncen:
        return out
    f_all = _reach(np.where(usable, f, np.inf), min_obs, times)
    f_unc = _reach(np.where(usable & uncen[None, :], f, np.inf), min_uncen, times)
    fstar = np.maximum(f_all, f_unc)
    ok = np.isfinite(fstar)
    k = np.where(fstar < 1.0, 0, np.floor(np.log(np.maximum(fstar, 1.0)) / math.log(growth)) + 1)
    out[ok] = k[ok].astype(np.int64)
    return out


def local_fit(tn: np.ndarray, qn: np.ndarray, ts: np.ndarray, qs: np.ndarray, y: np.ndarray,
              uncen: np.ndarray, w_years: float, w_logq: float, w_season: float, min_obs: int,
              min_uncen: int, growth: float, edge_adjust: bool = True, left_out: np.ndarray | None = None,
              times: np.ndarray | None = None):
    """Locally weighted regression of y on time, ln Q and season at each node (tn, qn).

    Per node: the time and ln Q half-windows grow by ``growth`` until min_obs samples and
    min_uncen uncensored samples carry weight; weights are products of tricube kernels; nodes
    with a censored sample in their window are solved by the left-censored likelihood.
    With ``edge_adjust`` the time half-window of a node closer than w_years to either end of the
    sample record starts at 2 * w_years minus that distance, so estimates near the ends lean less
    on one side of the record.
    ``left_out`` names, per node, the index of one sample that its fit must not use.
    ``times`` tells how often each sample counts, 1 or more; the fit is that of a record with as many copies.
    Returns (yhat, se, censored, fitted) arrays over the nodes.
    """
    tc, qc = float(np.mean(tn)), float(np.mean(qn))
    wy = np.full(tn.shape, float(w_years))
    if edge_adjust and len(ts):
        edge = np.minimum(tn - ts.min(), ts.max() - tn)
        wy = np.where(edge > w_years, w_years, 2.0 * w_years - edge)
    # nodes of a grid share times and flows: each kernel of the base window is worked out once per time or flow
    _, first, at_time = np.unique(tn, return_index=True, return_inverse=True)
    flows, at_flow = np.unique(qn, return_inverse=True)
    dt = ts[None, :] - tn[first, None]
    frac = np.abs(dt) - np.floor(np.abs(dt))
    season = np.minimum(frac, 1.0 - frac) / w_season
    by_season = tricube(season)
    w = (tricube(dt / wy[first, None]) * by_season)[at_time]
    w *= tricube((qs[None, :] - flows[:, None]) / w_logq)[at_flow]
    if left_out is not None:
        w[np.arange(len(tn)), left_out] = 0.0
    # windows with too few samples grow
    counts = np.ones(len(ts)) if times is None else times.astype(float)
    held = (w > 0).astype(float) @ np.stack([counts, counts * uncen], axis=1)
    few = np.flatnonzero((held[:, 0] < min_obs) | (held[:, 1] < min_uncen))
    fitted = np.ones(len(tn), dtype=bool)
    if len(few):
        dt, dq = dt[at_time[few]] / wy[few, None], (qs[None, :] - qn[few, None]) / w_logq
        usable = (season < 1.0)[at_time[few]]
        if left_out is not None:
            usable[np.arange(len(few)), left_out[few]] = False
        k = growth_steps(np.maximum(np.abs(dt), np.abs(dq)), usable, uncen, min_obs, min_uncen, growth, times)
        fitted[few] = k >= 0
        scale = np.power(growth, np.maximum(k, 0)).astype(float)[:, None]
        w[few] = np.where(usable & (k >= 0)[:, None], tricube(dt / scale) * tricube(dq / scale) * by_season[at_time[few]], 0.0)
    if times is not None:
        w *= times
    # only samples inside some node's window enter the solves
    keep = (w > 0).any(axis=0)
    w, ts, qs, y, uncen = w[:, keep], ts[keep], qs[keep], y[keep], uncen[keep]
    x = np.stack([np.ones_like(ts), ts - tc, qs - qc, np.sin(TWO_PI * ts), np.cos(TWO_PI * ts)], axis=1)
    a = weighted_cross(w, x)
    b = w @ (x * y[:, None])
    sw = np.maximum(w.sum(axis=1), 1e-300)
    a[~fitted] = np.eye(5)
    beta = solve_moments(a, b)
    resid = y[None, :] - beta @ x.T
    se = np.sqrt(np.maximum((w * resid * resid).sum(axis=1) / sw, 0.0))
    censored = fitted & ((w > 0) & ~uncen[None, :]).any(axis=1)
    if censored.any():
        cb, cs = censored_fit_shared(w[censored], x, y, uncen)
        beta[censored], se[censored] = cb, cs
    xn = np.stack([np.ones_like(tn), tn - tc, qn - qc, np.sin(TWO_PI * tn), np.cos(TWO_PI * tn)], axis=1)
    yhat = np.einsum("na,na->n", xn, beta)
    return yhat, se, censored, fitted


def _log_cdf(z: np.ndarray) -> np.ndarray:
    """log Phi(z), with the asymptotic form in the far lower tail."""
    tail = z < -8.0
    zt = np.where(tail, z, -8.0)
    asym = -0.5 * zt * zt - np.log(-zt) - 0.5 * math.log(TWO_PI) + np.log1p(-1.0 / (zt * zt))
    return np.where(tail, asym, np.log(np.maximum(norm_cdf(np.where(tail, 0.0, z)), 1e-300)))


def weighted_cross(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    """sum_s w[n, s] x[s, a] x[s, b] for every node n, as one matrix product: (nodes, 5, 5)."""
    k = x.shape[1]
    return (w @ (x[:, :, None] * x[:, None, :]).reshape(len(x), k * k)).reshape(len(w), k, k)


def censored_fit_shared(w: np.ndarray, x: np.ndarray, y: np.ndarray, uncen: np.ndarray, iters: int = 50):
    """Weighted left-censored Gaussian regression (maximum likelihood) for many nodes at once.

    w (nodes, samples) weights, x (samples, 5) regressors, y values (limits where censored).
    Newton's method on the concave form of the likelihood in (gamma, theta) = (beta/sigma,
    1/sigma), with step halving; the uncensored samples enter through fixed weighted moments,
    each step revisits only the censored ones.  Starts from the fit with censored samples at half
    their limit.  Returns (beta, sigma).
    """
    keep = (w > 0).any(axis=0)
    w, x, y, uncen = w[:, keep], x[keep], y[keep], uncen[keep]
    n = w.shape[0]
    u, c = uncen, ~uncen
    wu, wc, xu, xc, yc = w[:, u], w[:, c], x[u], x[c], y[c]
    # uncensored moments: sum w, sum w x x', sum w y x, sum w y^2
    nu = wu.sum(axis=1)
    axx = weighted_cross(wu, xu)
    axy = wu @ (xu * y[u][:, None])
    ayy = wu @ (y[u] * y[u])

    start = np.where(uncen, y, y - math.log(2.0))
    a = weighted_cross(w, x) + np.eye(5)[None] * 1e-12
    beta = solve_moments(a, w @ (x * start[:, None]))
    r = start[None, :] - beta @ x.T
    sigma = np.maximum(np.sqrt((w * r * r).sum(axis=1) / np.maximum(w.sum(axis=1), 1e-300)), 1e-6)
    gam, th = beta / sigma[:, None], 1.0 / sigma

    def loglik(at, gam, th):
        quad = th * th * ayy[at] - 2 * th * (gam * axy[at]).sum(axis=1) + ((axx[at] @ gam[..., None])[..., 0] * gam).sum(axis=1)
        z = th[:, None] * yc[None, :] - gam @ xc.T
        return nu[at] * np.log(th) - 0.5 * quad + (wc[at] * _log_cdf(z)).sum(axis=1)

    at = np.arange(n)             # the nodes that still move; only they are worked on
    ll = loglik(at, gam, th)
    for _ in range(iters):
        g0, t0, wa = gam[at], th[at], wc[at]
        z = t0[:, None] * yc[None, :] - g0 @ xc.T
        lam = mills(z)
        d = wa * lam * (z + lam)
        lam = wa * lam
        g = np.empty((len(at), 6))
        g[:, :5] = t0[:, None] * axy[at] - (axx[at] @ g0[..., None])[..., 0] - lam @ xc
        g[:, 5] = nu[at] / t0 - t0 * ayy[at] + (g0 * axy[at]).sum(axis=1) + lam @ yc
        h = np.empty((len(at), 6, 6))
        h[:, :5, :5] = -axx[at] - weighted_cross(d, xc)
        h[:, :5, 5] = h[:, 5, :5] = axy[at] + (d * yc[None, :]) @ xc
        h[:, 5, 5] = -nu[at] / (t0 * t0) - ayy[at] - d @ (yc * yc)
        step = -np.linalg.solve(h - np.eye(6)[None] * 1e-12, g[..., None])[..., 0]
        # near the maximum the likelihood is too flat to compare, and full steps converge
        length = np.abs(step).max(axis=1)
        near = (length < 1e-3 * np.minimum(t0, 1.0)) & ((g * step).sum(axis=1) < 1e-6 * (1.0 + np.abs(ll[at])))
        t, new_ll = near.astype(float), ll[at]
        halving, size = np.flatnonzero(~near), 1.0
        for _ in range(12):
            if not len(halving):
                break
            new_th = t0[halving] + size * step[halving, 5]
            ok = new_th > 0
            tried = np.where(ok, loglik(at[halving], g0[halving] + size * step[halving, :5], np.where(ok, new_th, t0[halving])), -np.inf)
            old = ll[at[halving]]
            better = tried >= old - 1e-10 * np.abs(old)
            t[halving[better]], new_ll[halving[better]] = size, tried[better]
            halving, size = halving[~better], size / 2
        # nodes without an ascent at working precision keep t = 0: they have converged
        gam[at], th[at] = g0 + t[:, None] * step[:, :5], t0 + t * step[:, 5]
        ll[at] = np.maximum(ll[at], new_ll)
        at = at[t * length > np.where(near, 1e-7, 1e-10)]
        if not len(at):
            break
    sigma = 1.0 / th
    return gam * sigma[:, None], sigma
