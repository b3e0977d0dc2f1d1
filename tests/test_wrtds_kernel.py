"""The per-node weighted regression kernel against plain per-node loops."""

import math

import numpy as np

from rivulet.operators import wrtds_math
from rivulet.operators.wrtds_math import bilinear, local_fit, norm_cdf

W_Y, W_Q, W_S, N_MIN, GROW = 7.0, 2.0, 0.5, 45, 1.1


def _series(seed, n, censor_share):
    rng = np.random.default_rng(seed)
    ts = np.sort(rng.uniform(1990, 2010, n))
    qs = rng.normal(0, 1.2, n)
    y = 0.4 * qs - 0.02 * (ts - 2000) + 0.3 * np.sin(2 * np.pi * ts) + rng.normal(0, 0.4, n)
    lim = np.quantile(y, censor_share) if censor_share else -np.inf
    uncen = y >= lim
    return ts, qs, np.where(uncen, y, lim), uncen


def _tricube(r):
    r = abs(r)
    return (1 - r ** 3) ** 3 if r < 1 else 0.0


def _weights_by_growing(tn, qn, ts, qs, uncen, edge_adjust=True):
    """Grow both half-windows by 10 % until 45 samples and 45 uncensored samples carry weight.

    With edge adjustment the time half-window starts at 2 * 7 years minus the distance to the
    nearer end of the record when that distance is below 7 years."""
    wy, wq = W_Y, W_Q
    if edge_adjust:
        edge = min(tn - ts.min(), ts.max() - tn)
        wy = W_Y if edge > W_Y else 2 * W_Y - edge
    while True:
        w = []
        for t, q in zip(ts, qs):
            dt = t - tn
            frac = abs(dt) - math.floor(abs(dt))
            w.append(_tricube(dt / wy) * _tricube((q - qn) / wq) * _tricube(min(frac, 1 - frac) / W_S))
        w = np.array(w)
        if (w > 0).sum() >= N_MIN and ((w > 0) & uncen).sum() >= N_MIN:
            return w
        wy, wq = wy * GROW, wq * GROW


def _design(ts, qs, tc, qc):
    return np.stack([np.ones_like(ts), ts - tc, qs - qc, np.sin(2 * np.pi * ts), np.cos(2 * np.pi * ts)], axis=1)


def test_uncensored_nodes_match_weighted_least_squares():
    ts, qs, y, uncen = _series(3, 160, 0.0)
    tn = np.repeat(np.array([1990.0, 1999.5, 2004.25, 2010.0]), 3)
    qn = np.tile(np.array([-3.0, 0.0, 2.5]), 4)
    yhat, se, cens, fitted = local_fit(tn, qn, ts, qs, y, uncen, W_Y, W_Q, W_S, N_MIN, N_MIN, GROW)
    assert fitted.all() and not cens.any()
    tc, qc = tn.mean(), qn.mean()
    x = _design(ts, qs, tc, qc)
    for n in range(len(tn)):
        w = _weights_by_growing(tn[n], qn[n], ts, qs, uncen)
        sw = np.sqrt(w)
        beta = np.linalg.lstsq(x * sw[:, None], y * sw, rcond=None)[0]
        xn = np.array([1.0, tn[n] - tc, qn[n] - qc, math.sin(2 * math.pi * tn[n]), math.cos(2 * math.pi * tn[n])])
        assert abs(yhat[n] - xn @ beta) < 1e-8
        resid = y - x @ beta
        assert abs(se[n] - math.sqrt(np.sum(w * resid ** 2) / np.sum(w))) < 1e-8


def _censored_loglik(beta, sigma, w, x, y, uncen):
    mu = x @ beta
    z = (y - mu) / sigma
    ll_u = -0.5 * z ** 2 - math.log(sigma)
    ll_c = np.log(np.maximum(norm_cdf(z), 1e-300))
    return float(np.sum(w * np.where(uncen, ll_u, ll_c)))


def test_censored_nodes_reach_the_likelihood_maximum():
    ts, qs, y, uncen = _series(5, 200, 0.25)
    tn = np.array([1995.0, 2001.3, 2008.0])
    qn = np.array([0.0, -1.0, 1.0])
    yhat, se, cens, fitted = local_fit(tn, qn, ts, qs, y, uncen, W_Y, W_Q, W_S, N_MIN, N_MIN, GROW)
    assert fitted.all() and cens.all()
    tc, qc = tn.mean(), qn.mean()
    x = _design(ts, qs, tc, qc)
    for n in range(len(tn)):
        w = _weights_by_growing(tn[n], qn[n], ts, qs, uncen)
        # maximize the weighted censored log-likelihood by plain coordinate search
        sw = np.sqrt(w)
        start = np.linalg.lstsq(x * sw[:, None], np.where(uncen, y, y - math.log(2)) * sw, rcond=None)[0]
        beta, sigma = start.copy(), 0.5
        best = _censored_loglik(beta, sigma, w, x, y, uncen)
        step = 0.05
        while step > 1e-7:
            improved = False
            for k in range(6):
                for sgn in (1, -1):
                    b2, s2 = beta.copy(), sigma
                    if k < 5:
                        b2[k] += sgn * step
                    else:
                        s2 = max(s2 + sgn * step, 1e-6)
                    v = _censored_loglik(b2, s2, w, x, y, uncen)
                    if v > best + 1e-14:
                        beta, sigma, best, improved = b2, s2, v, True
            if not improved:
                step /= 2
        xn = np.array([1.0, tn[n] - tc, qn[n] - qc, math.sin(2 * math.pi * tn[n]), math.cos(2 * math.pi * tn[n])])
        assert abs(yhat[n] - xn @ beta) < 2e-4
        assert abs(se[n] - sigma) < 2e-4


def test_without_edge_adjustment_windows_start_at_seven_years():
    ts, qs, y, uncen = _series(9, 120, 0.0)
    tn, qn = np.array([1991.0, 2009.5]), np.array([0.0, 0.5])
    yhat, se, _, _ = local_fit(tn, qn, ts, qs, y, uncen, W_Y, W_Q, W_S, N_MIN, N_MIN, GROW, edge_adjust=False)
    x = _design(ts, qs, tn.mean(), qn.mean())
    for n in range(2):
        w = _weights_by_growing(tn[n], qn[n], ts, qs, uncen, edge_adjust=False)
        sw = np.sqrt(w)
        beta = np.linalg.lstsq(x * sw[:, None], y * sw, rcond=None)[0]
        xn = np.array([1.0, tn[n] - tn.mean(), qn[n] - qn.mean(), math.sin(2 * math.pi * tn[n]), math.cos(2 * math.pi * tn[n])])
        assert abs(yhat[n] - xn @ beta) < 1e-8


def test_too_few_samples_leave_the_node_unfitted():
    ts, qs, y, uncen = _series(7, 44, 0.0)
    _, _, _, fitted = local_fit(np.array([2000.0]), np.array([0.0]), ts, qs, y, uncen, W_Y, W_Q, W_S, N_MIN, N_MIN, GROW)
    assert not fitted.any()


def test_bilinear_hits_grid_points_and_midpoints():
    g = np.arange(12, dtype=float).reshape(3, 4)
    assert bilinear(g, np.array([1.0]), np.array([2.0]))[0] == g[1, 2]
    assert abs(bilinear(g, np.array([0.5]), np.array([0.5]))[0] - g[:2, :2].mean()) < 1e-12
    assert bilinear(g, np.array([9.0]), np.array([-3.0]))[0] == g[2, 0]


def test_censored_fits_compare_likelihoods_only_far_from_the_maximum(monkeypatch):
    rng = np.random.default_rng(3)
    ts, qs = np.sort(rng.uniform(2000, 2012, 150)), rng.normal(size=150)
    y = 0.4 * qs + rng.normal(scale=0.3, size=150)
    uncen = y > -0.4
    calls, log_cdf = [], wrtds_math._log_cdf
    monkeypatch.setattr(wrtds_math, "_log_cdf", lambda z: calls.append(1) or log_cdf(z))
    tn, qn = np.repeat(np.arange(2000, 2012, 0.25), 5), np.tile(np.linspace(-2, 2, 5), 48)
    _, _, censored, _ = local_fit(tn, qn, ts, qs, np.maximum(y, -0.4), uncen, 7, 2, 0.5, 45, 45, 1.1)
    assert censored.all() and len(calls) < 6
