import os
import math

import duckdb
import pandas as pd
import pytest

from rivulet.session import build_session, checkpoint_dir

TABLES = ["chem_obs", "flow_obs", "sites", "basins", "unit_rules", "solute_aliases", "site_aliases",
          "file_formats", "year_limits", "fit_log", "null_rules"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


def run_duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if type(v).__name__ == "date" else pd.Timestamp(v).isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    return v


def _normalize(df: pd.DataFrame, date_cols) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        out = []
        for name, v in zip(df.columns, rec):
            if v is pd.NaT:
                v = None
            elif v is not None and not isinstance(v, str) and pd.isna(v) if not hasattr(v, "__len__") else False:
                v = None if not (isinstance(v, float) and math.isnan(v)) else float("nan")
            if name in date_cols and v is not None:
                v = pd.Timestamp(v).strftime("%Y-%m-%d")
            elif hasattr(v, "item") and not isinstance(v, str):
                v = v.item()
            if isinstance(v, pd.Timestamp):
                v = v.isoformat()
            out.append(_norm_value(v))
        rows.append(tuple(out))
    return rows


def _sort_key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if v == "NaN":
            return (1, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (2, round(float(v), 6), "")
        return (3, 0.0, str(v))
    return tuple(one(v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, date_cols=(), rel=1e-6, abs_tol=1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(_normalize(actual, set(date_cols)), key=_sort_key)
    e = sorted(_normalize(expected, set(date_cols)), key=_sort_key)
    bad = 0
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    ok = va is None and ve is None
                elif va == "NaN" or ve == "NaN":
                    ok = va == ve
                else:
                    ok = math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = va == ve
            if not ok:
                bad += 1
                if bad < 5:
                    print("mismatch", ra, re_)
                break
    assert bad == 0, f"{bad} mismatching rows"


def to_pandas(df):
    return df.toPandas()
