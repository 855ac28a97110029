"""Compare a Spark DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "price_offers", "snapshot_payloads", "object_manifest", "roster", "player_weekly",
    "name_aliases", "participant_updates", "feed_catalog",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    return v


def _none_if_missing(v):
    if isinstance(v, (np.ndarray, list, tuple)):
        return v
    return None if pd.isna(v) else v


def rows_of(df: pd.DataFrame, columns, digits: int):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(_none_if_missing(v), digits) for v in rec))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_bag(spark_df, expected: pd.DataFrame, digits: int = 6, ordered: bool = False):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = rows_of(got, cols, digits)
    b = rows_of(expected, cols, digits)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
