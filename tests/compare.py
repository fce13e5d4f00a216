"""Helpers to compare a Spark result with rows from another engine as multisets."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return sorted((tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)),
                  key=repr)


def assert_same_rows(spark_df, other: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    mine = rows_of(spark_df.toPandas(), columns)
    theirs = rows_of(other, columns)
    assert len(mine) == len(theirs), f"{len(mine)} rows against {len(theirs)}"
    for a, b in zip(mine, theirs):
        assert a == b, f"first difference: {a!r} != {b!r}"
