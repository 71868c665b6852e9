"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(left: Counter, right: Counter, limit: int = 5) -> None:
    only_left = left - right
    only_right = right - left
    if only_left or only_right:
        raise AssertionError(
            f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:limit]}; "
            f"{sum(only_right.values())} rows only in the DuckDB statement, e.g. {list(only_right)[:limit]}"
        )
