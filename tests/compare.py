"""Compare a Spark DataFrame with rows from DuckDB: same multiset of rows, doubles within tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

PROJECT_TABLES = ["bidding_zones", "market_documents", "curve_points", "electricity_prices", "load_attempts", "price_batches"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return ("ts", v.astimezone(timezone.utc).replace(tzinfo=None))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, date):
        return ("dt", v)
    return ("v", v)


def _key(row):
    return tuple((k, "" if v is None else repr(v) if k != "f" else "") for k, v in row)


def _close(a, b):
    for (ka, va), (kb, vb) in zip(a, b):
        if ka == "f" or kb == "f":
            if va is None or vb is None:
                if va is not vb:
                    return False
                continue
            if not math.isclose(float(va), float(vb), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif va != vb:
            return False
    return True


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 3) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    cols, expected = rows_of_duck(con, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
    got = rows_of_spark(spark_df)
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got_sorted, exp_sorted) if not _close(g, e)]
    problems += [f"row {g} != {e}" for g, e in bad[:limit]]
    return problems
