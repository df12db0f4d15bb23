"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("loans", "repayments", "repayment_batches", "loan_accounts", "loan_payments")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "as_integer_ratio"):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, folder: str, sql: str, max_report: int = 5) -> None:
    """Same columns, same row count and the same rows (any order, floats within 1e-6)."""
    cols, expected = duck_rows(folder, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(f"{g} != {w}" for g, w in bad[:max_report])


def assert_same_fingerprint(spark_df, folder: str, sql: str) -> None:
    """For large row tables: same columns, row count and per-column count, min, max (and sum of numbers)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    numeric = (T.NumericType,)
    spark_aggs, duck_aggs = [F.count(F.lit(1))], ["COUNT(*)"]
    for field in spark_df.schema.fields:
        c, q = F.col(field.name), f'"{field.name}"'
        spark_aggs += [F.count(c), F.min(c), F.max(c)]
        duck_aggs += [f"COUNT({q})", f"MIN({q})", f"MAX({q})"]
        if isinstance(field.dataType, numeric):
            spark_aggs.append(F.sum(c.cast("double")))
            duck_aggs.append(f"SUM(CAST({q} AS DOUBLE))")
    cols, _ = duck_rows(folder, sql + " LIMIT 0")
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} != {cols}"
    got = [_norm(v) for v in spark_df.agg(*spark_aggs).collect()[0]]
    _, want_rows = duck_rows(folder, f"SELECT {', '.join(duck_aggs)} FROM ({sql}) q")
    want = [_norm(v) for v in want_rows[0]]
    bad = [(i, g, w) for i, (g, w) in enumerate(zip(got, want)) if not _close(g, w)]
    assert not bad, f"fingerprint differs at {bad[:5]}"
