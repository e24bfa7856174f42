"""Compare a Spark DataFrame with the result of a SQL statement run in DuckDB.

The SQL sees every raw table of a folder as a view named after the table.
Rows are compared as multisets; doubles (also inside arrays) with a relative
tolerance.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck, columns, rel=1e-9):
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_sort_key)
    dcols, drows = duck
    idx = [dcols.index(c) for c in columns]
    right = sorted((tuple(_norm(r[i]) for i in idx) for r in drows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, rel), f"first differing row: spark {a} vs sql {b}"
