"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("weather_raw", "api_responses", "locations", "fetch_envelopes")


def duck_rows(sql: str, data_dir: str, extra_views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, view_sql in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {view_sql}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, cols: list[str], expected: list[tuple], rel: float = 1e-5) -> None:
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (c, g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (c, g, e)
            else:
                assert a == b, (c, g, e)
