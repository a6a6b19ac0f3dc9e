"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ["wiki_records", "film_metadata", "film_ratings", "new_ratings_1", "new_ratings_2", "new_ratings_3"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "toJson"):
        return json.dumps(json.loads(v.toJson()), sort_keys=True)
    from decimal import Decimal
    if isinstance(v, Decimal):
        return _norm(float(v))
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str, json_columns: tuple[str, ...] = ()) -> str | None:
    """None when equal as multisets of rows (columns by position), else a
    description of the difference."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    cols, want_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {cols} vs {spark_df.columns}"
    idx = [i for i, c in enumerate(spark_df.columns) if c in json_columns]

    def parse_json(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in idx:
                if r[i] is not None:
                    r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
            out.append(tuple(r))
        return out

    got, want = normalise(parse_json(got_rows)), normalise(parse_json(want_rows))
    if got == want:
        return None
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return (f"rows {sum(got.values())} vs {sum(want.values())}; "
            f"only in spark: {extra}; only in sql: {missing}")
