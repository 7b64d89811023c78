"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ["tweet_feed", "reduced_feed", "tweet_store", "hashtag_store", "sentiment_store",
          "tracked_keywords", "stop_words", "sentiment_lexicon"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols_value=False):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(records, columns: list[str], json_cols=()) -> list[tuple]:
    out = []
    for rec in records:
        vals = []
        for c, v in zip(columns, rec):
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def spark_rows(df, json_cols=()) -> tuple[list[str], list[tuple]]:
    return list(df.columns), rows([tuple(r) for r in df.collect()], list(df.columns), json_cols)


def duck_rows(folder: str, sql: str, columns: list[str], json_cols=()) -> list[tuple]:
    return rows(duck(folder).execute(sql).fetchall(), columns, json_cols)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {sum((ca - cb).values())}: {only_a}\nsql-only {sum((cb - ca).values())}: {only_b}"
