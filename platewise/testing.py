"""Result comparison used by the test suite: a Spark DataFrame against DuckDB SQL
over the same Parquet tables, order-insensitive, with a float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("restaurants", "reviews", "user_mapping", "place_pages", "ledger_lines", "search_keywords")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def compare(df: DataFrame, tables_dir: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    cols, expected = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark {df.columns} duckdb {cols}"
    got = normalized(df.collect(), digits)
    exp = normalized(expected, digits)
    if got == exp:
        return True, f"{len(got)} rows equal"
    missing = [r for r in exp if r not in got][:3]
    extra = [r for r in got if r not in exp][:3]
    return False, f"spark {len(got)} rows, duckdb {len(exp)}; missing {missing}; extra {extra}"
