"""Compare a Spark DataFrame with DuckDB SQL over the same raw tables."""

import math

import duckdb


def duck(source_dir: str):
    con = duckdb.connect()
    for t in ("visitor_events", "item_properties", "category_tree"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def same_rows(df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    duck_rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    if list(df.columns) != cols:
        return False, f"columns {df.columns} != {cols}"
    if not ordered:
        spark_rows, duck_rows = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
    if spark_rows != duck_rows:
        only_s = set(spark_rows) - set(duck_rows)
        only_d = set(duck_rows) - set(spark_rows)
        return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; spark only {list(only_s)[:3]}; duckdb only {list(only_d)[:3]}"
    return True, ""
