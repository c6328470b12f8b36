"""Where the test tables lie, and order-free comparison of a Spark result with a DuckDB result."""

import datetime
import math
import os

import duckdb

TABLES = ["payments", "payment_events", "label_feed", "score_log", "model_runs", "drift_baselines", "drift_checks"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v.__class__.__name__ == "Decimal":
        return round(float(v), digits)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], 6) for c in columns))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, con, sql, columns=None, rel_tol=1e-6):
    columns = columns or spark_df.columns
    a = sorted(spark_rows(spark_df, columns), key=_key)
    b = sorted(duck_rows(con, sql, columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for cx, cy, name in zip(x, y, columns):
            if isinstance(cx, float) and isinstance(cy, float):
                assert math.isclose(cx, cy, rel_tol=rel_tol, abs_tol=1e-6), (name, x, y)
            else:
                assert cx == cy, (name, x, y)
