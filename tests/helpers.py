import math
import os

import duckdb

TABLES = ("call_docs", "agent_docs", "role_docs", "client_docs", "org_docs", "landing_files")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_equal(spark_rows, duck_rows):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
