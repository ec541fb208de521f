import datetime as dt
import math

import duckdb


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def duckdb_rows(sql, tables_dir, tables=("hotel_events", "legacy_events", "topic_messages")):
    con = duckdb.connect()
    # A zone away from UTC: the statements must state UTC themselves.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())


def spark_rows(df):
    return rows_of(df.collect())
