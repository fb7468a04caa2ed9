"""Order-free comparison of a Spark result with a DuckDB result."""

import math

import duckdb
import pandas as pd

TABLES = ["log_records", "log_wire", "training_logs", "documents"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, float):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x) if not isinstance(x, float) else round(x, 6)) for x in r))


def same(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    cols = list(a.columns)
    ra, rb = rows(a, cols), rows(b, cols)
    if len(ra) != len(rb):
        return False, f"{len(ra)} rows against {len(rb)}"
    for x, y in zip(ra, rb):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{c}: {u!r} != {v!r}"
                elif abs(float(u) - float(v)) > rel * (1 + abs(float(v))):
                    return False, f"{c}: {u!r} != {v!r}"
            elif u != v:
                return False, f"{c}: {u!r} != {v!r}"
    return True, ""
