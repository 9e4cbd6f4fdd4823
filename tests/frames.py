"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("patients", "admissions", "services", "chartevents", "labevents", "prescriptions",
          "diagnoses_icd", "procedures_icd", "noteevents")


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype("string").fillna("<null>")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("string").fillna("<null>")
        elif pd.api.types.is_numeric_dtype(s):
            v = pd.to_numeric(s, errors="coerce").astype("float64").round(digits)
            out[c] = v.map(lambda x: "<null>" if pd.isna(x) else repr(float(x) + 0.0))
        else:
            out[c] = s.map(lambda x: "<null>" if x is None or (isinstance(x, float) and np.isnan(x)) else str(x))
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = _normalise(got, digits), _normalise(expected, digits)
    diff = (a != b).any(axis=1)
    if diff.any():
        i = int(np.argmax(diff.values))
        raise AssertionError(f"first differing row {i}:\nspark  {a.iloc[i].to_dict()}\nduckdb {b.iloc[i].to_dict()}")
