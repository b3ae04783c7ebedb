"""Each job that has reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_dir, rows_of
from intentional.plans import corpus_jobs, model_jobs, request_jobs, sql, upload_jobs

TABLES = ["utterances", "requests", "request_reviews", "csv_uploads", "intents", "documents", "labels",
          "conversations"]
MODULES = [corpus_jobs, model_jobs, request_jobs, upload_jobs]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(sql.all_queries()))
def test_job_matches_reference_sql(spark, scale, name):
    want = rows_of(duck(scale).execute(sql.load(name)).fetchall())
    df = job(name)(spark, data_dir(scale))
    got = rows_of(df.collect())
    assert len(got) == len(want)
    assert got == want
