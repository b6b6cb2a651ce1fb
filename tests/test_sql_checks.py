"""Queries with a SQL statement of their result agree with DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from snapmart import jobs
from snapmart.plans.sql_checks import statements
from tests.helpers import data_root, rows_of, same_rows

CHECKS = statements()


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feed_files", "staged_keys", "competition_pins"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_sql(spark, folder, name):
    path = f"{data_root()}/{folder}"
    assert rows_of(getattr(jobs, name)(spark, path)) == same_rows(duck_rows(path, CHECKS[name]))
