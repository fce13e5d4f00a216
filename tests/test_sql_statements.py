"""Each job with a SQL statement of its result returns exactly the rows DuckDB computes
from that statement over the same tables, on a small scale folder and on the odd rows."""

from __future__ import annotations

import duckdb
import pytest

from nerforge.plans import jobs
from nerforge.plans.sql import statements
from tests.compare import assert_same_rows

TABLES = ["wiki_pages", "page_edits", "type_lines", "redirect_lines", "link_lines", "topic_lines"]
STATEMENTS = statements()


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    result = getattr(jobs, name)(spark, path)
    assert_same_rows(result, duck(path, STATEMENTS[name]))
