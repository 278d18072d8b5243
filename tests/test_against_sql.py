"""Each job against its plain-SQL statement, on clean and odd tables."""

import pytest

from tranchebook import jobs
from tranchebook.operators import report_sql

from .compare import assert_same, duck

CASES = {name[: -len("_SQL")].lower(): getattr(report_sql, name)
         for name in dir(report_sql) if name.endswith("_SQL") and not name.startswith("_")}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, tables, name):
    base = f"{data_root}/{tables}"
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), CASES[name])
