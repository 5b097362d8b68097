"""Every job with reference SQL returns the rows DuckDB computes from the same landing tables."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_frame
from folio.plans import jobs
from folio.plans.reference_sql import BY_JOB
from landing_data import data_root

NAMES = sorted(k for k, v in BY_JOB.items() if v)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    root = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, root)
    problems = compare(df.collect(), df.columns, duckdb_frame(root, BY_JOB[name]))
    assert not problems, "\n".join(problems)
