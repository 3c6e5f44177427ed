"""Every job with reference SQL returns the same rows as that SQL, over a
regular scale and over the tables with nulls, repeated rows and keys."""

import pytest

from larkspur import jobs
from larkspur.plans.sql import reference_sql
from tests.reference import diff, duck_rows, normalized

SQL = reference_sql()
DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck_rows(folder, SQL[name])
    assert normalized(got) == normalized(want), diff(got, want)
