"""End-to-end: raw tables -> silver -> gold -> the eight reports."""

import pytest

from larkspur import jobs
from tests.small_warehouse import EXPECTED, ORDERED, as_text, expected, write_source


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("small")))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_expected_rows(spark, source, name):
    got = as_text(getattr(jobs, name)(spark, source).collect())
    want = expected(EXPECTED[name])
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_silver_products_validity(spark, source):
    rows = {r.prd_id: r for r in jobs.clean_products(spark, source).collect()}
    assert str(rows[10].prd_end_dt) == "2021-12-31"
    assert all(rows[i].prd_end_dt is None for i in (11, 20, 30, 40))
    assert rows[20].prd_cost == 0 and rows[10].prd_line == "Road"
    assert (rows[10].cat_id, rows[10].prd_key) == ("BI_RB", "R100")
