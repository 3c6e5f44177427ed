"""Customer versions and their periods."""

import datetime as dt

from larkspur import jobs
from larkspur.plans import history

COLUMNS = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_material_status string, cst_gndr string, cst_create_date date"


def test_versions_worked_out_by_hand(spark):
    d = dt.date
    # Made-up customers: a change back, an unchanged revision, ties on a day, no date, no id.
    first = [
        (1, "C1", "Ada", "Lee", "S", "F", d(2020, 1, 1)),
        (1, "C1", " Ada ", "Lee", "s", "f", d(2020, 3, 1)),
        (1, "C1", "Ada", "Roy", "M", "F", d(2020, 6, 1)),
        (1, "C1", "Ada", "Lee", "S", "F", d(2021, 1, 1)),
        (2, "C2", "Bo", "Kim", None, "M", None),
        (None, "ZZ", None, None, None, None, d(2020, 1, 1)),
    ]
    later = [(2, "C2", "Bo", "Kim", "M", "M", d(2022, 5, 5)), (2, "C2", "Al", "Kim", "M", "M", d(2022, 5, 5)), (3, "C3", None, None, None, None, None)]
    got = history.customer_history(spark.createDataFrame(first, COLUMNS), spark.createDataFrame(later, COLUMNS)).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[6] or d.min)) == [
        (1, "C1", "Ada", "Lee", "Single", "Female", d(2020, 1, 1), d(2020, 5, 31)),
        (1, "C1", "Ada", "Roy", "Married", "Female", d(2020, 6, 1), d(2020, 12, 31)),
        (1, "C1", "Ada", "Lee", "Single", "Female", d(2021, 1, 1), None),
        (2, "C2", "Bo", "Kim", "n/a", "Male", None, d(2022, 5, 4)),
        (2, "C2", "Al", "Kim", "Married", "Male", d(2022, 5, 5), None),
        (3, "C3", None, None, "n/a", "n/a", None, None),
    ]


def test_periods_join_up_and_end_with_the_merged_customers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    versions = {}
    for row in jobs.customer_history(spark, folder).collect():
        versions.setdefault(row.cst_id, []).append(row)
    last = {}
    for cst_id, rows in versions.items():
        rows.sort(key=lambda r: r.valid_from or dt.date.min)
        for one, following in zip(rows, rows[1:], strict=False):
            assert one.valid_to == following.valid_from - dt.timedelta(days=1)
            assert one[1:6] != following[1:6]
        assert rows[-1].valid_to is None
        last[cst_id] = rows[-1][1:6]
    merged = {r.cst_id: r[1:6] for r in jobs.upsert_customers(spark, folder).collect() if r.cst_id is not None}
    assert last == merged
