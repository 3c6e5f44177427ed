import contextlib
import datetime as dt
import io
import random

from larkspur.plans.snapshots import customer_monthly_snapshot

SHAPE = "sls_cust_id long, sls_order_dt date, sls_ord_num string, sls_prd_key string, sls_sales int"


def _plain(rows, as_of):
    """Every month of every customer, worked out from all of its lines."""
    rows = [(r[0], r[1].year * 12 + r[1].month - 1, *r[1:]) for r in rows if r[0] is not None and r[1] and r[1] < as_of]
    newest, found = max(r[1] for r in rows), set()
    for customer in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == customer]
        first = min(r[1] for r in own)
        for month in range(first, newest + 1):
            window = [r for r in own if month - 12 < r[1] <= month]
            now, before = [r for r in own if r[1] == month], [r for r in own if month - 12 <= r[1] < month]
            status = "new" if month == first else "returned" if now and not before else "active" if window else "inactive"
            end = dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1) - dt.timedelta(1)
            rest = (end - max(r[2] for r in own if r[1] <= month)).days
            sums = len({r[3] for r in window}), len({r[4] for r in window}), sum(r[5] or 0 for r in window)
            found.add((customer, end.replace(day=1), *sums, rest, status))
    return found


def test_snapshot_equals_a_count_of_all_lines(spark):
    rng = random.Random(3)
    day = lambda: dt.date(2019, 1, 1) + dt.timedelta(rng.randrange(2300))
    rows = [(rng.randrange(25), day(), f"o{rng.randrange(90)}", f"p{rng.randrange(6)}", rng.choice([None, 5, -3, 40])) for _ in range(220)]
    rows += [(None, day(), "o1", "p1", 7), (3, None, "o1", "p1", 7), rows[0]]
    as_of = dt.date(2025, 1, 1)
    got = [tuple(r) for r in customer_monthly_snapshot(spark.createDataFrame(rows, SHAPE), as_of).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, as_of)
    assert {r[-1] for r in got} == {"new", "returned", "active", "inactive"}


def test_quiet_months_are_not_shuffled(spark):
    """Months without changes are added last, not joined with the changes."""
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        customer_monthly_snapshot(spark.createDataFrame([], SHAPE), dt.date(2025, 1, 1)).explain()
    assert "Window" in plan.getvalue() and "Join" not in plan.getvalue()
