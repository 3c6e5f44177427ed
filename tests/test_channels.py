"""Daily sales per delivery channel from a few made-up files."""

import datetime as dt

from larkspur.plans.channels import sales_by_channel_day

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _file(name, day, *lines):
    return [(name, dt.datetime(2024, 7, day), i, line) for i, line in enumerate([HEADER, *lines], 1)]


def _line(date, quantity, amount=None):
    return f"S1,P,7,{date},20240705,20240706,{amount or 10 * int(quantity)},{quantity},10"


def test_latest_deliveries_count_per_channel_and_day(spark):
    files = [
        # Sent twice: only the second delivery counts, its lines as re-sent.
        *_file("landing/web/web_orders_01.csv", 3, _line(20240701, 5), _line(20240701, 1)),
        *_file("landing/web/web_orders_01.csv", 5, _line(20240701, 2) + "\r"),
        # One repeated line, one late line, one without a date and a rejected one.
        *_file("landing/web/web_orders_02.csv", 3, _line(20240701, 1), _line(20240701, 1), _line(20240602, 1), _line(20240603, 1)),
        *_file("landing/web/web_orders_03.csv", 3, _line(0, 4), _line(20240701, "n/a", 1)),
        # The latest delivery is a header alone, so nothing is left.
        *_file("landing/shop/store_sales_0112.csv", 3, _line(20240701, 1)),
        *_file("landing/shop/store_sales_0112.csv", 4),
        *_file("landing/crm/sales_details_00.csv", 3, _line(20240701, 1)),
    ]
    lines = spark.createDataFrame(files, "file_name string, received_at timestamp_ntz, line_no long, line string")
    day = dt.date(2024, 7, 1)
    assert {tuple(r) for r in sales_by_channel_day(lines).collect()} == {
        ("web_orders", day, 40, 4, 3, 0, 1),
        ("web_orders", dt.date(2024, 6, 2), 10, 1, 1, 1, 0),
        ("web_orders", dt.date(2024, 6, 3), 10, 1, 1, 0, 0),
        ("web_orders", None, 40, 4, 1, 0, 0),
        ("sales_details", day, 10, 1, 1, 0, 0),
    }
