"""Sales as known at each month's end, from made-up deliveries."""

import datetime as dt

from larkspur.plans.restatements import sales_as_known

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
SALES = "sls_order_dt date, sls_sales int"
LINES = "file_name string, received_at timestamp_ntz, line_no long, line string"


def _file(name, received, *orders):
    lines = [f"S1,P,7,{date},20240705,20240706,{amount},1,{amount}" for date, amount in orders]
    return [(name, dt.datetime(*received), i, line) for i, line in enumerate([HEADER, *lines], 1)]


def test_each_month_sees_the_deliveries_received_by_its_end(spark):
    d = dt.date
    given = [(d(2024, 1, 5), 100), (d(2024, 1, 6), None), (None, 9)]
    files = [
        *_file("web/web_orders_01.csv", (2024, 2, 3), (20240110, 10), (20240210, 20), (0, 5)),
        # Corrected two months later; two deliveries within one month, the last of them only a header.
        *_file("web/web_orders_01.csv", (2024, 4, 1), (20240110, 11)),
        *_file("crm/sales_details_02.csv", (2024, 4, 5), (20240310, 50)),
        *_file("crm/sales_details_02.csv", (2024, 4, 30, 23, 59)),
    ]
    got = sales_as_known(spark.createDataFrame(given, SALES).selectExpr("*"), spark.createDataFrame(files, LINES)).collect()
    jan, feb, mar, apr = (d(2024, m, 1) for m in (1, 2, 3, 4))
    assert sorted(map(tuple, got)) == [
        (feb, jan, 110, 3, 10), (feb, feb, 20, 1, 20),
        (mar, jan, 110, 3, 0), (mar, feb, 20, 1, 0),
        (apr, jan, 111, 3, 1), (apr, feb, 0, 0, -20), (apr, mar, 0, 0, 0),
    ]
    assert sales_as_known(spark.createDataFrame(given, SALES), spark.createDataFrame([], LINES)).count() == 0
