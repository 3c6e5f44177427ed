"""Edge cases of the cleansing and labelling expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larkspur.functions import cleanse as C
from larkspur.functions import labels as L


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_decode_codes_marital(spark):
    df = one_column(spark, [" m", "X", "", None, "s "])
    got = [r[0] for r in df.select(C.decode_codes("v", C.MARITAL_STATUS)).collect()]
    assert got == ["Married", "n/a", "n/a", "n/a", "Single"]


def test_gender_differs_between_sources(spark):
    df = one_column(spark, ["Female", " female ", "m", "MALE", "u"])
    crm = [r[0] for r in df.select(C.decode_codes("v", C.CRM_GENDER)).collect()]
    erp = [r[0] for r in df.select(C.decode_codes("v", C.ERP_GENDER)).collect()]
    assert crm == ["n/a", "n/a", "Male", "n/a", "n/a"]
    assert erp == ["FEMALE", "FEMALE", "MALE", "MALE", "n/a"]


def test_standardize_countries(spark):
    df = one_column(spark, ["DE", "de", " USA", "us", " ", None, " France ", "Ünïted\\tKingdom"])
    got = [r[0] for r in df.select(C.standardize_values("v")).collect()]
    assert got == ["Germany", "Germany", "United States", "United States", "n/a", "n/a", "France", "Ünïted\\tKingdom"]


def test_split_composite_key(spark):
    df = one_column(spark, ["BI-RB-R1-00", "AB", None, "AB-CD-"])
    cat, key = C.split_composite_key("v")
    got = [tuple(r) for r in df.select(cat, key).collect()]
    assert got == [("BI_RB", "R1-00"), ("AB", ""), (None, None), ("AB_CD", "")]


def test_strip_prefix(spark):
    df = one_column(spark, ["NASX1", "nasX1", "NASNAS1", "XNAS1", "NA", None])
    got = [r[0] for r in df.select(C.strip_prefix("v")).collect()]
    assert got == ["X1", "X1", "NAS1", "XNAS1", "NA", None]


def test_parse_int_date(spark):
    df = one_column(spark, [20240229, 0, None, 2024011, 202401011, 20230230, -2024011, 10000101], "int")
    got = [r[0] for r in df.select(C.parse_int_date("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, dt.date(1000, 1, 1)]


def test_null_future_date(spark):
    as_of = dt.datetime(2025, 1, 1, 13, 0)
    df = one_column(spark, [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(1800, 1, 1), None], "date")
    got = [r[0] for r in df.select(C.null_future_date("v", as_of)).collect()]
    assert got == [dt.date(2025, 1, 1), None, dt.date(1800, 1, 1), None]


# (amount, quantity, price) -> (repaired amount, repaired price)
REPAIRS = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-5, 2, 10), (20, 10)),
    ((99, 2, 10), (20, 10)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((20, 2, -10), (20, 10)),
    ((99, 1, -40), (40, 99)),
    ((None, 2, -10), (20, None)),
    ((50, 2, 0), (0, 25)),
    ((50, 0, None), (50, None)),
    ((50, None, 10), (50, 10)),
]


def test_sales_repairs_read_raw_values(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s int, q int, p int")
    got = [tuple(r) for r in df.select(C.repair_amount("s", "q", "p"), C.repair_price("s", "q", "p")).collect()]
    assert got == [want for _, want in REPAIRS]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "FEMALE"), ("n/a", "FEMALE"), ("n/a", None), (None, "MALE")], "p string, f string")
    got = [r[0] for r in df.select(C.prefer_source("p", "f")).collect()]
    assert got == ["Male", "FEMALE", "n/a", "MALE"]


def test_cost_bands(spark):
    df = one_column(spark, [99, 100, 500, 501, 1000, 1001, None, -5], "int")
    got = [r[0] for r in df.select(L.band("v")).collect()]
    assert got == ["Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Above 1000", "Below 100"]


def test_segments(spark):
    rows = [(13, 5001), (13, 4999), (13, 5000), (12, 9000), (None, 9000), (13, None)]
    df = spark.createDataFrame(rows, "life int, spend long")
    got = [r[0] for r in df.select(L.segment_customer("life", "spend")).collect()]
    assert got == ["VIP", "Regular", "New", "New", "New", "New"]


def test_month_span(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 31), dt.date(2024, 2, 1)), (dt.date(2023, 1, 1), dt.date(2023, 1, 31)), (None, None)],
        "a date, b date",
    )
    assert [r[0] for r in df.select(L.month_span("a", "b")).collect()] == [13, 0, None]


@pytest.mark.parametrize(
    "part,whole,text",
    [
        (5500, 10647, "51.66%"),
        (5100, 10647, "47.9%"),
        (47, 10647, "0.44%"),
        (1, 2, "50%"),
        (1, 8, "12.5%"),
        (1, 800, "0.13%"),
        (-1, 800, "-0.13%"),
        (3, 0, "%"),
        (None, 10, "%"),
        (10, 10, "100%"),
    ],
)
def test_percent_text(spark, part, whole, text):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(L.percent_text("p", "w")).first()[0] == text


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (None, 2)], "a int, b int")
    assert [r[0] for r in df.select(L.int_div("a", "b")).collect()] == [3, -3, -3, None]


def test_label_by_sign(spark):
    df = one_column(spark, [5, -5, 0, None], "long")
    got = [r[0] for r in df.select(L.label_by_sign("v", "Up", "Down", "Flat")).collect()]
    assert got == ["Up", "Down", "Flat", "Flat"]


def _python_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


def test_parse_int_date_matches_python_on_many_values(spark):
    import random

    rnd = random.Random(11)
    values = [int(f"{y}{m:02d}{d:02d}") for y in (1999, 2000, 2023, 2024, 2100) for m in range(0, 14) for d in range(0, 33)]
    values += [rnd.randint(-99999999, 99999999) for _ in range(3000)]
    values += [0, 1, 9999999, 10000000, 10000101, 99991231, 99999999, 2**31 - 1, -(2**31), None]
    df = one_column(spark, values, "int")
    got = [r[0] for r in df.select(C.parse_int_date("v")).collect()]
    assert got == [_python_date(v) for v in values]


def test_parse_int_date_reads_long_numbers(spark):
    df = one_column(spark, [20240229, 2**40, -(2**62), 10**12 + 20240229, None], "long")
    assert [r[0] for r in df.select(C.parse_int_date("v")).collect()] == [dt.date(2024, 2, 29), None, None, None, None]


def test_cleansing_delivered_sales_is_compiled(spark):
    """Java interprets generated methods beyond 8,000 bytes, which is several times slower."""
    import contextlib
    import io
    import re

    from larkspur.plans.silver import clean_sales
    from larkspur.sources.extracts import typed_rows

    shape = "file_name string, received_at timestamp_ntz, line_no long, line string, target_table string, reason string"
    lines = spark.createDataFrame([], shape).persist()
    kept = ["file_name", "line_no", "received_at"]
    cleansed = clean_sales(typed_rows(lines, "crm_sales_details", keep=kept), keep=kept).selectExpr("*", "'a' AS attempt")
    code = io.StringIO()
    with contextlib.redirect_stdout(code):
        cleansed.explain(mode="codegen")
    lines.unpersist()
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code.getvalue())]
    assert sizes and max(sizes) <= 8000


def test_percent_text_matches_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rnd = random.Random(5)
    pairs = [(rnd.randint(-10**9, 10**9), rnd.choice([1, 3, 7, 8, 16, 400, 10**6, rnd.randint(1, 10**10)])) for _ in range(2000)]
    pairs += [(1, 800), (-1, 800), (5, 10**6 * 2), (-5, 10**6 * 2), (125, 100000)]

    def expect(p, w):
        q = (Decimal(p) * 100 / Decimal(w)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        text = format(q, "f")
        text = text.rstrip("0").rstrip(".") if "." in text else text
        return ("0" if text in ("-0", "") else text) + "%"

    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r[0] for r in df.select(L.percent_text("p", "w")).collect()]
    assert got == [expect(p, w) for p, w in pairs]


def test_amount_beyond_the_integer_range_is_null(spark):
    df = spark.createDataFrame([(None, 100_000, 100_000), (5, 100_000, 100_000), (6, 2, 3)], "s int, q int, p int")
    assert [r[0] for r in df.select(C.repair_amount("s", "q", "p")).collect()] == [None, None, 6]
