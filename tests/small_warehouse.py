"""A small invented warehouse with hand-computed expected results.

Every row is made up for the tests.  ``·`` in the text stands for a space.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from larkspur.schemas import BRONZE

RAW = {
    "crm_cust_info": """
1,CU001,Old,Name,S,M,2020-01-01
1,CU001,·Ada·,Lee·,·m,f,2021-01-01
2,CU002,Bo,Kim,S,,2021-02-01
3,CU003,Cy,Roy,X,M,
4,CU004,Di,Oz,,,2021-04-01
,ZZ1,,,,,2020-05-01
,ZZ2,,,,,2020-06-01
""",
    "erp_cust_az12": """
NASCU001,1980-05-05,M
CU002,2999-01-01,·female·
nasCU003,1990-01-01,
""",
    "erp_loc_a101": """
CU-001,DE
CU-002,·USA
CU-003,·
CU-009,·France·
""",
    "crm_prd_info": """
10,BI-RB-R100,Racer,400,R·,2021-01-01,2020-12-01
11,BI-RB-R100,Racer,500,R,2022-01-01,
20,AC-HE-H200,Helmet,,s,2021-06-01,
30,XX-YY-T300,Tourer,1000,T,2021-06-01,
40,BI-MB-M400,Climber,1001,,2023-01-01,
""",
    "erp_px_cat_g1v2": """
BI_RB,Bikes,Road,Yes
BI_MB,Bikes,Mountain,Yes
AC_HE,Accessories,Helmets,No
""",
    "crm_sales_details": """
SO1,R100,1,20220131,20220207,20220212,3000,2,1500
SO2,R100,1,20230201,20230208,20230213,,2,1250
SO3,H200,2,20220115,20220122,20220127,7,2,
SO4,H200,2,20240310,20240317,20240322,99,1,-40
SO5,T300,3,20220401,20220408,20220413,2500,1,2500
SO6,T300,3,20230501,20230508,20230513,-1,1,2500
SO7,H200,4,0,2023011,,50,2,0
SO8,NOPE,99,20230215,20230222,20230227,100,1,100
""",
}


def _convert(value: str, type_name: str):
    value = value.replace("·", " ")
    if value == "":
        return None
    if type_name in ("bigint", "int"):
        return int(value)
    if type_name == "date":
        return dt.date.fromisoformat(value)
    if type_name == "timestamp_ntz":
        return dt.datetime.fromisoformat(value)
    return value


def parse_rows(name: str, text: str) -> list[tuple]:
    schema = BRONZE[name]
    rows = []
    for line in text.strip("\n").split("\n"):
        fields = line.split(",")
        rows.append(tuple(_convert(v, f.dataType.simpleString()) for v, f in zip(fields, schema.fields)))
    return rows


def write_source(spark: SparkSession, folder: str, raw: dict[str, str] = RAW) -> str:
    for name, text in raw.items():
        spark.createDataFrame(parse_rows(name, text), BRONZE[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def raw_tables(spark: SparkSession) -> dict:
    """The raw tables as DataFrames."""
    return {name: spark.createDataFrame(parse_rows(name, text), BRONZE[name]) for name, text in RAW.items()}


def expected(text: str) -> list[tuple]:
    """Expected rows as tuples of strings (None for empty fields)."""
    out = []
    for line in text.strip("\n").split("\n"):
        out.append(tuple(None if v == "" else v.replace("·", " ") for v in line.split(",")))
    return out


def as_text(rows) -> list[tuple]:
    def fmt(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return str(v).lower()
        return str(v)

    return [tuple(fmt(v) for v in r) for r in rows]


EXPECTED = {
    "dim_customers": """
1,,ZZ2,,,,n/a,n/a,,2020-06-01
2,1,CU001,Ada,Lee,Germany,Married,Female,1980-05-05,2021-01-01
3,2,CU002,Bo,Kim,United States,Single,FEMALE,,2021-02-01
4,3,CU003,Cy,Roy,n/a,n/a,Male,1990-01-01,
5,4,CU004,Di,Oz,,n/a,n/a,,2021-04-01
""",
    "dim_products": """
1,20,H200,Helmet,AC_HE,Accessories,Helmets,No,0,Other Sales,2021-06-01
2,30,T300,Tourer,XX_YY,,,,1000,Touring,2021-06-01
3,11,R100,Racer,BI_RB,Bikes,Road,Yes,500,Road,2022-01-01
4,40,M400,Climber,BI_MB,Bikes,Mountain,Yes,1001,n/a,2023-01-01
""",
    "fact_sales": """
SO1,3,2,2022-01-31,2022-02-07,2022-02-12,3000,2,1500
SO2,3,2,2023-02-01,2023-02-08,2023-02-13,2500,2,1250
SO3,1,3,2022-01-15,2022-01-22,2022-01-27,7,2,3
SO4,1,3,2024-03-10,2024-03-17,2024-03-22,40,1,99
SO5,2,4,2022-04-01,2022-04-08,2022-04-13,2500,1,2500
SO6,2,4,2023-05-01,2023-05-08,2023-05-13,2500,1,2500
SO7,1,5,,,,0,2,25
SO8,,,2023-02-15,2023-02-22,2023-02-27,100,1,100
""",
    "sales_by_year_month": """
2022,1,3007,2,4
2022,4,2500,1,1
2023,2,2600,1,3
2023,5,2500,1,1
2024,3,40,1,1
""",
    "sales_by_month": """
2022-01-01,3007,2,4
2022-04-01,2500,1,1
2023-02-01,2600,1,3
2023-05-01,2500,1,1
2024-03-01,40,1,1
""",
    "sales_by_month_label": """
2022-Apr,2500,1,1
2022-Jan,3007,2,4
2023-Feb,2600,1,3
2023-May,2500,1,1
2024-Mar,40,1,1
""",
    "cumulative_sales": """
2022-01-01,5507,5507,1334
2023-01-01,5100,10607,1308
2024-01-01,40,10647,905
""",
    "product_performance": """
2023,,100,100,0,Avg,,,No Change
2022,Helmet,7,23,-16,Below Average,,,No Change
2024,Helmet,40,23,17,Above Average,7,33,Increase
2022,Racer,3000,2750,250,Above Average,,,No Change
2023,Racer,2500,2750,-250,Below Average,3000,-500,Decrease
2022,Tourer,2500,2500,0,Avg,,,No Change
2023,Tourer,2500,2500,0,Avg,2500,0,No Change
""",
    "category_contribution": """
Bikes,5500,10647,51.66%
,5100,10647,47.9%
Accessories,47,10647,0.44%
""",
    "product_cost_segments": """
100-500,1
500-1000,1
Above 1000,1
Below 100,1
""",
    "customer_segments": """
New,2
Regular,1
VIP,1
""",
}

# Queries whose rows come in a defined order (ties excepted).
ORDERED = {
    "sales_by_year_month",
    "sales_by_month",
    "sales_by_month_label",
    "product_performance",
    "category_contribution",
}
