"""Silver layer: cleanse, deduplicate and standardise each bronze table.

Each transform is one ``select`` (plus, for customers, one aggregate and, for
products, one window), so cleansing rules all read raw values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions import cleanse as C
from larkspur.operators.dedup import latest_per_key
from larkspur.operators.windows import derive_validity

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)

CUSTOMER_COLUMNS = [
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_material_status",
    "cst_gndr",
    "cst_create_date",
]


def latest_customer_revisions(crm_cust_info: DataFrame) -> DataFrame:
    """The newest raw revision per cst_id (NULL ids form one group); ties on the
    creation date go to the smallest raw key, names and codes, NULLs first."""
    return latest_per_key(
        crm_cust_info.select(*CUSTOMER_COLUMNS),
        keys=["cst_id"],
        order="cst_create_date",
        tiebreak=["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"],
    )


def decode_customers(revisions: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender of raw revisions."""
    return revisions.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        F.col("cst_key"),
        C.trim_text("cst_firstname").alias("cst_firstname"),
        C.trim_text("cst_lastname").alias("cst_lastname"),
        C.decode_codes("cst_material_status", C.MARITAL_STATUS).alias("cst_material_status"),
        C.decode_codes("cst_gndr", C.CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date").cast("date").alias("cst_create_date"),
    )


def clean_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Latest revision per customer id, names trimmed, codes decoded."""
    return decode_customers(latest_customer_revisions(crm_cust_info))


def clean_products(crm_prd_info: DataFrame) -> DataFrame:
    """Split the composite key, default the cost, decode the line, and derive
    each version's end from the next version of the same raw key."""
    cat_id, prd_key = C.split_composite_key("prd_key")
    staged = crm_prd_info.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        cat_id.alias("cat_id"),
        prd_key.alias("prd_key"),
        F.col("prd_nm"),
        C.fill_default("prd_cost").cast("int").alias("prd_cost"),
        C.decode_codes("prd_line", C.PRODUCT_LINE).alias("prd_line"),
        C.to_calendar_date("prd_start_dt").alias("prd_start_dt"),
        F.col("prd_key").alias("__raw_key"),
    )
    versions = derive_validity(
        staged, keys=["__raw_key"], start="prd_start_dt", tiebreak=["prd_id"], end="prd_end_dt"
    )
    return versions.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"
    )


def clean_sales(crm_sales_details: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse the three date integers and repair amount and price from raw
    values; ``keep`` columns (such as the source file) lead the output."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return crm_sales_details.select(
        *(keep or []),
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        C.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_amount(s, q, p).alias("sls_sales"),
        F.col(q).cast("int").alias("sls_quantity"),
        C.repair_price(s, q, p).alias("sls_price"),
    )


def clean_demographics(erp_cust_az12: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Strip the NAS prefix, null future birth dates, standardise gender."""
    return erp_cust_az12.select(
        C.strip_prefix("cid").alias("cid"),
        C.null_future_date(F.col("bdate").cast("date"), as_of).alias("bdate"),
        C.decode_codes("gen", C.ERP_GENDER).alias("gen"),
    )


def clean_locations(erp_loc_a101: DataFrame) -> DataFrame:
    """Remove hyphens from ids and expand country codes."""
    return erp_loc_a101.select(
        C.remove_separator("cid").alias("cid"),
        C.standardize_values("cntry").alias("cntry"),
    )


def clean_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """The category master, copied unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance")


def with_audit_timestamp(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Append ``dwh_create_date``, the load time, to every row."""
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return df.withColumn("dwh_create_date", F.lit(stamp).cast("timestamp_ntz"))


SILVER_TRANSFORMS = {
    "crm_cust_info": lambda df, as_of: clean_customers(df),
    "crm_prd_info": lambda df, as_of: clean_products(df),
    "crm_sales_details": lambda df, as_of: clean_sales(df),
    "erp_cust_az12": lambda df, as_of: clean_demographics(df, as_of),
    "erp_loc_a101": lambda df, as_of: clean_locations(df),
    "erp_px_cat_g1v2": lambda df, as_of: clean_categories(df),
}
