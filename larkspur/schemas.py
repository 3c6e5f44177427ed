"""Declared schemas of the warehouse tables.

Bronze tables hold the extracts as delivered; silver tables the cleansed rows
plus the load time; gold the star schema.  Column order matters: delivered CSV
fields bind to columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Maximum length of every text column in bronze, in characters.
MAX_TEXT_LENGTH = 50


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def columns_schema(columns: str) -> T.StructType:
    """Build a nullable schema from "name type, name type, ..."."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE = {
    "crm_cust_info": columns_schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_material_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": columns_schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": columns_schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": columns_schema("cid string, bdate date, gen string"),
    "erp_loc_a101": columns_schema("cid string, cntry string"),
    "erp_px_cat_g1v2": columns_schema("id string, cat string, subcat string, maintenance string"),
}

BRONZE_TABLES = tuple(BRONZE)

# Delivered file stem (last path segment without ".csv" and "_<digits>") -> bronze table.
FILE_TARGETS = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "CUST_AZ12": "erp_cust_az12",
    "LOC_A101": "erp_loc_a101",
    "PX_CAT_G1V2": "erp_px_cat_g1v2",
}

SILVER = {
    "crm_cust_info": columns_schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_material_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": columns_schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": columns_schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": columns_schema("cid string, bdate date, gen string"),
    "erp_loc_a101": columns_schema("cid string, cntry string"),
    "erp_px_cat_g1v2": columns_schema("id string, cat string, subcat string, maintenance string"),
}

AUDIT_COLUMN = "dwh_create_date"

GOLD = {
    "dim_customers": columns_schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": columns_schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": columns_schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}

EXTRACT_LINES = columns_schema(
    "file_name string, received_at timestamp_ntz, line_no bigint, line string"
)

REJECTS = columns_schema(
    "file_name string, received_at timestamp_ntz, line_no bigint, line string, "
    "target_table string, reason string"
)
