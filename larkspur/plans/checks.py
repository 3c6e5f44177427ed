"""Data-quality checks over the raw, silver and gold tables.

Each returns the offending rows (or per-value counts) so a reviewer can see
what to fix.  Key checks are anti or semi joins through ``keyed_join``; counts
are single-pass aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.cleanse import parse_int_date, repair_amount, repair_price
from larkspur.operators.joins import keyed_join
from larkspur.operators.quality import (
    distinct_values,
    duplicate_keys,
    null_counts,
    orphan_keys,
    referenced_rows,
    rows_for_key,
    untrimmed_values,
)
from larkspur.operators.windows import neighbour_value

SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]

# Coded columns that cleansing maps, per raw table.
CODED_COLUMNS = {
    "crm_cust_info": ["cst_material_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Natural keys found in more than one row of either dimension."""
    cust = duplicate_keys(customers, ["customer_id"]).select(
        F.lit("dim_customers").alias("dimension"),
        F.col("customer_id").cast("string").alias("natural_key"),
        "row_count",
    )
    prod = duplicate_keys(products, ["product_number"]).select(
        F.lit("dim_products").alias("dimension"),
        F.col("product_number").alias("natural_key"),
        "row_count",
    )
    return cust.unionByName(prod)


def fact_fanout_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales line groups that the fact repeats through duplicate dimension keys.

    Only keys found more than once in a dimension can repeat a line, so the
    lines are grouped first (partial aggregation) and then matched against
    those few keys.
    """
    groups = sales.groupBy("sls_ord_num", "sls_prd_key", "sls_cust_id").agg(
        F.count(F.lit(1)).alias("sales_rows")
    )
    prod_dups = duplicate_keys(products, ["product_number"], "__pc").withColumnRenamed(
        "product_number", "__pn"
    )
    cust_dups = duplicate_keys(customers, ["customer_id"], "__cc").withColumnRenamed(
        "customer_id", "__ci"
    )
    joined = keyed_join(groups, prod_dups, "sls_prd_key", "__pn", "left")
    joined = keyed_join(joined, cust_dups, "sls_cust_id", "__ci", "left")
    fact_rows = (
        F.col("sales_rows")
        * F.greatest(F.lit(1), F.coalesce(F.col("__pc"), F.lit(1)))
        * F.greatest(F.lit(1), F.coalesce(F.col("__cc"), F.lit(1)))
    )
    return joined.where(F.col("__pc").isNotNull() | F.col("__cc").isNotNull()).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sales_rows").cast("long"),
        fact_rows.cast("long").alias("fact_rows"),
    )


def orphan_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed sales lines whose customer id matches no cleansed customer."""
    return orphan_keys(sales, customers, "sls_cust_id", "cst_id").select(*SALES_COLUMNS)


def orphan_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Cleansed sales lines whose product key matches no product version."""
    return orphan_keys(sales, products, "sls_prd_key", "prd_key").select(*SALES_COLUMNS)


def orphan_product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions whose category id is missing from the category master."""
    return orphan_keys(products, categories, "cat_id", "id").select("prd_id", "cat_id", "prd_key", "prd_nm")


def orphan_locations(locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Location rows whose customer id matches no CRM customer key."""
    return orphan_keys(locations, customers, "cid", "cst_key").select("cid", "cntry")


def sold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product versions whose key appears in at least one sales line."""
    return referenced_rows(products, sales, "prd_key", "sls_prd_key").select(
        "prd_id", "cat_id", "prd_key", "prd_nm"
    )


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def untrimmed_values_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text values with leading or trailing spaces in every string column."""
    parts = [
        untrimmed_values(df, _string_columns(df)).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return _union(parts)


def column_value_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct raw values and their counts in the coded columns."""
    parts = [
        distinct_values(tables[name], cols).select(F.lit(name).alias("table_name"), "*")
        for name, cols in CODED_COLUMNS.items()
        if name in tables
    ]
    return _union(parts)


def column_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and NULL counts of every column of every table."""
    parts = [null_counts(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return _union(parts)


def customer_revisions(crm_cust_info: DataFrame, customer_id: int | None = 11037) -> DataFrame:
    """All raw revisions of one customer id."""
    return rows_for_key(crm_cust_info, "cst_id", customer_id)


def repaired_sales_lines(crm_sales_details: DataFrame) -> DataFrame:
    """Raw sales lines whose amount or price cleansing changes (NULL-safe)."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    out = crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col(s).alias("raw_sales"),
        F.col(q).alias("raw_quantity"),
        F.col(p).alias("raw_price"),
        repair_amount(s, q, p).alias("sales"),
        repair_price(s, q, p).alias("price"),
    )
    changed = ~F.col("sales").eqNullSafe(F.col("raw_sales")) | ~F.col("price").eqNullSafe(F.col("raw_price"))
    return out.where(changed)


def invalid_sales_dates(crm_sales_details: DataFrame) -> DataFrame:
    """Raw sales lines with a present date integer that is not a valid date."""
    names = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    failing = [F.when(F.col(c).isNotNull() & parse_int_date(c).isNull(), F.lit(c)) for c in names]
    out = crm_sales_details.select(
        "sls_ord_num", "sls_prd_key", *names, F.concat_ws(",", *failing).alias("invalid_columns")
    )
    return out.where(F.col("invalid_columns") != F.lit(""))


def sales_date_order_violations(sales: DataFrame) -> DataFrame:
    """Cleansed sales lines whose order, ship and due dates are out of sequence."""
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    bad = F.coalesce(o > s, F.lit(False)) | F.coalesce(o > d, F.lit(False)) | F.coalesce(s > d, F.lit(False))
    return sales.where(bad).select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def customer_source_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """For every customer number in CRM or ERP: known to CRM, and how many
    demographic and location rows carry it.  One union and one aggregate."""
    tagged = (
        customers.select(F.col("cst_key").alias("customer_number"), F.lit(1).alias("c"), F.lit(0).alias("d"), F.lit(0).alias("l"))
        .unionByName(demographics.select(F.col("cid").alias("customer_number"), F.lit(0).alias("c"), F.lit(1).alias("d"), F.lit(0).alias("l")))
        .unionByName(locations.select(F.col("cid").alias("customer_number"), F.lit(0).alias("c"), F.lit(0).alias("d"), F.lit(1).alias("l")))
        .where(F.col("customer_number").isNotNull())
    )
    return tagged.groupBy("customer_number").agg(
        (F.max("c") > 0).alias("in_crm"),
        F.sum("d").cast("long").alias("demographics_rows"),
        F.sum("l").cast("long").alias("location_rows"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_cost_changes(products: DataFrame) -> DataFrame:
    """Cost change of each product version against the previous version of
    the same chain (same category id and product key), ordered by start date
    (NULLs first), version id and cost."""
    order = ["prd_start_dt", "prd_id", "prd_cost"]
    chained = neighbour_value(products, ["cat_id", "prd_key"], order, "prd_cost", "prev_cost")
    return chained.select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_cost",
        F.col("prev_cost").cast("int").alias("prev_cost"),
        (F.col("prd_cost") - F.col("prev_cost")).cast("int").alias("cost_change"),
    )


def layer_reconciliation(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame]
) -> DataFrame:
    """Rows (and, for sales, amounts) of customers, products and sales in each
    layer.  Every figure is a scalar subquery, a plain aggregate over its
    table, so the three rows need no join between the layers."""
    spark = next(iter(bronze.values())).sparkSession

    def rows(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    def amount(df: DataFrame, col: str):
        return df.select(F.sum(col).cast("long")).scalar()

    none = F.lit(None).cast("long")
    entities = [
        ("customers", "crm_cust_info", "dim_customers", None),
        ("products", "crm_prd_info", "dim_products", None),
        ("sales", "crm_sales_details", "fact_sales", ("sls_sales", "sales_amount")),
    ]
    parts = []
    for entity, table, gold_name, amounts in entities:
        parts.append(
            spark.range(1).select(
                F.lit(entity).alias("entity"),
                rows(bronze[table]).alias("bronze_rows"),
                rows(silver[table]).alias("silver_rows"),
                rows(gold[gold_name]).alias("gold_rows"),
                (amount(bronze[table], amounts[0]) if amounts else none).alias("bronze_amount"),
                (amount(silver[table], amounts[0]) if amounts else none).alias("silver_amount"),
                (amount(gold[gold_name], amounts[1]) if amounts else none).alias("gold_amount"),
            )
        )
    return _union(parts)


def delivery_audit(lines: DataFrame) -> DataFrame:
    """One row per delivered file name: its bronze table, how many times and
    when it was delivered, and how many data lines of its latest delivery the
    bronze load accepts and rejects.  Both sides are reduced to one row per
    file before they meet."""
    from larkspur.sources.extracts import current_lines, latest_deliveries, parse_lines

    deliveries = (
        lines.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    targets = latest_deliveries(lines).select(F.col("file_name").alias("__tf"), "target_table")
    parsed = parse_lines(current_lines(lines)).groupBy(F.col("file_name").alias("__pf")).agg(
        F.count_if(F.col("reason").isNull()).alias("__ok"),
        F.count_if(F.col("reason").isNotNull()).alias("__bad"),
    )
    joined = keyed_join(deliveries, targets, "file_name", "__tf", "left")
    joined = keyed_join(joined, parsed, "file_name", "__pf", "left")
    return joined.select(
        "file_name",
        "target_table",
        "deliveries",
        "first_received_at",
        "last_received_at",
        F.coalesce("__ok", F.lit(0)).cast("long").alias("lines_accepted"),
        F.coalesce("__bad", F.lit(0)).cast("long").alias("lines_rejected"),
    )
