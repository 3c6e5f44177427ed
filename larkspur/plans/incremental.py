"""Incremental loads into silver: customer upserts and exactly-once sales
deliveries.

Both keep a small control table next to the data.  Data is written first and
the control row last, so a load stopped half way leaves data that no
committed control row points to, and readers ignore it; the rerun loads it
again under a new load id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.joins import keyed_join
from larkspur.plans.silver import CUSTOMER_COLUMNS, clean_sales, decode_customers, latest_customer_revisions
from larkspur.schemas import BRONZE, columns_schema
from larkspur.sources.buckets import KeyBuckets
from larkspur.sources.extracts import current_lines, lines_of, parse_lines, rejected_lines, typed_rows
from larkspur.sources.tables import TableStore, recreate_table

CUSTOMER_STATE = "customer_revisions_current"
CUSTOMER_CHANGES = "customer_revisions_added"
SALES_BASE = "sales_base"
SALES_INCREMENTS = "sales_increments"
SALES_LEDGER = "sales_deliveries"
REJECTS = "rejects"
DELIVERY = ["file_name", "received_at"]


def quarantine(rejected: DataFrame, store: TableStore) -> None:
    """Record rejected lines, each delivery's line once however often a load is repeated."""
    if store.exists(REJECTS):
        line = ["file_name", "received_at", "line_no"]
        rejected = rejected.join(store.read(REJECTS).select(line), line, "left_anti")
    store.write(rejected, REJECTS, "append")


# Customers --------------------------------------------------------------


def customer_state(store: TableStore) -> KeyBuckets:
    """The stored winning raw revision of every customer id, in buckets by id."""
    return KeyBuckets(store, CUSTOMER_STATE, "cst_id", BRONZE["crm_cust_info"])


def init_customers(crm_cust_info: DataFrame, store: TableStore) -> None:
    """Store the winning raw revision of every customer id of a full extract."""
    customer_state(store).replace(latest_customer_revisions(crm_cust_info))


def current_customers(store: TableStore) -> DataFrame:
    """Silver customers from the stored revisions and those added since."""
    revisions = customer_state(store).read()
    if store.exists(CUSTOMER_CHANGES):
        revisions = latest_customer_revisions(revisions.unionByName(store.read(CUSTOMER_CHANGES)))
    return decode_customers(revisions)


def add_customers(revisions: DataFrame, store: TableStore) -> None:
    """Store raw revisions beside the customers, without rewriting any.

    Once there are as many of them as customers, they are merged.  So all rewriting
    together grows with the revisions, however many small batches bring them.  A stop between
    the merge and the emptying of the added ones does no harm, as merging again changes nothing.
    """
    store.write(latest_customer_revisions(revisions), CUSTOMER_CHANGES, "append")
    added = store.read(CUSTOMER_CHANGES)
    if added.count() >= customer_state(store).read().count():
        customer_state(store).merge(added, latest_customer_revisions)
        recreate_table(store, CUSTOMER_CHANGES, added.schema)


def accepted_customer_rows(lines: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Customer revisions the bronze load accepts from the latest delivery of
    each cust_info file; rejected lines go to the store's quarantine."""
    parsed = parse_lines(current_lines(lines_of(lines, "crm_cust_info")))
    if store is not None:
        quarantine(rejected_lines(parsed), store)
    return typed_rows(parsed, "crm_cust_info")


def merge_customers(revisions: DataFrame, store: TableStore) -> DataFrame:
    """Merge raw revisions into the stored customers; returns silver customers.

    The kept revision per id is the minimum of a total order, which is
    associative, commutative and idempotent, so merging files in any order,
    one at a time or again gives the same table as cleansing all rows at once.
    Only the buckets of ids that ``revisions`` holds are rewritten.
    """
    customer_state(store).merge(revisions.select(*CUSTOMER_COLUMNS), latest_customer_revisions)
    return current_customers(store)


def upsert_customers(spark: SparkSession, crm_cust_info: DataFrame, lines: DataFrame, store: TableStore) -> DataFrame:
    """Silver customers from a full extract, merged with delivered revisions."""
    if not store.exists(CUSTOMER_STATE):
        init_customers(crm_cust_info, store)
    return merge_customers(accepted_customer_rows(lines, store), store)


# Sales ------------------------------------------------------------------


def init_sales(crm_sales_details: DataFrame, store: TableStore) -> None:
    """Store the cleansed lines of a full sales extract as the base."""
    store.write(clean_sales(crm_sales_details), SALES_BASE, "replace")


def _ledger(store: TableStore) -> DataFrame:
    schema = "load_id string, file_name string, received_at timestamp_ntz"
    return store.read(SALES_LEDGER, columns_schema(schema))


def pending_deliveries(lines: DataFrame, store: TableStore) -> DataFrame:
    """Sales deliveries (file_name, received_at) not yet committed."""
    deliveries = lines_of(lines, "crm_sales_details").groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("n"))
    done = _ledger(store).select(F.col("file_name").alias("__f"), F.col("received_at").alias("__r"))
    pending = keyed_join(
        deliveries, done, "file_name", "__f", "left_anti", extra=F.col("received_at") == F.col("__r")
    )
    return pending.select(*DELIVERY)


def load_sales_deliveries(lines: DataFrame, store: TableStore, max_deliveries: int | None = None) -> int:
    """Load the oldest pending sales deliveries (all, or at most
    ``max_deliveries``) and commit them; returns how many were loaded.

    The chosen deliveries are fixed in a written table first; then rows are
    written under a fresh load id, then the quarantine, and last the ledger
    rows that commit the load.
    """
    pending = pending_deliveries(lines, store)
    if max_deliveries is not None:
        pending = pending.orderBy("received_at", "file_name").limit(max_deliveries)
    load_id = uuid.uuid4().hex
    store.write(pending.select(F.lit(load_id).alias("load_id"), *DELIVERY), "pending", "replace")
    chosen = store.read("pending")
    count = chosen.count()
    if count == 0:
        return 0
    picked = keyed_join(
        lines_of(lines, "crm_sales_details"),
        chosen.select(F.col("file_name").alias("__f"), F.col("received_at").alias("__r")),
        "file_name",
        "__f",
        "left_semi",
        extra=F.col("received_at") == F.col("__r"),
    )
    parsed = parse_lines(picked)
    accepted = typed_rows(parsed, "crm_sales_details", keep=DELIVERY)
    cleaned = clean_sales(accepted, keep=DELIVERY).withColumn("load_id", F.lit(load_id))
    store.write(cleaned, SALES_INCREMENTS, "append")
    quarantine(rejected_lines(parsed), store)
    store.write(chosen, SALES_LEDGER, "append")
    return count


def current_sales(store: TableStore) -> DataFrame:
    """The base lines plus the committed lines of the latest delivery of each
    sales file, repeated lines kept."""
    base = store.read(SALES_BASE)
    ledger = _ledger(store)
    latest = ledger.groupBy("file_name").agg(F.max("received_at").alias("__r"))
    live = keyed_join(ledger, latest.withColumnRenamed("file_name", "__f"), "file_name", "__f", "left_semi",
                      extra=F.col("received_at") == F.col("__r")).select("load_id", *DELIVERY)
    if not store.exists(SALES_INCREMENTS):
        return base
    increments = store.read(SALES_INCREMENTS)
    kept = keyed_join(
        increments,
        live.select(F.col("load_id").alias("__l"), F.col("file_name").alias("__lf"), F.col("received_at").alias("__lr")),
        "load_id",
        "__l",
        "left_semi",
        extra=(F.col("file_name") == F.col("__lf")) & (F.col("received_at") == F.col("__lr")),
    )
    return base.unionByName(kept.select(*base.columns))


def incremental_sales_load(
    spark: SparkSession,
    crm_sales_details: DataFrame,
    lines: DataFrame,
    store: TableStore,
    max_deliveries: int | None = None,
) -> DataFrame:
    """Load every pending sales delivery (in chunks of ``max_deliveries`` in
    arrival order, or all at once) and return the resulting silver sales."""
    if not store.exists(SALES_BASE):
        init_sales(crm_sales_details, store)
    while load_sales_deliveries(lines, store, max_deliveries):
        if max_deliveries is None:
            break
    return current_sales(store)


def late_sales_lines(lines: DataFrame, max_days: int = 30) -> DataFrame:
    """Accepted sales lines of the latest deliveries whose order date lies more
    than ``max_days`` days before the day their file was received."""
    from larkspur.functions.cleanse import parse_int_date

    parsed = parse_lines(current_lines(lines_of(lines, "crm_sales_details")))
    rows = typed_rows(parsed, "crm_sales_details", keep=["file_name", "received_at", "line_no"])
    dated = rows.select(
        "file_name", "received_at", "line_no", "sls_ord_num",
        parse_int_date("sls_order_dt").alias("order_date"),
    ).withColumn("days_late", F.datediff(F.to_date("received_at"), F.col("order_date")).cast("int"))
    return dated.where(F.col("order_date").isNotNull() & (F.col("days_late") > F.lit(max_days)))
