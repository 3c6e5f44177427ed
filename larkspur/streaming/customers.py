"""Streaming customer upserts: merge delivered revisions as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.plans.incremental import CUSTOMER_STATE, add_customers, init_customers
from larkspur.sources.extracts import lines_of, parse_lines, rejected_lines, typed_rows
from larkspur.sources.tables import TableStore
from larkspur.streaming.sales import COMMIT_SCHEMA, is_committed, committed, read_extract_stream

REJECTS = "stream_customer_rejects"
COMMITS = "stream_customer_commits"


class CustomerUpserts:
    """``foreachBatch`` sink adding accepted cust_info lines to the stored
    customers.  Merging them keeps the minimum of a total order per id, so a
    replayed batch or a re-sent file changes nothing; quarantined lines carry
    the batch attempt and count only once the attempt is committed."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if is_committed(store, batch_id, COMMITS):
            return
        attempt = uuid.uuid4().hex
        parsed = parse_lines(lines_of(batch, "crm_cust_info")).persist()
        store.write(rejected_lines(parsed).select("*", F.lit(attempt).alias("attempt")), REJECTS, "append")
        add_customers(typed_rows(parsed, "crm_cust_info"), store)
        commit = batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        store.write(commit, COMMITS, "append")
        parsed.unpersist()


def quarantined_customer_lines(store: TableStore) -> DataFrame | None:
    """Rejected cust_info lines of committed batches."""
    rows = committed(store, REJECTS, COMMITS)
    return None if rows is None else rows.drop("attempt")


def start_customer_upserts(
    spark: SparkSession,
    crm_cust_info: DataFrame,
    landing_dir: str,
    store: TableStore,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Seed the stored customers from a full extract (once), then merge every
    delivered cust_info file as it arrives."""
    if not store.exists(CUSTOMER_STATE):
        init_customers(crm_cust_info, store)
    stream = read_extract_stream(spark, landing_dir, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(CustomerUpserts(store))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
