"""Streaming sales ingestion, monthly totals and daily totals with a lateness allowance."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.operators.joins import keyed_join
from larkspur.plans.silver import clean_sales
from larkspur.schemas import EXTRACT_LINES, columns_schema
from larkspur.sources.extracts import lines_of, parse_lines, rejected_lines, typed_rows
from larkspur.sources.tables import TableStore

INGESTED = "stream_sales"
TAKEN = "stream_taken_lines"
REJECTS = "stream_rejects"
MONTHS = "stream_months"
COMMITS = "stream_commits"
DAYS = "stream_daily_partials"
LATE = "stream_late_lines"
ARRIVALS = "stream_arrivals"
DAILY_COMMITS = "stream_daily_commits"

COMMIT_SCHEMA = columns_schema("batch_id bigint, attempt string")


def read_extract_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines arriving as Parquet files under ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(EXTRACT_LINES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def committed(store: TableStore, name: str, commits_table: str = COMMITS) -> DataFrame | None:
    """Rows of ``name`` written by committed batch attempts (None before the
    first write)."""
    if not store.exists(name):
        return None
    commits = store.read(commits_table, COMMIT_SCHEMA).select(F.col("attempt").alias("__a"))
    return keyed_join(store.read(name), commits, "attempt", "__a", "left_semi")


def is_committed(store: TableStore, batch_id: int, commits_table: str = COMMITS) -> bool:
    if not store.exists(commits_table):
        return False
    return store.read(commits_table).where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0


def first_accepted(parsed: DataFrame) -> DataFrame:
    """Of each line's deliveries, the first accepted one and the different texts rejected before it."""
    # File names begin alike, so rows are sorted by a number first, which is much faster to compare.
    parsed = parsed.withColumn("__place", F.xxhash64("file_name", "line_no"))
    line = Window.partitionBy("__place", "file_name", "line_no").orderBy("received_at", "line")
    same_text = Window.partitionBy("__place", "file_name", "line_no", "line").orderBy("received_at")
    accepted_before = F.count_if(F.col("reason").isNull()).over(line.rowsBetween(Window.unboundedPreceding, -1))
    ranked = parsed.withColumn("__accepted", accepted_before).withColumn("__copy", F.row_number().over(same_text))
    return ranked.where("__accepted = 0 AND __copy = 1").drop("__place", "__accepted", "__copy")


def _line_block():
    return F.shiftright("line_no", 6)


def taken_lines(lines: DataFrame) -> DataFrame:
    """Places of ``lines`` in their files: a row for each ``block`` of 64 lines, with a bit for each line."""
    bits = F.expr("bit_or(shiftleft(1L, int(line_no & 63)))").alias("lines")
    return lines.groupBy("file_name", _line_block().alias("block")).agg(bits)


class SalesIngest:
    """``foreachBatch`` sink: cleanse new sales lines into stored silver rows.

    Per batch: lines of sales files, minus lines already taken by committed
    batches (looked up only for files seen before); parsed as the bronze load
    does; the earliest accepted delivery of each (file_name, line_no) cleansed,
    and what was rejected before it quarantined.  Results are the same however
    the deliveries are split into batches.  The totals of the months that the
    accepted lines belong to are brought up to date with them.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def _untaken(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Lines whose place in their file no committed batch has taken; ``files`` has the files' names."""
        taken = committed(self.store, TAKEN)
        if taken is None:
            return lines
        # Only lines of files that appear in this batch can collide; the
        # batch's file names (one row per file) narrow the lookup first.
        seen = keyed_join(taken, files, "file_name", "__bf", "left_semi").select(
            F.col("file_name").alias("__tf"), F.col("block").alias("__tb"), F.col("lines").alias("__tl")
        )
        same_line = (_line_block() == F.col("__tb")) & F.expr("getbit(__tl, int(line_no & 63)) = 1")
        return keyed_join(lines, seen, "file_name", "__tf", "left_anti", extra=same_line)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if is_committed(store, batch_id):
            return
        attempt = uuid.uuid4().hex
        # The batch feeds several writes; keep its parsed lines instead of
        # re-reading and re-parsing the source files for each of them.
        lines = lines_of(batch, "crm_sales_details")
        files = lines.select(F.col("file_name").alias("__bf")).distinct().persist()
        parsed = first_accepted(parse_lines(self._untaken(lines, files))).persist()
        kept = ["file_name", "line_no", "received_at"]
        accepted = clean_sales(typed_rows(parsed, "crm_sales_details", keep=kept), keep=kept)
        tag = F.lit(attempt).alias("attempt")
        written = store.write(accepted.select("*", tag), INGESTED, "append")
        rejected, known = rejected_lines(parsed), committed(store, REJECTS)
        if known is not None:  # a line sent again unchanged is recorded already
            same = ["file_name", "line_no", "line"]
            rejected = rejected.join(known.select(same), same, "left_anti")
        store.write(rejected.select("*", tag), REJECTS, "append")
        # A rejected line may be corrected when its file is sent again.
        store.write(taken_lines(parsed.where("reason IS NULL")).select("*", tag), TAKEN, "append")
        months = add_to_months(store, store.spark.read.parquet(written)).select("*", F.lit(batch_id).cast("long").alias("batch_id"), tag)
        store.write(months, MONTHS, "append")
        commit = batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        store.write(commit, COMMITS, "append")
        parsed.unpersist()
        files.unpersist()


def _latest_months(store: TableStore, among: list[dt.date] | None = None) -> DataFrame | None:
    """The newest committed state of each month, or of those ``among`` the given ones."""
    states = committed(store, MONTHS)
    if states is None:
        return None
    if among is not None:
        states = states.where(F.col("order_month").isin(among))
    newest = states.groupBy("order_month").agg(F.max("batch_id").alias("batch_id"))
    return states.join(newest, ["order_month", "batch_id"], "left_semi").drop("batch_id", "attempt")


def add_to_months(store: TableStore, lines: DataFrame) -> DataFrame:
    """New state of the months that ``lines`` belong to, these lines included.

    A month's customers are kept as bitmaps, one for each range of ids
    (``id_range``), which can be merged and counted exactly.  Lines without a
    customer have no range.  Months without new lines are neither read nor written.
    """
    dated = lines.where("sls_order_dt IS NOT NULL").withColumn("order_month", F.trunc("sls_order_dt", "month"))
    added = dated.groupBy("order_month", F.bitmap_bucket_number("sls_cust_id").alias("id_range")).agg(
        F.sum("sls_sales").cast("long").alias("sales"),
        F.sum("sls_quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.bitmap_construct_agg(F.bitmap_bit_position("sls_cust_id")).alias("customers"),
    )
    touched = [r.order_month for r in dated.select("order_month").distinct().collect()]  # bounded by the calendar
    known = _latest_months(store, touched)
    if known is None:
        return added
    return added.unionByName(known).groupBy("order_month", "id_range").agg(
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum("lines").alias("lines"),
        F.bitmap_or_agg("customers").alias("customers"),
    )


def start_sales_ingest(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it stops once every
    file present has been processed."""
    stream = read_extract_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(SalesIngest(store)).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_sales(store: TableStore) -> DataFrame:
    """Committed ingested lines: file_name, line_no and the cleansed columns."""
    return committed(store, INGESTED).drop("attempt", "received_at")


def stored_monthly_totals(store: TableStore) -> DataFrame:
    """Totals of each month as last stored; the number of different customers is exact."""
    return _latest_months(store).groupBy("order_month").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.bitmap_count("customers")).alias("total_customers"),
        F.sum("lines").alias("order_lines"),
    )


def _day_closed(order_date: str, at: str, lateness_days: int):
    """Whether the day of ``order_date`` was closed when ``at`` came."""
    return F.col(at) >= F.date_add(order_date, lateness_days + 1).cast("timestamp_ntz")


class DailySales:
    """``foreachBatch`` sink: daily sales per order date, closed after a lateness allowance.

    A day takes lines received up to ``lateness_days`` days after it ends.  Each
    line is judged by its own arrival, not by what its batch held, so the result
    is the same however deliveries are split into batches.  Late lines are
    stored apart.  Partial sums per day are stored for each batch, and the
    latest arrival tells which days are closed.
    """

    def __init__(self, store: TableStore, lateness_days: int):
        self.ingest = SalesIngest(store)
        self.store, self.lateness_days = store, lateness_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        self.ingest(batch, batch_id)
        if is_committed(store, batch_id, DAILY_COMMITS):
            return
        attempt = uuid.uuid4().hex
        tag = F.lit(attempt).alias("attempt")
        # One batch has one attempt; its plain value lets Spark skip the files of all others.
        taken = [r.attempt for r in store.read(COMMITS).where(F.col("batch_id") == batch_id).collect()]
        lines = store.read(INGESTED).where(F.col("attempt").isin(taken)).drop("attempt")
        late = _day_closed("sls_order_dt", "received_at", self.lateness_days)
        dated = lines.where("sls_order_dt IS NOT NULL")
        store.write(dated.where(late).select("*", tag), LATE, "append")
        sums = dated.where(~late).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
            F.sum("sls_sales").cast("long").alias("total_sales"),
            F.sum("sls_quantity").cast("long").alias("total_quantity"),
            F.count(F.lit(1)).alias("order_lines"),
        )
        store.write(sums.select("*", tag), DAYS, "append")
        store.write(batch.agg(F.max("received_at").alias("latest")).select("*", tag), ARRIVALS, "append")
        store.write(batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA), DAILY_COMMITS, "append")


def closed_daily_sales(store: TableStore, lateness_days: int = 7) -> DataFrame:
    """Totals of every day that takes no more lines."""
    latest = committed(store, ARRIVALS, DAILY_COMMITS).agg(F.max("latest").alias("latest"))
    days = committed(store, DAYS, DAILY_COMMITS).groupBy("order_date").agg(
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("order_lines").alias("order_lines"),
    )
    closed = days.join(F.broadcast(latest), _day_closed("order_date", "latest", lateness_days))  # one row
    return closed.select("order_date", "total_sales", "total_quantity", "order_lines")


def late_lines(store: TableStore) -> DataFrame:
    """Lines that came after their day was closed."""
    return committed(store, LATE, DAILY_COMMITS).drop("attempt")


def start_daily_sales(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_location: str,
    lateness_days: int = 7,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sum each day's sales from every file present, then stop; see ``closed_daily_sales``."""
    stream = read_extract_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(DailySales(store, lateness_days))
    return writer.option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
