"""Load pipelines: bronze from delivered files, silver from bronze, gold from
silver, and the full refresh that chains them with the reports.

Each stage reads what the previous stage stored, writes its tables as new
committed segments of a ``TableStore`` and reports row counts read back from
storage.  A failing stage raises before later stages start, and a failed
write leaves the previous contents of its table readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.operators.keys import drop_checkpoints
from larkspur.plans import gold, reports, silver
from larkspur.schemas import AUDIT_COLUMN, BRONZE, BRONZE_TABLES, GOLD, REJECTS, SILVER
from larkspur.sources.extracts import current_lines, latest_deliveries, parse_lines, rejected_lines, typed_rows
from larkspur.sources.published import publish_tables
from larkspur.sources.tables import TableStore, append_load, full_refresh

PARSED = "_parsed_extracts"
# Independent table writes submitted at once; Spark runs their jobs side by
# side, which keeps executors busy when single tables are small.
PARALLEL_WRITES = 6


def run_all(actions: list[Callable[[], object]]) -> list[object]:
    """Run independent actions (Spark jobs) concurrently; re-raise the first
    failure after all have finished, so no write is left half-submitted."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = [pool.submit(a) for a in actions]
        wait(futures)
    return [f.result() for f in futures]
REJECTS_TABLE = "bronze_rejects"
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
# Stored silver schemas: the cleansed columns plus the load time.
SILVER_STORED = {
    name: T.StructType(list(schema.fields) + [T.StructField(AUDIT_COLUMN, T.TimestampNTZType())])
    for name, schema in SILVER.items()
}


def _names(spark: SparkSession, names, column: str = "table_name") -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{column} string")


def load_bronze(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """Full-refresh the six bronze tables and the quarantine from delivered lines.

    The latest delivery of every file is parsed once and staged, partitioned by
    target table; each bronze table is then written from its own partition.
    Returns table_name, files, rows_loaded, rows_rejected for all six tables.
    """
    current = current_lines(lines)
    staged = parse_lines(current)
    store.write(staged, PARSED, "replace", partition_by=["target_table"])
    parsed = store.read(PARSED, staged.schema)  # without lines there are no files to take it from
    writes = [lambda t=table: full_refresh(typed_rows(parsed, t), store, t, BRONZE[t]) for table in BRONZE_TABLES]
    writes.append(lambda: store.write(rejected_lines(parsed), REJECTS_TABLE, "replace"))
    run_all(writes)

    files = (
        latest_deliveries(lines)
        .groupBy(F.col("target_table").alias("table_name"))
        .agg(F.count(F.lit(1)).alias("files"))
    )
    counts = parsed.groupBy(F.col("target_table").alias("table_name")).agg(
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    return (
        _names(spark, BRONZE_TABLES)
        .join(F.broadcast(files), "table_name", "left")
        .join(F.broadcast(counts), "table_name", "left")
        .select(
            "table_name",
            F.coalesce("files", F.lit(0)).cast("long").alias("files"),
            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
            F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
        )
    )


def load_bronze_files(
    spark: SparkSession,
    csv_dir: str,
    store: TableStore,
    globs: dict[str, str] | None = None,
    max_errors: int | None = None,
) -> DataFrame:
    """Full-refresh the six bronze tables from CSV files under ``csv_dir``.

    Files are matched per table by name pattern (``cust_info_00.csv`` and so
    on).  Each table is read once, staged, and typed; with ``max_errors`` a
    table whose rejected lines exceed it fails before its bronze table is
    replaced.  Returns table_name, files, rows_loaded, rows_rejected.
    """
    from larkspur.sources.csv_files import default_globs, read_csv_text, typed_csv_rows

    patterns = globs or default_globs()

    def load(table: str) -> tuple[str, int, int, int]:
        staged_name = f"_csv_{table}"
        store.write(read_csv_text(spark, csv_dir, table, patterns[table]), staged_name, "replace")
        staged = store.read(staged_name)
        counts = staged.agg(
            F.count_distinct("file_name").alias("files"),
            F.count_if(F.col("reason").isNull()).alias("ok"),
            F.count_if(F.col("reason").isNotNull()).alias("bad"),
        ).first()
        if max_errors is not None and counts["bad"] > max_errors:
            raise ValueError(f"{table}: {counts['bad']} rejected lines exceed the limit of {max_errors}")
        store.write(typed_csv_rows(staged, table), table, "replace")
        return table, counts["files"], counts["ok"], counts["bad"]

    rows = run_all([lambda t=table: load(t) for table in BRONZE_TABLES])
    return spark.createDataFrame(rows, "table_name string, files bigint, rows_loaded bigint, rows_rejected bigint")


def bronze_rejects(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """The quarantine written by a full bronze load."""
    load_bronze(spark, lines, store)
    return store.read(REJECTS_TABLE, REJECTS)


def _silver_frames(bronze: dict[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    return {
        name: silver.with_audit_timestamp(silver.SILVER_TRANSFORMS[name](bronze[name], as_of), as_of)
        for name in BRONZE_TABLES
    }


def load_silver(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    store: TableStore,
    as_of: dt.datetime = silver.DEFAULT_AS_OF,
    mode: str = "replace",
) -> DataFrame:
    """Write the six silver tables from bronze (``replace`` or ``append``) and
    return table_name and the stored row count of each."""
    frames = _silver_frames(bronze, as_of)
    load = full_refresh if mode == "replace" else append_load
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    run_all([lambda n=name, df=df: load(df, store, n, SILVER_STORED[n]) for name, df in frames.items()])
    counts = list(zip(BRONZE_TABLES, run_all([lambda n=name: store.count(n) for name in BRONZE_TABLES])))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def read_layer(store: TableStore, schemas: dict) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in schemas}


def build_gold(spark: SparkSession, silver_tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Store both dimensions and the fact built from them, and publish them by name.

    Members are numbered anew (``gold_refresh`` keeps their keys).  Returns
    table_name and the stored row count of each table.
    """
    store_star(spark, silver_tables, store)
    counts = list(zip(GOLD_TABLES, run_all([lambda n=name: store.count(n) for name in GOLD_TABLES])))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def store_star(
    spark: SparkSession,
    silver_tables: dict[str, DataFrame],
    store: TableStore,
    rekey: Callable[[str, DataFrame], DataFrame] = lambda name, dimension: dimension,
    beside: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] = lambda dimensions: {},
) -> None:
    """Store the star as one release of ``store``, its dimensions numbered by ``rekey``.

    Readers see the former star until the new one is complete, so sales never meet
    the keys of another run.  SQL users of all sessions find the tables as views of the
    current database, which switch together too.  ``beside`` makes further tables of the
    release from the stored dimensions.
    """
    release = uuid.uuid4().hex
    s = silver_tables
    makers = {
        "dim_customers": lambda: gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
    }

    def store_dimension(name: str) -> str:
        made = rekey(name, makers[name]())
        path = full_refresh(made, store, name, GOLD[name], release)
        drop_checkpoints(made)
        return path

    paths = dict(zip(makers, run_all([lambda n=name: store_dimension(n) for name in makers]), strict=True))
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    fact = gold.fact_sales(s["crm_sales_details"], stored["dim_products"], stored["dim_customers"])
    paths["fact_sales"] = full_refresh(fact, store, "fact_sales", GOLD["fact_sales"], release)
    further = beside(stored)
    for name, table in further.items():
        store.write(table, name, "replace", release=release)
    store.publish_release(release, [*GOLD_TABLES, *further])
    publish_tables(spark, "gold_release", {name: [paths[name]] for name in GOLD_TABLES})


REPORTS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "sales_by_year_month": lambda g: reports.sales_by_year_month(g["fact_sales"]),
    "sales_by_month": lambda g: reports.sales_by_period(g["fact_sales"], "month"),
    "sales_by_month_label": lambda g: reports.sales_by_period_label(g["fact_sales"]),
    "cumulative_sales": lambda g: reports.cumulative_sales(g["fact_sales"], "year"),
    "product_performance": lambda g: reports.product_performance(g["fact_sales"], g["dim_products"]),
    "category_contribution": lambda g: reports.category_contribution(g["fact_sales"], g["dim_products"]),
    "product_cost_segments": lambda g: reports.product_cost_segments(g["dim_products"]),
    "customer_segments": lambda g: reports.customer_segments(g["fact_sales"]),
}


class Warehouse:
    """The four layers of one warehouse, each a ``TableStore`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.bronze = TableStore(spark, f"{root}/bronze")
        self.silver = TableStore(spark, f"{root}/silver")
        self.gold = TableStore(spark, f"{root}/gold")
        self.report = TableStore(spark, f"{root}/report")
        self.control = TableStore(spark, f"{root}/control")


def refresh_warehouse(
    spark: SparkSession,
    lines: DataFrame,
    warehouse: Warehouse,
    as_of: dt.datetime = silver.DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Bronze from delivered lines, then silver, gold and the eight reports,
    each over the previous layer as stored.

    With a ``run_id``, each finished stage is recorded in the store, and a
    restart with the same id resumes after the last finished stage; every
    stage replaces its tables, so the final tables equal one uninterrupted
    run.  Returns layer, table_name and rows of every stored table.
    """
    wh = warehouse
    done = _finished_stages(wh.control, run_id)

    def stage(name: str, action: Callable[[], object]) -> None:
        if name in done:
            return
        action()
        if run_id is not None:
            progress = spark.createDataFrame([(run_id, name)], "run_id string, stage string")
            wh.control.write(progress, "progress", "append")

    stage("bronze", lambda: load_bronze(spark, lines, wh.bronze))
    stage("silver", lambda: load_silver(spark, read_layer(wh.bronze, BRONZE), wh.silver, as_of))
    stage("gold", lambda: build_gold(spark, read_layer(wh.silver, SILVER), wh.gold))

    def run_reports() -> None:
        g = read_layer(wh.gold, GOLD)
        run_all([lambda n=name, make=make: wh.report.write(make(g), n, "replace") for name, make in REPORTS.items()])

    stage("report", run_reports)
    rows = (
        [("bronze", n, wh.bronze.count(n)) for n in BRONZE_TABLES]
        + [("silver", n, wh.silver.count(n)) for n in BRONZE_TABLES]
        + [("gold", n, wh.gold.count(n)) for n in GOLD_TABLES]
        + [("report", n, wh.report.count(n)) for n in REPORTS]
    )
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def _finished_stages(store: TableStore, run_id: str | None) -> set[str]:
    if run_id is None or not store.exists("progress"):
        return set()
    progress = store.read("progress").where(F.col("run_id") == F.lit(run_id))
    return {r["stage"] for r in progress.select("stage").distinct().collect()}
