"""Bring the stored gold star up to date while its surrogate keys keep their meaning.

Extracts and reports that were saved with customer and product keys stay
joinable: a member keeps its key for as long as it exists, and a key that was given
once never names another member.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.operators.joins import keyed_join
from larkspur.operators.keys import assign_surrogate_key
from larkspur.plans.pipeline import Warehouse, load_silver, read_layer, store_star
from larkspur.schemas import BRONZE, EXTRACT_LINES, SILVER, columns_schema
from larkspur.sources.extracts import latest_deliveries, parse_lines, typed_rows
from larkspur.sources.tables import TableStore

#: Surrogate key and natural key of each dimension.
KEYS = {"dim_customers": ("customer_key", "customer_id"), "dim_products": ("product_key", "product_number")}
#: Tables of the bronze store: accepted lines of taken deliveries, and which deliveries those are.
DELIVERED, TAKEN = "delivered_lines", "taken_deliveries"
#: Tables of the gold store: highest key ever given, and the loads that gold contains.
HIGHEST, CONTAINED = "highest_keys", "contained_loads"
#: Master data that a delivery replaces as a whole.
REPLACED_WHOLE = "erp_px_cat_g1v2"

_TAKEN = columns_schema("load_id string, file_name string, received_at timestamp_ntz")


def take_deliveries(lines: DataFrame, store: TableStore) -> int:
    """Store the lines of all deliveries that are new to ``store``; returns how many those are.

    Lines are written first and their deliveries recorded last, so what a stopped load
    leaves behind is never read, and the next load takes those deliveries again.
    """
    known = store.read(TAKEN, _TAKEN).select("file_name", F.col("received_at").alias("known_at"))
    newest = latest_deliveries(lines).where("target_table IS NOT NULL")
    # A delivery counts if it is later than what was taken of its file.
    pending = keyed_join(newest, known.withColumnRenamed("file_name", "known"), "file_name", "known", "left_anti", extra=F.col("received_at") <= F.col("known_at"))
    load_id = uuid.uuid4().hex
    store.write(pending.withColumn("load_id", F.lit(load_id)), "pending_deliveries", "replace")
    pending = store.read("pending_deliveries")
    if not (count := pending.count()):
        return 0
    chosen = pending.select(F.col("file_name").alias("of"), F.col("received_at").alias("at"), "target_table", "load_id")
    picked = keyed_join(lines.select(*EXTRACT_LINES.names), chosen, "file_name", "of", "inner", extra=F.col("received_at") == F.col("at"), small_rows=count)
    accepted = parse_lines(picked.drop("at", "load_id")).where("reason IS NULL").withColumn("load_id", F.lit(load_id))
    store.write(accepted.drop("reason"), DELIVERED, "append")
    store.write(pending.select(*_TAKEN.names), TAKEN, "append")
    return count


def with_deliveries(bronze: dict[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """The tables ``bronze`` with the accepted lines of the latest taken delivery of every file."""
    if not store.exists(TAKEN):
        return bronze
    taken = store.read(TAKEN)
    latest = taken.groupBy("file_name").agg(F.max(F.struct("received_at", "load_id")).alias("last"))
    latest = latest.select(F.col("file_name").alias("of"), F.col("last.load_id").alias("last_load"))
    current = keyed_join(store.read(DELIVERED), latest, "file_name", "of", "inner", extra=F.col("load_id") == F.col("last_load"))
    current = current.withColumn("reason", F.lit(None).cast("string"))
    added = {name: typed_rows(current, name) for name in BRONZE}
    result = {name: bronze[name].select(*BRONZE[name].names).unionByName(rows) for name, rows in added.items()}
    if not added[REPLACED_WHOLE].isEmpty():
        result[REPLACED_WHOLE] = added[REPLACED_WHOLE]
    return result


def keep_keys(dimension: DataFrame, former: DataFrame, key: str, member: str, highest: int) -> DataFrame:
    """``dimension``, freshly numbered by ``key``, with the keys that its members had in ``former``.

    Rows of one member (null is one) take its former keys in order, smallest
    first.  Rows left over are numbered on from ``highest``, in their order.
    """
    spare = [c for c in dimension.columns if c != key]

    def placed(rows: DataFrame) -> DataFrame:
        # A member's rows are the few that its source records multiply it to.
        return rows.withColumn("place", F.row_number().over(Window.partitionBy(member).orderBy(key)))

    old = placed(former.select(key, member)).select(F.col(key).alias("former_key"), F.col(member).alias("former_member"), F.col("place").alias("former_place"))
    same = F.col(member).eqNullSafe(F.col("former_member")) & (F.col("place") == F.col("former_place"))
    matched = placed(dimension).join(old, same, "left").select("former_key", key, *spare)
    added = assign_surrogate_key(matched.where("former_key IS NULL").drop("former_key"), [key], "number")
    kept = matched.where("former_key IS NOT NULL").select(F.col("former_key").alias(key), *spare)
    result = kept.unionByName(added.select((F.col("number") + highest).alias(key), *spare))
    result._larkspur_checkpoints = [*dimension._larkspur_checkpoints, *added._larkspur_checkpoints]
    return result


def refresh_gold(spark: SparkSession, silver: dict[str, DataFrame], store: TableStore, loads: list[str]) -> None:
    """Rebuild the stored star from ``silver`` with the keys it has; all its tables switch together."""
    former = {name: store.read(name) for name in KEYS}
    given = {r["dimension"]: r["highest"] for r in store.read(HIGHEST, columns_schema("dimension string, highest bigint")).collect()}
    for name, (key, _) in KEYS.items():
        given[name] = max(given.get(name, 0), former[name].agg(F.max(key)).first()[0] or 0)

    def beside(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
        highest = [(name, max(given[name], stored[name].agg(F.max(key)).first()[0] or 0)) for name, (key, _) in KEYS.items()]
        contained = spark.createDataFrame([(load,) for load in loads], "load_id string")
        return {HIGHEST: spark.createDataFrame(highest, "dimension string, highest bigint"), CONTAINED: contained}

    store_star(spark, silver, store, lambda name, made: keep_keys(made, former[name], *KEYS[name], given[name]), beside)


def incremental_gold_refresh(spark: SparkSession, bronze: dict[str, DataFrame], lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Take new deliveries into silver and gold, and return the stored fact.

    ``bronze`` are the tables that gold was first built from; what deliveries
    add to them is kept in the warehouse.  Without a new delivery nothing is written.  A refresh that
    stopped half way is made up for by the next one.
    """
    take_deliveries(lines, warehouse.bronze)
    # One id for each load ever taken.
    loads = sorted(r[0] for r in warehouse.bronze.read(TAKEN, _TAKEN).select("load_id").distinct().collect())
    contained = {r[0] for r in warehouse.gold.read(CONTAINED, columns_schema("load_id string")).collect()}
    if set(loads) != contained:
        load_silver(spark, with_deliveries(bronze, warehouse.bronze), warehouse.silver)
        refresh_gold(spark, read_layer(warehouse.silver, SILVER), warehouse.gold, loads)
    return warehouse.gold.read("fact_sales")
