"""What changed each category's gross margin from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.joins import keyed_join

_SUMS = ("q", "s", "c")


def _version_periods(products: DataFrame) -> DataFrame:
    """One version per product and start date, with the dates ``since`` and ``until`` which it is taken.

    The earliest version is also taken for all dates before it.
    """
    versions = products.where("prd_key IS NOT NULL").groupBy("prd_key", "prd_start_dt").agg(
        F.max(F.struct("prd_id", "prd_cost", "cat_id")).alias("version")
    )
    by_start = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first())
    return versions.select(
        F.col("prd_key").alias("version_key"),
        F.when(F.row_number().over(by_start) > 1, F.col("prd_start_dt")).alias("since"),
        F.lead("prd_start_dt").over(by_start).alias("until"),
        F.col("version.prd_cost").alias("cost"),
        F.col("version.cat_id").alias("category_id"),
    )


def margin_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly margin per category and the parts of its change.

    Takes cleansed sales lines and product versions.  Of a product sold in both years, more
    units at the old margin are the volume effect, another average price is the price
    effect, and another average cost the cost effect.  The whole margin of products that
    came or went is the assortment effect.  Lines are summed by product and day before they meet the versions.
    """
    known = sales.where("sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL")
    daily = known.groupBy("sls_prd_key", "sls_order_dt").agg(F.sum("sls_quantity").alias("q"), F.sum("sls_sales").alias("s"))
    day = F.col("sls_order_dt")
    taken = (F.col("since").isNull() | (F.col("since") <= day)) & (F.col("until").isNull() | (day < F.col("until")))
    costed = keyed_join(daily, _version_periods(products), "sls_prd_key", "version_key", "inner", extra=taken)
    yearly = costed.groupBy("sls_prd_key", "category_id", F.year("sls_order_dt").alias("order_year")).agg(
        F.sum("q").alias("q"), F.sum("s").alias("s"), F.sum(F.col("q") * F.col("cost")).alias("c")
    )
    following = yearly.withColumn("order_year", F.col("order_year") + 1).withColumnsRenamed({n: f"{n}0" for n in _SUMS})
    both = yearly.withColumn("sold", F.lit(True)).unionByName(following, allowMissingColumns=True)
    both = both.groupBy("sls_prd_key", "category_id", "order_year").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in (*_SUMS, *(f"{n}0" for n in _SUMS))], F.max("sold").alias("sold")
    )

    q, s, c, q0, s0, c0 = map(F.col, ("q", "s", "c", "q0", "s0", "c0"))
    stayed = (q > 0) & (q0 > 0)
    effects = {
        "volume_effect": F.when(stayed, F.try_divide((q - q0) * (s0 - c0), q0)),
        "price_effect": F.when(stayed, s - F.try_divide(q * s0, q0)),
        "cost_effect": F.when(stayed, F.try_divide(q * c0, q0) - c),
        "assortment_effect": F.when(~stayed, ((s - c) - (s0 - c0)).cast("double")),
    }
    categories = both.groupBy("category_id", "order_year").agg(
        F.sum(s - c).cast("long").alias("margin"),
        F.sum(s0 - c0).cast("long").alias("margin_before"),
        *[F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 6).alias(name) for name, effect in effects.items()],
        F.max("sold").alias("sold"),
    )
    # One row per category and year is left for this window over all rows.
    year_sold = F.when(F.col("sold"), F.col("order_year"))
    everything = Window.partitionBy()
    ranged = categories.withColumns({"first": F.min(year_sold).over(everything), "last": F.max(year_sold).over(everything)})
    return ranged.where("order_year > first AND order_year <= last").drop("first", "last", "sold")
