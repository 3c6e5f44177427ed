"""Customer history: which names, marital status and gender held when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.dedup import latest_per_key
from larkspur.plans.silver import CUSTOMER_COLUMNS, decode_customers

#: What makes a new version when it changes.
VERSIONED = ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr")


def customer_history(*revisions: DataFrame) -> DataFrame:
    """Versions of each customer id with their validity, from tables of raw revisions.

    Rows without an id are left out.  Of several revisions of one id and creation date
    the one stays that the customer table would keep, and revisions that change nothing
    lengthen the version before them.  ``valid_from`` is the first creation date of a
    version (null sorts first) and ``valid_to`` the day before the next version, null for the
    last one; so periods of a customer have no gaps and no overlaps, and the last version
    holds the customer table's values.
    """
    rows = revisions[0].select(*CUSTOMER_COLUMNS)
    for more in revisions[1:]:
        rows = rows.unionByName(more.select(*CUSTOMER_COLUMNS))
    daily = latest_per_key(rows.where("cst_id IS NOT NULL"), keys=["cst_id", "cst_create_date"], order="cst_create_date", tiebreak=VERSIONED)
    # One row per customer and day is left, so no id can fill a window with more rows than the history has days.
    by_date = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    values = F.struct(*VERSIONED)
    changed = F.lag(values).over(by_date).eqNullSafe(values)
    versions = decode_customers(daily).withColumn("same", changed).where("NOT same")
    return versions.select(
        "cst_id",
        *VERSIONED,
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.lead("cst_create_date").over(by_date), 1).alias("valid_to"),
    )
