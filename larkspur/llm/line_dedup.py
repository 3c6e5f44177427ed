"""Remove repeated runs of lines from a corpus.

Every three lines in a row form a window, and windows overlap.  The first
occurrence of a window, by document id and place, stays; the lines that later
occurrences cover go.  A single common line, such as a closing formula, is safe
as long as its surroundings differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.storage import free_name, materialize

LINES = 3
#: Up to this many documents' covered places are sent to every executor.
BROADCAST_ROWS = 200_000


def _filled(lines: Column) -> Column:
    """Place and hash of each line that is not blank."""
    placed = F.transform(lines, lambda x, i: F.struct(i.alias("i"), F.xxhash64(x).alias("h"), x.rlike(r"[^\x20\x09-\x0D]").alias("filled")))
    return F.filter(placed, lambda r: r["filled"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_removed`` and repeated lines cut from ``text``.

    All rows and other columns stay; clashing columns are replaced.  Lines end
    with a line feed, and count as equal if all their characters are; lines of nothing but
    white space are skipped over and never removed.  A null id comes after all others.
    Rows with the same id and text count as one document and stay alike.  Null
    texts stay null with no lines; a text of fewer than three filled lines is
    never changed.
    """
    text = F.col("text").cast("string")
    lines = F.split(text, "\n", -1)
    key = F.xxhash64(F.col("doc_id").cast("string"), text)
    spread = (
        docs.select(F.col("doc_id").cast("long").alias("id"), key.alias("key"), _filled(lines).alias("rows"))
        .where(F.size("rows") >= LINES)
        .select(
            "id",
            "key",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), F.size("rows") - LINES),
                    lambda i: F.struct(
                        F.xxhash64(*[F.get("rows", i + n)["h"] for n in range(LINES)]).alias("window"),
                        F.array(*[F.get("rows", i + n)["i"] for n in range(LINES)]).alias("covers"),
                    ),
                )
            ).alias("place", "at"),
        )
        .select(F.col("id").isNull().alias("unnamed"), "id", "key", "place", "at.window", "at.covers")
    )
    order = F.struct("unnamed", "id", "key", "place")
    repeated = (
        spread.groupBy("window")
        .agg(F.min(order).alias("first"), F.max(order).alias("last"))
        .where("first <> last")
        .select("window", "first")
    )
    later = spread.join(repeated, "window").where(order != F.col("first"))
    covered = later.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("covers"))).alias("covered"))
    own, other, places_cut = (free_name(docs, name) for name in ("own_key", "covered_key", "covered"))
    covered = materialize(covered.withColumnsRenamed({"key": other, "covered": places_cut}), "covered")
    if covered.count() <= BROADCAST_ROWS:
        covered = F.broadcast(covered)
    marked = docs.drop("n_lines", "n_removed").withColumn(own, key).join(covered, F.col(own) == F.col(other), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places_cut)
    kept = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    return (
        marked.withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size(places_cut), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col(places_cut).isNull(), text).otherwise(kept))
        .drop(own, other, places_cut)
    )
