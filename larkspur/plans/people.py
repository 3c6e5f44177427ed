"""People who are registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.components import linked_groups


def _full_name() -> Column:
    """First and last name in lower case with single spaces; null if one is missing."""
    first, last = (F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " ")) for c in ("cst_firstname", "cst_lastname"))
    return F.when((first != "") & (last != ""), F.concat_ws(" ", first, last))


def _similar_names(names: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of ``names`` (``id``, ``bdate``, ``name``) with a birth date in common and few edits between them.

    A name is cut into one piece more than edits are allowed, so one piece stays whole in
    every similar name, shifted by no more places than there are edits.  Only names that share
    such a piece are compared.
    """
    pieces = max_edits + 1
    names = names.withColumn("size", F.length("name"))
    # Piece p of a name of n characters starts after n * p / pieces of them.
    cut = F.expr(f"""explode(transform(sequence(0, {max_edits}), p -> struct(
        p AS piece, substring(name, size * p div {pieces} + 1, size * (p + 1) div {pieces} - size * p div {pieces}) AS part)))""")
    own = names.select("id", "bdate", "name", "size", cut.alias("cut")).select("id", "bdate", "name", "size", "cut.*")
    sought = F.expr(f"""explode(array_distinct(flatten(flatten(
        transform(sequence(greatest(size - {max_edits}, 0), size), n ->
        transform(sequence(0, {max_edits}), p ->
        transform(sequence(greatest(n * p div {pieces} - {max_edits}, 0), n * p div {pieces} + {max_edits}), at -> struct(
            int(n) AS size, p AS piece, substring(name, int(at) + 1, int(n * (p + 1) div {pieces} - n * p div {pieces})) AS part))))))))""")
    other = names.select(F.col("id").alias("other_id"), "bdate", F.col("name").alias("other_name"), sought.alias("cut"))
    shared = own.join(other.select("other_id", "bdate", "other_name", "cut.*"), ["bdate", "size", "piece", "part"])
    close = F.levenshtein("name", "other_name", max_edits) >= 0
    return shared.where((F.col("id") != F.col("other_id")) & close).select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()


def match_customers(customers: DataFrame, demographics: DataFrame, max_edits: int = 2) -> DataFrame:
    """The person behind each customer id: ``customer_id``, ``person_id`` and ``person_customers``.

    Takes cleansed customers and demographics.  Customers match if they share a birth date
    and their full names differ by ``max_edits`` characters at most; a person is all customers that
    matches link, and its id is the smallest of theirs.  Equal names with one birth date are
    linked through the smallest id, so only different names are compared.
    """
    customers = customers.where("cst_id IS NOT NULL")
    births = demographics.where("bdate IS NOT NULL").select(F.col("cid").alias("cst_key"), "bdate").distinct()
    known = customers.select("cst_id", "cst_key", _full_name().alias("name")).where("name IS NOT NULL").join(births, "cst_key")
    names = known.groupBy("bdate", "name").agg(F.min("cst_id").alias("id"))
    same = known.join(names, ["bdate", "name"]).where("cst_id <> id").select(F.col("cst_id").alias("a"), F.col("id").alias("b"))
    people = linked_groups(same.unionByName(_similar_names(names, max_edits)))
    sizes = people.groupBy("smallest").agg(F.count("*").alias("person_customers"))
    people = people.join(sizes, "smallest")
    ids = customers.select(F.col("cst_id").alias("customer_id")).distinct()
    return ids.join(people, F.col("customer_id") == F.col("member"), "left").select(
        "customer_id",
        F.coalesce("smallest", "customer_id").alias("person_id"),
        F.coalesce("person_customers", F.lit(1)).cast("long").alias("person_customers"),
    )
