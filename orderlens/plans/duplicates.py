"""Companies that are registered as customers more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import text_key
from orderlens.operators.components import linked_groups
from orderlens.operators.integrity import measured_broadcast
from orderlens.sources import store

#: Shorter names are too often alike by chance.
SHORTEST_NAME = 5


def without_character(name: Column, at: Column, instead: str = "") -> Column:
    return F.concat(F.substring(name, F.lit(1), at - 1), F.lit(instead), F.substring(name, at + 1, F.length(name)))


def similar_names(names: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ``first`` ids of ``country`` and ``name`` pairs whose names differ in one character.

    Names that are equal but for the character at one place share what is left
    of them, so each is linked to the smallest of them. A name with a character
    more than another equals it once that is dropped. Both are joins on equal
    values: names aren't compared pair by pair.
    """
    places = names.select("*", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("_at"))
    masked = places.withColumn("_rest", without_character(F.col("name"), F.col("_at"), "?"))
    groups = masked.groupBy("country", "_at", "_rest").agg(F.min("first").alias("b"), F.count(F.lit(1)).alias("_names")).filter("_names > 1")
    replaced = masked.join(groups, ["country", "_at", "_rest"]).select(F.col("first").alias("a"), "b")
    shorter = names.select("country", F.col("name").alias("_rest"), F.col("first").alias("b"))
    dropped = places.withColumn("_rest", without_character(F.col("name"), F.col("_at"))).join(shorter, ["country", "_rest"])
    return replaced.union(dropped.select(F.col("first").alias("a"), "b"))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``kept_id``, the smallest of its group, of customers in one country with (almost) the same name.

    Names are compared without case and spaces; one character may differ, be
    missing or be added. Customers may also be linked through others.
    """
    named = customers.select(
        text_key("customer_id").alias("customer_id"), F.lower(F.rtrim("country")).alias("country"),
        F.replace(F.lower("company_name"), F.lit(" "), F.lit("")).alias("name"),
    ).filter(F.col("customer_id").isNotNull() & F.col("country").isNotNull() & (F.length("name") >= SHORTEST_NAME)).distinct()
    names = named.groupBy("country", "name").agg(F.min("customer_id").alias("first"))
    same = named.join(names, ["country", "name"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    groups = linked_groups(same.union(similar_names(names)).filter("a <> b"))
    return groups.select(F.col("node").alias("customer_id"), F.col("first").alias("kept_id"))


def merge_duplicate_customers(db, target: str) -> DataFrame:
    """Customers registered under several ids, the id that is kept, and how many order rows each had.

    All order headers are written to ``target``, those of merged customers under the kept id.
    """
    merged = measured_broadcast(duplicate_customers(db.customers))
    own = text_key(F.col("customer_id"))
    kept = merged.select(F.col("customer_id").alias("_merged"), "kept_id")
    headers = db.order_headers.join(kept, own == F.col("_merged"), "left")
    columns = [F.coalesce("kept_id", c).alias(c) if c == "customer_id" else F.col(c) for c in db.order_headers.columns]
    store.write_batch(headers.select(*columns), store.stored_path(target, "order_headers"))
    rows = db.order_headers.groupBy(own.alias("customer_id")).agg(F.count(F.lit(1)).alias("_rows"))
    return merged.join(rows, "customer_id", "left").select("customer_id", "kept_id", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("order_rows"))
