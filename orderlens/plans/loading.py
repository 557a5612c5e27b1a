"""Bulk loads of the raw tables into stored tables that satisfy every declared rule.

A load conforms a raw batch, tests every row against its table's rules (keys,
required columns, declared lengths and ranges, references to parents), stores
accepted rows in declared types and sets rejected rows aside in a quarantine
table with the sorted names of the rules they break. Parents load before
children and children are checked against *accepted* parent rows only, so a
rejected order rejects its lines too.

Every rule of a table is one Column expression; all of them are evaluated in
one pass and collected into a ``rules`` array, and the checked batch is
persisted once so that the accepted and rejected outputs are two filters of
the same materialised result. Keys and references are checked by their distinct
values first. Only the few that break a rule go back to the rows, as a broadcast
while they are small, so whole rows aren't shuffled for it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import text_key
from orderlens.operators.defaults import apply_defaults
from orderlens.operators.hierarchy import chain_ends
from orderlens.operators.identity import assign_identity
from orderlens.operators.integrity import key_columns, length_violations, measured_broadcast, range_violations, unknown_values
from orderlens.sources import store
from orderlens.sources.conform import conform_table
from orderlens.sources.schema import LOAD_ORDER, SPECS, TableSpec


@dataclass(frozen=True)
class Parent:
    rule: str
    column: str
    parent: str
    parent_column: str


# Rules beyond the declared lengths and ranges, per table.
NOT_NULL = {
    "categories": ["category_name"],
    "shippers": ["company_name"],
    "suppliers": ["company_name"],
    "customers": ["customer_id", "company_name"],
    "customer_demographics": ["customer_type_id"],
    "employees": ["last_name", "first_name"],
    "territories": ["territory_id", "territory_description", "region_id"],
    "products": ["product_name", "discontinued"],
    "order_headers": [],
    "customer_customer_demo": ["customer_id", "customer_type_id"],
    "order_details": ["order_id", "product_id", "unit_price", "quantity", "discount"],
    "employee_territories": ["employee_id", "territory_id"],
}

PARENTS = {
    "products": [Parent("supplier", "supplier_id", "suppliers", "supplier_id"),
                 Parent("category", "category_id", "categories", "category_id")],
    "order_headers": [Parent("customer", "customer_id", "customers", "customer_id"),
                      Parent("employee", "employee_id", "employees", "employee_id"),
                      Parent("shipper", "ship_via", "shippers", "shipper_id")],
    "customer_customer_demo": [Parent("customer", "customer_id", "customers", "customer_id"),
                               Parent("type", "customer_type_id", "customer_demographics", "customer_type_id")],
    "order_details": [Parent("order", "order_id", "order_headers", "order_id"),
                      Parent("product", "product_id", "products", "product_id")],
    "employee_territories": [Parent("employee", "employee_id", "employees", "employee_id"),
                             Parent("territory", "territory_id", "territories", "territory_id")],
}

# Rejected rows show the table's columns with these key columns normalised.
NORMALISED_IN_OUTPUT = {"customers": ["customer_id"], "order_headers": ["customer_id"]}

# Tables whose range rule applies (16-bit counts); datetimes break no load rule.
RANGE_TABLES = {"products", "order_details"}

# Bridge tables whose text is checked only through their references.
NO_LENGTH_RULE = {"employee_territories"}

CATALOG = ("categories", "shippers", "suppliers")


def rules_array(tests: list[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the rules whose test is true (a null test is not a break).

    Names are gathered only for rows that break a rule, which are few.
    """
    none = F.array().cast("array<string>")
    if not tests:
        return none
    named = F.array(*[F.when(t, F.lit(n)) for n, t in tests])
    broken = reduce(or_, [F.coalesce(t, F.lit(False)) for _, t in tests])
    return F.when(broken, F.array_sort(F.array_distinct(F.filter(named, lambda x: x.isNotNull())))).otherwise(none)


def _repeated_flag(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, Column]:
    """``df`` with a ``_repeated`` flag: its (non-null, normalised) key occurs more than once."""
    parts = key_columns(spec)
    names = [f"_key{i}" for i in range(len(parts))]
    keyed = df.select("*", *[p.alias(n) for p, n in zip(parts, names)])
    present = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
    dup = (
        keyed.filter(present)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(*names, F.lit(True).alias("_repeated"))
    )
    joined = keyed.join(measured_broadcast(dup), names, "left").drop(*names)
    return joined, F.coalesce(F.col("_repeated"), F.lit(False))


def _parent_flag(df: DataFrame, batch: DataFrame, p: Parent, accepted: DataFrame, text: bool, i: int) -> tuple[DataFrame, Column]:
    """``df`` with a flag: non-null reference to no accepted parent."""
    unknown = unknown_values(batch, p.column, accepted, p.parent_column, text, f"_unknown{i}")
    value = text_key(p.column) if text else F.col(p.column)
    return df.join(unknown, value == F.col(f"_unknown{i}"), "left"), F.col(f"_unknown{i}").isNotNull()


def check_batch(batch: DataFrame, name: str, parents: dict[str, DataFrame] | None = None,
                key_rule: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """``batch`` (declared columns, raw types, plus ``keep``) with a ``rules`` array per row."""
    spec = SPECS[name]
    df = batch.select(*spec.column_names, *keep)
    tests: list[tuple[str, Column]] = []
    if key_rule:
        df, repeated = _repeated_flag(df, spec)
        tests.append(("key", repeated))
    tests += [("not_null", F.col(c).isNull()) for c in NOT_NULL[name]]
    if name not in NO_LENGTH_RULE:
        tests += [("length", t) for _, t in length_violations(spec)]
    if name in RANGE_TABLES:
        tests += [("range", t) for _, t in range_violations(spec)]
    for i, p in enumerate(PARENTS.get(name, [])):
        if parents is None or p.parent not in parents:
            continue
        df, missing = _parent_flag(df, batch, p, parents[p.parent], spec.col(p.column).text_key, i)
        tests.append((p.rule, missing))
    helper = [c for c in df.columns if c.startswith("_") and c not in keep]
    return df.withColumn("rules", rules_array(tests)).drop(*helper)


@dataclass
class TableLoad:
    name: str
    accepted: DataFrame
    rejected: DataFrame


def rejected_view(checked: DataFrame, name: str) -> DataFrame:
    out = checked.filter(F.size("rules") > 0)
    for c in NORMALISED_IN_OUTPUT.get(name, []):
        out = out.withColumn(c, text_key(c))
    return out


def _store(spark: SparkSession, checked: DataFrame, name: str, target: str, batch_id: str) -> TableLoad:
    """Store the accepted and the rejected rows of ``checked`` as one batch; the accepted ones last, as they mark it complete."""
    # Both outputs filter the same checked rows; the checks are deterministic,
    # so a lost cached partition is simply recomputed.
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    # Stored files are sorted by key so Parquet statistics skip row groups
    # in key lookups (no indexes exist).
    accepted = conform_table(checked.filter(F.size("rules") == 0), name, narrow=True).sortWithinPartitions(*SPECS[name].key)
    store.write_batch(rejected_view(checked, name), store.quarantine_path(target, name), batch_id)
    store.write_batch(accepted, store.stored_path(target, name), batch_id)
    checked.unpersist()
    return _stored(spark, name, target, batch_id)


def _stored(spark: SparkSession, name: str, target: str, batch_id: str) -> TableLoad:
    return TableLoad(name, store.read_stored(spark, target, name), store.read_rejected(spark, target, name, batch_id))


def load_table(db, name: str, target: str, parents: dict[str, DataFrame] | None = None,
               batch: DataFrame | None = None) -> TableLoad:
    """Check, store and quarantine one raw table (identity ids assigned first), or ``batch`` in its place.

    Columns that a file or the batch lacks have their declared defaults. A table
    that is loaded already isn't loaded again.
    """
    spark, spec = db.spark, SPECS[name]
    if store.has_batch(spark, store.stored_path(target, name)):
        return _stored(spark, name, target, store.LOAD)
    raw = db[name] if batch is None else apply_defaults(batch, spec, narrow=False)
    id_col = spec.key[0]
    if name == "employees":
        checked = _manager_rule(check_batch(raw, name))
    elif spec.identity and not raw.filter(F.col(id_col).isNull()).isEmpty():
        # New rows (no id) get ids after the largest present id before the
        # checks. New ids never collide, so they break no key rule.
        numbered = assign_identity(raw.withColumn("_was_new", F.col(id_col).isNull()), id_col)
        checked = _without_unused_ids(check_batch(numbered, name, parents, keep=("_was_new",)), id_col)
    else:
        checked = check_batch(raw, name, parents)
    return _store(spark, checked, name, target, store.LOAD)


def _without_unused_ids(checked: DataFrame, id_col: str) -> DataFrame:
    """``checked`` less ``_was_new``; new rows that are rejected show no id again."""
    unused = F.col("_was_new") & (F.size("rules") > 0)
    return checked.withColumn(id_col, F.when(~unused, F.col(id_col))).drop("_was_new")


def _manager_rule(checked: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``checked`` staff with the rule ``manager``: no accepted row, nor one of ``stored``, has the manager's id.

    Acceptance is the largest set of rows whose managers are all in the set
    (cycles inside it are fine): those whose chain of managers doesn't end at a
    missing one. Chains are followed twice as far in every round.
    """
    checked = checked.checkpoint(eager=True)
    candidates = checked.filter(F.size("rules") == 0).select("employee_id", "reports_to")
    if stored is not None:
        candidates = candidates.unionByName(stored.select("employee_id", F.lit(None).cast("bigint").alias("reports_to")))
    accepted = chain_ends(candidates).filter(F.col("status") != "missing")
    unknown = unknown_values(checked, "reports_to", accepted, "employee_id", False, "_unknown")
    broken = F.when(F.col("_unknown").isNotNull(), F.array(F.lit("manager")))
    return _with_rule(checked.join(unknown, F.col("reports_to") == F.col("_unknown"), "left").withColumn("_broken", broken)).drop("_unknown")


def load_levels(tables) -> list[list[str]]:
    """``tables`` grouped by depth in the parent graph, parents' levels first."""
    depth: dict[str, int] = {}
    for name in LOAD_ORDER:
        parents = [p.parent for p in PARENTS.get(name, [])]
        depth[name] = 1 + max((depth[p] for p in parents), default=-1)
    levels: dict[int, list[str]] = {}
    for name in LOAD_ORDER:
        if name in tables:
            levels.setdefault(depth[name], []).append(name)
    return [levels[d] for d in sorted(levels)]


def load_tables(db, target: str, tables=LOAD_ORDER) -> dict[str, TableLoad]:
    """Load ``tables`` (parents first) into ``target``.

    Children are checked against the stored (accepted) parents. Tables at the
    same depth of the parent graph do not depend on each other, so their loads
    are submitted together from driver threads and Spark runs their jobs side
    by side. Tables that are loaded already are not loaded again, so a load that
    stopped partway can simply be run again and ends as one uninterrupted run
    would.
    """
    results: dict[str, TableLoad] = {}
    wanted = set(tables)
    needed = set(wanted)
    frontier = list(wanted)
    while frontier:
        for p in PARENTS.get(frontier.pop(), []):
            if p.parent not in needed:
                needed.add(p.parent)
                frontier.append(p.parent)

    def one(name: str) -> TableLoad:
        parents = {p.parent: results[p.parent].accepted for p in PARENTS.get(name, []) if p.parent in results}
        return load_table(db, name, target, parents)

    for level in load_levels(needed):
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for name, load in zip(level, pool.map(one, level)):
                results[name] = load
    return {n: r for n, r in results.items() if n in wanted}


def rejected_summary(loads: dict[str, TableLoad]) -> DataFrame:
    """Rejected rows of several loads in one shape: table, key text, rules."""
    frames = []
    for name, load in loads.items():
        spec = SPECS[name]
        parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in spec.key]
        key = parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
        frames.append(load.rejected.select(F.lit(name).alias("table_name"), key.alias("row_key"), "rules"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_catalog_tables(db, target: str) -> DataFrame:
    """Load categories, shippers and suppliers; rejected rows with their rules."""
    return rejected_summary(load_tables(db, target, CATALOG))


def load_customers(db, target: str) -> DataFrame:
    """Load the customer batch; rejected rows (normalised id) with their rules."""
    return load_tables(db, target, ("customers",))["customers"].rejected


def load_customer_demographics(db, target: str) -> DataFrame:
    """Load customer types and the customer-type bridge; rejected rows with their rules."""
    return rejected_summary(load_tables(db, target, ("customer_demographics", "customer_customer_demo")))


def load_employees(db, target: str) -> DataFrame:
    """Load the staff table; rejected employees with their rules."""
    return load_tables(db, target, ("employees",))["employees"].rejected.select("employee_id", "rules")


def load_territory_tables(db, target: str) -> DataFrame:
    """Load territories and the employee-territory bridge; rejected rows with their rules."""
    return rejected_summary(load_tables(db, target, ("territories", "employee_territories")))


def load_products(db, target: str) -> DataFrame:
    """Load the product batch (new products get ids); rejected rows with their rules."""
    return load_tables(db, target, ("products",))["products"].rejected


def load_order_headers(db, target: str) -> DataFrame:
    """Load the order header batch; rejected rows (normalised customer id) with their rules."""
    return load_tables(db, target, ("order_headers",))["order_headers"].rejected


def load_order_details(db, target: str) -> DataFrame:
    """Load the order lines after their orders and products; rejected lines with their rules."""
    return load_tables(db, target, ("order_details",))["order_details"].rejected


def load_all_tables(db, target: str) -> DataFrame:
    """Load all twelve tables parents first; every rejected row with its rules."""
    return rejected_summary(load_tables(db, target))


def append_rows(db, name: str, batch: DataFrame, target: str, batch_id: str,
                parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Append a batch of rows to the stored table ``name`` in ``target``.

    The batch is checked by the table's load rules on its own, against the
    stored parents (or those in ``parents``), plus ``stored``: its key is stored
    already, by the load or by another batch. New rows get ids after the largest
    stored one. Accepted rows are appended as ``batch_id`` and show in every
    later read of the table; rejected rows go to the quarantine. A rerun of a
    batch that is complete does nothing. Returns the rejected rows of the batch.
    """
    spark, spec = db.spark, SPECS[name]
    if store.has_batch(spark, store.stored_path(target, name), batch_id):
        return store.read_rejected(spark, target, name, batch_id)
    stored = store.read_stored(spark, target, name)
    batch = apply_defaults(batch, spec, narrow=False)
    known = {p.parent: store.read_stored(spark, target, p.parent) for p in PARENTS.get(name, [])} | (parents or {})
    id_col, keep = spec.key[0], ("_was_new",) if spec.identity else ()
    if spec.identity:
        batch = assign_identity(batch.withColumn("_was_new", F.col(id_col).isNull()), id_col, stored.select(F.col(id_col).cast("bigint")))
    checked = check_batch(batch, name, known, keep=keep)
    names = [f"_key{i}" for i in range(len(spec.key))]
    keys = [k.alias(n) for k, n in zip(key_columns(spec), names)]
    held = measured_broadcast(batch.select(*keys).distinct().join(stored.select(*keys), names, "left_semi"))
    broken = F.array(F.lit("stored")).alias("_broken")
    checked = _with_rule(checked.select("*", *keys).join(held.select("*", broken), names, "left")).drop(*names)
    checked = _without_unused_ids(checked, id_col) if spec.identity else checked
    if name == "employees":
        checked = _manager_rule(checked, stored.select("employee_id"))
    return _store(spark, checked, name, target, batch_id).rejected


def load_delivery(db, target: str, batch_id: str, tables: tuple[str, ...]) -> DataFrame:
    """Append a delivery of several ``tables`` to those stored in ``target``; every rejected row with its rules.

    Parents are appended first, so rows may refer to others of the delivery.
    Only order lines can't name a product that gets its id in this delivery:
    whoever wrote them can't have known it. A delivery that stopped partway is
    run again with the same ``batch_id``.
    """
    loads = {}
    for name in (t for t in LOAD_ORDER if t in tables):
        parents = {}
        if name == "order_details" and "products" in tables:
            before = store.read_stored(db.spark, target, "products", but=batch_id)
            given = db.products.select("product_id").unionByName(before.select("product_id")).distinct()
            parents["products"] = store.read_stored(db.spark, target, "products").join(given, "product_id", "left_semi")
        rejected = append_rows(db, name, db[name], target, batch_id, parents)
        loads[name] = TableLoad(name, store.read_stored(db.spark, target, name), rejected)
    return rejected_summary(loads)


def _with_rule(checked: DataFrame) -> DataFrame:
    """``rules`` with those of ``_broken`` (null: none), which is dropped."""
    more = F.array_sort(F.array_distinct(F.concat("rules", "_broken")))
    return checked.withColumn("rules", F.when(F.col("_broken").isNotNull(), more).otherwise(F.col("rules"))).drop("_broken")


def incremental_order_load(db, batch: DataFrame, target: str, batch_id: str) -> DataFrame:
    """Append a batch of order headers to the stored orders; the rejected rows with their rules."""
    return append_rows(db, "order_headers", batch, target, batch_id)
