"""Integrity checks that give the declared table rules their effect on Spark.

Parquet tables accept anything, so the declared rules (required columns,
declared lengths and ranges, unique keys, references to parents) are checked
in bulk. Each check returns a DataFrame of offending rows, one row per row and
broken rule. The per-row rule tests of a table are built as one array of
(column, rule) structs that is exploded, so adding rules adds no passes over the
data. References are checked by their distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import ts
from orderlens.functions.text import longer_than, text_key
from orderlens.sources.conform import SMALLINT_MAX, SMALLINT_MIN
from orderlens.sources.schema import CHECK_ORDER, SPECS, TableSpec
from orderlens.sources.store import checkpoint_base

EARLIEST = "1753-01-01 00:00:00"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(spec: TableSpec) -> Column:
    return F.col(spec.first_column).cast("string")


def _exploded(df: DataFrame, spec: TableSpec, tests: list[Column], fields: list[str]) -> DataFrame:
    """Rows of ``df`` exploded over the non-null structs of ``tests``."""
    hits = F.filter(F.array(*tests), lambda x: x.isNotNull())
    return (
        df.select(F.lit(spec.name).alias("table_name"), _key_text(spec).alias("row_key"), hits.alias("_hits"))
        .select("table_name", "row_key", F.explode("_hits").alias("_h"))
        .select("table_name", "row_key", *[F.col(f"_h.{f}").alias(f) for f in fields])
    )


def length_violations(spec: TableSpec) -> list[tuple[str, Column]]:
    """(column, test) pairs: text over its declared length in UTF-16 code units.

    Blank-padded fixed-width columns are measured without trailing blanks.
    """
    out = []
    for c in spec.columns:
        if c.max_len is None:
            continue
        value = F.rtrim(F.col(c.name)) if c.fixed else F.col(c.name)
        out.append((c.name, longer_than(value, c.max_len)))
    return out


def range_violations(spec: TableSpec) -> list[tuple[str, Column]]:
    """(column, test) pairs: 16-bit integers out of range, datetimes before 1753."""
    out = []
    for c in spec.columns:
        if c.smallint:
            out.append((c.name, ~F.col(c.name).between(SMALLINT_MIN, SMALLINT_MAX)))
        elif c.dtype.typeName() == "timestamp_ntz":
            out.append((c.name, F.col(c.name) < ts(EARLIEST)))
    return out


def null_violations(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(c.name, F.col(c.name).isNull()) for c in spec.columns if c.required]


def check_not_null_table(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    spec = SPECS[spec] if isinstance(spec, str) else spec
    tests = [F.when(t, F.struct(F.lit(n).alias("column_name"))) for n, t in null_violations(spec)]
    return _exploded(df, spec, tests, ["column_name"])


def check_domains_table(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    spec = SPECS[spec] if isinstance(spec, str) else spec
    tests = [
        F.when(t, F.struct(F.lit(n).alias("column_name"), F.lit(rule).alias("rule")))
        for rule, pairs in (("length", length_violations(spec)), ("range", range_violations(spec)))
        for n, t in pairs
    ]
    if not tests:
        return _exploded(df.limit(0), spec, [F.lit(None).cast("struct<column_name:string,rule:string>")],
                         ["column_name", "rule"])
    return _exploded(df, spec, tests, ["column_name", "rule"])


def key_columns(spec: TableSpec) -> list[Column]:
    """The table's key parts in comparison form (text keys normalised)."""
    return [text_key(k) if spec.col(k).text_key else F.col(k) for k in spec.key]


def key_text(spec: TableSpec, parts: list[Column] | None = None, null_as_empty: bool = False) -> Column:
    parts = parts if parts is not None else key_columns(spec)
    texts = [p.cast("string") for p in parts]
    if null_as_empty:
        texts = [F.coalesce(t, F.lit("")) for t in texts]
    return texts[0] if len(texts) == 1 else F.concat_ws("|", *texts)


def repeated_keys(df: DataFrame, spec: TableSpec | str) -> DataFrame:
    """Key values (normalised) occurring in more than one row, with their copy count.

    A grouped count with map-side partial counts: a key repeated in a third of
    all rows is pre-counted on every mapper, never gathered in one task.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    parts = key_columns(spec)
    names = [f"_k{i}" for i in range(len(parts))]
    keyed = df.select(*[p.alias(n) for p, n in zip(parts, names)])
    not_null = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
    return (
        keyed.filter(not_null)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            key_text(spec, [F.col(n) for n in names]).alias("row_key"),
            "copies",
        )
    )


#: Key values up to this many bytes are sent to every task; more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20


def measured_broadcast(keys: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``keys``, stored once and measured, as a broadcast if they take at most ``most`` bytes."""
    checkpoint_base(keys.sparkSession)
    keys = keys.checkpoint(eager=True)
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in keys.columns), F.lit(0))
    return F.broadcast(keys) if (keys.agg(F.sum(width)).first()[0] or 0) <= most else keys


def unknown_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str, text: bool, name: str) -> DataFrame:
    """The distinct values of ``column`` (as ``name``, in comparison form) that are no ``parent_column`` value.

    Only distinct values are compared, so a value on a third of all rows counts
    once and no whole row is shuffled. What is left is usually small enough to
    be sent to the rows.
    """
    ck = text_key(column) if text else F.col(column)
    pk = text_key(parent_column) if text else F.col(parent_column)
    values = child.select(ck.alias(name)).filter(F.col(name).isNotNull()).distinct()
    return measured_broadcast(values.join(parent.select(pk.alias(name)), name, "left_anti"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, text: bool) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent_column`` value."""
    unknown = unknown_values(child, column, parent, parent_column, text, "_unknown")
    return child.join(unknown, (text_key(column) if text else F.col(column)) == F.col("_unknown"), "left_semi")


def check_not_null(db) -> DataFrame:
    """Nulls in the required columns of all twelve raw tables."""
    return _union([check_not_null_table(db[t], t) for t in CHECK_ORDER])


def check_domains(db) -> DataFrame:
    """Text over its declared length, 16-bit integers out of range and datetimes
    before 1753, across all twelve raw tables."""
    return _union([check_domains_table(db[t], t) for t in CHECK_ORDER])


def check_primary_keys(db) -> DataFrame:
    """Key values occurring more than once per table (text keys ignoring case and
    trailing blanks; rows with a null key part ignored)."""
    return _union([repeated_keys(db[t], t) for t in CHECK_ORDER])


def check_foreign_keys(db) -> DataFrame:
    """Non-null references with no parent row, across all declared references."""
    frames = []
    for t in CHECK_ORDER:
        spec = SPECS[t]
        for fk in spec.foreign_keys:
            text = spec.col(fk.column).text_key
            bad = orphans(db[t], fk.column, db[fk.parent], fk.parent_column, text)
            frames.append(
                bad.select(
                    F.lit(t).alias("table_name"),
                    _key_text(spec).alias("row_key"),
                    F.lit(fk.column).alias("column_name"),
                    F.col(fk.column).cast("string").alias("value"),
                )
            )
    return _union(frames)


def check_manager_references(db) -> DataFrame:
    """Employees whose manager id names no employee in the table.

    A single pass: cycles of managers satisfy the rule, and employees under a
    reported employee are not reported unless their own manager is missing.
    """
    e = db.employees
    bad = orphans(e, "reports_to", e, "employee_id", False)
    return bad.select("employee_id", "reports_to")


# Reference SQL (DuckDB) for the checks above, used by the tests.

def _k(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


def _utf16_len_sql(c: str) -> str:
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def _not_null_sql() -> str:
    parts = []
    for t in CHECK_ORDER:
        spec = SPECS[t]
        for c in spec.columns:
            if c.required:
                parts.append(
                    f"SELECT '{t}' AS table_name, CAST({spec.first_column} AS VARCHAR) AS row_key, "
                    f"'{c.name}' AS column_name FROM {t} WHERE {c.name} IS NULL"
                )
    return "\nUNION ALL\n".join(parts)


def _domains_sql() -> str:
    parts = []
    for t in CHECK_ORDER:
        spec = SPECS[t]
        for c in spec.columns:
            key = f"CAST({spec.first_column} AS VARCHAR)"
            if c.max_len is not None:
                value = f"rtrim({c.name}, ' ')" if c.fixed else c.name
                parts.append(f"SELECT '{t}', {key}, '{c.name}', 'length' FROM {t} "
                             f"WHERE {_utf16_len_sql(value)} > {c.max_len}")
            if c.smallint:
                parts.append(f"SELECT '{t}', {key}, '{c.name}', 'range' FROM {t} "
                             f"WHERE {c.name} NOT BETWEEN -32768 AND 32767")
            if c.dtype.typeName() == "timestamp_ntz":
                parts.append(f"SELECT '{t}', {key}, '{c.name}', 'range' FROM {t} "
                             f"WHERE {c.name} < TIMESTAMP '1753-01-01 00:00:00'")
    return "\nUNION ALL\n".join(parts)


def _primary_keys_sql() -> str:
    parts = []
    for t in CHECK_ORDER:
        spec = SPECS[t]
        cols = [_k(k) if spec.col(k).text_key else k for k in spec.key]
        key = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        present = " AND ".join(f"{k} IS NOT NULL" for k in spec.key)
        parts.append(f"SELECT '{t}' AS table_name, {key} AS row_key, count(*) AS copies FROM {t} "
                     f"WHERE {present} GROUP BY {', '.join(cols)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for t in CHECK_ORDER:
        spec = SPECS[t]
        for fk in spec.foreign_keys:
            text = spec.col(fk.column).text_key
            ck = _k(f"x.{fk.column}") if text else f"x.{fk.column}"
            pk = _k(f"p.{fk.parent_column}") if text else f"p.{fk.parent_column}"
            parts.append(
                f"SELECT '{t}' AS table_name, CAST(x.{spec.first_column} AS VARCHAR) AS row_key, "
                f"'{fk.column}' AS column_name, CAST(x.{fk.column} AS VARCHAR) AS value FROM {t} x "
                f"WHERE x.{fk.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {fk.parent} p WHERE {pk} = {ck})"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_DOMAINS_SQL = _domains_sql()
CHECK_PRIMARY_KEYS_SQL = _primary_keys_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
CHECK_MANAGER_REFERENCES_SQL = """
SELECT e.employee_id, e.reports_to FROM employees e
WHERE e.reports_to IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = e.reports_to)
"""
