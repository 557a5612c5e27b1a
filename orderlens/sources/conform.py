"""Typed, conformed reads of raw tables.

A conformed table has its declared columns in declared order with declared
types, and its text keys (customer ids, customer type ids, territory ids) in
their comparison form, upper-cased without trailing blanks, so later joins and
lookups on them are plain binary equality that Spark can hash, sort and push
down. Nothing is dropped or checked here: the checks report bad rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import text_key
from orderlens.sources.schema import SPECS, TableSpec

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def narrow_smallint(c: Column) -> Column:
    """A raw int narrowed to 16 bits; values outside the range become null."""
    return F.when(c.between(SMALLINT_MIN, SMALLINT_MAX), c.cast("smallint"))


def conform_table(df: DataFrame, spec: TableSpec | str, *, narrow: bool = False) -> DataFrame:
    """Declared columns in declared order, cast to declared types, keys normalised.

    ``narrow`` also turns the raw ints declared as 16-bit into ``smallint``.
    Columns missing from ``df`` must be supplied first (see ``apply_defaults``).
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    cols = []
    for c in spec.columns:
        value = F.col(c.name).cast(c.dtype)
        if c.text_key:
            value = text_key(value)
        if narrow and c.smallint:
            value = narrow_smallint(value)
        cols.append(value.alias(c.name))
    return df.select(*cols)


def conform_order_headers(df: DataFrame) -> DataFrame:
    return conform_table(df, "order_headers")


def conform_order_details(df: DataFrame) -> DataFrame:
    return conform_table(df, "order_details", narrow=True)


def conform_customers(df: DataFrame) -> DataFrame:
    return conform_table(df, "customers")


# Reference SQL (DuckDB) for the typed reads above, used by the tests.

CONFORM_ORDER_HEADERS_SQL = """
SELECT order_id, upper(rtrim(customer_id, ' ')) AS customer_id, employee_id, order_date, required_date,
       shipped_date, ship_via, freight, ship_name, ship_address, ship_city, ship_region, ship_postal_code,
       ship_country
FROM order_headers
"""

CONFORM_ORDER_DETAILS_SQL = """
SELECT order_id, product_id, unit_price,
       CASE WHEN quantity BETWEEN -32768 AND 32767 THEN CAST(quantity AS SMALLINT) END AS quantity, discount
FROM order_details
"""

CONFORM_CUSTOMERS_SQL = """
SELECT upper(rtrim(customer_id, ' ')) AS customer_id, company_name, contact_name, contact_title, address, city,
       region, postal_code, country, phone, fax
FROM customers
"""
