"""Building blocks shared by the reports.

The fact tables are order lines (``order_details``) and order headers
(``order_headers``). Input rows count as often as they occur, so a header
repeated twice doubles its lines in an inner join. Rather than joining every
line to every copy of its header, the headers that pass a report's filter are
first reduced to one row per order id with their number of copies; each line
then joins one row and is weighted by that count. The result is the same, the
join never multiplies rows, and a header repeated many times cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY, line_amount

AMOUNT = "amount"


def priced_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines with their line amount (``line_amount``) and the columns in ``keep``."""
    return lines.select(
        *keep,
        line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias(AMOUNT),
    )


def header_copies(headers: DataFrame, *extra: str) -> DataFrame:
    """One row per order id (and ``extra`` columns) with the number of header rows."""
    return headers.groupBy("order_id", *extra).agg(F.count(F.lit(1)).alias("copies"))


def weighted(amount: Column | str, copies: Column | str = "copies") -> Column:
    """An amount counted once per matching header row, as money-compatible decimal."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    copies = F.col(copies) if isinstance(copies, str) else copies
    return amount * copies.cast("decimal(20,0)")


def order_subtotals_frame(lines: DataFrame) -> DataFrame:
    """Sum of line amounts per order id in the lines; freight excluded."""
    return (
        priced_lines(lines, "order_id")
        .groupBy("order_id")
        .agg(F.sum(AMOUNT).cast(MONEY).alias("subtotal"))
    )


# SQL over the raw tables under their own names. The reports that are published
# as views are defined by it, and the tests check the reports' DataFrame plans
# against it in another engine, so it keeps to what both understand.

def line_amount_sql(a: str = "") -> str:
    """The line amount for columns of alias ``a``."""
    return (
        f"CAST(100 * CAST(CAST(CAST(CAST({a}unit_price * {a}quantity AS FLOAT) "
        f"* (CAST(1 AS FLOAT) - {a}discount) AS FLOAT) / CAST(100 AS FLOAT) AS FLOAT) AS DECIMAL(19,4)) AS DECIMAL(19,4))"
    )


def key_sql(c: str) -> str:
    """Comparison key of a text value."""
    return f"upper(trim(TRAILING ' ' FROM {c}))"


SUBTOTALS_CTE_SQL = (
    "sub AS (SELECT order_id, CAST(sum(" + line_amount_sql() + ") AS DECIMAL(19,4)) AS subtotal "
    "FROM order_details GROUP BY order_id)"
)


def year_range_sql(c: str, year: int) -> str:
    return f"{c} BETWEEN DATE '{year:04d}-01-01' AND DATE '{year:04d}-12-31'"
