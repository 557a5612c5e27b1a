"""Money arithmetic of the order reports, as JVM-side Column expressions.

Prices are exact decimals with four places, discounts are 32-bit floats. The
reports price a line by passing the discounted amount through a 32-bit float and
back to money, so every step below is an explicit cast: Spark would otherwise
widen float arithmetic to double and drift from the defined result by a cent.

Division of two floats is done in double and rounded back to float; since a
double carries more than twice a float's precision, that equals a correctly
rounded float division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


def _f32(c: Column) -> Column:
    """Nearest 32-bit float."""
    return c.cast("float")


def _money(c: Column) -> Column:
    """Float to money: four decimals, halves rounded away from zero."""
    return c.cast("double").cast(MONEY)


def line_amount(price: Column, quantity: Column, discount: Column) -> Column:
    """Amount of one order line as the sales reports define it.

    ``100 x money(f32(f32(f32(price x quantity) x f32(1 - discount)) / 100))``:
    the price-times-quantity product is exact, each following step is rounded to
    the nearest float, and the result is rounded to cents-of-a-hundredth before
    any sum, so every line is rounded on its own. Null if any input is null.
    """
    gross = _f32(price * quantity)
    net = _f32(gross * (F.lit(1.0).cast("float") - discount.cast("float")))
    per_hundred = _f32(net.cast("double") / F.lit(100.0))
    return (_money(per_hundred) * F.lit(100)).cast(MONEY)


def receipt_amount(price: Column, quantity: Column, discount: Column) -> Column:
    """Amount of one line as printed on a receipt.

    ``round2(money(f32(f32(f32(quantity) x f32(1 - discount)) x f32(price))))``:
    a different operand order from ``line_amount`` that differs from it by a
    cent on some lines, so the two are kept apart.
    """
    net = _f32(_f32(quantity.cast("float") * (F.lit(1.0).cast("float") - discount.cast("float")))
               * price.cast("float"))
    return F.round(_money(net), 2).cast(MONEY)


def discount_percent(discount: Column) -> Column:
    """Discount as a whole percent: ``f32(discount x 100)`` truncated toward zero.

    Multiplying by a float 100 (not an integer, which would widen to double)
    makes 0.53 come out as 52, as the receipts show it.
    """
    return (discount.cast("float") * F.lit(100.0).cast("float")).cast("int")


def round_price(price: Column) -> Column:
    """Price rounded half away from zero to cents, kept as money."""
    return F.round(price, 2).cast(MONEY)
