"""Declared column defaults for batches that omit columns.

A default fills a column the batch does not carry at all; an explicit null in
a column the batch does carry stays null (``fillna`` would be wrong).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.schema import SPECS, TableSpec


def apply_defaults(df: DataFrame, spec: TableSpec | str, narrow: bool = True) -> DataFrame:
    """``df`` with every omitted declared column added: its default, or null.

    Columns come out in declared order. Those that ``df`` carries stay as they
    are, so applying the defaults again changes nothing; added ones have their
    declared type, ``smallint`` for 16-bit columns with ``narrow``.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    cols = []
    for c in spec.columns:
        dtype = "smallint" if narrow and c.smallint else c.dtype
        cols.append(F.col(c.name) if c.name in df.columns else F.lit(c.default).cast(dtype).alias(c.name))
    return df.select(*cols)
