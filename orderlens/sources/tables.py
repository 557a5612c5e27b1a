"""Typed scans of the raw tables and the ``Tables`` container the reports take.

Every table is read with its declared schema, never an inferred one, so a file
whose physical types drift fails loudly instead of silently changing results.
Reads are lazy: a report that touches two columns of a table scans only those
(column pruning), and date and id filters reach the Parquet reader as pushed
filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schema import SPECS, TableSpec


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema.

    A column that a file lacks has its declared default in that file's rows, or null without one.
    """
    spec: TableSpec = SPECS[name]
    return spark.read.schema(spec.file_schema).parquet(table_path(base, name))


class Tables:
    """The twelve raw tables of one data folder, read lazily on first use.

    Reports take a ``Tables`` (or anything with the same attributes) and return
    lazy DataFrames; nothing is computed until the caller acts. Individual
    tables can be replaced, e.g. by stored or streaming DataFrames, with
    ``with_tables``.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = set(self._frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.base is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = read_raw(self.spark, self.base, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, merged)

    def anew(self) -> "Tables":
        """The same tables with the files that exist now; tables that were given stay as they are."""
        return Tables(self.spark, self.base, {name: self._frames[name] for name in self._given})

    def is_given(self, name: str) -> bool:
        """Whether the table was passed in rather than being read from the data folder."""
        return name in self._given

    def names(self) -> Iterable[str]:
        return SPECS.keys()


def open_tables(spark: SparkSession, base: str) -> Tables:
    """The raw tables under ``base`` (one ``<name>.parquet`` per table)."""
    return Tables(spark, base)
