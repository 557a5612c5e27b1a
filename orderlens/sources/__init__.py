"""Table specs and typed reads of the raw order-system tables."""

from orderlens.sources.schema import LOAD_ORDER, SPECS, TableSpec
from orderlens.sources.tables import Tables, open_tables, read_raw, table_path

__all__ = ["LOAD_ORDER", "SPECS", "TableSpec", "Tables", "open_tables", "read_raw", "table_path"]
