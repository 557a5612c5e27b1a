"""Declared schemas and rules of the twelve raw order-system tables.

Each table is described once by a ``TableSpec``: the Spark type every raw column
is read with (never inferred), the declared text lengths, which columns are
required, the primary key, the references to parent tables, the declared
defaults and whether the key is an identity that new rows are numbered from.
Everything else in the package (typed reads, checks, loaders) is driven by these
specs, so a rule lives in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
SMALLINT = T.ShortType()
STRING = T.StringType()
MONEY = T.DecimalType(19, 4)
FLOAT = T.FloatType()
BOOLEAN = T.BooleanType()
TIMESTAMP = T.TimestampNTZType()
BINARY = T.BinaryType()

MONEY_TYPE = "decimal(19,4)"


@dataclass(frozen=True)
class Col:
    """One raw column: its Spark type, declared text length and rules."""

    name: str
    dtype: T.DataType
    max_len: int | None = None
    fixed: bool = False          # blank-padded fixed width: measured without trailing blanks
    required: bool = False       # declared NOT NULL
    default: object = None       # declared default, applied only to omitted columns
    text_key: bool = False       # text compared ignoring case and trailing blanks
    smallint: bool = False       # raw int whose declared type is a 16-bit integer

    @property
    def default_sql(self) -> str:
        """The declared default as an SQL literal of the column's type."""
        value = "NULL" if self.default is None else f"'{self.default}'"
        return f"CAST({value} AS {self.dtype.simpleString()})"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    identity: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in self.columns)

    @property
    def stored_schema(self) -> T.StructType:
        """The schema of accepted rows: 16-bit columns are narrowed."""
        return T.StructType([T.StructField(c.name, SMALLINT if c.smallint else c.dtype, True) for c in self.columns])

    @property
    def file_schema(self) -> T.StructType:
        """The schema to read files with: Spark's reader fills a column that a file lacks with its declared default."""
        filled = {c.name: {"EXISTS_DEFAULT": c.default_sql} for c in self.columns if c.default is not None}
        return T.StructType([T.StructField(c.name, c.dtype, True, filled.get(c.name)) for c in self.columns])

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def first_column(self) -> str:
        return self.columns[0].name


def _s(name, max_len=None, **kw):
    return Col(name, STRING, max_len, **kw)


CATEGORIES = TableSpec(
    "categories",
    (
        Col("category_id", BIGINT, required=True),
        _s("category_name", 15, required=True),
        _s("description"),
        Col("picture", BINARY),
    ),
    key=("category_id",),
    identity=True,
)

SHIPPERS = TableSpec(
    "shippers",
    (
        Col("shipper_id", BIGINT, required=True),
        _s("company_name", 40, required=True),
        _s("phone", 24),
    ),
    key=("shipper_id",),
    identity=True,
)

SUPPLIERS = TableSpec(
    "suppliers",
    (
        Col("supplier_id", BIGINT, required=True),
        _s("company_name", 40, required=True),
        _s("contact_name", 30),
        _s("contact_title", 30),
        _s("address", 60),
        _s("city", 15),
        _s("region", 15),
        _s("postal_code", 10),
        _s("country", 15),
        _s("phone", 24),
        _s("fax", 24),
        _s("home_page"),
    ),
    key=("supplier_id",),
    identity=True,
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _s("customer_id", 5, fixed=True, required=True, text_key=True),
        _s("company_name", 40, required=True),
        _s("contact_name", 30),
        _s("contact_title", 30),
        _s("address", 60),
        _s("city", 15),
        _s("region", 15),
        _s("postal_code", 10),
        _s("country", 15),
        _s("phone", 24),
        _s("fax", 24),
    ),
    key=("customer_id",),
)

CUSTOMER_DEMOGRAPHICS = TableSpec(
    "customer_demographics",
    (
        _s("customer_type_id", 10, fixed=True, required=True, text_key=True),
        _s("customer_desc"),
    ),
    key=("customer_type_id",),
)

CUSTOMER_CUSTOMER_DEMO = TableSpec(
    "customer_customer_demo",
    (
        _s("customer_id", 5, fixed=True, required=True, text_key=True),
        _s("customer_type_id", 10, fixed=True, required=True, text_key=True),
    ),
    key=("customer_id", "customer_type_id"),
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("customer_type_id", "customer_demographics", "customer_type_id"),
    ),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        Col("employee_id", BIGINT, required=True),
        _s("last_name", 20, required=True),
        _s("first_name", 10, required=True),
        _s("title", 30),
        _s("title_of_courtesy", 25),
        Col("birth_date", TIMESTAMP),
        Col("hire_date", TIMESTAMP),
        _s("address", 60),
        _s("city", 15),
        _s("region", 15),
        _s("postal_code", 10),
        _s("country", 15),
        _s("home_phone", 24),
        _s("extension", 4),
        Col("photo", BINARY),
        _s("notes"),
        Col("reports_to", BIGINT),
        _s("photo_path", 255),
    ),
    key=("employee_id",),
    identity=True,
)

TERRITORIES = TableSpec(
    "territories",
    (
        _s("territory_id", 20, required=True, text_key=True),
        _s("territory_description", 50, fixed=True, required=True),
        Col("region_id", BIGINT, required=True),
    ),
    key=("territory_id",),
)

EMPLOYEE_TERRITORIES = TableSpec(
    "employee_territories",
    (
        Col("employee_id", BIGINT, required=True),
        _s("territory_id", 20, required=True, text_key=True),
    ),
    key=("employee_id", "territory_id"),
    foreign_keys=(
        ForeignKey("employee_id", "employees", "employee_id"),
        ForeignKey("territory_id", "territories", "territory_id"),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        Col("product_id", BIGINT, required=True),
        _s("product_name", 40, required=True),
        Col("supplier_id", BIGINT),
        Col("category_id", BIGINT),
        _s("quantity_per_unit", 20),
        Col("unit_price", MONEY, default=0),
        Col("units_in_stock", INT, default=0, smallint=True),
        Col("units_on_order", INT, default=0, smallint=True),
        Col("reorder_level", INT, default=0, smallint=True),
        Col("discontinued", BOOLEAN, required=True, default=False),
    ),
    key=("product_id",),
    foreign_keys=(
        ForeignKey("supplier_id", "suppliers", "supplier_id"),
        ForeignKey("category_id", "categories", "category_id"),
    ),
    identity=True,
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    (
        Col("order_id", BIGINT, required=True),
        _s("customer_id", 5, fixed=True, text_key=True),
        Col("employee_id", BIGINT),
        Col("order_date", TIMESTAMP),
        Col("required_date", TIMESTAMP),
        Col("shipped_date", TIMESTAMP),
        Col("ship_via", BIGINT),
        Col("freight", MONEY, default=0),
        _s("ship_name", 40),
        _s("ship_address", 60),
        _s("ship_city", 15),
        _s("ship_region", 15),
        _s("ship_postal_code", 10),
        _s("ship_country", 15),
    ),
    key=("order_id",),
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("employee_id", "employees", "employee_id"),
        ForeignKey("ship_via", "shippers", "shipper_id"),
    ),
    identity=True,
)

ORDER_DETAILS = TableSpec(
    "order_details",
    (
        Col("order_id", BIGINT, required=True),
        Col("product_id", BIGINT, required=True),
        Col("unit_price", MONEY, required=True, default=0),
        Col("quantity", INT, required=True, default=1, smallint=True),
        Col("discount", FLOAT, required=True, default=0.0),
    ),
    key=("order_id", "product_id"),
    foreign_keys=(
        ForeignKey("order_id", "order_headers", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

# Purchase prices and packed weights: a feed of the warehouse that loads and checks leave alone.
PRODUCT_COSTS = TableSpec(
    "product_costs",
    (
        Col("product_id", BIGINT),
        Col("cost_price", MONEY),
        Col("unit_weight", MONEY),
    ),
    key=("product_id",),
)

# Parents before children: the order in which a bulk load stores the tables.
LOAD_ORDER = (
    "categories",
    "customers",
    "customer_demographics",
    "employees",
    "shippers",
    "suppliers",
    "products",
    "order_headers",
    "territories",
    "customer_customer_demo",
    "order_details",
    "employee_territories",
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CATEGORIES,
        SHIPPERS,
        SUPPLIERS,
        CUSTOMERS,
        CUSTOMER_DEMOGRAPHICS,
        CUSTOMER_CUSTOMER_DEMO,
        EMPLOYEES,
        EMPLOYEE_TERRITORIES,
        TERRITORIES,
        PRODUCTS,
        ORDER_HEADERS,
        ORDER_DETAILS,
        PRODUCT_COSTS,
    )
}

# Order in which the checks report tables.
CHECK_ORDER = (
    "categories",
    "shippers",
    "suppliers",
    "customers",
    "customer_demographics",
    "customer_customer_demo",
    "employees",
    "employee_territories",
    "territories",
    "products",
    "order_headers",
    "order_details",
)

