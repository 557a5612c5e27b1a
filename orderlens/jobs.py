"""Runnable jobs: each takes a Spark session and a data folder (holding one
``<table>.parquet`` per raw table) and returns the job's result DataFrame.

These are the functions a scheduler or notebook calls; they open the tables,
apply the report, check or load with its default parameters, and, for loads
and streams, write into a fresh run folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import identity, integrity
from orderlens.operators.defaults import apply_defaults
from orderlens.plans import (
    approx,
    basket,
    costs,
    customers,
    duplicates,
    feed,
    growth,
    loading,
    mart,
    orders,
    products,
    sales,
    staff,
    stock,
    views,
)
from orderlens.sources import open_tables, store
from orderlens.sources.conform import conform_customers as _conform_customers
from orderlens.sources.conform import conform_order_details as _conform_order_details
from orderlens.sources.conform import conform_order_headers as _conform_order_headers
from orderlens.streaming import jobs as streams

SAMPLE_CUSTOMER = "AAGKF"
SAMPLE_ORDER = 1
# Files of a feed folder taken per micro-batch by the stream jobs.
STREAM_FILES_PER_BATCH = 100


def _db(spark: SparkSession, path: str):
    return open_tables(spark, path)


def _report(report, steps: bool = False):
    """``report``, which takes tables, as a job over a data folder; with ``steps`` it stores some on its way."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        if steps:
            store.checkpoint_base(spark)
        return report(_db(spark, path))

    job.__doc__ = report.__doc__
    return job


def _load(load):
    """``load``, which takes tables and a target, as a job that stores into a fresh run folder."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return load(_db(spark, path), store.run_folder(spark, "load"))

    job.__doc__ = load.__doc__
    return job


# -- typed reads, defaults and ids ---------------------------------------------

def conform_order_headers(spark: SparkSession, path: str) -> DataFrame:
    return _conform_order_headers(_db(spark, path).order_headers)


def conform_order_details(spark: SparkSession, path: str) -> DataFrame:
    return _conform_order_details(_db(spark, path).order_details)


def conform_customers(spark: SparkSession, path: str) -> DataFrame:
    return _conform_customers(_db(spark, path).customers)


def apply_line_defaults(spark: SparkSession, path: str, batch: DataFrame | None = None) -> DataFrame:
    """Declared defaults for a line batch; by default the stored lines as given."""
    lines = _db(spark, path).order_details if batch is None else batch
    return apply_defaults(lines, "order_details")


assign_product_ids = _report(identity.assign_product_ids, steps=True)


# -- checks ------------------------------------------------------------------

check_not_null = _report(integrity.check_not_null)
check_domains = _report(integrity.check_domains)
check_primary_keys = _report(integrity.check_primary_keys)
check_foreign_keys = _report(integrity.check_foreign_keys, steps=True)
check_manager_references = _report(integrity.check_manager_references, steps=True)
management_chain = _report(staff.management_chain, steps=True)
management_span = _report(staff.management_span, steps=True)
territory_coverage = _report(staff.territory_coverage)


# -- approximate summaries ---------------------------------------------------

approx_distinct_customers_by_month = _report(approx.approx_distinct_customers_by_month)
approx_order_value_quantiles = _report(approx.approx_order_value_quantiles)
approx_top_products = _report(approx.approx_top_products)
approx_ship_days_percentiles = _report(approx.approx_ship_days_percentiles)


# -- loads -------------------------------------------------------------------

load_order_headers = _load(loading.load_order_headers)
load_order_details = _load(loading.load_order_details)
load_customers = _load(loading.load_customers)
load_products = _load(loading.load_products)
load_employees = _load(loading.load_employees)
load_catalog_tables = _load(loading.load_catalog_tables)
load_territory_tables = _load(loading.load_territory_tables)
load_customer_demographics = _load(loading.load_customer_demographics)
load_all_tables = _load(loading.load_all_tables)
build_sales_mart = _load(mart.build_sales_mart)
dedupe_order_feed = _report(feed.dedupe_order_feed)


# -- reports: sixteen standard reports and seven parameterised ones ----------

order_subtotals = _report(orders.order_subtotals)
order_details_extended = _report(orders.order_details_extended)
orders_qry = _report(orders.orders_qry)
invoices = _report(orders.invoices)
current_product_list = _report(products.current_product_list)
alphabetical_list_of_products = _report(products.alphabetical_list_of_products)
products_by_category = _report(products.products_by_category)
products_above_average_price = _report(products.products_above_average_price)
customer_and_suppliers_by_city = _report(customers.customer_and_suppliers_by_city)
product_sales_for_year = _report(sales.product_sales_for_year)
category_sales_for_year = _report(sales.category_sales_for_year)
sales_by_category = _report(sales.sales_by_category)
quarterly_orders = _report(customers.quarterly_orders)
sales_totals_by_amount = _report(sales.sales_totals_by_amount)
summary_of_sales_by_quarter = _report(sales.summary_of_sales_by_quarter)
summary_of_sales_by_year = _report(sales.summary_of_sales_by_year)


def cust_order_hist(spark: SparkSession, path: str, customer_id: str = SAMPLE_CUSTOMER) -> DataFrame:
    return customers.cust_order_hist(_db(spark, path), customer_id)


def cust_orders_orders(spark: SparkSession, path: str, customer_id: str = SAMPLE_CUSTOMER) -> DataFrame:
    return orders.cust_orders_orders(_db(spark, path), customer_id)


def cust_orders_detail(spark: SparkSession, path: str, order_id: int = SAMPLE_ORDER) -> DataFrame:
    return orders.cust_orders_detail(_db(spark, path), order_id)


def employee_sales_by_country(spark: SparkSession, path: str, beginning_date=dt.datetime(1997, 1, 1),
                              ending_date=dt.datetime(1997, 12, 31)) -> DataFrame:
    return sales.employee_sales_by_country(_db(spark, path), beginning_date, ending_date)


def sales_by_year(spark: SparkSession, path: str, beginning_date=dt.datetime(1997, 1, 1),
                  ending_date=dt.datetime(1997, 12, 31)) -> DataFrame:
    return sales.sales_by_year(_db(spark, path), beginning_date, ending_date)


def ten_most_expensive_products(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return products.ten_most_expensive_products(_db(spark, path), n)


def category_product_sales(spark: SparkSession, path: str, category_name: str = "Hot Drinks",
                           ord_year: str = "1998") -> DataFrame:
    return sales.category_product_sales(_db(spark, path), category_name, ord_year)


register_report_views = _report(views.register_report_views)


# -- bulk forms and further reports ------------------------------------------------

customer_order_history_all = _report(customers.customer_order_history_all)
order_receipts_all = _report(orders.order_receipts_all)
employee_sales_totals = _report(sales.employee_sales_totals)
yearly_sales_totals = _report(sales.yearly_sales_totals)
quarterly_sales_totals = _report(sales.quarterly_sales_totals)
category_sales_all_years = _report(sales.category_sales_all_years)
invoice_totals = _report(orders.invoice_totals)
late_shipments_by_shipper = _report(sales.late_shipments_by_shipper)
freight_by_shipper_year = _report(sales.freight_by_shipper_year)
products_to_reorder = _report(products.products_to_reorder)
supplier_sales = _report(sales.supplier_sales)
top_products_per_category = _report(sales.top_products_per_category)
customer_first_last_orders = _report(customers.customer_first_last_orders)
days_between_orders = _report(customers.days_between_orders)
running_daily_sales = _report(sales.running_daily_sales)
sales_rollup = _report(sales.sales_rollup)
category_sales_year_over_year = _report(sales.category_sales_year_over_year)
basket_product_pairs = _report(basket.basket_product_pairs)
discount_by_category = _report(sales.discount_by_category)
customer_retention_by_cohort = _report(customers.customer_retention_by_cohort)
sales_by_region = _report(staff.sales_by_region)
team_sales_by_manager = _report(staff.team_sales_by_manager, steps=True)
order_line_margin = _report(costs.order_line_margin)
shipper_cost_per_kg = _report(costs.shipper_cost_per_kg)
allocate_stock_to_backlog = _report(stock.allocate_stock_to_backlog, steps=True)
propose_purchase_orders = _report(stock.propose_purchase_orders)
explain_sales_change = _report(growth.explain_sales_change)
open_orders_by_day = _report(growth.open_orders_by_day)
merge_duplicate_customers = _load(duplicates.merge_duplicate_customers)
customers_by_demographic = _report(customers.customers_by_demographic)
duplicate_product_names = _report(products.duplicate_product_names)
customer_revenue_ranking = _report(customers.customer_revenue_ranking, steps=True)
sales_by_ship_country = _report(sales.sales_by_ship_country)
unshipped_backlog = _report(sales.unshipped_backlog)
line_price_audit = _report(products.line_price_audit)


def product_demand_forecast(spark: SparkSession, path: str, month: dt.date = dt.date(1998, 12, 1)) -> DataFrame:
    return stock.product_demand_forecast(_db(spark, path), month)


# -- streams -----------------------------------------------------------------

def _stream_source(path: str, name: str) -> str:
    """The table's files as a file-stream source (a glob, since the source lists a pattern)."""
    return f"{path.rstrip('/')}/{{{name}}}.parquet"


def _line_stream(spark: SparkSession, path: str) -> DataFrame:
    return streams.read_stream(
        spark, _stream_source(path, "order_details"), "order_details", files_per_batch=STREAM_FILES_PER_BATCH
    )


def stream_order_subtotals(spark: SparkSession, path: str) -> DataFrame:
    run = store.run_folder(spark, "stream-subtotals")
    streams.stream_order_subtotals(_line_stream(spark, path), f"{run}/out", f"{run}/checkpoint")
    return streams.current_order_subtotals(spark, f"{run}/out")


def stream_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    run = store.run_folder(spark, "stream-daily")
    streams.stream_daily_sales(_db(spark, path), _line_stream(spark, path), f"{run}/out", f"{run}/checkpoint")
    return streams.current_daily_sales(spark, f"{run}/out")


def stream_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    run = store.run_folder(spark, "stream-invoices")
    streams.stream_invoice_lines(_db(spark, path), _line_stream(spark, path), f"{run}/out", f"{run}/checkpoint")
    return streams.current_invoice_lines(spark, f"{run}/out")


def stream_line_validation(spark: SparkSession, path: str) -> DataFrame:
    run = store.run_folder(spark, "stream-validation")
    db = _db(spark, path)
    streams.stream_line_validation(_line_stream(spark, path), db.products, f"{run}/out", f"{run}/checkpoint")
    return streams.quarantined_lines(spark, f"{run}/out")


def stream_order_load(spark: SparkSession, path: str) -> DataFrame:
    run = store.run_folder(spark, "stream-orders")
    db = _db(spark, path)
    headers = streams.read_stream(
        spark, _stream_source(path, "order_headers"), "order_headers", files_per_batch=STREAM_FILES_PER_BATCH
    )
    streams.stream_order_load(headers, f"{run}/out", f"{run}/checkpoint")
    parents = {p: loading.load_tables(db, f"{run}/parents", (p,))[p].accepted
               for p in ("customers", "employees", "shippers")}
    return streams.publish_order_load(spark, f"{run}/out", parents)
