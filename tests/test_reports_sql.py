"""Every report with reference SQL returns the same multiset as DuckDB running
that SQL over the same raw tables (regular tables and the odd copy with nulls,
repeated rows and repeated keys)."""

import pytest

from compare import duck, multiset_diff, rows_of_duck, rows_of_spark
from data_folders import data_dir
from orderlens import jobs
from orderlens.operators import integrity
from orderlens.plans import basket, costs, customers, growth, orders, products, sales, staff, stock
from orderlens.sources import conform

CASES = {
    "order_subtotals": (jobs.order_subtotals, orders.ORDER_SUBTOTALS_SQL),
    "order_details_extended": (jobs.order_details_extended, orders.ORDER_DETAILS_EXTENDED_SQL),
    "orders_qry": (jobs.orders_qry, orders.ORDERS_QRY_SQL),
    "invoices": (jobs.invoices, orders.INVOICES_SQL),
    "invoice_totals": (jobs.invoice_totals, orders.INVOICE_TOTALS_SQL),
    "cust_orders_orders": (jobs.cust_orders_orders, orders.CUST_ORDERS_ORDERS_SQL),
    "cust_orders_detail": (jobs.cust_orders_detail, orders.CUST_ORDERS_DETAIL_SQL),
    "order_receipts_all": (jobs.order_receipts_all, orders.ORDER_RECEIPTS_ALL_SQL),
    "current_product_list": (jobs.current_product_list, products.CURRENT_PRODUCT_LIST_SQL),
    "alphabetical_list_of_products": (jobs.alphabetical_list_of_products, products.ALPHABETICAL_LIST_OF_PRODUCTS_SQL),
    "products_by_category": (jobs.products_by_category, products.PRODUCTS_BY_CATEGORY_SQL),
    "products_above_average_price": (jobs.products_above_average_price, products.PRODUCTS_ABOVE_AVERAGE_PRICE_SQL),
    "ten_most_expensive_products": (jobs.ten_most_expensive_products, products.TEN_MOST_EXPENSIVE_PRODUCTS_SQL),
    "products_to_reorder": (jobs.products_to_reorder, products.PRODUCTS_TO_REORDER_SQL),
    "duplicate_product_names": (jobs.duplicate_product_names, products.DUPLICATE_PRODUCT_NAMES_SQL),
    "line_price_audit": (jobs.line_price_audit, products.LINE_PRICE_AUDIT_SQL),
    "customer_and_suppliers_by_city": (jobs.customer_and_suppliers_by_city,
                                       customers.CUSTOMER_AND_SUPPLIERS_BY_CITY_SQL),
    "quarterly_orders": (jobs.quarterly_orders, customers.QUARTERLY_ORDERS_SQL),
    "cust_order_hist": (jobs.cust_order_hist, customers.CUST_ORDER_HIST_SQL),
    "customer_order_history_all": (jobs.customer_order_history_all, customers.CUSTOMER_ORDER_HISTORY_ALL_SQL),
    "customer_first_last_orders": (jobs.customer_first_last_orders, customers.CUSTOMER_FIRST_LAST_ORDERS_SQL),
    "days_between_orders": (jobs.days_between_orders, customers.DAYS_BETWEEN_ORDERS_SQL),
    "customer_revenue_ranking": (jobs.customer_revenue_ranking, customers.CUSTOMER_REVENUE_RANKING_SQL),
    "customers_by_demographic": (jobs.customers_by_demographic, customers.CUSTOMERS_BY_DEMOGRAPHIC_SQL),
    "product_sales_for_year": (jobs.product_sales_for_year, sales.PRODUCT_SALES_FOR_YEAR_SQL),
    "category_sales_for_year": (jobs.category_sales_for_year, sales.CATEGORY_SALES_FOR_YEAR_SQL),
    "sales_by_category": (jobs.sales_by_category, sales.SALES_BY_CATEGORY_SQL),
    "category_sales_all_years": (jobs.category_sales_all_years, sales.CATEGORY_SALES_ALL_YEARS_SQL),
    "category_product_sales": (jobs.category_product_sales, sales.CATEGORY_PRODUCT_SALES_SQL),
    "top_products_per_category": (jobs.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "sales_totals_by_amount": (jobs.sales_totals_by_amount, sales.SALES_TOTALS_BY_AMOUNT_SQL),
    "summary_of_sales_by_quarter": (jobs.summary_of_sales_by_quarter, sales.SUMMARY_OF_SALES_SQL),
    "summary_of_sales_by_year": (jobs.summary_of_sales_by_year, sales.SUMMARY_OF_SALES_SQL),
    "employee_sales_by_country": (jobs.employee_sales_by_country, sales.EMPLOYEE_SALES_BY_COUNTRY_SQL),
    "sales_by_year": (jobs.sales_by_year, sales.SALES_BY_YEAR_SQL),
    "employee_sales_totals": (jobs.employee_sales_totals, sales.EMPLOYEE_SALES_TOTALS_SQL),
    "yearly_sales_totals": (jobs.yearly_sales_totals, sales.YEARLY_SALES_TOTALS_SQL),
    "quarterly_sales_totals": (jobs.quarterly_sales_totals, sales.QUARTERLY_SALES_TOTALS_SQL),
    "running_daily_sales": (jobs.running_daily_sales, sales.RUNNING_DAILY_SALES_SQL),
    "sales_by_ship_country": (jobs.sales_by_ship_country, sales.SALES_BY_SHIP_COUNTRY_SQL),
    "sales_rollup": (jobs.sales_rollup, sales.SALES_ROLLUP_SQL),
    "category_sales_year_over_year": (jobs.category_sales_year_over_year, sales.CATEGORY_SALES_YEAR_OVER_YEAR_SQL),
    "supplier_sales": (jobs.supplier_sales, sales.SUPPLIER_SALES_SQL),
    "unshipped_backlog": (jobs.unshipped_backlog, sales.UNSHIPPED_BACKLOG_SQL),
    "late_shipments_by_shipper": (jobs.late_shipments_by_shipper, sales.LATE_SHIPMENTS_BY_SHIPPER_SQL),
    "freight_by_shipper_year": (jobs.freight_by_shipper_year, sales.FREIGHT_BY_SHIPPER_YEAR_SQL),
    "basket_product_pairs": (jobs.basket_product_pairs, basket.BASKET_PRODUCT_PAIRS_SQL),
    "territory_coverage": (jobs.territory_coverage, staff.TERRITORY_COVERAGE_SQL),
    "management_span": (jobs.management_span, staff.MANAGEMENT_SPAN_SQL),
    "sales_by_region": (jobs.sales_by_region, staff.SALES_BY_REGION_SQL),
    "discount_by_category": (jobs.discount_by_category, sales.DISCOUNT_BY_CATEGORY_SQL),
    "customer_retention_by_cohort": (jobs.customer_retention_by_cohort,
                                     customers.CUSTOMER_RETENTION_BY_COHORT_SQL),
    "team_sales_by_manager": (jobs.team_sales_by_manager, staff.TEAM_SALES_BY_MANAGER_SQL),
    "order_line_margin": (jobs.order_line_margin, costs.ORDER_LINE_MARGIN_SQL),
    "shipper_cost_per_kg": (jobs.shipper_cost_per_kg, costs.SHIPPER_COST_PER_KG_SQL),
    "allocate_stock_to_backlog": (jobs.allocate_stock_to_backlog, stock.ALLOCATE_STOCK_TO_BACKLOG_SQL),
    "propose_purchase_orders": (jobs.propose_purchase_orders, stock.PROPOSE_PURCHASE_ORDERS_SQL),
    "explain_sales_change": (jobs.explain_sales_change, growth.EXPLAIN_SALES_CHANGE_SQL),
    "open_orders_by_day": (jobs.open_orders_by_day, growth.OPEN_ORDERS_BY_DAY_SQL),
    "check_not_null": (jobs.check_not_null, integrity.CHECK_NOT_NULL_SQL),
    "check_domains": (jobs.check_domains, integrity.CHECK_DOMAINS_SQL),
    "check_primary_keys": (jobs.check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "check_manager_references": (jobs.check_manager_references, integrity.CHECK_MANAGER_REFERENCES_SQL),
    "conform_order_headers": (jobs.conform_order_headers, conform.CONFORM_ORDER_HEADERS_SQL),
    "conform_order_details": (jobs.conform_order_details, conform.CONFORM_ORDER_DETAILS_SQL),
    "conform_customers": (jobs.conform_customers, conform.CONFORM_CUSTOMERS_SQL),
}

_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(folder)
    return _CONS[folder]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, folder_name):
    folder = data_dir(folder_name)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(_con(folder), sql)
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing, (name, list(extra)[:3], list(missing)[:3])


def test_sorted_reports_keep_their_order(spark, sf001):
    ids = [r.order_id for r in jobs.cust_orders_orders(spark, sf001).collect()]
    assert ids == sorted(ids)
    prices = [r.unit_price for r in jobs.ten_most_expensive_products(spark, sf001).collect()]
    assert prices == sorted(prices, reverse=True)


SPELLING_SENSITIVE = [
    "customer_order_history_all", "sales_by_ship_country", "sales_rollup", "product_sales_for_year",
    "customer_and_suppliers_by_city", "quarterly_orders", "category_sales_year_over_year",
]


@pytest.mark.parametrize("name", SPELLING_SENSITIVE)
def test_name_grouped_reports_at_larger_scale(spark, name):
    """Names repeat in more spellings at larger scale; each group must show one of its own."""
    folder = data_dir("sf0.1")
    job, sql = CASES[name]
    extra, missing = multiset_diff(rows_of_spark(job(spark, folder)), rows_of_duck(_con(folder), sql))
    assert not extra and not missing, (name, list(extra)[:3], list(missing)[:3])
