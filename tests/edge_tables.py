"""A small hand-made set of tables with case variants, exact thresholds, nulls
and an order shipped at noon on 31 December. All names and values are made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.sources.schema import SPECS
from orderlens.sources.tables import Tables


def _rows(name, values: list[dict]):
    cols = SPECS[name].column_names
    return [tuple(v.get(c) for c in cols) for v in values]


def D(x):
    return Decimal(str(x))


def T(s):
    return dt.datetime.fromisoformat(s)


def edge_tables(spark) -> Tables:
    data = {
        "categories": [
            {"category_id": 1, "category_name": "Tools"},
            {"category_id": 2, "category_name": "tools "},
            {"category_id": 3, "category_name": "Paint"},
        ],
        "products": [
            {"product_id": 1, "product_name": "Hammer", "category_id": 1, "unit_price": D(10), "discontinued": False},
            {"product_id": 2, "product_name": "HAMMER", "category_id": 2, "unit_price": D(20), "discontinued": False},
            {"product_id": 3, "product_name": "Primer", "category_id": 3, "unit_price": D(30), "discontinued": True},
            {"product_id": 4, "product_name": "Loose", "category_id": None, "unit_price": None, "discontinued": False},
        ],
        "customers": [
            {"customer_id": "AAAAA", "company_name": "Acme", "contact_name": "Ann", "city": "Oslo"},
            {"customer_id": "BBBBB", "company_name": "ACME", "contact_name": "ann", "city": "OSLO"},
            {"customer_id": "CCCCC", "company_name": "Cora", "contact_name": None, "city": None},
        ],
        "suppliers": [{"supplier_id": 1, "company_name": "Acme", "contact_name": "Ann", "city": "Oslo"}],
        "employees": [
            {"employee_id": 1, "first_name": "Kim", "last_name": "Lee", "country": "Norway", "reports_to": None},
            {"employee_id": 2, "first_name": "Sam", "last_name": "Roe", "country": "Peru", "reports_to": 1},
        ],
        "shippers": [{"shipper_id": 1, "company_name": "Swift"}],
        "order_headers": [
            {"order_id": 1, "customer_id": "AAAAA", "employee_id": 1, "order_date": T("1996-12-30"),
             "shipped_date": T("1997-01-01"), "ship_via": 1},
            {"order_id": 2, "customer_id": "aaaaa", "employee_id": 2, "order_date": T("1997-12-31"),
             "shipped_date": T("1997-12-31 12:00:00"), "ship_via": 1},
            {"order_id": 3, "customer_id": None, "employee_id": 1, "order_date": T("1997-06-01"),
             "shipped_date": T("1997-06-05"), "ship_via": 1},
            {"order_id": 4, "customer_id": "BBBBB", "employee_id": None, "order_date": T("1997-03-01"),
             "shipped_date": None, "ship_via": None},
            {"order_id": 5, "customer_id": "BBBBB", "employee_id": 2, "order_date": T("1997-12-01"),
             "shipped_date": T("1997-12-31"), "ship_via": 1},
            {"order_id": 6, "customer_id": "CCCCC", "employee_id": 1, "order_date": T("1998-01-05"),
             "shipped_date": T("1998-01-06"), "ship_via": 1},
        ],
        "order_details": [
            {"order_id": 1, "product_id": 1, "unit_price": D("25.00"), "quantity": 100, "discount": 0.0},
            {"order_id": 2, "product_id": 1, "unit_price": D("7.70"), "quantity": 25, "discount": 0.15},
            {"order_id": 2, "product_id": 2, "unit_price": D("20.00"), "quantity": 1, "discount": 0.01},
            {"order_id": 3, "product_id": 2, "unit_price": D("20.00"), "quantity": 2, "discount": 0.0},
            {"order_id": 4, "product_id": 3, "unit_price": D("30.00"), "quantity": 1, "discount": 0.53},
            {"order_id": 5, "product_id": 3, "unit_price": D("2500.00"), "quantity": 1, "discount": 0.0},
            {"order_id": 5, "product_id": 4, "unit_price": D("0.01"), "quantity": 1, "discount": 0.0},
        ],
        "customer_demographics": [],
        "customer_customer_demo": [],
        "territories": [],
        "employee_territories": [],
    }
    frames = {n: spark.createDataFrame(_rows(n, v), SPECS[n].schema) for n, v in data.items()}
    return Tables(spark, None, frames)
