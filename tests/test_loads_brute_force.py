"""Bulk loads against a plain pandas implementation of the load rules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from data_folders import data_dir
from orderlens.plans import loading
from orderlens.sources import open_tables, store

LENGTHS = {
    "categories": {"category_name": 15},
    "shippers": {"company_name": 40, "phone": 24},
    "suppliers": {"company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60, "city": 15,
                  "region": 15, "postal_code": 10, "country": 15, "phone": 24, "fax": 24},
    "customers": {"customer_id": 5, "company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60,
                  "city": 15, "region": 15, "postal_code": 10, "country": 15, "phone": 24, "fax": 24},
    "customer_demographics": {"customer_type_id": 10},
    "customer_customer_demo": {"customer_id": 5, "customer_type_id": 10},
    "employees": {"last_name": 20, "first_name": 10, "title": 30, "title_of_courtesy": 25, "address": 60,
                  "city": 15, "region": 15, "postal_code": 10, "country": 15, "home_phone": 24, "extension": 4,
                  "photo_path": 255},
    "territories": {"territory_id": 20, "territory_description": 50},
    "products": {"product_name": 40, "quantity_per_unit": 20},
    "order_headers": {"customer_id": 5, "ship_name": 40, "ship_address": 60, "ship_city": 15, "ship_region": 15,
                      "ship_postal_code": 10, "ship_country": 15},
}
PADDED = {"customer_id", "customer_type_id", "territory_description"}


def key(v):
    return None if v is None else str(v).rstrip(" ").upper()


def u16(v):
    return len(v.encode("utf-16-le")) // 2


def isnull(v):
    return v is None


def brute_load(folder):
    rows = {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in loading.LOAD_ORDER}
    out, accepted = {}, {}

    def base_rules(t, r, keycols, textkeys, not_null=()):
        rules = set()
        k = tuple(key(r[c]) if c in textkeys else r[c] for c in keycols)
        if all(x is not None for x in k) and counts[t][k] > 1:
            rules.add("key")
        if any(isnull(r[c]) for c in not_null):
            rules.add("not_null")
        for c, n in LENGTHS.get(t, {}).items():
            v = r[c]
            if v is not None and u16(v.rstrip(" ") if c in PADDED else v) > n:
                rules.add("length")
        return rules

    keys = {
        "categories": (["category_id"], []), "shippers": (["shipper_id"], []), "suppliers": (["supplier_id"], []),
        "customers": (["customer_id"], ["customer_id"]),
        "customer_demographics": (["customer_type_id"], ["customer_type_id"]),
        "customer_customer_demo": (["customer_id", "customer_type_id"], ["customer_id", "customer_type_id"]),
        "employees": (["employee_id"], []), "territories": (["territory_id"], ["territory_id"]),
        "employee_territories": (["employee_id", "territory_id"], ["territory_id"]),
        "products": (["product_id"], []), "order_headers": (["order_id"], []),
        "order_details": (["order_id", "product_id"], []),
    }
    counts = {}
    for t, (kc, tk) in keys.items():
        counts[t] = Counter(tuple(key(r[c]) if c in tk else r[c] for c in kc) for r in rows[t])
    nn = {"categories": ["category_name"], "shippers": ["company_name"], "suppliers": ["company_name"],
          "customers": ["company_name"], "employees": ["last_name", "first_name"],
          "products": ["product_name", "discontinued"], "order_details": ["unit_price", "quantity", "discount"]}

    def run(t, extra=lambda r: set()):
        res = []
        for r in rows[t]:
            rules = base_rules(t, r, *keys[t], not_null=nn.get(t, ())) | extra(r)
            res.append((r, sorted(rules)))
        out[t] = res
        return res

    def acc_ids(t, col, text=False):
        return {key(r[col]) if text else r[col] for r, rules in out[t] if not rules}

    for t in ("categories", "shippers", "suppliers", "customers", "customer_demographics", "territories"):
        run(t)
    # Staff: row rules, then the manager rule to a fixpoint.
    staff = [(r, base_rules("employees", r, *keys["employees"], not_null=nn["employees"])) for r in rows["employees"]]
    alive = [i for i, (r, rules) in enumerate(staff) if not rules]
    while True:
        ids = {staff[i][0]["employee_id"] for i in alive}
        keep = [i for i in alive if staff[i][0]["reports_to"] is None or staff[i][0]["reports_to"] in ids]
        if len(keep) == len(alive):
            break
        alive = keep
    ids = {staff[i][0]["employee_id"] for i in alive}
    out["employees"] = [(r, sorted(rules | ({"manager"} if r["reports_to"] is not None and r["reports_to"] not in ids
                                            else set()))) for r, rules in staff]
    sup, cat = acc_ids("suppliers", "supplier_id"), acc_ids("categories", "category_id")

    def product_rules(r):
        s = set()
        if r["supplier_id"] is not None and r["supplier_id"] not in sup:
            s.add("supplier")
        if r["category_id"] is not None and r["category_id"] not in cat:
            s.add("category")
        if any(r[c] is not None and not -32768 <= r[c] <= 32767
               for c in ("units_in_stock", "units_on_order", "reorder_level")):
            s.add("range")
        return s

    run("products", product_rules)
    cust, emp, ship = acc_ids("customers", "customer_id", True), acc_ids("employees", "employee_id"), acc_ids(
        "shippers", "shipper_id")

    def header_rules(r):
        s = set()
        if r["customer_id"] is not None and key(r["customer_id"]) not in cust:
            s.add("customer")
        if r["employee_id"] is not None and r["employee_id"] not in emp:
            s.add("employee")
        if r["ship_via"] is not None and r["ship_via"] not in ship:
            s.add("shipper")
        return s

    run("order_headers", header_rules)
    types = acc_ids("customer_demographics", "customer_type_id", True)
    run("customer_customer_demo", lambda r: ({"customer"} if key(r["customer_id"]) not in cust else set())
        | ({"type"} if key(r["customer_type_id"]) not in types else set()))
    terr = acc_ids("territories", "territory_id", True)
    run("employee_territories", lambda r: ({"employee"} if r["employee_id"] not in emp else set())
        | ({"territory"} if key(r["territory_id"]) not in terr else set()))
    orders_ok, products_ok = acc_ids("order_headers", "order_id"), acc_ids("products", "product_id")
    run("order_details", lambda r: ({"order"} if r["order_id"] not in orders_ok else set())
        | ({"product"} if r["product_id"] not in products_ok else set())
        | ({"range"} if r["quantity"] is not None and not -32768 <= r["quantity"] <= 32767 else set()))
    return out


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001", "sf0.01"])
def test_loads_match_brute_force(spark, folder_name, scratch):
    folder = data_dir(folder_name)
    want = brute_load(folder)
    loading.load_all_tables(open_tables(spark, folder), scratch)
    for t in loading.LOAD_ORDER:
        first = loading.SPECS[t].first_column
        got = Counter((str(r[first]).rstrip(" ").upper() if r[first] is not None else None, tuple(r.rules))
                      for r in store.read_rejected(spark, scratch, t).collect())
        exp = Counter((str(r[first]).rstrip(" ").upper() if r[first] is not None else None, tuple(rules))
                      for r, rules in want[t] if rules)
        assert got == exp, (t, list((got - exp).items())[:3], list((exp - got).items())[:3])
