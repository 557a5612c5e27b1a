"""Merged customers against a comparison of every pair of names."""

from collections import Counter
from itertools import combinations

import pytest

from compare import duck
from data_folders import data_dir
from orderlens.operators.components import linked_groups
from orderlens.plans import duplicates
from orderlens.sources import open_tables, store


def one_apart(a, b):
    """Whether ``a`` becomes ``b`` by inserting, dropping or replacing at most one character."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:] and len(a) == len(b))


def plain_groups(rows):
    names = {}
    for customer, name, country in rows:
        if None not in (customer, name, country) and len(key := name.lower().replace(" ", "")) >= 5:
            names.setdefault((country.rstrip(" ").lower(), key), set()).add(customer.rstrip(" ").upper())
    first = {c: c for ids in names.values() for c in ids}

    def top(c):
        while first[c] != c:
            c = first[c]
        return c

    def link(a, b):
        a, b = sorted((top(a), top(b)))
        first[b] = a

    for ids in names.values():
        for c in ids:
            link(c, min(ids))
    for (a, x), (b, y) in combinations(names, 2):
        if a == b and one_apart(x, y):
            link(min(names[a, x]), min(names[b, y]))
    sizes = Counter(map(top, first))
    return {c: top(c) for c in first if sizes[top(c)] > 1}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_customers_equal_all_pairs(spark, scratch, folder):
    db = open_tables(spark, data_dir(folder))
    found = {r["customer_id"]: r for r in duplicates.merge_duplicate_customers(db, scratch).collect()}
    con = duck(data_dir(folder))
    want = plain_groups(con.execute("SELECT customer_id, company_name, country FROM customers").fetchall())
    assert {c: r["kept_id"] for c, r in found.items()} == want
    orders = Counter(c and c.rstrip(" ").upper() for c, in con.execute("SELECT customer_id FROM order_headers").fetchall())
    assert all(r["order_rows"] == orders[c] for c, r in found.items())
    written = Counter(r[0] and r[0].rstrip(" ").upper() for r in store.read_table(spark, f"{scratch}/order_headers").select("customer_id").collect())
    merged = Counter()
    for c, n in orders.items():
        merged[want.get(c, c)] += n
    assert written == merged


def test_names_one_character_apart(spark):
    """Companies made up for this test."""
    rows = [("A", "Blue Harbour", "UK"), ("B", "blue harbor", "uk "), ("C", "Blue Harbob", "UK"), ("D", "Blue Harbour", "France"), ("E", "Abcd", "UK"),
            ("F", "Abce", "UK"), ("G", None, "UK"), ("H", "Blue Harbour", None), ("I", "Green Field", "UK"), ("i", "Green  Field", "UK"),
            ("J", "Éclair", "UK"), ("K", "Eclair", "UK"), ("L", "a?bcdef", "UK"), ("M", "axxcdef", "UK")]
    found = duplicates.duplicate_customers(spark.createDataFrame(rows, "customer_id string, company_name string, country string")).collect()
    assert {tuple(r) for r in found} == {("A", "A"), ("B", "A"), ("C", "A"), ("J", "J"), ("K", "J")}


def test_long_chains_of_links(spark):
    links = [(f"n{i:02}", f"n{i + 1:02}") for i in range(30)] + [("x", "y")]
    found = {r["node"]: r["first"] for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {f"n{i:02}": "n00" for i in range(31)} | {"x": "x", "y": "x"}
