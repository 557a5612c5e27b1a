"""Hierarchy walks and distributed ranking against brute force on small made-up data."""

import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens.operators.hierarchy import management_chain, management_span
from orderlens.operators.ranking import global_rank
from orderlens.operators.sequence import with_previous
from data_folders import data_dir
from orderlens.sources import open_tables
from orderlens.sources.schema import SPECS
from orderlens.sources.tables import Tables


def _employees(spark, links):
    rows = [(i, "L", "F") + (None,) * 13 + (m,) + (None,) for i, m in links]
    return Tables(spark, None, {"employees": spark.createDataFrame(rows, SPECS["employees"].schema)})


def brute_chain(links):
    ids = {}
    for i, m in links:
        ids.setdefault(i, []).append(m)
    out = []
    for i, m in links:
        seen, cur, depth, status, top = {i}, m, 0, None, None
        if cur is None:
            out.append((i, "top", 0, i))
            continue
        while True:
            depth += 1
            if cur not in ids:
                status = "missing"
                break
            if len(ids[cur]) > 1:
                status = "ambiguous"
                break
            if cur in seen:
                status = "cycle"
                break
            seen.add(cur)
            nxt = ids[cur][0]
            if nxt is None:
                status, top = "top", cur
                break
            cur = nxt
        out.append((i, status, depth if status == "top" else None, top))
    return sorted(out)


def brute_span(links):
    parent = dict(links)
    ids = sorted(parent)
    out = []
    for x in ids:
        direct = len({i for i, m in links if m == x})
        total = set()
        for y in ids:
            cur, seen = parent.get(y), set()
            while cur is not None and cur in parent and cur not in seen:
                if cur == x and y != x:
                    total.add(y)
                seen.add(cur)
                cur = parent.get(cur)
        out.append((x, direct, len(total)))
    return out


LINKS = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 99), (7, 6), (8, 9), (9, 8), (10, 9), (11, 10), (12, 3)]


def test_management_chain_matches_walk(spark):
    got = sorted(tuple(r) for r in management_chain(_employees(spark, LINKS)).collect())
    assert got == brute_chain(LINKS)


def test_management_chain_repeated_ids(spark):
    links = LINKS + [(12, 1)]
    got = {r.employee_id: r.status for r in management_chain(_employees(spark, links)).collect()}
    assert got[1] == "top"


def test_management_span_matches_brute_force(spark):
    rnd = random.Random(7)
    links = [(1, None)] + [(i, rnd.randint(1, i - 1)) for i in range(2, 40)] + [(40, 41), (41, 40), (42, 40)]
    got = sorted(tuple(r) for r in management_span(_employees(spark, links)).collect())
    assert got == brute_span(links)


def test_global_rank_matches_pandas(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 30) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(5)
    got = {r.id: r.rank for r in global_rank(df, [F.col("v").desc()], "rank", partitions=4).collect()}
    want = pd.Series(values).rank(method="min", ascending=False).astype(int)
    assert all(got[i] == want[i] for i in range(len(values)))


def test_previous_row_across_day_buckets(spark):
    rows = [("A", i, f"2020-01-{1 + i // 3:02d} 0{i % 3}:00:00") for i in range(12)] + [("B", 100, "2020-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "g string, id long, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    for share in (0.5, 0.001, 1.0):
        out = with_previous(df, ["g"], ["ts", "id"], F.to_date("ts"), ["id"], hot_share=share).collect()
        got = {r.id: r.prev_id for r in out}
        assert len(out) == 13 and got[0] is None and got[100] is None
        assert all(got[i] == i - 1 for i in range(1, 12))


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01", "sf0.1"])
def test_walks_on_staff_tables(spark, folder_name):
    folder = data_dir(folder_name)
    links = [(r["employee_id"], r["reports_to"])
             for r in pq.read_table(f"{folder}/employees.parquet", columns=["employee_id", "reports_to"]).to_pylist()]
    db = open_tables(spark, folder)
    assert sorted(tuple(r) for r in management_chain(db).collect()) == brute_chain(links)
    assert sorted(tuple(r) for r in management_span(db).collect()) == brute_span(links)
