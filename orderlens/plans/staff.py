"""Staff reports: manager chains, spans of control and territory coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY
from orderlens.functions.text import text_key
from orderlens.operators.hierarchy import management_chain, management_span, manager_links, team_sums
from orderlens.plans.common import SUBTOTALS_CTE_SQL, order_subtotals_frame


def territory_coverage(db) -> DataFrame:
    """Per sales region: territories, those covered by a known employee, and the
    distinct employees covering them."""
    t = db.territories.filter(F.col("territory_id").isNotNull()).select(
        "region_id", text_key("territory_id").alias("_tkey")
    ).distinct()
    known = db.employees.select("employee_id").filter(F.col("employee_id").isNotNull()).distinct()
    links = (
        db.employee_territories.select("employee_id", text_key("territory_id").alias("_tkey"))
        .join(known, "employee_id", "left_semi")
        .distinct()
    )
    covered = t.join(links, "_tkey")
    per_region_cov = covered.groupBy("region_id").agg(
        F.countDistinct("_tkey").alias("covered"), F.countDistinct("employee_id").alias("employees")
    )
    return (
        t.groupBy("region_id")
        .agg(F.countDistinct("_tkey").alias("territories"))
        .join(per_region_cov, "region_id", "left")
        .select(
            "region_id",
            "territories",
            F.coalesce(F.col("covered"), F.lit(0)).cast("bigint").alias("covered"),
            F.coalesce(F.col("employees"), F.lit(0)).cast("bigint").alias("employees"),
        )
    )


def sales_by_region(db) -> DataFrame:
    """Shipped order sales per sales region and ship year, through the territories
    the order's employee covers.

    An employee covering territories in several regions counts toward each of
    them, so region totals may add up to more than all sales. Orders are
    summed per (employee, year) first; the employee-to-region bridge (one row
    per employee and region) is joined to that small result.
    """
    sub = order_subtotals_frame(db.order_details)
    per_employee = (
        db.order_headers.filter(F.col("shipped_date").isNotNull() & F.col("employee_id").isNotNull())
        .select("order_id", "employee_id", F.year("shipped_date").cast("int").alias("year"))
        .join(sub, "order_id")
        .groupBy("employee_id", "year")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("subtotal").alias("sales"))
    )
    known = db.employees.select("employee_id").filter(F.col("employee_id").isNotNull()).distinct()
    regions = db.territories.filter(F.col("territory_id").isNotNull()).select(
        text_key("territory_id").alias("_tkey"), "region_id"
    ).distinct()
    bridge = (
        db.employee_territories.select("employee_id", text_key("territory_id").alias("_tkey"))
        .join(known, "employee_id", "left_semi")
        .join(regions, "_tkey")
        .select("employee_id", "region_id")
        .distinct()
    )
    return (
        per_employee.join(bridge, "employee_id")
        .groupBy("region_id", "year")
        .agg(
            F.countDistinct("employee_id").alias("employees"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("sales").cast(MONEY).alias("sales"),
        )
    )


def team_sales_by_manager(db) -> DataFrame:
    """Yearly sales of every employee and of the employee's whole team: themselves
    and everyone who reports to them, directly or through other managers.

    Orders are summed per employee and ship year before teams are added up.
    Orders of unknown employees belong to nobody.
    """
    links = manager_links(db.employees)
    own = (
        db.order_headers.filter(F.col("shipped_date").isNotNull() & F.col("employee_id").isNotNull())
        .select("order_id", F.col("employee_id").alias("id"), F.year("shipped_date").cast("int").alias("year"))
        .join(order_subtotals_frame(db.order_details), "order_id")
        .groupBy("id", "year")
        .agg(F.count(F.lit(1)).alias("team_orders"), F.coalesce(F.sum("subtotal"), F.lit(0)).cast("decimal(38,4)").alias("team_sales"))
        .checkpoint(eager=True)
    )
    teams = team_sums(links, own, ["year"], ["team_orders", "team_sales"])
    alone = own.select("id", "year", F.col("team_sales").alias("_own"))
    return teams.join(alone, ["id", "year"], "left").select(
        F.col("id").alias("employee_id"),
        "year",
        F.coalesce("_own", F.lit(0)).cast(MONEY).alias("own_sales"),
        F.col("team_orders").cast("bigint").alias("team_orders"),
        F.col("team_sales").cast(MONEY).alias("team_sales"),
    )


__all__ = ["management_chain", "management_span", "sales_by_region", "team_sales_by_manager", "territory_coverage"]


# Reference SQL (DuckDB) for the reports above, used by the tests.

TERRITORY_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT region_id, upper(rtrim(territory_id, ' ')) AS tk FROM territories
           WHERE territory_id IS NOT NULL),
l AS (SELECT DISTINCT et.employee_id, upper(rtrim(et.territory_id, ' ')) AS tk FROM employee_territories et
      WHERE et.employee_id IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
SELECT t.region_id, count(DISTINCT t.tk) AS territories, count(DISTINCT l.tk) AS covered,
       count(DISTINCT l.employee_id) AS employees
FROM t LEFT JOIN l ON l.tk = t.tk GROUP BY t.region_id
"""

MANAGEMENT_SPAN_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, reports_to FROM employees WHERE employee_id IS NOT NULL),
up(start_id, mgr) AS (
    SELECT employee_id, reports_to FROM e WHERE reports_to IS NOT NULL
    UNION
    SELECT up.start_id, e.reports_to FROM up JOIN e ON e.employee_id = up.mgr WHERE e.reports_to IS NOT NULL),
ids AS (SELECT DISTINCT employee_id FROM e)
SELECT ids.employee_id,
       (SELECT count(DISTINCT x.employee_id) FROM e x WHERE x.reports_to = ids.employee_id) AS direct,
       (SELECT count(DISTINCT u.start_id) FROM up u WHERE u.mgr = ids.employee_id AND u.start_id <> ids.employee_id)
           AS total
FROM ids
"""

SALES_BY_REGION_SQL = f"""
WITH {SUBTOTALS_CTE_SQL},
b AS (SELECT DISTINCT et.employee_id, t.region_id
      FROM employee_territories et
      JOIN territories t ON upper(rtrim(t.territory_id, ' ')) = upper(rtrim(et.territory_id, ' '))
      WHERE et.employee_id IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
SELECT b.region_id, CAST(year(o.shipped_date) AS INTEGER) AS year, count(DISTINCT o.employee_id) AS employees,
       count(*) AS orders, CAST(sum(s.subtotal) AS DECIMAL(19,4)) AS sales
FROM order_headers o JOIN sub s ON s.order_id = o.order_id JOIN b ON b.employee_id = o.employee_id
WHERE o.shipped_date IS NOT NULL
GROUP BY b.region_id, year(o.shipped_date)
"""

TEAM_SALES_BY_MANAGER_SQL = f"""
WITH RECURSIVE {SUBTOTALS_CTE_SQL},
e AS (SELECT DISTINCT employee_id, reports_to FROM employees WHERE employee_id IS NOT NULL),
team(boss, member) AS (
    SELECT employee_id, employee_id FROM e
    UNION
    SELECT m.employee_id, team.member FROM team JOIN e b ON b.employee_id = team.boss JOIN e m ON m.employee_id = b.reports_to)
SELECT t.boss AS employee_id, CAST(year(o.shipped_date) AS INTEGER) AS year,
       coalesce(sum(s.subtotal) FILTER (t.boss = t.member), 0) AS own_sales, count(*) AS team_orders,
       coalesce(sum(s.subtotal), 0) AS team_sales
FROM team t JOIN order_headers o ON o.employee_id = t.member JOIN sub s ON s.order_id = o.order_id
WHERE o.shipped_date IS NOT NULL GROUP BY t.boss, year(o.shipped_date)
"""
