"""Walks over the manager hierarchy (each employee row links to its manager).

Both walks double the distance they have followed in every round, so a chain of
a thousand managers takes about ten rounds, each a join on the employee id. The
result of a round is checkpointed, which keeps lineage short.

* ``management_chain``: every employee jumps ahead until it meets the end of
  its walk; those that never do lie on a cycle or lead into one.
* ``team_sums``: sums move up towards the top, from twice as far below in every
  round. The members of a cycle report to each other, so a cycle counts as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def management_chain(db) -> DataFrame:
    """Per employees row how its chain of managers ends; see ``chain_ends``."""
    return chain_ends(db.employees)


def chain_ends(employees: DataFrame) -> DataFrame:
    """Per row of ``employees``: status ('top', 'missing', 'cycle' or 'ambiguous'),
    depth to the top manager and the top manager's id (both only for 'top').

    A walk that comes to an id of several rows is ambiguous.
    """
    rows = employees.select("employee_id", "reports_to")
    ids = rows.filter(F.col("employee_id").isNotNull()).groupBy(F.col("employee_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("reports_to").alias("parent")
    ).checkpoint(eager=True)
    known = ids.select(F.col("id").alias("parent"), F.col("_rows").alias("_parents"))

    def first_step(links: DataFrame, own: str) -> DataFrame:
        """``links`` with where the walk stands after one link, and how it ended if it did."""
        status = (F.when(F.col("parent").isNull(), "top").when(F.col("_parents").isNull(), "missing")
                  .when(F.col("_parents") > 1, "ambiguous"))
        return links.join(known, "parent", "left").select(
            own,
            F.when(status.isNull(), F.col("parent")).alias("at"),
            F.col("parent").isNotNull().cast("bigint").alias("depth"),
            status.alias("status"),
            F.when(status == "top", F.col(own)).alias("top"),
        )

    def jumped(walks: DataFrame, ahead: DataFrame, own: str) -> DataFrame:
        """Every walk continued by that of the employee where it stands."""
        further = ahead.select(F.col("id").alias("at"), *[F.col(c).alias(f"_{c}") for c in ("at", "depth", "status", "top")])
        return walks.join(further, "at", "left").select(
            own,
            F.col("_at").alias("at"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("status", "_status").alias("status"),
            F.coalesce("top", "_top").alias("top"),
        )

    walks = first_step(ids.filter(F.col("_rows") == 1), "id").checkpoint(eager=True)
    going, before = walks.filter(F.col("status").isNull()).count(), -1
    # If no walk ends within a round, the rest go in circles.
    while going not in (0, before):
        walks = jumped(walks, walks, "id").checkpoint(eager=True)
        going, before = walks.filter(F.col("status").isNull()).count(), going
    ended = jumped(first_step(rows.withColumnRenamed("reports_to", "parent"), "employee_id"), walks, "employee_id")
    top = F.col("status") == "top"
    return ended.select(
        "employee_id",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(top, F.col("depth")).cast("int").alias("depth"),
        F.when(top, F.col("top")).cast("bigint").alias("top_manager_id"),
    )


def manager_links(employees: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of every employee. A manager who isn't an employee counts as none; an id
    of several rows follows the smallest of its managers."""
    links = employees.filter(F.col("employee_id").isNotNull()).groupBy(F.col("employee_id").alias("id")).agg(
        F.min("reports_to").alias("_manager"))
    known = links.select(F.col("id").alias("parent"))
    return links.join(known, F.col("_manager") == F.col("parent"), "left").select("id", "parent")


def _doubled(steps: DataFrame) -> DataFrame:
    """``id`` and ``parent`` twice as far away; without those that have none."""
    ahead = steps.select(F.col("id").alias("parent"), F.col("parent").alias("_next"))
    return steps.join(ahead, "parent").select("id", F.col("_next").alias("parent")).checkpoint(eager=True)


def cycles(links: DataFrame) -> DataFrame:
    """``id`` and ``cycle``, the smallest id on the same cycle, of everyone on a cycle of ``links``."""
    steps = links.filter(F.col("parent").isNotNull())
    reached, before = steps.select("parent").distinct().count(), -1
    # Employees that others reach over ever longer ways are on cycles once they stop getting fewer.
    while reached not in (0, before):
        steps = _doubled(steps)
        reached, before = steps.select("parent").distinct().count(), reached
    members = steps.select(F.col("parent").alias("id")).distinct()
    labels = links.join(members, "id", "left_semi").withColumn("cycle", F.col("id")).checkpoint(eager=True)
    while reached:
        ahead = labels.select(F.col("id").alias("parent"), F.col("parent").alias("_next"), F.col("cycle").alias("_cycle"))
        labels = labels.join(ahead, "parent").select(
            "id", F.col("_next").alias("parent"), F.least("cycle", "_cycle").alias("cycle"), (F.col("_cycle") < F.col("cycle")).alias("_lower")
        ).checkpoint(eager=True)
        reached = not labels.filter("_lower").isEmpty()
    return labels.select("id", "cycle")


def team_sums(links: DataFrame, values: DataFrame, by: list[str], sums: list[str]) -> DataFrame:
    """Per ``id`` and ``by`` the ``sums`` of ``values`` over the id's team: itself and everyone who
    reports to it, directly or through others, each once.

    ``links`` are those of ``manager_links``; ``values`` has ``id``, ``by`` and ``sums``.
    """
    links = links.checkpoint(eager=True)
    circles = cycles(links)
    groups = links.join(circles, "id", "left").select("id", "parent", "cycle", F.coalesce("cycle", "id").alias("group")).checkpoint(eager=True)
    leads = groups.select(F.col("id").alias("parent"), F.col("group").alias("_lead"))
    steps = groups.filter(F.col("cycle").isNull()).select("id", "parent").join(leads, "parent").select("id", F.col("_lead").alias("parent"))
    added = [F.sum(c).alias(c) for c in sums]
    totals = values.join(groups.select("id", "group"), "id").groupBy("group", *by).agg(*added).withColumnRenamed("group", "id")
    totals = totals.checkpoint(eager=True)
    while not steps.isEmpty():
        risen = totals.join(steps, "id").select(F.col("parent").alias("id"), *by, *sums)
        totals = totals.unionByName(risen).groupBy("id", *by).agg(*added).checkpoint(eager=True)
        steps = _doubled(steps)
    return groups.select("id", "group").join(totals.withColumnRenamed("id", "group"), "group").select("id", *by, *sums)


def management_span(db) -> DataFrame:
    """Per distinct employee id: direct reports and everyone reporting to them
    through any number of managers (cycle members count their whole cycle)."""
    links = manager_links(db.employees)
    direct = links.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    teams = team_sums(links, links.select("id", F.lit(1).cast("bigint").alias("members")), [], ["members"])
    return teams.join(direct, "id", "left").select(
        F.col("id").alias("employee_id"),
        F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
        (F.col("members") - 1).cast("bigint").alias("total"),
    )
