"""Sales teams below each manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifemart.operators.staging import stage


def reporting_lines(agents: DataFrame) -> DataFrame:
    """agent_id and manager_id of all who report to another known agent."""
    known = agents.select(F.col("agent_id").alias("manager_id"))
    links = agents.where("manager_id <> agent_id").select("agent_id", "manager_id")
    return links.join(known, "manager_id", "left_semi").select("agent_id", "manager_id")


def manager_circles(links: DataFrame) -> DataFrame:
    """agent_id and circle (its smallest member) of everyone whose managers lead back to them.

    The distance looked up doubles each round. Who has nobody that far above drops
    out; in the end only circles are reached, by themselves and by those below them.
    """
    state = lambda df: df.agg(F.count("up"), F.countDistinct("up"), F.sum(F.col("circle").cast("decimal(38,0)"))).first()
    reached = links.select("agent_id", F.col("manager_id").alias("up"), F.col("agent_id").alias("circle"))
    before, after = None, state(reached)
    while after != before and after[0]:
        above = reached.select(F.col("agent_id").alias("up"), F.col("up").alias("next"), F.col("circle").alias("least"))
        further = reached.join(above, "up")
        reached = stage(further.select("agent_id", F.col("next").alias("up"), F.least("circle", "least").alias("circle")))
        before, after = after, state(reached)
    members = reached.select(F.col("up").alias("agent_id")).distinct()
    return reached.join(members, "agent_id", "left_semi").select("agent_id", "circle")


def add_up(nodes: DataFrame) -> DataFrame:
    """``nodes`` (agent_id, up, size, ape, levels) with the sums of all below added, and the levels below.

    ``up`` may form no circle. It moves twice as far up each round and takes along
    what has been summed so far, so a chain of 10,000 managers takes 14 rounds.
    """
    nodes, steps = stage(nodes), 1
    while not (rising := nodes.where("up is not null")).isEmpty():
        below = rising.groupBy(F.col("up").alias("agent_id")).agg(
            F.sum("size").alias("more"), F.sum("ape").alias("more_ape"), (F.max("levels") + steps).alias("deeper")
        )
        above = rising.select(F.col("agent_id").alias("up"), F.col("up").alias("next"))
        nodes = stage(
            nodes.join(below, "agent_id", "left").join(above, "up", "left").select(
                "agent_id",
                F.col("next").alias("up"),
                (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                (F.col("ape") + F.coalesce("more_ape", F.lit(0))).cast("decimal(38,6)").alias("ape"),
                F.greatest("levels", "deeper").alias("levels"),
            )
        )
        steps *= 2
    return nodes.drop("up")


def join_circles(teams: DataFrame, circles: DataFrame, links: DataFrame) -> DataFrame:
    """Sums of circle members, each of whom leads the whole circle and all below it.

    ``teams`` holds what is below each member outside the circle. Circles are
    mistakes in the data, so one is taken to fit in a task.
    """
    # Opened above its smallest member, a circle is a line, and what is below in it gives the place.
    up = F.when(F.col("agent_id") != F.col("circle"), F.col("manager_id")).alias("up")
    none = F.lit(0).cast("decimal(38,6)").alias("ape")
    line = circles.join(links, "agent_id").select("agent_id", up, F.lit(1).alias("size"), none, F.lit(0).alias("levels"))
    places = add_up(line).select("agent_id", F.col("size").alias("place"))
    whole = Window.partitionBy("circle")
    before = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    behind = whole.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    depth = F.max(F.col("levels") - F.col("place"))
    levels = F.col("place") + F.greatest(depth.over(before), F.count("place").over(whole) + depth.over(behind))
    return circles.join(places, "agent_id").join(teams, "agent_id").select(
        "agent_id",
        F.sum("size").over(whole).alias("size"),
        F.sum("ape").over(whole).cast("decimal(38,6)").alias("ape"),
        levels.cast("int").alias("levels"),
    )


def team_sales_rollup(agents: DataFrame, sales: DataFrame) -> DataFrame:
    """Per manager: direct reports, team size and levels, and the team's issued APE of twelve months.

    ``sales`` comes from ``agent_sales``. Links to nobody, to oneself and to unknown
    agents are left out. Where managers lead each other in a circle, each has all
    the others in the team, but nobody is in their own.
    """
    links = stage(reporting_lines(agents))
    circles = stage(manager_circles(links))
    ape = F.coalesce("issued_ape", F.lit(0)).cast("decimal(38,6)")
    year = sales.where("horizon = '12m'").select(F.col("writer_id").alias("agent_id"), "issued_ape")
    own = stage(agents.select("agent_id").join(year, "agent_id", "left").select("agent_id", ape.alias("ape")))
    nodes = own.join(links, "agent_id", "left").join(circles, "agent_id", "left")
    up = F.when(F.col("circle").isNull(), F.col("manager_id")).alias("up")
    teams = add_up(nodes.select("agent_id", up, F.lit(1).cast("long").alias("size"), "ape", F.lit(0).alias("levels")))
    outside = teams.join(circles, "agent_id", "left_anti")
    teams = outside.select("agent_id", "size", "ape", "levels").unionByName(join_circles(teams, circles, links))
    managers = links.groupBy(F.col("manager_id").alias("agent_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    return managers.join(teams, "agent_id").join(own.withColumnRenamed("ape", "own"), "agent_id").select(
        F.col("agent_id").alias("manager_id"),
        "direct_reports",
        (F.col("size") - 1).alias("team_size"),
        "levels",
        (F.col("ape") - F.col("own")).cast("decimal(38,6)").alias("team_issued_ape"),
    )
