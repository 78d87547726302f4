"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id of its component: id, component.

    ``links`` has columns a and b, in any order and with repeats.  In each
    round every id points to its smallest neighbour, pointers are followed to
    their ends, and the links between those ends are what is left to do.  The
    number of ends with links at least halves each time.  Nothing but row
    counts reaches the driver, and a hub of many links is pre-aggregated.
    """
    links = saved(links.where("a != b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = saved(both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("id"), F.least("a", "to").alias("to")), "pointers")
        while True:
            onward = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
            jumped = saved(step.join(onward, "to").select("id", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "pointers")
            moved = not jumped.where("moved").isEmpty()
            step = jumped.drop("moved")
            if not moved:
                break
        ends = step.select(F.col("id").alias("a"), F.col("to").alias("end_a"))
        links = links.join(ends, "a").join(ends.select(F.col("a").alias("b"), F.col("end_a").alias("end_b")), "b")
        links = saved(links.where("end_a != end_b").select(F.col("end_a").alias("a"), F.col("end_b").alias("b")).distinct(), "links")
        if labels is None:
            labels = step
        else:
            labels = labels.join(step.select(F.col("id").alias("to"), F.col("to").alias("end")), "to", "left").select("id", F.coalesce("end", "to").alias("to"))
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels.select("id", F.col("to").alias("component"))
