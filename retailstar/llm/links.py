"""Groups of records that links hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.sources.tables import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): ``root`` is the least node that links lead to.

    A distributed union-find. In each round a node takes the least root among its neighbours, then the root of
    that root, so paths halve and the rounds grow with the logarithm of the longest chain. Every round is
    written to the shared folder; nothing but the end of the loop is decided by the driver.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.where("a <> b").distinct(), "links")
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root"))
    while True:
        roots = roots.drop("moved")
        near = edges.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hooked = materialize(roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next")), "hooked_links")
        above = hooked.select(F.col("node").alias("next"), F.col("next").alias("top"))
        roots = materialize(hooked.join(above, "next").select(
            "node", F.least("next", "top").alias("root"), (F.least("next", "top") < F.col("root")).alias("moved")
        ), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
