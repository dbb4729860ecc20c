"""Connected components of records linked through shared attribute values.

Records and attribute values form a bipartite graph; a component is a set of
records joined by chains of shared values. Labels start as each record's own
key and are propagated as minimums: every value takes the least label of its
records, every record the least label of its values. Each round is two
aggregations and two joins (partial aggregation absorbs a value shared by a
huge number of records; a hot value on the join side is split by adaptive
skew handling). The loop ends when no label changes, so the result is exact
whatever the component diameter; each round's labels are written to the
shared folder so the plan never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.sources.tables import materialize


def connected_components(records: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """(key, group_key, group_size): group_key is the least key of the record's component.

    ``records`` holds one row per ``key``; ``links`` holds (key, value) pairs,
    two records sharing a value being linked.
    """
    edges = materialize(links.select(key, F.col("value")).distinct(), "component_edges")
    labels = records.select(key, F.col(key).alias("label"))
    while True:
        value_label = edges.join(labels, key).groupBy("value").agg(F.min("label").alias("vlabel"))
        offered = edges.join(value_label, "value").groupBy(key).agg(F.min("vlabel").alias("offer"))
        updated = labels.join(offered, key, "left").select(
            key, F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("_changed"),
        )
        updated = materialize(updated, "component_labels")
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(key, F.col("label").alias("group_key"), "group_size")
