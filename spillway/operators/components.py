"""Connected components of a large undirected graph, as iterated DataFrame joins.

Each vertex carries a label: the smallest vertex id it is known to be connected to.  A
round (1) gives every vertex the smallest label among its neighbours, (2) hooks each label's
own vertex to the smallest such candidate among the vertices pointing at it, so a whole
tree moves at once, and (3) jumps each label to its own label ("pointer jumping").  Long
chains therefore shrink geometrically rather than one edge per round, whatever the order
of the vertex ids.  Labels
only decrease, so the loop stops once a round changes nothing; every component then holds
its smallest vertex id.  Each round's labels are written to the session's shared
folder and read back, which cuts the lineage, lets a lost executor recompute only one round
and gives the optimizer the true size of the labels; a superseded round is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.session import materialize, remove_created


def connected_components(edges: DataFrame, group: Sequence[str] = (), src: str = "src",
                         dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """Label every vertex of ``edges`` with the smallest vertex id of its component.

    ``edges`` holds ``group`` columns (components never cross groups) and two long vertex
    columns.  Edges are taken as undirected; a vertex with only a self-loop is its own
    component.  Returns ``group``, ``vertex``, ``label``.
    """
    spark = edges.sparkSession
    g = list(group)
    both, both_path = materialize(
        edges.select(*g, F.col(src).alias("v"), F.col(dst).alias("u"))
        .unionByName(edges.select(*g, F.col(dst).alias("v"), F.col(src).alias("u")))
        .distinct(), "components_edges")
    labels, labels_path = materialize(
        both.groupBy(*g, "v").agg(F.least(F.min("u"), F.col("v")).alias("label")), "components_labels")
    for _ in range(max_rounds):
        # (1) each vertex's candidate: the smallest label among itself and its neighbours
        neighbour = (both.join(labels.withColumnRenamed("v", "u").withColumnRenamed("label", "lu"),
                               [*g, "u"])
                     .groupBy(*g, "v").agg(F.min("lu").alias("ln")))
        cand = (labels.join(neighbour, [*g, "v"], "left")
                .select(*g, "v", F.col("label").alias("old"),
                        F.least("label", F.coalesce("ln", "label")).alias("m")))
        # (2) hooking: a label's own vertex also takes the smallest candidate of the
        # vertices pointing at it, so whole trees move at once (a min per label, combined
        # before the shuffle however many vertices share the label)
        hook = cand.groupBy(*g, F.col("old").alias("v")).agg(F.min("m").alias("hm"))
        step = (cand.join(hook, [*g, "v"], "left")
                .select(*g, "v", "old", F.least("m", F.coalesce("hm", "m")).alias("label")))
        # (3) pointer jumping: a label's own label
        parent = step.select(*g, F.col("v").alias("label"), F.col("label").alias("lp"))
        jumped, jumped_path = materialize(
            step.join(parent, [*g, "label"], "left")
            .select(*g, "v", "old", F.least("label", F.coalesce("lp", "label")).alias("label")),
            "components_labels")
        changed = jumped.filter(F.col("label") < F.col("old")).limit(1).count()
        remove_created(spark, labels_path)
        labels, labels_path = jumped.drop("old"), jumped_path
        if changed == 0:
            remove_created(spark, both_path)
            return labels.select(*g, F.col("v").alias("vertex"), "label")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
