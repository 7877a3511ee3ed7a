"""PageRank over a weighted directed graph, as iterated DataFrame joins.

Power iteration with uniform teleport and uniform redistribution of dangling mass (rank held by
nodes without out-edges). Nodes get numeric ids once. Edges are spread by both of their ends, so a
page that very many others link to is not the work of one task. Each step is one Spark job: join the
edges with the rank vector, sum contributions by destination within each partition, and shuffle only
these sums, at most one for each node and partition. In the same pass it adds teleport and the
dangling share, and measures the L1 change and the next dangling mass, the only two numbers that
travel to the driver. The rank vector is broadcast only when its row count proves it small (N rows of
two 8-byte numbers and a flag under ``max_broadcast_nodes``); otherwise both sides are shuffled.
The rank vector is cached per step and checkpointed to the shared folder every
``checkpoint_every`` steps, so a lost executor never replays a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import shared_folder

MAX_BROADCAST_NODES = 4_000_000
# Edges per partition of the normalised edge list, which every step scans once.
EDGES_PER_PARTITION = 1_000_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-13,
    max_steps: int = 500,
    checkpoint_every: int = 10,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Stationary scores of ``nodes`` (column ``node``) over ``edges`` (``src, dst, weight``).

    Returns ``node, score``; scores sum to 1. Stops when the L1 change of a step is below
    ``tol``, and raises an error if ``max_steps`` do not suffice.
    """
    spark = nodes.sparkSession
    shared_folder(spark)
    v = nodes.select("node").distinct().withColumn("vid", F.monotonically_increasing_id()).checkpoint()
    n = v.count()
    if n == 0:
        return v.select("node", F.lit(None).cast("double").alias("score"))

    src_ids = v.select(F.col("node").alias("src"), F.col("vid").alias("s"))
    dst_ids = v.select(F.col("node").alias("dst"), F.col("vid").alias("d"))
    # The input edges are computed once here, however expensive their plan.
    e = edges.join(src_ids, "src").join(dst_ids, "dst").select("s", "d", "weight").checkpoint()
    out_w = e.groupBy("s").agg(F.sum("weight").alias("_w"))
    links = e.join(out_w, "s").select(
        F.col("s").alias("src"), F.col("d").alias("dst"), (F.col("weight") / F.col("_w")).alias("p")
    ).checkpoint()
    parts = max(spark.sparkContext.defaultParallelism, -(-links.count() // EDGES_PER_PARTITION))
    links = links.repartition(parts, "src", "dst").checkpoint()
    ids = v.join(out_w, v["vid"] == out_w["s"], "left").select(
        F.col("vid").alias("id"), F.col("s").isNull().alias("dangling")
    ).repartition(parts, "id").checkpoint()

    small = n <= max_broadcast_nodes
    rank = ids.withColumn("r", F.lit(1.0 / n)).checkpoint()
    dangling_mass = rank.where("dangling").select(F.sum("r")).first()[0] or 0.0

    for step in range(1, max_steps + 1):
        side = F.broadcast(rank) if small else rank
        c = links.join(side.select(F.col("id").alias("src"), "r"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("r")).alias("c")
        ).withColumnRenamed("dst", "id")
        base = (1 - damping) / n + damping * dangling_mass / n
        nxt = ids.join(c, "id", "left").select(
            "id", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("r")
        )
        nxt = nxt.checkpoint() if step % checkpoint_every == 0 else nxt.cache()
        prev = rank.select("id", F.col("r").alias("_old"))
        delta, dangling_mass = nxt.join(prev, "id").select(
            F.sum(F.abs(F.col("r") - F.col("_old"))), F.sum(F.when(F.col("dangling"), F.col("r")))
        ).first()
        dangling_mass = dangling_mass or 0.0
        rank.unpersist()
        rank = nxt
        if delta < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {delta} after {max_steps} steps; allow more steps or a larger tol")
    return v.join(rank, v["vid"] == rank["id"]).select("node", F.col("r").alias("score"))
