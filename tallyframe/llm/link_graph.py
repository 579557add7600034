"""Trust and distrust scores propagated over the host link graph (TrustRank and Anti-TrustRank).

Trust is personalized PageRank seeded with trusted hosts, since reputable hosts rarely link to spam. Distrust is
seeded with blocked hosts and follows reversed edges, since linking to spam is a spam signal.
See Gyöngyi, Garcia-Molina and Pedersen, "Combating web spam with TrustRank" (2004), and Krishnan and Raj,
"Web spam detection with anti-trust rank" (2006).

Adjacency lists are built and partitioned once, so each iteration shuffles only scores. A hub's list is split into
chunks of bounded size that are spread across partitions, and its score is replicated to each chunk.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyframe.llm.frames import store, materialize_narrow
from tallyframe.operators.joins import join_lookup, broadcast_if_small
from tallyframe.storage import cached, keeps_only_result

# Hosts with a higher in-degree or out-degree are hubs, whose links are split into chunks of about this size.
PART_LINKS = 2_000

_SOURCE_KEYS = ["is_trusted", "host"]
_SOURCE_PARTITION_KEYS = [*_SOURCE_KEYS, "part"]


@keeps_only_result
def host_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, n_steps: int = 20
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` within `n_steps` hops of a seed.

    `edges` has `source` and `target`; `seeds` has `host` and `is_trusted`. Each seed starts with a score of 1. In each
    iteration, a host distributes `damping` times the score it just received among its neighbors. Scores are therefore
    PageRank in units of one seed, and are comparable across graph sizes. Inputs are deduplicated, and self-loops and
    nulls are ignored.
    """
    graph = AdjacencyLists(edges)
    deltas = [
        materialize_narrow(
            seeds.select(*_SOURCE_KEYS)
            .dropna()
            .distinct()
            .withColumn("amount", lit(1.0))
        )
    ]
    with cached(graph.outlets):
        # The count also populates the cache, which must happen before the planner will use its partitioning.
        has_links = graph.outlets.count() > 0
        while has_links and len(deltas) <= n_steps and deltas[-1].count():
            deltas.append(store(graph.passed_on(deltas[-1], damping)))
    return (
        reduce(DataFrame.union, deltas)
        .groupBy("host")
        .agg(
            expr("sum(if(is_trusted, amount, 0)) AS trust"),
            expr("sum(if(is_trusted, 0, amount)) AS distrust"),
        )
    )


class AdjacencyLists:
    """Partitioned adjacency lists for trust (forward edges) and distrust (reversed edges).

    `outlets` holds each host's neighbors (`receivers`) and degree (`n_links`) in each direction.
    """

    def __init__(self, edges: DataFrame):
        edges = store(
            edges.filter("source != target").select("source", "target").distinct()
        )
        forward = edges.selectExpr(
            "true AS is_trusted", "source AS host", "target AS receiver"
        )
        links = forward.union(edges.selectExpr("false", "target", "source"))
        degrees = links.groupBy(*_SOURCE_KEYS).agg(count("*").alias("hub_links"))
        hubs = materialize_narrow(degrees.filter(col("hub_links") > PART_LINKS))
        n_hubs = hubs.count()
        self._hubs = broadcast_if_small(hubs, n_hubs)

        salt = pmod(xxhash64("receiver"), _n_link_partitions())
        salted = (
            join_lookup(links, hubs, _SOURCE_KEYS, n_hubs, "left")
            .withColumn("part", salt)
            .repartition(*_SOURCE_PARTITION_KEYS)
        )
        n_links = coalesce(F.max("hub_links"), count("*")).alias("n_links")
        adjacency = salted.groupBy(*_SOURCE_PARTITION_KEYS).agg(
            collect_list("receiver").alias("receivers"), n_links
        )
        self.outlets = adjacency.sortWithinPartitions(*_SOURCE_PARTITION_KEYS)

    def passed_on(self, delta: DataFrame, damping: float) -> DataFrame:
        """Propagate the scores in `delta` by one hop, with damping, and return the `amount` each host receives."""
        salts = explode(sequence(lit(0), _n_link_partitions() - 1))
        replicated = delta.join(self._hubs, _SOURCE_KEYS, "left").withColumn(
            "part", salts
        )
        contribution = (damping * col("amount") / col("n_links")).alias("share")
        outgoing = self.outlets.join(
            replicated.hint("merge"), _SOURCE_PARTITION_KEYS
        ).select("is_trusted", "receivers", contribution)
        incoming = outgoing.select(
            "is_trusted", explode("receivers").alias("host"), "share"
        )
        return incoming.groupBy(*_SOURCE_KEYS).agg(F.sum("share").alias("amount"))


def _n_link_partitions() -> Column:
    return coalesce(ceil(col("hub_links") / PART_LINKS), lit(1))
