"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillsift.operators.joins import skew_join
from tillsift.sources.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node connected to another in an undirected `(a, b)` edge list.

    A component is identified by one of its nodes. Each iteration merges every node into a nearby leader, and
    the edges between leaders form the next, smaller graph. The graph shrinks geometrically, so even a long
    chain converges in a logarithmic number of iterations. Each iteration is materialized to shared storage.
    """
    leader_mappings = []
    edges = materialize(_normalize_edges(raw_edges))
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(
            _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )
    if not leader_mappings:
        return edges.toDF("node", "component")

    resolved = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = _replace_with_leaders(mapping, "leader", resolved)
    return resolved.select("node", col("leader").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node to the lowest-priority node among itself and its neighbours, then apply one pointer jump.

    Even iterations order by node id, which collapses a star centred on its smallest node in one step. Odd
    iterations use a reseeded hash, because a chain of ascending ids would shrink by only a node or two each time.
    """
    priorities = {
        endpoint: xxhash64(lit(seed), endpoint) if seed % 2 else lit(0)
        for endpoint in "ab"
    }
    endpoints = [
        struct(priorities[endpoint].alias("priority"), col(endpoint).alias("id"))
        for endpoint in "ab"
    ]
    candidates = (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("leader"))
    )
    return _replace_with_leaders(candidates, "leader", candidates)


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader; nodes without a leader are unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = skew_join(df, lookup, column, "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
