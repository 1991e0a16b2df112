"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each pass, every node chooses a representative at most two hops away, and edges are contracted
onto the representatives. Reseeding the hash removes a constant fraction of the nodes per pass,
even on a long chain, so few passes are needed and each is cheaper than the last.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.scratch import Scratch


def _choose_representatives(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Choose each node's representative by minimum hash.

    The candidates are the node, its min-hash neighbour and that neighbour's min-hash neighbour.
    """
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (id, near)")
    min_neighbours = neighbours.groupBy("id").agg(
        F.expr(f"min_by(near, xxhash64({seed}, near)) AS near")
    )
    min_neighbours = scratch.store(min_neighbours)
    candidates = (
        f"(xxhash64({seed}, {n}) AS hash, {n} AS node)" for n in ("id", "near", "far")
    )
    return add_lookup_columns(
        min_neighbours, "near", min_neighbours, far="near"
    ).selectExpr("id", f"least({', '.join(candidates)}).node AS component")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    edges = add_lookup_columns(edges, "a", representatives, new_a="component")
    edges = add_lookup_columns(edges, "b", representatives, new_b="component")
    cross_edges = edges.where("new_a != new_b")
    endpoints = "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    return cross_edges.selectExpr(*endpoints).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `id` and `component` label of each node in the undirected edges `a`-`b`.

    The label is the id of an arbitrary node in the component.
    """
    mappings = []
    edges = scratch.store(edges)
    for seed in count():
        mappings.append(scratch.store(_choose_representatives(edges, seed, scratch)))
        edges = scratch.store(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = add_lookup_columns(mapping, "component", labels, later="component")
        labels = joined.selectExpr("id", "coalesce(later, component) AS component")
    return scratch.store(labels)
