"""Compute the probability that a Markov chain of observed transitions eventually succeeds.

States are eliminated in passes: a transition into an eliminated state is replaced by that state's
outgoing transitions. This is exact and, unlike power iteration, is not slowed down by cycles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.lookups import add_lookup_columns, filter_unmatched
from funnelhouse.scratch import Scratch

_TRANSITION_COLUMNS = ["state", "succeeds", "next_state"]


def absorption_probabilities(transitions: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each source state's `id`, transition count (`weight`) and probability (`chance`).

    `transitions` has `state`, `succeeds` and `next_state`. A transition that does not succeed
    continues from `next_state`, and fails if that is null or has no outgoing transitions. Each row
    counts once. With cycles, the success probabilities are the minimal non-negative solution.
    """
    normalized = transitions.withColumn(
        "next_state", F.expr("if(succeeds, NULL, next_state)")
    )
    edges = observed = scratch.store(
        normalized.groupBy(_TRANSITION_COLUMNS).agg(F.count("*").alias("weight"))
    )
    eliminated = []
    while not edges.isEmpty():
        # Self-loops do not affect absorption probabilities.
        edges = edges.where("next_state IS DISTINCT FROM state")
        eliminated.append(
            scratch.store(_independent_set_transitions(edges, len(eliminated), scratch))
        )
        edges = scratch.store(_eliminate_states(edges, eliminated[-1]))

    probabilities = edges.selectExpr("state AS id", "0D AS chance")
    for out_edges in reversed(eliminated):
        success_prob = F.expr(
            "least(sum(share * if(succeeds, 1D, coalesce(chance, 0D))), 1D) AS chance"
        )
        joined = add_lookup_columns(
            out_edges, "next_state", probabilities, chance="chance"
        )
        probabilities = scratch.store(
            probabilities.unionByName(joined.groupBy("id").agg(success_prob))
        )
    return add_lookup_columns(
        _sum_state_weights(observed), "id", probabilities, chance="chance"
    ).fillna(0.0, ["chance"])


def _sum_state_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("state").alias("id")).agg(
        F.sum("weight").alias("weight")
    )


def _independent_set_transitions(
    edges: DataFrame, seed: int, scratch: Scratch
) -> DataFrame:
    """Return transition probabilities (`share`) for each state (`id`) of locally minimal degree.

    No two of these states are adjacent, and eliminating them adds the fewest new edges.
    """
    endpoints = edges.selectExpr(
        "stack(2, state, weight, next_state, NULL) AS (id, weight)"
    )
    states = endpoints.groupBy("id").agg(
        F.sum("weight").alias("total"),
        F.expr(f"struct(count(*), xxhash64({seed}, id), id) AS turn"),
    )
    states = scratch.store(states.where("total IS NOT NULL"))
    ranked_edges = add_lookup_columns(edges, "state", states, own_turn="turn")
    ranked_edges = add_lookup_columns(
        ranked_edges, "next_state", states, next_turn="turn"
    ).where("next_turn IS NOT NULL")
    deferred = ranked_edges.selectExpr(
        "greatest(own_turn, next_turn).id AS id"
    ).distinct()
    selected = scratch.store(filter_unmatched(states, "id", deferred))
    return edges.join(selected, F.expr("state = id")).selectExpr(
        "id", "succeeds", "next_state", "weight / total AS share"
    )


def _eliminate_states(edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    """Remove the source states of `out_edges` and redistribute their incoming weight."""
    remaining = filter_unmatched(edges, "state", out_edges.select("id").distinct())
    renamed = out_edges.toDF("via", "then_succeeds", "then_state", "share")
    redirected = remaining.join(renamed, F.expr("next_state = via"), "left").selectExpr(
        "state",
        "coalesce(then_succeeds, succeeds) AS succeeds",
        "if(via IS NULL, next_state, then_state) AS next_state",
        "weight * coalesce(share, 1D) AS weight",
    )
    return redirected.groupBy(_TRANSITION_COLUMNS).agg(F.sum("weight").alias("weight"))
