import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm.packing import assemble_sequences, pack_pieces
from funnelhouse.llm.packing_plan import plan_sequence_groups, solve_configurations
from funnelhouse.llm.tokenizing import tokenize
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_texts,
    collect_tuples,
)


def _count_sequences(
    histogram: dict, capacity: int, groups: int = 256, small: float = 0.25
) -> int:
    packed_counts = Counter()
    plan = plan_sequence_groups(histogram, capacity, groups, small)
    for count, lengths in plan:
        assert count > 0 and 0 < sum(lengths.elements()) <= capacity
        packed_counts.update(
            {length: count * n_pieces for length, n_pieces in lengths.items()}
        )
    assert packed_counts == Counter(histogram)
    return sum(group.count for group in plan)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 20),
    st.sampled_from([0, 0.1, 0.25, 1]),
)
def test_plan_packs_each_piece_once_within_capacity(histogram, groups, small):
    _count_sequences(histogram, 60, groups, small)


def test_configuration_lp_uses_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert _count_sequences(histogram, 100, small=1) == 1100
    assert _count_sequences(histogram, 100, groups=5, small=0.2) == 900


def test_configuration_lp_solution_is_optimal():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    configurations, usage_counts = solve_configurations(sizes, demand, 100)
    assert usage_counts.sum() == pytest.approx(452.25)
    assert usage_counts @ configurations == pytest.approx(demand)


def test_packing_overhead_is_within_half_percent_for_lognormal_lengths():
    rng = Random(0)
    lengths = [int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(50_000)]
    assert _count_sequences(Counter(lengths), 2048) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_sequences_contain_each_document_piece_exactly_once(spark, like_a_cluster):
    rows = [(i, generate_text(i, i % 70)) for i in range(200)] + [
        (i, "same") for i in range(200, 300)
    ]
    rows += make_edge_case_rows()
    expected = Counter()
    for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows])):
        stops = range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[
                doc_id, piece, start, np.array(ids[start:stop], "<u4").tobytes()
            ] += 1

    pieces_df = tokenize(create_documents_df(spark, rows), piece_tokens=128)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS rank", "'extra' AS offset"), 128
    )
    packed_rows = sorted(
        collect_tuples(
            packed_df, "sequence_id", "offset", "doc_id", "piece", "start", "ids"
        )
    )
    assert Counter(row[2:] for row in packed_rows) == expected
    sequences = {}
    for sequence_id, offset, *_, ids in packed_rows:
        assert len(sequences.setdefault(sequence_id, b"")) == 4 * offset
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * 128
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * sum(map(len, sequences.values())) / (4 * 128)
    assert (
        dict(collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(tokenize(create_documents_df(spark, []), piece_tokens=8), 8).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.sql("VALUES 0, 8, 9, NULL AS pieces(length)"), 8)
