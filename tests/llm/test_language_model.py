import math
import mmap
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelhouse.llm.elias_fano import EliasFano, encode_sequence
from funnelhouse.llm.language_model import (
    LanguageModel,
    PartitionSizes,
    train_and_score,
    train_model,
)
from funnelhouse.llm.ngram_shards import Smoothing
from funnelhouse.llm.ngram_trie import (
    NOT_FOUND,
    Level,
    Trie,
    build_image,
    dequantize,
    quantize,
)
from funnelhouse.llm.queries import language_model_scores
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    collect_tuples,
)

COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
END_TOKEN = ""


def _brute_force_scores(train_rows: list[tuple], eval_rows: list[tuple]) -> list[tuple]:
    def extract_ngrams(text):
        tokens = [END_TOKEN, *split_lowercase_words(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - 2, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def apply_quantization(prob):
        return dequantize(quantize(np.float64(prob)))

    counts_by_context = defaultdict(Counter)
    for history, token in (
        ngram for _, text in train_rows for ngram in extract_ngrams(text)
    ):
        for start in range(len(history) + 1):
            counts_by_context[history[start:]][token] += 1
    totals = {
        context: token_counts.total()
        for context, token_counts in counts_by_context.items()
    }
    unigram_counts, (discount, prior), results = counts_by_context[()], Smoothing(), []
    for doc_id, text in eval_rows:
        n_known = base_score = score = 0
        for history, token in extract_ngrams(text):
            prob = (unigram_counts[token] + 0.1) / (
                totals.get((), 0) + 0.1 * (len(unigram_counts) + 1)
            )
            n_known = n_known + (token in unigram_counts)
            base_score = base_score + math.log10(prob)
            for context in (history[start:] for start in reversed(range(len(history)))):
                if context in totals:
                    token_counts, denominator = (
                        counts_by_context[context],
                        totals[context] + prior,
                    )
                    backoff = apply_quantization(
                        (prior + discount * len(token_counts)) / denominator
                    )
                    prob = (
                        apply_quantization(
                            max(token_counts[token] - discount, 0) / denominator
                        )
                        + backoff * prob
                    )
            score += math.log10(min(prob, 1))
        results.append(
            (
                doc_id,
                len(extract_ngrams(text)),
                n_known,
                totals.get((), 0),
                base_score,
                score,
            )
        )
    return results


def _assert_same_scores(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_key(row):
        return row[0] or 0, row[1], round(row[4], 3)

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=1e-7, abs=1e-7)


def _rows() -> list[tuple]:
    """Generate a skewed corpus in which one unigram and one bigram each make up a third."""
    rng = Random(1)
    phrases = ["The", "of the", *(f"w{i}" for i in range(300))]
    weights = [150, 100, *(30 / rank for rank in range(1, 301))]
    texts = (
        " ".join(rng.choices(phrases, weights, k=rng.randint(0, 80)))
        for _ in range(300)
    )
    return [*enumerate(texts, 1), *make_edge_case_rows()]


@given(
    st.lists(st.integers(0, 2**60) | st.integers(0, 50)), st.lists(st.integers(0, 60))
)
def test_elias_fano_reads_values_and_successors(values, targets):
    values = np.array(sorted(values), np.int64)
    targets = np.concatenate((np.array(targets, np.int64), values, values + 1))
    sequence = EliasFano(np.frombuffer(encode_sequence(values), np.uint8))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_equal = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_trie_reads_from_memory_mapped_file(tmp_path):
    first_level = Level(np.array([0, 0]), np.array([0, 70]), np.array([[0.5], [0.25]]))
    second_level = Level(
        np.array([0, 1, 1]), np.array([9, 0, 9]), np.array([[0.1], [0.01], [0.9]])
    )
    (tmp_path / "trie").write_bytes(build_image([first_level, second_level]))
    with (tmp_path / "trie").open("rb") as file:
        trie = Trie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    nodes, _ = trie.descend(0, np.zeros(5, int), np.array([0, 0, 70, 70, 5]), [1.0])
    nodes, codes = trie.descend(1, nodes, np.array([9, 10, 0, 9, 9]), [0.0])
    assert nodes.tolist() == [0, NOT_FOUND, 1, 2, NOT_FOUND]
    assert dequantize(codes[:, 0]) == pytest.approx(
        [0.1, 0, 0.01, 0.9, 0], rel=0.05, abs=1e-12
    )


@pytest.mark.parametrize(
    "sizes",
    [PartitionSizes(), PartitionSizes(chunk_bytes=4000, shard_tokens=1000, waves=2)],
)
def test_scores_match_brute_force_regardless_of_partitioning(spark, sizes):
    rows = _rows()
    scores_df = train_and_score(
        create_documents_df(spark, rows), F.expr("doc_id % 7 = 0"), sizes=sizes
    )
    train_rows = [row for row in rows if row[0] is None or row[0] % 7]
    _assert_same_scores(
        collect_tuples(scores_df, *COLUMNS), _brute_force_scores(train_rows, rows)
    )


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    train_rows = _rows()[:100]
    eval_rows = _rows()[280:]
    sizes = PartitionSizes(shard_tokens=1000, waves=1)
    train_model(create_documents_df(spark, train_rows), sizes=sizes).save(str(tmp_path))
    scores_df = LanguageModel.load(spark, str(tmp_path)).score(
        create_documents_df(spark, eval_rows), sizes
    )
    _assert_same_scores(
        collect_tuples(scores_df, *COLUMNS), _brute_force_scores(train_rows, eval_rows)
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = train_and_score(create_documents_df(spark, [(1, "a b")]), F.lit(True))
    assert collect_tuples(scores_df, *COLUMNS) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert train_and_score(create_documents_df(spark, []), F.lit(False)).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    scores_df = language_model_scores(spark, str(data_root / "sf0.01")).where(
        "held_out"
    )
    base_score, score = scores_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0
