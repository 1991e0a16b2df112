from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelhouse.cross_checks import sql_for
from funnelhouse.llm.queries import passage_removals
from funnelhouse.llm.substrings import remove_repeated_passages
from funnelhouse.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    split_words,
)


def _brute_force_deduplicate(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in get_ngrams(split_words(text)):
            min_doc_ids.setdefault(ngram, doc_id)
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id and min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results[doc_id, len(words), len(removed_indices), cleaned_text] += 1
    return results


def _make_overlapping_rows() -> list[tuple]:
    """Generate near-duplicates, texts sharing a passage, and texts with a three-word vocabulary."""
    rng, texts = Random(5), [split_words(generate_text(seed, 120)) for seed in range(8)]
    for _ in range(100):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            words.insert(rng.randrange(len(words)), rng.choice(("x", "y")))
        texts.append(
            words[rng.randint(0, 5) :] + rng.choice(texts)[: rng.randint(0, 15)]
        )
    texts += [
        rng.choices("ab", k=9) + texts[0][:30] + rng.choices("ab", k=9)
        for _ in range(60)
    ]
    texts += [rng.choices("abc", [9, 2, 1], k=rng.randint(0, 60)) for _ in range(20)]
    ids = rng.sample(range(1, 5000), len(texts))
    return [
        (doc_id, rng.choice((" ", "\n ")).join(words))
        for doc_id, words in zip(ids, texts)
    ]


@given(st.lists(st.text("abc", max_size=20), max_size=4), st.text("abcd", max_size=30))
def test_automaton_finds_exactly_the_maximal_matches(passages, text):
    def is_match(start, stop):
        return (
            0 <= start
            and stop <= len(text)
            and any(text[start:stop] in p for p in passages)
        )

    automaton = SuffixAutomaton()
    for passage in passages:
        automaton.add(passage)
    assert list(automaton.maximal_matches(text, 2)) == [
        (a, b)
        for a in range(len(text))
        for b in range(a + 2, len(text) + 1)
        if is_match(a, b) and not is_match(a - 1, b) and not is_match(a, b + 1)
    ]


@pytest.mark.parametrize("window, shard_words", [(13, 50_000), (13, 40), (2, 100)])
def test_passage_removals_match_brute_force_for_any_shard_size(
    spark, window, shard_words
):
    rows = (
        _make_overlapping_rows()
        + make_edge_case_rows()
        + [(9100, generate_text(7001, 20_000) + "the end")]
    )
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, shard_words
    )
    results = Counter(
        collect_tuples(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    )
    assert results == _brute_force_deduplicate(rows, window)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0


def test_passage_removals_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        passage_removals(spark, str(data_dir)), data_dir, sql_for("passage_removals")
    )
