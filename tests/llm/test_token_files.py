import os
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from funnelhouse.llm.rans import PRECISION, RansCoder, normalize_counts
from funnelhouse.llm.token_files import read_token_files, write_token_files
from funnelhouse.llm.tokenizing import tokenize
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_texts,
    collect_tuples,
)


def _encode_rows(rows: list[tuple]) -> Counter:
    token_ids = encode_texts([text for _, text in rows])
    return Counter(
        (row[0], np.array(ids, "<u4").tobytes()) for row, ids in zip(rows, token_ids)
    )


def _make_skewed_symbols(count: int) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype("<u4")


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 1024, 1025, 1537, 300_001])
def test_rans_block_round_trip(count):
    for symbols in (_make_skewed_symbols(count), np.full(count, 7, "<u4")):
        frequencies = normalize_counts(np.bincount(symbols))
        assert frequencies.sum() == 1 << PRECISION
        coder = RansCoder(frequencies)
        assert np.array_equal(coder.decode(coder.encode(symbols)), symbols)


def test_rans_compresses_near_entropy_and_rejects_invalid_input():
    symbols = _make_skewed_symbols(500_000)
    counts = np.bincount(symbols)
    coder = RansCoder(normalize_counts(counts))
    block = coder.encode(symbols)
    entropy_bits = -np.log2(counts[symbols] / len(symbols)).sum()
    assert 8 * (len(block.words) + len(block.checkpoints)) < 1.03 * entropy_bits
    # Flip one bit to simulate data corruption.
    corrupted_words = (
        block.words[:999] + bytes([block.words[999] ^ 1]) + block.words[1000:]
    )
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(block._replace(words=corrupted_words))
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.array([70_001], "<u4"))


def test_token_ids_match_reference_tokenizer_for_any_whitespace(spark):
    rng = Random(2)
    parts = [" "] * 9 + [*"ab.,'!1\n\t\r\x1c\x85\xa0 ᠎    　à漢😀"]
    parts += ["the", "'s", "'ll", "...", "<|endoftext|>"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(8000)]
    tokenized_df = tokenize(create_documents_df(spark, rows))
    assert Counter(collect_tuples(tokenized_df, "doc_id", "ids")) == _encode_rows(rows)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(
            create_documents_df(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, like_a_cluster):
    rows = [
        (doc_id, generate_text(doc_id, 60))
        for doc_id in Random(0).sample(range(-500, 500), 300)
    ]
    rows += make_edge_case_rows()
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), block_tokens=2000
    )
    result_df = read_token_files(spark, str(tmp_path))
    starts, lengths, doc_ids, token_ids = zip(
        *sorted(collect_tuples(result_df, "start", "length", "doc_id", "ids"))
    )
    assert Counter(zip(doc_ids, token_ids)) == _encode_rows(rows)
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    assert list(doc_ids) == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]

    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    stored_doc_ids = [
        i
        for file in files
        for block in pq.read_table(file)["doc_ids"]
        for i in block.as_py()
    ]
    assert len(files) > 1 and stored_doc_ids == list(doc_ids)


def test_empty_input_writes_readable_output(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
