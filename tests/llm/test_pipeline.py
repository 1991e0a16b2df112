from collections import Counter

import corpus_pipeline
from funnelhouse.llm.runtime import store
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_texts,
    collect_tuples,
)


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(i, 200), "en", "large" if i % 10 else "small")
        for i in range(100)
    ]
    low_quality_row = (
        200,
        generate_text(200, 200).upper().replace(" ", "!! "),
        "en",
        "large",
    )
    duplicate_row = (201, generate_text(5, 200) + "\n", "en", "small")
    # The email address is synthetic.
    pii_row = (202, generate_text(202, 200) + "jo@mail.example", "en", "small")
    documents_df = create_documents_df(
        spark,
        [*clean_rows, low_quality_row, duplicate_row, pii_row, *make_edge_case_rows()],
    )

    stage_outputs = []
    *document_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in document_stages:
        documents_df = store(stage(spark, documents_df, ""))
        assert documents_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs.append(collect_tuples(documents_df, *documents_df.columns))
    filtered, deduplicated, redacted, mixed = stage_outputs

    expected_ids = [*range(100), 202, 9004, 9010, 9010]
    assert Counter(row[0] for row in filtered) == Counter(
        [*expected_ids, 201, 9010, None]
    )
    assert Counter(row[0] for row in deduplicated) == Counter(expected_ids)
    text = generate_text(202, 200) + "[EMAIL]"
    assert set(redacted) - set(deduplicated) == {(202, text, "en", "small", len(text))}
    assert len(redacted) == len(deduplicated) and set(mixed) <= set(redacted)
    assert sum(row[3] == "small" for row in mixed) > 1.5 * 11

    token_count_diffs = Counter()
    for doc_id, length in collect_tuples(
        pack(spark, documents_df, ""), "doc_id", "length"
    ):
        token_count_diffs[doc_id] += length
    for row, ids in zip(mixed, encode_texts([row[1] for row in mixed])):
        token_count_diffs[row[0]] -= len(ids)
    assert set(token_count_diffs.values()) == {0}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
