"""Test the corpus pipeline on synthetic documents. The credential is fake."""

import pytest

import corpus_pipeline
from lapsewatch.llm.queries import read_corpus_table
from tests.llm.corpus import (
    CLASHING_NAMES,
    collect_row_counts,
    document,
    prose,
    write_corpus,
)


def test_each_stage_handles_target_documents_and_preserves_clean_ones(
    spark, tmp_path, output
):
    clean_docs = [
        document(doc_id, prose(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 10)
    ]
    long_text = prose(50, 3000)
    benchmark_text = prose(51, 30)
    clean_docs.append(document(20, long_text))
    non_alpha_doc = document(30, "12:45 - 13:00")
    contaminated_doc = document(31, f"{prose(52, 40)} {benchmark_text}")
    duplicates = [
        document(32, clean_docs[0][1]),
        document(33, f"{long_text} ps"),
        clean_docs[1],
    ]
    secret_doc, redacted_doc = (
        document(34, f"{prose(53, 60)} token = {value}")
        for value in ("madeup123", "[secret]")
    )
    rows = [*clean_docs, secret_doc, contaminated_doc, *duplicates, non_alpha_doc]
    data_dir = write_corpus(
        tmp_path, CLASHING_NAMES, documents=rows, benchmark=[(1, benchmark_text)]
    )

    docs = original = read_corpus_table(spark, data_dir, "documents")
    expected_by_stage = [
        rows[:-1],
        [*clean_docs, secret_doc, contaminated_doc],
        [*clean_docs, secret_doc],
        [*clean_docs, redacted_doc],
    ]
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = output.replace(name, stage(spark, docs, data_dir))
        assert docs.dtypes == original.dtypes
        assert sorted(collect_row_counts(docs).elements()) == sorted(
            (*row, *["mine"] * len(CLASHING_NAMES)) for row in expected_rows
        )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_row_counts(
        packed.filter("piece = 0"), "doc_id"
    ) == collect_row_counts(docs, "doc_id")


@pytest.mark.parametrize(
    ("folder", "ids"),
    [
        ("odd_corpus", {None, -7, *range(30), 2**63 - 1} - {3, 6}),
        ("empty_corpus", set()),
    ],
    ids=["odd", "empty"],
)
def test_pipeline_end_to_end(spark, request, folder, ids):
    packed = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    # Document 3 is a duplicate of -7; 40 to 43 contain no letters; 6, 44 and 45 overlap the benchmark.
    assert {doc_id for (doc_id,) in collect_row_counts(packed, "doc_id")} == ids
