"""Test the FM-index against a linear scan, and decontamination against a brute-force n-gram join."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import decontamination
from lapsewatch.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from lapsewatch.llm.fm_index import FMIndex, suffix_array
from lapsewatch.llm.queries import benchmark_overlap, read_corpus_table
from tests.llm.corpus import (
    assert_matches_sql,
    collect_row_counts,
    table,
    make_documents_df,
)

SEQUENCES = st.lists(st.sampled_from([1, 2, 3, 70_000]), max_size=40)


@settings(max_examples=200, deadline=None, database=None)
@given(SEQUENCES, st.integers(1, 6), SEQUENCES.filter(len))
def test_fm_index_matches_linear_scan(base_sequence, repeats, pattern):
    sequence, pattern = [*base_sequence * repeats, 70_000], pattern[:4]
    with_sentinel = [*sequence, 0]
    assert suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )
    index = FMIndex(np.array(sequence))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected_positions = [
        start
        for start in range(len(sequence))
        if sequence[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected_positions


def test_benchmark_overlap_matches_reference_sql(spark, corpus):
    assert_matches_sql(benchmark_overlap(spark, corpus), "benchmark_overlap", corpus)


def test_results_are_independent_of_shard_and_block_sizes(
    spark, odd_corpus, monkeypatch
):
    documents, benchmark = (
        read_corpus_table(spark, odd_corpus, name)
        for name in ("documents", "benchmark")
    )
    baseline_rows = find_contamination(documents, benchmark).collect()
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    sharded_rows = find_contamination(documents, benchmark, block_bytes=100).collect()
    assert sorted(map(str, sharded_rows)) == sorted(map(str, baseline_rows))
    assert ["10", "9"] in [row.item_ids for row in baseline_rows]


def test_spans_are_merged_and_do_not_cross_document_boundaries(spark):
    texts = [
        "Über: One, two; THREE four five (six). End",
        "only one two",
        "three is apart",
        None,
    ]
    documents = (
        make_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    benchmark = spark.createDataFrame(
        table("benchmark", [(1, "one two three four"), (2, "five six")])
    )
    contaminated_rows = (
        find_contamination(documents, benchmark, window_words=3)
        .filter("n_hit > 0")
        .collect()
    )
    assert [(row.spans, row.n_hit, row.item_ids) for row in contaminated_rows] == [
        ([(1, 7)], 6, ["1", "2"])
    ]
    decontaminated = remove_contaminated_spans(documents, benchmark, window_words=3)
    assert dict(collect_row_counts(decontaminated, "doc_id", "text").keys()) == dict(
        enumerate(["Über: ). End", *texts[1:]])
    )
    assert sorted(
        collect_row_counts(
            drop_contaminated(documents, benchmark, window_words=3), "doc_id"
        )
    ) == [(1,), (2,), (3,)]
