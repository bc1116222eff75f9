"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from lapsewatch.llm import simhash
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.queries import read_corpus_table, simhash_groups
from tests.llm.corpus import collect_row_counts, prose, stored, make_documents_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance: int) -> set[frozenset]:
    groups = set()
    for fingerprint in set(fingerprints):
        matching_groups = {
            group
            for group in groups
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= max_distance
                for member in group
            )
        }
        groups = groups - matching_groups | {
            frozenset({fingerprint}).union(*matching_groups)
        }
    return groups


def collect_groups(components_df) -> set[frozenset]:
    return {
        frozenset(nodes)
        for _, nodes in components_df.groupBy("root")
        .agg(F.collect_list("node"))
        .collect()
    }


def expected_rows(data_dir: str) -> list[tuple]:
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
    ]
    expected = []
    for group in brute_force_groups([fingerprint for _, fingerprint in rows], 4):
        members = [row for row in rows if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    return expected


def test_query_matches_brute_force(spark, corpus):
    assert collect_row_counts(simhash_groups(spark, corpus)) == Counter(
        expected_rows(corpus)
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 2048), (4, 16), (0, 16), (7, 64)]
)
def test_spanning_edges_preserve_components_of_clustered_fingerprints(
    spark, set_setting, distance, block_size
):
    set_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(300):
        # Flip bits in distinct bytes to minimise the number of matching bytes for a given Hamming distance.
        flip_mask = sum(
            1 << 8 * byte + rng.randrange(8)
            for byte in rng.sample(range(8), rng.randint(3, 8))
        )
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([1, 300])]) ^ flip_mask
        )
    signed_fingerprints = [value - 2**63 for value in fingerprints]
    edges_df = simhash.find_spanning_edges(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long"),
        distance,
        block_size,
    )
    expected = {
        group
        for group in brute_force_groups(signed_fingerprints, distance)
        if len(group) > 1
    }
    assert collect_groups(connected_components(edges_df)) == expected


def test_path_and_star_graphs_each_form_one_component(spark):
    path_df = spark.range(300).selectExpr("id AS node", "id + 1 AS other")
    star_df = spark.range(1000, 1500).selectExpr("1250L AS node", "id AS other")
    expected = {frozenset(range(301)), frozenset(range(1000, 1500))}
    assert (
        collect_groups(connected_components(path_df.union(star_df).union(star_df)))
        == expected
    )


def test_groups_near_duplicates_but_not_unrelated_texts(spark):
    original = prose(1, 3000)
    texts = [
        prose(2, 3000),
        original + " postscript",
        original.upper().replace(" ", "\n"),
    ]
    groups_df = simhash.find_near_duplicate_groups(make_documents_df(spark, texts))
    assert sorted(collect_row_counts(groups_df, "doc_id", "component_id")) == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]


def test_deduplication_keeps_one_row_per_group(spark, odd_corpus, without_broadcasts):
    documents_df = read_corpus_table(spark, odd_corpus, "documents")
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_doc_id in expected_rows(odd_corpus)
        if doc_id == min_doc_id
    }
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(
        (row.doc_id, f"{reference_fingerprint(row.text):016x}")
        for row in deduplicated_df.collect()
    ) == Counter(expected)
