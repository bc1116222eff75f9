"""Test licence scanning against brute-force Dice coefficients for all passage-template pairs."""

import random
from collections import Counter
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.licence_scan import match_licences
from lapsewatch.llm.licence_templates import COMMON_TEMPLATES
from lapsewatch.llm.queries import document_licences
from tests.llm.corpus import collect_row_counts, prose, stored, make_documents_df

SAMPLE_NOTICES = {
    "Apache-2.0": "Apache License",
    "CC-BY-NC-4.0": "CC BY-NC",
    "GPL-3.0": "GNU General",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "MIT License",
}


def scan(spark, texts, *match_args) -> list[list]:
    matches_df = make_documents_df(spark, texts).select(
        "doc_id", match_licences(F.col("text"), *match_args)
    )
    return [matches for _, matches in sorted(matches_df.collect())]


def dice(left: list[str], right: list[str]) -> float:
    left_bigrams = Counter(zip(left, left[1:]))
    right_bigrams = Counter(zip(right, right[1:]))
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


def test_query_detects_notices_without_false_positives(spark, corpus):
    expected = Counter(
        (
            doc_id,
            ",".join(
                licence
                for licence, phrase in SAMPLE_NOTICES.items()
                if phrase in (text or "")
            ),
        )
        for doc_id, text in stored(corpus, "documents", "doc_id", "text")
    )
    assert (
        collect_row_counts(document_licences(spark, corpus), "doc_id", "licences")
        == expected
    )


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_size_bounds_do_not_prune_valid_matches(spark, threshold):
    rng = random.Random(0)
    templates = {f"t{size}": rng.choices("abcd", k=size) for size in (6, 9, 14, 20)}
    texts = [rng.choices("abcdx", k=rng.randint(0, 30)) for _ in range(150)]
    template_texts = [(name, " ".join(words)) for name, words in templates.items()]
    for words, matches in zip(
        texts, scan(spark, map(" ".join, texts), template_texts, threshold)
    ):
        matched_positions = {
            pos for match in matches for pos in range(match.start, match.end - 1)
        }
        for match in matches:
            assert (
                threshold
                <= match.dice
                == dice(words[match.start : match.end], templates[match.licence])
            )
        passages = [
            words[start:end]
            for end in range(len(words) + 1)
            for start in range(end - 1)
        ]
        best_score = max(
            (
                dice(passage, template)
                for passage in passages
                for template in templates.values()
            ),
            default=0,
        )
        assert bool(matched_positions) == (best_score >= threshold)


def test_distinguishes_similar_licence_templates(spark):
    texts = [
        f"{prose(1, 30)}\n{template}\n{prose(2, 30)}"
        for _, template in COMMON_TEMPLATES
    ]
    actual = [
        [(match.licence, match.dice, match.start) for match in matches]
        for matches in scan(spark, texts)
    ]
    assert actual == [[(licence, 1, 30)] for licence, _ in COMMON_TEMPLATES]


def test_detects_licence_without_title_or_appendix(spark):
    licences = sorted(
        dict(COMMON_TEMPLATES).keys() - {"LicenseRef-All-Rights-Reserved"}
    )
    licence_dir = files("lapsewatch.llm") / "licences"
    texts = [
        (licence_dir / f"{licence}.txt").read_text(encoding="utf-8")
        for licence in licences
    ]
    terms = [
        text.split("END OF TERMS")[0].split("Exhibit A -")[0].split()[10:]
        for text in texts
    ]
    actual = scan(
        spark, [" ".join([prose(1, 30), *words, prose(2, 30)]) for words in terms]
    )
    assert [[match.licence for match in matches] for matches in actual] == [
        [licence] for licence in licences
    ]


def test_matching_tolerates_comment_markers_spelling_variants_and_small_edits(spark):
    header = (
        dict(COMMON_TEMPLATES)["MIT"]
        .upper()
        .replace(", ", ",\n * ")
        .replace("ANY PERSON", "anybody")
    )
    texts = [
        f"{prose(0, 20_000)} {header}",
        "released under the “MIT Licence”",
        "The MIT campus has a license.",
    ]
    edited_matches, variant_matches, unrelated_matches = scan(spark, texts)
    assert [match.licence for match in edited_matches + variant_matches] == [
        "MIT",
        "MIT",
    ]
    assert 0.9 < edited_matches[0].dice < 1 and unrelated_matches == []
