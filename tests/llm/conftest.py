"""Corpus fixtures for comparing each operator with its brute-force reference implementation."""

import math
import random

import pytest

from lapsewatch.operators import lookups
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_edge_case_documents,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(0)
    vectors = [
        (vec_id, [rng.choice([-0.5, 0.0, 0.01, 0.5]) for _ in range(3)])
        for vec_id in range(-25, 45)
    ]
    vectors += [
        (60, None),
        (80, [0.1, None, 0.1]),
        (100, [0.1, math.nan, 0.1]),
        (101, [-math.inf, 0, 0]),
    ]
    excerpt = " ".join(prose(6, 60).split()[20:35])
    benchmark_items = [
        (9, excerpt.upper()),
        (10, excerpt),
        (10, excerpt),
        (None, "École"),
        (2, "echo, echo"),
        (3, None),
        (4, "?!"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        CLASHING_NAMES,
        documents=make_edge_case_documents(),
        embeddings=vectors,
        benchmark=benchmark_items,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(
    params=["small_shop", "odd_corpus", "empty_corpus"], ids=["sample", "odd", "empty"]
)
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(monkeypatch, set_setting):
    """Disable broadcast joins to force the shuffle joins used on a large corpus."""
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
    set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
