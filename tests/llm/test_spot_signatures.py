"""Test spot signatures and pruned similarity matching against a Python reference implementation."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from coursekeep.llm import set_similarity
from coursekeep.llm.spot_signatures import (
    SpotSignatures,
    fingerprint_documents,
    match_documents,
)
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.plans import get_query_plan, uses_python_udf


def chains(text, spots=SpotSignatures()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_words = [word for word in words if word not in spots.anchors]
    offset = 0
    signatures = Counter()
    for word in words:
        if word not in spots.anchors:
            offset += 1
            continue
        window = content_words[offset : offset + spots.distance * spots.chain_length]
        if chain := window[spots.distance - 1 :: spots.distance]:
            signatures[word, *chain] += 1
    fallback_chains = (
        words[n + 1 :][:: spots.distance][: spots.chain_length]
        for n in range(len(words))
    )
    return signatures or Counter(
        (word, *chain) for word, chain in zip(words, fallback_chains)
    )


def jaccard(left, right):
    return (left & right).total() / (left | right).total() if left or right else 1.0


@pytest.fixture(scope="module")
def overlapping_texts():
    rng = random.Random(1)
    passages = [generate_text(3 * 2**size, size) for size in range(1, 7)]
    texts = [" ".join(rng.choices(passages, k=rng.randint(1, 4))) for _ in range(60)]
    return [
        *texts,
        "no | anchors | here",
        "No anchors, here!",
        "no anchors here either",
        "the of",
    ]


@pytest.mark.parametrize(
    "spots", [SpotSignatures(), SpotSignatures(chain_length=3, distance=2)]
)
def test_signature_counts_and_overlaps_match_reference(spark, overlapping_texts, spots):
    fingerprints_df = fingerprint_documents(
        documents(spark, enumerate(overlapping_texts)), spots
    )
    actual = {row.doc_id: set(row.signatures) for row in fingerprints_df.collect()}
    expected = [chains(text, spots) for text in overlapping_texts]
    assert {n: len(actual[n]) for n in actual} == {
        n: counts.total() for n, counts in enumerate(expected)
    }
    for left, right in combinations(actual, 2):
        assert (
            len(actual[left] & actual[right])
            == (expected[left] & expected[right]).total()
        )


def test_fingerprint_ignores_boilerplate_without_stop_words(spark):
    article = "The fox is jumping over a lazy brown dog"
    rows = enumerate(
        [article, f"Home | News | Contact\n{article.upper()}!\nLogin", "The dog"]
    )
    fingerprints_df = fingerprint_documents(documents(spark, rows))
    (_, original), (_, with_boilerplate), (_, unrelated) = values(
        fingerprints_df, "doc_id", "fingerprint"
    )
    assert original == with_boilerplate != unrelated


def test_similarity_is_exact_unless_pruned_by_length_filter(spark):
    pairs = {1.0: ([], []), 0.5: ([1, 2], [1, 2, 3, 4]), 0.2: ([1, 2, 3], [3, 4, 5])}
    rows = [(similarity, *sets) for similarity, sets in pairs.items()]
    rows += [(0.0, [1, 2], [1, 2, 3, 4, 5]), (0.0, [], [1])]
    pairs_df = spark.createDataFrame(
        rows, "expected DOUBLE, a ARRAY<BIGINT>, b ARRAY<BIGINT>"
    )
    similarity = SpotSignatures(threshold=0.5).likeness(F.col("a"), F.col("b"))
    assert pairs_df.where(~similarity.eqNullSafe(F.col("expected"))).isEmpty()


def test_matching_finds_all_similar_class_pairs(
    many_tasks, overlapping_texts, monkeypatch
):
    monkeypatch.setattr(set_similarity, "ENTRIES_PER_BLOCK", 4)
    members_df, edges_df = match_documents(
        documents(many_tasks, enumerate(overlapping_texts))
    )

    signatures = list(map(chains, overlapping_texts))
    class_ids = {
        doc_id: signatures.index(counts) for doc_id, counts in enumerate(signatures)
    }
    pairs = combinations(sorted(set(class_ids.values())), 2)
    scored_pairs = [
        (left, right, jaccard(signatures[left], signatures[right]))
        for left, right in pairs
    ]
    assert dict(members_df.collect()) == class_ids
    assert sorted(map(tuple, edges_df.collect())) == [
        pair for pair in scored_pairs if pair[2] >= 0.44
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    fingerprints_df = fingerprint_documents(odd_docs)
    assert not uses_python_udf(fingerprints_df) and "Exchange" not in get_query_plan(
        fingerprints_df
    )
    expected = [(doc_id, chains(text).total()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert values(fingerprints_df, "doc_id", "size(signatures)") == sorted(
        expected, key=repr
    )

    members_df, edges_df = match_documents(odd_docs)
    assert Counter(values(members_df, "class_id")) == {
        1: 4,
        4: 1,
        5: 1,
        6: 2,
        7: 2,
        8: 1,
        None: 1,
    }
    assert edges_df.isEmpty()
    assert all(df.isEmpty() for df in match_documents(no_docs))
