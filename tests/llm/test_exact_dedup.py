"""Test exact deduplication against Python and SQL reference implementations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coursekeep.llm import exact_dedup, queries
from coursekeep.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from coursekeep.llm.ranges import RangeBoundaries
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.plans import run_sql


def brute_force_dedup(rows, prefer_longest=False):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        priority = len(text or "") * prefer_longest
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-priority, doc_id is None, doc_id)
        )
    results = [
        (
            doc_id,
            min(group)[2],
            len(group),
            not rank,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    ]
    return sorted(results, key=repr)


@pytest.fixture(scope="module")
def lopsided_rows():
    """Return skewed rows: half are duplicates of one text, and all share a long prefix."""
    rng = random.Random(1)
    prefix = "the same long opening of every single text "
    suffixes = ["hot"] * 300 + [f"{rng.randrange(150)} é " for _ in range(300)]
    texts = (
        prefix + rng.choice(["", " ", "\t\r\n", "\v\f"]) + suffix for suffix in suffixes
    )
    return list(zip(rng.sample(range(-300, 2000), len(suffixes)), texts))


@pytest.mark.parametrize("prefer_longest", [False, True])
def test_groups_duplicates_across_range_boundaries(
    spark, lopsided_rows, prefer_longest
):
    result_df = find_exact_duplicates(
        documents(spark, lopsided_rows), prefer_longest=prefer_longest
    )
    assert values(result_df, *result_df.columns) == brute_force_dedup(
        lopsided_rows, prefer_longest
    )


def test_spreads_hot_key_across_partitions(spark, lopsided_rows, monkeypatch):
    captured, original = [], RangeBoundaries.deal
    monkeypatch.setattr(
        RangeBoundaries,
        "deal",
        lambda *args: captured.append(original(*args)) or captured[0],
    )
    find_exact_duplicates(documents(spark, lopsided_rows))
    partition_sizes = values(
        captured[0].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < len(lopsided_rows) / 4


def test_hash_collisions_do_not_merge_distinct_texts(spark, lopsided_rows, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_place", lambda content: F.left(F.hex(content), F.lit(2))
    )
    result_df = find_exact_duplicates(documents(spark, lopsided_rows))
    assert values(result_df, *result_df.columns) == brute_force_dedup(lopsided_rows)


def test_ignores_only_ascii_whitespace(spark):
    rows = list(enumerate(["a b", "ab", "a b", "Ab", "a\x1cb"]))
    assert values(drop_exact_duplicates(documents(spark, rows)), "doc_id") == [
        0,
        2,
        3,
        4,
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = find_exact_duplicates(odd_docs, prefer_longest=True)
    assert values(result_df, *result_df.columns) == brute_force_dedup(
        EDGE_CASE_ROWS, prefer_longest=True
    )

    deduped_df = drop_exact_duplicates(odd_docs)
    assert (
        deduped_df.columns == odd_docs.columns
        and deduped_df.exceptAll(odd_docs).isEmpty()
    )
    assert values(deduped_df, "doc_id") == [1, 4, 5, 6, 7, 7, 8, None]
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_matches_equivalent_sql_on_sample_data(spark, corpus_dir):
    result_df = queries.exact_copies(spark, corpus_dir)
    assert values(result_df, *result_df.columns) == run_sql("exact_copies", corpus_dir)
