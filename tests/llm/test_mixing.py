"""Test source mixing against iterative budget reallocation and sequential fair queuing."""

import random
from collections import Counter, defaultdict

import pytest

from coursekeep.llm import queries
from coursekeep.llm.mixing import (
    MixConfig,
    round_robin_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.plans import uses_python_udf


def compute_expected_targets(sizes, weights, budget, max_passes):
    """Allocate the budget by weight, repeatedly redistributing any excess over a source's cap."""
    capped = {}
    while remaining := [source for source in sizes if source not in capped]:
        unit_share = (budget - sum(capped.values())) / sum(
            weights[source] for source in remaining
        )
        over_cap = [
            source
            for source in remaining
            if unit_share * weights[source] > max_passes * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: unit_share * weights[source] for source in remaining
            }
        capped |= {source: max_passes * sizes[source] for source in over_cap}
    return capped


def assert_valid_mix_plan(rows, texts):
    """Check the targets, ordering and budget cutoff of a plan built with the default mix config."""
    sizes = Counter()
    taken = Counter()
    max_sizes = Counter()
    for row in rows:
        assert row.size == len((texts[row.doc_id] or "").encode().split())
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        max_sizes[row.source] = max(max_sizes[row.source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    budget = 1.5 * sizes.total()
    targets = compute_expected_targets(sizes, weights, budget, 2)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == dict(sizes)

    served, position, virtual_time = Counter(), 0, 0.0
    for start, row in sorted((start, row) for row in rows for start in row.positions):
        served[row.source] += row.size
        assert start == position and served[row.source] / row.target >= virtual_time
        position = position + row.size
        virtual_time = served[row.source] / row.target
    assert budget - max(max_sizes.values()) < position <= budget
    for source, target in targets.items():
        assert (
            target - max_sizes[source]
            <= taken[source]
            <= target * max(virtual_time, 1) + 1e-6
        )


@pytest.fixture(scope="module")
def lopsided_rows():
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["Z", "a", "é", "\U0001f600", "Ａ", None] * 30 + ["tiny"]
    return [
        (n, "w " * rng.randint(1, 40), None, source) for n, source in enumerate(sources)
    ]


def test_plan_is_fair_and_deterministic_with_skewed_sources(
    spark, many_tasks, lopsided_rows
):
    plan_df = plan_mix(documents(many_tasks, lopsided_rows), queries.DEFAULT_MIX_CONFIG)
    assert_valid_mix_plan(plan_df.collect(), {row[0]: row[1] for row in lopsided_rows})

    rerun_df = plan_mix(
        documents(spark, lopsided_rows[::-1], partitions=1), queries.DEFAULT_MIX_CONFIG
    )
    assert values(rerun_df, "doc_id", "positions") == values(
        plan_df, "doc_id", "positions"
    )


def test_mixes_sample_data_fairly_without_python_udfs(spark, corpus_dir, corpus):
    plan_df = queries.source_mix(spark, corpus_dir)
    assert not uses_python_udf(plan_df)
    assert_valid_mix_plan(
        plan_df.collect(), {doc_id: row.text for doc_id, row in corpus.items()}
    )


def test_named_weights_control_sampling_frequency(spark):
    rows = [
        (n, "one two", None, ("big", "big", "small", "unnamed")[n % 4])
        for n in range(80)
    ]
    config = MixConfig(named_weights({"big": 1, "small": 3}), budget=1.0, max_passes=4)

    counts_by_source = defaultdict(Counter)
    for row in mix_documents(documents(spark, rows), config).collect():
        counts_by_source[row.source][row.doc_id] += 1

    assert {
        source: Counter(counts.values()) for source, counts in counts_by_source.items()
    } == {
        "big": {1: 20},
        "small": {3: 20},
    }


def test_positions_follow_fair_queue_order(spark):
    rows = [(n, "one two", None, ("books", "web")[n % 2]) for n in range(60)]
    config = MixConfig(named_weights({"books": 2, "web": 1}), budget=1.5, max_passes=2)
    mixed = (
        mix_documents(documents(spark, rows), config, position="at")
        .orderBy("at")
        .collect()
    )

    assert [row.at for row in mixed] == list(range(0, 180, 2))
    for start in range(0, 90, 3):
        assert Counter(row.source for row in mixed[start : start + 3]) == {
            "books": 2,
            "web": 1,
        }


def test_handles_edge_case_rows(odd_docs, no_docs):
    two_pass_config = MixConfig(round_robin_weights(5, 2, 1), budget=9.0, max_passes=2)
    expected = [(row[0], 2 * len((row[1] or "").split())) for row in EDGE_CASE_ROWS]
    assert values(plan_mix(odd_docs, two_pass_config), "doc_id", "taken") == sorted(
        expected, key=repr
    )

    mixed_df = mix_documents(odd_docs, two_pass_config)
    nonblank_df = odd_docs.where("length(text) > 9")
    assert mixed_df.columns == odd_docs.columns
    assert Counter(mixed_df.collect()) == Counter(nonblank_df.collect() * 2)
    assert mix_documents(no_docs, queries.DEFAULT_MIX_CONFIG).isEmpty()


def test_config_rejects_zero_max_passes():
    with pytest.raises(ValueError, match="max_passes"):
        MixConfig(round_robin_weights(1), max_passes=0)
