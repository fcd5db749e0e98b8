"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
its source's cumulative word count, including that document, divided by the source's target. Queues
are merged by finish time and truncated at the budget, so every segment of the mix contains the
sources in their target proportions. Only ids and sizes are sorted, never texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.text import or_empty
from coursekeep.llm.ranges import complex_literal, with_running_totals
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import deduplicate_by_id
from coursekeep.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.try_element_at(
            complex_literal(dict(weights), "MAP<STRING, DOUBLE>"), "source"
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(default_weight)))

    return add_weights


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_running_totals(
            sources, [F.asc_nulls_last("source")], {"number": F.lit(1)}
        )
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        weight = F.get(complex_literal(weights, "ARRAY<DOUBLE>"), weight_index)
        return numbered.withColumn("weight", weight).drop("number")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, split across sources by weight.

    Each source is limited to ``max_passes`` passes, and any shortfall is redistributed to the
    others by weight. The same ``seed`` produces the same mix regardless of input partitioning.
    """

    weights: Weights
    budget: float = 1.0
    max_passes: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_passes < 1:
            raise ValueError(
                "The budget can't be negative, and max_passes must be at least 1"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, source and positions for each row.

    Sizes are word counts. ``positions`` lists the word offset of each occurrence of the document
    in the mix, and ``taken`` is their total word count. Each source falls short of its target by
    less than one document, and the leftover budget is also allocated fairly.

    Null text has zero words. Documents with no words or without a positive source weight are never
    selected. Null sources form one source. Documents are never truncated. Ties in finish time break
    by doc_id. Duplicate rows and rows with a null doc_id each count as a separate document. Other
    columns are ignored, and empty input produces empty output.
    """
    return _build_plan(docs, config).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "document.source",
        "positions",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, *, position: str | None = None
) -> DataFrame:
    """Return each row, with its columns unchanged, as many times as ``plan_mix`` selects it.

    If ``position`` is set, that column holds the row's word offset in the mix, and sorting by it
    gives the fair queueing order. Rows with the same doc_id, source and text are duplicates, and
    an arbitrary one of them represents the group.
    """
    occurrences = _build_plan(docs, config).select(
        "document", F.explode("positions").alias("position")
    )
    rows = docs.select(_document_key().alias("document"), F.struct("*").alias("row"))
    mixed = deduplicate_by_id(rows, "document").join(occurrences, "document")
    if position is not None:
        mixed = mixed.withColumn(
            "row", F.col("row").withField(f"`{position}`", F.col("position"))
        )
    return mixed.select("row.*")


def _document_key() -> Column:
    """Build the composite document key. Wrapping the fields in a struct makes joins null-safe."""
    return F.struct(
        "doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text")
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(or_empty("text"), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialize(
        docs.groupBy(_document_key().alias("document"), word_count.alias("size"))
        .count()
        .select(
            "document", "size", F.explode(F.sequence(F.lit(1), "count")).alias("twin")
        )
    )
    sources = materialize(
        doc_sizes.groupBy("document.source").agg(F.sum("size").alias("source_size"))
    )
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _compute_source_targets(
        materialize(config.weights(sources)), budget, config.max_passes
    )

    queued = doc_sizes.withColumn("queue", F.struct("document.source"))
    queued = lookup(queued, targets, ["queue"], salt_by=["document", "twin"])
    scheduled = _schedule_passes(queued, config.seed).where(
        F.col("mix_words") <= budget
    )
    positions = scheduled.groupBy("document", "twin").agg(
        F.sort_array(F.collect_list(F.col("mix_words") - F.col("size"))).alias(
            "positions"
        )
    )
    plan = queued.join(positions, ["document", "twin"], "left")
    return plan.withColumn("positions", F.coalesce("positions", F.array()))


def _compute_source_targets(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Compute each source's target by water-filling: min(capacity, weight * common level).

    Sources are exhausted in order of capacity / weight. Each source gives a candidate level by
    assuming that only the sources before it are exhausted and the rest share the remaining budget.
    The highest candidate is the level that uses the full budget.
    """
    capacity = F.col("source_size") * max_passes
    weight = F.greatest("weight", F.lit(0.0))
    weighted = sources.where(weight > 0).withColumn("lasts", capacity / weight)
    total_capacity = weighted.agg(F.sum(capacity)).first()[0] or 0
    suffix_sums = with_running_totals(
        weighted,
        [F.desc("lasts"), "source"],
        {"rest_supply": capacity, "rest_weight": weight},
    )
    remaining_budget = budget - (total_capacity - F.col("rest_supply"))
    level = (
        suffix_sums.agg(F.max(remaining_budget / F.col("rest_weight"))).first()[0]
        or 0.0
    )
    target = F.least(capacity.cast("double"), weight * level).alias("target")
    return materialize(
        sources.select(F.struct("source").alias("queue"), "source_size", target)
    )


def _schedule_passes(queued: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and pass, with cumulative ``mix_words`` in finish time order."""
    n_passes = F.ceil(F.col("target") / F.col("source_size"))
    entries = (
        queued.where("size > 0 AND target > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), n_passes)))
        .withColumn("lot", F.xxhash64(F.lit(seed), "pass", "twin", "document"))
    )
    shuffled = with_running_totals(
        entries,
        ["pass", "lot", "document", "twin"],
        {"queue_words": F.col("size")},
        ["queue"],
    )
    finish_time = (F.col("queue_words") / F.col("target")).alias("finish")
    schedule = shuffled.select("document", "twin", "size", finish_time)
    return with_running_totals(
        schedule, ["finish", "document"], {"mix_words": F.col("size")}
    )
