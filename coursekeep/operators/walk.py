"""Traverse pagination chains from their first offset by following each page's next offset.

Traversal is inherently sequential, but links only point forward, so each chain is partitioned into
blocks of offsets. Each block computes the exit offset for every link that enters it. These
entry-to-exit shortcuts are links themselves and are traversed recursively with larger blocks. No
task holds a whole chain, and chains that fit in their first block need no shortcuts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.common import is_true, integer_divide, bind_once
from coursekeep.operators.joins import null_safe_join, union_all
from coursekeep.operators.ordering import OrderedGroups
from coursekeep.operators.pages import Attempts, get_latest_attempts, read_attempts
from coursekeep.schemas import ATTEMPT_ORDER, CHAIN_KEY, REQUEST_KEY
from coursekeep.session import materialize
from coursekeep.vendors.envelope import (
    Envelope,
    matches_any_envelope,
    dispatch_by_envelope,
)

OFFSETS_PER_BLOCK = 4096

_RESPONSE_COLUMNS = [
    *REQUEST_KEY,
    *ATTEMPT_ORDER,
    "kind",
    "started_at",
    "ingestion_date",
]
_INSPECTION_COLUMNS = ["is_json", "well_formed", "storable", "records_count"]


def first_offset(envelopes: Sequence[Envelope]) -> Column:
    """Return the starting offset of each row's pagination chain."""
    return dispatch_by_envelope(envelopes, lambda envelope: envelope.first_offset).cast(
        "bigint"
    )


def next_offset(envelopes: Sequence[Envelope]) -> Column:
    """Return the next offset derived from an inspected page alone, or null if it is malformed."""
    offset = dispatch_by_envelope(envelopes, lambda envelope: envelope.next_offset())
    return F.when(F.col("well_formed"), offset).cast("bigint")


def with_cumulative_record_count(pages: DataFrame) -> OrderedGroups:
    """Order pages within each chain and add ``received``, the inclusive running record count."""
    ordered_pages = OrderedGroups.of(pages, CHAIN_KEY, ["page_offset"])
    return ordered_pages.running_sum("received", F.col("records_count"))


@dataclass(frozen=True)
class LinkedResponses:
    """Inspected responses with their ``next_offset``, ready for traversal."""

    answers: DataFrame
    # Maximum offset of any page that links to a next page.
    farthest_link: int

    @classmethod
    def read(
        cls,
        attempts: Attempts,
        envelopes: Sequence[Envelope],
        redact: Callable[[DataFrame], DataFrame] = lambda df: df,
        /,
        **derived_columns: Column,
    ) -> LinkedResponses:
        """Parse each payload once. The accounts must have the columns from ``pages.with_runs``.

        ``redact`` may modify the derived columns before they are materialized.
        """
        envelopes_with_total = [
            envelope for envelope in envelopes if envelope.ends_at_total
        ]
        derived_columns["total"] = dispatch_by_envelope(
            envelopes_with_total, lambda envelope: envelope.declared_total()
        ).cast("bigint")
        latest_attempts = get_latest_attempts(
            redact(read_attempts(attempts, envelopes, **derived_columns))
        )
        next_offset_col = next_offset(envelopes).alias("next_offset")
        responses = materialize(
            latest_attempts.select(
                *_RESPONSE_COLUMNS,
                *_INSPECTION_COLUMNS,
                *derived_columns,
                next_offset_col,
            )
        )
        (max_link_offset,) = (
            responses.where("next_offset IS NOT NULL").agg(F.max("page_offset")).first()
        )
        if envelopes_with_total:
            reached_total = is_true(F.col("received") >= F.col("total"))
            pages_with_counts = with_cumulative_record_count(
                responses.where(matches_any_envelope(envelopes_with_total))
            ).rows
            truncated_chains = pages_with_counts.withColumn(
                "next_offset", F.when(~reached_total, F.col("next_offset"))
            )
            responses = responses.where(
                ~matches_any_envelope(envelopes_with_total)
            ).unionByName(truncated_chains.drop("received"))
        return cls(responses.drop("total"), max_link_offset or 0)

    def where(self, chain_condition: Column | str) -> LinkedResponses:
        return replace(self, answers=self.answers.where(chain_condition))

    def walk(self, start_requests: DataFrame) -> DataFrame:
        """Return one row per request reachable from the start requests, with its response if any.

        ``start_requests`` has the request columns and, optionally, the run columns. The last request
        of each chain has an ``ending``: complete, missing_page, failed_fetch or ill_formed.
        """
        links = self.answers.where("next_offset IS NOT NULL AND page_offset >= 0")
        requests = find_reachable_requests(links, start_requests, self.farthest_link)
        terminal_status = (
            F.when(F.isnull("response_id"), "missing_page")
            .when(~F.col("is_json"), "failed_fetch")
            .when(~F.col("well_formed"), "ill_formed")
            .when(F.isnull("next_offset"), "complete")
        )
        return null_safe_join(
            requests, self.answers, start_requests.columns, "left"
        ).withColumn("ending", terminal_status)


def find_reachable_requests(
    links: DataFrame,
    start_requests: DataFrame,
    max_link_offset: int,
    block_size: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Return each starting ``page_offset`` and every offset reachable from it through ``links``.

    The other columns of ``start_requests`` form the chain key. A chain may have duplicate start
    rows, but they must share one offset in the first block. Each link points from a page_offset to
    a greater next_offset.
    """
    chain_key = [column for column in start_requests.columns if column != "page_offset"]
    entry_points = start_requests
    if max_link_offset >= block_size:
        exits_block = integer_divide("next_offset", block_size) > integer_divide(
            "page_offset", block_size
        )
        cross_block_targets = links.where(exits_block).select(
            *chain_key, F.col("next_offset").alias("page_offset")
        )
        block_paths = _trace_block_paths(
            links,
            start_requests.unionByName(cross_block_targets),
            chain_key,
            block_size,
        ).select(
            *chain_key,
            F.element_at("path", 1).alias("page_offset"),
            F.element_at("path", -1).alias("next_offset"),
        )
        shortcuts = materialize(block_paths.where(exits_block))
        multi_block_starts = shortcuts.where(F.col("page_offset") < block_size).drop(
            "next_offset"
        )
        next_block_size = min(block_size * OFFSETS_PER_BLOCK, max_link_offset + 1)
        reachable_entries = find_reachable_requests(
            shortcuts, multi_block_starts, max_link_offset, next_block_size
        )
        entry_points = start_requests.unionByName(reachable_entries)
    # Skip the entry offset of later blocks: it is already the last offset of the preceding path.
    path_offsets = F.slice(
        "path", F.when(F.col("block") == 0, 1).otherwise(2), F.size("path")
    )
    block_paths = _trace_block_paths(links, entry_points, chain_key, block_size)
    return block_paths.select(*chain_key, F.explode(path_offsets).alias("page_offset"))


def _trace_block_paths(
    links: DataFrame, entry_points: DataFrame, chain_key: list[str], block_size: int
) -> DataFrame:
    """Trace each entry point's ``path`` of offsets until the links end or exit its ``block``."""
    block = integer_divide("page_offset", block_size).alias("block")
    links_and_entries = union_all(
        links.select(
            *chain_key, block, F.struct("page_offset", "next_offset").alias("link")
        ),
        entry_points.select(*chain_key, block, F.col("page_offset").alias("door")),
    )
    blocks = links_and_entries.groupBy(*chain_key, "block").agg(
        bind_once(F.sort_array(F.collect_list("link")), _contiguous_segments).alias(
            "stretches"
        ),
        F.collect_set("door").alias("doors"),
    )

    def extend_path(path: Column, segment: Column) -> Column:
        entry_position = F.array_position(
            segment["page_offset"], F.element_at(path, -1)
        ).cast("int")
        remaining_offsets = F.slice(
            segment["next_offset"], entry_position, F.size(segment)
        )
        return F.when(entry_position > 0, F.concat(path, remaining_offsets)).otherwise(
            path
        )

    paths = F.transform(
        "doors", lambda entry: F.aggregate("stretches", F.array(entry), extend_path)
    )
    return blocks.select(*chain_key, "block", F.explode(paths).alias("path"))


def _contiguous_segments(links: Column) -> Column:
    """Split sorted links wherever one doesn't point to the next. Most blocks have one segment."""

    def is_segment_end(position: Column) -> Column:
        return ~F.equal_null(
            links[position - 1]["next_offset"], F.get(links, position)["page_offset"]
        )

    def split_segments(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(links, start + 1, end - start)
        )

    return bind_once(
        F.filter(F.transform(links, lambda _, index: index + 1), is_segment_end),
        split_segments,
    )
