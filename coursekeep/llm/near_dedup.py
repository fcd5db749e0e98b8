"""Near-duplicate detection using MinHash LSH buckets with star-graph candidate edges.

1. Compute one MinHash sketch per text. Documents with identical shingle sets are collapsed into a
   single representative.
2. Compare each bucket member with the bucket's hub (its minimum doc_id), so a bucket of n documents
   yields n - 1 edges. Verify the edges on the full shingle sets and compute connected components.
3. Star edges miss similar pairs in which neither document matches the hub. For buckets that still
   span multiple components, run an exact similarity search to find edges between those components.

Shingles are only stored or shuffled for documents that share a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.llm.batches import apply_text_udf
from coursekeep.llm.components import connected_components, relabel_components
from coursekeep.llm.minhash import SHINGLES_TYPE, SKETCH_TYPE, MinHash
from coursekeep.llm.set_similarity import (
    find_cross_group_candidates,
    validate_threshold,
    verify_candidate_pairs,
)
from coursekeep.operators.joins import hinted, lookup
from coursekeep.session import materialize


def find_near_duplicates(
    docs: DataFrame, *, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster near duplicates and return doc_id, n_shingles, component_id and kept for each row.

    Two documents are connected if the Jaccard similarity of their shingles is at least
    ``threshold``. component_id is the minimum doc_id in the component, and that document is kept.

    Null texts and texts with no words never match, and long texts are not truncated. Rows with a
    null doc_id are kept and get a null component_id. Rows that share a doc_id form a single node
    and are all returned with that node's result. Other columns are ignored, and empty input
    produces empty output.
    """
    validate_threshold(threshold)
    sketched = docs.select(
        "doc_id", apply_text_udf(minhash.sketch, SKETCH_TYPE, "text").alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")

    exact_edges = _build_star_edges(
        _find_shared_buckets(valid_sketches.selectExpr("doc_id", "digest AS bucket"))
    )
    unique_sketches = valid_sketches.join(
        hinted(exact_edges.selectExpr("left_id AS doc_id")), "doc_id", "left_anti"
    )
    members = _find_shared_buckets(
        unique_sketches.select("doc_id", F.explode("bands").alias("bucket"))
    )

    shingle_sets = _build_shingle_sets(
        _filter_by_ids(docs.select("doc_id", "text"), members), minhash
    )
    edges = verify_candidate_pairs(
        _build_star_edges(members), shingle_sets, threshold
    ).select(exact_edges.columns)
    star_components = connected_components(edges.union(exact_edges))
    merged_components = connected_components(
        _find_missed_edges(members, shingle_sets, star_components, threshold)
    )

    singletons = _init_singleton_components(sketches.select("doc_id", "n_shingles"))
    return relabel_components(
        relabel_components(singletons, star_components), merged_components
    ).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.equal_null("doc_id", "component").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns unchanged."""
    dedup_results = find_near_duplicates(docs, threshold=threshold, minhash=minhash)
    duplicate_ids = materialize(dedup_results.where("NOT kept").select("doc_id"))
    return docs.join(
        hinted(duplicate_ids), docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the (doc_id, bucket) rows of multi-document buckets, adding each bucket's ``hub``."""
    id_bounds = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("top")
    )
    hubs = materialize(id_bounds.where("hub < top").drop("top"))
    return materialize(lookup(entries, hubs, ["bucket"], salt_by=["doc_id"]))


def _build_star_edges(members: DataFrame) -> DataFrame:
    edges = members.where("doc_id != hub").selectExpr(
        "doc_id AS left_id", "hub AS right_id"
    )
    return materialize(edges.distinct())


def _filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    distinct_ids = materialize(ids_df.select("doc_id").distinct())
    return df.join(hinted(distinct_ids), "doc_id", "left_semi")


def _build_shingle_sets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document's shingles as ``items``, deduplicating rows to avoid join fan-out."""
    shingles = apply_text_udf(minhash.shingles, SHINGLES_TYPE, "text")
    shingle_sets = materialize(docs.select("doc_id", shingles.alias("items")))
    duplicate_ids = shingle_sets.groupBy("doc_id").count().where("count > 1")
    return (
        shingle_sets
        if duplicate_ids.isEmpty()
        else materialize(shingle_sets.distinct())
    )


def _init_singleton_components(df: DataFrame) -> DataFrame:
    return df.withColumns({"node": F.col("doc_id"), "component": F.col("doc_id")})


def _find_missed_edges(
    members: DataFrame, shingle_sets: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between components by searching documents in multi-component buckets."""
    labelled_members = relabel_components(
        _init_singleton_components(members), components
    )
    buckets = labelled_members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("open")
    )
    unresolved = lookup(
        members, materialize(buckets.where("open")), ["bucket"], salt_by=["doc_id"]
    )
    labelled_sets = relabel_components(
        _init_singleton_components(_filter_by_ids(shingle_sets, unresolved)), components
    )
    grouped_sets = labelled_sets.select(
        "doc_id", F.col("component").alias("group"), "items"
    )
    candidates = materialize(find_cross_group_candidates(grouped_sets, threshold))
    return verify_candidate_pairs(candidates, shingle_sets, threshold).select(
        "left_group", "right_group"
    )
