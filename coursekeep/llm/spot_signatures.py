"""Document fingerprinting with spot signatures, using only built-in DataFrame functions.

Stop words are frequent in prose and rare in menus and adverts. Each one anchors a signature made
of the stop word and a chain of the content words that follow it. A fingerprint is the set of a
text's signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursekeep.functions.common import bind_once
from coursekeep.functions.text import or_empty
from coursekeep.llm import set_similarity
from coursekeep.llm.ranges import count_below
from coursekeep.operators.joins import lookup
from coursekeep.operators.ordering import keep_first
from coursekeep.session import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Articles, auxiliaries, conjunctions and prepositions of English, French, German and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be been by can did do does for from had has have in is it of on that the
    there this to was were will with
    au avec dans de des du en est et la le les par pas pour que qui sont sur un une
    als auf das dem den der die ein eine für ist mit nicht sich sind und von zu
    al con del el es las los no para por se su una y
    """.split())


@dataclass(frozen=True)
class SpotSignatures:
    """Extracts and compares spot signatures.

    A chain takes every ``distance``-th content word after an anchor, up to ``chain_length`` words.
    Two fingerprints match if their Jaccard similarity is at least ``threshold``.
    """

    anchors: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1
    threshold: float = 0.44

    def __post_init__(self) -> None:
        set_similarity.validate_threshold(self.threshold)
        if self.chain_length < 1 or self.distance < 1:
            raise ValueError("chain_length and distance must be at least 1")

    def of(self, text: Column | str) -> Column:
        """Return the full text's sorted set of 64-bit signatures, ignoring case and punctuation.

        Each occurrence of a chain gets its own signature, so sets compare like multisets. If no
        anchor starts a chain, as in a list or an unsupported language, every word gets a signature
        instead. Null texts and texts without words have no signatures.
        """
        words = F.regexp_extract_all(F.lower(or_empty(text)), F.lit(WORD_PATTERN), 0)
        return F.sort_array(
            bind_once(
                F.sort_array(bind_once(words, self._signatures)), _rehash_duplicates
            )
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the Jaccard similarity, or 0 if the fingerprint sizes rule out the threshold."""
        return set_similarity.pruned_jaccard(left, right, self.threshold)

    def _signatures(self, words: Column) -> Column:
        def build_anchored_signatures(content_words: Column) -> Column:
            def index_if_anchor(word: Column, index: Column) -> Column:
                return F.when(word.isin(*self.anchors), index)

            def build_signature(index: Column, anchors_before: Column) -> Column:
                start = index - anchors_before + self.distance - 1
                return F.when(
                    start < F.size(content_words),
                    self._chain(words[index], content_words, start),
                )

            anchor_indices = F.array_compact(F.transform(words, index_if_anchor))
            return F.array_compact(F.transform(anchor_indices, build_signature))

        anchored = bind_once(
            F.filter(words, lambda word: ~word.isin(*self.anchors)),
            build_anchored_signatures,
        )
        fallback = F.transform(
            words, lambda word, index: self._chain(word, words, index + 1)
        )
        return bind_once(
            anchored, lambda sigs: F.when(F.size(sigs) > 0, sigs).otherwise(fallback)
        )

    def _chain(self, anchor: Column, words: Column, start: Column) -> Column:
        """Hash an anchor with its chain, which may be truncated at the end of the text."""
        chain_words = (
            F.get(words, start + i * self.distance) for i in range(self.chain_length)
        )
        return F.xxhash64(anchor, *chain_words)


def _rehash_duplicates(ascending: Column) -> Column:
    """Rehash each duplicate in a sorted array of hashes with its occurrence number."""

    def rehash_if_duplicate(value: Column, index: Column) -> Column:
        rehashed = F.xxhash64(value, index - count_below(ascending, value))
        return F.when(F.get(ascending, index - 1) == value, rehashed).otherwise(value)

    return F.transform(ascending, rehash_if_duplicate)


def digest(signatures: Column | str) -> Column:
    """Hash a set of signatures to a deterministic 32-character hex digest."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), signatures)), 16, "0") for seed in (1, 2)
    )
    return F.lower(F.concat(*halves))


def fingerprint_documents(
    docs: DataFrame, spot_sigs: SpotSignatures = SpotSignatures()
) -> DataFrame:
    """Return each row's doc_id, signatures and fingerprint (their digest), without a shuffle.

    Null and empty texts get the fingerprint of an empty set, and long texts are not truncated.
    Duplicate rows and rows with a null doc_id are preserved. Other columns are ignored, and empty
    input produces empty output.
    """
    signatures_df = docs.select("doc_id", spot_sigs.of("text").alias("signatures"))
    return signatures_df.withColumn("fingerprint", digest("signatures"))


def match_documents(
    docs: DataFrame, spot_sigs: SpotSignatures = SpotSignatures()
) -> tuple[DataFrame, DataFrame]:
    """Group documents into classes by fingerprint and find all near-duplicate pairs of classes.

    Returns (doc_id, class_id) for each row, where class_id is the smallest doc_id in the class, and
    (left_id, right_id, similarity) for each pair, with the smaller class_id first. A class with
    only null doc_ids has a null class_id and no pairs. Other edge cases are handled as in
    ``fingerprint_documents``.
    """
    fingerprints = materialize(fingerprint_documents(docs, spot_sigs))
    representatives = materialize(
        keep_first(fingerprints.dropna(subset="doc_id"), ["fingerprint"], ["doc_id"])
    )
    class_ids = representatives.select("fingerprint", F.col("doc_id").alias("class_id"))
    members = fingerprints.select("doc_id", "fingerprint")
    members = lookup(
        members, class_ids, ["fingerprint"], salt_by=["doc_id"], how="left"
    )

    signature_sets = representatives.selectExpr(
        "doc_id", "doc_id AS `group`", "signatures AS items"
    )
    candidates = set_similarity.find_cross_group_candidates(
        signature_sets, spot_sigs.threshold
    ).select(
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
    )
    matches = set_similarity.verify_candidate_pairs(
        materialize(candidates), signature_sets, spot_sigs.threshold
    )
    return members.select("doc_id", "class_id"), matches.select(
        "left_id", "right_id", "similarity"
    )
