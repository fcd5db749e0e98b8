"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages but the last preserve the input columns, including extra columns of any name. Every stage
processes text without truncation, treats null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursekeep.llm import queries
from coursekeep.llm.exact_dedup import drop_exact_duplicates
from coursekeep.llm.mixing import mix_documents
from coursekeep.llm.near_dedup import drop_near_duplicates
from coursekeep.llm.sentence_pieces import encode_documents
from coursekeep.llm.toxicity import drop_toxic
from coursekeep.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on the labelled subset.

    Rows are scored on text alone, so nulls and duplicates need no special handling. A probability
    of 0.5 or more rejects a row. If there are no toxic examples, all documents are kept.
    """
    model = queries.train_toxicity_model_from_labels(spark, docs, sf_dir)
    return drop_toxic(docs, model, reject=queries.REJECTED)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then lowest doc_id.

    Null and blank texts form one group. Identical rows are reduced to one; null doc_ids sort last.
    """
    return drop_exact_duplicates(docs, prefer_longest=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity on five-word shingles).

    Rows with no words or a null doc_id are always kept. Rows that share a doc_id are kept or
    dropped together.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the default mix config.

    Rows with no words are never sampled, and null sources form a single source. Ties are broken by
    doc_id. Duplicate rows and rows with a null doc_id each count as a separate document.
    """
    return mix_documents(docs, queries.DEFAULT_MIX_CONFIG)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, ids, n_tokens and whether the text round-trips.

    Empty text yields no ids. Duplicate rows and rows with a null doc_id are encoded as usual.
    """
    return encode_documents(
        docs, queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("sentence_pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing the output of each stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
