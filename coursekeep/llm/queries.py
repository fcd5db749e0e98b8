"""Queries that run the operators with preset parameters on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursekeep.llm.exact_dedup import find_exact_duplicates
from coursekeep.llm.html_extraction import extract_pages
from coursekeep.llm.language_id import identify_languages, train_language_model
from coursekeep.llm.mixing import MixConfig, round_robin_weights, plan_mix
from coursekeep.llm.near_dedup import find_near_duplicates
from coursekeep.llm.sentence_pieces import encode_documents
from coursekeep.llm.token_files import read_token_files, write_token_files
from coursekeep.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from coursekeep.session import new_scratch_path
from coursekeep.sources.file_system import FileSystem

DEFAULT_MIX_CONFIG = MixConfig(round_robin_weights(5, 2, 1), budget=1.5, max_passes=2)
# Spam is predicted first, as a feature for later classifiers; it doesn't cause rejection by itself.
CHAIN, REJECTED = ("spam", "toxic"), ("toxic",)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name the folder of tokenizer files, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def get_equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query, used to validate its output."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def train_toxicity_model_from_labels(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> ToxicityModel:
    """Train a classifier chain for ``CHAIN`` on the labels table, treating quality 0 as spam."""
    labels = read_table(spark, input_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    return train_toxicity_model(docs, labels, CHAIN)


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language; held_out flags the 20% split excluded from training."""
    docs = read_table(spark, input_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity using a classifier chain trained on the labelled subset."""
    docs = read_table(spark, input_dir, "documents")
    model = train_toxicity_model_from_labels(spark, docs, input_dir)
    scores = score_toxicity(docs, model, reject=REJECTED)
    return scores.selectExpr(
        "doc_id", "toxic", "score", "probabilities.spam AS spam_score"
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicates, marking the longest in each group as kept (the first on ties)."""
    return find_exact_duplicates(
        read_table(spark, input_dir, "documents"), prefer_longest=True
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan each document's word allocation and position using ``DEFAULT_MIX_CONFIG``."""
    return plan_mix(read_table(spark, input_dir, "documents"), DEFAULT_MIX_CONFIG)


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component at a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, input_dir, "documents"), threshold=0.85
    )


def piece_ids(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to its text."""
    model_file = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return encode_documents(read_table(spark, input_dir, "documents"), model_file)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_pages(read_table(spark, input_dir, "pages"))


def token_file_contents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to temporary token files and read back the per-document metadata."""
    docs = read_table(spark, input_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=END_ID,
    )
    FileSystem(spark, output_dir).delete_on_exit(output_dir)
    return read_token_files(spark, output_dir, with_ids=False)
