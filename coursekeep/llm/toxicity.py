"""Toxicity filtering with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in order, each from the words of the text and the probabilities of the
preceding categories. Features are binary (word presence), so a short toxic passage has the same
weight in a long text as it does on its own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursekeep.llm.batches import Batches, map_batches, apply_text_udf
from coursekeep.llm.classifier_chain import (
    FeatureIndex,
    LinearModel,
    fit_chain,
    passes_any_screening,
    predict_chain,
)
from coursekeep.llm.sampling import balanced_sample
from coursekeep.session import materialize, short_lived_steps

# Word prefixes are also features, so that unseen inflections are recognised.
STEM_LENGTHS = range(3, 8)

_WORD_OR_SYMBOL = re.compile(r"\w+|[^\w\s]")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXAMPLE_SCHEMA = "number INT, flags ARRAY<DOUBLE>, features ARRAY<INT>"


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one linear model per category, in prediction order."""

    categories: tuple[str, ...]
    chain: list[LinearModel]

    def probabilities(self, text: str) -> list[float]:
        return predict_chain(self.chain, text_features(text))


def text_features(text: str) -> np.ndarray:
    """Return the distinct hashes of the full text's case-folded words, stems and symbols.

    A stem shared by several words adds an extra feature, which distinguishes a series of related
    insults from one harmless word with the same prefix. Hashes are not bucketed, because some word
    in a long text would then be likely to collide with a toxic one.
    """
    words = list(set(_WORD_OR_SYMBOL.findall(" ".join(set(text.casefold().split())))))
    hashes = [
        np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32, len(words))
    ]
    max_stem_length = max(STEM_LENGTHS)
    code_points = (
        np.array(words, f"U{max_stem_length}")
        .view(np.uint32)
        .reshape(len(words), max_stem_length)
    )
    stem_hashes = np.zeros(len(words), np.uint32)
    for length, code_point in enumerate(code_points.T, start=1):
        stem_hashes = (stem_hashes ^ stem_hashes >> 15 ^ code_point) * _HASH_MULTIPLIER
        if length in STEM_LENGTHS:
            hashes.append(stem_hashes[code_point > 0])
    # The lowest bit marks duplicate occurrences of a hash.
    features = np.sort(np.concatenate(hashes).view(np.int32) & ~1)
    features[1:] |= features[1:] == features[:-1]
    return np.concatenate([features[:1], features[1:][features[1:] != features[:-1]]])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    sample_rows: int = 10_000,
    folds: int = 3,
) -> ToxicityModel:
    """Fit a classifier chain on a label-balanced sample of at most ``sample_rows`` documents.

    ``labels`` has doc_id and a boolean or 0/1 column per category. A null label means unknown, so
    that row only trains the other categories. Labels without a matching document are ignored, and
    duplicate rows count once. A category with no positive examples gets a probability near 0.

    Features are counted and screened in Spark; only the selected ones are collected to the driver.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs a category and at least two folds")
    label_vector = F.array(
        *(F.col(name).cast("boolean").cast("double") for name in categories)
    )
    targets_df = labels.select("doc_id", label_vector.alias("flags"))
    with short_lived_steps(docs.sparkSession):
        examples_df = _build_training_examples(
            docs, balanced_sample(targets_df, ["flags"], sample_rows)
        )
        feature_filter = partial(
            _filter_features, _select_features(examples_df, len(categories), folds)
        )
        sample = map_batches(examples_df, feature_filter, _EXAMPLE_SCHEMA).toArrow()
    order = np.argsort(sample["number"].to_numpy())
    examples = [sample["features"][row].values.to_numpy() for row in order]
    targets = np.array(sample["flags"].to_pylist(), float).reshape(-1, len(categories))[
        order
    ]
    return ToxicityModel(tuple(categories), fit_chain(examples, targets, folds))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's doc_id, toxic flag, score and per-category probabilities.

    The score is the highest probability among the ``reject`` categories (all by default). A
    document is toxic if its score is at least ``threshold``.

    Null texts are scored as empty, and long texts are not truncated. Duplicate rows and rows with a
    null doc_id are preserved. Other columns are ignored, and empty input produces empty output.
    """
    predictions = docs.select(
        "doc_id", _predict_probabilities(model).alias("probabilities")
    )
    score = _max_probability(F.col("probabilities"), reject or model.categories)
    is_toxic = (score >= threshold).alias("toxic")
    return predictions.select("doc_id", is_toxic, score.alias("score"), "probabilities")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would flag as toxic, leaving all columns unchanged."""
    return docs.where(
        _max_probability(_predict_probabilities(model), reject or model.categories)
        < threshold
    )


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return each sampled document's labels, features and row ``number`` in pseudorandom order."""
    key_cols = ["lot", "flags"]
    features = apply_text_udf(text_features, pa.list_(pa.int32()), "text").alias(
        "features"
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("flags", "doc_id").alias("lot"), "flags", features)
        .groupBy(key_cols)
        .agg(F.max("features").alias("features"))
    )
    # The unpartitioned window runs in one task, but handles at most one key per sampled document.
    row_numbers = examples.select(
        *key_cols, (F.row_number().over(Window.orderBy(key_cols)) - 1).alias("number")
    )
    numbered = examples.join(F.broadcast(materialize(row_numbers)), key_cols)
    return numbered.select("number", "flags", "features")


def _select_features(examples: DataFrame, categories: int, folds: int) -> np.ndarray:
    """Return the sorted features that pass screening for any model in the chain or its folds."""
    shape = categories, folds, 2
    count_exprs = [
        F.count_if(
            (F.col("flags")[category] == label) & (F.col("number") % folds == fold)
        )
        for category, fold, label in np.ndindex(shape)
    ]
    label_counts = F.array(count_exprs).alias("tally")
    totals = np.reshape(examples.agg(label_counts).first()[0], shape)
    feature_counts = (
        examples.withColumn("feature", F.explode("features"))
        .groupBy("feature")
        .agg(label_counts)
    )
    selected_features = map_batches(
        feature_counts, partial(_screen_feature_batches, totals), "feature INT"
    )
    return np.sort(selected_features.toArrow()["feature"].to_numpy())


def _screen_feature_batches(totals: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        counts = batch["tally"].flatten().to_numpy().reshape(-1, *totals.shape)
        yield batch.select(["feature"]).filter(
            passes_any_screening(np.moveaxis(counts, 0, -1), totals)
        )


def _filter_features(features: np.ndarray, batches: Batches) -> Batches:
    index = FeatureIndex(features)
    for batch in batches:
        filtered = [
            features[index.places(doc_features.values.to_numpy())]
            for doc_features in batch["features"]
        ]
        other_columns = batch.drop_columns("features")
        yield other_columns.append_column(
            "features", pa.array(filtered, pa.list_(pa.int32()))
        )


def _predict_probabilities(model: ToxicityModel) -> Column:
    return_type = pa.struct(dict.fromkeys(model.categories, pa.float64()))
    return apply_text_udf(
        lambda text: tuple(model.probabilities(text)), return_type, "text"
    )


def _max_probability(probabilities: Column, categories: Sequence[str]) -> Column:
    return F.array_max(F.array(*(probabilities[name] for name in categories)))
