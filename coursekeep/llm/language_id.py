"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. Each bit is predicted by a binary naive Bayes classifier over hashed
byte n-grams, and a text is assigned the language with the nearest codeword, which tolerates a few
bit errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): for each language, a bit
is weighted by its classifier's accuracy on that language's training texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursekeep.llm.batches import Batches, map_batches, apply_text_udf, sanitize_utf8
from coursekeep.llm.sampling import balanced_sample
from coursekeep.session import materialize

UNDETERMINED = "und"
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)
BUCKET_BITS = 17
# Additive smoothing: the minimum relative frequency assumed for any n-gram in a language.
SMOOTHING = 1e-6
# The n-gram count at which a text gets half the margin of a comparable long text.
HALF_EVIDENCE = 30
# Softmax temperature: this much extra distance makes a codeword less likely by a factor of e.
DISTANCE_SCALE = 0.2
CHUNK_BYTES = 1 << 16

# Bit masks that select the first one to four bytes of a little-endian word.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_BLANK_ASCII_NON_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One linear classifier per bit, plus a codeword and bit weights for each language."""

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    gram_weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each classifier's margin on the full text, clipped to [-1, 1]."""
        total = np.zeros(self.codewords.shape[1])
        count = 0
        for ngrams in _hash_ngrams(text):
            total += np.ones(len(ngrams), np.float32) @ self.gram_weights.take(
                ngrams, axis=0
            )
            count += len(ngrams)
        return np.clip(total / (count + HALF_EVIDENCE), -1, 1)

    def decode(self, margins: np.ndarray, min_lead: float) -> tuple[str, float, bool]:
        """Return the nearest language, its probability and whether the match is ambiguous."""
        distances = (self.bit_weights * np.exp(-self.codewords * margins)).sum(axis=1)
        odds = np.exp(-distances / DISTANCE_SCALE)
        n_close = np.count_nonzero(distances <= distances.min() * (1 + min_lead))
        return (
            self.languages[distances.argmin()],
            float(odds.max() / odds.sum()),
            bool(n_close > 1),
        )

    def predict(self, text: str, min_lead: float) -> tuple[str, float, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        return self.decode(self.margins(text), min_lead)


def train_language_model(
    docs: DataFrame, *, sample_rows: int = 20_000
) -> LanguageModel:
    """Train on the full texts of at most ``sample_rows`` ids, balanced across languages.

    Rows with a null doc_id or lang, or with no letters, are skipped, and duplicate texts count
    once. Executors count the n-grams; only one count per language and hash bucket is collected.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitize_utf8("text").alias("text")
    )
    labelled = labelled.dropna(subset=["doc_id", "lang"])
    sampled_ids = balanced_sample(
        labelled.select("doc_id", "lang"), ["lang"], sample_rows
    )
    texts = labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"], "left_semi")
    sample = materialize(
        texts.where(F.col("text").rlike(r"\p{L}")).drop("doc_id").distinct()
    )

    counts = map_batches(
        sample, _count_ngrams, "lang STRING, gram BIGINT, count BIGINT"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    freqs = np.zeros((len(languages), 1 << BUCKET_BITS))
    freqs[lang_indices, counts["gram"].to_numpy()] = counts["count"].to_numpy()
    freqs /= freqs.sum(axis=1, keepdims=True)

    codebook = codewords(len(languages))
    model = LanguageModel(
        languages,
        codebook,
        np.ones_like(codebook),
        _fit_bit_classifiers(freqs, codebook),
    )
    return (
        replace(model, bit_weights=_compute_bit_weights(model, sample))
        if codebook.size
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.5
) -> DataFrame:
    """Return doc_id, lang_pred, a score from 0 to 1 and an ambiguous flag for each row.

    A prediction depends only on the text, which is never truncated. It is ambiguous if a second
    codeword is within ``1 + min_lead`` times the smallest distance. Ties break by language name.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Duplicate rows and rows with a null doc_id are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    prediction = apply_text_udf(
        lambda text: model.predict(text, min_lead), PREDICTION_TYPE, "text"
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def codewords(n_languages: int) -> np.ndarray:
    """Build a codebook of well-separated +1/-1 codewords, one row per language.

    Up to six languages use an exhaustive code, with one bit per binary partition. Larger sets use
    the best of several random codes of 10 log2(n) bits (Allwein, Schapire and Singer, 2000).
    """
    if n_languages <= 6:
        partition_masks = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 1.0 - 2 * (partition_masks >> np.arange(n_languages)[:, None] & 1)
    n_bits = math.ceil(10 * math.log2(n_languages))
    rng = np.random.default_rng(0)
    balanced_columns = np.tile(1.0 - 2 * (np.arange(n_languages)[:, None] % 2), n_bits)
    candidates = (rng.permuted(balanced_columns, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda codebook: np.triu(codebook @ codebook.T + n_bits, 1).max(),
    )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield hash buckets for all 1- to 4-byte n-grams of the lowercased words, in chunks."""
    words = text.lower().encode().translate(_BLANK_ASCII_NON_LETTERS).split()
    padded = b" " + b" ".join(words) + b"   "
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    for start in range(0, len(windows), CHUNK_BYTES):
        ngrams = windows[start : start + CHUNK_BYTES].copy() & _NGRAM_MASKS
        yield ngrams.ravel() * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)


def _count_ngrams(batches: Batches) -> Batches:
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if lang not in counts_by_lang:
                counts_by_lang[lang] = np.zeros(1 << BUCKET_BITS, np.int64)
            for ngrams in _hash_ngrams(text.as_py()):
                np.add.at(counts_by_lang[lang], ngrams, 1)
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": [lang] * len(seen), "gram": seen, "count": counts[seen]}
        )


def _fit_bit_classifiers(freqs: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute n-gram log odds for each bit, scaled so that the closest languages score 1 and -1."""
    weights = np.zeros((freqs.shape[1], codebook.shape[1]), np.float32)
    for bit, is_positive in enumerate(codebook.T > 0):
        p_pos, p_neg = (
            freqs[mask].mean(axis=0) + SMOOTHING for mask in (is_positive, ~is_positive)
        )
        log_odds = np.log(p_pos / p_neg)
        expected = freqs @ log_odds
        min_pos = expected[is_positive].min()
        max_neg = expected[~is_positive].max()
        weights[:, bit] = (2 * log_odds - min_pos - max_neg) / max(
            min_pos - max_neg, 0.01
        )
    return weights


def _compute_bit_weights(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Compute each classifier's accuracy on each language, normalised to sum to 1 per language."""
    margins = apply_text_udf(model.margins, pa.list_(pa.float64()), "text")
    rates_df = (
        sample.select("lang", F.posexplode(margins).alias("bit", "margin"))
        .groupBy("lang", "bit")
        .agg(((F.count_if(F.col("margin") > 0) + 1) / (F.count("*") + 2)).alias("ones"))
    )
    positive_rates = np.zeros_like(model.codewords)
    for lang, bit, rate in rates_df.collect():
        positive_rates[model.languages.index(lang), bit] = rate
    accuracy = np.where(model.codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)
