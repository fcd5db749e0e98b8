"""Test the toxicity classifier chain on unseen documents. The toxic words here are made up."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursekeep.llm import queries
from coursekeep.llm.classifier_chain import (
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from coursekeep.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    text_features,
    train_toxicity_model,
)
from tests.comparing import values
from tests.llm.corpora import LONG_TEXT, documents, generate_text

LABELS_SCHEMA = "doc_id BIGINT, insult BOOLEAN, threat INT"


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, n % 4 == 0, int(n % 5 == 0)) for n in range(200)]
    doc_rows = [
        (n, generate_text(40, n) + " Zorkface" * a + " grumbash!" * b)
        for n, a, b in label_rows
    ]
    edge_case_labels = [(0, True, 1), (1, None, None), (None, True, 1), (999, True, 0)]
    labels = spark.createDataFrame(label_rows + edge_case_labels, LABELS_SCHEMA)
    return train_toxicity_model(
        documents(spark, doc_rows), labels, ["insult", "threat"]
    )


def test_detects_each_category_in_short_and_long_unseen_texts(spark, model):
    suffixes = ["", " ZORKFACE", " grumbash", " zorkfaces and grumbashing"]
    texts = [generate_text(40, 500) + suffix for suffix in suffixes] + [
        LONG_TEXT,
        LONG_TEXT + " zorkface",
    ]
    docs = documents(spark, enumerate(texts))

    scores = score_toxicity(docs, model)
    assert values(scores.where("probabilities.insult > 0.5"), "doc_id") == [1, 3, 5]
    assert values(scores.where("probabilities.threat > 0.5"), "doc_id") == [2, 3]
    assert values(scores.where("NOT toxic"), "doc_id") == [0, 4]
    assert values(drop_toxic(docs, model, reject=["threat"]), "doc_id") == [0, 1, 4, 5]


def test_large_benign_vocabulary_does_not_affect_score(model):
    rng = random.Random(2)
    text = " ".join(rng.randbytes(6).hex() for _ in range(1_000_000))
    assert model.probabilities(text) == model.probabilities("")


def test_flags_multiple_stem_matches_but_not_a_single_match(spark):
    def make_text(seed, num_variants):
        return generate_text(40, seed) + "".join(
            f" grumbash{seed}x{n}" for n in range(num_variants)
        )

    docs = documents(spark, [(n, make_text(n, n % 3)) for n in range(150)])
    labels = spark.createDataFrame(
        [(n, n % 3 == 2, 0) for n in range(150)], LABELS_SCHEMA
    )
    model = train_toxicity_model(docs, labels, ["insult"])
    predictions = [
        model.probabilities(make_text(500, count))[0] > 0.5 for count in range(4)
    ]
    assert predictions == [False, False, True, True]


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_training_does_not_collect_benign_vocabulary_to_driver(spark, model):
    rng = random.Random(3)
    texts = [
        rng.randbytes(6 * 1500).hex(" ", 6) + " zorkface" * (n % 2) for n in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    labels = spark.createDataFrame(
        [(n, n % 2 == 1, 0) for n in range(200)], LABELS_SCHEMA
    )

    trained, peak_bytes = measure_peak_memory(
        train_toxicity_model, docs, labels, model.categories
    )
    assert peak_bytes < sum(text_features(text).nbytes for text in texts) / 2
    assert trained.probabilities("zorkface")[0] > 0.5 > trained.probabilities("")[0]


def test_fit_chain_peak_memory_is_under_three_times_input_size():
    examples = [np.arange(1000 * (n % 2), dtype=np.int32) for n in range(2000)]
    labels = np.arange(2000.0)[:, None] % 2

    chain, peak_bytes = measure_peak_memory(fit_chain, examples, labels, 3)
    assert peak_bytes < 3 * sum(example.nbytes for example in examples)
    assert (
        predict_chain(chain, examples[1])[0]
        > 0.5
        > predict_chain(chain, examples[0])[0]
    )


def test_feature_screening_in_spark_matches_fit_on_all_features(spark):
    def make_text(insult, threat):
        # Keep the signal weak so that many features are significant in only some folds.
        word_probs = [
            0.2 + 0.15 * bool((insult, threat)[n % 2]) for n in range(len(words))
        ]
        return " ".join(
            word for word, prob in zip(words, word_probs) if rng.random() < prob
        )

    rng = random.Random(4)
    words = [rng.randbytes(2).hex() for _ in range(80)]
    label_rows = [
        (n, None if n % 11 == 0 else n % 2 == 0, int(n % 5 < 2)) for n in range(400)
    ]
    texts = [make_text(insult, threat) for _, insult, threat in label_rows]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    trained = train_toxicity_model(
        documents(spark, enumerate(texts)), labels, ["insult", "threat"]
    )

    label_array = F.array(
        F.col("insult").cast("double"), F.col("threat").cast("double")
    )
    shuffled = labels.orderBy(F.xxhash64(label_array, "doc_id")).collect()
    examples = [text_features(texts[row.doc_id]) for row in shuffled]
    expected_chain = fit_chain(
        examples, np.array([row[1:] for row in shuffled], float), folds=3
    )
    for actual, expected in zip(trained.chain, expected_chain, strict=True):
        assert expected.features.size and np.array_equal(
            actual.features, expected.features
        )
        assert np.array_equal(actual.weights, expected.weights)
        assert np.array_equal(actual.context_weights, expected.context_weights)


def test_later_classifier_uses_earlier_predictions():
    # Ten words indicate the first category. The second category's label is missing for five of them.
    examples = [np.array([n % 20]) for n in range(600)]
    labels = np.array([(n < 10, np.nan if 5 <= n < 10 else n < 5) for (n,) in examples])
    unseen_word = np.array([7])
    assert predict_chain(fit_chain(examples, labels, folds=3), unseen_word)[1] > 0.5
    assert (
        predict_chain(fit_chain(examples, labels[:, 1:], folds=3), unseen_word)[0] < 0.5
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    rng = random.Random(1)
    examples = [np.array(sorted(rng.sample(range(30), 5))) for _ in range(300)]
    labels = np.array([float(0 in example) for example in examples])
    flipped = np.where(np.arange(300) % 3 == 0, 1 - labels, labels)

    before, after = (
        predict_out_of_fold(examples, np.ones((300, 1)), y, 3)
        for y in (labels, flipped)
    )
    assert ((before > 0.5) == labels).all()
    assert (before[::3] == after[::3]).all() and (before[1::3] != after[1::3]).any()


def test_holdout_precision_and_recall_on_sample(spark, data_dir, input_dir):
    sample_dir = data_dir / "sf0.1"
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    labels.where("doc_id % 4 > 0").write.parquet(f"{input_dir}/labels.parquet")
    model = queries.train_toxicity_model_from_labels(spark, docs, input_dir)

    true_labels = dict(values(labels.where("doc_id % 4 = 0"), "doc_id", "toxic"))
    scores = score_toxicity(
        docs.where("doc_id % 4 = 0"), model, reject=queries.REJECTED
    )
    flagged = [
        true_labels[n]
        for n in values(scores.where("toxic"), "doc_id")
        if n in true_labels
    ]
    assert sum(flagged) >= 0.95 * len(flagged) and sum(flagged) >= 0.88 * sum(
        true_labels.values()
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, model):
    assert (
        values(score_toxicity(odd_docs, model), "toxic") == [False] * odd_docs.count()
    )
    filtered_docs = drop_toxic(odd_docs, model)
    assert (
        filtered_docs.columns == odd_docs.columns
        and odd_docs.exceptAll(filtered_docs).isEmpty()
    )
    assert score_toxicity(no_docs, model).isEmpty()

    labels = spark.createDataFrame(
        [(n, False, None) for n in (1, 2, 6, 7, 8, None)], LABELS_SCHEMA
    )
    for docs in (odd_docs, no_docs):
        no_positives_model = train_toxicity_model(docs, labels, ["insult", "threat"])
        assert max(values(score_toxicity(odd_docs, no_positives_model), "score")) < 1e-6
