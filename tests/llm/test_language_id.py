"""Test language identification on unseen text. The languages defined here are synthetic."""

import zlib

import numpy as np
import pytest

from coursekeep.llm import queries
from coursekeep.llm.language_id import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
)
from tests.comparing import values
from tests.llm.corpora import documents, words

SYLLABLES = {
    "aa": "ba ke di mo su",
    "bb": "ba ke ran tel vis",
    "cc": "ran tel por lum mo",
    "dd": "xi qua zor su di",
    "ee": "ül äng öß ke ran",
    "ff": "да не мо ли за",
    "gg": "да не ку ро ві",
    "hh": "学 习 数 据 集",
}


def generate_language_text(lang, seed, word_count=30):
    return " ".join(words(word_count, seed, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return train_language_model(documents(spark, rows))


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codewords_have_min_hamming_distance_and_no_constant_bits(languages):
    codebook = codewords(languages)
    hamming_distances = (codebook.shape[1] - codebook @ codebook.T) / 2
    assert (
        hamming_distances[np.triu_indices(languages, 1)].min() >= codebook.shape[1] / 4
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_decode_corrects_bit_errors(model):
    for language, codeword in zip(model.languages, model.codewords):
        corrupted = np.where(np.arange(len(codeword)) % 8 == 0, -codeword, codeword)
        assert model.decode(corrupted, min_lead=0)[0] == language


def test_decode_weights_bits_by_reliability():
    codebook = np.array([[1.0, 1, 1], [-1, -1, -1]])
    margins = np.array([1.0, -1, -1])
    uniform_weights = np.full((2, 3), 1 / 3)
    skewed_weights = np.array([[0.8, 0.1, 0.1]] * 2)
    assert (
        LanguageModel(["x", "y"], codebook, uniform_weights, None).decode(margins, 0)[0]
        == "y"
    )
    assert (
        LanguageModel(["x", "y"], codebook, skewed_weights, None).decode(margins, 0)[0]
        == "x"
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [generate_language_text(lang, 1000).upper() for lang in SYLLABLES]
    mixed_text = (
        generate_language_text("aa", 1, 100)
        + " "
        + generate_language_text("dd", 2, 30_000)
    )
    predictions_df = identify_languages(
        documents(spark, enumerate([*texts, mixed_text])), model
    )
    expected = [(doc_id, lang, False) for doc_id, lang in enumerate([*SYLLABLES, "dd"])]
    assert values(predictions_df, "doc_id", "lang_pred", "ambiguous") == expected


def test_flags_mixed_text_as_ambiguous_near_decision_boundary(model):
    mixed_texts = (
        f"{generate_language_text('aa', 3, 500 - n)} {generate_language_text('ff', 3, n)}"
        for n in range(0, 501, 25)
    )
    langs, scores, flags = zip(
        *(model.predict(text, min_lead=0.5) for text in mixed_texts)
    )

    boundary = langs.index("ff")
    assert (langs[0], langs[-1]) == ("aa", "ff") and not flags[0] and not flags[-1]
    assert (
        flags[boundary - 1]
        and flags[boundary]
        and scores[boundary] < min(scores[0], scores[-1])
    )


def test_held_out_accuracy_on_sample_data(spark, corpus_dir, corpus):
    rows = queries.language_predictions(spark, corpus_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in corpus if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert (
        np.mean([row.lang_pred == corpus[row.doc_id].lang for row in held_out]) >= 0.98
    )
    assert len(rows) == len(corpus) and all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, input_dir):
    langs = [
        "hh" if zlib.crc32(b"%d" % n) % 5 == 0 else ("aa", "ff")[n % 2]
        for n in range(60)
    ]
    rows = [(n, generate_language_text(lang, n), lang) for n, lang in enumerate(langs)]
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    assert set(values(queries.language_predictions(spark, input_dir), "lang_pred")) == {
        "aa",
        "ff",
    }


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model):
    predictions_df = identify_languages(odd_docs, train_language_model(odd_docs))
    assert values(predictions_df, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        *((doc_id, "en", 1.0) for doc_id in (4, 5, 6, 6, 7, 7, 8, None)),
        (None, "und", 0.0),
    ]
    no_letters_df = identify_languages(
        documents(spark, [(1, "12 ?! \U0001f600")]), model
    )
    untrained_df = identify_languages(odd_docs, train_language_model(no_docs))
    assert set(values(no_letters_df.union(untrained_df), "lang_pred")) == {"und"}
    assert identify_languages(no_docs, model).isEmpty()
