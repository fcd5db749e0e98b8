"""Test streaming Viterbi tokenization with sentencepiece, exhaustive search and round trips."""

import struct
from itertools import chain, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from coursekeep.llm import queries
from coursekeep.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
)
from coursekeep.llm.viterbi import MergeViterbi, UnigramViterbi
from tests.comparing import values
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.llm.plans import get_query_plan

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
TEXTS = st.text() | st.text("   \n\tetainsrhTH.,-=é学▁\U0001f9ea0", max_size=120)
SHORT_PIECES = [
    "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
]
VOCABULARIES = st.dictionaries(st.sampled_from(SHORT_PIECES), st.integers(-9, -1)).map(
    lambda scores: {"a": -5, "b": -6} | scores
)


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def codec(model_file):
    return SentencePieceCodec(model_file.read_bytes())


def segment_text(viterbi, text):
    return list(chain.from_iterable(viterbi.commits(text)))


def build_unigram_model(scores):
    """Serialize a unigram model with the given piece scores and identity normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    normal_pieces = (encode_piece(text, score, 1) for text, score in scores.items())
    return b"".join(
        [
            encode_piece("<unk>", 0, 2),
            *normal_pieces,
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


@HYPOTHESIS_SETTINGS
@given(VOCABULARIES, st.text("ab", max_size=40))
def test_unigram_viterbi_finds_highest_scoring_segmentation(scores, text):
    best_scores = [0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[end - len(p)] + scores[p]
                for p in scores
                if text[:end].endswith(p)
            )
        )
    pieces = segment_text(UnigramViterbi(scores), text)
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_scores[-1]


@HYPOTHESIS_SETTINGS
@given(VOCABULARIES, st.text("ab", max_size=40))
def test_merge_viterbi_matches_greedy_bpe(scores, text):
    symbols = list(text)
    while merges := [
        (-scores[pair], index)
        for index, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
        if pair in scores
    ]:
        _, index = min(merges)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert segment_text(MergeViterbi(scores), text) == symbols


def test_commits_pieces_within_bounded_window_without_spaces(codec):
    chunks = list(codec.search.commits(LONG_TEXT[:50_000].replace(" ", "")))
    assert max(len("".join(chunk)) for chunk in chunks) <= 3 * codec.search.longest


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, max_size=4))
def test_codec_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@HYPOTHESIS_SETTINGS
@given(st.text("ab ", max_size=60))
def test_unigram_model_with_cross_word_pieces_matches_sentencepiece(text):
    pieces = {"a": -3, "b": -3.5, "▁": -2, "ab": -4, "▁a": -4.25, "b▁a": -5, "aaa": -7}
    model = build_unigram_model(pieces)
    (ids,) = SentencePieceCodec(model).encode(pa.array([text])).to_pylist()
    assert ids == SentencePieceProcessor(model_proto=model).encode(text)


def test_sample_token_ids_match_sentencepiece_without_shuffle(
    spark, corpus_dir, corpus, library
):
    encoded_df = queries.piece_ids(spark, corpus_dir)
    assert "Exchange" not in get_query_plan(encoded_df)
    expected = ((doc_id, library.encode(row.text)) for doc_id, row in corpus.items())
    assert sorted(encoded_df.collect()) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    ]


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model_file):
    encoded_df = encode_documents(odd_docs, model_file)
    expected = sorted(((row[0], row[1] or "") for row in EDGE_CASE_ROWS), key=repr)
    assert (
        values(decode_documents(encoded_df, model_file), "doc_id", "text") == expected
    )
    assert decode_documents(encode_documents(no_docs, model_file), model_file).isEmpty()

    space_marker_df = encode_documents(documents(spark, [(1, "a▁b")]), model_file)
    assert values(space_marker_df, "round_trip") == [False]


def test_decodes_null_special_and_invalid_token_ids(spark, model_file, library):
    hello_ids = library.encode("hello")
    byte_id = library.piece_to_id("<0xFF>")
    rows = list(
        enumerate([None, [1, *hello_ids, 2], [byte_id], [*hello_ids, None, -1, 10**12]])
    )
    encoded_df = spark.createDataFrame(rows, "doc_id INT, ids ARRAY<BIGINT>")
    texts = dict(decode_documents(encoded_df, model_file).collect())
    assert texts == dict(
        enumerate(["", "hello", "�", library.decode([*hello_ids, 0, 0, 0])])
    )
