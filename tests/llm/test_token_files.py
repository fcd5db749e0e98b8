"""Test Simple-8b against a reference encoder, and token files against the tokenizers library."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coursekeep.llm import queries, word_cache
from coursekeep.llm.simple8b import BLOCK_SIZE, COUNTS, ESCAPE, WIDTHS, pack, unpack
from coursekeep.llm.token_files import read_token_files, write_token_files
from coursekeep.llm.tokenizing import BatchTokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
NUMBERS = st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1))
RUNS = st.lists(
    st.tuples(NUMBERS, st.sampled_from([1, 1, 2, 5, 61, 250, BLOCK_SIZE])), max_size=12
).map(lambda runs: [number for number, length in runs for _ in range(length)])
TEXTS = st.text() | st.text("   \n\t  　\x85as'tl1.é学", max_size=60)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def batch_tokenizer(tokenizer_file):
    return BatchTokenizer(tokenizer_file.read_bytes())


def build_expected_token_rows(rows, encode):
    ids_per_doc = [[*encode(text), 2] for _, text, *_ in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (
            row[0],
            offset,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
            token_ids,
        )
        for row, offset, token_ids in zip(rows, offsets, ids_per_doc)
    ]


def read_token_rows(spark, token_dir):
    return [
        tuple(row)
        for row in read_token_files(spark, str(token_dir)).orderBy("start").collect()
    ]


@HYPOTHESIS_SETTINGS
@given(RUNS, st.integers(0, 3000), st.integers(0, 3000))
def test_pack_round_trips_full_arrays_and_slices(numbers, start, stop):
    packed = pack(np.array(numbers, np.uint64))
    assert unpack(packed).tolist() == numbers
    assert unpack(packed, start, stop).tolist() == numbers[start:stop]


@HYPOTHESIS_SETTINGS
@given(RUNS.map(lambda numbers: numbers[:BLOCK_SIZE]).filter(len))
def test_pack_matches_greedy_reference_encoder(numbers):
    words, escaped, remaining = [], [], numbers
    while remaining:
        if remaining[0] >= ESCAPE:
            words.append(15 << 60 | ESCAPE | len(escaped))
            escaped, remaining = [*escaped, remaining[0]], remaining[1:]
            continue
        selector, count, width = next(
            (selector, count, width)
            for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS))
            if len(remaining) >= count and max(remaining[:count]) < 2**width
        )
        words.append(
            selector << 60
            | sum(n << slot * width for slot, n in enumerate(remaining[:count]))
        )
        remaining = remaining[count:]
    packed = pack(np.array(numbers, np.uint64)).tolist()
    assert packed == [len(numbers), 0, len(words), *words, *escaped]


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, max_size=6))
def test_batch_tokenizer_matches_tokenizers_library(batch_tokenizer, library, texts):
    sliced = pa.array(["skipped ", *texts], pa.string())[1:]
    assert batch_tokenizer.encode(sliced).to_pylist() == list(map(library, texts))


def test_word_cache_encodes_only_misses_and_evicts_oldest(monkeypatch):
    def fake_encode(words):
        calls.append(words.to_pylist())
        return pa.array([[len(word)] for word in calls[-1]], pa.list_(pa.int32()))

    monkeypatch.setattr(word_cache, "CACHED_WORD_BYTES", 8)
    calls = []
    cache = word_cache.WordCache(lambda data, _: data == ord(" "), fake_encode)
    ids = [
        cache.encode(pa.array([text]))[0].as_py()
        for text in (" a bb a", " ccc a", " bb a")
    ]
    assert ids == [[2, 3, 2], [4, 2], [3, 2]]
    assert calls == [[" a", " bb"], [" ccc"], [" bb"]]


def test_encodes_special_tokens_as_text_and_supports_other_tokenizers(batch_tokenizer):
    text = "Some TEXT <|endoftext|>"
    assert 50256 not in batch_tokenizer.encode(pa.array([text]))[0].as_py()

    tokenizer_json = queries.resolve_tokenizer_path("word_bpe_49k.json").read_bytes()
    expected = (
        Tokenizer.from_buffer(tokenizer_json)
        .encode("Some TEXT", add_special_tokens=False)
        .ids
    )
    assert BatchTokenizer(tokenizer_json).encode(
        pa.array(["Some TEXT"])
    ).to_pylist() == [expected]


def test_sample_corpus_round_trips_through_token_files(
    spark, corpus_dir, corpus, library
):
    actual = sorted(
        map(tuple, queries.token_file_contents(spark, corpus_dir).collect())
    )
    assert actual == [
        row[:4] for row in build_expected_token_rows(corpus.values(), library)
    ]


class TestManyFiles:
    ROWS = [(n * 2**56, generate_text(30, n)) for n in range(-100, 100, 3)] + [
        (2**63 - 1, "last")
    ]

    @pytest.fixture
    def folder(self, many_tasks, tmp_path, tokenizer_file):
        token_dir = tmp_path / "with space"
        docs = documents(many_tasks, self.ROWS)
        write_token_files(
            docs, str(token_dir), tokenizer_file, end_id=2, segment_tokens=200
        )
        return token_dir

    def test_offsets_are_contiguous_and_orphan_files_are_ignored(
        self, spark, folder, library
    ):
        first_file, _, *_ = sorted(folder.glob("data/*.s8b"))
        shutil.copy(first_file, first_file.with_stem("part-00000-lost"))
        assert read_token_rows(spark, folder) == build_expected_token_rows(
            self.ROWS, library
        )

    def test_read_detects_corrupt_file(self, spark, folder):
        part_file = min(folder.glob("data/*.s8b"))
        part_file.write_bytes(part_file.read_bytes()[:-3] + b"bad")
        with pytest.raises(Exception, match="damaged"):
            read_token_rows(spark, folder)

    def test_write_to_committed_directory_raises(self, no_docs, folder, tokenizer_file):
        with pytest.raises(FileExistsError):
            write_token_files(no_docs, str(folder), tokenizer_file, end_id=2)


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, tmp_path, tokenizer_file, library
):
    for name, docs in {"odd": odd_docs, "none": no_docs}.items():
        write_token_files(docs, str(tmp_path / name), tokenizer_file, end_id=2)

    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    assert read_token_rows(spark, tmp_path / "odd") == build_expected_token_rows(
        sorted_rows, library
    )
    assert read_token_rows(spark, tmp_path / "none") == []
