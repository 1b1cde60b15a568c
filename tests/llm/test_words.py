import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import batches
from nightledger.llm.words import NOT_SPACE, normalize_words, split_words

TEXTS = st.lists(
    st.none() | st.text("abAB01 \t\n.,é字🙂\0", max_size=40), min_size=1, max_size=6
)


def decode_words(words) -> list[list[str]]:
    decoded = [words.spelling(index).decode() for index in range(len(words.starts))]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert decode_words(split_words(sliced, NOT_SPACE)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts
    ]
    assert decode_words(split_words(sliced)) == [
        re.findall(r"(?:[A-Za-z0-9]|[^\0-\x7F])+", text or "") for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", min_size=1, max_size=30), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = split_words(pa.array([" ".join(words)]), NOT_SPACE).hashes()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_normalize_words_lowercases_and_strips_unicode_punctuation():
    assert decode_words(normalize_words(pa.array(["«Élan»\xa0VITAL—¿qué?"]))) == [
        ["élan", "vital", "qué"]
    ]


def test_iter_chunks_preserves_all_rows_intact():
    texts = [
        "a" * size for size in (10, batches.CHUNK_BYTES * 3, 0, batches.CHUNK_BYTES, 5)
    ] + [None] * 3000
    chunks = list(batches.iter_chunks([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert len(chunks) >= 5 and np.max([chunk.num_rows for chunk in chunks]) < 1100
