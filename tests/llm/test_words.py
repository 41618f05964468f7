"""Tests for byte-level word splitting, hashing and caching over batches of text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm.word_cache import WordCache
from farebox.llm.words import TextBytes

TEXTS_STRATEGY = st.lists(
    st.text("ab\x00é \t\n\x0b\x1c", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_matches_bytes_split_and_hashes_do_not_collide(texts):
    words = TextBytes.of(pa.array(["skipped", *texts])[1:]).split()
    word_strings = words.strings(slice(None))
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert [
        word_strings[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(zip(word_strings, words.hashes())))
        == len(set(word_strings))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(st.lists(TEXTS_STRATEGY, max_size=5))
def test_undersized_cache_returns_correct_ids(batches):
    cache = WordCache(
        lambda words: [([*map(ord, "".join(words))], [*map(len, words)])],
        slots=4,
        max_ids=30,
    )
    for texts in batches:
        expected = [
            [*map(ord, b"".join(text.encode().split()).decode())] for text in texts
        ]
        assert (
            cache.encode(TextBytes.of(pa.array(texts)).split()).to_pylist() == expected
        )
