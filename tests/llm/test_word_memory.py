"""Test that cached results match computed ones and that the oldest words are evicted first."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import FAST_SETTINGS
from touchline.llm.word_memory import WordCache


def uppercase_with_cache(cache, words):
    """Return the uppercased words and the words that missed the cache."""
    words, cache_misses = pa.array(words, pa.string()), []

    def compute(miss_indices):
        cache_misses.extend(words.take(miss_indices).to_pylist())
        return pc.utf8_upper(words.take(miss_indices))

    return cache.results(words, compute).to_pylist(), cache_misses


@FAST_SETTINGS
@given(
    st.lists(st.lists(st.text("abé", max_size=3), unique=True), max_size=6),
    st.integers(0, 40),
)
def test_results_do_not_depend_on_earlier_batches(word_batches, limit):
    cache = WordCache(limit)
    for words in word_batches:
        assert uppercase_with_cache(cache, words)[0] == [word.upper() for word in words]


def test_only_new_and_evicted_words_are_computed():
    cache = WordCache(limit=3)
    word_batches = ["abc", "ca", "d", "abcd"]
    assert [
        "".join(uppercase_with_cache(cache, list(words))[1]) for words in word_batches
    ] == ["abc", "", "d", "b"]
