"""Property-based tests comparing the array helpers with plain Python on arbitrary text."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import ascii_lower, split_words
from tillhouse.llm.words import WITHOUT_PUNCTUATION, TokenizedTexts, slice_batches

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
text_lists = st.lists(st.text("aB \n\x0b.é\x00 \U0001f600", max_size=40), max_size=5)
word_lists = st.lists(st.sampled_from("abc"), max_size=12)


def split(texts: list[str], *split_args: bytes) -> TokenizedTexts:
    return TokenizedTexts.split(pa.array(["skipped", *texts])[1:], *split_args)


@hypothesis_settings
@given(text_lists)
def test_tokenization_matches_regex_reference(texts):
    words = split(texts)
    assert words.strings.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    normalized_words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(" ".join(texts))
    )
    assert split(texts, WITHOUT_PUNCTUATION).strings.to_pylist() == normalized_words


@hypothesis_settings
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=20), max_size=20), st.integers(1, 7)
)
def test_hashes_are_equal_iff_ngrams_are_equal(words, size):
    hashes = split([" ".join(words * 2)]).gram_hashes(size).tolist()
    ngrams = [
        tuple((words * 2)[i : i + size]) for i in range(2 * len(words) - size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


@hypothesis_settings
@given(st.lists(word_lists, max_size=6), st.integers(1, 4))
def test_winnow_selects_same_ngram_for_equal_windows_in_any_context(texts, ngram_size):
    words = split([" ".join(text) for text in texts])
    starts, ngram_starts, fingerprints = words.winnow(4, ngram_size)
    assert len(starts) == sum(max(len(text) - 3, 0) for text in texts)
    windows = words.phrases(starts, starts + 4)
    assert len(
        set(zip(windows, ngram_starts - starts, fingerprints, strict=True))
    ) == len(set(windows))
    assert all(0 <= offset <= 4 - ngram_size for offset in ngram_starts - starts)


@hypothesis_settings
@given(text_lists)
def test_slice_batches_yields_every_row_once(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text for part in slice_batches([batch], 16) for text in part["text"].to_pylist()
    ] == texts
