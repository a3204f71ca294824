"""Shingle sets and their sketches against plain Python sets."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm.ngram_join import shingles, sketch

TEXTS = st.text(alphabet="abAB \t\n\x0b\xa0é", max_size=120)


def plain(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def overlap(first: str, second: str) -> int:
    return len(plain(first) & plain(second))


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS)
def test_overlaps_are_those_of_plain_sets(first, second):
    ours, theirs = shingles(first), shingles(second)
    assert len(ours) == len(plain(first))
    assert len(np.intersect1d(ours, theirs)) == overlap(first, second)


@pytest.mark.parametrize("text", [None, "", " \t\n"])
def test_texts_without_words_have_no_shingles(text):
    assert len(shingles(text)) == 0


def test_words_longer_than_a_block_and_many_blocks():
    text = "x" * 600_000 + " y " + " ".join(str(i) for i in range(150_000)) + " " + "x" * 600_000
    assert len(shingles(text)) == len(plain(text))


@settings(deadline=None, max_examples=100)
@given(st.integers(0, 400), st.integers(0, 400), st.integers(0, 400), st.integers(0, 2**32))
def test_sketches_never_differ_in_more_bits_than_sets_in_shingles(common, own, other, seed):
    grams = np.unique(np.random.default_rng(seed).integers(0, 2**63, common + own + other).astype(np.uint64))
    first, second = grams[: common + own], np.concatenate([grams[:common], grams[common + own :]])
    bits = sum(int(x).bit_count() for x in (sketch(first) ^ sketch(second)).view(np.uint64))
    assert bits <= len(np.setxor1d(first, second))
