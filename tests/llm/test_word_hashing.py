"""A word's hash depends on the word alone, wherever it stands."""

import numpy as np
import pytest

from orderflow.llm import word_hashing
from orderflow.llm.word_hashing import shingle_sets, word_hashes


@pytest.mark.parametrize("before", [None, "", "   ", "\n\t "])
def test_white_space_before_the_first_word_changes_no_hash(before):
    texts = [t if t is None else t.encode() for t in (before, "  one two three", "one two three")]
    _, indented, plain = shingle_sets(texts, 5)
    assert len(plain) == 1 and np.array_equal(indented, plain)
    assert np.array_equal(shingle_sets([texts[0], texts[2]], 5)[1], shingle_sets([texts[2]], 5)[0])


def test_a_piece_border_within_white_space_changes_no_hash(monkeypatch):
    text = b"one two  \n\n  three four   five"
    expected = word_hashes([b"one two three four five"])[0]
    for size in range(1, len(text) + 1):
        monkeypatch.setattr(word_hashing, "_PIECE", size)
        assert np.array_equal(word_hashes([text])[0], expected)
