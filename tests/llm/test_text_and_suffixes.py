import random

import numpy as np
import pyarrow as pa

from wayfarer.llm.suffixes import common_prefixes, suffix_array
from wayfarer.llm.text import shingles, words

TEXTS = ["one two  three", "", None, " lead\tand\ntrail ", "é ü", "a b c d e f a b c d e", "a b c d e"]


def test_words_match_plain_splitting():
    found = words(pa.array(TEXTS))
    raw = bytes(found.data)
    for row, text in enumerate(TEXTS):
        own = range(found.first[row], found.first[row + 1])
        assert [raw[found.starts[i] : found.ends[i]].decode() for i in own] == (text or "").split()


def test_equal_words_and_runs_have_equal_hashes():
    found = words(pa.array(TEXTS))
    runs = shingles(found, 5)
    last, short = runs.hashes[runs.first[5] : runs.first[6]], runs.hashes[runs.first[6] : runs.first[7]]
    assert len(last) == 7 and len(short) == 1
    assert last[0] == last[6] == short[0] and len(set(last.tolist())) == 6
    assert np.diff(runs.first).tolist() == [1, 0, 0, 1, 1, 7, 1]


def test_suffix_array_and_prefixes_match_brute_force():
    rng = random.Random(3)
    for case in range(80):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 120))) * (1 + case % 3)
        order = suffix_array(np.frombuffer(text, np.uint8), 16)
        suffixes = [(text[i:] + bytes(16))[:16] for i in order]
        assert sorted(order.tolist()) == list(range(len(text))) and suffixes == sorted(suffixes)
        for k, length in enumerate(common_prefixes(np.frombuffer(text, np.uint8), order, 16)[1:], 1):
            a, b = text[order[k - 1] :], text[order[k] :]
            shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert length == shared or (length >= 16 and shared >= 16)


def test_equal_suffixes_stand_in_the_order_of_the_text():
    """In text that repeats, they then move on together, which saves comparing almost every one of them."""
    line = b"The same line, over and over. "
    order = suffix_array(np.frombuffer(line * 200, np.uint8), 100)
    places = order[order < len(line) * 186].reshape(len(line), -1)
    assert (np.diff(places, axis=1) == len(line)).all()
