"""Suffix arrays and common prefixes of one shard's text, in NumPy."""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view(">u8").ravel().astype(np.uint64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the ``depth`` bytes that follow them (zeros after the end).

    Larsson and Sadakane's refinement: suffixes are first grouped by eight
    bytes. Each round orders the members of a group by the group of the suffix that
    begins where their known prefix ends, and then by the group one known
    length further on, which triples the known length.
    Groups of one are in place and are not looked at again.
    """
    n = len(text)
    key = _eight_bytes(text)
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    heads = np.flatnonzero(new)
    group = np.zeros(n + 1, np.int64)  # the place of a group's first member, from 1; 0 stands for the end of the text
    group[order] = np.repeat(heads, np.diff(np.append(heads, n))) + 1
    known, wide = 8, n < 1 << 21  # three places fit into one 64-bit key
    single = new & np.append(new[1:], True)
    open_places = np.flatnonzero(~single)
    while known < depth and len(open_places):
        members = order[open_places]
        own = group[members]
        key = (own << 21 if wide else own << 32) | group[np.minimum(members + known, n)]
        if wide:
            key = (key << 21) | group[np.minimum(members + 2 * known, n)]
        within = np.argsort(key)
        key, members = key[within], members[within]
        order[open_places] = members
        new = np.ones(len(members), bool)
        new[1:] = key[1:] != key[:-1]
        heads = np.flatnonzero(new)
        group[members] = np.repeat(open_places[heads], np.diff(np.append(heads, len(members)))) + 1
        open_places = open_places[~(new & np.append(new[1:], True))]
        known *= 3 if wide else 2
    # Ties stand in the order of the text, so that in repeating text neighbours move on together.
    members = order[open_places]
    order[open_places] = members[np.argsort(group[members] << 32 | members)]
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place of a suffix array, the length that it shares with the suffix before it.

    Kasai's observation: where the neighbours of a suffix are those of the
    suffix one byte earlier, moved on by one, the length is one less. So only
    the first pair of such a chain is compared, eight bytes at a time. Lengths
    from ``limit`` on are only known to be at least that.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    chained = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0)
    chained &= text[:-1] == text[before[:-1]]
    head = np.append(True, ~chained)
    # A length is only known up to twice the limit, so a chain is compared anew after `limit` bytes.
    start = np.flatnonzero(head)
    size = np.diff(np.append(start, n))
    long = np.flatnonzero(size > limit)
    for chain in long:
        head[start[chain] : start[chain] + size[chain] : limit] = True
    if len(long):
        start = np.flatnonzero(head)
        size = np.diff(np.append(start, n))
    packed = _eight_bytes(text)
    length = np.zeros(len(start), np.int64)
    active = np.flatnonzero(before[start] >= 0)
    while len(active):
        a = start[active] + length[active]
        b = before[start[active]] + length[active]
        furthest = np.maximum(a, b)
        inside = furthest < n
        active, a, b, furthest = active[inside], a[inside], b[inside], furthest[inside]
        differing = packed[a] ^ packed[b]
        whole = differing == 0
        shared = np.full(len(a), 8)
        part = np.flatnonzero(~whole)
        lower = np.zeros(len(part), np.int64)
        for bits in range(8, 64, 8):
            lower += differing[part] >> np.uint64(bits) == 0
        shared[part] = lower
        shared = np.minimum(shared, n - furthest)
        length[active] += shared
        active = active[whole & (length[active] < 2 * limit)]
    lengths = np.repeat(length + start, size) - np.arange(n)
    return np.maximum(lengths, 0)[order]
