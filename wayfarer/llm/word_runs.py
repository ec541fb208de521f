"""Stretches of words that repeat with a period, found on a grammar of each document.

A loop in generated or scraped text ("page 1 page 1 page 1", a menu printed
twenty times) is a *run*: consecutive words of which each equals the one a
period further on. Re-Pair first turns a document into a grammar: pairs of
neighbouring symbols that occur more than once become rules, the frequent ones
first, until no pair repeats. Runs are then looked for only where the two
halves of a rule meet, once per rule however often the rule is used, and
copied to all places where the rule occurs. A run lies across the middle of
the smallest rule that contains it, so none is missed; one that a rule cuts off
is part of a longer one with the same period and is merged into that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import mix, power_table, sliced, words

MIN_WORDS = 12
#: Words that must agree right before or right after the middle of a rule: a quarter of the shortest run.
_SEED = MIN_WORDS // 4
#: Candidates looked at together.
_BLOCK = 1 << 21
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Rules:
    """Every use of a rule in the derivation of a text: the rule, and where its halves begin, meet and end."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def grammar(symbols: np.ndarray, first: np.ndarray) -> tuple[Rules, np.ndarray]:
    """Re-Pair all texts of a batch: the uses of all rules, and the cuts that no rule closes.

    ``symbols`` numbers the words so that different texts share no number;
    text i has the words first[i] .. first[i + 1] - 1. In each round every pair
    that occurs more often than the pairs it overlaps with is replaced in all
    places where that holds, so the most frequent pair goes everywhere at once
    and the number of rounds grows with the logarithm of the repeated passages.
    """
    n = len(symbols)
    symbol = np.append(symbols.astype(np.uint64), np.uint64(0))
    before, after = np.arange(-1, n), np.arange(1, n + 2)
    weight = np.zeros(n + 1, np.uint64)
    closed = np.ones(n + 1, bool)
    closed[first] = closed[n] = False
    open_cuts = np.flatnonzero(closed)
    closed[:] = False
    next_symbol, uses = n, []
    while len(open_cuts):
        left, right = symbol[before[open_cuts]], symbol[open_cuts]
        pairs, which = np.unique((left << np.uint64(32)) | right, return_inverse=True)
        # Of overlapping pairs of one symbol ("a a a") every other one counts.
        follows = np.zeros(len(open_cuts), bool)
        follows[1:] = (which[1:] == which[:-1]) & (after[open_cuts[:-1]] == open_cuts[1:])
        at = np.arange(len(open_cuts))
        counted = (at - np.maximum.accumulate(np.where(follows, 0, at))) % 2 == 0
        count = np.bincount(which[counted], minlength=len(pairs))
        repeated = count[which] > 1
        open_cuts, which, counted = open_cuts[repeated], which[repeated], counted[repeated]
        rank = (count.astype(np.uint64) << np.uint64(32)) | (mix(pairs) >> np.uint64(32))
        weight[open_cuts] = np.where(counted, rank[which], np.uint64(0))
        own = weight[open_cuts]
        chosen = (own > weight[before[open_cuts]]) & (own > weight[after[open_cuts]])
        weight[open_cuts] = 0
        chosen &= np.bincount(which[chosen], minlength=len(pairs))[which] > 1
        if not chosen.any():
            break
        middle = open_cuts[chosen]
        start, end = before[middle], after[middle]
        made, rule = np.unique(which[chosen], return_inverse=True)
        symbol[start] = (next_symbol + rule).astype(np.uint64)
        uses.append((next_symbol + rule, start, middle, end))
        next_symbol += len(made)
        after[start], before[end] = end, start
        closed[middle] = True
        open_cuts = open_cuts[~chosen]
    found = [np.concatenate(part) for part in zip(*uses)] if uses else [np.zeros(0, np.int64)] * 4
    return Rules(*found), np.flatnonzero(~closed[:n])


def _joined_rest(cuts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, middle and end of a balanced tree of rules over the symbols that are left of each text."""
    heads = np.searchsorted(cuts, first)
    texts = np.repeat(np.arange(len(first) - 1), np.diff(heads))
    number = np.arange(len(cuts)) - heads[texts]
    inner = number > 0
    number, texts, middle = number[inner], texts[inner], cuts[inner]
    reach = number & -number
    bounds = np.append(cuts, first[-1])
    return (
        bounds[heads[texts] + number - reach],
        middle,
        bounds[np.minimum(heads[texts] + number + reach, heads[texts + 1])],
    )


def _agreeing(sums: np.ndarray, i: np.ndarray, period: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from i on (step 1) or before i (step -1) equal those a period later, at most ``room``."""
    powers = power_table(_BASE, len(sums))
    low, high = np.zeros(len(i), np.int64), np.maximum(room, 0)
    while True:
        waiting = np.flatnonzero(low < high)
        if not len(waiting):
            return low
        half = (low[waiting] + high[waiting] + 1) // 2
        here, shift = i[waiting], period[waiting]
        a, b = (here, here + half) if step > 0 else (here - half, here)
        same = (sums[b] - sums[a]) * powers[shift] == sums[b + shift] - sums[a + shift]
        low[waiting] = np.where(same, half, low[waiting])
        high[waiting] = np.where(same, high[waiting], half - 1)


def _crossing(symbols, start, middle, end):
    """The runs across each middle, within start and end: (number of the middle, start, end, period)."""
    n = len(symbols)
    codes = mix(symbols.astype(np.uint64), 7)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * power_table(_BASE, n), out=sums[1:])
    padded = np.append(codes, np.zeros(_SEED, np.uint64))
    seeds = np.zeros(n, np.uint64)
    for k in range(_SEED):
        seeds = mix(seeds ^ padded[k : k + n])
    _, seed, times = np.unique(seeds, return_inverse=True, return_counts=True)
    places = np.sort(seed * (n + 1) + np.arange(n))
    found = []
    for offset in (0, -_SEED):
        at = middle + offset
        fits = (at >= start) & (at + _SEED <= end) & (end - start >= MIN_WORDS)
        node = np.flatnonzero(fits)
        node = node[times[seed[at[node]]] > 1]
        group = seed[at[node]] * (n + 1)
        begin = np.searchsorted(places, group + start[node])
        many = np.searchsorted(places, group + end[node] - _SEED, "right") - begin
        node, begin, many = node[many > 1], begin[many > 1], many[many > 1]
        total = np.cumsum(many)
        row = 0
        while row < len(node):
            stop = max(row + 1, int(np.searchsorted(total, total[row] - many[row] + _BLOCK, "right")))
            size = many[row:stop]
            of = np.repeat(node[row:stop], size)
            place = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin[row:stop], size)
            other = places[place] % (n + 1)
            row = stop
            period = np.abs(other - at[of])
            possible = (period > 0) & (2 * period <= end[of] - start[of])
            of, other, period = of[possible], other[possible], period[possible]
            pivot = np.where(other > at[of], middle[of], middle[of] - period)
            ahead = _agreeing(sums, pivot, period, end[of] - period - pivot, 1)
            behind = _agreeing(sums, pivot, period, pivot - start[of], -1)
            run = ahead + behind >= np.maximum(period, MIN_WORDS - period)
            found.append(np.stack([of, pivot - behind, pivot + ahead + period, period])[:, run])
    of, begin, stop, period = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
    order = np.lexsort((period, stop, begin, of))
    of, begin, stop, period = of[order], begin[order], stop[order], period[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (begin[1:] != begin[:-1]) | (stop[1:] != stop[:-1])
    return of[new], begin[new], stop[new], period[new]


def runs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all maximal runs, by start, then period."""
    used, cuts = grammar(symbols, first)
    order = np.argsort(used.rule, kind="stable")
    rule, start = used.rule[order], used.start[order]
    heads = np.flatnonzero(np.append(True, rule[1:] != rule[:-1])) if len(rule) else np.zeros(0, np.int64)
    times = np.diff(np.append(heads, len(rule)))
    sample = order[heads]
    rest = _joined_rest(cuts, first)
    starts, middles, ends = (
        np.concatenate([part[sample], other]) for part, other in zip((used.start, used.middle, used.end), rest)
    )
    of, begin, stop, period = _crossing(symbols, starts, middles, ends)
    # Copy each run to every place where its rule is used.
    in_rule = of < len(sample)
    copies = np.ones(len(of), np.int64)
    copies[in_rule] = times[of[in_rule]]
    run = np.repeat(np.arange(len(of)), copies)
    copy = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
    shift = np.zeros(len(run), np.int64)
    moved = in_rule[run]
    rule_of = of[run[moved]]
    shift[moved] = start[heads[rule_of] + copy[moved]] - starts[rule_of]
    begin, stop, period = begin[run] + shift, stop[run] + shift, period[run]
    # Parts of a run lie inside it and have its period.
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = np.maximum.accumulate(period * (len(symbols) + 1) + stop) if len(stop) else stop
    whole = np.ones(len(stop), bool)
    whole[1:] = reach[1:] > np.maximum(reach[:-1], period[1:] * (len(symbols) + 1))
    begin, stop, period = begin[whole], stop[whole], period[whole]
    order = np.lexsort((period, begin))
    return begin[order], stop[order], period[order]


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        found = words(batch.column(1))
        counts, n = found.counts(), len(found.starts)
        rows = np.repeat(np.arange(batch.num_rows), counts)
        _, symbols = np.unique(mix(found.hashes() ^ mix(rows.astype(np.uint64), 5)), return_inverse=True)
        begin, stop, period = runs(symbols, found.first)
        in_text = np.searchsorted(rows[begin], np.arange(batch.num_rows + 1))
        listed = pa.StructArray.from_arrays(
            [pa.array(begin - found.first[rows[begin]]), pa.array(stop - begin), pa.array(period)],
            ["start", "length", "period"],
        )
        # A word goes where it repeats the one a period before it.
        depth = np.zeros(n + 1, np.int64)
        np.add.at(depth, begin + period, 1)
        np.add.at(depth, stop, -1)
        kept = np.flatnonzero(np.cumsum(depth[:n]) == 0)
        last = np.ones(len(kept), bool)
        last[:-1] = rows[kept[1:]] != rows[kept[:-1]]
        starts, ends = found.starts[kept], found.ends[kept] + ~last
        data = np.append(found.data, np.uint8(32))
        data[found.ends[kept[~last]]] = 32
        edge = np.zeros(len(data) + 1, np.int8)
        edge[starts] += 1
        edge[ends] -= 1
        left = data[np.cumsum(edge[: len(data)], dtype=np.int8) > 0]
        lengths = np.bincount(rows[kept], ends - starts, batch.num_rows).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        collapsed = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(left))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(counts),
                pa.ListArray.from_arrays(pa.array(in_text.astype(np.int32)), listed),
                collapsed.cast(pa.string()),
            ],
            ["id", "n_words", "runs", "collapsed"],
        )


def repeating_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text and what is left without them: (<id_col>, n_words, runs, collapsed).

    ``runs`` lists (start, length, period) in words from 0, by start, then
    period: stretches of at least 12 words and two periods that no neighbouring
    word extends, each with its smallest period. ``collapsed`` holds the words,
    joined by single spaces, without those that a run repeats after its first
    period. Words are separated by spaces, tabs and line breaks.

    One row comes out per row that goes in, whatever its id; a null or empty
    text has no words, no runs and an empty ``collapsed``. Other columns are
    not read. Texts are neither shuffled nor cut; a task holds one batch of
    texts, or one long text, at a time.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return source.mapInArrow(_run_batches, schema).withColumnRenamed("id", id_col)
