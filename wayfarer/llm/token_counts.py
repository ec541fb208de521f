"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits a word into the vocabulary pieces with the greatest
sum of scores. An Aho-Corasick automaton lists all pieces that occur in a word,
and dynamic programming carries, for every position, the best score and the
number of pieces that reach it. Where two ways score the same, the one whose
last piece is longer stays, as in the tokenizer itself. Each word begins with
the mark that stands for its space, and words do not affect each other, so a
word's count is computed once and kept.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import sliced

SPACE = "▁"
#: A character that no piece covers costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker keeps; the store starts afresh when it is full.
KEPT_WORDS = 500_000


def read_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, by default piece_bpe_32k.model in TOKENIZER_DIR.

    Control, unknown and byte pieces are left out. A merge vocabulary serves as
    well: its scores rank the pieces, and the best split uses the best ranks.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]


class WordCounts(dict):
    """Pieces of the best split of a word, computed when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        if vocabulary:
            self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = count = self.count(SPACE + word)
        return count

    def count(self, marked: str) -> int:
        """Pieces in the best split; a character without a piece counts as its UTF-8 bytes."""
        scores, counts, single = [0.0], [0], self.single
        best, pieces, open_end = 0.0, 0, 0  # of the position being filled; only an unknown character gives way on a tie
        for last, (length, own) in self.pieces.iter(marked) if len(self.pieces) else ():
            while open_end <= last:
                if open_end:
                    scores.append(best)
                    counts.append(pieces)
                unknown = marked[open_end] not in single
                best, pieces = self._unknown(marked[open_end], scores[-1], counts[-1]) if unknown else (-math.inf, 0)
                open_end += 1
            total = scores[-length] + own
            if total > best or (unknown and total == best):
                best, pieces, unknown = total, counts[-length] + 1, False
        while open_end < len(marked):
            if open_end:
                scores.append(best)
                counts.append(pieces)
            best, pieces = self._unknown(marked[open_end], scores[-1], counts[-1])
            open_end += 1
        return pieces

    def _unknown(self, character: str, score: float, count: int) -> tuple[float, int]:
        """The way to a position whose last character is taken as an unknown one."""
        return score + self.unknown, count + len(character.encode("utf-8", "surrogatepass"))

    def tokens(self, text: str | None) -> int:
        """Tokens of a whole text, whose words are separated by single spaces; a text without characters has none."""
        if not text:
            return 0
        parts = text.split(" ")
        return sum(map(self.__getitem__, parts[1:] if parts[0] == "" else parts))


_ready: dict[int, WordCounts] = {}


def _counter(vocabulary: list[tuple[str, float]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    name = hash(tuple(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ready:
            _ready.clear()
            _ready[name] = WordCounts(vocabulary)
        tokens = _ready[name].tokens
        for batch in sliced(batches, "text"):
            counts = pa.array([tokens(text) for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts], ["doc_id", "n_tokens"])

    return count


def token_counts(
    docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_tokens) for every row: the tokens of its whole text under ``vocabulary(piece, score)``.

    Null and empty texts have no tokens. The vocabulary is sent to the
    executors, so it must be of the size of a tokenizer's, not of a corpus.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _counter(vocabulary), f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_tokens long"
    )
