"""Numbers of tokens under a unigram vocabulary, by a Viterbi search that keeps counts instead of paths.

An Aho-Corasick automaton lists the vocabulary's pieces at every place of a word.  For each place the search carries the
best score of any segmentation up to there and that one's number of pieces.  Ties go to the piece that starts first, as in
the unigram model of the ``tokenizers`` library, and characters that no piece covers cost ten below the lowest score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, log

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from larder.runtime import ship_package

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000
CACHED_LENGTH = 40


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and log probabilities from a sentencepiece model.

    A model that ranks its pieces instead of weighing them gets probabilities by Zipf's law over these ranks.
    """
    model = SentencePieceProcessor(model_file=path)
    plain = [k for k in range(model.vocab_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    scores = [model.get_score(k) for k in plain]
    if min(scores) < -1_000:
        order = sorted(range(len(plain)), key=lambda k: (-scores[k], k))
        total = log(sum(1 / (k + 1) for k in range(len(plain))))
        for rank, k in enumerate(order):
            scores[k] = -log(rank + 1) - total
    return [(model.id_to_piece(k), s) for k, s in zip(plain, scores)]


class Counter(dict):
    """Number of tokens of a word (with its leading space mark), worked out once for each short word."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        size = len(word)
        score, count, single = [0.0] + [-inf] * size, [0] * (size + 1), [False] * size
        done = 0

        def close(upto: int) -> None:
            """Places before ``upto`` have seen all their pieces; the unknown character comes last."""
            nonlocal done
            while done < upto:
                if not single[done] and score[done] + self.unknown > score[done + 1]:
                    score[done + 1] = score[done] + self.unknown
                    count[done + 1] = count[done] + len(word[done].encode())  # an unknown character becomes its bytes
                done += 1

        for last, (length, worth) in self.pieces.iter(word):
            close(last)
            start = last + 1 - length
            single[last] |= length == 1
            if score[start] + worth > score[last + 1]:
                score[last + 1], count[last + 1] = score[start] + worth, count[start] + 1
        close(size)
        if size <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count[size]
        return count[size]

    def text(self, text: str) -> int:
        """Tokens of a whole text: every space starts a word, and so does the text."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        return sum(map(self.__getitem__, [SPACE + w for w in (words if words[0] else words[1:])]))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and n_tokens of its whole text; null and empty texts have none."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary)
        for batch in batches:
            numbers = [counter.text(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers, pa.int64())], names=["doc_id", "n_tokens"])

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(count, "doc_id long, n_tokens long")
