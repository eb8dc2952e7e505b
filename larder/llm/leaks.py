"""Passages of a benchmark inside documents, found by pigeonhole pieces and verified by bit-parallel edit distance.

Texts are compared as sequences of lower-cased words (or characters, in scripts without blanks) without punctuation, and an edit adds, drops or replaces one word.
An item of ``m`` words may differ by ``k = int(m * error_rate)`` edits.  Cut into ``k + 1`` pieces, at least one piece
of an occurrence stands in the document unchanged; an Aho-Corasick automaton finds all pieces in one pass over a text,
and Myers' algorithm measures the words around each find.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.runtime import ship_package

ERROR_RATE = 0.2
MIN_WORDS = 8
#: Shorter items are looked for word by word if they have this many letters and digits.
MIN_LETTERS = 16
BLOCK_CHARS = 8_000_000
#: Thai, Lao, Burmese, Khmer, kana and Han characters, written without blanks, are words of their own.
ALONE = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
WORD = re.compile(rf"[^\W_{ALONE}]+|[{ALONE}]")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def best_end(pattern: list[str], text: list[str], from_start: bool = False) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any run of ``text``, and the end of the first such run.

    With ``from_start``, only runs that begin where ``text`` begins count.
    """
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    at: dict[str, int] = {}
    for k, word in enumerate(pattern):
        at[word] = at.get(word, 0) | 1 << k
    plus, minus, distance = full, 0, m
    best = (m, 0)
    for k, word in enumerate(text):
        equal = at.get(word, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, same = minus | ~(across | plus) & full, plus & across
        distance += bool(up & top) - bool(same & top)
        up, same = (up << 1 | from_start) & full, same << 1 & full
        plus, minus = same | ~(down | up) & full, up & down
        best = min(best, (distance, k + 1))
    return best


def best_span(pattern: list[str], text: list[str]) -> tuple[int, int, int]:
    """Fewest edits between ``pattern`` and any run of ``text``, and the run's first word and end."""
    errors, end = best_end(pattern, text)
    _, length = best_end(pattern[::-1], text[:end][::-1], from_start=True)
    return errors, end - length, end


class Searcher:
    """The pieces of some items, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_words: int):
        self.items, pieces = [], {}
        for item, text in items:
            found = words(text)
            if len(found) < min_words and sum(map(len, found)) < MIN_LETTERS:
                continue
            budget = min(int(len(found) * error_rate), len(found) - 1) if len(found) >= min_words else 0
            cuts = [len(found) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(f" {' '.join(found[a:b])} ", []).append((len(self.items), a, b))
            self.items.append((item, found, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, edits, first character, end) of the closest occurrence of every item within its budget."""
        if not self.items:
            return []
        found = words(text)
        joined, starts, near = f" {' '.join(found)} ", None, {}
        for last, places in self.automaton.iter(joined):
            if starts is None:
                starts, at = [], 1
                for word in found:
                    starts.append(at)
                    at += len(word) + 1
            end = bisect_right(starts, last)
            for which, _, b in places:
                near.setdefault(which, set()).add(end - b)  # where the item would begin without edits
        out = []
        for which, begins in near.items():
            item, pattern, budget = self.items[which]
            best, done = None, -1
            for begin in sorted(begins):
                if begin <= done:
                    continue
                done = begin + budget  # the window below covers all begins up to here
                low, high = max(0, begin - budget), begin + len(pattern) + 2 * budget
                errors, a, b = best_span(pattern, found[low:high])
                if errors <= budget and (best is None or errors < best[0]):
                    best = errors, low + a, low + b
            if best:
                out.append((item, *best))
        if not out:
            return []
        spans = [m.span() for m in WORD.finditer(text)] if len(text) == len(text.lower()) else [m.span() for m in WORD.finditer(text.lower())]
        return [(item, errors, spans[a][0], spans[b - 1][1]) for item, errors, a, b in out]


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", error_rate: float = ERROR_RATE,
               min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item that it holds: both ids, edits, first character and end of the passage.

    Of several occurrences the closest counts, then the first.  Items under ``min_words`` words must occur
    without edits; with fewer than ``MIN_LETTERS`` letters and digits they prove no leak and are left out.  Null texts hold nothing.  The benchmark is searched in blocks of about ``BLOCK_CHARS`` characters, each in
    one pass over the documents, so that its size is not bounded by a task's memory.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    schema = "doc_id long, item_id long, errors int, start int, end int"

    def search(block: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(block, error_rate, min_words)
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                        for hit in searcher.find(text)]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                                                 names=["doc_id", "item_id", "errors", "start", "end"])
        return run

    found = None
    for part in range(parts):
        block = [(r[0], r[1]) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).sort("item_id", "text").collect()]
        hits = texts.mapInArrow(search(block), schema)
        found = hits if found is None else found.unionAll(hits)
    return found
