"""Main text of web pages: a bidirectional LSTM labels every text block, with the whole page as its context.

A block's features are hashed vectors of its tag path and of its words, its length and its share of linked text.  The
network is trained on made-up layouts around texts of a sample of the pages, where the article's blocks are known.
"""

from __future__ import annotations

import pickle
import random
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.flat_text import flat, word_hashes
from larder.llm.page_blocks import Block, page_blocks
from larder.llm.page_layouts import made_up_page
from larder.runtime import ship_package

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
INPUTS = PATH_SIZE + WORD_SIZE + 2
SAMPLE_PAGES = 300
MADE_UP_PAGES = 2_500
EPOCHS = 5
PAGES_AT_ONCE = 256


@lru_cache(maxsize=20_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for word in path:
        out[crc32(word.encode()) % PATH_SIZE] = 1
    return out


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    hashes, before = word_hashes(*flat(pa.array([b.text for b in blocks], pa.string())))
    place = np.repeat(np.arange(len(blocks)), np.diff(before)) * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64)
    sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    words = np.bincount(place, sign, len(blocks) * WORD_SIZE).reshape(len(blocks), WORD_SIZE)
    for k, b in enumerate(blocks):
        out[k, :PATH_SIZE] = path_vector(b.path)
        out[k, -2:] = np.log1p(len(b.text)) / 5, b.linked / len(b.text)
    out[:, PATH_SIZE:-2] = words / np.maximum(1, np.linalg.norm(words, axis=1, keepdims=True))
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Two LSTMs, one from each end of the page, and a logistic unit over both states."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        init = lambda *size: (rng.standard_normal(size) / size[0] ** 0.5).astype(np.float32)
        self.p = {f"{k}{d}": v for d in "fb" for k, v in (("w", init(INPUTS, 4 * HIDDEN)), ("u", init(HIDDEN, 4 * HIDDEN)), ("c", np.zeros(4 * HIDDEN, np.float32)))}
        for d in "fb":
            self.p[f"c{d}"][HIDDEN:2 * HIDDEN] = 1  # remember at first
        self.p |= {"v": init(2 * HIDDEN), "a": np.zeros(1, np.float32)}

    def run(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """States over time of x (time, page, input), and what the backward pass needs."""
        z = x @ self.p[f"w{d}"] + self.p[f"c{d}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = [], []
        for t in range(len(x)):
            g = z[t] + h @ self.p[f"u{d}"]
            i, f, o = (sigmoid(g[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            n = np.tanh(g[:, 3 * HIDDEN:])
            before, c = c, f * c + i * n
            kept.append((i, f, o, n, before, c, h))
            h = o * np.tanh(c)
            states.append(h)
        return np.stack(states), kept

    def back(self, x: np.ndarray, kept: list, dh_all: np.ndarray, d: str, grad: dict) -> None:
        dh = dc = np.zeros_like(kept[0][0])
        dz = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        for t in reversed(range(len(x))):
            i, f, o, n, before, c, h = kept[t]
            dh = dh + dh_all[t]
            th = np.tanh(c)
            dc = dc + dh * o * (1 - th * th)
            dz[t] = np.concatenate([dc * n * i * (1 - i), dc * before * f * (1 - f), dh * th * o * (1 - o), dc * i * (1 - n * n)], axis=1)
            dh, dc = dz[t] @ self.p[f"u{d}"].T, dc * f
        earlier = np.stack([k[6] for k in kept])
        grad[f"w{d}"] = np.tensordot(x, dz, ((0, 1), (0, 1)))
        grad[f"u{d}"] = np.tensordot(earlier, dz, ((0, 1), (0, 1)))
        grad[f"c{d}"] = dz.sum((0, 1))

    @staticmethod
    def batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side (time, page, input), the place of each block read from the end, and which places are real."""
        size = np.array([len(p) for p in pages])
        x = np.zeros((size.max(), len(pages), INPUTS), np.float32)
        for k, page in enumerate(pages):
            x[:len(page), k] = page
        time = np.arange(size.max())[:, None]
        real = time < size
        return x, np.where(real, size - 1 - time, time), real

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For every page, which blocks belong to its article."""
        out: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        at = 0
        while at < len(order):
            upto = at + 1
            while upto < len(order) and upto - at < PAGES_AT_ONCE and (upto - at) * len(pages[order[upto]]) < 16_384:
                upto += 1
            some = [pages[k] for k in order[at:upto]]
            x, turned, _ = self.batch(some)
            column = np.arange(len(some))
            both = np.concatenate([self.run(x, "f")[0], self.run(x[turned, column], "b")[0][turned, column]], axis=2)
            score = both @ self.p["v"] + self.p["a"]
            for k, j in enumerate(order[at:upto]):
                out[j] = score[:len(pages[j]), k] > 0
            at = upto
        return out

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, size: int = 32, rate: float = 0.01) -> None:
        """Adam on the mean log loss of the blocks, with falling steps."""
        rng = np.random.default_rng(11)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step, steps = 0, epochs * -(-len(pages) // size)
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), size):
                some = order[at:at + size]
                x, turned, real = self.batch([pages[k] for k in some])
                y = np.zeros(real.shape, np.float32)
                for k, j in enumerate(some):
                    y[:len(labels[j]), k] = labels[j]
                column, grad = np.arange(len(some)), {}
                forth, kept_f = self.run(x, "f")
                back, kept_b = self.run(x[turned, column], "b")
                both = np.concatenate([forth, back[turned, column]], axis=2)
                error = (sigmoid(both @ self.p["v"] + self.p["a"]) - y) * real / real.sum()
                grad["v"], grad["a"] = np.tensordot(error, both, ((0, 1), (0, 1))), error.sum(keepdims=True).reshape(1)
                d = error[:, :, None] * self.p["v"]
                self.back(x, kept_f, d[:, :, :HIDDEN], "f", grad)
                self.back(x[turned, column], kept_b, d[:, :, HIDDEN:][turned, column], "b", grad)
                step += 1
                for k, g in grad.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)


def train_labeller(texts: list[str], pages: int = MADE_UP_PAGES, seed: int = 5) -> Labeller:
    """A labeller trained on layouts around ``texts``."""
    rng, model = random.Random(seed), Labeller()
    made = [made_up_page(rng, texts or ["Text"]) for _ in range(pages)]
    model.train([block_features(b) for b, _ in made], [np.array(y, bool) for _, y in made])
    return model


def fit_labeller(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html", sample: int = SAMPLE_PAGES) -> Labeller:
    """Train on the texts of about ``sample`` pages, chosen by a hash of their id and content."""
    ship_package(pages.sparkSession)
    share = min(1.0, sample / max(1, pages.count()))
    key = F.pmod(F.xxhash64(F.col(id_col), F.col(html_col)), F.lit(1_000_000))
    chosen = pages.where((key < share * 1_000_000) & F.col(html_col).isNotNull()).select(F.col(html_col).cast("string"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted({b.text for batch in batches for html in batch.column(0).to_pylist() for b in page_blocks(html)})
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train_labeller(texts))]})

    fitted = chosen.repartition(1).mapInArrow(fit, "model binary").first()  # none without any row
    return pickle.loads(fitted[0]) if fitted else Labeller()


def extract_main_text(pages: DataFrame, model: Labeller, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: page_id, url and text, the article's whole blocks in page order with an empty line between them.

    Null and blank pages, and pages without an article, give an empty text.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                found = [page_blocks(html or "") for html in batch.column(2).slice(at, PAGES_AT_ONCE).to_pylist()]
                rows = block_features([b for page in found for b in page])
                cuts = np.cumsum([len(page) for page in found])[:-1]
                for page, kept in zip(found, model.label(np.split(rows, cuts))):
                    texts.append("\n\n".join(b.text for b, keep in zip(page, kept) if keep))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    plain = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return plain.mapInArrow(extract, "page_id long, url string, text string")
