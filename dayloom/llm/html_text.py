"""Main text of web pages by a recurrent labeller of their text blocks.

A bidirectional LSTM reads a page's blocks in order, each as a vector of its element path
and its hashed words, and labels every block as main text or not with the whole page in
view. It is a few thousand numbers, trained once per session on made-up pages.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.html_blocks import PATH_ROWS, Path, page_blocks, path_of
from dayloom.llm.training_pages import training_page
from dayloom.llm.words import LOWER, hash_words, split_words
from dayloom.sources.tables import read_table

WORD_ROWS, WIDTH, HIDDEN = 256, 12, 12
TRAINING_PAGES, BATCH, EPOCHS, RATE = 600, 50, 12, 0.02
#: Blocks that are labelled together; a longer page is labelled alone.
CELLS = 1 << 14


def block_inputs(texts: list[str], paths: list[Path], linked: list[float]) -> tuple:
    """Path rows and word rows, each with its block and how often it counts, and plain measures."""
    rows = np.array([entry for path in paths for entry in path], np.int64).reshape(-1, 2)
    on_path = rows[:, 0], np.repeat(np.arange(len(paths)), [len(path) for path in paths]), rows[:, 1]
    words = split_words(pa.array(texts, pa.string()))
    word_rows = (hash_words(words, LOWER) % np.uint64(WORD_ROWS)).astype(np.int64)
    count = np.diff(words.first)
    measures = np.stack([np.log1p(count) / 4, np.array(linked, float), np.ones(len(texts))], axis=1)
    return on_path, (word_rows, np.repeat(np.arange(len(texts)), count), np.ones(len(word_rows))), measures


def _mean_rows(table: np.ndarray, rows: np.ndarray, of: np.ndarray, times: np.ndarray, n: int) -> np.ndarray:
    out = np.stack([np.bincount(of, table[rows, k] * times, minlength=n) for k in range(table.shape[1])], axis=1)
    return out / np.maximum(np.bincount(of, times, minlength=n), 1)[:, None]


def _vectors(model: dict, inputs: tuple) -> np.ndarray:
    on_path, words, measures = inputs
    n = len(measures)
    return np.concatenate([_mean_rows(model["path"], *on_path, n) * 4, _mean_rows(model["word"], *words, n), measures], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (steps, pages, HIDDEN) of one direction, and what its gradient needs."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    states, memory = [], []
    for step, on in zip(x, mask):
        joined = np.concatenate([step, h], axis=1)
        gates = joined @ weights
        i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        fresh = f * c + i * g
        squashed = np.tanh(fresh)
        memory.append((joined, i, f, o, g, c, squashed, on))
        c = np.where(on, fresh, c)
        h = np.where(on, o * squashed, h)
        states.append(h)
    return np.stack(states), memory


def _lstm_gradient(slope: np.ndarray, memory: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients by input and by weights, given those by hidden state."""
    dh = dc = np.zeros(slope.shape[1:])
    by_input, by_weights = np.zeros((*slope.shape[:2], weights.shape[0] - HIDDEN)), np.zeros_like(weights)
    for t in range(len(memory) - 1, -1, -1):
        joined, i, f, o, g, c, squashed, on = memory[t]
        dh = dh + slope[t]
        own = np.where(on, dh, 0)
        cell = np.where(on, dc, 0) + own * o * (1 - squashed**2)
        gates = np.concatenate(
            [cell * g * i * (1 - i), cell * c * f * (1 - f), own * squashed * o * (1 - o), cell * i * (1 - g**2)], axis=1
        )
        by_weights += joined.T @ gates
        back = gates @ weights.T
        by_input[t] = back[:, :-HIDDEN]
        dh = np.where(on, back[:, -HIDDEN:], dh)
        dc = np.where(on, cell * f, dc)
    return by_input, by_weights


def _padded(vectors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks laid out as (step, page), what is filled, and the step and page of each block."""
    page = np.repeat(np.arange(len(lengths)), lengths)
    step = np.arange(len(vectors)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    x = np.zeros((int(lengths.max()), len(lengths), vectors.shape[1]))
    mask = np.zeros((*x.shape[:2], 1), bool)
    x[step, page], mask[step, page] = vectors, True
    return x, mask, step, page


def main_text_scores(model: dict, inputs: tuple, lengths: np.ndarray) -> np.ndarray:
    """The probability of main text for each block of pages with ``lengths`` blocks."""
    x, mask, step, page = _padded(_vectors(model, inputs), lengths)
    ahead, _ = _lstm(x, mask, model["ahead"])
    back, _ = _lstm(x[::-1], mask[::-1], model["back"])
    states = np.concatenate([ahead, back[::-1], x], axis=2)[step, page]
    return _sigmoid(states @ model["out"])


@functools.cache
def train_labeller(seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the labeller to TRAINING_PAGES made-up pages with Adam; the same seed, the same model."""
    source, numbers = random.Random(seed), np.random.default_rng(seed)
    pages = [training_page(source) for _ in range(TRAINING_PAGES)]
    size = 2 * WIDTH + 3
    model = {
        "path": numbers.normal(0, 0.3, (PATH_ROWS, WIDTH)),
        "word": numbers.normal(0, 0.1, (WORD_ROWS, WIDTH)),
        "ahead": numbers.normal(0, 0.2, (size + HIDDEN, 4 * HIDDEN)),
        "back": numbers.normal(0, 0.2, (size + HIDDEN, 4 * HIDDEN)),
        "out": numbers.normal(0, 0.2, 2 * HIDDEN + size),
    }
    mean, square, k = {n: 0.0 for n in model}, {n: 0.0 for n in model}, 0
    for _ in range(EPOCHS):
        for chosen in np.array_split(numbers.permutation(len(pages)), len(pages) // BATCH):
            blocks = [block for p in chosen for block in pages[p]]
            inputs = block_inputs([b[0] for b in blocks], [path_of(b[1]) for b in blocks], [b[2] for b in blocks])
            label = np.array([b[3] for b in blocks])
            gradient = _gradient(model, inputs, np.array([len(pages[p]) for p in chosen]), label)
            k += 1
            for name, slope in gradient.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope**2
                step = mean[name] / (1 - 0.9**k) / (np.sqrt(square[name] / (1 - 0.999**k)) + 1e-8)
                model[name] = model[name] - RATE * step
    return model


def _gradient(model: dict, inputs: tuple, lengths: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """The slope of the mean log loss by each part of the model."""
    on_path, words, _ = inputs
    x, mask, step, page = _padded(_vectors(model, inputs), lengths)
    ahead, memory_ahead = _lstm(x, mask, model["ahead"])
    back, memory_back = _lstm(x[::-1], mask[::-1], model["back"])
    states = np.concatenate([ahead, back[::-1], x], axis=2)
    error = (_sigmoid(states[step, page] @ model["out"]) - label) / len(label)
    by_state = np.zeros_like(states)
    by_state[step, page] = error[:, None] * model["out"]
    input_ahead, by_ahead = _lstm_gradient(by_state[:, :, :HIDDEN], memory_ahead, model["ahead"])
    input_back, by_back = _lstm_gradient(by_state[::-1, :, HIDDEN : 2 * HIDDEN], memory_back, model["back"])
    by_vector = (input_ahead + input_back[::-1] + by_state[:, :, 2 * HIDDEN :])[step, page]
    out = {"ahead": by_ahead, "back": by_back, "out": states[step, page].T @ error}
    for name, (used, of, times), low, scale in (("path", on_path, 0, 4), ("word", words, WIDTH, 1)):
        share = scale * by_vector[:, low : low + WIDTH] / np.maximum(np.bincount(of, times, minlength=len(label)), 1)[:, None]
        out[name] = np.stack(
            [np.bincount(used, share[of, k] * times, minlength=len(model[name])) for k in range(WIDTH)], axis=1
        )
    return out


def page_texts(pages: list[str], model: dict) -> list[str]:
    """The main text of each page, its blocks joined by line ends."""
    blocks = [page_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        longest = len(blocks[order[-1]])
        group = [order.pop() for _ in range(min(len(order), max(1, CELLS // longest)))]
        flat = [block for i in group for block in blocks[i]]
        lengths = np.array([len(blocks[i]) for i in group])
        scores = main_text_scores(model, block_inputs(*map(list, zip(*flat))), lengths)
        for i, own in zip(group, np.split(scores, np.cumsum(lengths)[:-1])):
            texts[i] = "\n".join(block.text for block, score in zip(blocks[i], own) if score >= 0.5)
    return texts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages``; null or textless html gives an empty text.

    Repeated rows each give a row, an empty table gives none, and other columns are ignored.
    """
    model = train_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = page_texts([page or "" for page in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
                )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
