"""Ranked search against scores computed one by one, on rows made up for these tests."""

import math
import re
from collections import Counter

import numpy as np

from dayloom.llm import lexical

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS, ITEMS = "doc_id long, text string, item string, score long", "item_id long, text string, term string"


def terms(text):
    return TERMS.findall((text or "").translate(LOWER))


def expected(docs, items, best):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item in {i for i, _ in items}:
        wanted = {term for i, text in items if i == item for term in terms(text)}
        scores = []
        for doc, c in counts:
            length = 10 + 90 * sum(c.values()) * n_docs // max(1, n_words)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in wanted & set(c)
            )
            if score:
                scores.append((-score, math.inf if doc is None else doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:best]):
            out.append((item, rank + 1, None if doc == math.inf else doc, -score))
    return Counter(out)


def found(spark, docs, items, best):
    docs = spark.createDataFrame([(*row, "x", 1) for row in docs], DOCS).repartition(3)
    items = spark.createDataFrame([(*row, "x") for row in items], ITEMS)
    ranked = lexical.rank_documents(docs, items, best)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    return Counter(map(tuple, ranked.collect()))


def corpus():
    r = np.random.default_rng(3)
    word = lambda: "".join(r.choice(list("abc"), r.integers(1, 4)))
    texts = [" ".join(word() for _ in range(r.integers(1, 60))) for _ in range(90)]
    odd = [None, "", "  --  ", "ÄPFEL Äpfel äpfel", "a_b\0c A.B", "aa " * 30000, "déjà-vu 42"]
    same = ["twin text"] * 15
    docs = list(enumerate(texts + odd + same))
    return docs + [docs[-1], docs[0], (None, "twin text"), (None, "déjà vu")]


ITEM_ROWS = [(1, "AB abc a; b"), (1, "ca"), (2, "Äpfel 42 vu"), (3, "twin twin"), (4, None), (5, "!"), (6, "nowhere"), (None, "aa cc")]


def test_best_documents_of_each_item(spark):
    for best in (1, 4, 10):
        assert found(spark, corpus(), ITEM_ROWS, best) == expected(corpus(), ITEM_ROWS, best)


def test_small_tiles_and_passes_change_nothing(spark, monkeypatch):
    whole = expected(corpus(), ITEM_ROWS, 3)
    monkeypatch.setattr(lexical, "PASS_TERMS", 4)
    assert found(spark, corpus(), ITEM_ROWS, 3) == whole


def test_terms_are_split_over_products(monkeypatch):
    """Scores of more terms than one product takes."""
    monkeypatch.setattr(lexical, "TILE_TERMS", 3)
    n = 8
    tiles = lexical.ItemTiles(np.repeat([0, 1], n), np.tile(np.arange(n), 2), np.arange(1, 2 * n + 1), n, 10)
    scores = tiles.scores(0, 2, np.zeros(n, int), np.arange(n), np.full(n, 10), 1)
    assert scores.tolist() == [[10 * sum(range(1, n + 1))], [10 * sum(range(n + 1, 2 * n + 1))]]


def test_empty_tables(spark):
    assert not found(spark, [], ITEM_ROWS, 3)
    assert not found(spark, corpus(), [], 3)
    assert not found(spark, [(1, None)], ITEM_ROWS, 3)
