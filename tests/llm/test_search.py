"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidelog.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs, items, k: int = 50) -> list[tuple]:
    counted = [(doc, c) for doc, text in docs if (c := terms(text)) and doc is not None]
    df = Counter(t for _, c in counted for t in c)
    n, length = len(counted), sum(c.total() for _, c in counted)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in queries.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(out)


def found(spark, docs, items, k: int = 50) -> list[tuple]:
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(7)
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    return sorted(tuple(r) for r in search.search(docs, items, k).collect())


def made_up(seed: int) -> tuple[list, list]:
    """Texts of a few very common and many rare words, copies and odd rows among them."""
    some = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "ǅ", "don't", "a_b"]
    text = lambda n: " ".join(some.choice(words[:8] if some.random() < 0.6 else words) for _ in range(n))
    docs = [(i, text(some.choice([0, 1, 5, 40, 200]))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(200)] + [(3000, None), (3001, "!? \n"), (3002, "W1 w2 " * 9000), (None, "w1")]
    items = [(i, text(some.choice([1, 4, 30]))) for i in range(30)]
    return docs, items + [(40, None), (41, "unheard"), (42, "..."), (0, "w9 w10"), (43, docs[7][1])]


@pytest.mark.parametrize("k", [3, 50])
def test_search_equals_scoring_everything(spark, k):
    docs, items = made_up(k)
    assert found(spark, docs, items, k) == expected(docs, items, k)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 900)
    docs, items = made_up(1)
    assert found(spark, docs[:300], items) == expected(docs[:300], items)


def test_empty_tables(spark):
    docs, items = made_up(2)
    assert found(spark, [], items) == found(spark, docs, []) == found(spark, [(1, None)], items) == []
