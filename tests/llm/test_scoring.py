"""Language-model scores: the network's parts, the base score, and held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tidelog.llm import attention, scoring

some = np.random.default_rng(3)


START = attention.successors(some.integers(0, 9, (attention.SYMBOLS, attention.SYMBOLS)))


def weights() -> attention.Weights:
    return {k: v + some.standard_normal(v.shape).astype(np.float32) * np.float32(0.1)
            for k, v in attention.first_weights().items()}


def test_probabilities_sum_to_one():
    seen = np.repeat(some.integers(0, attention.SYMBOLS, (1, attention.WINDOW)), attention.SYMBOLS, 0)
    at = np.arange(attention.SYMBOLS) * attention.WINDOW + 9
    scores, _ = attention.run(weights(), START, seen, at, np.arange(attention.SYMBOLS))
    assert abs(np.exp(scores.astype(float)).sum() - 1) < 1e-4


def test_slopes_match_differences():
    # In double precision, so that steps can be too small to meet the hidden layer's kinks.
    w, start = {k: v.astype(float) for k, v in weights().items()}, tuple(part.astype(float) for part in START)
    seen = some.integers(0, attention.SYMBOLS, (3, attention.WINDOW))
    at, wanted = np.arange(5, 90, 3), some.integers(0, attention.SYMBOLS, 29)
    _, slopes = attention.run(w, start, seen, at, wanted, learn=True)
    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        loss = []
        for step in (1e-5, -1e-5):
            moved = {**w, name: w[name].copy()}
            moved[name][place] += step
            loss.append(-attention.run(moved, start, seen, at, wanted)[0].mean())
        assert abs((loss[0] - loss[1]) / 2e-5 - slope[place]) < 0.001 * abs(slope[place]) + 1e-6, name


def test_windows_score_each_symbol_once():
    w = weights()
    lengths = [1, 2, 31, 32, 33, 56, 57, 300]
    symbols, starts = some.integers(0, attention.SYMBOLS, sum(lengths)), np.cumsum([0, *lengths[:-1]])
    expected = []
    for start, length in zip(starts, lengths):
        text = symbols[start:start + length]
        before, total = np.append(7, text[:-1]), 0.0
        for i in range(length):
            first = 0 if i < attention.WINDOW else (i - attention.WINDOW) // attention.FRESH * attention.FRESH + attention.FRESH
            seen = np.zeros((1, attention.WINDOW), int)
            seen[0, :i - first + 1] = before[first:i + 1]
            total += attention.run(w, START, seen, np.array([i - first]), text[i:i + 1])[0][0]
        expected.append(total)
    assert np.allclose(attention.log_probabilities(w, START, symbols, starts, 7), expected, rtol=1e-4)


def test_training_wants_each_symbol_once():
    lengths = [1, 31, 32, 33, 700]
    symbols, starts = some.integers(0, attention.SYMBOLS, sum(lengths)), np.cumsum([0, *lengths[:-1]])
    wanted = attention.training_windows(symbols, starts, 7)[:, 1:].ravel()
    assert wanted[wanted >= 0].tolist() == symbols.tolist()


def base_scores(rows) -> dict:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: [*re.findall("[^\x20\x09-\x0d]+", (t or "").translate(lower)), None]
    held = lambda doc: doc is not None and zlib.crc32(str(doc).encode()) % 5 == 1
    counts = Counter(w for doc, text in rows if not held(doc) for w in words(text))
    total = counts.total()
    return {doc: (held(doc), len(words(text)), sum(w in counts for w in words(text)), total,
                  sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words(text)))
            for doc, text in rows}


def run_job(spark, folder, rows):
    spark.createDataFrame([(*r, 7, 0.5) for r in rows], "doc_id long, text string, row int, score double") \
        .repartition(3).write.parquet(f"{folder}/documents.parquet")
    return scoring.text_scores_job(spark, str(folder)).collect()


def test_scores_of_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scoring, "COMMON_WORDS", 20)
    draw = random.Random(5)
    # Made-up sentences in a fixed order of words, and the same words shuffled.
    order = ["The", "old", "boat", "went", "out", "before", "dawn", "and", "came", "back", "empty."]
    rows = [(i, " ".join(order * draw.randint(10, 90)) + f" {draw.choice('abcdefg')}{i % 50}") for i in range(1500)]
    mixed = {i: " ".join(draw.sample(order * 5, 55)) for i in range(5000, 5100)}
    rows += [*mixed.items(), (9000, None), (9001, ""), (9002, " \n"), (None, "boat"), (9003, "The old boat " * 20_000)]
    found = {r.doc_id: r for r in run_job(spark, tmp_path, rows)}
    expected = base_scores(rows)
    assert len(found) == len(rows)
    for doc, (*exact, base) in expected.items():
        row = found[doc]
        assert [row.held_out, row.n_tokens, row.n_known, row.train_tokens] == exact
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    per_word = lambda docs: np.mean([found[d].score / found[d].n_tokens for d in docs if found[d].held_out])
    assert per_word(range(1500)) > 0.5 * per_word(mixed)
    assert found[9000].score == found[9001].score


def test_empty_and_single(spark, tmp_path):
    assert run_job(spark, tmp_path / "none", []) == []
    only, = run_job(spark, tmp_path / "one", [(0, "a b")])
    assert only.n_tokens == 3 and only.score < 0


def test_model_beats_words_on_held_out_texts(spark, tables):
    rows = [r for r in scoring.text_scores_job(spark, tables("sf0.1")).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
