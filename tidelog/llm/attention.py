"""A small causal language model with self-attention, in numpy.

The model reads symbols: the commonest subwords, each with one of its own, and
one for all others.  Symbols lie in ``GROUPS`` groups of equal size, so that a
symbol's probability is that of its group times that within the group, and
no token needs the scores of all symbols.

Counts of neighbouring symbols give the model its start: without attention it
foretells a symbol from the one before it.  Training adds what the rest of the
window tells.
"""

from __future__ import annotations

import numpy as np

SYMBOLS, GROUPS = 1024, 32
WINDOW, FRESH = 32, 24  # tokens of a window, and those that the window before it lacks
WIDTH, HEAD, HIDDEN = 32, 16, 24
BATCH = 128
BLOCK = 128  # windows scored at once
SHAPES = {
    "embed": (SYMBOLS, WIDTH), "place": (WINDOW, WIDTH),
    "query": (WIDTH, HEAD), "key": (WIDTH, HEAD), "value": (WIDTH, HEAD), "attend": (HEAD, WIDTH),
    "hidden": (WIDTH, HIDDEN), "hidden_bias": (HIDDEN,), "back": (HIDDEN, WIDTH),
    "group": (WIDTH, GROUPS), "member": (GROUPS, WIDTH, SYMBOLS // GROUPS),
}
LATER = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

# Pseudo-counts by which a symbol's successors lean on the counts of single symbols.
LEAN = 30

Weights = dict[str, np.ndarray]
Start = tuple[np.ndarray, np.ndarray]


def unpack(flat: np.ndarray) -> Weights:
    """The named weights in one flat array."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    return {name: part.reshape(shape).astype(np.float32)
            for (name, shape), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


def pack(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in SHAPES])


def first_weights() -> Weights:
    """Weights that know nothing of the window yet."""
    some = np.random.default_rng(0)
    weights = {}
    for name, shape in SHAPES.items():
        scale = {"embed": 0.3, "place": 0.05, "hidden_bias": 0, "back": 0.02, "group": 0.02, "member": 0.02}
        weights[name] = some.standard_normal(shape, np.float32) * np.float32(scale.get(name, shape[0] ** -0.5))
    return weights


def successors(pairs: np.ndarray) -> Start:
    """Log-probabilities after each symbol of every group, and of the symbols in it.

    ``pairs`` counts how often a symbol (second axis) follows another.
    """
    single = pairs.sum(0) + 0.5
    smooth = (pairs + LEAN * single / single.sum()).reshape(SYMBOLS, GROUPS, -1)
    groups = smooth.sum(2)
    return (np.log(groups / groups.sum(1, keepdims=True)).astype(np.float32),
            np.log(smooth / groups[:, :, None]).astype(np.float32))


def run(w: Weights, start: Start, seen: np.ndarray, at: np.ndarray, wanted: np.ndarray,
        learn: bool = False) -> tuple[np.ndarray, Weights]:
    """Log-probabilities of the symbols ``wanted`` after the places ``at``.

    ``seen`` holds windows of symbols, one per row, and ``at`` counts their places
    row by row.  ``start`` comes from ``successors``.  With ``learn``, also the gradients of the mean loss.
    """
    rows, n = len(seen), len(wanted)
    flat = w["embed"][seen]
    flat += w["place"]
    flat = flat.reshape(rows * WINDOW, WIDTH)
    query, key, value = ((flat @ w[k]).reshape(rows, WINDOW, HEAD) for k in ("query", "key", "value"))
    query *= np.float32(HEAD ** -0.5)
    focus = query @ key.transpose(0, 2, 1)
    focus += LATER
    focus, sums = exponentials(focus)
    focus /= sums
    found = (focus @ value).reshape(rows * WINDOW, HEAD)[at]
    state = found @ w["attend"]
    state += flat[at]
    hidden = state @ w["hidden"]
    hidden += w["hidden_bias"]
    np.maximum(hidden, 0, out=hidden)
    out = hidden @ w["back"]
    out += state

    group, member = np.divmod(wanted, SYMBOLS // GROUPS)
    order = np.argsort(group.astype(np.uint8), kind="stable")  # each group's tokens together, for one product each
    cuts = np.searchsorted(group[order], np.arange(GROUPS + 1))
    spans = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    out_sorted, member, each = out[order], member[order], np.arange(n)
    last = seen.ravel()[at]
    groups = start[0][last]
    groups += out @ w["group"]
    members = start[1][last[order], group[order]]
    for g, span in spans:
        members[span] += out_sorted[span] @ w["member"][g]
    log_p, log_m = groups[each, group], members[each, member]
    (groups, group_sums), (members, member_sums) = exponentials(groups), exponentials(members)
    log_p -= np.log(group_sums[:, 0])
    log_p[order] += log_m - np.log(member_sums[:, 0])
    if not learn:
        return log_p, {}

    d = {name: np.zeros_like(w[name]) for name in ("embed", "member")}
    groups /= group_sums
    groups[each, group] -= 1
    groups /= n
    members /= member_sums
    members[each, member] -= 1
    members /= n
    d["group"] = out.T @ groups
    d_sorted = np.empty_like(out)
    for g, span in spans:
        d["member"][g] = out_sorted[span].T @ members[span]
        d_sorted[span] = members[span] @ w["member"][g].T
    d_out = groups @ w["group"].T
    d_out[order] += d_sorted
    d["back"] = hidden.T @ d_out
    d_hidden = (d_out @ w["back"].T) * (hidden > 0)
    d["hidden"], d["hidden_bias"] = state.T @ d_hidden, d_hidden.sum(0)
    d_state = d_out + d_hidden @ w["hidden"].T
    d["attend"] = found.T @ d_state
    d_flat, d_found = np.zeros_like(flat), np.zeros((rows * WINDOW, HEAD), np.float32)
    d_flat[at], d_found[at] = d_state, d_state @ w["attend"].T
    d_found = d_found.reshape(rows, WINDOW, HEAD)
    d_focus = d_found @ value.transpose(0, 2, 1)
    d_focus -= (d_focus * focus).sum(-1, keepdims=True)
    d_focus *= focus
    for name, part in (("query", d_focus @ key * np.float32(HEAD ** -0.5)), ("key", d_focus.transpose(0, 2, 1) @ query),
                       ("value", focus.transpose(0, 2, 1) @ d_found)):
        part = part.reshape(rows * WINDOW, HEAD)
        d[name] = flat.T @ part
        d_flat += part @ w[name].T
    d["place"] = d_flat.reshape(rows, WINDOW, WIDTH).sum(0)
    by_symbol = np.argsort(seen, axis=None, kind="stable")
    symbols, firsts = np.unique(seen.ravel()[by_symbol], return_index=True)
    d["embed"][symbols] = np.add.reduceat(d_flat[by_symbol], firsts)
    return log_p, d


def exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``exp(x)``, written over ``x``, and its sums along the last axis.

    Values are cut at 60, far above any that a trained model gives, so that no
    sum overflows.
    """
    np.exp(np.minimum(x, 60, out=x), out=x)
    return x, x @ np.ones((x.shape[-1], 1), np.float32)


def train(weights: Weights, start: Start, windows: np.ndarray, rate: float, seed: int) -> Weights:
    """Weights after one pass over ``windows`` (``WINDOW + 1`` symbols a row, -1 beyond
    a text's end), with Adam steps."""
    weights = {name: part.copy() for name, part in weights.items()}
    mean, square = ({name: np.zeros_like(part) for name, part in weights.items()} for _ in range(2))
    order = np.random.default_rng(seed).permutation(len(windows))
    for step, first in enumerate(range(0, len(order), BATCH), 1):
        batch = windows[order[first:first + BATCH]]
        wanted = batch[:, 1:].ravel()
        at = np.flatnonzero(wanted >= 0)
        _, slopes = run(weights, start, np.maximum(batch[:, :-1], 0), at, wanted[at], learn=True)
        for name, slope in slopes.items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope * slope - square[name])
            weights[name] -= np.float32(rate) * (mean[name] / (1 - 0.9 ** step)) / (
                np.sqrt(square[name] / (1 - 0.99 ** step)) + np.float32(1e-8))
    return weights


class Texts:
    """The windows of several texts, whose symbols stand in one array.

    ``starts`` says where each text begins; none is empty.  ``before`` stands
    before a text's first symbol.  Windows begin every ``stride`` symbols.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, before: int, stride: int) -> None:
        self.symbols, ends = symbols, np.append(starts[1:], len(symbols))
        self.seen = np.roll(symbols, 1)
        self.seen[starts] = before
        number = np.maximum(-(-(ends - starts - (WINDOW - stride)) // stride), 1)
        self.text = np.repeat(np.arange(len(starts)), number)
        self.nth = np.arange(len(self.text)) - np.repeat(number.cumsum() - number, number)
        self.first, self.end = starts[self.text] + self.nth * stride, ends[self.text]
        self.context = np.where(self.nth > 0, WINDOW - stride, 0)

    def part(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols seen and wanted in some windows, and which of them count: a
        window's first places are context that the window before it has scored."""
        offset = np.arange(WINDOW)
        place = self.first[windows, None] + offset
        counts = (place < self.end[windows, None]) & (offset >= self.context[windows, None])
        place = np.minimum(place, len(self.symbols) - 1)
        return self.seen[place], self.symbols[place], counts


def training_windows(symbols: np.ndarray, starts: np.ndarray, before: int) -> np.ndarray:
    """All windows of the texts, as ``train`` takes them: every symbol is wanted once."""
    seen, wanted, counts = Texts(symbols, starts, before, WINDOW).part(slice(None))
    return np.column_stack([seen[:, 0], np.where(counts, wanted, -1)])


def log_probabilities(weights: Weights, start: Start, symbols: np.ndarray, starts: np.ndarray, before: int) -> np.ndarray:
    """Log-probability of each text's symbols, every one scored once."""
    texts, total = Texts(symbols, starts, before, FRESH), np.zeros(len(starts))
    for i in range(0, len(texts.text), BLOCK):
        seen, wanted, counts = texts.part(slice(i, i + BLOCK))
        scores, _ = run(weights, start, seen, np.flatnonzero(counts), wanted[counts])
        total += np.bincount(np.repeat(texts.text[i:i + BLOCK], counts.sum(1)), scores, len(starts))
    return total
