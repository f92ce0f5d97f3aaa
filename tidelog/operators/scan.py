"""Running (prefix) aggregates per key in log order, safe under key skew.

A running result per record, such as "the word's count up to this token" or
"the account's balance after this transaction", is a window over the key's
records ordered by log position.  A plain ``Window.partitionBy(key)`` puts
all of a key's rows in one task, and a hot key may hold a third of the log.

``running`` therefore works in two levels when the log is large:

1. Rows are cut into *blocks*, contiguous ranges of the log order (``seq``).
   Per ``(key, block)`` a partial aggregate gives the block's total, its max,
   or its last value; these block rows are small.
2. A window per key over the block rows (ordered by block) gives, for each
   block, the aggregate of all earlier blocks.
3. The rows are joined to those priors on ``(key, block)`` and a window per
   ``(key, block)`` finishes the job; the two are combined.

The largest group any task sorts is one key's rows within one block, which
is bounded by the block size however hot the key is.  Both joins and
windows share the ``(key, block)`` hash partitioning, so the rows shuffle
once.  With a single block the operator is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "count", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``kind`` is sum, count, max, min or last (the newest non-null value).
    ``inclusive`` covers the row itself; exclusive covers earlier rows only.
    """

    name: str
    kind: str
    column: str
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def seq_block_width(df: DataFrame, rows_per_block: int, order: str = "seq") -> int:
    """Width of ``order`` ranges holding about ``rows_per_block`` rows each.

    Reads only the ``order`` column.
    """
    return _width_and_blocks(df, rows_per_block, order)[0]


def width_of_many_blocks(df: DataFrame, rows_per_block: int, order: str = "seq") -> int | None:
    """``seq_block_width``, or None when one block holds all rows, so that a
    plain window does without the second level and its join."""
    width, blocks = _width_and_blocks(df, rows_per_block, order)
    return width if blocks > 1 else None


def _width_and_blocks(df: DataFrame, rows_per_block: int, order: str) -> tuple[int, int]:
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"),
                   F.max(order).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n or lo is None:
        return 1, 0
    blocks = -(-n // rows_per_block)
    return max(1, -(-(hi - lo + 1) // blocks)), blocks


def seq_block(width: int | None) -> Column | None:
    """The block of a row by its ``seq``; None for a single block."""
    return None if width is None else F.floor(F.col("seq") / F.lit(width))


def _block_agg(spec: Running, order_struct: Column) -> Column:
    c = F.col(spec.column)
    if spec.kind == "sum":
        return F.sum(c)
    if spec.kind == "count":
        return F.count(c)
    if spec.kind == "max":
        return F.max(c)
    if spec.kind == "min":
        return F.min(c)
    # last: the value of the newest row whose value is not null.
    return F.max_by(c, F.when(c.isNotNull(), order_struct))


def _window_agg(spec: Running, w) -> Column:
    c = F.col(spec.column)
    if spec.kind == "sum":
        return F.sum(c).over(w)
    if spec.kind == "count":
        return F.count(c).over(w)
    if spec.kind == "max":
        return F.max(c).over(w)
    if spec.kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _prior_agg(spec: Running, block_col: str, w) -> Column:
    c = F.col(block_col)
    if spec.kind in ("sum", "count"):
        return F.sum(c).over(w)
    if spec.kind == "max":
        return F.max(c).over(w)
    if spec.kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _combine(spec: Running, prior: Column, local: Column) -> Column:
    if spec.kind in ("sum", "count"):
        return F.coalesce(prior, F.lit(0)) + F.coalesce(local, F.lit(0))
    if spec.kind == "max":
        return F.greatest(prior, local)
    if spec.kind == "min":
        return F.least(prior, local)
    return F.coalesce(local, prior)


def _frame(w, inclusive: bool):
    return w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            aggs: Sequence[Running], block: Column | None = None) -> DataFrame:
    """Add one column per ``Running`` spec: the aggregate over the same key's
    rows up to this one in ``order``.

    ``order`` must be a total order within a key.  ``block`` is an integer
    column that never decreases along ``order`` (for example
    ``floor(seq / width)``, see ``seq_block_width``); without it a single
    window per key is used.  Keys must not be null: drop or route null-key
    rows before calling.
    """
    keys, order = list(keys), list(order)
    if block is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[
            (F.coalesce(_window_agg(s, _frame(w, s.inclusive)), F.lit(0))
             if s.kind in ("sum", "count") else _window_agg(s, _frame(w, s.inclusive))
             ).alias(s.name) for s in aggs])

    rows = df.withColumn("_block", block)
    order_struct = F.struct(*[F.col(c) for c in order])
    block_rows = rows.groupBy(*keys, "_block").agg(*[
        _block_agg(s, order_struct).alias(f"_b_{s.name}") for s in aggs])
    bw = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    priors = block_rows.select(*keys, "_block", *[
        _prior_agg(s, f"_b_{s.name}", bw).alias(f"_p_{s.name}") for s in aggs])

    joined = rows.join(priors, on=[*keys, "_block"], how="left")
    lw = Window.partitionBy(*keys, "_block").orderBy(*order)
    out = joined.select("*", *[
        _combine(s, F.col(f"_p_{s.name}"), _window_agg(s, _frame(lw, s.inclusive))).alias(s.name)
        for s in aggs])
    return out.drop("_block", *[f"_p_{s.name}" for s in aggs])


def running_with_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        aggs: Sequence[Running], log: DataFrame | None = None,
                        rows_per_block: int = 4_000_000, order_col: str = "seq") -> DataFrame:
    """``running`` with blocks sized from the log: ``log`` (default ``df``) is
    measured on ``order_col`` to cut it into ranges of ``rows_per_block``."""
    width = seq_block_width(log if log is not None else df, rows_per_block, order_col)
    block = None if width is None else F.floor(F.col(order_col) / F.lit(width))
    return running(df, keys, order, aggs, block=block)
