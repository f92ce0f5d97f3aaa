"""Lower-casing and word tokenizing of text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: ASCII letter, digit or underscore.  Everything else,
# accented and non-Latin letters included, separates words.
WORD_RUN = r"[A-Za-z0-9_]+"
# A line that opens with separators and then has a word yields a leading
# empty token, as does the empty line.
LEADING_SEPARATOR_THEN_WORD = r"^[^A-Za-z0-9_]+[A-Za-z0-9_]"


def lowercase_text(col: Column | str) -> Column:
    """Unicode default full case mapping, independent of locale.

    ``İ`` becomes ``i`` followed by U+0307 and a final sigma is kept final.
    """
    return F.lower(F.col(col) if isinstance(col, str) else col)


def tokenize_text(col: Column | str) -> Column:
    """Split text at every run of non-word characters.

    The pieces between separator runs are the tokens; empty pieces at the end
    are dropped, a leading one is kept, and text with no separator at all is
    one token, itself (so ``''`` gives ``['']`` and ``'!!!'`` gives ``[]``).
    Null text gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    words = F.regexp_extract_all(c, F.lit(WORD_RUN), 0)
    leading_empty = (c == F.lit("")) | c.rlike(LEADING_SEPARATOR_THEN_WORD)
    return F.when(leading_empty, F.concat(F.array(F.lit("")), words)).otherwise(words)


def line_tokens(col: Column | str) -> Column:
    """Tokens of the lower-cased line: what the word count counts."""
    return tokenize_text(lowercase_text(col))
