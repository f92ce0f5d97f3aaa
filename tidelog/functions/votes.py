"""Parsing ``user,colour`` vote lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The colours a vote may name, compared after lower-casing, in full.
VALID_COLOURS = ("red", "green", "blue")


def comma_fields(col: Column | str) -> Column:
    """Fields of a comma-separated line with empty fields at the end dropped.

    ``'kai,'`` gives ``['kai']``, ``','`` gives ``[]``, ``',green'`` gives
    ``['', 'green']`` and a line with no comma is one field, itself.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r",+\z", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1))


def vote_parts(value: Column | str) -> dict[str, Column]:
    """user, colour and status of a vote line.

    status is ``rejected`` for a null line or a line with a comma that keeps
    fewer than two fields, ``filtered`` for a line without a comma or with a
    colour that is not exactly red, green or blue after lower-casing, else
    ``valid``.  user and colour are fields 1 and 2 lower-cased, untrimmed,
    null when there are fewer than two fields; later fields are ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    fields = comma_fields(v)
    has_two = F.size(fields) >= 2
    user = F.when(has_two, F.lower(F.get(fields, 0)))
    colour = F.when(has_two, F.lower(F.get(fields, 1)))
    has_comma = F.instr(v, ",") > 0
    status = (
        F.when(v.isNull(), F.lit("rejected"))
        .when(has_comma & ~has_two, F.lit("rejected"))
        .when(~has_comma, F.lit("filtered"))
        .when(colour.isin(*VALID_COLOURS), F.lit("valid"))
        .otherwise(F.lit("filtered"))
    )
    reason = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(has_comma & ~has_two, F.lit("missing_field"))
    )
    return {"user": user, "colour": colour, "status": status, "reason": reason}
