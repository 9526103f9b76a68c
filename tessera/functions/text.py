"""Splitting lines into tokens and fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def whitespace_tokens(line: Column) -> Column:
    """Tokens of a line split on runs of ASCII white space.

    Leading white space yields an empty first token and trailing white space an
    empty last token, so token positions are exactly those of a regex split.
    """
    return F.split(line, ASCII_WHITESPACE_RUN, -1)


def token(tokens: Column, index: int) -> Column:
    """Zero-based token, NULL when the line is too short."""
    return F.get(tokens, F.lit(index))


def pipe_fields(line: Column) -> Column:
    """Fields between '|' characters, empty fields kept, also at the end."""
    return F.split(line, r"\|", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, NULL when absent."""
    return F.get(fields, F.lit(index))
