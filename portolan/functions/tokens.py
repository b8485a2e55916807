"""Whitespace tokenisation of text lines.

A token is a maximal run of non-white-space characters, so leading, trailing and repeated
spaces or tabs never create empty tokens or shift fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\S+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_tokens(line: Column | str) -> Column:
    """``array<string>`` of the line's tokens; empty for a blank line."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def token_at(tokens: Column | str, index: int) -> Column:
    """Token at zero-based ``index``, NULL when the line is shorter."""
    return F.get(_col(tokens), index)


def token_tail(tokens: Column | str, skip: int = 1) -> Column:
    """All tokens after the first ``skip`` ones."""
    t = _col(tokens)
    return F.slice(t, skip + 1, F.greatest(F.size(t) - skip, F.lit(0)))


def entry_term_id(entry: Column | str) -> Column:
    """Term id of a ``term:weight`` entry: its text before the first colon (all of it if none)."""
    return F.substring_index(_col(entry), ":", 1)
