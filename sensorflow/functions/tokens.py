"""Splitting lines into tokens on single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(line: Column) -> Column:
    """The tokens of a line, split on the space character U+0020 only.

    Leading and inner empty tokens are kept and trailing ones dropped; an empty
    line gives one empty token and a line of spaces gives none.  Tabs, carriage
    returns, no-break and ideographic spaces stay inside tokens; case,
    punctuation and Unicode form are kept.  Joining the tokens with single
    spaces gives the line without its trailing spaces.
    """
    trimmed = _rtrim_spaces(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def _rtrim_spaces(line: Column) -> Column:
    # Spark's rtrim removes only U+0020, which is what the tokenizer needs.
    return F.rtrim(line)
