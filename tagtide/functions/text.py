"""Tokens and hashtags of post text.

Text splits at U+0020 only: tabs, line breaks and no-break spaces stay inside
tokens.  Trailing empty tokens are dropped, as Java's String.split does, and a
text made only of spaces has no tokens.  A hashtag is a token whose first
character is ``#``; the trending counts keep those that hold an ASCII letter
and no line terminator.  Nothing is normalized: case, punctuation and Unicode
form all distinguish hashtags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token that starts with '#': '#' at the start of the text or after a space,
# then every character up to the next space.
HASHTAG_TOKEN = r"(?<![^ ])#[^ ]*"
# ASCII letters, one of which a counted hashtag must hold.
ASCII_LETTER = r"[A-Za-z]"
# Line terminators (LF, CR, NEL, LS, PS), none of which a counted hashtag may hold.
LINE_TERMINATOR = r"[\n\r\u0085\u2028\u2029]"


def tokens(text: Column) -> Column:
    """Array of the space-separated tokens of ``text``, trailing empties dropped."""
    trimmed = F.rtrim(text)
    only_spaces = (F.length(text) > 0) & (F.length(trimmed) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))


def is_hashtag(token: Column) -> Column:
    """True when the token's first character is '#'."""
    return token.startswith("#")


def is_latin_hashtag(token: Column) -> Column:
    """True for a token with an ASCII letter and no line terminator."""
    return token.rlike(ASCII_LETTER) & ~token.rlike(LINE_TERMINATOR)


def hashtags(text: Column) -> Column:
    """Array of the counted hashtags of ``text``, in order, repeats kept.

    Equal to filtering ``tokens(text)`` with ``is_hashtag`` and
    ``is_latin_hashtag``, but matches hashtag tokens directly so that other
    words never become rows.
    """
    return F.filter(F.regexp_extract_all(text, F.lit(HASHTAG_TOKEN), 0), is_latin_hashtag)


def may_hold_hashtag(raw: Column) -> Column:
    """False only for a raw JSON line that cannot yield a hashtag.

    A hashtag needs a '#' in the decoded text, which the raw line holds either
    as '#' or as the JSON escape \\u0023.  Lines without either are dropped
    before parsing in batch jobs that only count hashtags.  Streams do not use
    it: rows without hashtags must still reach the watermark.
    """
    return raw.contains("#") | raw.contains("\\u0023")
