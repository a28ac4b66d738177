"""UTF-8 payload decoding and encoding for queue message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(body: Column) -> Column:
    """Text of a binary body; each ill-formed sequence becomes U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def is_valid_utf8(body: Column) -> Column:
    """True when the body is well-formed UTF-8 and decodes without replacement."""
    return F.is_valid_utf8(body.cast("string"))


def encode_utf8(text: Column) -> Column:
    """UTF-8 bytes of ``text``."""
    return F.encode(text, "UTF-8")
