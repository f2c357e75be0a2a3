"""Codecs for broker records: payload decoding and the ``text=label`` result format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_SEPARATOR = "="
# Placeholders printed when a compatibility split has no part 0 or part 1.
MISSING_PART_0 = "%{[message][0]}"
MISSING_PART_1 = "%{[message][1]}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str) -> Column:
    """UTF-8 bytes to text; each invalid byte sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the payload bytes are valid UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def encode_payload(text: Column | str) -> Column:
    """Text to UTF-8 bytes (null stays null)."""
    return F.encode(_col(text), "UTF-8")


def encode_result(text: Column | str, sentiment: Column | str) -> Column:
    """``text=label`` without escaping; null text is written as ''."""
    return F.concat(F.coalesce(_col(text), F.lit("")), F.lit(RESULT_SEPARATOR),
                    F.coalesce(_col(sentiment), F.lit("")))


def has_separator(message: Column | str) -> Column:
    return F.instr(_col(message), RESULT_SEPARATOR) > 0


def result_text(message: Column | str) -> Column:
    """Everything before the last '=' (newlines and earlier '=' kept)."""
    return F.regexp_extract(_col(message), r"(?s)^(.*)=", 1)


def result_label(message: Column | str) -> Column:
    """Everything after the last '='."""
    return F.regexp_extract(_col(message), r"(?s)=([^=]*)$", 1)


def split_compat(message: Column | str) -> Column:
    """Split on every '=' and drop trailing empty parts, as a string split would."""
    parts = F.split(_col(message), RESULT_SEPARATOR, -1)
    # drop trailing empty strings: keep up to the last non-empty element
    last_kept = F.array_max(F.filter(
        F.transform(parts, lambda p, i: F.when(p != "", i + 1).otherwise(F.lit(0))),
        lambda i: i > 0))
    return F.slice(parts, 1, F.coalesce(last_kept, F.lit(0)))


def compat_part(message_parts: Column | str, index: int) -> Column:
    """Part ``index`` of a compatibility split, or its placeholder when missing."""
    placeholder = MISSING_PART_0 if index == 0 else MISSING_PART_1
    return F.coalesce(F.get(_col(message_parts), index), F.lit(placeholder))
