"""Padding of id sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_fixed(ids: Column | str, n: int) -> Column:
    """Left-pad with 0 to length n, keeping the last n ids when longer."""
    a = _col(ids)
    size = F.size(a)
    return F.when(size >= n, F.slice(a, size - n + 1, n)).otherwise(
        F.concat(F.array_repeat(F.lit(0), F.lit(n) - size), a))


def pad_to_word_count(ids: Column | str, n_words: Column | str) -> Column:
    """Right-pad known-word ids with 0 up to the cleaned word count; never truncates."""
    a = _col(ids)
    return F.concat(a, F.array_repeat(F.lit(0), F.greatest(_col(n_words) - F.size(a), F.lit(0))))
