"""Repeatable key hashing for splits: the label depends on the key alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 123


def unit_hash(*keys: str | Column, seed: int = SPLIT_SEED) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<seed>|k1|k2...') read as an unsigned number / 2^32."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    text = F.concat_ws("|", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_label(u: Column, train: float = 0.6, validate: float = 0.8) -> Column:
    """'train' below the first cut, 'validate' below the second, else 'test'."""
    return F.when(u < train, "train").when(u < validate, "validate").otherwise("test")
