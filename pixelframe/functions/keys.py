"""Seeded, partition-independent hash keys for shuffling, splitting and sharding.

``seeded_key(seed, id)`` is the first 8 hex digits of the lowercase MD5 of ``'<seed>:<id>'``
read as an unsigned 32-bit integer. It depends only on the row's own id, so a split or a
permutation never depends on how rows are partitioned or ordered, and any engine with MD5
gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SPACE = 1 << 32


def seeded_key(seed: int, id_col: Column | str) -> Column:
    """Unsigned 32-bit key from MD5 of ``'<seed>:<id>'`` (bigint)."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{seed}:"), col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def test_threshold(test_size: float) -> int:
    """Keys below this value are test rows: ``floor(test_size * 2^32)``."""
    return int(test_size * KEY_SPACE)
