"""Seeded samples of a bounded expected size, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_share(key: Column, wanted: Column | int, total: Column | int, salt: str) -> Column:
    """True for about ``wanted`` of ``total`` rows, chosen by a hash of ``key``: reruns agree."""
    draw = F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 31))
    wanted = F.lit(wanted) if isinstance(wanted, int) else wanted
    total = F.lit(total) if isinstance(total, int) else total
    return draw < wanted * F.lit(float(1 << 31)) / total
