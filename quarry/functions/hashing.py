"""Shard numbers that agree with a Java ``String.hashCode`` partitioner.

A client's shard is ``(h & 0x7fffffff) % n`` where ``h`` is the Java string
hash of its first address token: ``h = 31 * h + unit`` over the string's
UTF-16 code units, wrapping at 32 bits.  Masking the sign bit of a 32-bit
value equals taking it modulo 2^31, and ``31 * h + unit`` modulo 2^31 only
depends on ``h`` modulo 2^31, so the fold runs modulo 2^31 in BIGINT and never
overflows.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MOD = 1 << 31


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash_masked(s) -> Column:
    """``String.hashCode() & 0x7fffffff`` of a string column (BIGINT)."""
    units = F.hex(F.encode(_col(s), "UTF-16BE"))   # four hex digits per code unit
    n_units = (F.length(units) / 4).cast("int")
    folded = F.aggregate(
        F.sequence(F.lit(0), n_units - 1),
        F.lit(0).cast("bigint"),
        lambda h, i: (h * 31 + F.conv(F.substring(units, i * 4 + 1, 4), 16, 10).cast("bigint")) % _MOD,
    )
    return F.when(n_units > 0, folded).otherwise(F.lit(0).cast("bigint"))


def java_hash_shard(token, n: int) -> Column:
    """Shard in ``[0, n)`` of a token; 0 when the token is NULL."""
    if n < 1:
        raise ValueError("the number of shards must be at least 1")
    return F.coalesce((java_string_hash_masked(token) % n).cast("int"), F.lit(0))
