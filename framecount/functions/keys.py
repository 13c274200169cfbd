"""Record keys: capture time as an 8-byte big-endian signed epoch-millisecond integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_ok(key: Column) -> Column:
    """True when the key is present and exactly 8 bytes long."""
    return F.coalesce(F.octet_length(key) == 8, F.lit(False))


def key_to_millis(key: Column) -> Column:
    """Big-endian signed 64-bit value of an 8-byte key; null for any other key.

    ``conv`` with a negative target base reads the hex digits as a two's-complement
    64-bit number, so ``FF..FF`` gives -1 and ``80..00`` the least long.
    """
    return F.when(key_ok(key), F.conv(F.hex(key), 16, -10).cast("long"))


def millis_to_key(ts_ms: Column) -> Column:
    """Inverse of :func:`key_to_millis`: the 8-byte big-endian encoding of a long."""
    return F.unhex(F.lpad(F.hex(ts_ms.cast("long")), 16, "0"))
