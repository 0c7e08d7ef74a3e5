"""String hash expressions evaluated inside Spark.

Both hashes walk the characters of a string with a higher-order ``aggregate``
so they run on the JVM inside code generation; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _utf16_units(s: Column) -> Column:
    """UTF-16 code units of ``s`` as an array of longs (surrogate pairs split, as the JVM sees them).

    ASCII text, such as ids and addresses, has one unit per character; only other text takes the way through hex digits.
    """
    ascii_units = F.transform(F.split(s, ""), lambda c: F.ascii(c).cast("long"))
    hexed = F.hex(F.encode(s, "UTF-16BE"))
    n_units = F.length(hexed) / F.lit(4)
    positions = F.sequence(F.lit(0), (n_units - F.lit(1)).cast("int"))
    units = F.transform(positions, lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"))
    return (F.when(F.octet_length(s) == 0, F.array().cast("array<long>"))
             .when(F.octet_length(s) == F.length(s), ascii_units).otherwise(units))


def jvm_string_hash(s: Column) -> Column:
    """Java ``String.hashCode``: ``h = 31 * h + unit`` over UTF-16 units, signed 32-bit.

    Wrapping is applied at every step with ``pmod`` on longs, then the
    unsigned result is mapped to the signed range. Null input gives null.
    """
    acc = F.aggregate(
        _utf16_units(s),
        F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(31) + c, F.lit(_TWO_32)),
    )
    return F.when(s.isNull(), F.lit(None)).otherwise(to_signed_int32(acc))


def to_signed_int32(unsigned: Column) -> Column:
    """Map a long in ``[0, 2^32)`` to the signed 32-bit integer with the same bits."""
    return F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(unsigned).cast("int")


def scaled_hash(h: Column, factor: int = 23, shift: int = -10000) -> Column:
    """``h * factor + shift`` wrapped to signed 32 bits (the scaled fingerprint variant)."""
    return to_signed_int32(F.pmod(h.cast("long") * F.lit(factor) + F.lit(shift), F.lit(_TWO_32)))


def polynomial_offset(s: Column, base: int = 61, bits: int = 29) -> Column:
    """``h = h * base + code`` over the characters of ``s``, kept modulo ``2^bits``.

    This is the bit offset a visitor takes in a ``2^bits``-bit visitor map.
    """
    modulus = F.lit(1 << bits)
    return F.aggregate(
        _utf16_units(s),
        F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(base) + c, modulus),
    )
