"""Binary customer frames: big-endian int32 id, int32 byte length, UTF-8 name.

Encoding and decoding are column expressions (``substring`` on bytes, ``hex``,
``conv``), so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648


def _uint32(value: Column, position: int) -> Column:
    """Unsigned big-endian 32-bit integer at 1-based byte ``position``."""
    return F.conv(F.hex(F.substring(value, position, 4)), 16, 10).cast("bigint")


def _int32(value: Column, position: int) -> Column:
    raw = _uint32(value, position)
    return F.when(raw >= TWO_31, raw - TWO_32).otherwise(raw)


def decode_frame(value: Column) -> Column:
    """Struct ``(id int, name string, error string)`` of one frame.

    A null value gives all nulls; fewer than 8 bytes, a negative length or fewer
    than ``8 + length`` bytes give error ``short_frame``. Invalid UTF-8 becomes
    U+FFFD and bytes after the name are ignored.
    """
    size = F.octet_length(value)
    length = _int32(value, 5)
    short = (size < 8) | (length < 0) | (size < F.lit(8) + length)
    name = F.make_valid_utf8(F.substring(value, 9, length).cast("string"))
    good = value.isNotNull() & ~short
    return F.struct(
        F.when(good, _int32(value, 1).cast("int")).alias("id"),
        F.when(good, F.when(length == 0, F.lit("")).otherwise(name)).alias("name"),
        F.when(value.isNotNull() & short, F.lit("short_frame")).alias("error"),
    )


def encode_frame(key: Column, name: Column) -> Column:
    """Frame bytes for ``key`` (low 32 bits, two's complement) and UTF-8 ``name``.

    A null name is written with length 0 and no bytes.
    """
    name_bytes = F.coalesce(F.encode(name, "UTF-8"), F.unhex(F.lit("")))
    id_hex = F.lpad(F.hex(key.cast("bigint").bitwiseAND(F.lit(TWO_32 - 1))), 8, "0")
    len_hex = F.lpad(F.hex(F.octet_length(name_bytes).cast("bigint")), 8, "0")
    return F.unhex(F.concat(id_hex, len_hex, F.hex(name_bytes)))
