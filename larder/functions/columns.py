"""Column expressions: UTC calendar parts, half-to-even rounding, HMAC-SHA256."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall(ts: Column | str) -> Column:
    """The timestamp shifted so that rendering it in the session zone shows UTC wall time."""
    return F.to_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, F.current_timezone())


def utc_date_id(ts: Column | str) -> Column:
    """The UTC calendar day of an instant as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_wall(ts), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant as a DATE."""
    return F.to_date(utc_wall(ts))


def utc_parts(ts: Column | str) -> list[Column]:
    """Zero-padded UTC year, month and day strings, named ``year``, ``month``, ``day``."""
    wall = utc_wall(ts)
    return [
        F.date_format(wall, "yyyy").alias("year"),
        F.date_format(wall, "MM").alias("month"),
        F.date_format(wall, "dd").alias("day"),
    ]


def round_even(x: Column) -> Column:
    """Round to a whole number, ties to even (Python's ``round``)."""
    return F.bround(x, 0)


def round_even_places(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties to even on the scaled value ``x * 10**places``.

    Scaling first keeps values such as 0.545 on the same side as NumPy and Python
    would put the decimal value, where ``bround(x, 2)`` works on the binary double.
    """
    scale = 10.0**places
    return F.bround(x * F.lit(scale), 0) / F.lit(scale)


def hmac_key_pads(key: Column) -> tuple[Column, Column]:
    """Inner and outer HMAC-SHA256 key pads (64 bytes each) of binary ``key`` (RFC 2104).

    Derive them once per key (per tenant), then call :func:`hmac_sha256_hex` per
    message; keys longer than the 64-byte block are hashed first.
    """
    k = F.when(F.octet_length(key) > 64, F.unhex(F.sha2(key, 256))).otherwise(key)
    hex_key = F.rpad(F.hex(k), 128, "0")
    return _xor_hex(hex_key, 0x36), _xor_hex(hex_key, 0x5C)


def _xor_hex(hex_key: Column, pad: int) -> Column:
    """XOR every byte of a 64-byte key given as 128 hex digits with ``pad``; binary result."""
    byte_values = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: F.conv(F.substring(hex_key, i * 2 + 1, 2), 16, 10).cast("int"),
    )
    xored = F.transform(byte_values, lambda b: F.lpad(F.hex(b.bitwiseXOR(F.lit(pad))), 2, "0"))
    return F.unhex(F.array_join(xored, ""))


def hmac_sha256_hex(ipad: Column, opad: Column, message: Column) -> Column:
    """Lowercase hex HMAC-SHA256 of binary ``message`` given the key pads of :func:`hmac_key_pads`.

    Only ``sha2``, ``concat`` and ``unhex`` run per message, all inside whole-stage codegen.
    """
    inner = F.unhex(F.sha2(F.concat(ipad, message), 256))
    return F.sha2(F.concat(opad, inner), 256)


def has_fraction(text: Column) -> Column:
    """Whether a number written as text has a digit other than 0 after its point."""
    return text.rlike(r"\.[0-9]*[1-9]")
