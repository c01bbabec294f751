"""Customer identity: the buyer id and the compact signed 64-bit customer key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A customer id ends in sixteen hexadecimal digits; those digits are the compact key.
KEY_DIGITS = 16


def buyer(customer_id: Column) -> Column:
    """The buyer a purchase belongs to: the id in lower case (store rows may be upper case)."""
    return F.lower(customer_id)


def buyer_digest(customer_id: Column) -> Column:
    """16 bytes (MD5) that stand for the buyer where only their identity matters: a quarter of
    the id's length, which is most of what a shuffled purchase row weighs."""
    return F.unhex(F.md5(buyer(customer_id)))


def packed_buyer(customer_id: Column) -> Column:
    """The buyer as bytes that ``unpacked_buyer`` turns back: 32 for an id of 64 hex digits. Any
    other id is kept as text, with one more byte if it has 32 or more, so that none looks packed."""
    text = buyer(customer_id).cast("binary")
    plain = F.when(F.octet_length(text) < 32, text).otherwise(F.concat(text, F.lit(bytearray(1))))
    return F.coalesce(F.when(F.length(customer_id) == 64, F.unhex(customer_id)), plain)


def unpacked_buyer(packed: Column) -> Column:
    n = F.octet_length(packed)
    return (F.when(n == 32, F.lower(F.hex(packed))).when(n < 32, packed.cast("string"))
             .otherwise(F.substring(packed, F.lit(1), n - 1).cast("string")))


def has_hex_suffix(customer_id: Column) -> Column:
    """True when the id ends in sixteen hexadecimal digits; null for a null id.

    ``unhex`` of the last sixteen characters is null exactly when one of them is not a
    hex digit. It is checked this way rather than with an end-anchored regular
    expression, which the regex engine tries at every position of the id.
    """
    return ((F.length(customer_id) >= KEY_DIGITS)
            & F.unhex(F.substring(customer_id, -KEY_DIGITS, KEY_DIGITS)).isNotNull())


def compact_key(customer_id: Column) -> Column:
    """The last sixteen hex digits, case ignored, as a signed two's-complement long.

    ``conv`` with a negative target base yields the signed value, so keys from
    ``8000000000000000`` upward become negative instead of overflowing. ``conv`` would
    also accept malformed text and return some other number, so ids that do not end in
    sixteen hex digits give null.
    """
    digits = F.substring(customer_id, -KEY_DIGITS, KEY_DIGITS)
    return F.when(has_hex_suffix(customer_id),
                  F.conv(digits, 16, -10).cast("long"))
