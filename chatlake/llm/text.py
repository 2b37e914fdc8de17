"""Column expressions over whole texts, shared by the operators that stay in SQL.

A word is a longest run of characters other than the space and the control
characters tab to carriage return. A null text has no words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = "[ \t-\r]+"
# Bits b and b + 32 of a hash, counted together in the two halves of one long.
_TWO_LANES = 0x0000000100000001
_LOW_HALF = 0x00000000FFFFFFFF


def split_words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def bit_votes(hashed: Column, weight: Column) -> list[Column]:
    """32 aggregates that sum ``weight`` over the set bits of a 64-bit hash.

    Each sum holds two bits' totals, so the totals stay exact while the weights
    of one group add up to less than 2**32.
    """
    return [
        F.sum(F.shiftrightunsigned(hashed, bit).bitwiseAND(F.lit(_TWO_LANES)) * weight).alias(
            f"votes_{bit}"
        )
        for bit in range(32)
    ]


def majority_bits(total: Column) -> Column:
    """The fingerprint whose bits were set in more than half of ``total``."""
    bits = []
    for bit in range(32):
        votes = F.col(f"votes_{bit}")
        low, high = votes.bitwiseAND(F.lit(_LOW_HALF)), F.shiftrightunsigned(votes, 32)
        for count, place in ((low, bit), (high, bit + 32)):
            value = 1 << place
            value -= 1 << 64 if place == 63 else 0
            bits.append(F.when(count * 2 > total, F.lit(value)).otherwise(F.lit(0).cast("long")))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def hex16(fingerprint: Column) -> Column:
    """A 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
