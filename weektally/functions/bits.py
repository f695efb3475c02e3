"""Bitmask operations on sets of small integers, stored in a non-negative BIGINT."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def has_bit(mask: Column, position: Column) -> Column:
    return mask.bitwiseAND(bit_mask(position)) != 0


def clear_bits(mask: Column, bits_to_clear: Column) -> Column:
    return mask.bitwiseAND(F.bitwise_not(bits_to_clear))


def lowest_bit(mask: Column) -> Column:
    """Return the position of the lowest set bit, or null if no bit is set."""
    return F.when(mask != 0, F.bit_count(mask.bitwiseAND(-mask) - 1))


def highest_bit(mask: Column) -> Column:
    """Return the position of the highest set bit, or null if no bit is set."""
    return F.when(mask != 0, F.length(F.bin(mask)) - 1)
