"""Update masks: variable-length, big-endian bitmasks in which bit n marks payload column n + 1 as changed."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import conv, getbit, length, lit, shiftright, substr, when


def has_bit(mask: Column, bit: Column) -> Column:
    """Check whether `bit` is set in the hex `mask`. Bit 0 is least significant; bits beyond the mask are unset."""
    digit_pos = length(mask) - shiftright(bit, 2)
    digit = conv(substr(mask, digit_pos, lit(1)), 16, 10).cast("int")
    return when(digit_pos >= 1, getbit(digit, bit % 4) == 1).otherwise(False)


def has_any_bit(mask: Column, bits: Iterable[int]) -> Column:
    return reduce(operator.or_, (has_bit(mask, lit(bit)) for bit in bits))
