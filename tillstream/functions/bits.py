"""Integer bitsets stored as 64-bit words, which ``bit_or`` can pre-aggregate before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(bit_index: Column) -> Column:
    """Return the index of the 64-bit word containing the given bit."""
    return F.shiftright(bit_index, 6)


def bit_mask(bit_index: Column) -> Column:
    """Return a mask with only the given bit set within its 64-bit word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
