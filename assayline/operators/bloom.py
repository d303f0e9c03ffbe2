"""A blocked Bloom filter in built-in functions, which thins out a large table before it is shuffled for a join.

Each key sets a few bits in one 64-bit word. The filter is the table of the words that are not zero, so it is as small
as the keys are few, and never has more than a fixed number of rows. More keys only make it let more rows through.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lets about one row in 10,000 through by chance for a million keys, and one in 30 for eight million.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


def bloom_filter_rows(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], words: int = FILTER_WORDS
) -> DataFrame:
    """All ``rows`` whose ``key`` is among those of ``wanted``, with null equal to null, and a few others by chance.

    ``rows`` is not shuffled. The key's columns must have the same types on both sides.
    """
    if rows.select(*key).dtypes != wanted.select(*key).dtypes:
        raise TypeError("equal values of different types do not hash alike")
    digest = F.xxhash64(*key)
    word_no = F.shiftrightunsigned(digest, 6 * _BITS_PER_KEY) % words
    places = (
        F.shiftright(digest, 6 * number).bitwiseAND(63).cast("int")
        for number in range(_BITS_PER_KEY)
    )
    single = (
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    )
    bits = reduce(lambda some, one: some.bitwiseOR(one), single)
    filter_words = wanted.groupBy(word_no.alias("_word_no")).agg(
        F.bit_or(bits).alias("_word")
    )
    passes = (word_no == F.col("_word_no")) & (F.col("_word").bitwiseAND(bits) == bits)
    return rows.join(F.broadcast(filter_words), passes, "left_semi")
