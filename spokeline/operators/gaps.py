"""Gap detection in integer sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.operators.ordered import previous, with_running_aggregates
from spokeline.scratch import checkpoint

_WORD_BITS = 64


def find_missing_ranges(
    df: DataFrame, group_by: Sequence[str], value: Column
) -> DataFrame:
    """Return the maximal ranges of missing integers between each group's minimum and maximum `value`.

    The result has the group columns, `first_missing`, `last_missing` and the range's `length`. Values are
    packed into 64-bit bitmap words before the shuffle, so only runs of consecutive values are sorted.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(value, _WORD_BITS).cast("int")
    )
    bitmap_words = df.groupBy(
        *group_by, (value - F.pmod(value, _WORD_BITS)).alias("base")
    ).agg(F.bit_or(bit_mask).alias("word"))
    word = F.col("word")
    run_starts = _decode_bitmap_word(
        word.bitwiseAND(F.bitwise_not(F.shiftleft(word, 1)))
    )
    run_ends = _decode_bitmap_word(
        word.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(word, 1)))
    )
    runs = bitmap_words.select(
        *group_by, F.inline(F.arrays_zip(run_starts, run_ends)).alias("first", "last")
    )
    return (
        with_running_aggregates(
            checkpoint(runs), group_by, ["first"], last_before=previous("last")
        )
        .select(
            *group_by,
            (F.col("last_before") + 1).alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
            (F.col("first") - F.col("last_before") - 1).alias("length"),
        )
        .filter(F.col("length") > 0)
    )


def _decode_bitmap_word(word: Column) -> Column:
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)),
        lambda bit: F.getbit(word, bit) == 1,
    )
    return F.transform(set_bits, lambda bit: F.col("base") + bit)
