"""Bloom filter that prunes rows before a join's shuffle when the other side has too many keys to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillsift.sources.scratch import materialize

MAX_FILTER_WORDS = 1 << 21


def in_bloom_filter(
    keys: DataFrame, on: Sequence[str], expected_count: int, *, written: bool = False
) -> Column:
    """Return a Bloom filter membership predicate for `keys`, sized for about `expected_count` keys.

    The predicate is true for every matching key, including null, with a few false positives. It is never null.

    The filter is capped at 16 MB. Beyond roughly ten million keys it saturates and the false positive rate
    rises. Each query rebuilds the filter unless `written` is set, which materializes it to a scratch table.
    """
    num_words = min(expected_count // 4 + 1, MAX_FILTER_WORDS)
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(key_hash, 12), lit(num_words))
    bits = [
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6)
    ]
    mask = bits[0].bitwiseOR(bits[1])

    zero_words = keys.sparkSession.range(num_words).select(
        col("id").alias("place"), lit(0).alias("mask")
    )
    words = (
        zero_words.union(keys.select(word_index, mask))
        .groupBy("place")
        .agg(bit_or("mask").alias("mask"))
    )
    bitset = words.agg(
        sort_array(collect_list(struct("place", "mask")))["mask"].alias("words")
    )
    return (
        get(
            (materialize(bitset) if written else bitset).scalar(),
            word_index.cast("int"),
        ).bitwiseAND(mask)
        == mask
    )
