"""A DataFrame-backed Bloom filter that drops most rows whose key is not in a set, without shuffling those rows.

Each key sets a few bits of one 64-bit word, so building is an aggregation and probing is a broadcast join with one
lookup per row. The filter size is capped; beyond the cap, more keys only raise the false positive rate.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 16
_MAX_BITS_SET = 6
_WORDS_PER_BLOCK = 1024


def _word_and_mask(key: Column, n_words: int, n_bits_set: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    bit_offsets = (
        shiftright(xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
        for i in range(n_bits_set)
    )
    bits = (call_function("shiftleft", one, offset) for offset in bit_offsets)
    return pmod(key_hash, n_words), reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose 64-bit words are stored in ``blocks``, one row per block."""

    blocks: DataFrame
    n_words: int
    n_bits_set: int
    key_type: str

    @classmethod
    def of(cls, df: DataFrame, key: str, n_keys: int, max_bytes: int) -> Self:
        """Build a filter sized for about ``n_keys`` keys, capped at ``max_bytes`` but never smaller than one block."""
        block_bits = 64 * _WORDS_PER_BLOCK
        n_blocks = max(
            1,
            min(
                math.ceil(n_keys * BITS_PER_KEY / block_bits),
                8 * max_bytes // block_bits,
            ),
        )
        n_bits_set = min(
            _MAX_BITS_SET,
            max(1, int(math.log(2) * n_blocks * block_bits / max(n_keys, 1))),
        )
        n_words = n_blocks * _WORDS_PER_BLOCK
        masks = df.select(*_word_and_mask(col(key), n_words, n_bits_set)).toDF(
            "word", "bits"
        )
        words = masks.union(df.sparkSession.range(n_words).withColumn("bits", lit(0)))
        words = words.groupBy("word").agg(bit_or("bits").alias("bits"))
        sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
        blocks = words.groupBy(expr(f"word div {_WORDS_PER_BLOCK} AS _block")).agg(
            sorted_words.alias("_words")
        )
        return cls(blocks, n_words, n_bits_set, dict(df.dtypes)[key])

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Return all rows of ``df`` whose ``key`` is in the set, plus any false positives."""
        word_index, mask = _word_and_mask(
            col(key).try_cast(self.key_type), self.n_words, self.n_bits_set
        )
        bits = get("_words", (word_index % _WORDS_PER_BLOCK).cast("int"))
        might_contain = (col("_block") == floor(word_index / _WORDS_PER_BLOCK)) & (
            bits.bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self.blocks), might_contain, "left_semi")
