"""A bitmap pre-filter that keeps rows with no possible match out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, so it can be broadcast regardless of the number of keys.
_FILTER_WORDS = 1 << 20


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key_col`` may be in ``keys_df`` and rows where it definitely is not.

    Only the keys are shuffled. More keys mean more false positives, which a subsequent join must filter out.
    """

    def get_bit_position(source_df: DataFrame) -> tuple[Column, Column]:
        """Return each key's word and bit index. Consecutive keys share a word, so dense ids need few words."""
        key = F.coalesce(source_df[key_col].cast("long"), F.lit(0))
        block_hash = F.xxhash64(F.shiftright(key, 6))
        return F.pmod(
            F.shiftright(block_hash, 6), F.lit(_FILTER_WORDS)
        ), key.bitwiseXOR(block_hash).bitwiseAND(63).cast("int")

    bitmap = (
        keys_df.select(*get_bit_position(keys_df))
        .toDF("word", "bit")
        .groupBy("word")
        .agg(F.expr("bit_or(1L << bit) AS bits"))
    )
    word, bit = get_bit_position(df)
    is_bit_set = (word == bitmap["word"]) & (F.getbit(bitmap["bits"], bit) == 1)
    return tuple(
        df.join(F.broadcast(bitmap), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )
