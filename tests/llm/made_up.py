"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df_from_tuples

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = """block bucket candidates component_id count decoded digest ids key label leader length n_tokens n_words
    range rank row score secrets segment shard sketch start task text_hash toxic toxicity""".split()
# Edge cases: whitespace variants, out-of-vocabulary scripts, tokenizer special tokens, and long character runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "  two  spaces,   three\n\nand a line \n",
    "no\xa0break em\x1cseparator\x85next\x00zero !\x1c ?",
    "İSTANBUL ǅ ſ K ß é é ﻿�",
    "日本語のテキスト 🌙🌙 \U0010ffff ꙮ",
    "▁ marks▁▁inside <s> </s> <unk> <0x41> a  <|endoftext|> b<|endoftext|>",
    "it's I'll 'tis 12345 6.5e3",
    "z" * 3000,
    " " * 100 + "x" + " " * 37,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df_from_tuples(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CLASHING_COLUMNS})


def generate_words(seed: int, count: int, vocabulary: int = 10**6) -> list[str]:
    """Generate random words. With the default vocabulary size, different seeds share no bigrams."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def read_column_by_key(
    data_dir: str, table_name: str, key_column: str, value_column: str
) -> dict:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[key_column, value_column]
    )
    return dict(
        zip(arrow_table[key_column].to_pylist(), arrow_table[value_column].to_pylist())
    )


def read_document_texts(data_dir: str) -> dict[int, str]:
    return read_column_by_key(data_dir, "documents", "doc_id", "text")
