"""Pipeline that turns raw documents into token ids for language model training.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory with the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns. Null text is treated as empty, rows with
a null id are processed like any other, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.near_duplicates.job import drop_near_duplicates
from playmart.llm.near_duplicates.signatures import SimilarityConfig
from playmart.llm.pieces import encode_and_decode
from playmart.llm.queries import PIECE_MODEL, read_table, tokenizer_file, toxicity_model
from playmart.llm.secret_scan import redact_secrets
from playmart.llm.toxicity import drop_toxic
from playmart.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the dataset's labelled documents."""
    return drop_toxic(
        docs, toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which 13-word n-grams from the benchmark make up at least 5% of the text."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=13, one_in=20
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, a token count and a lossless round-trip flag."""
    tokenized = encode_and_decode(docs, tokenizer_file(PIECE_MODEL))
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.expr("decoded = coalesce(text, '')"),
    }
    return tokenized.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
