"""Queries that run each operator over its full input table and return a compact summary of the result.

The input tables are ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. Long outputs are replaced
with hashes so that two runs can be compared row by row. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import contamination
from playmart.llm.near_duplicates.job import near_duplicate_groups
from playmart.llm.near_duplicates.signatures import SimilarityConfig
from playmart.llm.neighbours import SearchConfig, nearest_by_inner_product
from playmart.llm.pages.content import with_main_text
from playmart.llm.personal_data.candidates import RULE_KINDS
from playmart.llm.personal_data.job import find_personal_data
from playmart.llm.phrase_index import PhraseIndex
from playmart.llm.pieces import encode_and_decode
from playmart.llm.repeats import remove_repeats
from playmart.llm.secret_scan import FORMAT_KINDS, with_secrets
from playmart.llm.token_files import read_token_files, write_token_files
from playmart.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from playmart.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind and a hash of the rule-based spans, plus all spans as a string."""
    return _build_span_report(
        find_personal_data(read_table(spark, data_dir, "documents")),
        "personal_data",
        RULE_KINDS,
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind and a hash of the known-format spans, plus all spans as a string."""
    return _build_span_report(
        with_secrets(read_table(spark, data_dir, "documents")), "secrets", FORMAT_KINDS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    item_ids = F.sort_array(
        F.array_distinct(
            F.array_compact(F.col("passages.item_id").cast("array<string>"))
        )
    )
    return contamination(
        index, read_table(spark, data_dir, "benchmark"), width=13, one_in=20
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity of 5-word shingles, and flag the one to keep per group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85, shingle_words=5),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        embeddings_df.where("vec_id % 20 = 0"), embeddings_df, SearchConfig(k=20)
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 50-word duplicates of earlier documents, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length."""
    extracted_df = with_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return with_toxicity(docs, toxicity_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "toxicity AS score",
        "CAST(toxicity >= 0.5 AS int) AS predicted",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and report each document's offset, length and checksum."""
    folder = str(create_scratch_folder(spark))
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        tokenizer_file(BYTE_PAIR_TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a classifier on the dataset's labels, holding out 20% for evaluation."""
    return train_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(f"NOT ({_HELD_OUT})"),
    )


def _build_span_report(
    df: DataFrame, spans_col: str, kinds: Sequence[str]
) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter(spans_col, lambda span: span.certain)
    digest = _sha256(serialize_spans(certain_spans)).alias("base_sha256")
    return df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        serialize_spans(F.col(spans_col)).alias("spans"),
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
