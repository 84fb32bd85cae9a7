"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

The labelled texts are hash-partitioned into evenly sized shards. Each shard is fitted with FTRL-proximal in its own
task, and Spark averages the weights (Mann et al., "Efficient Large-Scale Distributed Training of Conditional Maximum
Entropy Models", NeurIPS 2009). Scoring broadcasts the few nonzero weights and requires no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import fingerprints
from playmart.llm.ftrl import Features, Ftrl, probability
from playmart.llm.tasks import as_text, make_scalar_udf, ship_code, text_bytes, utf8

# Words and word pairs hash into separate index ranges, so a pair cannot collide with a toxic word and share its weight.
_WORD_BITS, _PAIR_BITS = 22, 20
_PAIR_OFFSET = 1 << _WORD_BITS
_INTERCEPT_INDEX = _PAIR_OFFSET + (1 << _PAIR_BITS)
DIMENSIONS = _INTERCEPT_INDEX + 1
# Distance 1 gives bigrams; distance 2 gives skip-grams that skip one word.
_PAIR_DISTANCES = (1, 2)
# Most pairs occur once. Scale them down so a pair needs more evidence than a word to overcome the L1 penalty.
_PAIR_VALUE = 0.25
# Each word's prefix is an extra feature that approximates the stem shared by its inflected forms.
_STEM_BYTES = 5
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores only nonzero weights: usually a few hundred, and at most ``DIMENSIONS``."""

    indices: np.ndarray
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        indices, values = extract_features(text)
        return probability(float((self._dense[indices] * values).sum(dtype=np.float64)))

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(DIMENSIONS, np.float32)
        dense[self.indices] = self.weights
        return dense

    def __reduce__(self) -> tuple:
        return ToxicityModel, (self.indices, self.weights)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 250_000,
    shard_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train on the full text of each document whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` ids are sampled by hash, which keeps the labels small enough to broadcast. Labels with a
    null id or value are ignored, and conflicting labels resolve to toxic. With no examples, every text scores 0.5.
    """
    ship_code(docs.sparkSession)
    sampled_labels_df = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples_df = docs.select("doc_id", utf8("text").alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    n_shards = text_bytes(examples_df) // shard_bytes + 1

    def fit_shard(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            shard, [("text", "ascending"), ("toxic", "ascending")]
        ).to_pylist()
        training_data = [
            (extract_features(shard["text"][i].as_py()), shard["toxic"][i].as_py())
            for i in order
        ]
        return pa.table(
            list(learner.fit(training_data, DIMENSIONS)), ["feature", "weight"]
        )

    averaged_weights = (
        examples_df.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight float")
        .groupBy("feature")
        .agg((F.sum("weight") / n_shards).cast("float").alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(
        averaged_weights["feature"].to_numpy(), averaged_weights["weight"].to_numpy()
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, replacing any existing column of that name.

    Each row is scored on its full text only, regardless of its id. Null or empty text gets the model's base rate.
    """
    return docs.withColumn("toxicity", _scores(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that score above ``threshold``. An untrained model drops no rows at the default threshold."""
    return docs.where(_scores(docs, model) <= threshold)


def extract_features(text: bytes) -> Features:
    """Extract hashed word, stem and pair features, weighted by sqrt(term frequency) to normalize for text length."""
    words = as_text(text).lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    word_hashes = fingerprints.of_words(words)
    stems = np.array(words, f"S{_STEM_BYTES}").astype("S8").view(np.uint64)
    unigram_indices = np.concatenate(
        [word_hashes, fingerprints.combine_fingerprints(stems, stems)]
    ) >> (64 - _WORD_BITS)
    pair_hashes = np.concatenate(
        [
            fingerprints.combine_fingerprints(
                word_hashes[:-distance] + distance, word_hashes[distance:]
            )
            for distance in _PAIR_DISTANCES
        ]
    )
    feature_indices = np.concatenate(
        [unigram_indices, _PAIR_OFFSET + (pair_hashes >> (64 - _PAIR_BITS))]
    ).astype(np.int32)
    indices, counts = np.unique(feature_indices, return_counts=True)
    values = np.sqrt(counts / max(len(words), 1)) * np.where(
        indices < _PAIR_OFFSET, 1, _PAIR_VALUE
    )
    return Features(
        np.append(indices, np.int32(_INTERCEPT_INDEX)),
        np.append(values, 1).astype(np.float32),
    )


def _scores(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_scalar_udf(
        docs.sparkSession, lambda text: broadcast_model.value.score(text), "double"
    )(utf8("text"))
