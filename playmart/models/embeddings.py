"""Song embeddings learned from co-occurrence within listening sessions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import collection_literal, nulls_last
from playmart.operators.sequences import SkewAwareGroups
from playmart.operators.skew import prepare_iterative_join, skew_join
from playmart.plans import star
from playmart.sources.scratch import materialize

_SESSION = ["se_userid", "se_sessionid"]
_ORDER = ["se_ts", "se_iteminsession", "name"]
_HASH_BITS = 64
# A single task holds the aggregation state for all names in a block.
_NAMES_PER_BLOCK = 1_000_000
# Iterations between lineage truncations. Iterations in the same plan reuse the adjacency list shuffle.
_CHECKPOINT_INTERVAL = 3


def song_embeddings(
    events: DataFrame,
    catalogue: DataFrame,
    dimensions: int = 32,
    window: int = 2,
    steps: int = 4,
) -> DataFrame:
    """Return a unit-length ``embedding`` for each played song, so dot products equal cosine similarities.

    Events identify a song only by artist name and title, so sequencing and training use a hash of the two (``name``).
    Each song ID gets the mean of its names' vectors. IDs that match the same event never count as consecutive plays.

    Each vector is initialised with random signs, then replaced by the weighted mean of its context vectors
    for ``steps`` iterations. This is a random projection of the name's random walk distribution (Chen et al.,
    "Fast and Accurate Network Embeddings via Very Sparse Random Projection", CIKM 2019). Each iteration is a join
    and a sum, whereas Word2Vec needs all vectors on every machine and ALS needs all of a popular song's
    neighbours in one task.
    """
    keyed_catalogue = star.with_song_join_keys(star.filter_songs_with_ids(catalogue))
    songs = materialize(
        keyed_catalogue.select(_name(), F.expr("ss_song_id AS song_id")).distinct()
    )
    listens = star.filter_playable_events(events).withColumn("name", _name())
    names = songs.select("name").distinct()
    num_blocks = max(
        events.sparkSession.sparkContext.defaultParallelism,
        math.ceil(songs.count() / _NAMES_PER_BLOCK),
    )
    adjacency_lists = materialize(
        build_adjacency_lists(
            build_context_pairs(
                skew_join(listens, names, ["name"], "left_semi"), window
            ),
            num_blocks,
        )
    )
    component_exprs = [f"vector[{index}]" for index in range(dimensions)]

    def random_sign_expr(column: str, index: int) -> str:
        return f"(getbit(xxhash64({column}, {index // _HASH_BITS}), {index % _HASH_BITS}) - 0.5D)"

    def compute_block_means(
        adjacency_df: DataFrame, value_exprs: list[str]
    ) -> DataFrame:
        partitioned_df = adjacency_df.repartitionById(num_blocks, "block")
        pairs = partitioned_df.selectExpr(
            "*", "inline(arrays_zip(names, weights)) AS (name, weight)"
        )
        return _mean_vectors(pairs, ["block", "name"], value_exprs).drop("block")

    # Include each name's own signs in the first iteration. Otherwise, an isolated pair would just swap vectors.
    initial_exprs = [
        f"{random_sign_expr('name', index)} + {random_sign_expr('context', index)}"
        for index in range(dimensions)
    ]
    vectors = materialize(compute_block_means(adjacency_lists, initial_exprs))
    join_vectors = prepare_iterative_join(adjacency_lists, vectors, ["context"])
    for remaining_steps in reversed(range(steps - 1)):
        vectors = compute_block_means(
            join_vectors(vectors.withColumnRenamed("name", "context")), component_exprs
        )
        if remaining_steps % _CHECKPOINT_INTERVAL == 0:
            vectors = materialize(vectors)
    song_vectors = skew_join(songs, vectors, ["name"]).withColumn("weight", F.lit(1))
    return _centre_and_normalise(
        materialize(_mean_vectors(song_vectors, ["song_id"], component_exprs)),
        component_exprs,
    )


def build_context_pairs(listens: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences of distinct names within ``window`` listens, weighting closer pairs more heavily.

    Every name also gets a self-loop of weight 1, so names that were only ever played alone still get a vector.
    """
    listens = materialize(listens.select(*_SESSION, *_ORDER).distinct())
    sessions = SkewAwareGroups.of(listens, _SESSION)
    lead_column = "name"
    pair_exprs = ["name, name, 1"]
    for offset in range(window):
        sessions = sessions.with_next(
            nulls_last(*_ORDER), lead_column, f"ahead_{offset}"
        )
        lead_column = f"ahead_{offset}"
        pair_exprs += [
            f"name, {lead_column}, {window - offset}",
            f"{lead_column}, name, {window - offset}",
        ]
    return (
        sessions.rows()
        .selectExpr(
            f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (name, context, weight)"
        )
        .dropna()
        .groupBy("name", "context")
        .agg(F.expr("if(name = context, 1, sum(weight)) AS weight"))
    )


def build_adjacency_lists(pairs: DataFrame, num_blocks: int) -> DataFrame:
    """Collect the adjacent ``names`` and their ``weights`` for each context and ``block`` of names.

    Each context vector is then shuffled once per block, in single precision, and summed after the shuffle. Map-side
    aggregation would shuffle a vector of doubles per name and task, so shuffle size would grow with the task count.
    """
    return (
        pairs.groupBy("context", F.expr(f"int(pmod(name, {num_blocks})) AS block"))
        .agg(F.expr("collect_list(struct(name, weight)) AS partners"))
        .selectExpr(
            "context", "block", "partners.name AS names", "partners.weight AS weights"
        )
    )


def _mean_vectors(df: DataFrame, keys: list[str], value_exprs: list[str]) -> DataFrame:
    means_sql = ", ".join(
        f"float(sum(weight * ({expr})) / sum(weight))" for expr in value_exprs
    )
    return df.groupBy(*keys).agg(F.expr(f"array({means_sql}) AS vector"))


def _name() -> Column:
    return F.xxhash64(*star.SONG_JOIN_KEYS).alias("name")


def _centre_and_normalise(vectors: DataFrame, component_exprs: list[str]) -> DataFrame:
    """Mean-centre the vectors to remove the random walks' popularity bias, then L2-normalise them.

    The mean includes one extra zero vector, so centred vectors stay non-zero even if all inputs are identical.
    """
    mean_vector = vectors.selectExpr(
        f"array({', '.join(f'sum({expr}) / (count(*) + 1)' for expr in component_exprs)})"
    ).first()[0]
    return (
        vectors.withColumn("centre", collection_literal(mean_vector, "array<double>"))
        .selectExpr(
            "song_id",
            f"zip_with(array({', '.join(component_exprs)}), centre, (x, mean) -> x - mean) AS offset",
        )
        .selectExpr("*", "sqrt(aggregate(offset, 0D, (sum, x) -> sum + x * x)) AS norm")
        .selectExpr(
            "song_id",
            "transform(offset, x -> float(if(norm > 0, x / norm, 0))) AS embedding",
        )
    )
