"""Exact nearest neighbours of items by the groups that they share.

Only items that meet in a group can be neighbours, so ordinary groups are joined with themselves. Giant groups,
however many there are, are never paired up. Their items are dealt into parts, and one task per two parts gets the
giants' packed member lists. In it, items with the same giants are handled together:

* a pair that also meets in an ordinary group adds the giants that it shares;
* of the pairs that meet in giants alone, only the best few can be anyone's neighbours, and only they leave the task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import top_per_group
from playmart.operators.skew import fits_broadcast, many_to_many_join, skew_join
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialize

MIN_SHARED = 2
_MEMBERS_PER_PART = 500_000
_TILE_KEYS = ["part", "other_part"]
# The columns of one end of a pair, and their names at the other end.
_NEIGHBOUR_COLUMNS = {
    "item": "neighbour",
    "groups": "neighbour_groups",
    "giants": "neighbour_giants",
}


def cosine_neighbours(
    memberships: DataFrame, limit: int, giant_size: int = 200
) -> DataFrame:
    """Each item's ``limit`` most similar items among those with which it shares at least two groups.

    Takes rows of (``group``, ``item``), repeats allowed. Returns ``item``, ``rank``, ``neighbour``,
    ``shared`` and ``similarity``: shared groups over the geometric mean of both items' groups. Ties go to
    the least neighbour. ``giant_size`` steers only the method, never the result.
    """
    members = materialize(memberships.select("group", "item").distinct())
    giants = materialize(
        members.groupBy("group")
        .agg(F.expr("count(*) AS size"))
        .where(f"size > {giant_size}")
    )
    members = skew_join(members, giants, ["group"], "left")
    items = materialize(
        members.groupBy("item")
        .agg(F.expr("count(*) AS groups"), F.expr("count(size) AS giants"))
        .where(f"groups >= {MIN_SHARED}")
    )
    members = materialize(skew_join(members, items, ["item"]))
    ordinary = members.where("size IS NULL").drop("size")
    pairs = _symmetrise_pairs(
        many_to_many_join(
            _repartition_for_pairing(ordinary),
            ordinary.withColumnsRenamed(_NEIGHBOUR_COLUMNS),
            ["group"],
        )
        .where("item < neighbour")
        .groupBy(*_NEIGHBOUR_COLUMNS, *_NEIGHBOUR_COLUMNS.values())
        .agg(F.expr("count(*) AS shared"))
        .where(f"shared + least(giants, neighbour_giants) >= {MIN_SHARED}")
    )
    columns = ["item", "groups", "neighbour", "neighbour_groups", "shared"]
    scored = pairs.where("least(giants, neighbour_giants) = 0").select(*columns)
    if giant_members := giants.selectExpr("sum(size)").first()[0]:
        parts = max(
            math.ceil(giant_members / _MEMBERS_PER_PART),
            math.isqrt(get_shuffle_partitions(members.sparkSession)),
        )
        unfinished = pairs.where("least(giants, neighbour_giants) > 0").select(*columns)
        scored = scored.union(
            _large_group_neighbours(
                unfinished, members.where("size IS NOT NULL"), parts, limit
            )
        )
    # Ranked by one division of whole numbers, so that equal similarities tie exactly.
    order = [F.expr("double(shared) * shared / neighbour_groups").desc(), "neighbour"]
    return top_per_group(scored, ["item"], order, limit, "rank").selectExpr(
        "item",
        "rank",
        "neighbour",
        "shared",
        "shared / sqrt(double(groups) * neighbour_groups) AS similarity",
    )


def _large_group_neighbours(
    pairs: DataFrame, members: DataFrame, parts: int, limit: int
) -> DataFrame:
    """For each of the giants' ``members``, its best partners in each part, counting the ordinary ``pairs`` as well."""

    def part_of(item: str) -> Column:
        return F.pmod(F.hash(item), F.lit(parts))

    lists = members.groupBy("group", part_of("item").alias("part")).agg(
        F.expr("collect_list((item, groups)) AS items")
    )
    crossed = lists.join(
        lists.toDF("group", "other_part", "neighbours").hint("merge"), "group"
    ).drop("group")
    placed = pairs.withColumns(
        {"part": part_of("item"), "other_part": part_of("neighbour")}
    )
    tasks = max(parts, get_shuffle_partitions(pairs.sparkSession))
    giants, met = (
        rows.repartition(tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for rows in (crossed, placed)
    )
    return giants.cogroup(met).applyInArrow(
        _make_top_neighbours_fn(limit), pairs.schema.toNullable()
    )


def _make_top_neighbours_fn(limit: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The work of one task. It refers to nothing else in this library, which executors therefore need not have."""

    def numbered(
        lists: pa.ChunkedArray,
    ) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
        """The distinct items in order, their numbers of groups, and each giant's items by their place."""
        names, groups = pc.list_flatten(lists).flatten()
        items = pc.unique(names).sort()
        places = pc.index_in(names, items).to_numpy()
        counts = np.zeros(len(items), np.int64)
        counts[places] = groups.to_numpy()
        return (
            items,
            counts,
            np.split(places, np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]),
        )

    def best_partners(giants: pa.Table, met: pa.Table) -> pa.Table:
        met = met.drop_columns(_TILE_KEYS).sort_by("item")
        if not len(giants):
            return met.filter(pc.field("shared") >= MIN_SHARED)
        items, item_groups, item_lists = numbered(giants["items"])
        others, other_groups, other_lists = numbered(giants["neighbours"])
        is_here = pc.field("item").isin(items) & pc.field("neighbour").isin(others)
        met, complete = met.filter(is_here), met.filter(
            ~is_here & (pc.field("shared") >= MIN_SHARED)
        )
        bounds = (
            pc.index_in(met["item"], items)
            .to_numpy()
            .searchsorted(np.arange(len(items) + 1))
        )
        partners = pc.index_in(met["neighbour"], others).to_numpy()
        times = met["shared"].to_numpy()

        def best(among: np.ndarray, shared: np.ndarray) -> np.ndarray:
            """One more than the limit, as one may be the item itself."""
            among = among[shared[among] >= MIN_SHARED]
            distance = -(shared[among].astype(float) ** 2) / other_groups[among]
            near = (
                distance <= np.partition(distance, limit)[limit]
                if len(among) > limit
                else slice(None)
            )
            return among[near][distance[near].argsort(kind="stable")[: limit + 1]]

        giants_of = defaultdict(list)
        alike = defaultdict(list)
        found = []
        for giant, own in enumerate(item_lists):
            for item in own.tolist():
                giants_of[item].append(giant)
        for item, own in giants_of.items():
            alike[tuple(own)].append(item)
        shared = np.zeros(len(others), np.int64)
        for own, twins in alike.items():
            reached = np.concatenate([other_lists[giant] for giant in own])
            np.add.at(shared, reached, 1)
            reached = (
                np.unique(reached)
                if 8 * len(reached) < len(others)
                else np.flatnonzero(shared)
            )
            leaders = best(reached, shared)
            for item in twins:
                ordinary = slice(bounds[item], bounds[item + 1])
                shared[partners[ordinary]] += times[ordinary]
                chosen = best(np.union1d(leaders, partners[ordinary]), shared)
                found.append(
                    np.stack([np.full(len(chosen), item), chosen, shared[chosen]])
                )
                shared[partners[ordinary]] -= times[ordinary]
            shared[reached] = 0
        item, other, count = np.concatenate(found, axis=1)
        ends = [
            items.take(item),
            item_groups[item],
            others.take(other),
            other_groups[other],
        ]
        pairs = pa.table([*ends, count], schema=met.schema)
        return pa.concat_tables(
            [complete, pairs.filter(pc.field("item") != pc.field("neighbour"))]
        )

    return best_partners


def _repartition_for_pairing(items: DataFrame) -> DataFrame:
    """A small table is read by one task, though pairing it up is work for many."""
    return (
        items.repartition(get_shuffle_partitions(items.sparkSession), "item")
        if fits_broadcast(items)
        else items
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    near = ", ".join(_NEIGHBOUR_COLUMNS)
    far = ", ".join(_NEIGHBOUR_COLUMNS.values())
    return pairs.selectExpr(
        f"* EXCEPT ({near}, {far})",
        f"stack(2, {near}, {far}, {far}, {near}) AS ({near}, {far})",
    )
