"""Balanced shards that keep linked documents together, by label propagation.

Linked documents start spread over all shards. In each round every document is joined
with the shards of its neighbours and moves to the one that holds most of them, as far as the
quotas of the shards allow. Each move saves cut links, and none adds any.

1. Large groups are placed first, the largest before the others. Only a group that no
   shard has room for is split, over as few shards as possible.
2. The others propagate. Members of a group that lie in the same shard move together, so the
   rounds work on one row per group and shard, however many members it has.
3. Groups that a full shard still cannot hold leave it whole, for shards with room.
4. Documents without links fill the shards up to equal counts.

The number of large groups is bounded by the number of shards, not by the corpus.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm import tables

SHARDS = 24
#: Rounds end earlier when no document wishes to move.
ROUNDS = 6
#: Groups above this part of a shard are large.
LARGE = 1 / 64


def _spread(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _step(position: Column, bounds: list[int]) -> Column:
    """How many of the rising ``bounds`` are at or below ``position``."""
    return sum(((position >= b).cast("int") for b in bounds), F.lit(0))


def _pieces(units: list[tuple[int, int, int]], room: list[int], homes: bool) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    room, pieces, widest = list(room), [], max(room)
    shards = range(len(room))

    def put(unit: int, members: int, home: int) -> None:
        first = 0
        while first < members:
            fitting = [s for s in shards if room[s] >= members - first]
            if not fitting:
                shard = max(shards, key=room.__getitem__)
            elif homes and home in fitting:
                shard = home
            else:
                shard = min(fitting, key=room.__getitem__)
            until = min(members, first + room[shard])
            pieces.append((unit, first, until, shard))
            room[shard] -= until - first
            first = until

    later = []
    for unit in sorted(units, key=lambda u: (-u[1], u[0])):
        # Groups larger than any shard take empty ones; others wait until no whole group needs the room.
        if max(room) >= unit[1] or unit[1] > widest:
            put(*unit)
        else:
            later.append(unit)
    for unit in later:
        put(*unit)
    return pieces, room


def settle(units: list[tuple[int, int, int]], room: list[int]) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """Places for ``units`` (unit, members, wished shard) in shards with ``room``, as pieces
    (unit, first member, end, shard), and the room left. Wishes are
    followed unless more groups stay whole without them."""
    return min((_pieces(units, room, homes) for homes in (True, False)), key=lambda found: len(found[0]))


def allowed(wished: np.ndarray, room: list[int]) -> np.ndarray:
    """The share of each wished move that keeps every shard within its ``room``.

    ``wished[i, j]`` members of shard ``i`` wish to be in ``j``; those on the diagonal stay.
    What leaves a shard in the same round makes room in it."""
    moves = wished.astype(float)
    np.fill_diagonal(moves, 0)
    asked, free = moves.copy(), np.array(room) - wished.sum(axis=1)
    for _ in range(200):
        arriving = moves.sum(axis=0)
        surplus = np.minimum(arriving, arriving - moves.sum(axis=1) - free)
        if (surplus < 1).all():
            break
        moves *= 1 - np.maximum(surplus, 0) / np.maximum(arriving, 1)
    return np.divide(moves, asked, out=np.zeros_like(moves), where=asked > 0)


def home() -> Column:
    """The shard that holds most members of a group."""
    return F.max_by("shard", F.struct("members", F.xxhash64("unit", "shard"))).alias("home")


def propagate(parts: DataFrame, room: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move ``parts`` (``unit``, ``shard``, ``members``: how many of the group lie there)
    towards their neighbours, until all are with them or ``rounds`` are over."""
    shards = len(room)
    for number in range(rounds):
        near = parts.join(parts.groupBy("unit").agg(home()), "unit")
        wished = np.zeros((shards, shards))
        for r in near.groupBy("shard", "home").agg(F.sum("members").alias("n")).collect():
            wished[r.shard, r.home] = r.n
        if wished.sum() == np.trace(wished):
            break
        shares = F.lit(allowed(wished, room).ravel().tolist())
        moves = _spread("unit", "shard", F.lit(number)) < F.get(shares, F.col("shard") * shards + F.col("home"))
        moved = near.select("unit", F.when(moves, F.col("home")).otherwise(F.col("shard")).alias("shard"), "members")
        parts = tables.cut(moved.groupBy("unit", "shard").agg(F.sum("members").alias("members")))
    return parts


def _left(room: list[int], placed: DataFrame) -> list[int]:
    used = {r.shard: r.n for r in placed.groupBy("shard").agg(F.sum("members").alias("n")).collect()}
    return [free - used.get(s, 0) for s, free in enumerate(room)]


def place_small(units: DataFrame, room: list[int]) -> tuple[DataFrame, list[tuple[int, int, int, int]], list[int]]:
    """Places for many small ``units`` (``unit``, ``members``, ``shard``): those placed whole,
    pieces of the few that lay across the end of a shard, and the room left."""
    units = tables.numbered(units, ["shard"], ["unit"], "begin", "members")
    stays = F.col("begin") + F.col("members") <= F.get(F.array(*map(F.lit, room)), "shard")
    units = tables.cut(units.withColumn("stays", stays).drop("begin"))
    settled, surplus = units.where("stays").drop("stays"), units.where("not stays").drop("stays")
    room = _left(room, settled)
    # Units that leave lie end to end along the room of all shards.
    bounds = list(accumulate(room))[:-1]
    surplus = tables.numbered(surplus, [], ["unit"], "begin", "members")
    surplus = surplus.withColumn("shard", _step(F.col("begin"), bounds)).withColumn("last", _step(F.col("begin") + F.col("members") - 1, bounds))
    surplus = tables.cut(surplus.select("unit", "members", "shard", (F.col("shard") == F.col("last")).alias("whole")))
    moved = surplus.where("whole").drop("whole")
    across = [(r.unit, r.members, r.shard) for r in surplus.where("not whole").collect()]
    pieces, room = settle(across, _left(room, moved))
    return settled.unionByName(moved).select("unit", "shard"), pieces, room


def balanced_shards(items: DataFrame, group: str, shards: int = SHARDS) -> DataFrame:
    """``items`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Rows that share ``group`` are linked. Counts of rows differ by at most one.
    ``items`` is read several times, so it must be stored or checkpointed, with a ``row``
    that tells rows apart. Null groups link nothing.
    """
    spark, total = items.sparkSession, items.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    at = items.withColumn("unit", F.when(F.col(group).isNotNull(), F.xxhash64(group)).otherwise(F.xxhash64("row", F.lit("alone"))))
    parts = at.groupBy("unit", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("start")).agg(F.count("*").alias("members"))
    parts = tables.cut(parts.withColumn("total", F.sum("members").over(Window.partitionBy("unit"))).where("total > 1"))

    large = F.col("total") > LARGE * room[-1]
    pieces, room = settle([(r.unit, r.total, -1) for r in parts.where(large).select("unit", "total").distinct().collect()], room)
    # The others start in the room that is left, evenly.
    start = _step(_spread("unit", "start") * max(1, sum(room)), list(accumulate(room))[:-1])
    parts = parts.where(~large).groupBy("unit", start.alias("shard")).agg(F.sum("members").alias("members"))
    units = propagate(tables.cut(parts), room).groupBy("unit").agg(F.sum("members").alias("members"), home())
    small, more, room = place_small(tables.cut(units.withColumnRenamed("home", "shard")), room)
    pieces += more
    count = Counter(unit for unit, *_ in pieces)
    whole = spark.createDataFrame([(unit, shard) for unit, _, _, shard in pieces if count[unit] == 1], "unit long, shard int")
    split = spark.createDataFrame([piece for piece in pieces if count[piece[0]] > 1], "unit long, first long, until long, shard int")

    # Members of a split group have no shard of their own yet, but -1.
    marks = split.select("unit", F.lit(-1).alias("shard")).distinct()
    at = tables.cut(at.join(small.unionByName(whole).unionByName(marks), "unit", "left"))
    members = tables.numbered(at.where("shard = -1").drop("shard"), ["unit"], ["row"], "place", rows_per_block=min(100_000, total // (4 * shards) + 1))
    members = members.join(F.broadcast(split), "unit").where("place >= first and place < until").drop("place", "first", "until")
    free = tables.numbered(at.where("shard is null"), [], ["row"], "place").withColumn("shard", _step(F.col("place"), list(accumulate(room))[:-1])).drop("place")
    placed = at.where("shard >= 0").unionByName(members).unionByName(free)
    return tables.numbered(tables.cut(placed), ["shard"], ["row"], "slot").drop("unit")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 24 shards of equal counts, equal texts together."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = tables.read(spark, data_dir, "documents").select("doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.xxhash64("text").alias("same"), F.monotonically_increasing_id().alias("row"))
    placed = balanced_shards(tables.cut(docs.withColumn("same", F.xxhash64("same", "size", "text_crc32"))), "same")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
