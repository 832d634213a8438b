"""Shards of nearly equal bytes that keep equal texts together, in built-in functions only.

Groups of equal texts are laid end to end in a shuffled order, and that line is cut into shards at
borders between groups. A binary search finds the smallest capacity with which filling one shard
after another, greedily, needs no more shards than there are. No other cuts give a smaller maximum.

There are too many borders to search in one place, so the search runs on an outline of them that is
exact around the expected cuts and coarser with the distance. Where the outline leaves borders out,
the search may cut anywhere, so its capacity is never too high. If it then cuts only at real borders
that capacity is the true one. Otherwise the outline is refined around its cuts and searched again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    desc,
    element_at,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.columns import bind, text_or_empty, unpack_row
from forecourt.operators.ordered import row_position, running_sum, with_window_measures
from forecourt.sources.scratch import materialize, scratch_scope

# What a row takes besides its text: its id.
ROW_BYTES = 8


@dataclass(frozen=True)
class ShardPlan:
    """Shard i starts at the group with key ``first_keys[i]``; the largest has ``capacity`` bytes.

    ``oversize`` has the hashes of the groups that exceed an even share, fewer than the shards.
    """

    capacity: int
    first_keys: Sequence[int]
    oversize: Sequence[int]
    seed: int

    def key(self) -> Column:
        """The place of a row's ``text`` in the order of groups."""
        return _group_key(_text_hash(self.seed), self.oversize)

    def shard_of(self, key: Column) -> Column:
        return _last_at_most(_longs(self.first_keys), key)


def plan_shards(
    docs: DataFrame, shards: int, seed: int = 0, detail: int = 32
) -> ShardPlan:
    """Cut the groups of equal ``text`` into ``shards`` so that the largest is as small as can be.

    Null and empty texts are one group. A group is never split, so one that exceeds an even share,
    be it one very long text or many copies, comes first and the others share the remaining shards.
    Of the cuts that keep the smallest capacity, those near to even shares are taken. With few
    groups or none the last shards stay empty. Each refinement adds at most ``4 * detail`` times
    the logarithm of the bytes to the outline for each shard; the capacity does not depend on it.
    """
    if shards < 1:
        raise ValueError("There must be a shard.")
    with scratch_scope():
        rows = docs.select(_text_hash(seed).alias("hash"), _row_size().alias("size"))
        groups = materialize(rows.groupBy("hash").agg(F.sum("size").alias("size")))
        count, total = groups.agg(F.count("*"), F.sum("size")).first()
        if not count:
            return ShardPlan(0, [], [], seed)
        large = groups.filter(col("size") * shards > total).orderBy(
            desc("size"), "hash"
        )
        oversize = dict(large.limit(shards).collect())
        keyed = groups.select(
            _group_key(col("hash"), list(oversize)).alias("key"), "size"
        )
        summed = with_window_measures(
            keyed, ["key"], end=running_sum(col("size")), number=row_position()
        )
        borders = materialize(summed.selectExpr("end - size AS at", "number", "key"))

        outline = docs.sparkSession.range(1).selectExpr(
            f"{total}L AS at", f"{count + 1}L AS number", "bigint(NULL) AS key"
        )
        front = sum(oversize.values())
        others = shards - len(oversize)
        cuts = [
            0,
            *(front + (total - front) * shard // others for shard in range(others + 1)),
        ]
        while True:
            outline = materialize(
                outline.union(_boundaries_near_cuts(borders, cuts, detail))
            )
            found = _search_min_capacity(outline, shards, total)
            if found.exact:
                return ShardPlan(found.capacity, found.first_keys, list(oversize), seed)
            cuts = found.cuts


def assign_shards(docs: DataFrame, plan: ShardPlan, *kept: Column | str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to the columns ``kept`` of every row, or to all.

    Slots count from 0 in each shard, by group and then by ``doc_id``, nulls first. Repeated rows
    each get a slot. Only the kept columns are shuffled, and a large group spans many tasks.
    """
    row = struct(*kept or "*").alias("row")
    rows = docs.select(
        row, "doc_id", _row_size().alias("size"), plan.key().alias("key")
    )
    placed = rows.withColumns(
        {"shard": plan.shard_of(col("key")), "copy": monotonically_increasing_id()}
    )
    numbered = with_window_measures(
        materialize(placed),
        ["shard", "key", "doc_id", "copy"],
        slot=row_position(within=["shard"]),
    )
    return unpack_row(
        numbered.withColumn("slot", col("slot") - 1), "size", "shard", "slot"
    )


def write_shards(docs: DataFrame, plan: ShardPlan, folder: str) -> None:
    """Write the rows to the new folders ``shard=<n>``, whose files by name are in slot order."""
    rows = docs.select(struct("*").alias("row"), "doc_id", plan.key().alias("key"))
    in_order = (
        rows.repartitionByRange("key", "doc_id")
        .withColumn("shard", plan.shard_of(col("key")))
        .sortWithinPartitions("shard", "key", "doc_id")
    )
    unpack_row(in_order, "shard").write.partitionBy("shard").parquet(folder)


def _row_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + ROW_BYTES


def _text_hash(seed: int) -> Column:
    """Texts that collide only stay together like copies, so 63 bits are enough."""
    return shiftrightunsigned(xxhash64(lit(seed), text_or_empty()), 1)


def _group_key(text_hash: Column, oversize: Sequence[int]) -> Column:
    """The hash, but for the oversize groups, which get the negative keys in their order."""
    place = array_position(_longs(oversize), text_hash)
    return when(place > 0, place - len(oversize) - 1).otherwise(text_hash)


def _boundaries_near_cuts(
    borders: DataFrame, cuts: Sequence[int], detail: int
) -> DataFrame:
    """The first and last border in each cell; a cell spans 1/detail of its distance from a cut."""
    at, listed = col("at"), _longs(cuts)
    behind = at - get(listed, col("cut"))
    ahead = get(listed, col("cut") + 1) - at
    cell = floor(detail * log1p(least(behind, ahead)))
    # All three columns rise together, so their extremes are those of one border.
    ends = [
        struct(*(of(name).alias(name) for name in borders.columns))
        for of in (F.min, F.max)
    ]
    return (
        borders.withColumn("cut", _last_at_most(listed, at))
        .groupBy("cut", behind < ahead, cell)
        .agg(array(*ends).alias("ends"))
        .select(inline("ends"))
    )


def _search_min_capacity(outline: DataFrame, shards: int, total: int) -> Row:
    """The outline's smallest ``capacity``, its greedy ``cuts`` and whether these are ``exact``."""
    at = col("at")
    number = col("number")
    capacity = col("capacity")

    def fill(start: Column, room: Column) -> Column:
        def cut(index: Column) -> Column:
            leaves_some_out = get(number, index + 1) - number[index] > 1
            return when(leaves_some_out, start + room).otherwise(at[index])

        return bind(_last_at_most(at, start + room), cut)

    def too_small(room: Column) -> Column:
        return (
            aggregate(
                _sequence_to(shards), _long(0), lambda start, _: fill(start, room)
            )
            < total
        )

    in_order = outline.agg(sort_array(collect_set(struct("*"))).alias("borders"))
    # A generator builds each array once. A projection would be folded into the loops, and copy a
    # whole array for every look at one of its elements.
    arrays = struct(*(col("borders")[name].alias(name) for name in outline.columns))
    first_keys = transform(
        _balanced_cuts(at, capacity, shards, total),
        lambda cut: col("key")[_last_at_most(at, cut)],
    )
    return (
        in_order.select(inline(array(arrays)))
        .withColumn("capacity", _binary_search_last(too_small, lit(total)) + 1)
        .withColumn(
            "cuts", _accumulate_steps(0, shards, lambda start, _: fill(start, capacity))
        )
        .select(
            "capacity",
            "cuts",
            forall("cuts", lambda cut: at[_last_at_most(at, cut)] == cut).alias(
                "exact"
            ),
            array_compact(first_keys).alias("first_keys"),
        )
        .first()
    )


def _balanced_cuts(at: Column, capacity: Column, shards: int, total: int) -> Column:
    """The borders nearest to even shares of the rest, as far as every shard keeps the capacity.

    Greedy cuts are the latest that do, and would leave all the slack to the last shards.
    """

    def up_to(offset: Column) -> Column:
        return at[_last_at_most(at, offset)]

    def beyond(offset: Column) -> Column:
        next_border = coalesce(get(at, _last_at_most(at, offset) + 1), _long(total))
        return when(offset < 0, 0).otherwise(next_border)

    def next_cut(earliest: Column, start: Column, shard: Column) -> Column:
        aim = start + floor((total - start) / (shards - shard + 1))
        nearest = when(aim - up_to(aim) <= beyond(aim) - aim, up_to(aim)).otherwise(
            beyond(aim)
        )
        wanted = greatest(nearest, beyond(start), earliest[shards - shard])
        return least(wanted, up_to(start + capacity))

    from_the_end = _accumulate_steps(
        total, shards, lambda end, _: beyond(end - capacity - 1)
    )
    return bind(
        from_the_end,
        lambda earliest: _accumulate_steps(
            0, shards, lambda start, shard: next_cut(earliest, start, shard)
        ),
    )


def _accumulate_steps(
    start: int, steps: int, step: Callable[[Column, Column], Column]
) -> Column:
    """The array of ``start`` and of where each step, numbered from 1, leads from the one before."""
    return aggregate(
        _sequence_to(steps),
        _longs([start]),
        lambda path, number: array_append(path, step(element_at(path, -1), number)),
    )


def _binary_search_last(holds: Callable[[Column], Column], bound: Column) -> Column:
    """Binary search for the last positive number that ``holds``, up to ``bound``; else 0."""

    def halve(found: Column, bit: Column) -> Column:
        tried = found + call_function("shiftleft", _long(1), bit)
        return when(holds(tried), tried).otherwise(found)

    return aggregate(sequence(log2(bound + 1).cast("int"), lit(0)), _long(0), halve)


def _last_at_most(ascending: Column, value: Column) -> Column:
    def at_most(index: Column) -> Column:
        return get(ascending, index.cast("int")) <= value

    return _binary_search_last(at_most, size(ascending)).cast("int")


def _sequence_to(last: int) -> Column:
    return sequence(lit(1), lit(last))


def _long(value: int) -> Column:
    return lit(value).cast("long")


def _longs(values: Sequence[int]) -> Column:
    return lit(list(values)).cast("array<long>")
