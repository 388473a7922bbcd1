"""Shards of near equal size by sampled splitters, with native expressions only.

Records are ordered by a hash of their group and then of their id, which shuffles the corpus and keeps copies side
by side. A sample drawn in proportion to size gives the quantiles that cut this order into ranges. The ranges are
then weighed exactly, the overfull ones are sampled and cut again, and runs of ranges make up the shards.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gleanery.llm.columns import nest_columns, text_or_empty, unnest_columns
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 16
SAMPLES_PER_RANGE = 16

# The splitters and a sample for them pass through the submitting process, whatever the size of the input.
MAX_RANGES = 100_000

_MIN_HASH_VALUE = -(1 << 63)

SortKey = tuple[int, int]


def stored_size() -> Column:
    """The bytes that a document takes in a shard: its text in UTF-8, none if null, and a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the gapless position in that shard.

    ``size`` defaults to :func:`stored_size` and counts as 1 at least; ``group`` defaults to the text. A shard
    misses its fair size by about a range, or by one record where that is larger. A group is cut only if it is about
    as large as a range, and its parts lie in consecutive shards. Rows that agree in group and ``doc_id`` stay
    together, in slots of their own. A shard is empty only if there are fewer ranges than shards.
    """
    if not 0 < n_shards * ranges_per_shard <= MAX_RANGES:
        raise ValueError(
            f"n_shards * ranges_per_shard must be between 1 and {MAX_RANGES}"
        )
    group_hash = F.xxhash64(text_or_empty() if group is None else group)
    place = F.struct(group_hash.alias("major"), F.xxhash64("doc_id").alias("minor"))
    rows = nest_columns(
        docs,
        place=place,
        size=F.greatest(stored_size() if size is None else size, F.lit(1)),
    )
    sizes = materialize(
        rows.groupBy("place").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        ),
        "sizes",
    )

    splitters, ranges = _compute_balanced_ranges(sizes, n_shards * ranges_per_shard)
    targets = [None] * (len(splitters) + 1)
    for weighed, (shard, first_slot) in zip(
        ranges, _assign_ranges_to_shards(ranges, n_shards)
    ):
        targets[weighed.range_no] = {"shard": shard, "first_slot": first_slot}
    target = _array_literal(targets, "array<struct<shard: int, first_slot: bigint>>")[
        F.col("range_no")
    ]
    position = F.row_number().over(Window.partitionBy("range_no").orderBy("place")) - 1
    return unnest_columns(
        _with_range_index(rows, splitters),
        shard=target["shard"],
        slot=target["first_slot"] + position,
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, ranges_per_shard: int = 64
) -> None:
    """Write the documents with their ``slot`` to a new Parquet folder, which gets a subfolder ``shard=N`` for each.

    The task that numbers a range also writes it, so the documents are shuffled once. A shard has at most one file
    per range, and each file is in the order of its slots.
    """
    assigned = assign_shards(docs, n_shards, ranges_per_shard=ranges_per_shard)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_balanced_ranges(
    sizes: DataFrame, n_ranges: int
) -> tuple[list[SortKey], list[Row]]:
    """Splitters between which no range is overfull, and the ranges that hold rows, with their exact sizes."""
    range_size = (sizes.agg(F.sum("size")).first()[0] or 1) / n_ranges
    splitters, to_cut = [], sizes
    for seed in count():
        sample = _weighted_sample(to_cut, range_size / SAMPLES_PER_RANGE, seed)
        splitters = sorted({*splitters, *_select_range_bounds(sample, range_size)})
        ranged = _with_range_index(sizes, splitters)
        weights = [
            F.expr("sum(size) AS size"),
            F.expr("max(size) AS largest"),
            F.expr("sum(n_rows) AS n_rows"),
        ]
        ranges = sorted(ranged.groupBy("range_no").agg(*weights).collect())
        overfull = [
            weighed.range_no
            for weighed in ranges
            if weighed.size - weighed.largest > 2 * range_size
        ]
        if not overfull:
            return splitters, ranges
        to_cut = ranged.filter(F.col("range_no").isin(overfull))


def _weighted_sample(
    sizes: DataFrame, step: float, seed: int
) -> list[tuple[SortKey, float]]:
    """About one place per ``step`` of size, in order, each with the size that it stands for."""
    draw = F.shiftrightunsigned(F.xxhash64("place", F.lit(seed)), 11) / float(1 << 53)
    drawn = sizes.filter(draw * step < F.col("size")).select("place.*", "size")
    return sorted(
        ((major, minor), max(size, step)) for major, minor, size in drawn.collect()
    )


def _select_range_bounds(
    sample: Sequence[tuple[SortKey, float]], range_size: float
) -> Iterator[SortKey]:
    """A splitter after every ``range_size``. The first one in a group moves to the group's start."""
    filled, last_cut_group = range_size, None
    for (major, minor), size in sample:
        if filled + size > range_size:
            yield major, minor if major == last_cut_group else _MIN_HASH_VALUE
            filled, last_cut_group = 0, major
        filled += size


def _with_range_index(rows: DataFrame, splitters: Sequence[SortKey]) -> DataFrame:
    """Add ``range_no``, the number of splitters up to the row's ``place``, found by binary search."""
    entries = [{"major": major, "minor": minor} for major, minor in splitters]
    borders = _array_literal(entries, "array<struct<major: bigint, minor: bigint>>")
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )

    def advance(passed: Column, step: Column) -> Column:
        return F.when(
            F.get(borders, passed + step - 1) <= F.col("place"), passed + step
        ).otherwise(passed)

    return with_columns_no_pushdown(
        rows, {"range_no": F.aggregate(steps, F.lit(0), advance)}
    )


def _assign_ranges_to_shards(
    ranges: Sequence[Row], n_shards: int
) -> Iterator[tuple[int, int]]:
    """Each range's shard and first slot. A shard ends nearest to its fair share of what is still to be dealt."""
    shard = 0
    slot = 0
    filled = 0
    undealt = sum(weighed.size for weighed in ranges)
    for n_done, weighed in enumerate(ranges):
        n_open = n_shards - shard
        is_full = filled + weighed.size / 2 > undealt / n_open
        if slot and n_open > 1 and (is_full or len(ranges) - n_done < n_open):
            shard, slot, filled, undealt = shard + 1, 0, 0, undealt - filled
        yield shard, slot
        slot = slot + weighed.n_rows
        filled = filled + weighed.size


def _array_literal(values: list, data_type: str) -> Column:
    """A long array as a single constant, where ``lit`` would make an expression of every element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
