"""Finding benchmark items inside documents, with native expressions only.

1. Windows of about an item's size slide over every document, and each gets a SimHash of its words.
2. A multi-index over the items' own windows (Norouzi, Punjani and Fleet, CVPR 2012) finds every fingerprint
   within the radius: cut into ``radius // 2 + 1`` blocks, two such fingerprints differ in at most one bit of
   some block, and the index lists each block with all its one-bit variants.
3. A hit tells where the item would begin. The words there are compared exactly with the item's shingles.

Items of similar length share a window size. All windows of an item are indexed, so a document needs a window
only every few words, and wherever it quotes the item, one of its windows equals one of the item's.
The search shuffles no documents, only the words under a hit.
"""

import math
from collections import defaultdict
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.columns import (
    nest_columns,
    row_key,
    text_or_empty,
    unnest_columns,
    extract_words,
)
from gleanery.operators.columns import with_columns_no_pushdown
from gleanery.operators.joins import salted_join
from gleanery.operators.partitioning import is_hot_key
from gleanery.sources.scratch import materialize

# Words per window, and from one window of a document to the next. An item takes the largest size for which
# it has width + stride - 1 words.
WINDOW_STRIDES = {1: 1, 3: 1, 5: 1, 7: 2, 11: 3, 15: 4, 23: 6, 31: 8, 47: 12, 63: 16}

# Words up to this many bytes vote together with the next word. Alone, the few frequent ones would make all
# fingerprints resemble each other.
SHORT_WORD_BYTES = 3

# The JVM compiles no method of over 8,000 bytes, so the votes of a window are added in instalments.
_VOTES_PER_CHUNK = 21


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    radius: int = 9,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_index_rows: int = 2_000_000,
) -> DataFrame:
    """For each document and each of the ``items`` (``item_id``, ``text``) that it quotes, the first best place.

    Each is a row of the document's ``key`` (``doc_id``, ``text_hash``), ``item_id``, ``first_word``, ``n_words``
    and ``similarity``. Words are runs of letters and digits, in any case. The similarity is the share of the
    item's shingles that the place holds, a shingle weighing the less the more items have it. An item shorter than
    a shingle is one shingle, and one without words matches nothing. Repeated rows of either table count once.

    Every exact quote is found, and an edited one if any of its windows stays within ``radius`` bits.
    The index is broadcast in parts of about ``max_index_rows`` rows at most, and each part costs one scan.
    """
    items = with_columns_no_pushdown(
        items.select("item_id", "text"), {"words": _normalized_words()}
    ).filter("size(words) > 0")
    items = materialize(
        items.selectExpr("item_id", "xxhash64(words) AS item_key", "words").distinct(),
        "items",
    )
    wordings = items.select("item_key", "words").distinct()
    windows = materialize(_build_item_windows(wordings), "item-windows")
    sizes = windows.groupBy("width").count().collect()
    widths = sorted(size["width"] for size in sizes)

    n_index_rows = sum(size["count"] for size in sizes) * (
        64 + len(_split_bit_blocks(radius))
    )
    n_parts = max(math.ceil(n_index_rows / max_index_rows), 1)
    part_no = F.pmod(F.xxhash64("item_key", "item_start"), F.lit(n_parts))
    probes = _build_document_windows(docs, widths)
    hits = (
        join_similar_windows(probes, windows.filter(part_no == part), radius)
        for part in range(n_parts)
    )
    candidates = reduce(
        DataFrame.union,
        [materialize(_extract_candidate_passages(part), "candidates") for part in hits],
    )

    weights = _compute_shingle_weights(wordings, shingle_words)
    is_popular = is_hot_key(candidates, ["item_key"])
    compared = salted_join(
        candidates, weights, ["item_key"], ["key", "first_word"], is_hot=is_popular
    )
    compared = with_columns_no_pushdown(
        compared,
        {"absent": F.array_except("shingles", _distinct_shingles("shingle_words"))},
    )
    absent_weight = "aggregate(absent, 0D, (sum, shingle) -> sum + weights[array_position(shingles, shingle) - 1])"
    compared = with_columns_no_pushdown(
        compared,
        {"similarity": F.expr(f"round(1 - {absent_weight} / total_weight, 9)")},
    )
    place = "(first_word, size(words) AS n_words, similarity)"
    verified = compared.filter(F.col("similarity") >= min_similarity).groupBy(
        "key", "item_key"
    )
    best = verified.agg(
        F.expr(f"min_by({place}, (-similarity, first_word, -size(words))) AS place")
    )
    named = salted_join(
        best,
        items.select("item_key", "item_id"),
        ["item_key"],
        ["key"],
        is_hot=is_popular,
    )
    return materialize(named.select("key", "item_id", "place.*"), "passages")


def flag_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """For each row ``doc_id``, ``contaminated``, the ``n_items`` that it quotes and their best ``similarity``."""
    found = passages.groupBy("key").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("similarity").alias("similarity"),
    )
    flagged = (
        docs.select(row_key().alias("key"))
        .join(found, "key", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return flagged.selectExpr(
        "key.doc_id", "n_items > 0 AS contaminated", "n_items", "similarity"
    )


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The rows that hold none of the ``passages``, with all their columns."""
    return unnest_columns(
        nest_columns(docs, key=row_key()).join(
            passages.select("key").distinct(), "key", "left_anti"
        )
    )


def _normalized_words() -> Column:
    # Upper case also makes one spelling of pairs such as ß and SS.
    return extract_words(F.upper(text_or_empty()), r"[A-Z\p{L}\p{M}\p{N}]+")


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    partner = f"if(octet_length(word) <= {SHORT_WORD_BYTES}, get(words, at + 1), NULL)"
    return rows.withColumn(
        "hashes", F.expr(f"transform(words, (word, at) -> xxhash64(word, {partner}))")
    )


def _with_window_hashes(windows: DataFrame) -> DataFrame:
    """The hashes of ``width`` words from ``start`` on. The last word votes alone, as its partner lies outside."""
    ballots = "concat(slice(hashes, start + 1, width - 1), array(xxhash64(get(words, start + width - 1))))"
    return windows.withColumn("ballots", F.expr(ballots)).drop("hashes")


def _build_item_windows(wordings: DataFrame) -> DataFrame:
    fitting = (
        F.when(F.size("words") >= width + stride - 1, width)
        for width, stride in WINDOW_STRIDES.items()
    )
    windows = (
        _with_word_hashes(wordings)
        .withColumns({"item_words": F.size("words"), "width": F.greatest(*fitting)})
        .withColumn("start", F.expr("explode(sequence(0, item_words - width))"))
    )
    return with_window_simhash(
        _with_window_hashes(windows).drop("words")
    ).withColumnRenamed("start", "item_start")


def _build_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    sizes = ", ".join(f"struct({width}, {WINDOW_STRIDES[width]})" for width in widths)
    worded = with_columns_no_pushdown(
        docs.select(row_key().alias("key"), "text"), {"words": _normalized_words()}
    ).drop("text")
    windows = (
        _with_word_hashes(worded)
        .selectExpr(
            "*",
            f"inline(cast(array({sizes}) AS array<struct<width: int, stride: int>>))",
        )
        .filter("size(words) >= width")
        .withColumn(
            "start", F.expr("explode(sequence(0, size(words) - width, stride))")
        )
    )
    return with_window_simhash(_with_window_hashes(windows).drop("stride"))


def with_window_simhash(windows: DataFrame) -> DataFrame:
    """Replace ``ballots``, an odd number of hashes up to 63, by ``fingerprint``: their majority in each bit.

    All 64 bits are counted at once: a full adder turns three votes of one weight into one of that weight and
    one of twice that weight. A window is filled up to 63 with votes that cancel out, so the one vote of
    weight 32 at the end is the majority.
    """
    rows, kept, votes = windows, windows.columns, {}
    for places in batched(range(max(WINDOW_STRIDES)), _VOTES_PER_CHUNK):
        votes[1] = votes.get(1, []) + [
            f"coalesce(get(ballots, {place}), {-(place % 2)}L)" for place in places
        ]
        rows, votes = _project_vote_columns(rows, kept, votes)
        while any(len(equals) >= 3 for equals in votes.values()):
            rows, votes = _project_vote_columns(rows, kept, _apply_full_adders(votes))
        rows = rows.selectExpr("inline(array(struct(*)))")
    return rows.select(*kept, F.col(votes[32][0]).alias("fingerprint")).drop("ballots")


def _apply_full_adders(votes: dict[int, list[str]]) -> dict[int, list[str]]:
    added = defaultdict(list)
    for weight, equals in votes.items():
        for a, b, c in zip(equals[0::3], equals[1::3], equals[2::3]):
            added[weight].append(f"{a} ^ {b} ^ {c}")
            added[2 * weight].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
        added[weight] += equals[len(equals) // 3 * 3 :]
    return added


def _project_vote_columns(
    rows: DataFrame, kept: list[str], votes: dict[int, list[str]]
) -> tuple[DataFrame, dict]:
    """Make the expressions columns, so that the next adders refer to them instead of repeating them."""
    names = {
        weight: [f"vote_{weight}_{i}" for i in range(len(equals))]
        for weight, equals in votes.items()
    }
    columns = (
        f"{vote} AS {name}"
        for weight in votes
        for vote, name in zip(votes[weight], names[weight])
    )
    return rows.selectExpr(*kept, *columns), names


def join_similar_windows(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join windows of equal ``width`` whose ``fingerprint`` differs in at most ``radius`` bits, once or more.

    The ``indexed`` side is broadcast, so the caller must bound it.
    """
    index = indexed.withColumn(
        "index_key", _explode_index_keys(radius, with_variants=True)
    )
    index = index.withColumnRenamed("fingerprint", "indexed_fingerprint").drop("width")
    probes = probes.withColumn(
        "index_key", _explode_index_keys(radius, with_variants=False)
    )
    hits = probes.join(F.broadcast(index), "index_key")
    return hits.filter(f"bit_count(fingerprint ^ indexed_fingerprint) <= {radius}")


def _split_bit_blocks(radius: int) -> list[range]:
    return [
        range(first_bit, 64, radius // 2 + 1) for first_bit in range(radius // 2 + 1)
    ]


def _explode_index_keys(radius: int, with_variants: bool) -> Column:
    """A row for each block of ``fingerprint``, and optionally for each variant of a block with one bit flipped."""
    values = []
    for block in _split_bit_blocks(radius):
        bits = [f"shiftleft(1L, {bit})" for bit in block]
        value = f"(fingerprint & ({' | '.join(bits)}))"
        values += [value, *(f"{value} ^ {bit}" for bit in bits if with_variants)]
    return F.expr(
        f"explode(array({', '.join(f'xxhash64(width, {value})' for value in values)}))"
    )


def _extract_candidate_passages(hits: DataFrame) -> DataFrame:
    """The ``words`` of documents at each place where a fingerprint suggests the item ``item_key``."""
    hits = hits.withColumn("first_word", F.expr("greatest(start - item_start, 0)"))
    quoted = "slice(words, first_word + 1, start - item_start + item_words - first_word) AS words"
    return hits.selectExpr("key", "item_key", "first_word", quoted).distinct()


def _distinct_shingles(length: str) -> Column:
    """The distinct runs of ``length`` words in ``words``, which is not empty."""
    starts = f"sequence(1, greatest(size(words) - {length} + 1, 1))"
    return F.expr(
        f"array_distinct(transform({starts}, start -> concat_ws(' ', slice(words, start, {length}))))"
    )


def _compute_shingle_weights(wordings: DataFrame, shingle_words: int) -> DataFrame:
    """Per item its ``shingles``, their ``weights`` by inverse item frequency, and the ``total_weight``."""
    shingles = wordings.withColumn(
        "shingle_words", F.least(F.size("words"), F.lit(shingle_words))
    )
    shingles = shingles.select(
        "item_key",
        "shingle_words",
        F.explode(_distinct_shingles("shingle_words")).alias("shingle"),
    )
    weights = shingles.groupBy("shingle").agg(
        F.log1p(wordings.count() / F.count("*")).alias("weight")
    )
    return (
        salted_join(shingles, weights, ["shingle"], ["item_key"])
        .groupBy("item_key", "shingle_words")
        .agg(
            F.expr("sort_array(collect_list((shingle, weight))) AS pairs"),
            F.expr("sum(weight) AS total_weight"),
        )
        .withColumns(
            {"shingles": F.col("pairs.shingle"), "weights": F.col("pairs.weight")}
        )
        .drop("pairs")
    )
