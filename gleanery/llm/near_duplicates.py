"""Near-duplicate detection using SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, WWW 2007).

Two fingerprints within Hamming distance ``d``, split into ``d + 3`` blocks, agree in at least three blocks. Distinct
fingerprints are therefore bucketed by every combination of three blocks, and compared only within a bucket.
Each bucket emits a spanning forest instead of all pairs, and oversized buckets are split on their remaining bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import map_texts
from gleanery.llm.columns import nest_columns, row_key, unnest_columns
from gleanery.operators.components import connected_components
from gleanery.operators.joins import salted_join
from gleanery.sources.scratch import materialize

HASH_SEED = 42

# Three of five blocks cover 38 bits, which keeps chance collisions rare even among 10^11 fingerprints.
SHARED_BLOCKS = 3

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of a UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text shorter than a shingle is
    treated as one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the :func:`simhash` of the ``text`` column."""

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    return map_texts(compute_fingerprints, pa.int64())


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected. Null texts and texts without words all have
    fingerprint zero and so share a component. ``component_id`` is null only if every id in the component is null.
    """
    members = _assign_representatives(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id even if several rows share it.

    Documents are joined only against the keys that have rows to drop. Those keys are materialized, so Spark knows
    their actual size and shuffles the documents only if it exceeds the session's broadcast threshold.
    """
    members = _assign_representatives(docs, shingle_words, max_distance)
    key_counts = members.groupBy("key", F.expr("key = leader AS leads")).agg(
        F.count("*").alias("n_rows")
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR n_rows > 1").drop("n_rows"), "losing-keys"
    )
    keyed_docs = nest_columns(docs, key=row_key())
    duplicated_representatives = duplicate_keys.filter("leads")
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    if not duplicated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                duplicated_representatives, "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return unnest_columns(deduplicated)


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its component's representative as ``leader``."""
    fingerprints = docs.select(
        row_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    # Collapse all rows with the same fingerprint into a single graph node.
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.expr("min(struct(key.doc_id IS NULL AS no_id, key)) AS first")
    )
    nodes = materialize(nodes, "distinct-fingerprints")

    labels = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )
    nodes = nodes.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = materialize(
        nodes.withColumn("component", F.coalesce("component", "fingerprint")),
        "components",
    )
    representatives = nodes.groupBy("component").agg(F.expr("min(first).key AS leader"))
    nodes = salted_join(nodes, representatives, ["component"], ["fingerprint"]).select(
        "fingerprint", "leader"
    )
    return salted_join(fingerprints, nodes, ["fingerprint"], ["key"])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct ``fingerprints`` with the same components as all near-duplicate pairs.

    No task holds more than ``max_bucket`` fingerprints from one bucket. This limit does not affect the components.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be 2 ** max_distance at least"
        )
    edge_dfs, masks, n_shared = [], [0], SHARED_BLOCKS
    pending = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    while masks:
        mask_map_args = (
            arg
            for mask in masks
            for arg in (mask, _expand_block_masks(mask, max_distance, n_shared))
        )
        keyed = pending.select(
            "fingerprint",
            F.explode(F.create_map(*map(F.lit, mask_map_args))[F.col("mask")]).alias(
                "mask"
            ),
        )
        if edge_dfs:
            # Different masks can expand to the same one. Without deduplication, a bucket might stay oversized forever.
            keyed = keyed.distinct()
        keyed = keyed.withColumn("bits", F.expr("fingerprint & mask"))
        oversized = materialize(
            keyed.groupBy("mask", "bits").count().filter(F.col("count") > max_bucket),
            "crowded",
        )
        buckets = keyed.join(oversized, ["mask", "bits"], "left_anti").groupBy(
            "mask", "bits"
        )
        buckets = buckets.agg(F.collect_list("fingerprint").alias("members")).filter(
            "size(members) > 1"
        )
        edge_dfs.append(
            buckets.select(F.inline(_spanning_forest("members", max_distance)))
        )

        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending, n_shared = (
                materialize(
                    keyed.join(oversized, ["mask", "bits"], "left_semi"), "crowd"
                ),
                1,
            )
    return reduce(DataFrame.union, edge_dfs).distinct()


def _expand_block_masks(mask: int, max_distance: int, n_shared: int) -> list[int]:
    """Return wider masks such that any near-duplicate pair that agrees on ``mask`` agrees on at least one of them."""
    free_bits = np.array(
        [
            -(1 << 63) if bit == 63 else 1 << bit
            for bit in range(64)
            if not mask >> bit & 1
        ]
    )
    blocks = [
        int(block.sum()) for block in np.array_split(free_bits, max_distance + n_shared)
    ]
    return [mask | sum(shared) for shared in combinations(blocks, n_shared)]


def _spanning_forest(members_column: str, max_distance: int) -> Column:
    """Verify Hamming distances within a bucket and connect each member to the smallest one reachable in it."""
    edge_list_type = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

    def iter_forest_edges(unvisited: np.ndarray) -> Iterator[tuple[int, int]]:
        while len(unvisited) > 1:
            component = [unvisited[0]]
            unvisited = unvisited[1:]
            for member in component:
                is_neighbor = (
                    np.bitwise_count((unvisited ^ member).view(np.uint64))
                    <= max_distance
                )
                component.extend(unvisited[is_neighbor])
                unvisited = unvisited[~is_neighbor]
            yield from zip(repeat(component[0]), component[1:])

    def build_forests(buckets: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(iter_forest_edges(np.sort(bucket.values.to_numpy())))
                for bucket in buckets
            ],
            edge_list_type,
        )

    return F.arrow_udf(build_forests, "array<struct<a: bigint, b: bigint>>")(
        members_column
    )
