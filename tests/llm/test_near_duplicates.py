"""Tests for SimHash near-duplicate detection, checked against an all-pairs comparison."""

import random

import numpy as np
import pytest

from gleanery.llm import queries
from gleanery.llm.near_duplicates import find_near_duplicate_edges, drop_near_duplicates
from tests.llm import plain
from tests.llm.corpora import prose
from tests.support.compare import assert_rows_equal
from tests.support.settings import settings


def test_near_duplicate_groups_match_reference(spark, corpus):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, corpus.path),
        plain.expected_near_duplicate_rows(corpus.docs),
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 512), (2, 512), (2, 12), (3, 40)]
)
def test_edges_preserve_connected_components_with_oversized_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(600):
        bits = rng.choice([range(64), range(52, 64)])
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
        )
    signed = np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(zip(signed), "fingerprint bigint"),
        max_distance,
        max_bucket,
    )

    components = {value: {value} for value in fingerprints}
    for src, dst in edges_df.collect():
        merged = components[src % 2**64] | components[dst % 2**64]
        components |= dict.fromkeys(merged, merged)
    assert {
        value: min(members) for value, members in components.items()
    } == plain.find_connected_components(fingerprints, max_distance)


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_deduplication_keeps_exactly_one_row_per_group(spark, broadcast_bytes):
    expected = [
        (1, prose(1), "x"),
        (1, prose(2), "y"),
        (None, prose(3), "z"),
        (4, None, "empty"),
    ]
    duplicates = [
        (2, prose(1).replace("a", "A"), "copy"),
        expected[0],
        (None, prose(2), "no id"),
        expected[2],
        (5, " ", "blank"),
    ]
    docs_df = spark.createDataFrame(
        expected + duplicates, "doc_id int, text string, key string"
    )
    with settings(spark, {"autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_rows_equal(drop_near_duplicates(docs_df), expected)
