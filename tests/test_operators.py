"""Test generic operators against pure Python references, using random input with a hot key."""

import random
import statistics
import tracemalloc
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from gleanery.operators import distances, keyed, sequences
from gleanery.operators.chains import traverse_chains
from gleanery.operators.components import connected_components
from gleanery.operators.distances import multi_source_shortest_paths
from gleanery.operators.joins import salted_join
from gleanery.operators.partitioning import is_hot_key
from tests.support.compare import assert_rows_equal, collect_sorted_rows

_rng = random.Random(6)
EVENTS = [
    (_rng.choice("hhhhabc"), position, _rng.choice([1, 1, 1, 2, 7]))
    for position in range(300)
]
EVENTS_BY_KEY = {key: [event for event in EVENTS if event[0] == key] for key in "habc"}


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, "key string, at int, value int").cache()


@pytest.fixture(params=[1, 7, 1000])
def slice_no(request, spark):
    return F.expr(f"at DIV {request.param}")


def test_lag_and_lead(events, slice_no):
    expected = []
    for series in EVENTS_BY_KEY.values():
        values = [None, *(value for _, _, value in series), None]
        expected += [
            (*event, values[i], values[i + 2]) for i, event in enumerate(series)
        ]
    assert_rows_equal(
        sequences.with_lag_and_lead(events, ["key"], ["at"], slice_no, "value"),
        expected,
    )


def test_running_totals(events, slice_no):
    expected = []
    for series in EVENTS_BY_KEY.values():
        totals = list(accumulate(value for _, _, value in series))
        expected += [
            (event[1], total, totals[-1]) for event, total in zip(series, totals)
        ]
    totals_df = sequences.with_running_total(events, ["key"], ["at"], slice_no, "value")
    assert_rows_equal(totals_df.select("at", "running_total", "total"), expected)


def test_collapse_consecutive_runs(events, slice_no):
    expected = []
    for key, series in EVENTS_BY_KEY.items():
        runs = [list(run) for _, run in groupby(series, lambda event: event[2])]
        run_starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, i + 1, run[0][2], len(run), *run_starts[i : i + 2])
            for i, run in enumerate(runs)
        ]
    assert_rows_equal(
        sequences.collapse_consecutive_runs(
            events, ["key"], ["at"], slice_no, ["value"]
        ),
        expected,
    )


def test_exact_median(events, slice_no):
    expected = [
        (key, statistics.median(position for _, position, _ in series), len(series))
        for key, series in EVENTS_BY_KEY.items()
    ]
    assert_rows_equal(sequences.exact_median(events, ["key"], "at", slice_no), expected)


def test_salted_join_distributes_hot_key_and_matches_regular_join(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = salted_join(skewed_df, lookup_df.hint("merge"), ["key"], ["id"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count("id"), F.max("found"))
        )
        assert max(row[1] for row in partition_sizes_df.collect()) < 7_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_is_hot_key_flags_only_keys_above_average_partition_size(spark):
    uniform_df = spark.range(300_000).selectExpr("id % 1000 AS key")
    assert uniform_df.filter(is_hot_key(uniform_df, ["key"])).isEmpty()
    skewed_df = uniform_df.selectExpr("if(key < 100, 7, key) AS key")
    assert_rows_equal(
        skewed_df.filter(is_hot_key(skewed_df, ["key"])).distinct(), [(7,)]
    )


def test_upsert_writes_nulls_and_preserves_omitted_rows_and_columns(spark):
    target_df = spark.createDataFrame(
        [("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], "key string, n int, note string"
    )
    updates_df = spark.createDataFrame(
        [("a", None), ("b", 2), ("d", None)], "key string, n int"
    )
    expected = [
        ("a", None, "x", "updated", True),
        ("b", 2, "y", "updated", False),
        ("c", 3, "z", "kept", False),
    ]
    assert_rows_equal(
        keyed.upsert_by_key(target_df, updates_df, ["key"]),
        [*expected, ("d", None, None, "inserted", True)],
    )


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n int")
    assert_rows_equal(keyed.delete_where(df, F.col("n") == 1), [(2,), (None,)])


@pytest.mark.parametrize("length", [3, 4, 5, 6, 7, 16, 36, 300])
def test_traverse_chains_handles_any_length_merges_and_cycles(spark, length):
    rng = random.Random(length)
    successors = {node: node + 1 for node in range(length - 1)}
    successors |= {-node: rng.randrange(-12, 0) for node in range(1, 12)}
    start_nodes, expected = [0, -1, -5], []
    for origin in start_nodes:
        node, visited = origin, []
        while node is not None and node not in visited:
            visited.append(node)
            node = successors.get(node)
        expected += [(origin, node, hops) for hops, node in enumerate(visited)]
    edges_df = spark.createDataFrame(
        list(successors.items()), "node int, successor int"
    )
    origins_df = spark.createDataFrame(
        list(zip(start_nodes, start_nodes)), "origin int, node int"
    )
    assert_rows_equal(traverse_chains(origins_df, edges_df), expected)


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    edges = (
        [(n, n + 1) for n in range(499)]
        + [(n, 500) for n in range(501, 700)]
        + [(700, 700)]
    )
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    component_stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_rows_equal(
        component_stats_df, [(0, 499, 500), (500, 699, 200), (700, 700, 1)]
    )


def test_shortest_paths_on_random_graph_without_node_id_locality(spark):
    rng = random.Random(7)
    adjacency = {
        str(node): [str(rng.randrange(110)) for _ in range(rng.randrange(5))]
        for node in range(100)
    }
    sources = ["3", "40", "77"]
    labels = {source: (0, source) for source in sources}
    for _ in adjacency:
        for node, (distance, origin) in list(labels.items()):
            for target in adjacency.keys() & adjacency[node]:
                labels[target] = min(
                    labels.get(target, (999, "")), (distance + 1, origin)
                )
    rows = [(node, targets, node in sources) for node, targets in adjacency.items()]
    graph_df = spark.createDataFrame(
        rows, "node string, targets array<string>, is_start boolean"
    )
    expected = [(node, *labels.get(node, (None, None))) for node in adjacency]
    assert_rows_equal(
        multi_source_shortest_paths(graph_df, edges_per_block=30), expected
    )


def test_block_search_memory_per_edge_is_bounded_with_long_node_ids(spark, monkeypatch):
    original_search = distances._search_block
    n_searches = spark.sparkContext.accumulator(0)
    edges_per_block = 2000

    def search_with_memory_check(edges, labels):
        # Warm up before measuring, since the first call may import modules.
        original_search(edges, labels)
        tracemalloc.start()
        updated_labels = original_search(edges, labels)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        n_searches.add(1)
        if (
            total_bytes := peak_bytes
            + edges.nbytes
            + labels.nbytes
            + updated_labels.nbytes
        ) > 150 * edges_per_block:
            raise MemoryError(f"a search held {total_bytes} bytes")
        return updated_labels

    monkeypatch.setattr(distances, "_search_block", search_with_memory_check)
    node_ids = [f"{i:0400}" for i in range(4000)]
    rows = [
        (node_id, [*node_ids[i + 1 : i + 3], f"{node_id}/gone"], i % 100 == 0)
        for i, node_id in enumerate(node_ids)
    ]
    graph_df = spark.createDataFrame(
        rows, "node string, targets array<string>, is_start boolean"
    )
    expected = [
        (node_id, (i % 100 + 1) // 2, node_ids[i - i % 100])
        for i, node_id in enumerate(node_ids)
    ]
    assert_rows_equal(multi_source_shortest_paths(graph_df, edges_per_block), expected)
    assert n_searches.value


@pytest.mark.parametrize("edges_per_block", [1, 1000])
def test_shortest_paths_break_ties_by_smallest_source_and_keep_isolated_sources(
    spark, edges_per_block
):
    source_rows = [
        ("é", ["m", None, "é"], True),
        ("z", ["b", "b"], True),
        ("alone", [], True),
        ("lost", ["gone"], True),
    ]
    other_rows = [
        ("m", ["n"], False),
        ("b", ["n"], False),
        ("n", ["o", "z"], False),
        ("o", [], False),
        ("x", ["n"], False),
    ]
    graph_df = spark.createDataFrame(
        source_rows + other_rows, "node string, targets array<string>, is_start boolean"
    )
    expected = [(node, 0, node) for node, _, _ in source_rows]
    expected += [
        ("m", 1, "é"),
        ("b", 1, "z"),
        ("n", 2, "z"),
        ("o", 3, "z"),
        ("x", None, None),
    ]
    assert_rows_equal(multi_source_shortest_paths(graph_df, edges_per_block), expected)
