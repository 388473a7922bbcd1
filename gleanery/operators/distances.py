"""Multi-source shortest paths in a directed graph.

Level-by-level BFS needs one shuffle per hop, and paginated sites are hundreds of hops deep.
Instead, nodes are range-partitioned by name into blocks of bounded size. Each iteration runs a local
search to completion within each block and shuffles only the updates that cross blocks (Tian et al., "From
Think Like a Vertex to Think Like a Graph", VLDB 2013). URLs that link to each other tend to sort close
together, so a few iterations are usually enough; the result is exact regardless of node names.

Node names are mapped to integer IDs by joins before the first iteration and mapped back after the last.
A local search therefore holds only a few integers per edge in memory, regardless of name length.
"""

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import salted_join
from gleanery.operators.partitioning import materialize_range_blocks
from gleanery.operators.sequences import with_running_total
from gleanery.sources.files import append_parquet, read_parquet
from gleanery.sources.scratch import IterationCheckpoint, materialize, new_scratch_path

_LABEL_SCHEMA = "block bigint, id bigint, distance int, origin bigint"
_UNREACHED = np.iinfo(np.int32).max


def multi_source_shortest_paths(
    graph: DataFrame, edges_per_block: int = 500_000
) -> DataFrame:
    """Return each ``node`` with its nearest start node, ``origin``, and the ``distance`` from it.

    Ties go to the smallest start node name. Both columns are null for unreachable nodes.

    ``graph`` has one row per node: the string ``node``, the array ``targets`` and ``is_start``. Targets
    that are not in the graph are ignored. Excluding its last node, a block has fewer than
    ``edges_per_block`` edges. Blocks are made smaller if needed so that each core gets one.
    """
    nodes = _assign_node_ids(graph)
    max_id = nodes.agg(F.max("id")).first()[0] or 0
    block_size = min(
        edges_per_block,
        max_id // graph.sparkSession.sparkContext.defaultParallelism + 1,
    )
    links = nodes.selectExpr("id", "explode(targets) AS node")
    edges = salted_join(
        links, nodes.selectExpr("node", "id AS target"), ["node"], ["id"]
    )
    edges = materialize(edges.select("id", "target"), "edges")
    starts = nodes.filter("is_start")

    labels = _propagate_labels(edges, starts, block_size)
    labels = salted_join(
        labels, starts.selectExpr("id AS origin", "node AS start"), ["origin"], ["id"]
    )
    return nodes.join(labels, "id", "left").selectExpr(
        "node", "distance", "start AS origin"
    )


def _assign_node_ids(graph: DataFrame) -> DataFrame:
    """Add ``id``, the number of nodes and edges preceding each node. IDs preserve the sort order of the names."""
    weighted = graph.selectExpr(
        "node", "targets", "is_start", "greatest(size(targets), 0) + 1 AS n"
    )
    cumulative = with_running_total(
        materialize_range_blocks(weighted, ["node"], "graph"),
        [],
        ["node"],
        F.col("block"),
        "n",
    )
    return materialize(
        cumulative.selectExpr("running_total - n AS id", "node", "targets", "is_start"),
        "nodes",
    )


def _propagate_labels(
    edges: DataFrame, starts: DataFrame, block_size: int
) -> DataFrame:
    """Return the ``distance`` and ``origin`` of each reachable ``id``.

    Each iteration searches only the blocks that received a candidate label (``is_offer``) and writes
    only the labels that improved.
    """
    spark = edges.sparkSession
    block = F.expr(f"id DIV {block_size}")
    checkpoint = IterationCheckpoint("offers")
    log_path = new_scratch_path(spark, "labels")
    candidates = starts.selectExpr("id", "0 AS distance", "id AS origin")
    label_log = read_parquet(
        spark, log_path, f"{_LABEL_SCHEMA}, is_offer boolean, pass_no int"
    )
    for iteration in count():
        candidates, n_candidates = checkpoint.advance(
            candidates.withColumns({"block": block, "is_offer": F.lit(True)}),
            F.count("*"),
        )
        known = label_log.filter("NOT is_offer")
        if not n_candidates:
            return _min_label_per_node(known)
        active_edges, known = (
            df.join(candidates, "block", "left_semi")
            for df in (edges.withColumn("block", block), known)
        )
        labels = (
            _min_label_per_node(known)
            .withColumns({"block": block, "is_offer": F.lit(False)})
            .unionByName(candidates)
        )
        improved = (
            active_edges.groupBy("block")
            .cogroup(labels.groupBy("block"))
            .applyInArrow(_search_block, _LABEL_SCHEMA)
        )
        # A label for a node outside the searched block becomes a candidate for that node's own block.
        append_parquet(
            improved.withColumns(
                {"is_offer": F.col("block") != block, "pass_no": F.lit(iteration)}
            ),
            log_path,
        )

        label_log = read_parquet(spark, log_path, label_log.schema)
        candidates = _min_label_per_node(
            label_log.filter(f"is_offer AND pass_no = {iteration}")
        )


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("id")
        .agg(F.expr("min((distance, origin)) AS label"))
        .select("id", "label.*")
    )


def _search_block(edges: pa.Table, labels: pa.Table) -> pa.Table:
    """Run Dijkstra within one block from the candidates that improve on known labels; return the improved labels."""
    edges = edges.sort_by("id")
    ids = np.union1d(labels["id"], edges["target"])
    distances = np.full(len(ids), _UNREACHED, np.int32)
    origins = np.zeros(len(ids), np.int64)
    is_improved, queue = np.zeros(len(ids), bool), []
    # From here on, nodes are indices into ``ids``. Scalar access is much faster on memoryviews than on NumPy arrays.
    distance_view = distances.data
    origin_view = origins.data
    targets = ids.searchsorted(edges["target"]).data
    edge_start, edge_end = (
        np.searchsorted(edges["id"], ids, side).data for side in ("left", "right")
    )

    def relax(node: int, distance: int, origin: int, is_candidate: bool = True) -> None:
        if (distance, origin) < (distance_view[node], origin_view[node]):
            distance_view[node], origin_view[node] = distance, origin
            if is_candidate:
                heapq.heappush(queue, (distance, origin, node))

    # Load known labels first so that a candidate that only ties with one is not propagated.
    labels = labels.sort_by("is_offer")
    label_columns = (
        labels[name].to_numpy().data for name in ("distance", "origin", "is_offer")
    )
    for label in zip(ids.searchsorted(labels["id"]).data, *label_columns):
        relax(*label)
    while queue:
        distance, origin, node = heapq.heappop(queue)
        if not is_improved[node]:
            is_improved[node] = True
            for target in targets[edge_start[node] : edge_end[node]]:
                relax(target, distance + 1, origin)
    blocks = pa.repeat(labels["block"][0], len(ids))
    return pa.table(
        {"block": blocks, "id": ids, "distance": distances, "origin": origins}
    ).filter(is_improved)
