"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.sources.scratch import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each node of the undirected graph ``edges`` (``a``, ``b``).

    Each component is labelled with one of its nodes. Each pass contracts every node into the neighbour with
    the lowest hash, which shrinks any graph by a constant fraction on average, so even a long path takes a
    logarithmic number of passes. Neighbours are reduced by aggregation and never collected into adjacency lists.
    """
    checkpoint = IterationCheckpoint("components")
    # A single DataFrame holds the remaining edges and a mapping from each node ``a`` to its representative ``b``.
    state = edges.selectExpr(
        "stack(3, a, b, true, a, a, false, b, b, false) AS (a, b, is_edge)"
    )
    seed = 0
    while True:
        state, n_edges = checkpoint.advance(
            state.filter("a != b OR NOT is_edge").distinct(), F.count_if("is_edge")
        )
        if not n_edges:
            return state.selectExpr("a AS node", "b AS component")
        seed += 1
        state = _contract_graph(state, seed)


def _contract_graph(state: DataFrame, seed: int) -> DataFrame:
    priorities = (
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS node)"
        for endpoint in "ab"
    )
    endpoints = state.filter("is_edge").selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(priorities)}) AS lower_end"
    )
    # Grouping by a struct forces the joins to reshuffle both sides, so Spark can split skew from high-degree nodes.
    representatives = endpoints.groupBy(F.expr("struct(node) AS mover")).agg(
        F.expr("min(lower_end).node AS leader")
    )
    for endpoint in "ab":
        state = state.join(
            representatives.selectExpr(
                f"mover.node AS {endpoint}", f"leader AS new_{endpoint}"
            ),
            endpoint,
            "left",
        )
    return state.selectExpr(
        "if(is_edge, least(new_a, new_b), a) AS a",
        "if(is_edge, greatest(new_a, new_b), coalesce(new_b, b)) AS b",
        "is_edge",
    )
