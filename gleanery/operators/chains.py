"""Traversal of chains in which each node has at most one successor, such as next links or parent pointers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.sources.scratch import IterationCheckpoint

# Number of jumps per pass, each requiring one join. A pass multiplies the distance covered by this value plus one.
_JUMPS_PER_PASS = 5


def traverse_chains(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return one (``origin``, ``node``, ``hops``) row for each node reachable from each origin.

    ``starts`` contains (``origin``, ``node``), the nodes at hop 0; start nodes with the same origin are
    traversed together. ``links`` contains (``node``, ``successor``), with at most one row per node, and
    should be cheap to read repeatedly. Chains may merge, contain cycles and be of any length.

    Uses pointer jumping, so the number of passes is logarithmic in the length of the longest chain: each
    pass advances the reached nodes along the current jumps and extends the jumps by composing them.
    """
    checkpoint = IterationCheckpoint("chains")
    # A single DataFrame holds the nodes within ``jump_length`` hops and, with null hops, jumps of exactly that length.
    jumps = links.filter("successor IS NOT NULL").selectExpr(
        "node AS origin", "successor AS node", "int(NULL) AS hops"
    )
    state = starts.selectExpr("origin", "node", "0 AS hops").union(jumps)
    jump_length = 1
    while True:
        state, max_hops = checkpoint.advance(
            _apply_pointer_jumping(state, jumps, jump_length), F.max("hops")
        )
        jumps = state.filter("hops IS NULL")
        jump_length = jump_length * (_JUMPS_PER_PASS + 1)
        if max_hops is None or max_hops < jump_length - 1:
            return state.filter("hops IS NOT NULL")


def _apply_pointer_jumping(
    state: DataFrame, jumps: DataFrame, jump_length: int
) -> DataFrame:
    """Run one pass. Each join reshuffles both sides, so Spark can split skewed partitions where many chains merge."""
    jump_targets = jumps.selectExpr("origin AS node", "node AS landing")
    paths = state.withColumn("trail", F.array("node"))
    for _ in range(_JUMPS_PER_PASS):
        # A finished path keeps its last node, since a null join key would send all finished paths to one task.
        paths = paths.join(jump_targets, "node", "left").selectExpr(
            "origin",
            "hops",
            "coalesce(landing, node) AS node",
            "trail || array(landing) AS trail",
        )
    visits = paths.selectExpr("origin", "hops", "posexplode(trail) AS (n_jumps, node)")
    return (
        visits.filter(
            f"node IS NOT NULL AND (hops IS NOT NULL OR n_jumps = {_JUMPS_PER_PASS})"
        )
        .groupBy("origin", "node", F.expr("hops IS NULL AS is_jump"))
        .agg(F.expr(f"min(hops + n_jumps * {jump_length}) AS hops"))
        .drop("is_jump")
    )
