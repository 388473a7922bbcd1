"""Key-based deduplication, upserts, deletes and primary key validation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``aggregates`` computed over all rows of the key.

    Map-side partial aggregation means that even a hot key shuffles only one row per task.
    """
    return _deduplicate_by_key(df, keys, order_by, aggregates, F.max_by)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``; otherwise the same as ``get_latest_per_key``."""
    return _deduplicate_by_key(df, keys, order_by, aggregates, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
    select_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        select_fn(F.struct(*value_cols), F.struct(*order_by)).alias("picked"),
        *aggregates,
    )
    return deduplicated.select(
        *keys, "picked.*", *deduplicated.columns[len(keys) + 1 :]
    )


def align_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    position: str | None = None,
) -> DataFrame:
    """Full outer join ``target`` and ``updates``, returning the keys and the structs ``stored`` and ``incoming``.

    A struct is null where its side has no matching row. ``updates`` must have unique, non-null keys.
    ``target`` must have unique keys too, unless ``position`` names a column that distinguishes its rows;
    an update then matches only the row with the lowest position for its key. Either way the join is
    one-to-one, even if the target has duplicate keys.
    """
    join_keys = [*keys, position] if position else list(keys)
    incoming = updates.select(
        *keys, F.struct(*updates.drop(*keys).columns).alias("incoming")
    )
    if position:
        min_positions = target.groupBy(*keys).agg(F.min(position).alias(position))
        incoming = incoming.join(min_positions, list(keys), "left")
    stored = target.select(
        F.struct(*join_keys).alias("address"), F.struct("*").alias("stored")
    )
    incoming = incoming.select(F.struct(*join_keys).alias("address"), "incoming")
    return stored.join(incoming, "address", "full").select(
        *(f"address.{key}" for key in keys), "stored", "incoming"
    )


def upsert_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    position: str | None = None,
    recency: Sequence[str] = (),
    stamps: str | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``target``: overwrite the supplied columns on matched keys and insert new keys.

    No rows are deleted, and nulls in an update overwrite stored values. See ``align_by_key`` for ``position``.
    ``recency`` lists version columns present on both sides; an update older than the stored row is ignored.
    ``stamps`` names a struct column on both sides that holds per-field update timestamps. A field tracked there
    is written only if the update has a timestamp for it that is not older than the stored one.

    Returns the target's columns, ``action`` (inserted, updated or kept) and ``is_changed``.
    """
    apply_condition = "incoming IS NOT NULL"
    if recency:
        apply_condition += f" AND {_build_struct_expr('incoming', recency)} >= {_build_struct_expr('stored', recency)}"
    aligned = align_by_key(target, updates, keys, position).withColumn(
        "applies", F.expr(apply_condition)
    )
    tracked_fields = updates.schema[stamps].dataType.names if stamps else []

    def build_field_expr(path: str, field: str) -> str:
        incoming_ts = f"incoming.{stamps}.{field}"
        stored_ts = f"stored.{stamps}.{field}"
        condition = (
            f"applies AND {incoming_ts} >= coalesce({stored_ts}, {incoming_ts})"
            if field in tracked_fields
            else "applies"
        )
        return f"if({condition}, incoming.{path}, stored.{path})"

    def build_column_expr(name: str) -> str:
        if name in keys:
            return name
        if name == stamps:
            return f"struct({', '.join(f'{build_field_expr(f'{stamps}.{field}', field)} AS {field}' for field in tracked_fields)})"
        return (
            build_field_expr(name, name)
            if name in updates.columns
            else f"stored.{name}"
        )

    is_unchanged = " AND ".join(
        f"{build_column_expr(name)} <=> stored.{name}"
        for name in target.columns
        if name != stamps
    )
    return aligned.selectExpr(
        *(f"{build_column_expr(name)} AS {name}" for name in target.columns),
        "CASE WHEN stored IS NULL THEN 'inserted' WHEN applies THEN 'updated' ELSE 'kept' END AS action",
        f"NOT ({is_unchanged}) AS is_changed",
    )


def _build_struct_expr(struct_col: str, fields: Sequence[str]) -> str:
    return f"struct({', '.join(f'{struct_col}.{field}' for field in fields)})"


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false or null, matching SQL DELETE semantics."""
    return df.filter(~condition.eqNullSafe(True))


def delete_keys(df: DataFrame, keys_to_delete: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_to_delete``, which holds only key columns. Null keys never match."""
    return df.join(
        keys_to_delete.distinct(), keys_to_delete.columns, "left_anti"
    ).select(*df.columns)


def select_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose key is not in ``existing_df``. Rows that share a key must be exact duplicates."""
    return (
        df.distinct()
        .join(existing_df.select(*keys), list(keys), "left_anti")
        .select(*df.columns)
    )


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their row count as ``n_rows``."""
    counts = df.groupBy(*keys).agg(F.expr("count(*) AS n_rows"))
    return counts.filter(
        " OR ".join(["n_rows > 1", *(f"{key} IS NULL" for key in keys)])
    )
