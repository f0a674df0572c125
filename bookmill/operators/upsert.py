"""Upsert on a business key."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from bookmill.functions.identity import row_id
from bookmill.schemas import Table


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    table: Table,
    value_cols: Collection[str],
    now: Column,
    order: str,
    in_order: bool = True,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the table rows that `incoming` inserts or replaces. `incoming` must have one row per key.

    `value_cols` are taken from the incoming row. Inserts set id, version, created_at and updated_at; updates
    preserve all four. `action` is INSERTED, UPDATED or UNCHANGED. The join carries only a hash of the stored
    values.

    Args:
        order: the column that orders versions of a row. If the incoming value is null, the stored value is kept.
        in_order: if true, only a newer row replaces a stored row, so late and replayed rows are ignored.
            Otherwise any row that differs replaces it.
        derive: adds `value_cols` to incoming rows that do not have them yet. Applied after the join.
    """
    preserved_cols = [
        name
        for name in table.columns
        if name not in {*value_cols, *table.key, order, "action"}
    ]
    digest = f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in value_cols)})"
    existing = stored.selectExpr(
        *table.key,
        f"struct({', '.join(preserved_cols)}, {order}, {digest} AS digest) AS _stored",
    )
    joined = incoming.join(existing, list(table.key), "left")
    if in_order:
        joined = joined.filter(f"ifnull({order} > _stored.{order}, true)")

    on_insert = {
        "id": row_id(table.name, *table.key),
        "version": lit(0),
        "created_at": now,
        "updated_at": now,
    }
    action = f"if(_stored IS NULL, 'INSERTED', if(_stored.digest = {digest}, 'UNCHANGED', 'UPDATED'))"
    derived = derive(joined)
    if not in_order:
        derived = derived.filter(
            f"NOT ({order} <=> _stored.{order} AND _stored.digest <=> {digest})"
        )
    return derived.withColumns(
        {
            **{
                name: coalesce(f"_stored.{name}", on_insert.get(name, lit(None)))
                for name in preserved_cols
            },
            order: coalesce(order, f"_stored.{order}"),
            "action": expr(action),
        }
    ).drop("_stored")


def latest_per_key(df: DataFrame, key: tuple[str, ...], order: str) -> DataFrame:
    """Return the row with the greatest `order` for each key. Partial aggregation reduces hot keys before the shuffle."""
    non_key_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        expr(f"max_by(struct({', '.join(non_key_cols)}), {order}) AS _row")
    )
    return latest.select(*key, "_row.*")
