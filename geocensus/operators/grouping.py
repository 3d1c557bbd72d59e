"""Joins and per-key deduplication that tolerate skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocensus.storage import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 1_000
BROADCAST_KEYS = 10_000


def broadcast_if_small(
    rows: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows`. Larger ones shuffle as usual.

    If it has variable-width columns, its estimated size must also be within `max_bytes`.
    """
    materialized = materialize(rows)
    has_variable_width = any(
        re.search(r"\b(string|binary|array|map)\b", sql_type)
        for _, sql_type in rows.dtypes
    )
    n_rows, n_bytes = materialized.selectExpr(
        "count(*)",
        "sum(octet_length(to_json(struct(*))))" if has_variable_width else "0",
    ).first()
    return (
        F.broadcast(materialized)
        if n_rows <= max_rows and (n_bytes or 0) <= max_bytes
        else materialized
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each key column.

    Also use this to join a per-key aggregate back onto its rows. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution from splitting a skewed key.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is large enough for `salted_join` to split, justifying its extra shuffles."""
    return (
        not rows.groupBy(*keys).count().filter(F.col("count") > ROWS_PER_SALT).isEmpty()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    is_stored: bool = False,
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys to spread their output across tasks.

    Adaptive query execution sizes tasks by their input, which is a poor estimate for such a join. Here
    the right rows of a skewed key are hashed into salt buckets, and its left rows are replicated to each.

    Set `is_stored` if the right side is materialized, and so cheap to rescan. Its skewed keys are then computed
    eagerly and broadcast if there are at most `BROADCAST_KEYS`, saving both sides a shuffle for the lookup.
    """
    skewed_keys = (
        right.groupBy(*keys)
        .agg(F.expr(f"int(ceil(count(*) / {rows_per_salt})) AS n_salts"))
        .filter("n_salts > 1")
    )
    if is_stored:
        skewed_keys = broadcast_if_small(skewed_keys, BROADCAST_KEYS)
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = null_safe_join(df, skewed_keys, keys, "left").fillna(
            {"n_salts": 1}
        )
        return with_salt_counts.selectExpr(
            *df.columns, f"{salt_sql} AS salt"
        ).repartition(n_partitions, *keys, "salt")

    replicated_left = with_salt(left, "explode(sequence(0, n_salts - 1))")
    salted_right = with_salt(right, "pmod(hash(*), n_salts)")
    return replicated_left.join(salted_right.hint("merge"), [*keys, "salt"]).drop(
        "salt"
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts highest by the SQL expressions `order`. Nulls sort lowest.

    Uses an aggregate, so each key is reduced to one row per task before the shuffle.
    """
    value_columns = [f"`{name}`" for name in rows.columns if name not in keys]
    if not value_columns or not order:
        return rows.dropDuplicates(list(keys))
    latest = F.expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS winner"
    )
    columns = [name if name in keys else f"winner.{name}" for name in rows.columns]
    return rows.groupBy(*keys).agg(latest).selectExpr(*columns)
