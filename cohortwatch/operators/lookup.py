"""Broadcast, salted and null-safe joins for per-group lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from cohortwatch.runtime import create_small_df

# A lookup table is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024

# Up to this many entries, a map literal lookup is faster than a join.
MAX_LITERAL_ENTRIES = 100

_SALT_COL = "_salt"


def hash_salt(key: str, num_buckets: int = 1024) -> Column:
    """Return a salt that spreads a group's rows evenly over ``num_buckets`` by hashing ``key``."""
    return pmod(xxhash64(key), lit(num_buckets))


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per join key. Null keys match.

    A small lookup table is broadcast to avoid shuffling ``rows``. A larger one uses a shuffle
    join, through :func:`salted_join` if ``salt`` is given.
    """
    small_df = _collect_if_small(lookup_df)
    if small_df is not None:
        return null_safe_join(rows, broadcast(small_df), on, how)
    if salt is None:
        return null_safe_join(rows, lookup_df, on, how)
    return salted_join(rows, lookup_df, on, salt, how)


def with_mapped_column(
    rows: DataFrame, name: str, key: Column, values: Mapping[str, float], default: float
) -> DataFrame:
    """Add column ``name`` by looking up ``key`` in ``values``, falling back to ``default``."""
    if len(values) <= MAX_LITERAL_ENTRIES:
        map_literal = map_from_arrays(lit(list(values)), lit(list(values.values())))
        value = map_literal.cast("map<string,double>")[key]
        return rows.withColumn(name, coalesce(value, lit(default)))
    entries = [{"_key": map_key, name: value} for map_key, value in values.items()]
    lookup_df = create_small_df(
        rows.sparkSession, entries, f"_key STRING, {name} DOUBLE"
    )
    joined_df = join_lookup(rows.withColumn("_key", key), lookup_df, ["_key"], "left")
    return joined_df.drop("_key").fillna({name: default})


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, using ``salt`` to spread the rows of skewed keys across tasks.

    Each lookup row is replicated only for the salt values that occur with its key. Null keys match.
    """
    salted_df = rows.withColumn(_SALT_COL, salt)
    replicated_df = null_safe_join(
        salted_df.select(*on, _SALT_COL).distinct(), lookup_df, on
    )
    return null_safe_join(salted_df, replicated_df, [*on, _SALT_COL], how).drop(
        _SALT_COL
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's join keys."""
    if not on:
        raise ValueError("a join needs at least one key column")
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _collect_if_small(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` into a local DataFrame, or return None if it exceeds the broadcast limits.

    Reusing the collected rows avoids recomputing ``df`` after the size check.
    """
    limited_df = df.limit(BROADCAST_ROWS + 1)
    var_width_cols = [
        f.name
        for f in df.schema
        if not isinstance(f.dataType, NumericType | BooleanType)
    ]
    if var_width_cols:
        # On the first pass, rows over the per-row byte budget report their size without their data.
        row_bytes = octet_length(to_json(struct(*var_width_cols)))
        is_narrow = row_bytes <= BROADCAST_BYTES // (BROADCAST_ROWS + 1)
        masked_cols = {name: when(is_narrow, col(name)) for name in var_width_cols}
        table = limited_df.withColumns(
            {**masked_cols, "_size": row_bytes, "_narrow": is_narrow}
        ).toArrow()
        if (
            table.num_rows > BROADCAST_ROWS
            or table["_size"].to_numpy().sum() > BROADCAST_BYTES
        ):
            return None
        all_narrow = table["_narrow"].to_numpy().all()
        table = table.select(df.columns) if all_narrow else limited_df.toArrow()
    else:
        table = limited_df.toArrow()
    if table.num_rows > BROADCAST_ROWS or table.nbytes > BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(table, df.schema)
