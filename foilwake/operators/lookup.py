"""Join a large, possibly skewed DataFrame to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from foilwake.functions.columns import ColumnOrName, all_not_null
from foilwake.session import materialize_and_aggregate

BROADCAST_BYTES = 32 * 1024 * 1024
LIGHT_BROADCAST_BYTES = 4 * 1024 * 1024
ROWS_PER_TASK = 1_000_000
MAX_SALTED_KEYS = 100_000


class Lookup:
    """A lookup table with one row per non-null key, materialized and sized up front to choose a join strategy.

    A table within ``broadcast_bytes`` is broadcast, which avoids shuffling the large side. Otherwise
    both sides are shuffled, and keys with more than ``rows_per_task`` rows are salted. ``uses`` may name
    a table column holding the large side's row count per key, which saves an extra counting pass.

    A broadcast is built in one process, which holds it as rows, as a hash table and as blocks. That cost is worth paying
    to avoid shuffling text; narrow numeric rows (``light_rows``) are shuffled once the table exceeds ``LIGHT_BROADCAST_BYTES``.
    """

    def __init__(
        self,
        table: DataFrame,
        join_keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
        rows_per_task: int = ROWS_PER_TASK,
        uses: str | None = None,
        light_rows: bool = False,
    ) -> None:
        json_bytes = coalesce(
            F.sum(octet_length(to_json(struct(*table.columns)))), lit(0)
        )
        self.table, self.size_bytes = materialize_and_aggregate(table, json_bytes)
        self._keys = list(join_keys)
        self._broadcast_bytes = (
            min(broadcast_bytes, LIGHT_BROADCAST_BYTES)
            if light_rows
            else broadcast_bytes
        )
        self._rows_per_task = rows_per_task
        self._uses = uses

    def attach(
        self, df: DataFrame, *columns: ColumnOrName, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table's ``columns`` (all by default) to ``df``. ``how`` must be inner or a left join type.

        ``spread_by`` names the column of ``df`` that is hashed to derive the salt; it should vary within a key.
        """
        lookup_df = self.table.select(*self._keys, *columns) if columns else self.table
        if self.size_bytes <= self._broadcast_bytes:
            return df.join(broadcast(lookup_df), self._keys, how)
        if columns:
            # The selected columns alone may be small enough to broadcast.
            pruned_lookup = Lookup(
                lookup_df, self._keys, self._broadcast_bytes, self._rows_per_task
            )
            return pruned_lookup.attach(df, spread_by=spread_by, how=how)

        key_counts_df = (
            self.table
            if self._uses
            else df.groupBy(*self._keys).agg(count("*").alias("_uses"))
        )
        # The limit caps the broadcast size; any remaining keys are still joined, just without salting.
        skewed_keys_df = broadcast(
            key_counts_df.select(
                *self._keys,
                ceil(col(self._uses or "_uses") / self._rows_per_task).alias("_shares"),
            )
            .filter(col("_shares") > 1)
            .orderBy(desc("_shares"), *self._keys)
            .limit(MAX_SALTED_KEYS)
        )
        num_salts = coalesce("_shares", lit(1))
        salt_hash = xxhash64(spread_by)
        # Rows with a null join key never match, so they can go to any partition.
        salt = when(all_not_null(*self._keys), pmod(salt_hash, num_salts)).otherwise(
            salt_hash
        )
        salted_df = df.join(skewed_keys_df, self._keys, "left").withColumn(
            "_salt", salt
        )
        replicated_df = lookup_df.join(skewed_keys_df, self._keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        # Force a sort-merge join; otherwise Spark might broadcast either side based on its own size estimates.
        right_df = replicated_df.drop("_shares").hint("merge")
        return (
            salted_df.drop("_shares")
            .join(right_df, [*self._keys, "_salt"], how)
            .drop("_salt")
        )
