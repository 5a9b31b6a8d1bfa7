"""Joins and grouped operations that keep tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright import runtime
from tabwright.functions.sql_text import quoted

HOT_GROUPS = 10_000


def constant_join_key() -> Column:
    """Return a join key of 0 for every row. Uses ``explode`` because a join on a literal becomes a nested loop join."""
    return expr("explode(array(0))")


class GroupLookup:
    """Lookup table with one row per group, for skew-aware joins back to the groups' rows.

    A small table is broadcast in full. For a large table, only the hot groups are broadcast: those with
    more than ``1 / HOT_GROUPS`` of the rows. Their number is bounded, and their rows avoid the shuffle.
    ``size`` names a column proportional to the group's row count. Joins are null-safe.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str], size: str):
        self._key = expr(f"struct({', '.join(map(quoted, keys))})")
        lookup_df = lookup_df.withColumn("_group", self._key).drop(*keys)
        collected = runtime.collect_if_small(lookup_df)
        self.is_broadcast = collected is not None
        if self.is_broadcast:
            self.total_size = pc.sum(collected[size]).as_py() or 0
            self._hot = broadcast(
                lookup_df.sparkSession.createDataFrame(collected, lookup_df.schema)
            )
        else:
            self._all = runtime.checkpoint(lookup_df)
            self.total_size = self._all.agg(F.sum(size)).first()[0]
            self._hot = broadcast(
                runtime.checkpoint(
                    self._all.where(col(size) > self.total_size / HOT_GROUPS)
                )
            )

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup columns onto ``df`` by group key. ``how`` is ``inner`` or ``left``."""
        df = df.withColumn("_group", self._key)
        if self.is_broadcast:
            return df.join(self._hot, "_group", how).drop("_group")
        non_skewed = df.join(self._hot, "_group", "left_anti").join(
            self._all, "_group", how
        )
        return df.join(self._hot, "_group").unionByName(non_skewed).drop("_group")


def sliced_cogroup(
    probes: DataFrame,
    residents: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    slice_rows: int,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func(probes, residents)`` per key in a salted cogroup, with about ``slice_rows`` probes per slice.

    The caller must bound the number of ``residents`` rows per key. ``probes`` can be any size: it is
    salted by ``id``, and ``residents`` is replicated to every slice so each can run in its own task.
    ``counts`` holds the keys and their probe ``count``. If it is omitted, ``probes`` is scanned twice.
    """
    counts = probes.groupBy(*keys).count() if counts is None else counts
    slice_counts = GroupLookup(
        counts.selectExpr(*keys, f"ceil(count / {slice_rows}) AS _slices"),
        keys,
        "_slices",
    )
    # Slices are hash-partitioned, so when there are few, use more partitions than slices to limit collisions.
    n_partitions = max(
        min(
            4 * runtime.get_parallelism(probes.sparkSession), slice_counts.total_size**2
        ),
        1,
    )
    arrow_schema = to_arrow_schema(schema.toNullable())

    def salt_and_group(df: DataFrame, salt_sql: str) -> GroupedData:
        # Set the partition count explicitly because slices are small in bytes but CPU-intensive.
        sliced = (
            slice_counts.attach(df).withColumn("_slice", expr(salt_sql)).drop("_slices")
        )
        return sliced.repartition(n_partitions, *keys, "_slice").groupBy(
            *keys, "_slice"
        )

    def process_slice(left: pa.Table, right: pa.Table) -> pa.Table:
        # Workers are reused, and Arrow's memory pool would otherwise retain memory from earlier slices.
        pa.default_memory_pool().release_unused()
        return func(left, right).select(arrow_schema.names).cast(arrow_schema)

    salted = salt_and_group(probes, "pmod(xxhash64(id), _slices)")
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    replicated = salt_and_group(
        residents.toDF(*residents.columns), "explode(sequence(0L, _slices - 1))"
    )
    return salted.cogroup(replicated).applyInArrow(process_slice, schema.toNullable())
