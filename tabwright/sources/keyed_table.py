"""Upserts on plain Parquet, for results that persist across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by, struct
from pyspark.sql.types import StructType

from tabwright.runtime import create_local_df, path_exists


class KeyedTable:
    """An append-only Parquet table where the current row for each key is the one with the lowest ``rank``.

    ``rank`` is a SQL expression. Upserts append changes and never rewrite the table,
    so a retried or interrupted write cannot lose or duplicate a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        rank: str,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.rank = rank
        self.schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        """Check whether the table's path exists."""
        return path_exists(self.spark, self.path)

    def versions(self) -> DataFrame:
        """Return a snapshot of all row versions, including superseded ones. Later writes are not visible in it."""
        if not self.exists():
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def current(self, versions_df: DataFrame | None = None) -> DataFrame:
        """Return the row with the lowest ``rank`` per key, from ``versions_df`` if given or else the stored table."""
        value_struct = struct(
            *[name for name in self.schema.names if name not in self.keys]
        )
        grouped = (self.versions() if versions_df is None else versions_df).groupBy(
            *self.keys
        )
        current_df = grouped.agg(min_by(value_struct, expr(self.rank)).alias("winner"))
        return current_df.select(*self.keys, "winner.*").select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows already known to have a new key or a lower ``rank`` than the stored rows."""
        df.select(*self.schema.names).write.mode("append").parquet(self.path)

    def upsert(self, df: DataFrame) -> None:
        """Deduplicate by key, then append rows with a new key or a lower ``rank`` than all stored versions."""
        incoming_df = (
            self.current(df).withColumn("_rank", expr(self.rank)).alias("offered")
        )
        stored_df = (
            self.versions()
            .selectExpr(*self.keys, f"{self.rank} AS _rank")
            .alias("stored")
        )
        key_condition = " AND ".join(
            f"offered.{key} = stored.{key}" for key in self.keys
        )
        self.append(
            incoming_df.join(
                stored_df,
                expr(f"{key_condition} AND stored._rank <= offered._rank"),
                "left_anti",
            )
        )
