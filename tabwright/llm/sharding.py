"""Deterministically shuffle rows into shards using a Feistel permutation of their global row numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from tabwright.functions.draws import SEED
from tabwright.llm.batches import mix64
from tabwright.operators.ordering import with_global_row_number

ROUNDS = 8


@dataclass(frozen=True)
class FeistelShuffle:
    """A seeded permutation of row numbers 0 to ``n_rows`` - 1, assigned to shards round-robin.

    The Feistel network's domain size is the smallest power of four that covers all rows. Out-of-range
    outputs are permuted again until they are in range (cycle walking; Black and Rogaway, 2002).
    The mapping is stateless, so a data loader can compute it or its inverse for any single row.
    """

    n_rows: int
    n_shards: int
    seed: int = SEED

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, range(ROUNDS)), self.n_shards)
        return shards, slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number for each (shard, slot) pair."""
        return self._walk(
            np.asarray(slots) * self.n_shards + shards, range(ROUNDS)[::-1]
        )

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        values = np.array(values, ndmin=1).astype(np.uint64)
        if (values >= self.n_rows).any():
            raise ValueError(f"There are only {self.n_rows:,} rows")
        half_bits = max(((self.n_rows - 1).bit_length() + 1) // 2, 1)
        mask = np.uint64((1 << half_bits) - 1)
        round_keys = mix64(
            mix64(np.full(ROUNDS, self.seed % (1 << 64), np.uint64))
            + np.arange(ROUNDS, dtype="u8")
        )
        pending = np.arange(len(values))
        while len(pending):
            halves = [values[pending] >> half_bits, values[pending] & mask]
            for round_idx in rounds:
                halves[round_idx % 2] ^= (
                    mix64(halves[1 - round_idx % 2] ^ round_keys[round_idx]) & mask
                )
            values[pending] = halves[0] << half_bits | halves[1]
            pending = pending[values[pending] >= self.n_rows]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = SEED) -> DataFrame:
    """Add ``shard``, a contiguous zero-based ``slot`` within the shard, and a zero-based global ``row_number``.

    Rows are numbered by ``doc_id``, nulls first, so the result is independent of the input's physical
    layout. Shard row counts differ by at most one, regardless of content. Rows with duplicate ids are
    ordered by text hash and get separate slots. Existing columns are preserved unless they share a name
    with an output column. Empty input yields empty output. Ids are scanned several times, texts only once.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    shuffle = FeistelShuffle(docs.count(), n_shards, seed)

    @arrow_udf("shard int, slot long, row_number long")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shards, slots = shuffle.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shards.astype(np.int32), slots, row_numbers],
            ["shard", "slot", "row_number"],
        )

    sort_key = coalesce(col("doc_id").cast("long"), lit(-(1 << 63)))
    keyed = docs.drop("shard", "slot", "row_number").select(
        struct("*").alias("row"), sort_key.alias("key")
    )
    numbered = with_global_row_number(keyed, ["key"], ties=[xxhash64("row.text")])
    return numbered.select("row", locate(col("place") - 1).alias("located")).select(
        "row.*", "located.*"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory partitioned as ``shard=N``, in slot order by file name and then row."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
