"""An objective function for parameter searches over a table, with a persistent score cache."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, broadcast, col, expr, lit, xxhash64

from tabwright.functions.scalar import wrap_periodic
from tabwright.functions.vectors import to_matrix
from tabwright.operators.blocks import PointBlock, PointBlocks
from tabwright.operators.cleaning import drop_null_rows
from tabwright.operators.points import StandardizedPoints
from tabwright.operators.skew import sliced_cogroup
from tabwright.runtime import checkpoint, create_local_df
from tabwright.sources.keyed_table import KeyedTable

PERIOD = 360
DECISION_MARGIN = 1e-9
BLOCK_ROWS = 200_000
SETTINGS_PER_TASK = 20_000
SETTINGS_PER_STEP = 64

Setting = tuple[int, ...]


def wrap_angles(df: DataFrame, angles: Sequence[str]) -> DataFrame:
    """Truncate each angle toward zero and wrap it into the range 0 to 359."""
    return df.withColumns({name: wrap_periodic(name, PERIOD) for name in angles})


class AngleRule:
    """Scores a linear classifier whose weights are the cosines of one angle per feature.

    The classifier predicts 1 where the weighted sum of z-scores is positive. Its score is the
    accuracy, as a percentage, on complete rows with a 0/1 label. One pass over the table scores
    a whole batch of settings. Use it as a context manager to release the cached rows on exit.
    """

    def __init__(self, df: DataFrame, key: str, label: str, features: dict[str, str]):
        """``features`` maps each angle name to the feature column that it weights."""
        self.spark = df.sparkSession
        self.angles = list(features)
        columns = list(features.values())
        self._rows = (
            drop_null_rows(df, columns)
            .filter(col(label).isin(0, 1))
            .select(key, label, *columns)
        )
        self._blocks = PointBlocks(
            StandardizedPoints(self._rows, key, columns).points(label)
        )
        self.schema = (
            f"{', '.join(f'{name} int' for name in self.angles)}, score double"
        )

    def __enter__(self) -> AngleRule:
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.__exit__(*exc_info)

    @cached_property
    def fingerprint(self) -> str:
        """Content hash of the scored rows, so that a store never serves scores computed on other data."""
        digest = self._rows.agg(bit_xor(xxhash64(*self._rows.columns))).first()[0] or 0
        return f"{digest % (1 << 64):016x}"

    def score(self, settings: Sequence[Setting]) -> list[float | None]:
        """Return one score per setting. Scores are None if the table has no valid rows."""
        if not settings or not self._blocks.n_rows:
            return [None] * len(settings)
        n_correct = self._blocks.reduce(lambda block: _count_correct(settings, block))
        return (100 * n_correct / self._blocks.n_rows).tolist()

    def score_table(self, candidates: DataFrame) -> DataFrame:
        """Compute a ``score`` for each distinct setting in a table of wrapped angles, skipping those with nulls.

        Both tables may be of any size: each task scores a batch of settings on a block of rows.
        """
        angles, n_rows = self.angles, self._blocks.n_rows
        n_blocks = max(math.ceil(n_rows / BLOCK_ROWS), 1)
        settings = checkpoint(
            drop_null_rows(candidates, angles).select(*angles).distinct()
        )
        block_ids = expr(f"explode(sequence(0L, {n_blocks - 1}L))")
        replicated_settings = settings.withColumn("id", xxhash64(*angles)).withColumn(
            "block", block_ids
        )
        points = self._blocks.points.withColumn(
            "block", expr(f"pmod(xxhash64(id), {n_blocks})")
        )

        def evaluate_batch(batch: pa.Table, rows: pa.Table) -> pa.Table:
            vectors = to_matrix(rows["vector"]).reshape(-1, len(angles))
            block = PointBlock(
                rows["id"].to_numpy(),
                np.ones(len(rows)),
                rows["label"].to_numpy(),
                vectors,
            )
            n_correct = _count_correct(
                np.column_stack([batch[name] for name in angles]), block
            )
            return batch.append_column("correct", pa.array(n_correct))

        schema = settings.selectExpr("*", "0D AS correct").schema
        counts = sliced_cogroup(
            replicated_settings,
            points,
            ["block"],
            evaluate_batch,
            schema,
            SETTINGS_PER_TASK,
        )
        return counts.groupBy(*angles).agg(
            expr(f"try_divide(100 * sum(correct), {n_rows}) AS score")
        )

    def store(
        self, path: str, extra_columns: str = "", rank: str = "score"
    ) -> KeyedTable:
        """Return the score table for this objective under ``path``."""
        schema = f"{self.schema}, {extra_columns}" if extra_columns else self.schema
        return KeyedTable(
            self.spark,
            f"{path}/objective={self.fingerprint}",
            schema,
            self.angles,
            rank,
        )


class ScoreCache:
    """Scores each setting at most once across runs by checking the store first and persisting new scores.

    Each batch is written in the background while the next is scored. Exiting the context waits for the last write.
    """

    def __init__(self, objective: AngleRule, path: str):
        self.objective = objective
        self.known = {}
        self.store = objective.store(path)
        self._earlier = (
            checkpoint(self.store.current()) if self.store.exists() else None
        )
        self._writer = ThreadPoolExecutor(1)
        self._write = Future()
        self._write.set_result(None)

    def __enter__(self) -> ScoreCache:
        return self

    def __exit__(self, *_) -> None:
        self._writer.shutdown()
        self._write.result()

    def fetch(self, settings: Iterable[Setting]) -> None:
        """Make sure that ``known`` has a score for every setting. Fails if one cannot be scored."""
        spark = self.objective.spark
        schema = self.store.schema
        missing = [
            setting for setting in dict.fromkeys(settings) if setting not in self.known
        ]
        if missing and self._earlier is not None:
            lookup_keys = broadcast(create_local_df(spark, missing, schema[:-1]))
            stored_rows = self._earlier.join(
                lookup_keys, self.objective.angles, "left_semi"
            ).collect()
            self.known.update((tuple(row[:-1]), row.score) for row in stored_rows)
            missing = [setting for setting in missing if setting not in self.known]
        if not missing:
            return
        scores = self.objective.score(missing)
        if None in scores:
            raise ValueError(
                f"The setting {missing[scores.index(None)]} cannot be scored: no row is usable"
            )
        self.known.update(zip(missing, scores))
        rows = [(*setting, score) for setting, score in zip(missing, scores)]
        self._write.result()
        write_scores = inheritable_thread_target(spark)(
            lambda: self.store.append(create_local_df(spark, rows, schema).coalesce(1))
        )
        self._write = self._writer.submit(write_scores)


def score_uncached(
    objective: AngleRule, store: KeyedTable, requests: DataFrame
) -> None:
    """Score the requested settings that are missing from the store and append those with a non-null score.

    ``requests`` must have all the store's columns except ``score``, with wrapped angles.
    """
    deduplicated = store.current(
        drop_null_rows(requests, objective.angles).withColumn(
            "score", lit(None).cast("double")
        )
    )
    uncached = checkpoint(
        deduplicated.drop("score").join(store.versions(), objective.angles, "left_anti")
    )
    if not uncached.isEmpty():
        store.append(
            uncached.join(objective.score_table(uncached), objective.angles).filter(
                "score IS NOT NULL"
            )
        )


def _count_correct(settings: Sequence[Setting], block: PointBlock) -> np.ndarray:
    """Return the weighted count of correct predictions in the block for each setting."""
    coefficients = np.cos(np.radians(settings))
    signed_weights = np.where(block.label == 1, block.weight, -block.weight)
    batches = np.array_split(coefficients, len(coefficients) // SETTINGS_PER_STEP + 1)
    tp_minus_fp = np.concatenate(
        [
            (batch @ block.vector.T > DECISION_MARGIN) @ signed_weights
            for batch in batches
        ]
    )
    return tp_minus_fp + block.weight[block.label == 0].sum()
