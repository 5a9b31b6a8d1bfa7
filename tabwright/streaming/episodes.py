"""Compute episodes and rewards for steps that arrive out of order.

Steps are buffered until the watermark passes them, then go through the same distributed scan as a
stored log, preceded by one state row (``carry``) that summarizes their run so far. State is stored
in tables because Spark's built-in keyed state would route a skewed run through a single task.

Per-batch cost does not grow with history. State is compacted every few batches, and previous
rewards and late steps are read only for the time range that a batch needs to deduplicate.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.cleaning import drop_exact_duplicates
from tabwright.operators.episodes import scan_episodes, with_episode_boundaries
from tabwright.operators.skew import GroupLookup
from tabwright.runtime import checkpoint, create_local_df
from tabwright.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, start, write_batch

STEP_SCHEMA = "run_id bigint, played bigint, step_no bigint, score double, ends bigint, baseline double"
STATE_SCHEMA = "run_id bigint, carry struct<played: bigint, step_no: bigint, ends: bigint, baseline: double>"
STEP_KEY = ["run_id", "step_no"]
COMPACTION_BATCHES = 4


class EpisodeStream:
    """Consumes steps in ``received_at`` order and orders each run by ``played_at``, then ``step_no``.

    A step received more than ``allowed_delay`` after it was played goes to the late table and does not affect rewards.
    Each micro-batch reads only the output of earlier batches, so retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = timedelta(minutes=10),
    ):
        self.spark, self.folder = spark, folder
        self._delay = allowed_delay // timedelta(microseconds=1)

    def start(
        self, steps_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return start(
            self.spark,
            steps_df.writeStream.foreachBatch(self.process),
            self.folder,
            trigger,
        )

    def rewards(self) -> DataFrame:
        """Return ``episode`` and ``reward`` for every on-time step, treating buffered steps as if the stream had ended."""
        last_batch_id = self._read("batches").agg(F.max("batch")).first()[0]
        buffered_df = self._beside_carries(
            self._read_batches("waiting", STEP_SCHEMA, last_batch_id, last_batch_id),
            last_batch_id,
        )
        provisional_df = _compute_rewards(
            _prepend_state_rows(buffered_df.filter("NOT is_behind"))
        )
        return (
            self._read("rewards")
            .drop("batch")
            .unionByName(provisional_df)
            .drop("played")
        )

    def set_aside(self) -> DataFrame:
        """Return the deduplicated late steps that were excluded from the rewards."""
        return self._read("late").drop("batch", "played")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch: quarantine late steps, emit steps older than the watermark and buffer the rest."""
        batch_df = batch_df.withColumn("played", unix_micros("played_at"))
        is_late = unix_micros("received_at") - col("played") > self._delay
        buffered_df = self._read_batches(
            "waiting", STEP_SCHEMA, batch_id - 1, batch_id - 1
        )
        steps_df = buffered_df.unionByName(
            with_episode_boundaries(batch_df.filter(~is_late)).select(
                *buffered_df.columns
            )
        )
        steps_df = checkpoint(self._beside_carries(steps_df, batch_id - 1))

        late_df = batch_df.filter(is_late)
        stale_df = steps_df.filter("is_behind")
        if not stale_df.isEmpty():
            # A step at or before its run's state is a duplicate, unless out-of-order delivery caused it to be missed.
            late_df = late_df.unionByName(
                batch_df.join(
                    self._not_yet_in("rewards", stale_df, batch_id),
                    STEP_KEY,
                    "left_semi",
                )
            )
        write_batch(
            self._not_yet_in("late", drop_exact_duplicates(late_df), batch_id),
            f"{self.folder}/late",
            batch_id,
        )

        max_received_micros = batch_df.agg(F.max(unix_micros("received_at"))).first()[0]
        is_ready = (
            lit(False)
            if max_received_micros is None
            else col("played") < max_received_micros - self._delay
        )
        pending_df = steps_df.filter("NOT is_behind")
        ready_df = _prepend_state_rows(pending_df.filter(is_ready))
        states_df = _compute_next_states(ready_df)
        if batch_id % COMPACTION_BATCHES == 0:
            states_df = _get_latest_states(
                states_df.unionByName(self._carries_after(batch_id - 1))
            ).orderBy("run_id")
        write_batch(_compute_rewards(ready_df), f"{self.folder}/rewards", batch_id)
        write_batch(
            pending_df.filter(~is_ready).select(*buffered_df.columns),
            f"{self.folder}/waiting",
            batch_id,
        )
        write_batch(states_df, f"{self.folder}/carries", batch_id)
        write_batch(
            create_local_df(self.spark, [(max_received_micros,)], "received bigint"),
            f"{self.folder}/batches",
            batch_id,
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}")

    def _read_batches(
        self, table_name: str, schema: str, first_id: int, last_id: int
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{table_name}/batch={batch_id}"
            for batch_id in range(max(first_id, 0), last_id + 1)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _carries_after(self, batch_id: int) -> DataFrame:
        """Read the last compacted state snapshot for all runs, plus subsequent updates through ``batch_id``."""
        return self._read_batches(
            "carries", STATE_SCHEMA, batch_id - batch_id % COMPACTION_BATCHES, batch_id
        )

    def _not_yet_in(
        self, table_name: str, steps_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Anti-join steps against a table's earlier batches. Parquet statistics prune files outside the time range."""
        min_played, max_played = (
            steps_df.agg(F.min("played"), F.max("played")).first()
            if batch_id
            else (None, None)
        )
        if min_played is None:
            return steps_df
        existing_df = self._read(table_name).filter(
            (col("batch") < batch_id) & col("played").between(min_played, max_played)
        )
        return steps_df.join(existing_df, STEP_KEY, "left_anti")

    def _beside_carries(self, steps_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate steps, join each run's state as of ``batch_id``, and flag steps at or before that state."""
        run_counts_df = checkpoint(steps_df.groupBy("run_id").count())
        in_range = col("run_id").between(
            *map(lit, run_counts_df.agg(F.min("run_id"), F.max("run_id")).first())
        )
        states_df = run_counts_df.join(
            _get_latest_states(self._carries_after(batch_id).filter(in_range)), "run_id"
        )
        joined_df = (
            GroupLookup(states_df, ["run_id"], "count")
            .attach(drop_exact_duplicates(steps_df), "left")
            .drop("count")
        )
        return joined_df.withColumn(
            "is_behind", expr("(played, step_no) <= (carry.played, carry.step_no)")
        )


def _get_latest_states(states_df: DataFrame) -> DataFrame:
    return states_df.groupBy("run_id").agg(F.max("carry").alias("carry"))


def _prepend_state_rows(steps_df: DataFrame) -> DataFrame:
    """Add each run's state as a separate row that sorts before its steps."""
    state_rows_df = (
        steps_df.filter("carry IS NOT NULL")
        .select("run_id", "carry.*", lit(True).alias("is_carry"))
        .distinct()
    )
    step_rows_df = steps_df.drop("carry", "is_behind").withColumn(
        "is_carry", lit(False)
    )
    return step_rows_df.unionByName(state_rows_df, allowMissingColumns=True)


def _compute_rewards(df: DataFrame) -> DataFrame:
    episodes_df = scan_episodes(df, ["played", "step_no"])
    return episodes_df.filter("NOT is_carry").select(
        *STEP_KEY, "episode", "reward", "played"
    )


def _compute_next_states(df: DataFrame) -> DataFrame:
    totals_df = df.groupBy("run_id").agg(
        expr("max((played, step_no)) AS latest"),
        expr("sum(ends) AS ends"),
        expr("max_by(baseline, nvl2(baseline, (played, step_no), NULL)) AS baseline"),
    )
    return totals_df.selectExpr("run_id", "struct(latest.*, ends, baseline) AS carry")
