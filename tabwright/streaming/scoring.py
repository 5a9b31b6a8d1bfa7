"""Score streaming requests exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.columns import nonfinite_to_null
from tabwright.runtime import checkpoint
from tabwright.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, start, write_batch


class ScoringStream:
    """Applies ``score``, a function mapping a DataFrame of requests to predictions, to each micro-batch.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        score: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.score = score
        self.table = f"{folder}/predictions"

    def start(
        self, requests: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the scoring query."""
        deduplicated_df = nonfinite_to_null(requests).dropDuplicates([self.key])
        return start(
            self.spark,
            deduplicated_df.writeStream.foreachBatch(self.process),
            self.folder,
            trigger,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score and write one micro-batch, checkpointing it first so that rereads do not touch the state store."""
        write_batch(self.score(checkpoint(batch_df)), self.table, batch_id)

    def predictions(self) -> DataFrame:
        """Return all predictions written so far."""
        return self.spark.read.parquet(self.table).drop("batch")
