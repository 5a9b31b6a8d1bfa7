"""Backfill jobs that replay a stored table through a stream, stopping and resuming it between batches.

``output`` stores the stream's tables, progress and ``landing`` directory, so the same stream can later
resume with new files that land there. If it is not set, the stream uses the shared scratch directory.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions.vectors import assemble_vector
from tabwright.operators.forests import MAX_TRAINING_ROWS, Forest
from tabwright.operators.neighbors import build_spatial_index, nearest_neighbors
from tabwright.operators.voting import with_weighted_vote
from tabwright.plans import screenings
from tabwright.plans.shell_models import fit_tuned_forest
from tabwright.runtime import make_scratch_path
from tabwright.sources.sinks import write_model, write_tables
from tabwright.sources.tables import read_table
from tabwright.streaming.episodes import EpisodeStream
from tabwright.streaming.feeds import run_once, replay
from tabwright.streaming.scoring import ScoringStream
from tabwright.streaming.searches import SearchStream

SCREENING_NEIGHBORS = 3


def build_screening_scorer(
    spark: SparkSession, source: str, stream_dir: str
) -> ScoringStream:
    """Build a scoring stream for screening requests. The cleaning model and training set are saved once and reused."""

    def fit_and_save() -> None:
        train_df = screenings.filter_training_rows(
            screenings.read_screenings(spark, source)
        )
        write_model(
            screenings.build_cleaning_pipeline(screenings.MODEL_FEATURES).fit(train_df),
            stream_dir,
        )
        write_tables(stream_dir, known_visits=train_df)

    run_once(spark, f"{stream_dir}/model_saved", fit_and_save)
    cleaning_model = PipelineModel.load(f"{stream_dir}/model")
    features = screenings.MODEL_FEATURES

    def to_points(df: DataFrame, *exprs: str) -> DataFrame:
        return (
            cleaning_model.transform(df)
            .fillna(0.0, features)
            .select(*map(expr, exprs), assemble_vector(features))
        )

    train_points = to_points(
        spark.read.parquet(f"{stream_dir}/known_visits.parquet"),
        "row_id AS id",
        f"{screenings.LABEL} AS label",
    )
    index = build_spatial_index(train_points, SCREENING_NEIGHBORS)

    def score(requests: DataFrame) -> DataFrame:
        neighbors = nearest_neighbors(
            to_points(requests, "request_id AS id"),
            train_points,
            SCREENING_NEIGHBORS,
            layout=index,
        )
        return with_weighted_vote(neighbors).selectExpr(
            "id AS request_id", "prediction", "votes"
        )

    return ScoringStream(spark, stream_dir, "request_id", score)


def build_shell_scorer(
    spark: SparkSession,
    source: str,
    stream_dir: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ScoringStream:
    """Build a stream that scores shell requests with the tuned forest, which is trained and saved on first use."""

    def fit_and_save() -> None:
        fit_tuned_forest(spark, source, max_training_rows).save(f"{stream_dir}/model")

    run_once(spark, f"{stream_dir}/model_saved", fit_and_save)
    forest = Forest.load(spark, f"{stream_dir}/model")
    return ScoringStream(
        spark,
        stream_dir,
        "request_id",
        lambda requests: forest.predict(requests, "request_id"),
    )


def stream_screening_score(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score incoming screening requests with kNN (k=3) after applying the saved cleaning model."""
    stream = build_screening_scorer(
        spark, source, output or make_scratch_path(spark, "stream")
    )
    _backfill(spark, source, "screening_requests", "sent_at", stream)
    return stream.predictions()


def stream_forest_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score incoming shell requests with the saved forest model."""
    stream = build_shell_scorer(
        spark, source, output or make_scratch_path(spark, "stream"), max_training_rows
    )
    _backfill(spark, source, "shell_requests", "sent_at", stream)
    return stream.predictions()


def stream_episodes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign an episode and reward to each incoming game step, quarantining steps over ten minutes late."""
    stream = EpisodeStream(spark, output or make_scratch_path(spark, "stream"))
    _backfill(spark, source, "game_steps", "received_at", stream)
    return stream.rewards()


def stream_search_best(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each search's trial counts and best hyperparameters as trials are logged."""
    stream = SearchStream(spark, output or make_scratch_path(spark, "stream"))
    _backfill(spark, source, "trial_log", "logged_at", stream)
    return stream.table.current()


def _backfill(
    spark: SparkSession,
    source: str,
    table_name: str,
    arrival_col: str,
    stream: ScoringStream | EpisodeStream | SearchStream,
) -> None:
    replay(
        read_table(spark, source, table_name),
        table_name,
        arrival_col,
        f"{stream.folder}/landing",
        stream.start,
    )


JOBS = (
    stream_screening_score,
    stream_forest_score,
    stream_episodes,
    stream_search_best,
)
