"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve the input columns, updating ``n_chars`` when the text changes.
Every stage accepts empty input. Run the pipeline with ``python corpus_pipeline.py SOURCE OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from tabwright.llm.frames import repartition_if_few_files, stored
from tabwright.llm.jaccard_join import drop_near_duplicates
from tabwright.llm.jobs import build_packing_layout, get_pseudonym_secret
from tabwright.llm.language import LanguageModel, count_features, identify_languages
from tabwright.llm.pseudonyms import pseudonymize
from tabwright.llm.quality import apply_quality_rules
from tabwright.session import build_session
from tabwright.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half their text in one of the languages learned from the ``lang`` labels.

    Documents whose text is null or has no letters are dropped. If there are no training labels, all are dropped.
    A null ``lang`` is filled with the predicted language.
    """
    predictions_df = identify_languages(
        _wrap_original_row(docs), LanguageModel.from_counts(count_features(docs))
    )
    filtered_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_original_row(
        filtered_df, lang=coalesce("original.lang", "lang_pred")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive or mostly boilerplate documents."""
    return _restore_with_text(
        apply_quality_rules(_wrap_original_row(docs, "source")).filter("kept"),
        col("clean_text"),
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and secrets. No rows are dropped, and text without matches is unchanged."""
    return _restore_with_text(
        pseudonymize(_wrap_original_row(docs), get_pseudonym_secret(spark)), col("text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Null or empty text produces only the end-of-document token."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_copy),
    ("pseudonyms", hide_personal_data),
    ("packing", pack_sequences),
]


def clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage before packing, materializing each result as Parquet in the shared scratch directory."""
    docs = repartition_if_few_files(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed position of each document chunk."""
    return STAGES[-1][1](spark, clean(spark, sf_dir), sf_dir)


def main() -> None:
    """Write the packed ``sequences.parquet`` and their ``layout.parquet`` into a folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the results")
    args = parser.parse_args()
    layout_df = build_packing_layout(clean(build_session(), args.source), args.output)
    layout_df.write.parquet(f"{args.output}/layout.parquet")


def _wrap_original_row(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's input columns and nest the full row in an ``original`` struct to avoid name collisions."""
    return docs.select("text", *extra_columns, struct("*").alias("original"))


def _restore_original_row(df: DataFrame, **overrides: Column) -> DataFrame:
    column_names = df.schema["original"].dataType.names
    return df.select(
        *[
            overrides.get(name, col("original")[name]).alias(name)
            for name in column_names
        ]
    )


def _restore_with_text(df: DataFrame, text: Column) -> DataFrame:
    n_chars = when(text != col("original.text"), length(text)).otherwise(
        col("original.n_chars")
    )
    return _restore_original_row(df, text=text, n_chars=n_chars)


if __name__ == "__main__":
    main()
