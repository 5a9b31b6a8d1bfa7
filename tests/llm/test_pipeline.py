"""Test that each pipeline stage handles injected bad records and leaves clean documents unchanged."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

import corpus_pipeline
from tabwright.llm.frames import stored
from tabwright.runtime import create_local_df
from tabwright.sources.sinks import write_tables
from tests.helpers import rows
from tests.llm.samples import (
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# CARD is a well-known test card number.
CARD = "4111111111111111"
FOOTER = "kalo minu pera soti"
CLEAN_DOCS = {doc_id: generate_text(80, doc_id) for doc_id in range(10)} | {
    10: generate_text(30_000, 10),
    None: generate_text(80, 11),
}
FOOTER_DOCS = {
    doc_id: f"{generate_text(80, doc_id)}\n{FOOTER}" for doc_id in range(20, 25)
}
NO_LANGUAGE_DOCS = {30: None, 31: "", 32: "12 34 " * 50, 33: "漢字 かな " * 50}
LOW_QUALITY_DOCS = {40: generate_text(49, 40), 41: "kalo minu " * 50}
DUPLICATE_DOCS = {50: CLEAN_DOCS[0], 51: f"{CLEAN_DOCS[1]} vuwe"}
PII_DOCS = {60: f"{generate_text(80, 60)} {CARD}"}


@pytest.fixture(scope="module")
def corpus(spark):
    texts = (
        CLEAN_DOCS
        | FOOTER_DOCS
        | NO_LANGUAGE_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | PII_DOCS
    )
    records = [
        (
            doc_id,
            text,
            None if doc_id in (2, 33) else "aa",
            None if doc_id == 3 else "host",
            len(text) if text else None,
        )
        for doc_id, text in [*texts.items(), (5, CLEAN_DOCS[5])]
    ]
    return with_conflicting_columns(
        create_local_df(spark, records, SCHEMA),
        "score",
        "kept",
        "original",
        "pseudonyms",
        "length",
    )


def test_stages_produce_expected_output_individually_and_end_to_end(
    spark, corpus, tmp_path
):
    docs, results = corpus, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert (
            docs.dtypes == corpus.dtypes
            and docs.filter(col("n_chars") != length("text")).isEmpty()
        )
        results.append(dict(rows(docs.select("doc_id", "text"))))
    language_filtered, quality_filtered, deduplicated, pseudonymized = results
    assert (
        language_filtered
        == CLEAN_DOCS | FOOTER_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | PII_DOCS
    )
    assert (
        deduplicated
        == CLEAN_DOCS
        | {doc_id: generate_text(80, doc_id) for doc_id in FOOTER_DOCS}
        | PII_DOCS
        and quality_filtered == deduplicated | DUPLICATE_DOCS
    )
    assert (
        pseudonymized | PII_DOCS == deduplicated
        and CARD not in pseudonymized[60]
        and docs.filter("lang IS NULL").isEmpty()
    )

    write_tables(str(tmp_path), documents=corpus)
    token_counts = rows(
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .agg(F.sum("length").alias("total"))
    )
    assert dict(token_counts) == dict(
        zip(
            pseudonymized,
            map(
                len, reference_token_ids("word_bpe_49k.json", pseudonymized.values(), 1)
            ),
        )
    )


def test_deduplicates_pairs_just_above_similarity_threshold(spark, tmp_path):
    texts = [" ".join(f"w{i}" for i in range(21, stop)) for stop in (72, 83)]
    for seed in range(310):
        n_words = 50 + seed % 31
        texts += [
            generate_text(n_words, seed),
            generate_text(n_words + (n_words - 4) // 4, seed),
        ]
    deduplicated_df = corpus_pipeline.keep_one_copy(
        spark, documents(spark, texts), str(tmp_path)
    )
    assert rows(deduplicated_df) == list(enumerate(texts))[::2]


def test_pipeline_handles_empty_input(spark, corpus, tmp_path):
    write_tables(str(tmp_path), documents=corpus.limit(0))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
