"""Test language identification against exhaustive search, on synthetic languages and on held-out documents."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tabwright.llm import jobs
from tabwright.llm.batches import sizes_to_offsets
from tabwright.llm.language import (
    LanguageModel,
    viterbi_decode_spans,
    count_features,
    identify_languages,
)
from tabwright.runtime import create_local_df
from tabwright.sources.sinks import write_tables
from tests.helpers import to_sorted_pandas, read_pandas, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu"),
    "bb": ("sch", "ung", "ei", "rz"),
    "cy": ("да", "ни", "ст", "во"),
}
WORD_SCORES = st.tuples(
    st.integers(-6, 0), st.integers(-6, 0), st.sampled_from([0, -2, -np.inf])
)


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (seed, generate_text(40, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    edge_cases = [
        (None, "kalo", "aa"),
        (1, None, "aa"),
        (2, "unlabelled", None),
        (3, "123", "digits only"),
    ]
    return create_local_df(
        spark, [*records, *edge_cases], "doc_id long, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.from_counts(
        count_features(with_conflicting_columns(labelled, "size"))
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(WORD_SCORES, max_size=5), min_size=1, max_size=4),
    st.integers(0, 6),
)
def test_viterbi_finds_highest_scoring_path(texts, penalty):
    def score_path(words, path):
        return sum(word[label] for word, label in zip(words, path)) - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    offsets = sizes_to_offsets([len(words) for words in texts])
    scores = np.array([word for words in texts for word in words], np.float32).reshape(
        -1, 3
    )
    span_starts, labels = viterbi_decode_spans(scores, offsets, penalty)
    paths = np.split(
        np.repeat(labels, np.diff(span_starts, append=len(scores))), offsets[1:-1]
    )
    for words, path in zip(texts, paths):
        assert score_path(words, path) == max(
            score_path(words, candidate)
            for candidate in product(range(3), repeat=len(words))
        )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = [
        ("aa", generate_text(30, 101, SYLLABLES["aa"])),
        ("bb", generate_text(90, 102, SYLLABLES["bb"]).upper()),
        ("cy", "данист"),
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments)
    [result] = identify_languages(documents(spark, [text]), model).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in result.spans
    ] == segments
    assert result.lang_pred == "bb"
    assert result.score == pytest.approx(
        sum(map(str.isalpha, segments[1][1])) / sum(map(str.isalpha, text)), abs=1e-5
    )


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, model):
    docs = documents(spark, ["kalo minu kami schung lonu mika nulo"])
    assert [
        len(identify_languages(docs, model, penalty).first().spans)
        for penalty in (12, 0)
    ] == [1, 3]


def test_handles_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:4],
        "12 + 3 ́",
        "漢字 ไทย",
        generate_text(100_000, 0, SYLLABLES["cy"]),
        *EDGE_CASE_TEXTS[4:],
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "spans")
    result = rows(
        identify_languages(docs, model).selectExpr(
            "doc_id", "lang_pred", "score", "size(spans)"
        )
    )
    assert [row[1:] for row in result[:7]] == [("und", 0, 0)] * 5 + [
        ("aa", 0, 1),
        ("cy", 1, 1),
    ]
    assert all(
        lang in SYLLABLES and 0 <= score <= 1 for _, lang, score, _ in result[7:]
    )
    assert result[7][1:] == result[8][1:]
    assert identify_languages(docs.limit(0), model).collect() == []


def test_empty_model_predicts_undetermined(spark, labelled):
    empty_model = LanguageModel.from_counts(count_features(labelled.limit(0)))
    assert rows(identify_languages(documents(spark, ["kalo"]), empty_model)) == [
        (0, "kalo", "und", 0, [])
    ]


def test_training_sample_is_capped_per_language(labelled):
    total = expr("aggregate(counts, 0L, (a, b) -> a + b) AS total")
    full_totals, sampled_totals = (
        to_sorted_pandas(
            count_features(labelled, limit).select("lang", total), "lang"
        ).total
        for limit in (100, 20)
    )
    assert (sampled_totals / full_totals).between(0.15, 0.55).all()


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs = read_pandas(medium_tables, "documents")
    result = to_sorted_pandas(jobs.document_languages(spark, medium_tables), "doc_id")
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.doc_id
    ]
    assert (result.lang_pred == docs.lang)[
        result.held_out
    ].mean() > 0.98 and result.score.between(0, 1).all()

    relabelled_lang = expr("IF(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    write_tables(
        str(tmp_path),
        documents=spark.createDataFrame(docs).withColumn("lang", relabelled_lang),
    )
    relabelled_result = to_sorted_pandas(
        jobs.document_languages(spark, str(tmp_path), str(tmp_path)), "doc_id"
    )
    assert relabelled_result.lang_pred.equals(
        result.lang_pred
    ) and relabelled_result.score.equals(result.score)
