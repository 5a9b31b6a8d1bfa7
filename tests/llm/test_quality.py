"""Test quality metrics against a Python reference and boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

import duckdb

from tabwright.llm import frames
from tabwright.llm.jobs_sql import QUALITY_RULES_SQL
from tabwright.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    find_frequent_lines,
)
from tabwright.runtime import create_local_df
from tests.helpers import to_sorted_pandas, rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def create_docs_with_source(spark, pairs):
    return create_local_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, source string, text string",
    )


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(["a", "b", "#<", "😀", " ", " ", "\n", "\r\n", "\xa0"], k=size)
        )
        for size in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 60_000,
        "a b\n" * 30_000,
        generate_text(100_000),
        generate_text(49),
        generate_text(50),
    ]
    result_df = apply_quality_rules(
        create_docs_with_source(spark, [(str(i), text) for i, text in enumerate(texts)])
    )
    expected = [reference_counts(text or "") for text in texts]
    assert rows(result_df.select("doc_id", *COUNT_COLUMNS)) == [
        (i, *counts) for i, counts in enumerate(expected)
    ]
    result = to_sorted_pandas(result_df, "doc_id")
    assert result.base_failed.tolist() == [
        counts[0] < 50 or 2 * counts[4] > counts[0] for counts in expected
    ]
    assert (result.kept != result.base_failed).all() and result.clean_text.equals(
        result.text
    )


def test_removes_frequent_lines_per_host(spark):
    footers = [
        "Share this page!",
        "share  THIS page",
        "Share this page.\r",
        "- share this page -",
        "Share this page",
    ]
    pairs = [
        (host, f"{generate_text(60, i)}\n\n{line}")
        for host in ("hot", None)
        for i, line in enumerate(footers)
    ]
    pairs += [
        ("few", f"{generate_text(60, i)}\n\n{footers[0]}\n{footers[0]}")
        for i in range(4)
    ]
    result = to_sorted_pandas(
        apply_quality_rules(
            with_conflicting_columns(
                create_docs_with_source(spark, pairs),
                "kept",
                "host",
                "size",
                "frequent",
            )
        ),
        "doc_id",
    )
    assert result.n_removed_lines.tolist() == [1] * 10 + [0] * 4 and result.kept.all()
    assert result.clean_text[:5].tolist() == [
        f"{generate_text(60, i)}\n" for i in range(5)
    ]
    assert set(result.host) == set(result["size"]) == set(result["a.b"]) == {"extra"}


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    pairs = [
        ("a", f"{generate_text(60)}\n{generate_text(n_body_words, n_body_words)}")
        for n_body_words in (1, 58, 59, 60, 61)
    ] + [("a", generate_text(70, 9))] * 50
    result = to_sorted_pandas(
        apply_quality_rules(create_docs_with_source(spark, pairs)), "doc_id"
    )
    assert (
        result.kept.tolist() == [False] * 3 + [True] * 52
        and not result.base_failed.any()
    )


def test_frequent_line_must_exceed_host_share_threshold(spark):
    lines = ["rare"] * 10 + ["common"] * 11 + [""] * 79
    docs = create_docs_with_source(
        spark, [("a", f"own {i}\n{line}") for i, line in enumerate(lines)]
    )
    result = find_frequent_lines(docs, limits=QualityThresholds(max_line_share=0.1))
    assert rows(result.select("host", "n_documents", "host_documents")) == [
        ("a", 11, 100)
    ]
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_count_threshold_removes_lines_on_large_host_but_keeps_one_near_duplicate(
    spark,
):
    texts = [
        f"{generate_text(60, i)}\nfooter\n{'aside' if i else ''}" for i in range(101)
    ]
    texts += [
        f"{generate_text(40, 500)}\n{generate_text(40, 501)}\nprint {i}"
        for i in range(110)
    ]
    docs = create_docs_with_source(
        spark,
        [(None, text) for text in texts + [f"own {i}" for i in range(12_000)]]
        + [("b", texts[0])],
    )
    result = to_sorted_pandas(apply_quality_rules(docs), "doc_id")
    assert (
        result.n_removed_lines[:101].tolist() == [1] * 101 and result.kept[:101].all()
    )
    assert Counter(zip(result.kept[101:211], result.n_removed_lines[101:211])) == {
        (True, 0): 1,
        (False, 2): 109,
    }
    assert not result.n_removed_lines[211:].any()
    expected = (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(QUALITY_RULES_SQL)
        .order("doc_id")
        .df()
    )
    assert result[expected.columns].values.tolist() == expected.values.tolist()


def test_count_threshold_applies_when_lines_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 50)
    texts = [f"{generate_text(70, i)}\n{generate_text(60, 99)}" for i in range(6)] + [
        f"own\n{generate_text(60, 99)}"
    ]
    thresholds = QualityThresholds(max_line_share=1, max_line_count=5)
    result = to_sorted_pandas(
        apply_quality_rules(
            create_docs_with_source(spark, [("a", text) for text in texts]),
            limits=thresholds,
        ),
        "doc_id",
    )
    assert result.n_removed_words.tolist() == [60] * 7 and result.kept.tolist() == [
        True
    ] * 6 + [False]


def test_removes_frequent_lines_from_long_text(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(20_000))
    result = apply_quality_rules(
        create_docs_with_source(
            spark, [("a", f"{boilerplate}\nown {i}") for i in range(5)]
        )
    )
    assert rows(result.select("clean_text", "n_removed_lines")) == [
        (f"own {i}", 20_000) for i in range(5)
    ]


def test_results_are_unchanged_when_frequent_lines_exceed_broadcast_limit(
    spark, monkeypatch
):
    hosts = ["hot"] * 60 + [None] * 5 + [f"host {i % 8}" for i in range(40)]
    pairs = [
        (host, f"{generate_text(60, i)}\nfooter of {host}")
        for i, host in enumerate(hosts)
    ]
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 400)
    result = to_sorted_pandas(
        apply_quality_rules(
            create_docs_with_source(spark, pairs + [("mirror", generate_text(60))] * 60)
        ),
        "doc_id",
    )
    assert result.n_removed_lines.tolist() == [1] * 105 + [0] * 60 and result.kept.all()
