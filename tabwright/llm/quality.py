"""Document quality rules: per-document text statistics and per-host boilerplate line removal.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    md5,
    min_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tabwright.llm.frames import let, left_join_lookup, with_struct_fields
from tabwright.runtime import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
POSITION_BITS = 30


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is removed if it appears in more than ``max_line_documents`` of a host's documents and that
    count also exceeds either ``max_line_share`` of the host's documents or the absolute ``max_line_count``.
    A document is rejected if it has fewer than ``min_words`` words, if more than ``max_repeat_percent``
    of its words are in repeated trigrams, or if less than ``min_left_percent`` of its words remain after
    boilerplate removal.
    """

    max_line_documents: int = 4
    max_line_share: float = 0.01
    min_words: int = 50
    max_repeat_percent: int = 50
    min_left_percent: int = 50
    max_line_count: int = 100


def find_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``n_documents`` and ``host_documents`` for each line that exceeds the limits.

    Identical texts count as one document, so the content of exact duplicates is not mistaken for
    boilerplate. Both aggregations use map-side partial aggregation to limit skew from hot hosts or lines.
    """
    counts = (
        _explode_line_hashes(docs, host_col)
        .groupBy("host", "line_hash")
        .agg(count_distinct("copy").alias("n_documents"))
    )
    counts = checkpoint(counts.filter(col("n_documents") > limits.max_line_documents))
    host_counts = counts.filter("line_hash IS NULL").selectExpr(
        "host", "n_documents AS host_documents"
    )
    line_counts = left_join_lookup(
        counts.filter("line_hash IS NOT NULL"), host_counts, "host"
    )
    return line_counts.filter(
        _exceeds_max_line_share(limits) | (col("n_documents") > limits.max_line_count)
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``text_counts`` statistics, the text with boilerplate removed, and quality flags.

    The additional columns are ``base_failed`` (too short or repetitive), ``kept`` (passes the base checks
    and retains enough words), ``n_removed_lines``, ``n_removed_words`` and ``clean_text``. The number of
    lines over ``max_line_share`` per host is at most its average lines per document / ``max_line_share``,
    and they are attached by a join that never shuffles a hot host's rows. Lines that exceed only
    ``max_line_count`` are unbounded in number, so they are joined individually. That limit never drops a whole
    near-duplicate cluster: if a line exceeds it only because of documents it would reject, one of them is exempted.

    All rows are returned, including duplicates. Null or empty text has no words, is unchanged and has
    ``kept`` set to false. Null hosts form one group. Other columns are preserved unless an added column has the same name.
    """
    hashes_agg = expr("sort_array(collect_list(line_hash)) AS frequent")
    frequent_lines = checkpoint(find_frequent_lines(docs, host_col, limits))
    hashes_by_host = (
        frequent_lines.filter(_exceeds_max_line_share(limits))
        .groupBy("host")
        .agg(hashes_agg)
    )
    df = docs.select(struct("*").alias("row"), col(host_col).alias("host"))
    df = left_join_lookup(
        df, hashes_by_host, "host", value_bytes="8L * array_size(frequent)"
    )
    if not (
        low_share_lines := frequent_lines.filter(~_exceeds_max_line_share(limits))
    ).isEmpty():
        df = _extend_frequent_lines(
            df, _explode_line_hashes(docs, host_col), low_share_lines, limits
        )
    evaluated = _evaluate_quality(df, limits)
    added_cols = [name for name in evaluated.columns if name not in df.columns]
    return evaluated.select(
        *[col("row")[name].alias(name) for name in docs.drop(*added_cols).columns],
        *added_cols,
    )


def text_counts(text: Column) -> Column:
    """Return a struct of text statistics, all 0 for null text. Words are split on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams).
    """
    text = coalesce(text, lit(""))
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(regexp_extract_all(text, lit(WORD), 0), build_counts)


def line_hashes(text: Column) -> Column:
    """Hash each line's lowercased letters and digits. Lines with neither map to null and are never removed."""
    lines = split(lower(regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")), "\n")
    return transform(lines, lambda line: when(line != "", xxhash64(line)))


def _explode_line_hashes(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one row per document and distinct ``line_hash``, with its ``host`` and the text hash as ``copy``."""
    # Add a null sentinel to every document, so the count for the null hash is the host's document count.
    hashes = concat(
        array(lit(None)), array_compact(array_distinct(line_hashes(col("text"))))
    )
    texts = docs.filter("text IS NOT NULL").select(
        col(host_col).alias("host"), "text", xxhash64("text").alias("copy")
    )
    return texts.select("host", "copy", explode(hashes).alias("line_hash"))


def _exceeds_max_line_share(limits: QualityThresholds) -> Column:
    return col("n_documents") > limits.max_line_share * col("host_documents")


def _has_too_few_words_left(limits: QualityThresholds) -> Column:
    return expr(
        f"100 * (n_words - n_removed_words) < {limits.min_left_percent} * n_words"
    )


def _evaluate_quality(df: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Add text statistics, the text with ``frequent`` lines removed, and quality flags for each ``row``."""
    text = col("row.text")
    with_stats = with_struct_fields(
        with_struct_fields(df, text_counts(text)),
        _remove_frequent_lines(text, col("frequent")),
    )
    failed = expr(
        f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    )
    return with_stats.withColumns(
        {"base_failed": failed, "kept": ~failed & ~_has_too_few_words_left(limits)}
    )


def _extend_frequent_lines(
    df: DataFrame,
    lines: DataFrame,
    low_share_lines: DataFrame,
    limits: QualityThresholds,
) -> DataFrame:
    """Add the ``low_share_lines`` found in each document to its ``frequent`` array, unless the document is exempt."""
    text = col("row.text")
    line_key = struct("host", "line_hash").alias("line")
    low_share_lines = low_share_lines.select(line_key, "n_documents")
    matched = left_join_lookup(
        lines.select("*", line_key), low_share_lines, "line"
    ).filter("n_documents IS NOT NULL")
    hashes_by_doc = matched.groupBy(struct("host", "copy").alias("holder")).agg(
        collect_set("line_hash").alias("scattered")
    )
    df = df.withColumn("holder", struct("host", xxhash64(text).alias("copy")))
    df = left_join_lookup(
        df, hashes_by_doc, "holder", value_bytes="8L * array_size(scattered)"
    )
    combined_hashes = sort_array(concat(coalesce("frequent", array()), "scattered"))

    removal_result = let(
        combined_hashes, lambda hashes: _remove_frequent_lines(text, hashes)
    )
    cleaned = with_struct_fields(df.filter("scattered IS NOT NULL"), removal_result)
    mostly_boilerplate = cleaned.withColumn(
        "n_words", regexp_count(text, lit(WORD)).cast("long")
    ).filter(_has_too_few_words_left(limits))
    newly_rejected = (
        _evaluate_quality(mostly_boilerplate, limits)
        .filter("kept")
        .withColumn("digest", md5(text))
    )
    exempt_docs = (
        newly_rejected.select(
            "host", "holder", "digest", explode("scattered").alias("line_hash")
        )
        .groupBy(line_key)
        .agg(
            count_distinct("digest").alias("n_lost"),
            min_by("holder", "digest").alias("holder"),
        )
        .join(low_share_lines, "line")
        .filter(f"n_documents - n_lost <= {limits.max_line_count}")
        .selectExpr("holder", "true AS spared")
        .distinct()
    )
    frequent_hashes = when(
        expr("scattered IS NULL OR spared"), col("frequent")
    ).otherwise(combined_hashes)
    # The generator expression prevents the hashes from being re-sorted at every step of the binary search.
    return with_struct_fields(
        left_join_lookup(df, exempt_docs, "holder"),
        struct(frequent_hashes.alias("frequent")),
    )


def _remove_frequent_lines(text: Column, frequent_hashes: Column) -> Column:
    """Remove lines whose hash is in ``frequent_hashes`` and return a struct of removal counts and cleaned text."""

    def flag_line(line: Column, line_hash: Column) -> Column:
        return struct(
            line.alias("line"),
            _contains_sorted(frequent_hashes, line_hash).alias("goes"),
        )

    def build_result(flagged: Column) -> Column:
        removed = F.filter(flagged, lambda x: x["goes"])
        retained = F.filter(flagged, lambda x: ~x["goes"])
        return struct(
            size(removed).cast("long").alias("n_removed_lines"),
            regexp_count(concat_ws("\n", removed["line"]), lit(WORD))
            .cast("long")
            .alias("n_removed_words"),
            when(text.isNotNull(), concat_ws("\n", retained["line"])).alias(
                "clean_text"
            ),
        )

    text_or_empty = coalesce(text, lit(""))
    return let(
        zip_with(split(text_or_empty, "\n"), line_hashes(text_or_empty), flag_line),
        build_result,
    )


def _contains_sorted(values: Column, target: Column) -> Column:
    """Check membership in a sorted array by binary search, avoiding quadratic cost on texts with many frequent lines."""

    def advance(low: Column, bit: Column) -> Column:
        probe = low + call_function("shiftleft", lit(1), bit)
        return when(get(values, probe) <= target, probe).otherwise(low)

    pos = aggregate(
        sequence(ceil(log2(size(values))).cast("int"), lit(0)), lit(0), advance
    )
    return coalesce(get(values, pos) == target, lit(False))


def _repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. For speed, sort by hash and compare words only where hashes match."""

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(3)]

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("place")
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    packed_keys = transform(
        start_words,
        lambda _, pos: shiftleft(xxhash64(*get_trigram(pos)), POSITION_BITS).bitwiseOR(
            pos
        ),
    )
    candidates = _filter_repeated_keys(
        packed_keys, lambda key: shiftright(key, POSITION_BITS)
    )
    positions = _filter_repeated_keys(
        transform(candidates, decode_key), lambda trigram: trigram["words"]
    )["place"]
    return size(
        array_distinct(
            flatten(transform(positions, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _filter_repeated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def has_duplicate(sorted_items: Column, item: Column, i: Column) -> Column:
        return (key(item) == key(get(sorted_items, i - 1))) | (
            key(item) == key(get(sorted_items, i + 1))
        )

    return let(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda item, i: has_duplicate(sorted_items, item, i)
        ),
    )
