"""Detect license notices using MinHash LSH for candidate retrieval and exact containment for verification.

Uses only built-in Spark functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from tabwright.llm.frames import let
from tabwright.llm.license_templates import TEMPLATES
from tabwright.runtime import checkpoint, get_parallelism

SHINGLE_WORDS = 3
BAND_ROWS = 2
# A notice still fits in one window if inserted words (e.g. a copyright holder) lengthen it by up to this factor.
STRETCH = 1.25
# A document can have many matches, so they are only compared within sections of this many words.
SECTION_WORDS = 256
MAX_TEMPLATES = 5_000
MAX_TEMPLATE_CHARS = 8 << 20


def min_lsh_bands(similarity: float, miss_rate: float) -> int:
    """Return the minimum band count for a false negative rate of at most ``miss_rate`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**BAND_ROWS)))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    percent: int = 80,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per document and detected license, using that license's best-matching template.

    A template matches if a single text window contains at least ``percent`` percent of its three-word
    shingles, ignoring case and punctuation. The output columns are ``doc_id``, ``license``,
    ``containment``, ``n_shared`` (the shared shingle count) and the notice's zero-based ``first_word``
    and ``last_word``. When matches for different licenses cover the same words, only the one with the
    most shared shingles is kept, along with any ties.

    The stride depends on the template length and each window spans two strides, so one window always
    contains the whole notice. This gives a lower bound on the Jaccard similarity of a match, and the
    band count keeps the false negative rate below ``miss_rate`` at that bound. Shingles that appear in
    no template are filtered out first, which can only increase similarity and keeps the shuffle small.

    Rows with null or empty text or a null ID produce no output. Rows with the same ID are treated as
    duplicates and counted once. Other columns are ignored.
    """
    if not (0 < percent <= 100 and 0 < miss_rate < 1):
        raise ValueError("percent must lie in (0, 100] and miss_rate in (0, 1)")
    library = _library(docs.sparkSession, templates, percent)
    min_similarity = library.selectExpr(
        "min(needed / (size(wording) + 2 * stride - needed))"
    ).first()[0]
    n_bands = min_lsh_bands(min_similarity, miss_rate)

    windows = _find_candidate_windows(docs, library)
    buckets = library.select(
        "template",
        "stride",
        explode(_compute_band_keys(col("wording"), n_bands)).alias("band"),
    )
    candidates = (
        windows.withColumn(
            "band", explode(_compute_band_keys(col("found.shingle"), n_bands))
        )
        .join(broadcast(buckets), ["stride", "band"])
        .select(*windows.columns, "template")
        .distinct()
    )
    verified = (
        candidates.join(broadcast(library.drop("stride")), "template")
        .withColumn(
            "found", expr("filter(found, hit -> array_contains(wording, hit.shingle))")
        )
        .withColumn("n_shared", expr("size(array_distinct(found.shingle))"))
        .filter("n_shared >= needed")
    )
    return _select_best_matches(verified)


def _extract_shingles(text: Column) -> Column:
    def build_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(size(words) - SHINGLE_WORDS + 1, lit(0))
        )
        return transform(
            start_words,
            lambda _, i: concat_ws(" ", *[words[i + j] for j in range(SHINGLE_WORDS)]),
        )

    return let(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0), build_shingles
    )


def _compute_band_keys(shingles: Column, n_bands: int) -> Column:
    """Return one LSH key per band by hashing the band number with its MinHash values."""

    def minhash(hashes: Column, seed: Column) -> Column:
        return array_min(transform(hashes, lambda value: xxhash64(seed, value)))

    def hash_band(hashes: Column, band: Column) -> Column:
        return xxhash64(
            band, *[minhash(hashes, band * BAND_ROWS + row) for row in range(BAND_ROWS)]
        )

    band_ids = sequence(lit(1), lit(n_bands))
    shingle_hashes = array_distinct(
        transform(shingles, lambda shingle: xxhash64(shingle))
    )
    return let(
        shingle_hashes,
        lambda hashes: transform(band_ids, lambda band: hash_band(hashes, band)),
    )


def _library(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], percent: int
) -> DataFrame:
    """Build a lookup table of each template's license, distinct shingles, match threshold and window stride."""
    texts = [(name, text) for name, notices in templates.items() for text in notices]
    if (
        not 0 < len(texts) <= MAX_TEMPLATES
        or sum(len(text) for _, text in texts) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"Give 1 to {MAX_TEMPLATES:,} templates with at most {MAX_TEMPLATE_CHARS:,} characters in all"
        )
    pairs = from_json(lit(json.dumps(texts)), "array<array<string>>")
    templates_df = spark.range(0, 1, 1, 1).select(
        posexplode(pairs).alias("template", "pair")
    )
    library = templates_df.withColumn(
        "shingles", _extract_shingles(col("pair")[1])
    ).selectExpr(
        "template",
        "pair[0] AS license",
        "array_distinct(shingles) AS wording",
        f"int(({percent} * size(wording) + 99) div 100) AS needed",
        f"int(pow(2, ceil(log2({STRETCH} * size(shingles))))) AS stride",
    )
    library = checkpoint(library)
    if not library.filter("stride IS NULL").isEmpty():
        raise ValueError(f"A template needs at least {SHINGLE_WORDS} words")
    return library


def _find_candidate_windows(docs: DataFrame, library: DataFrame) -> DataFrame:
    """Return windows with enough template shingles for a match, with the shingles and their positions in ``found``."""
    thresholds = library.groupBy("stride").agg(F.min("needed").alias("fewest"))
    shingle_lookup = (
        library.selectExpr("stride", "explode(wording) AS shingle")
        .distinct()
        .join(thresholds, "stride")
    )
    texts = docs.select("doc_id", "text").dropna()
    doc_shingles = texts.select(
        "doc_id", posexplode(_extract_shingles(col("text"))).alias("place", "shingle")
    )
    return (
        doc_shingles.join(broadcast(shingle_lookup), "shingle")
        .withColumn(
            "window", expr("explode(array(place div stride, place div stride + 1))")
        )
        .repartition(get_parallelism(docs.sparkSession), "doc_id")
        .groupBy("doc_id", "stride", "window", "fewest")
        .agg(expr("collect_set(struct(place, shingle)) AS found"))
        .filter("size(found) >= fewest")
        .selectExpr("doc_id", "stride", "sort_array(found) AS found")
        .distinct()
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    match_struct = f"""struct(
        license, n_shared / size(wording) AS containment, n_shared,
        array_min(found.place) AS first_word, array_max(found.place) + {SHINGLE_WORDS - 1} AS last_word
    ) AS match"""
    best_match = "max_by(match, (match.n_shared, match.containment, -match.first_word, -match.last_word)) AS match"
    overlap = "least(own.last_word, other.last_word) - greatest(own.first_word, other.first_word)"
    is_dominated = f"""own.doc_id = other.doc_id AND own.section = other.section AND own.license != other.license
        AND (other.n_shared, other.containment) > (own.n_shared, own.containment)
        AND 2 * ({overlap}) > own.last_word - own.first_word"""
    matches = checkpoint(verified.selectExpr("doc_id", match_struct)).select(
        "*", "match.*"
    )
    # Joining on the midpoint's section is enough: a match that overlaps over half of another contains its midpoint.
    own = matches.withColumn(
        "section", expr(f"(first_word + last_word) div {2 * SECTION_WORDS}")
    )
    sections = expr(
        f"explode(sequence(first_word div {SECTION_WORDS}, last_word div {SECTION_WORDS}))"
    )
    retained = own.alias("own").join(
        matches.withColumn("section", sections).alias("other"),
        expr(is_dominated),
        "anti",
    )
    return (
        retained.groupBy("doc_id", "license")
        .agg(expr(best_match))
        .select("doc_id", "match.*")
    )
