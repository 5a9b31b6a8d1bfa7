"""Jobs that run the corpus operators on the ``documents`` and ``embeddings`` tables in a directory.

Each job takes ``(spark, source)`` and returns a DataFrame. If an ``output`` directory is given, the job also
writes its shards, sequences, token files or model there, and fails if they already exist.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from tabwright.functions.draws import SEED
from tabwright.llm import language, packing, sharding, threshold_search
from tabwright.llm.frames import repartition_if_few_files, stored
from tabwright.llm.jaccard_join import find_similarity_components
from tabwright.llm.licenses import scan_licenses
from tabwright.llm.pseudonyms import pseudonymize
from tabwright.llm.quality import QualityThresholds, apply_quality_rules
from tabwright.llm.sentence_pieces import encode_pieces
from tabwright.llm.shingles import ShingleSimilarity
from tabwright.llm.token_files import read_token_files, write_token_files
from tabwright.runtime import make_scratch_path
from tabwright.sources.tables import read_table

SECRET_CONFIG_KEY = "spark.tabwright.pseudonym.secret"
TRIAL_SECRET = "public-trial-secret"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1

log = logging.getLogger(__name__)


def license_scan(spark: SparkSession, source: str, percent: int = 80) -> DataFrame:
    """List the licence notices in each document, with their match coverage and position."""
    return scan_licenses(_read_documents(spark, source), percent=percent)


def pack_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = PACKING_END_ID,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Bin-pack documents into sequences (default: 4,096 tokens) and return each piece's position."""
    return build_packing_layout(
        _read_documents(spark, source), output, tokenizer, end_id, capacity
    )


def shard_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shards: int = 24,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle documents deterministically into shards (default: 24) whose row counts differ by at most one."""
    sharded = sharding.assign_shards(
        read_table(spark, source, "documents"), shards, seed
    )
    if output:
        sharding.write_shards(sharded, f"{output}/shards")
    return sharded.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def jaccard_components(
    spark: SparkSession, source: str, words: int = 4, percent: int = 85
) -> DataFrame:
    """Cluster documents by Jaccard similarity (default: at least 0.85 on four-word shingles)."""
    return find_similarity_components(
        _read_documents(spark, source), ShingleSimilarity(words, percent)
    )


def jaccard_links(
    spark: SparkSession, source: str, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate count and component (default: Jaccard >= 0.8 on five-word shingles)."""
    return find_similarity_components(
        _read_documents(spark, source),
        ShingleSimilarity(words, percent),
        count_links=True,
    )


def quality_verdicts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_line_documents: int = QualityThresholds.max_line_documents,
    max_line_share: float = QualityThresholds.max_line_share,
    max_line_count: int = QualityThresholds.max_line_count,
) -> DataFrame:
    """Check each document's length, repetition and remaining content after per-source boilerplate removal."""
    thresholds = QualityThresholds(
        max_line_documents, max_line_share, max_line_count=max_line_count
    )
    results = apply_quality_rules(
        _read_documents(spark, source, "source"), "source", thresholds
    )
    if output:
        results = stored(results.drop("text"), "judged")
        passing_docs = results.filter("kept").selectExpr(
            "doc_id", "clean_text AS text", "source"
        )
        passing_docs.write.parquet(f"{output}/kept.parquet")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def pseudonymize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII and secrets in each text with keyed, format-preserving pseudonyms."""
    pseudonymized = pseudonymize(
        _read_documents(spark, source), get_pseudonym_secret(spark)
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(pseudonyms) AS n_pseudonyms", "pseudonyms"
    )


def token_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to random-access files and read them back to return each document's offset and checksum."""
    token_dir = f"{output}/tokens" if output else make_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, source, "documents", ["doc_id", "text"]),
        token_dir,
        tokenizer,
        end_id,
    )
    summary_exprs = ["octet_length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"]
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", *summary_exprs
    )


def sentence_piece_ids(
    spark: SparkSession, source: str, model: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Encode each text as SentencePiece ids and report whether it round-trips through decoding."""
    encoded = encode_pieces(_read_documents(spark, source), model)
    return encoded.selectExpr(
        "doc_id", "piece_ids", "array_size(piece_ids) AS n_pieces", "restored"
    )


def document_languages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    training_documents: int = language.TRAINING_DOCUMENTS,
) -> DataFrame:
    """Train a language identifier on an 80% split and label the language spans of all documents."""
    is_held_out = expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    docs = _read_documents(spark, source, "lang").withColumn("held_out", is_held_out)
    counts = language.count_features(docs.filter("NOT held_out"), training_documents)
    if output:
        counts.write.parquet(f"{output}/model.parquet")
        counts = spark.read.parquet(f"{output}/model.parquet")
    labelled = language.identify_languages(
        docs.drop("lang"), language.LanguageModel.from_counts(counts)
    )
    return labelled.select("doc_id", "held_out", "lang_pred", "score", "spans")


def embedding_neighbors(
    spark: SparkSession, source: str, k: int = 5, every: int = 50, scale: int = 256
) -> DataFrame:
    """Run an exact top-k inner product search for each embedding whose id is a multiple of ``every``."""
    vectors = threshold_search.quantize(
        read_table(spark, source, "embeddings", ["vec_id", "embedding"]), scale
    )
    return threshold_search.top_inner_products(
        vectors.filter(col("vec_id") % every == 0), vectors, k
    )


def build_packing_layout(
    docs: DataFrame,
    output: str | None = None,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = PACKING_END_ID,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Return each piece's token checksum and position. Token ids are only shuffled if the sequences are written."""
    pieces = packing.tokenize_into_pieces(docs, tokenizer, end_id, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    packed = packing.pack_pieces(pieces if output else pieces.drop("ids"), capacity)
    if output:
        packing.assemble_sequences(packed).write.parquet(f"{output}/sequences.parquet")
    return packed.drop("ids")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret from the Spark config, falling back to a public one for trial runs."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    log.warning("%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY)
    return TRIAL_SECRET


def _read_documents(spark: SparkSession, source: str, *extra_cols: str) -> DataFrame:
    return repartition_if_few_files(
        read_table(spark, source, "documents", ["doc_id", "text", *extra_cols])
    )


JOBS = [
    license_scan,
    pack_documents,
    shard_documents,
    jaccard_components,
    jaccard_links,
    quality_verdicts,
    pseudonymize_documents,
    token_stream,
    sentence_piece_ids,
    document_languages,
    embedding_neighbors,
]
