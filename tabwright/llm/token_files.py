"""Store a corpus as a single stream of token ids in binary files, with random access to any token.

See ``dac`` for the file format. ``manifest.parquet`` in the same directory lists each ``file`` with its
``n_docs``, ``n_tokens`` and ``start`` offset in the stream. Only files in the manifest belong to the corpus,
so the uniquely named orphan files left by failed or duplicate task attempts are harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id

from tabwright.llm.batches import (
    to_binary_array,
    iter_bounded_slices,
    map_text_batches,
    sizes_to_offsets,
)
from tabwright.llm.dac import TokenFile, write_tokens
from tabwright.llm.tokenizing import broadcast_tokenizer
from tabwright.runtime import (
    checkpoint,
    collect_bounded,
    create_local_df,
    get_parallelism,
    qualify_path,
)

FILE_TOKENS = 16 << 20
READ_TOKENS = LOOKUP_TOKENS = 1 << 20
NULL_ID = -(1 << 63)


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    eos_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids in ``doc_id`` order to a new directory on shared storage.

    Each file holds about ``file_tokens`` ids, and documents never span files. Null or empty text yields only
    the EOS id. Null document ids sort first. Rows with duplicate ids are all written, ordered by text hash.
    Other columns are ignored, and empty input yields an empty manifest.
    """
    spark = docs.sparkSession
    n_partitions = get_parallelism(docs.sparkSession)
    corpus_dir, get_tokenizer = qualify_path(spark, corpus_dir), broadcast_tokenizer(
        spark, tokenizer_file
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (batch["doc_id"], *get_tokenizer()(batch["text"], eos_id))
            for batch in batches
        )
        tokens_written = 0
        for doc_id_chunks, length_chunks, token_chunks in _group_batches_by_file(
            encoded_batches, file_tokens
        ):
            doc_ids = np.concatenate(doc_id_chunks)
            offsets = sizes_to_offsets(np.concatenate(length_chunks))
            (fs, path), file_name = (
                _resolve_filesystem(corpus_dir),
                f"tokens-{uuid.uuid4().hex}.dac",
            )
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                write_tokens(sink, doc_ids, offsets, token_chunks)
            entry = {
                "file": file_name,
                "n_docs": len(doc_ids),
                "n_tokens": offsets[-1],
                "before": tokens_written,
            }
            yield pa.RecordBatch.from_pylist([entry])
            tokens_written += offsets[-1]

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "xxhash64(text) AS tie", "text")
    sorted_texts = texts.repartitionByRange(
        n_partitions, "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    files = map_text_batches(
        sorted_texts,
        write_partition,
        "file string, n_docs long, n_tokens long, before long",
    )
    files = checkpoint(files.withColumn("range", spark_partition_id()))
    token_counts = dict(
        collect_bounded(files.groupBy("range").sum("n_tokens"), n_partitions, "ranges")
    )
    starts = sizes_to_offsets(
        [token_counts.get(partition_id, 0) for partition_id in range(n_partitions)]
    ).tolist()
    partition_offsets = broadcast(
        create_local_df(spark, enumerate(starts), "range int, first long")
    )
    manifest = files.join(partition_offsets, "range").selectExpr(
        "file", "n_docs", "n_tokens", "first + before AS start"
    )
    manifest.write.parquet(f"{corpus_dir}/manifest.parquet")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and ``ids`` as little-endian 32-bit integers."""
    corpus_dir = qualify_path(spark, corpus_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_input_file(corpus_dir, entry["file"]) as source:
                token_file = TokenFile(source)
                doc_ids, offsets = token_file.documents()
                for rows in iter_bounded_slices(offsets, READ_TOKENS):
                    bounds = offsets[rows.start : rows.stop + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                doc_ids[rows], mask=doc_ids[rows] == NULL_ID
                            ),
                            "start": entry["start"] + bounds[:-1],
                            "ids": to_binary_array(
                                token_file.read(bounds[0], bounds[-1]),
                                bounds - bounds[0],
                            ).cast(pa.binary()),
                        }
                    )

    manifest = spark.read.parquet(f"{corpus_dir}/manifest.parquet").repartition(
        get_parallelism(spark), "file"
    )
    return manifest.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def lookup_tokens(positions: DataFrame, corpus_dir: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position`` in the stream. Out-of-range positions are dropped."""
    corpus_dir = qualify_path(positions.sparkSession, corpus_dir)

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for file_name, rows in groupby(batch.to_pylist(), lambda row: row["file"]):
                with _open_input_file(corpus_dir, file_name) as source:
                    token_file = TokenFile(source)
                    ids += [token_file[row["position"] - row["start"]] for row in rows]
            yield pa.record_batch(
                {"position": batch["position"], "token_id": pa.array(ids, pa.int64())}
            )

    bin_expr = f"explode(sequence(start div {LOOKUP_TOKENS}, (start + n_tokens - 1) div {LOOKUP_TOKENS})) AS stretch"
    binned_files = positions.sparkSession.read.parquet(
        f"{corpus_dir}/manifest.parquet"
    ).selectExpr("*", bin_expr)
    binned_positions = positions.selectExpr(
        "bigint(position) AS position", f"position div {LOOKUP_TOKENS} AS stretch"
    ).distinct()
    matched = binned_positions.join(binned_files, "stretch").filter(
        "position >= start AND position < start + n_tokens"
    )
    sorted_positions = matched.select("file", "start", "position").sortWithinPartitions(
        "position"
    )
    return sorted_positions.mapInArrow(lookup_partition, "position long, token_id long")


def _group_batches_by_file(
    encoded_batches: Iterator[tuple], file_tokens: int
) -> Iterator[Iterator[tuple]]:
    """Buffer encoded batches and yield the chunks of document ids, lengths and token ids for each output file."""
    buffer = []
    for doc_ids, ids, offsets in encoded_batches:
        buffer.append(
            (
                np.array(doc_ids.fill_null(NULL_ID)),
                np.diff(offsets),
                ids.astype(np.min_scalar_type(ids.max())),
            )
        )
        if sum(len(chunk) for _, _, chunk in buffer) >= file_tokens:
            yield zip(*buffer)
            buffer = []
    if buffer:
        yield zip(*buffer)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe=":/@"))


def _open_input_file(corpus_dir: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(corpus_dir)
    return fs.open_input_file(f"{path}/{file_name}")
