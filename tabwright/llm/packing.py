"""Best-fit packing of documents into training sequences to reduce document splitting and padding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, struct, xxhash64

from tabwright.llm.batches import to_binary_array, map_text_batches, sizes_to_offsets
from tabwright.llm.bin_completion import complete_bins
from tabwright.llm.frames import stored
from tabwright.llm.tokenizing import broadcast_tokenizer
from tabwright.runtime import get_parallelism

CAPACITY = 4_096
GROUP_PIECES = 16_384
SEARCH_STEPS = 500_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (token IDs as little-endian uint32). Null or empty text yields one
    piece containing only the EOS token. Rows with null or duplicate IDs are tokenized too. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = tokenizer()(batch["text"], eos_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - sizes_to_offsets(piece_counts)[doc_indices]
            )
            boundaries = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(boundaries),
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), boundaries
                    ).cast(pa.binary()),
                }
            )

    return map_text_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        tokenize_and_split,
        PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_pieces: int = GROUP_PIECES,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Pieces are hash-partitioned by ``doc_id`` and ``piece`` into groups of about ``group_pieces``, and each
    group is packed by bin completion in at most ``search_steps`` steps. The least-filled sequences from
    all groups are then repacked together the same way, so partitioning barely affects packing efficiency.

    Pieces of equal ``length`` are assigned in key order, and duplicate rows are each packed. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input yields no rows.
    """
    pending = stored(pieces.drop("sequence_id", "offset"), "pieces").select(
        struct("*").alias("row")
    )
    schema = pending.selectExpr(
        "row", "0L AS sequence_id", "0L AS offset"
    ).schema.toNullable()
    results = []
    first_group_id = 0
    n_groups = math.inf

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        sort_keys = [
            (pc.field("row", name), "ascending")
            for name in ("length", "doc_id", "piece")
        ]
        group = group.select(["row"]).sort_by(sort_keys, null_placement="at_start")
        sizes = pc.struct_field(group["row"], "length").to_pylist()
        bins = sorted(complete_bins(sizes, capacity, search_steps), key=sum)
        lengths = np.concatenate(bins)
        counts = list(map(len, bins))
        bin_ids = np.repeat(np.arange(len(bins)), counts)
        starts = sizes_to_offsets(lengths)
        order = np.argsort(lengths, kind="stable")
        group = group.append_column(
            "sequence_id", pa.array((key[0].as_py() << 32) + bin_ids[order])
        )
        return group.append_column(
            "offset",
            pa.array((starts[:-1] - starts[sizes_to_offsets(counts)[bin_ids]])[order]),
        )

    while n_groups > 1:
        n_groups = max(min(math.ceil(pending.count() / group_pieces), n_groups - 1), 1)
        group_id = (
            pmod(
                xxhash64("row.doc_id", "row.piece", lit(first_group_id)), lit(n_groups)
            )
            + first_group_id
        )
        n_partitions = min(n_groups**2, 4 * get_parallelism(pieces.sparkSession))
        partitioned = pending.withColumn("sequence_id", group_id).repartition(
            n_partitions, "sequence_id"
        )
        packed = stored(
            partitioned.groupBy("sequence_id").applyInArrow(pack_group, schema),
            "packed",
        )
        is_final = expr(f"{n_groups} = 1 OR sequence_id % {1 << 32} > 0")
        results.append(packed.filter(is_final))
        pending = packed.filter(~is_final)
        first_group_id = first_group_id + n_groups
    return reduce(DataFrame.union, results).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    members = expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS members")
    concatenated_ids = "aggregate(members.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(members)
    return sequences.selectExpr(
        "sequence_id",
        concatenated_ids,
        "members.doc_id AS doc_ids",
        "members.offset AS offsets",
    )
