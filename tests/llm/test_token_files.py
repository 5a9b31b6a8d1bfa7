"""Test that token files round-trip token IDs through full reads and random access."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import jobs
from tabwright.llm.batches import sizes_to_offsets
from tabwright.llm.dac import TokenFile, write_tokens
from tabwright.llm.token_files import read_token_files, lookup_tokens, write_token_files
from tabwright.runtime import create_local_df
from tests.helpers import read_pandas, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER = "byte_bpe_50k.json"


class CountingReader(pa.BufferReader):
    """Buffer reader that counts the bytes requested through `read_at`."""

    n_read = 0

    def read_at(self, size, offset):
        self.n_read += size
        return super().read_at(size, offset)


def encode_ids(ids):
    sink = pa.BufferOutputStream()
    write_tokens(
        sink,
        np.array([7]),
        np.array([0, len(ids)]),
        np.array_split(ids, min(len(ids), 3)),
    )
    return sink.getvalue()


@pytest.mark.parametrize(
    ("n_ids", "n_kinds"),
    [(1, 1), (512, 256), (1_024, 257), (5_001, 3_000), (150_000, 70_000)],
)
def test_range_reads_round_trip_with_one_to_three_dac_levels(n_ids, n_kinds):
    rng = np.random.default_rng(n_ids)
    ids = rng.permutation(np.arange(n_ids) % n_kinds * 3).astype(np.uint32)
    token_file = TokenFile(pa.BufferReader(encode_ids(ids)))
    for start, stop in [
        (0, n_ids),
        (n_ids - 1, n_ids),
        (n_ids, n_ids),
        *np.sort(rng.integers(n_ids, size=(50, 2))),
    ]:
        assert np.array_equal(token_file.read(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        token_file[n_ids]


def test_random_access_reads_few_bytes_and_frequent_tokens_compress():
    ids = (50_000 - np.random.default_rng(1).zipf(1.2, 500_000) % 50_000).astype(
        np.uint32
    )
    reader = CountingReader(encode_ids(ids))
    token_file = TokenFile(reader)
    assert [token_file[position] for position in range(0, len(ids), 499)] == ids[
        ::499
    ].tolist()
    assert reader.n_read < 80 * len(ids[::499]) and reader.size() < 1.8 * len(ids)


def test_rejects_wrong_format_and_truncated_files():
    for content in (
        b"some other kind of file",
        encode_ids(np.arange(999, dtype=np.uint32))[:-1],
    ):
        with pytest.raises(ValueError, match="token file"):
            TokenFile(pa.BufferReader(content))


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        generate_text(400_000),
        "twice",
        "twice",
        "last",
    ]
    doc_ids = [None, *range(-3, 7), 2**40, 2**40, 2**62]
    docs_df = with_conflicting_columns(
        create_local_df(spark, reversed(list(zip(doc_ids, texts))), SCHEMA),
        "tie",
        "ids",
    )
    output_dir = tmp_path / "a folder"
    expected = reference_token_ids(TOKENIZER, texts, 2)
    write_token_files(docs_df, str(output_dir), TOKENIZER, 2, file_tokens=10)
    # Simulate a failed task leaving an orphan file that is not listed in the manifest.
    shutil.copy(
        next(output_dir.glob("*.dac")), output_dir / "tokens-of-a-lost-task.dac"
    )
    actual = rows(read_token_files(spark, str(output_dir)), "start")
    assert [
        (doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for doc_id, _, token_bytes in actual
    ] == list(zip(doc_ids, expected))

    stream = np.concatenate(expected)
    valid_positions = [*range(0, len(stream) - 1, 9_973), len(stream) - 1]
    positions_df = create_local_df(
        spark,
        [(position,) for position in (*valid_positions, 0, -1, None, len(stream))],
        "position long",
    )
    assert rows(lookup_tokens(positions_df, str(output_dir))) == [
        (position, stream[position]) for position in valid_positions
    ]


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_job_reports_token_offsets_lengths_and_checksums(spark, small_tables):
    docs = read_pandas(small_tables, "documents")
    expected_ids = [
        np.array(ids, "<u4") for ids in reference_token_ids(TOKENIZER, docs.text, 2)
    ]
    lengths = [len(ids) for ids in expected_ids]
    expected_rows = zip(
        docs.doc_id, sizes_to_offsets(lengths), lengths, map(zlib.crc32, expected_ids)
    )
    assert rows(jobs.token_stream(spark, small_tables)) == list(expected_rows)
