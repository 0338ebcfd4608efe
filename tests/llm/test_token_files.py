import io
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotmill.llm.blocks import CodePointBuffer, SegmentEncoder
from ballotmill.llm.token_files import (
    BYTE_TOKENIZER,
    TextEncoder,
    TokenDataset,
    TokenFile,
    choose_chunk_widths,
    token_file_round_trip,
    write_tokens,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    edge_case_rows,
    read_sample_rows,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, collect_sorted

FRAGMENTS = st.sampled_from(
    [*" \n\t  \x1c.,!'é1", "  ", "'s", "the", "<|endoftext|>"]
) | st.text(max_size=3)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return TextEncoder(
        Path(path).read_text(encoding="utf-8"), None
    ), Tokenizer.from_file(path)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def serialize_ids(ids):
    stream = io.BytesIO()
    write_tokens(stream, pa.array([7]), np.array([len(ids)]), np.array(ids, np.uint32))
    return stream.getvalue()


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(
    st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=4)
)
def test_segmented_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.encode(texts).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("memo_bytes", [0, 10**6])
def test_full_cache_and_hash_collisions_do_not_affect_encoding(monkeypatch, memo_bytes):
    monkeypatch.setattr("ballotmill.llm.blocks._BYTE_WEIGHTS", np.zeros(1, np.uint64))
    encoder = SegmentEncoder(
        lambda segments: [segment.encode("utf-32-le") for segment in segments],
        memo_bytes,
    )
    for text in ("to be or not to be", "be not é or", ""):
        code_points = CodePointBuffer([text])
        assert encoder.encode(code_points, code_points.codes[1:] == ord(" "))[
            0
        ].tolist() == list(map(ord, text))


@hypothesis.settings(deadline=None, max_examples=60)
@hypothesis.given(st.integers(0, 1500), st.integers(1, 32), st.randoms())
def test_supports_random_access_to_tokens_and_ranges(size, bits, rng):
    ids = (
        (np.random.default_rng(size).random(size) ** 4 * 2.0**bits)
        .astype(np.uint32)
        .tolist()
    )
    token_file = TokenFile(pa.BufferReader(serialize_ids(ids)))
    start, stop = sorted(rng.randint(0, size) for _ in range(2))
    assert (
        token_file.tokens(0, size).tolist() == ids
        and token_file.tokens(start, stop).tolist() == ids[start:stop]
    )
    assert [token_file[position] for position in range(0, size, 7)] == ids[::7]


def test_file_is_compact_and_token_lookup_reads_few_bytes():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    data, read_sizes = serialize_ids(ids), []

    class CountingReader(pa.BufferReader):
        def read_at(self, size, offset):
            read_sizes.append(size)
            return super().read_at(size, offset)

    token_file = TokenFile(CountingReader(data))
    position = int(np.flatnonzero(ids == 50_000)[-1])
    read_sizes.clear()
    assert token_file[position] == 50_000 and sum(read_sizes) < 80 * len(
        choose_chunk_widths(ids)
    )
    assert len(choose_chunk_widths(ids)) > 1 and len(data) < len(ids)


def test_rejects_corrupt_files_and_out_of_range_index():
    # Simulate corruption with truncated, invalid and empty files.
    for data in (serialize_ids([1, 2, 300])[:-8], b"x" * 100, b""):
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(data))
    with pytest.raises(IndexError):
        TokenFile(pa.BufferReader(serialize_ids([1])))[1]


def test_sample_round_trip(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = reference_token_ids(doc["text"] for doc in docs)
    expected = [
        doc
        | {
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        }
        for doc, ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_same_rows(token_file_round_trip(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_across_multiple_files(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = edge_case_rows() + [
        (100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS[:-1] * 4)
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    dataset = TokenDataset(spark, str(tmp_path)).write(
        docs, tokenizer_path(BYTE_TOKENIZER), 0, file_tokens=10
    )
    (tmp_path / "000000-0000-lost-attempt.dac").write_bytes(b"left by a lost task")

    stored = sorted(rows_of(dataset.documents()), key=lambda row: row["start"])
    expected = [
        {"doc_id": row[0], "ids": ids}
        for row, ids in zip(rows, reference_token_ids(text for _, text in rows))
    ]
    assert collect_sorted(stored, "doc_id", "ids") == collect_sorted(
        expected, "doc_id", "ids"
    )
    assert [row["doc_id"] for row in stored] == collect_sorted(expected, "doc_id")
    assert [row["start"] for row in stored] == list(
        accumulate((row["n_tokens"] for row in stored[:-1]), initial=0)
    )
    assert dataset.manifest().count() > 8

    token_by_position = dict(enumerate(token for row in stored for token in row["ids"]))
    positions = [
        None,
        -1,
        0,
        0,
        len(token_by_position) - 1,
        len(token_by_position),
        *range(5, len(token_by_position), 997),
    ]
    result = dataset.tokens_at(
        spark.createDataFrame([(position,) for position in positions], "position long")
    )
    assert_same_rows(
        result,
        [
            {"position": position, "token_id": token_by_position.get(position)}
            for position in positions
        ],
    )
    with pytest.raises(FileExistsError):
        dataset.write(docs, tokenizer_path(BYTE_TOKENIZER), 0)


def test_hot_position_lookups_are_spread_across_partitions(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    docs = spark.createDataFrame([(1, "one two three")], DOCUMENTS_SCHEMA)
    dataset = TokenDataset(spark, str(tmp_path)).write(
        docs, tokenizer_path(BYTE_TOKENIZER), 0
    )
    result = dataset.tokens_at(
        spark.range(6000, numPartitions=16).select(
            F.least("id", F.lit(1)).alias("position")
        )
    )
    result = rows_of(result.withColumn("task", F.spark_partition_id()))
    (ids,) = reference_token_ids(["one two three"])
    assert (
        collect_sorted(result, "position", "token_id")
        == [(0, ids[0])] + [(1, ids[1])] * 5999
    )
    assert max(Counter(row["task"] for row in result).values()) < 3000


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)]])
def test_empty_input_or_empty_texts(spark, tmp_path, rows):
    dataset = TokenDataset(spark, str(tmp_path))
    dataset.write(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        tokenizer_path(BYTE_TOKENIZER),
        None,
    )
    assert collect_sorted(dataset.documents(), "doc_id", "start", "ids") == [
        (doc_id, 0, []) for doc_id, _ in rows
    ]


def test_repeated_encoder_creation_does_not_leak_memory():
    def encode_and_measure_rss_mb():
        TextEncoder(tokenizer_json, 0).encode([text])
        return (
            int(
                Path("/proc/self/status")
                .read_text()
                .partition("RssAnon:")[2]
                .split()[0]
            )
            >> 10
        )

    tokenizer_json = Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    # Generate random words, nearly all of them unique.
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (40_000, 9), np.uint8
    )
    text = " ".join(word.tobytes().decode() for word in letters)
    rss_mb = [encode_and_measure_rss_mb() for _ in range(16)]
    assert min(rss_mb[-3:]) - max(rss_mb[:4]) < 40
