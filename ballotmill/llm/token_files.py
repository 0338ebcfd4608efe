"""Tokenize texts into token ID files that support random access to any token."""

import json
import os
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, compress, groupby, pairwise
from operator import not_
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ballotmill.llm.blocks import (
    TOKEN_ID_DTYPE,
    Batches,
    CodePointBuffer,
    SegmentEncoder,
    split_batches,
    framed,
    sizes_to_offsets,
    find_run_starts,
    to_python_strings,
    sanitize_text,
)
from ballotmill.llm.skew import join_lookup
from ballotmill.llm.staging import (
    open_task_file,
    get_shuffle_partitions,
    materialize,
    measure_text_bytes,
)
from ballotmill.sources.filesystem import Folder, resolve_arrow_path, escape_glob
from ballotmill.sources.workspace import new_output_path, scratch_folder

# Token file format, based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).
#
# Each token ID is split into chunks, least significant bits first. Level 0 stores the first chunk of every ID, level 1
# the second chunk of the IDs that need one, and so on. Each level's continuation bitmap marks the IDs that have another
# chunk, and an ID's rank (the number of set bits before its own) is its index in the next level. A rank directory
# yields the rank from a single bitmap block, so a lookup takes a few small reads per level and decodes no other token.
#
# The layout is little-endian, and every section is padded to a multiple of 8 bytes:
#
#     header      magic, document count (u64), level count (u64); per level: bits per chunk (u64), chunk count (u64)
#     documents   document IDs (i64), their validity bitmap, token offsets (i64, document count + 1)
#     per level   bit-packed chunks; except in the last level, also the bitmap and the rank at every 512th bit (u32)

MAGIC = b"DACTOK01"
RANK_BLOCK_BITS = 512

_HEADER, _LEVEL = "<8sQQ", "<QQ"
_CONTINUATION_COST_BITS = 1 + 32 / RANK_BLOCK_BITS


def choose_chunk_widths(token_ids: np.ndarray) -> list[int]:
    """Return the per-level bit widths that minimize file size, using dynamic programming over level boundaries."""
    max_bits = max(int(token_ids.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(token_ids >= 1 << low) if low else len(token_ids)
        best[low] = min(
            (
                n_chunks * (high - low + _CONTINUATION_COST_BITS * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def write_tokens(
    stream: BinaryIO, doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write a token file from document IDs, per-document token counts and the concatenated uint32 `token_ids`."""
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.packbits(
            doc_ids.is_valid().to_numpy(zero_copy_only=False), bitorder="little"
        ),
        sizes_to_offsets(token_counts).astype("<i8"),
    ]
    widths = choose_chunk_widths(token_ids)
    stream.write(struct.pack(_HEADER, MAGIC, len(doc_ids), len(widths)))
    for level, width in enumerate(widths, start=1):
        stream.write(struct.pack(_LEVEL, width, len(token_ids)))
        sections.append(_packed(token_ids, width))
        if level < len(widths):
            has_next_chunk = token_ids >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            block_starts = np.arange(0, len(bitmap), RANK_BLOCK_BITS // 8)
            popcounts = np.add.reduceat(
                np.bitwise_count(bitmap), block_starts, dtype=np.int64
            )
            sections += [bitmap, sizes_to_offsets(popcounts).astype("<u4")]
            token_ids = token_ids[has_next_chunk] >> width
    for section in sections:
        stream.write(section.tobytes() + bytes(-section.nbytes % 8))


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low `width` bits of each value into 64-bit words. Every 64 values fill exactly `width` words."""
    words = np.zeros((width, -(-len(values) // 64)), "<u8")
    for lane in range(64):
        chunks = values[lane::64].astype(np.uint64) & ((1 << width) - 1)
        word, shift = divmod(lane * width, 64)
        words[word, : len(chunks)] |= chunks << shift
        if shift + width > 64:
            words[word + 1, : len(chunks)] |= chunks >> (64 - shift)
    return words.T.ravel()[: -(-len(values) * width // 64)]


@dataclass(frozen=True)
class _Level:
    width: int
    chunks_at: int
    bitmap_at: int | None = None
    ranks_at: int | None = None


class TokenFile:
    """Random-access reader for an open token file. Raises ValueError if the magic number or file size is wrong."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._end = 0
        magic, self.n_docs, n_levels = self._next_fields(_HEADER)
        if magic != MAGIC:
            raise ValueError("not a token file")
        level_headers = [self._next_fields(_LEVEL) for _ in range(n_levels)]
        self.n_tokens = level_headers[0][1]

        self._doc_ids_at = self._next_section(64 * self.n_docs)
        self._known_ids_at = self._next_section(self.n_docs)
        self._offsets_at = self._next_section(64 * (self.n_docs + 1))
        self._levels = []
        for level, (width, n_chunks) in enumerate(level_headers, start=1):
            continuation_sizes = (
                (n_chunks, 32 * (-(-n_chunks // RANK_BLOCK_BITS) + 1))
                if level < n_levels
                else ()
            )
            self._levels.append(
                _Level(
                    width,
                    *map(self._next_section, (width * n_chunks, *continuation_sizes)),
                )
            )
        if self._end != file.size():
            raise ValueError(
                f"the token file has {file.size()} bytes instead of {self._end}"
            )

    def doc_ids(self) -> pa.Array:
        """Return the document IDs in storage order."""
        validity = self._read(self._known_ids_at, -(-self.n_docs // 8))
        values = self._read(self._doc_ids_at, 8 * self.n_docs)
        return pa.Array.from_buffers(
            pa.int64(), self.n_docs, [pa.py_buffer(validity), pa.py_buffer(values)]
        )

    def doc_offsets(self) -> np.ndarray:
        """Return the offset of each document's first token, followed by the total token count."""
        return np.frombuffer(self._read(self._offsets_at, 8 * (self.n_docs + 1)), "<i8")

    def __getitem__(self, position: int) -> int:
        return int(self.tokens(position, position + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in [start, stop), reading only the chunks and bitmap blocks for that range."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {stop} are not among the file's {self.n_tokens}"
            )
        return self._from_level(0, int(start), int(stop - start))

    def _from_level(self, level_index: int, start: int, count: int) -> np.ndarray:
        level = self._levels[level_index]
        values = self._chunks(level, start, count)
        if level.bitmap_at is not None and count:
            block, bit_offset = divmod(start, RANK_BLOCK_BITS)
            bitmap = self._read(
                level.bitmap_at + block * RANK_BLOCK_BITS // 8,
                -(-(bit_offset + count) // 8),
            )
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8),
                count=bit_offset + count,
                bitorder="little",
            ).view(bool)
            if len(continued_indices := np.flatnonzero(bits[bit_offset:])):
                rank = int.from_bytes(
                    self._read(level.ranks_at + 4 * block, 4), "little"
                ) + int(bits[:bit_offset].sum())
                values[continued_indices] |= (
                    self._from_level(level_index + 1, rank, len(continued_indices))
                    << level.width
                )
        return values

    def _chunks(self, level: _Level, start: int, count: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * level.width, 8)
        end_bit = first_bit + count * level.width
        data = self._read(level.chunks_at + first_byte, -(-end_bit // 8))
        word_at_byte = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        bit_offsets = np.arange(first_bit, end_bit, level.width)
        return (
            (word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64))
            & ((1 << level.width) - 1)
        ).astype("<u4")

    def _next_fields(self, struct_format: str) -> tuple:
        size = struct.calcsize(struct_format)
        return struct.unpack(
            struct_format, self._read(self._next_section(8 * size), size)
        )

    def _next_section(self, n_bits: int) -> int:
        start = self._end
        self._end += 8 * -(-n_bits // 64)
        return start

    def _read(self, offset: int, size: int) -> bytes:
        data = self._file.read_at(size, offset)
        if len(data) != size:
            raise ValueError("the token file is cut short")
        return data


# Fast text encoding with the Hugging Face `tokenizers` library.

_TEXTS_AT_ONCE, _WORDS_PER_RUN = 256, 64
_OTHER, _SPACE, _LETTER, _STOP = range(4)


class TextEncoder:
    """Encode texts to the same IDs as the tokenizer without special tokens, then append `end_id` if set.

    The byte-level pre-tokenizer always splits at the start of whitespace and between a letter and sentence
    punctuation, so texts are split at those boundaries and each distinct segment is encoded only once. Tokenizers
    without that guarantee fall back to encoding whole texts. Truncation and padding are disabled.
    """

    def __init__(self, tokenizer_json: str, end_id: int | None):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the library's word cache: it outlives the tokenizer and would grow with every task a worker runs.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        self._may_cut = _is_plain_byte_level_tokenizer(tokenizer)
        self._end_id = end_id
        encode = (
            partial(_encode_concatenated, _token_byte_lengths(tokenizer))
            if self._may_cut
            else _encode_each
        )
        self._segments = SegmentEncoder(partial(encode, tokenizer))

    def encode(self, texts: list[str]) -> pa.ListArray:
        code_points = CodePointBuffer(texts)
        char_classes = code_points.mapped(_classify_character, np.uint8)
        left, right = char_classes[:-1], char_classes[1:]
        is_boundary = ((left != _SPACE) & (right == _SPACE)) | (
            (left == _LETTER) & (right == _STOP)
        )
        return framed(
            *self._segments.encode(code_points, is_boundary & self._may_cut),
            None,
            self._end_id,
        )


def _encode_each(tokenizer: Tokenizer, texts: Iterable[str]) -> list[bytes]:
    return [
        array("i", encoding.ids).tobytes()
        for batch in batched(texts, _TEXTS_AT_ONCE)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _encode_concatenated(
    token_bytes: np.ndarray, tokenizer: Tokenizer, segments: list[str]
) -> list[bytes]:
    """Encode segments, concatenating words to amortize tokenizer overhead and splitting the result by byte length.

    The per-call overhead is about the cost of encoding one word. Only segments made of a space followed by letters
    are concatenated, because a token boundary separates them in any order.
    """
    is_word = [segment[0] == " " and segment[1:].isalpha() for segment in segments]
    words = list(compress(segments, is_word))
    id_buffer = b"".join(
        _encode_each(tokenizer, map("".join, batched(words, _WORDS_PER_RUN)))
    )
    token_starts = sizes_to_offsets(
        token_bytes[np.frombuffer(id_buffer, TOKEN_ID_DTYPE)]
    )
    word_starts = sizes_to_offsets(
        pc.binary_length(pa.array(words, pa.string())).to_numpy()
    )
    if token_starts[-1] != word_starts[-1]:
        return _encode_each(tokenizer, segments)
    bounds = (
        np.searchsorted(token_starts, word_starts) * TOKEN_ID_DTYPE.itemsize
    ).tolist()
    encoded_words = iter([id_buffer[start:stop] for start, stop in pairwise(bounds)])
    encoded_non_words = iter(
        _encode_each(tokenizer, compress(segments, map(not_, is_word)))
    )
    return [
        next(encoded_words if segment_is_word else encoded_non_words)
        for segment_is_word in is_word
    ]


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by ID. Byte-level tokens have one character per byte."""
    lengths = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _classify_character(character: str) -> int:
    """Return the character class. Only Latin letters count as letters, since all Unicode versions agree on them."""
    if regex.match(r"\p{White_Space}", character):
        return _SPACE
    if character in ".,;:!?":
        return _STOP
    return _LETTER if character < "ɐ" and character.isalpha() else _OTHER


def _is_plain_byte_level_tokenizer(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and (
            config.get("type"),
            config.get("use_regex"),
            config.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            _classify_character(character) in (_SPACE, _STOP)
            for token in added_tokens
            for character in token.content
        )
    )


# A tokenized corpus is stored as a folder of directly addressable token files plus a manifest.
#
# Documents are range-partitioned and sorted by ID, and each task tokenizes its partition and writes its own files. The
# manifest records each file's global start offset, the only value that tasks cannot compute independently.

TOKENS_PER_FILE = 4 << 20
# Larger tasks see more repeated words, which improves the segment cache hit rate.
TEXT_BYTES_PER_TASK = 128 << 20

_TOKENS_PER_BATCH = 1 << 20
_TASKS_PER_GROUP = 1024
_POSITIONS_PER_BUCKET = 1 << 23


class TokenDataset:
    """A dataset of token files in a folder shared by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int | None,
        id_column: str = "doc_id",
        text_column: str = "text",
        file_tokens: int = TOKENS_PER_FILE,
    ) -> "TokenDataset":
        """Tokenize each text, append `end_id` unless it is None, and write the tokens in ascending document ID order.

        Null text is treated as empty. Document IDs are integers and nulls sort first. Rows with duplicate IDs are all
        written, ordered deterministically by text hash. A file is closed after the block of documents that brings it
        to `file_tokens`. Other columns are ignored, and empty input produces no token files. Raises FileExistsError
        if the folder already contains a dataset.
        Texts are never truncated or split across files; encoding one takes about 20 times its size in memory.
        """
        if self._folder.exists("manifest"):
            raise FileExistsError(f"{self._folder.path} already holds a dataset")
        self._folder.make()
        df = docs.select(
            F.col(id_column).cast("long").alias("id"),
            sanitize_text(text_column).alias("text"),
        )
        df = df.withColumn("text_key", F.xxhash64("text"))
        cores = self._spark.sparkContext.defaultParallelism
        tasks_per_core = (
            measure_text_bytes(docs, text_column) // (TEXT_BYTES_PER_TASK * cores) + 1
        )
        sorted_df = df.repartitionByRange(
            tasks_per_core * cores, "id", "text_key"
        ).sortWithinPartitions("id", "text_key")
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        writer = partial(
            _write_files, self._folder.path, tokenizer_json, end_id, file_tokens
        )
        files = sorted_df.mapInArrow(
            writer,
            "task int, number int, file string, n_docs long, n_tokens long, bytes long",
        )
        with scratch_folder(self._spark) as scratch:
            _with_start_offsets(materialize(files, scratch)).write.parquet(
                f"{self._folder.path}/manifest"
            )
        return self

    def manifest(self) -> DataFrame:
        """Return one row per file: `file` (name), `start` (global token offset), `n_docs`, `n_tokens` and `bytes`."""
        return self._spark.read.parquet(escape_glob(f"{self._folder.path}/manifest"))

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode each document into a row of `doc_id`, `start`, `n_tokens`, `ids_crc32` and, if `with_ids`, `ids`.

        The checksum is the unsigned CRC-32 of the token IDs as little-endian 32-bit integers.
        """
        schema = (
            "doc_id long, start long, n_tokens long, ids_crc32 long"
            + ", ids array<int>" * with_ids
        )
        files = self.manifest().select("file", "start")
        files = files.repartition(get_shuffle_partitions(files), "file")
        return files.mapInArrow(
            partial(_read_documents, self._folder.path, with_ids), schema
        )

    def tokens_at(
        self, positions: DataFrame, position_column: str = "position"
    ) -> DataFrame:
        """Look up (position, token_id) for each row by random access. Out-of-range positions get a null token ID.

        If the file list is small enough to broadcast, the positions are not shuffled. Otherwise they are
        shuffle-joined to the files by position bucket, and skewed buckets are spread across tasks.
        """
        start = F.col("start")
        end = F.col("start") + F.col("n_tokens")
        position = F.col("position")
        buckets = F.sequence(
            F.floor(start / _POSITIONS_PER_BUCKET),
            F.floor((end - 1) / _POSITIONS_PER_BUCKET),
        )
        files = (
            self.manifest()
            .where(F.col("n_tokens") > 0)
            .withColumn("bucket", F.explode(buckets))
        )
        files = files.groupBy("bucket").agg(
            F.collect_list(F.struct("file", "start", end.alias("end"))).alias("files")
        )
        requests = positions.select(
            F.col(position_column).cast("long").alias("position")
        )
        requests = requests.withColumn(
            "bucket", F.floor(position / _POSITIONS_PER_BUCKET)
        )
        containing_file = F.get(
            F.filter(
                "files", lambda file: (position >= file.start) & (position < file.end)
            ),
            0,
        )
        joined = join_lookup(requests, files, ["bucket"], F.spark_partition_id())
        joined = joined.select(containing_file.alias("holder"), "position").select(
            "holder.file", "holder.start", "position"
        )
        joined = joined.sortWithinPartitions("position")
        return joined.mapInArrow(
            partial(_read_positions, self._folder.path), "position long, token_id long"
        )


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's start offset using a two-level prefix sum: within and across groups of consecutive tasks."""
    files = files.withColumn("shelf", F.floor(F.col("task") / _TASKS_PER_GROUP))
    task_groups = files.groupBy("shelf").agg(F.sum("n_tokens").alias("size"))
    task_groups = task_groups.select(
        "shelf",
        (F.sum("size").over(Window.orderBy("shelf")) - F.col("size")).alias("before"),
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("shelf").orderBy("task", "number")
    )
    start = F.col("before") + running_total - F.col("n_tokens")
    return files.join(task_groups, "shelf").select(
        "file", start.alias("start"), "n_docs", "n_tokens", "bytes"
    )


def _write_files(
    folder: str, tokenizer: str, end_id: int | None, file_tokens: int, batches: Batches
) -> Batches:
    encoder = TextEncoder(tokenizer, end_id)
    encoded = (
        (block["id"], encoder.encode(to_python_strings(block["text"])))
        for block in split_batches(batches, "text")
    )
    for file_index, (doc_ids, tokens) in enumerate(
        _group_blocks_into_files(encoded, file_tokens)
    ):
        token_ids = tokens.values.to_numpy().view(np.uint32)
        file_name, stream = open_task_file(folder, file_index, ".dac")
        with stream:
            write_tokens(stream, doc_ids, tokens.value_lengths().to_numpy(), token_ids)
            file_size = stream.tell()
        partition_id, file_index = np.int32(
            [[TaskContext.get().partitionId()], [file_index]]
        )
        stats = {
            "n_docs": [len(doc_ids)],
            "n_tokens": [len(token_ids)],
            "bytes": [file_size],
        }
        yield pa.record_batch(
            {"task": partition_id, "number": file_index, "file": [file_name], **stats}
        )


def _group_blocks_into_files(
    blocks: Iterator[tuple[pa.Array, pa.ListArray]], file_tokens: int
) -> Iterator[list[pa.Array]]:
    """Concatenate consecutive (document IDs, tokens) blocks until they reach the target file size."""
    while True:
        buffered, size = [], 0
        while size < file_tokens and (block := next(blocks, None)):
            buffered.append(block)
            size += len(block[1].values) + len(block[0])
        if not buffered:
            return
        buffered = [pa.concat_arrays(column) for column in zip(*buffered)]
        yield buffered


def _open_file(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(f"{folder}/{file_name}")
    return filesystem.open_input_file(path)


def _read_documents(folder: str, with_ids: bool, batches: Batches) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with _open_file(folder, entry["file"]) as handle:
            token_file = TokenFile(handle)
            doc_ids, offsets = token_file.doc_ids(), token_file.doc_offsets()
            for doc_start, doc_stop in pairwise(
                [*find_run_starts(offsets[:-1] // _TOKENS_PER_BATCH), token_file.n_docs]
            ):
                token_ids = token_file.tokens(offsets[doc_start], offsets[doc_stop])
                bounds = offsets[doc_start : doc_stop + 1] - offsets[doc_start]
                columns = {
                    "doc_id": doc_ids[doc_start:doc_stop],
                    "start": entry["start"] + offsets[doc_start:doc_stop],
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": [
                        zlib.crc32(token_ids[start:stop])
                        for start, stop in pairwise(bounds.tolist())
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        pa.array(bounds, pa.int32()), token_ids.view(np.int32)
                    )
                yield pa.record_batch(columns)


def _read_positions(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        token_ids = []
        for file_name, rows in groupby(batch.to_pylist(), lambda row: row["file"]):
            if file_name is None:
                token_ids += [None for _ in rows]
                continue
            with _open_file(folder, file_name) as handle:
                token_file = TokenFile(handle)
                token_ids += [
                    token_file[row["position"] - row["start"]] for row in rows
                ]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(token_ids, pa.int64())}
        )


BYTE_TOKENIZER = "byte_bpe_50k.json"


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files with end token 0, then read back each one's offset, length and checksum."""
    docs = spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER
    )
    dataset = TokenDataset(spark, out_dir or new_output_path(spark, "tokens"))
    dataset.write(docs, tokenizer_path, end_id=0)
    return dataset.documents(with_ids=False)
