"""Encode text to SentencePiece token ids and decode ids back to text."""

import hashlib
import os
import struct
from collections.abc import Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ballotmill.llm.blocks import (
    TOKEN_ID_DTYPE,
    Batches,
    CodePointBuffer,
    SegmentEncoder,
    split_batches,
    framed,
    sizes_to_offsets,
    to_python_strings,
    sanitize_text,
)
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.tables import ensure_parallelism

# BPE merging with a score-ordered priority queue, matching SentencePiece's algorithm.
#
# Normalized text starts as single-character symbols. The queue holds every adjacent pair that forms a vocabulary piece,
# ordered by highest score, then leftmost position. The top pair is merged and its two new adjacent pairs are enqueued,
# until the queue is empty. Out-of-vocabulary symbols fall back to byte tokens or the unknown id.
#
# Long segments use a heap. Short segments are vectorized: each queue is one matrix row, and all rows merge in lockstep.

SHORT_SEGMENT_LENGTH = 32

_POSITION_BITS = 32
# End-of-segment sentinels that never merge: a lone surrogate and an id outside the vocabulary.
_END, _NO_ID = "\ud800", -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeVocabulary:
    """A SentencePiece BPE vocabulary that ranks pieces by score and applies their merges."""

    def __init__(self, processor: SentencePieceProcessor):
        piece_ids = range(processor.piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(i): i
            for i in piece_ids
            if not any(is_special(i) for is_special in special_checks)
        }
        self._byte_ids = {
            int(processor.id_to_piece(i)[1:-1], 16): i
            for i in piece_ids
            if processor.is_byte(i)
        }
        self._unknown_id = processor.unk_id()
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in self._ids.values()],
            return_inverse=True,
        )
        self._ranks = dict(zip(self._ids, (ranks + 1).tolist()))

        merges = sorted(
            (
                (self._ids[piece[:split]] << 32) | self._ids[piece[split:]],
                self._ranks[piece],
                piece_id,
            )
            for piece, piece_id in self._ids.items()
            for split in range(1, len(piece))
            if piece[:split] in self._ids and piece[split:] in self._ids
        )
        self._pairs, self._pair_ranks, self._pair_pieces = np.array(
            [*merges, (1 << 62, _NO_MERGE_RANK, _NO_ID)]
        ).T.copy()

        bigrams = {pair for piece in self._ids for pair in pairwise(piece)}
        alphabet = sorted({char for pair in bigrams for char in pair})
        self._letters = {char: i for i, char in enumerate(alphabet, start=1)}
        self._neighbours = np.array(
            [[self._letters[pair[side]] for pair in bigrams] for side in (0, 1)],
            np.int64,
        )

    def cuts(self, code_points: CodePointBuffer) -> np.ndarray:
        """Return a mask of safe split points: no merge can span two characters that are not adjacent in any piece."""
        char_indices = code_points.mapped(
            lambda char: self._letters.get(char, 0), np.int32
        )
        adjacency = np.zeros((len(self._letters) + 1,) * 2, bool)
        adjacency[tuple(self._neighbours)] = True
        return ~adjacency.take(char_indices[:-1] * len(adjacency) + char_indices[1:])

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """Encode each segment to token ids packed as little-endian 32-bit integers."""
        code_points = CodePointBuffer(segments)
        encoded = {}
        char_ids = code_points.mapped(
            lambda char: self._ids.get(char, _NO_ID), TOKEN_ID_DTYPE
        )
        lengths = np.diff(code_points.bounds)
        for length in np.unique(lengths[lengths <= SHORT_SEGMENT_LENGTH]):
            indices = np.flatnonzero(lengths == length)
            symbols = char_ids[code_points.bounds[indices, None] + np.arange(length)]
            in_vocab = (symbols != _NO_ID).all(axis=1)
            encoded.update(
                zip(
                    indices[in_vocab].tolist(), self._merged_together(symbols[in_vocab])
                )
            )
        return [
            encoded.get(i) or self.merged_alone(segment)
            for i, segment in enumerate(segments)
        ]

    def merged_alone(self, segment: str) -> bytes:
        """Encode a single segment using a heap. Each symbol is stored at the position of its first character.

        A heap entry packs a rank and a position into one integer. It is stale if its rank no longer matches
        `pair_ranks` at that position.
        """
        symbols = [*segment, _END]
        prev_pos = list(range(-1, len(segment)))
        pair_ranks = [
            self._ranks.get(left + right) for left, right in pairwise(symbols)
        ]
        heap = [
            rank << _POSITION_BITS | pos for pos, rank in enumerate(pair_ranks) if rank
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), 1 << _POSITION_BITS)
            if pair_ranks[left] != rank:
                continue
            right = left + len(symbols[left])
            symbols[left] += symbols[right]
            symbols[right] = pair_ranks[right] = None
            successor = left + len(symbols[left])
            prev_pos[successor] = left
            for pos, next_pos in (
                [(left, successor), (prev_pos[left], left)]
                if left
                else [(left, successor)]
            ):
                pair_ranks[pos] = self._ranks.get(symbols[pos] + symbols[next_pos])
                if pair_ranks[pos]:
                    heappush(heap, pair_ranks[pos] << _POSITION_BITS | pos)
        ids = [
            token_id
            for symbol in filter(None, symbols[:-1])
            for token_id in self._ids_of(symbol)
        ]
        return struct.pack(f"<{len(ids)}i", *ids)

    def with_unknowns_fused(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text into one token and adjust the offsets."""
        is_unknown = ids == self._unknown_id
        repeat_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return np.delete(ids, repeat_indices), offsets - np.searchsorted(
            repeat_indices, offsets
        )

    def _merged_together(self, char_ids: np.ndarray) -> list[bytes]:
        """Encode a batch of equal-length segments. Each step merges the best-ranked pair in every active row."""
        matrix = np.pad(char_ids, ((0, 0), (0, 1)), constant_values=_NO_ID)
        symbols = matrix.reshape(-1)
        active_rows = np.arange(len(matrix))
        prev_pos = np.arange(-1, matrix.size - 1)
        next_pos = np.arange(1, matrix.size + 1)
        pair_ranks, merged_ids = self._looked_up(symbols, np.roll(symbols, -1))
        while len(active_rows):
            left = active_rows * matrix.shape[1] + pair_ranks.reshape(matrix.shape)[
                active_rows
            ].argmin(axis=1)
            active_rows = active_rows[pair_ranks[left] != _NO_MERGE_RANK]
            left = left[pair_ranks[left] != _NO_MERGE_RANK]
            right = next_pos[left]
            symbols[left], symbols[right], pair_ranks[right] = (
                merged_ids[left],
                _NO_ID,
                _NO_MERGE_RANK,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (left, prev_pos[left]):
                pair_ranks[pos], merged_ids[pos] = self._looked_up(
                    symbols[pos], symbols[next_pos[pos] % matrix.size]
                )
        packed_ids = matrix[matrix != _NO_ID].tobytes()
        offsets = (
            sizes_to_offsets((matrix != _NO_ID).sum(axis=1)) * TOKEN_ID_DTYPE.itemsize
        )
        return [packed_ids[start:stop] for start, stop in pairwise(offsets.tolist())]

    def _looked_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merge rank and merged piece id for each pair of ids. The id is only valid if the pair can merge."""
        pair_keys = (left.astype(np.int64) << 32) | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return (
            np.where(
                self._pairs[indices] == pair_keys,
                self._pair_ranks[indices],
                _NO_MERGE_RANK,
            ),
            self._pair_pieces[indices],
        )

    def _ids_of(self, symbol: str) -> list[int]:
        if symbol in self._ids:
            return [self._ids[symbol]]
        return (
            [self._byte_ids[byte] for byte in symbol.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )


# SentencePiece encoding and decoding for BPE vocabularies.
#
# Texts are normalized with the model's rules, split into segments and merged as described above. The
# sentencepiece library validates each encoded block and handles decoding.

OUTPUT_TYPES = {
    "n_tokens": "long",
    "ids": "array<int>",
    "ids_sha256": "string",
    "decoded": "string",
}


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    add_begin: bool = True,
    add_end: bool = True,
    outputs: Sequence[str] = ("n_tokens", "ids"),
    check: bool = True,
) -> DataFrame:
    """Tokenize documents without a shuffle, returning each input row's id and the requested `outputs`.

    `ids_sha256` is the hex digest of the token ids as little-endian 32-bit integers, and `decoded` is the text decoded
    from them. If `check` is set, each block is also encoded with the sentencepiece library and any mismatch fails the
    job. Unigram models and user-defined symbols can cause such mismatches.

    Null text is treated as empty and yields only the BOS and EOS ids. Document ids may be null or duplicated, other
    columns are ignored, and empty input produces empty output. Texts are never truncated; a very long text is
    processed in its own block.
    """
    if unknown_outputs := set(outputs) - set(OUTPUT_TYPES):
        raise ValueError(
            f"unknown outputs {sorted(unknown_outputs)}; choose from {list(OUTPUT_TYPES)}"
        )
    df = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = ", ".join(
        [f"id {df.dtypes[0][1]}", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    model = Path(model_path).read_bytes()
    vocabulary = MergeVocabulary(SentencePieceProcessor(model_proto=model))
    encoder = partial(
        _encode_blocks, model, vocabulary, add_begin, add_end, tuple(outputs), check
    )
    return df.mapInArrow(encoder, schema).withColumnRenamed("id", id_column)


def decode_pieces(
    df: DataFrame, model_path: str, id_column: str = "doc_id", ids_column: str = "ids"
) -> DataFrame:
    """Return each row's id and `decoded` text, which is null if the token ids are null or any of them is invalid."""
    model = Path(model_path).read_bytes()
    vocab_size = SentencePieceProcessor(model_proto=model).piece_size()
    valid_ids = F.when(
        F.forall(ids_column, lambda token_id: token_id.between(0, vocab_size - 1)),
        F.col(ids_column),
    )
    df = df.select(
        F.col(id_column).alias("id"), valid_ids.cast("array<int>").alias("ids")
    )
    decoded_df = df.mapInArrow(
        partial(_decode_batches, model), f"id {df.dtypes[0][1]}, decoded string"
    )
    return decoded_df.withColumnRenamed("id", id_column)


def _encode_blocks(
    model: bytes,
    vocabulary: MergeVocabulary,
    add_begin: bool,
    add_end: bool,
    outputs: Sequence[str],
    check: bool,
    batches: Batches,
) -> Batches:
    processor = SentencePieceProcessor(model_proto=model, num_threads=1)
    encoder = SegmentEncoder(vocabulary.encode_segments)
    bos_eos_ids = processor.bos_id() if add_begin else None, (
        processor.eos_id() if add_end else None
    )
    for block in split_batches(batches, "text"):
        texts = to_python_strings(block["text"])
        code_points = CodePointBuffer(processor.normalize(texts))
        ids = framed(
            *vocabulary.with_unknowns_fused(
                *encoder.encode(code_points, vocabulary.cuts(code_points))
            ),
            *bos_eos_ids,
        )
        ids_per_doc = np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
        if check:
            _verify_token_ids(
                block["id"],
                ids_per_doc,
                processor.encode_as_numpy(texts, add_bos=add_begin, add_eos=add_end),
            )
        columns = {
            "id": block["id"],
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids": ids,
        }
        if "ids_sha256" in outputs:
            columns["ids_sha256"] = [
                hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc
            ]
        if "decoded" in outputs:
            columns["decoded"] = processor.decode(ids_per_doc)
        yield pa.record_batch(columns).select(["id", *outputs])


def _verify_token_ids(
    doc_ids: pa.Array, actual: list[np.ndarray], expected: list[np.ndarray]
) -> None:
    for i, (actual_ids, expected_ids) in enumerate(zip(actual, expected, strict=True)):
        if actual_ids.tobytes() != expected_ids.tobytes():
            raise ValueError(
                f"document {doc_ids[i]} is not encoded as by sentencepiece; is this a plain BPE model?"
            )


def _decode_batches(model: bytes, batches: Batches) -> Batches:
    processor = SentencePieceProcessor(model_proto=model, num_threads=1)
    for batch in batches:
        texts = [
            processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
            for ids in batch["ids"]
        ]
        yield pa.record_batch(
            {"id": batch["id"], "decoded": pa.array(texts, pa.string())}
        )


SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with BOS and EOS ids, decode it, and return SHA-256 digests of the ids and decoded text."""
    docs = ensure_parallelism(
        spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet")), "doc_id"
    )
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL
    )
    encoded_df = encode_pieces(
        docs, model_path, outputs=("n_tokens", "ids_sha256", "decoded")
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )
