"""Text utilities for Python workers: size-bounded Arrow batches (blocks) and vectorized text segmentation."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 30_000


def sanitize_text(column: Column | str) -> Column:
    """Prepare text for Python workers by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches so that `column` holds at most `block_bytes` in each. An oversized value gets its own batch."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + block_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, BLOCK_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def to_python_strings(values: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


class CodePointBuffer:
    """The concatenated texts of a block. `codes` holds the code points and `bounds` the text offsets into `codes`."""

    def __init__(self, texts: list[str]):
        self.joined = "".join(texts)
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        self.bounds = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )

    def mapped(self, func: Callable[[str], object], dtype: type = bool) -> np.ndarray:
        """Map `func` over all characters, calling it only once per distinct character."""
        counts = np.bincount(self.codes)
        distinct_codes = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
        return lookup_table[self.codes]

    def cut(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split at text boundaries and after each character in `split_mask`. Return the segments and start offsets."""
        is_boundary = np.zeros(len(self.codes) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.bounds] = True
        char_offsets = np.flatnonzero(is_boundary)

        multibyte_indices = np.flatnonzero(self.codes >= 0x80)
        extra_bytes = sizes_to_offsets(
            1
            + (self.codes[multibyte_indices] >= 0x800)
            + (self.codes[multibyte_indices] >= 0x10000)
        )
        byte_offsets = (
            char_offsets + extra_bytes[np.searchsorted(multibyte_indices, char_offsets)]
        )
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(self.joined.encode())
        return (
            pa.LargeStringArray.from_buffers(len(char_offsets) - 1, *buffers),
            char_offsets[:-1],
        )


class TokenizedBlock:
    """A block of texts split into `words`: runs of `word_chars` and non-ASCII characters, with A-Z lowercased.

    The words of text i span `bounds[i]` to `bounds[i + 1]`. `starts` and `ends` are their byte offsets into `data`,
    the concatenated UTF-8 of all texts, in which text i begins at `text_starts[i]`.
    """

    def __init__(self, texts: pa.Array, word_chars: str):
        self.data = b"".join(
            texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        self.text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        translation_table = bytes(
            code if code > 0x7F or chr(code) in word_chars else 0
            for code in bytes(range(256)).lower()
        )
        normalized = self.data.translate(translation_table)
        in_word = np.frombuffer(normalized, np.uint8) > 0

        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        is_word = in_word[offsets[:-1]]
        segments = pa.LargeStringArray.from_buffers(
            len(is_word), pa.py_buffer(offsets), pa.py_buffer(normalized)
        )
        self.words: pa.Array = segments.filter(is_word)
        self.starts = offsets[:-1][is_word]
        self.ends = offsets[1:][is_word]
        self.bounds = np.searchsorted(self.starts, self.text_starts)


# Cached tokenization: encode each distinct text segment once.
#
# A BPE-style tokenizer never merges across certain boundaries, so a text's token IDs are the concatenated IDs of the
# segments between those boundaries. Segments are mostly words, which repeat heavily in a corpus.

TOKEN_ID_DTYPE = np.dtype("<i4")
MAX_CACHE_BYTES = 32 << 20

_BYTE_WEIGHTS = np.random.default_rng(0).integers(0, 1 << 64, 64, np.uint64)


class SegmentEncoder:
    """Encodes blocks of text, calling `encode_segments` to get uncached token IDs as little-endian int32 bytes.

    Results are cached until the cache reaches `max_cache_bytes`, by which point it holds the frequent segments. The
    cache is a pair of arrays with a sorted hash index, which uses a quarter of the memory of a dict.
    """

    def __init__(
        self,
        encode_segments: Callable[[list[str]], list[bytes]],
        max_cache_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_segments = encode_segments
        self._memo_bytes = max_cache_bytes
        self._segments = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def encode(
        self, code_points: CodePointBuffer, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        segments, starts = code_points.cut(split_mask)
        segments = segments.dictionary_encode()
        offsets, id_bytes = _get_buffers(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(starts, code_points.bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token IDs. Cache hits are verified by comparing text, so hash collisions are safe."""
        hashes = _hashes(segments)
        order = np.argsort(hashes)
        hashes = hashes[order]
        segments = segments.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        is_new = pc.not_equal(
            self._segments.take(self._rows[positions]), segments
        ).to_numpy(zero_copy_only=False)
        new_segments = segments.filter(is_new)
        cached_ids = self._ids.take(self._rows[positions[~is_new]])
        new_ids = pa.array(
            self._encode_segments(to_python_strings(new_segments)), pa.large_binary()
        )
        if self._segments.nbytes + self._ids.nbytes < self._memo_bytes:
            self._rows = np.insert(
                self._rows,
                positions[is_new],
                len(self._ids) + np.arange(len(new_segments)),
            )
            self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
            self._segments = pa.concat_arrays([self._segments, new_segments])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        inverse_order = np.empty(len(order), np.int64)
        inverse_order[np.append(order[~is_new], order[is_new])] = np.arange(len(order))
        return pa.concat_arrays([cached_ids, new_ids]).take(inverse_order)


def _get_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a newly allocated (unsliced) large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets or bytes(8), np.int64, len(values) + 1)
    return offsets, np.frombuffer(data or b"", np.uint8, offsets[-1])


def _hashes(segments: pa.Array) -> np.ndarray:
    """Hash each segment as a weighted sum of its bytes. Segments must be non-empty."""
    offsets, data = _get_buffers(segments)
    positions = np.arange(len(data), dtype=np.uint8) - np.repeat(
        offsets[:-1].astype(np.uint8), np.diff(offsets)
    )
    return np.add.reduceat(
        _BYTE_WEIGHTS[positions % len(_BYTE_WEIGHTS)] * data, offsets[:-1]
    )


def framed(
    ids: np.ndarray, offsets: np.ndarray, bos_id: int | None, eos_id: int | None
) -> pa.ListArray:
    """Return one list of token IDs per text, prepending `bos_id` and appending `eos_id` unless they are None."""
    if bos_id is not None:
        ids = np.insert(ids, offsets[:-1], bos_id)
        offsets = offsets + np.arange(len(offsets))
    if eos_id is not None:
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
