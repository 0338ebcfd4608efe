"""Exact document similarity join based on the Jaccard index of word n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count
from operator import and_, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh3_64_intdigest

from ballotmill.llm.blocks import (
    Batches,
    split_batches,
    sizes_to_offsets,
    find_run_starts,
    sanitize_text,
)
from ballotmill.llm.skew import HotKeys, with_group_minimum, join_lookup
from ballotmill.llm.staging import (
    get_shuffle_partitions,
    materialize,
    measure_text_bytes,
    row_struct,
)
from ballotmill.operators.components import connected_components
from ballotmill.operators.grouping import first_per_group
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import new_output_path, scratch_folder

# Shingling: extract the distinct word n-grams from a block of texts as 64-bit hashes.


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that mixes all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extract_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of hashes and text indices, sorted by hash, then index.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than `width` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    word_hashes, doc_indices = _hash_words(texts)
    offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    positions = np.arange(len(word_hashes))
    remaining_words = offsets[doc_indices + 1] - positions

    shingles = splitmix64(word_hashes)
    for step in range(1, width):
        shingles = np.where(
            remaining_words > step,
            splitmix64(shingles + np.roll(word_hashes, -step)),
            shingles,
        )
    is_valid = (remaining_words >= width) | (positions == offsets[doc_indices])
    shingles = shingles[is_valid]
    doc_indices = doc_indices[is_valid]

    sort_indices = np.argsort(shingles, kind="stable")
    shingles = shingles[sort_indices]
    doc_indices = doc_indices[sort_indices]
    is_first = np.ones(len(sort_indices), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return shingles[is_first], doc_indices[is_first]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    words = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return (
        hashes[words.indices.to_numpy()[is_word]],
        pc.list_parent_indices(tokenized).to_numpy()[is_word],
    )


# Document profiles: compute each document's shared shingles and its prefixes under several global orderings.
#
# Prefix filtering needs the document frequency of every shingle, and there are about as many shingles as words.
# Shingles are therefore shuffled as packed records rather than rows, and the texts are never shuffled:
#
# 1. Each block of documents sends each distinct shingle once to the slice (hash range) that counts it. Even a shingle
#    found in a third of the corpus is shuffled once per block, not once per document.
# 2. Each slice responds only for shingles found in two or more documents. Most shingles are unique to one document
#    and cannot be in any intersection, so only their count per document matters. They sort first in every ordering.
# 3. Each block sorts its documents' shared shingles. A document with too few shared shingles cannot have a match.

TEXT_BYTES_PER_BLOCK = 4 << 20
TEXT_BYTES_PER_SLICE = 8 << 20

# `holder` is the document's index within its block or, if negative, the negated count of documents in the block that
# contain the shingle. `rarity` is the log-scaled document frequency.
_POSTING_DTYPE = np.dtype([("holder", "<i2"), ("shingle", "<u8")])
_RESPONSE_DTYPE = np.dtype([("rarity", "u1"), ("holder", "<i2"), ("shingle", "<u8")])
_HIGH_BYTES = 2
_FREQUENCY_BINS_PER_DOUBLING = 6
_HOLDER_BITS, _BLOCK_BITS = 15, 20

# Sketch layout, in 64-bit words: a parity bitmap in which each shared shingle flips a bit, followed by one bitmap per
# secondary ordering in which each prefix shingle sets a bit.
_PARITY_WORDS, _PREFIX_WORDS = 16, 4


def build_document_profiles(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    width: int,
    threshold: Fraction,
    num_orderings: int,
) -> DataFrame:
    """Return one profile per input row, with its id, `text_key`, unique `node` ID and shingle set `size`.

    Documents that could have a match also get a `set_key` digest shared only by identical sets, their `shared`
    shingles, their `prefix` in ascending frequency order, their `other_prefixes`, a fixed-size `sketch`, and a
    `centrality` score that is highest for the group member that overlaps most with the others.
    """
    text_key = F.xxhash64(text_column).alias("text_key")
    texts = docs.select(
        F.col(id_column).alias("id"), text_key, sanitize_text(text_column).alias("text")
    )
    slices = max(
        get_shuffle_partitions(docs),
        measure_text_bytes(docs, text_column) // TEXT_BYTES_PER_SLICE,
    )
    doc_fields = f"id {texts.dtypes[0][1]}, text_key long, size long"
    message_schema = f"slice long, block long, bodies binary, tops binary, roster array<struct<{doc_fields}>>"
    profile_fields = "set_key binary, shared array<long>, prefix array<long>, other_prefixes array<array<long>>"

    # Sort so that a retried task rebuilds the same blocks that downstream tasks have already responded to.
    requests = texts.sortWithinPartitions("id", "text_key").mapInArrow(
        partial(_emit_postings, width, slices), message_schema
    )
    responses = requests.groupBy("slice").applyInArrow(
        _count_slice_shingles, message_schema
    )

    def build_profiles(messages: pa.Table) -> pa.Table:
        return _build_block_profiles(messages, threshold, num_orderings)

    output_schema = f"{doc_fields}, node long, {profile_fields}, sketch array<long>, centrality long"
    return responses.groupBy("block").applyInArrow(build_profiles, output_schema)


def _records(
    dtype: np.dtype,
    shingles: np.ndarray,
    holders: np.ndarray,
    rarity: np.ndarray | None = None,
) -> np.ndarray:
    records = np.empty(len(shingles), dtype)
    records["shingle"], records["holder"] = shingles, holders
    if rarity is not None:
        records["rarity"] = rarity
    return records


def _packed(records: np.ndarray, run_starts: np.ndarray) -> dict[str, pa.Array]:
    """Serialize each run of records as two binary values, separating the repetitive high bytes so they compress."""

    def to_binary_array(matrix: np.ndarray) -> pa.Array:
        offsets = (np.append(run_starts, len(matrix)) * matrix.shape[1]).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(run_starts),
            [None, *map(pa.py_buffer, (offsets, matrix.tobytes()))],
        )

    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    return {
        "bodies": to_binary_array(record_bytes[:, :-_HIGH_BYTES]),
        "tops": to_binary_array(record_bytes[:, -_HIGH_BYTES:]),
    }


def _unpack_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize all messages, returning the records and the index of each record's source message."""
    low_bytes, high_bytes = (
        np.frombuffer(b"".join(messages[name].to_numpy()), np.uint8)
        for name in ("bodies", "tops")
    )
    record_bytes = np.hstack(
        [
            low_bytes.reshape(-1, dtype.itemsize - _HIGH_BYTES),
            high_bytes.reshape(-1, _HIGH_BYTES),
        ]
    )
    counts = pc.binary_length(messages["tops"]).to_numpy() // _HIGH_BYTES
    return record_bytes.ravel().view(dtype), np.repeat(
        np.arange(len(counts), dtype=np.int32), counts
    )


def _emit_postings(
    width: int, slices: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """For each block, emit one message per slice and a manifest of its documents and repeated-shingle postings."""
    for block_index, block in enumerate(
        split_batches(batches, "text", TEXT_BYTES_PER_BLOCK)
    ):
        shingles, doc_indices = extract_distinct_shingles(block["text"], width)
        run_starts = find_run_starts(shingles)
        counts = np.diff(run_starts, append=len(shingles))
        postings = _records(
            _POSTING_DTYPE,
            shingles[run_starts],
            np.where(counts == 1, doc_indices[run_starts], -counts),
        )
        repeated = _records(_POSTING_DTYPE, shingles, doc_indices)[
            np.repeat(counts > 1, counts)
        ]

        block_id = (TaskContext.get().partitionId() << _BLOCK_BITS) + block_index
        slice_ids = (((postings["shingle"] >> 32) * slices) >> 32).astype(np.int64)
        slice_starts = find_run_starts(slice_ids)
        manifest_slice = int(splitmix64(np.uint64([block_id]))[0]) % slices
        sizes = np.bincount(doc_indices, minlength=block.num_rows)
        manifest = (
            block.drop_columns("text")
            .append_column("size", pa.array(sizes))
            .to_struct_array()
        )
        yield pa.record_batch(
            {
                "slice": np.append(slice_ids[slice_starts], manifest_slice),
                "block": np.full(len(slice_starts) + 1, block_id),
                **_packed(
                    np.concatenate([postings, repeated]),
                    np.append(slice_starts, len(postings)),
                ),
                "roster": pa.ListArray.from_arrays(
                    [0] * (len(slice_starts) + 1) + [len(manifest)], manifest
                ),
            }
        )


def _split_manifests(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_manifest = messages["roster"].combine_chunks().value_lengths().to_numpy() > 0
    return messages.filter(is_manifest), messages.filter(~is_manifest)


def _count_slice_shingles(messages: pa.Table) -> pa.Table:
    """Count a slice's shingles across blocks and return the shared ones to each block. Manifests pass through."""
    manifests, messages = _split_manifests(messages)
    postings, message_indices = _unpack_records(messages, _POSTING_DTYPE)
    _, shingle_indices = np.unique(postings["shingle"], return_inverse=True)
    doc_frequency = np.bincount(shingle_indices, np.maximum(-postings["holder"], 1))[
        shingle_indices
    ]
    is_shared = doc_frequency > 1
    log_frequency = np.minimum(
        _FREQUENCY_BINS_PER_DOUBLING * np.log2(doc_frequency[is_shared]), 255
    )
    records = _records(
        _RESPONSE_DTYPE,
        postings["shingle"][is_shared],
        postings["holder"][is_shared],
        log_frequency,
    )
    message_indices = message_indices[is_shared]
    run_starts = find_run_starts(message_indices)
    responses = messages.take(message_indices[run_starts])
    responses = dict(zip(responses.column_names, responses.columns)) | _packed(
        records, run_starts
    )
    return pa.concat_tables([pa.table(responses, manifests.schema), manifests])


def _collect_shared_postings(manifest: pa.Table, responses: pa.Table) -> np.ndarray:
    """Return one response record per document and shared shingle in a block, sorted by document and shingle."""
    (repeated, _), (records, _) = _unpack_records(
        manifest, _POSTING_DTYPE
    ), _unpack_records(responses, _RESPONSE_DTYPE)
    repeated_lookup = records[records["holder"] < 0]
    repeated_lookup = repeated_lookup[np.argsort(repeated_lookup["shingle"])]
    log_frequency = repeated_lookup["rarity"][
        np.searchsorted(repeated_lookup["shingle"], repeated["shingle"])
    ]
    repeated = _records(
        _RESPONSE_DTYPE, repeated["shingle"], repeated["holder"], log_frequency
    )
    postings = np.concatenate([records[records["holder"] >= 0], repeated])
    return postings[np.lexsort((postings["shingle"], postings["holder"]))]


def _sort_shingles(postings: np.ndarray, ordering: int) -> np.ndarray:
    """Sort each document's shingles by frequency bin (coarser in later orderings), then by a per-ordering hash."""
    tiebreakers = splitmix64(postings["shingle"] + ordering)
    return postings["shingle"][
        np.lexsort(
            (
                tiebreakers,
                postings["rarity"] >> min(3 * ordering, 7),
                postings["holder"],
            )
        )
    ]


def _build_bitmaps(
    shingles: np.ndarray, sizes: np.ndarray, num_words: int, combine: np.ufunc
) -> np.ndarray:
    """Build a bitmap of `num_words` 64-bit words per consecutive run of shingles, mapping each shingle to one bit."""
    bitmaps = np.zeros((len(sizes), num_words), np.uint64)
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    combine.at(
        bitmaps,
        (row_indices, (shingles >> 6) % num_words),
        np.uint64(1) << (shingles & 63),
    )
    return bitmaps


def _build_block_profiles(
    messages: pa.Table, threshold: Fraction, num_orderings: int
) -> pa.Table:
    manifest, responses = _split_manifests(messages)
    documents = pa.Table.from_struct_array(manifest["roster"][0].values)
    node_ids = (manifest["block"][0].as_py() << _HOLDER_BITS) + np.arange(
        documents.num_rows
    )
    sizes = documents["size"].to_numpy()
    postings = _collect_shared_postings(manifest, responses)

    # A match shares at least `min_overlap` shingles, so one must come before the document's last `min_overlap - 1`.
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    shared_counts = np.bincount(postings["holder"], minlength=len(sizes))
    is_pruned = shared_counts < min_overlap
    shared_counts[is_pruned] = 0
    postings = postings[~is_pruned[postings["holder"]]]
    offsets = sizes_to_offsets(shared_counts)
    prefix_sizes = np.maximum(shared_counts - min_overlap + 1, 0)
    in_prefix = (
        np.arange(len(postings)) < (offsets[:-1] + prefix_sizes)[postings["holder"]]
    )

    def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(lengths).astype(np.int32), values.astype(np.int64)
        )

    prefixes = [
        _sort_shingles(postings, ordering)[in_prefix]
        for ordering in range(num_orderings)
    ]
    masks = (
        _build_bitmaps(values, prefix_sizes[~is_pruned], _PREFIX_WORDS, np.bitwise_or)
        for values in prefixes[1:]
    )
    sketches = np.hstack(
        [
            _build_bitmaps(
                postings["shingle"],
                shared_counts[~is_pruned],
                _PARITY_WORDS,
                np.bitwise_xor,
            ),
            *masks,
        ]
    )
    prefix, *secondary = (to_list_array(values, prefix_sizes) for values in prefixes)
    doc_major_indices = (
        np.arange(len(secondary) * len(sizes))
        .reshape(len(secondary), len(sizes))
        .T.ravel()
    )
    other_prefixes = pa.concat_arrays([prefix[:0], *secondary]).take(doc_major_indices)

    # A set with an unshared shingle cannot equal any other set, so append the node ID to make its key unique.
    shingles = np.ascontiguousarray(postings["shingle"])
    set_keys = [None] * len(sizes)
    for row in np.flatnonzero(~is_pruned):
        key_suffix = node_ids[row].tobytes() if shared_counts[row] < sizes[row] else b""
        set_keys[row] = (
            xxh3_128_digest(shingles[offsets[row] : offsets[row + 1]]) + key_suffix
        )

    return pa.table(
        {
            **dict(zip(documents.column_names, documents.columns)),
            "node": node_ids,
            "set_key": pa.array(set_keys, pa.binary()),
            "shared": to_list_array(shingles, shared_counts),
            "prefix": prefix,
            "other_prefixes": pa.ListArray.from_arrays(
                np.arange(len(sizes) + 1) * len(secondary), other_prefixes
            ),
            "sketch": to_list_array(sketches.ravel(), ~is_pruned * sketches.shape[1]),
            "centrality": np.bincount(
                postings["holder"], postings["rarity"], len(sizes)
            ).astype(np.int64),
        }
    )


# Jaccard self-join with prefix filtering under multiple global orderings (Rong et al., TKDE 2013).
#
# Two sets that meet the threshold share a prefix shingle under any ordering. Candidate pairs are generated from the
# prefixes in ascending frequency order, and must also share a prefix shingle under every secondary ordering before
# their full sets are intersected. The candidate join prechecks those orderings on bitmaps, along with a bound on the
# symmetric difference (Sandes et al., 2020), so pairs rejected there are never shuffled or materialized. None of the
# filters produce false negatives.
#
# Identical sets are deduplicated to one representative before the join. When only groups are needed, pairs already
# known to be connected are skipped, so the cost of a near-duplicate group is linear in its size, not quadratic.

# Stop the pivot passes once the estimated remaining work is at most this multiple of the inverted index size.
_RESIDUAL_WORK_FACTOR = 32


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of `width`-word shingles have a Jaccard index of at least `threshold`.

    The threshold is interpreted as an exact decimal, and shingles are compared by their 64-bit hashes. A null text
    or a text with no words has an empty set and never matches. Every row is treated as a document, even if its id
    is null or duplicated. Texts are never truncated, and shingling one takes about 20 times its size in memory.
    Other columns are ignored, and empty input produces empty output.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if self.width < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and orders must be positive, and the threshold above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, `n_shingles` and `component_id`, the smallest id in its connected component."""
        return self._grouped(docs).select(
            F.col("id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            F.col("first.id").alias("component_id"),
        )

    def one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one full row per group, keeping the smallest id. Null ids sort last."""
        matched_by_key = (
            self._grouped(docs).where(F.col("linked")).groupBy("id", "text_key")
        )
        keep_flags = matched_by_key.agg(
            F.bool_or(F.col("node") == F.col("first.node")).alias("stays"),
            F.count("*").alias("rows"),
        )
        keep_flags = keep_flags.where(~F.col("stays") | (F.col("rows") > 1)).drop(
            "rows"
        )
        keep_flags = materialize(
            keep_flags, new_output_path(docs.sparkSession, "near-duplicates")
        )
        join_keys = F.col(self.id_column).alias("id"), F.xxhash64(
            self.text_column
        ).alias("text_key")
        flagged = join_lookup(
            docs.select(*join_keys, row_struct(docs)),
            keep_flags,
            ["id", "text_key"],
            "id",
        )
        deduped = flagged.where(F.col("stays").isNull())
        if not keep_flags.where(F.col("stays")).isEmpty():
            deduped = deduped.union(
                first_per_group(
                    flagged.where(F.col("stays")),
                    ["id", "text_key"],
                    [F.to_json("row")],
                )
            )
        return deduped.select("row.*")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and a membership table that maps documents to sets.

        Pairs are (a, b, similarity), where a and b are set numbers and a < b. The membership table has one row per
        input row, with its id, `n_shingles` and `set_number`.
        """
        output_path = new_output_path(docs.sparkSession, "jaccard-pairs")
        with scratch_folder(docs.sparkSession) as scratch_dir:
            search = self._search(docs, scratch_dir)
            matches = search.verified(
                search.across_components(
                    search.postings.withColumn("component", F.col("node"))
                )
            )
            members = search.profiles.join(search.members, "node", "left").select(
                F.col("id").alias(self.id_column),
                F.col("size").alias("n_shingles"),
                F.coalesce("representative", "node").alias("set_number"),
            )
            matches = matches.select(
                F.least("a", "b").alias("a"),
                F.greatest("a", "b").alias("b"),
                "similarity",
            )
            return materialize(matches, output_path), materialize(members, output_path)

    def _search(self, docs: DataFrame, scratch_dir: str) -> "_Search":
        threshold = Fraction(str(self.threshold)).limit_denominator(10**6)
        profiles = build_document_profiles(
            docs, self.id_column, self.text_column, self.width, threshold, self.orders
        )
        return _Search(
            materialize(profiles, scratch_dir), threshold, self.orders, scratch_dir
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, text_key, size, node and `linked` flag, plus its group's `first` id and node."""
        with scratch_folder(docs.sparkSession) as scratch_dir:
            search = self._search(docs, scratch_dir)
            nodes = search.profiles.select("id", "text_key", "size", "node").join(
                search.components(), "node", "left"
            )
            nodes = nodes.withColumns(
                {
                    "linked": F.isnotnull("component"),
                    "component": F.coalesce("component", "node"),
                }
            )
            sort_key = F.struct(F.col("id").isNull().alias("last"), "id", "node")
            grouped = with_group_minimum(
                materialize(nodes, scratch_dir), "component", "first", sort_key, "node"
            )
            return materialize(
                grouped, new_output_path(docs.sparkSession, "jaccard-groups")
            )


class _Search:
    """Inverted index over the distinct shingle sets, with candidate pair generation and verification."""

    def __init__(
        self,
        profiles: DataFrame,
        threshold: Fraction,
        num_orderings: int,
        scratch_dir: str,
    ):
        self.profiles = profiles
        self._sets = profiles.where(F.col("set_key").isNotNull())
        self._part, self._whole = threshold.as_integer_ratio()
        self._orders = num_orderings
        self._scratch = scratch_dir
        members = with_group_minimum(
            self._sets.select("node", "set_key"),
            "set_key",
            "representative",
            "node",
            "node",
        )
        self.members = materialize(members.drop("set_key"), scratch_dir)
        self._hot_shingles = HotKeys(
            self._sets.select(F.explode("prefix").alias("shingle")), ["shingle"]
        )
        self.postings = materialize(self._inverted_index(), scratch_dir)

    def _inverted_index(self) -> DataFrame:
        """Build (shingle, node, size, reach, centrality) postings for prefix shingles found in multiple sets.

        `reach` is the maximum size of a matching set, assuming this is the first shingle the two sets share. Among
        shingles with identical posting lists, only the earliest can be that first shingle, so the rest are dropped.
        """
        sets = self._sets.select(
            "node", "size", "centrality", F.size("shared").alias("shared"), "prefix"
        )
        sets = sets.join(
            self.members.where(F.col("node") == F.col("representative")),
            "node",
            "left_semi",
        )
        max_overlap = (F.col("shared") - F.col("place")).cast("long")
        max_match_size = F.floor(
            max_overlap * (self._part + self._whole) / self._part
        ) - F.col("size")
        postings = sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
        postings = postings.select(
            "shingle", "node", "size", max_match_size.alias("reach"), "centrality"
        )
        digest = F.bit_xor(F.xxhash64("node"))
        fingerprint = F.struct(
            F.count("*").alias("sets"),
            F.min("node").alias("first"),
            digest.alias("digest"),
        )
        posting_lists = postings.groupBy("shingle").agg(
            fingerprint.alias("listed"), F.sum("reach").alias("reach")
        )
        index_shingles = (
            posting_lists.where(F.col("listed.sets") > 1)
            .groupBy("listed")
            .agg(F.max_by("shingle", "reach").alias("shingle"))
        )
        return self._hot_shingles.join(
            postings, index_shingles.select("shingle"), "node", "left_semi"
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return (a, b, similarity) for the pairs that pass the secondary prefix filters and meet the threshold."""

        def select_side(side: str, *columns: str) -> DataFrame:
            return self._sets.select(
                F.col("node").alias(side),
                *(F.col(column).alias(f"{side}_{column}") for column in columns),
            )

        pairs = materialize(pairs.select("a", "b").distinct(), self._scratch)
        hot_keys_a = HotKeys(pairs, ["a"])
        hot_keys_b = HotKeys(pairs, ["b"])
        pairs = hot_keys_a.join(pairs, select_side("a", "other_prefixes"), "b", "inner")
        pairs = hot_keys_b.join(pairs, select_side("b", "other_prefixes"), "a", "inner")
        overlaps = F.zip_with(
            "a_other_prefixes", "b_other_prefixes", lambda a, b: F.arrays_overlap(a, b)
        )
        pairs = pairs.where(F.forall(overlaps, lambda overlap: overlap)).select(
            "a", "b"
        )
        pairs = hot_keys_b.join(pairs, select_side("b", "size", "shared"), "a", "inner")
        pairs = hot_keys_a.join(pairs, select_side("a", "size", "shared"), "b", "inner")
        intersection = F.size(F.array_intersect("a_shared", "b_shared")).cast("long")
        sizes = F.struct(
            intersection.alias("common"),
            (F.col("a_size") + F.col("b_size")).alias("both"),
        )
        pairs = pairs.select("a", "b", F.inline(F.array(sizes)))
        intersection_size = F.col("common")
        union_size = F.col("both") - F.col("common")
        matches = pairs.where(
            intersection_size * self._whole >= union_size * self._part
        )
        return matches.select(
            "a", "b", (intersection_size / union_size).alias("similarity")
        )

    def components(self) -> DataFrame:
        """Return (node, component) for every node that has a match.

        Each pivot pass compares every posting with one pivot set from its posting list, starting with the most
        central. This merges large groups at linear cost. Candidates still in different components are then verified.
        """
        edges = self.members.where(F.col("node") != F.col("representative")).select(
            F.col("representative").alias("a"), F.col("node").alias("b")
        )
        postings = self.postings.withColumn("component", F.col("node"))
        residual_work = float("inf")
        work_limit = _RESIDUAL_WORK_FACTOR * postings.count()
        for iteration in count():
            pivot_score = (
                F.xxhash64(F.lit(iteration), "node")
                if iteration
                else F.col("centrality")
            )
            new_edges = materialize(
                self.verified(self._with_pivots(postings, pivot_score)), self._scratch
            )
            components = connected_components(edges.union(new_edges.select("a", "b")))
            edges = components.toDF("a", "b")
            postings = self.postings.join(components, "node", "left")
            postings = materialize(
                postings.withColumn("component", F.coalesce("component", "node")),
                self._scratch,
            )
            previous_work = residual_work
            residual_work = _estimate_residual_work(postings)
            if residual_work <= work_limit or residual_work > 0.75 * previous_work:
                break
        if (
            residual_work
            and not (
                new_edges := materialize(
                    self.verified(self.across_components(postings)), self._scratch
                )
            ).isEmpty()
        ):
            return connected_components(edges.union(new_edges.select("a", "b")))
        return components

    def across_components(self, postings: DataFrame) -> DataFrame:
        """Generate all candidate pairs (a, b) from different components, where a is the smaller set.

        The smaller set of a matching pair always has `reach` >= `size`. Each posting is first checked against the size
        bounds of every other component in its posting list, then joined only to the members of components that pass.
        """
        unshared_count = (F.col("size") - F.size("shared")).alias("unshared")
        postings = postings.join(
            self._sets.select("node", "sketch", unshared_count).hint("merge"), "node"
        )
        smaller_side = postings.where(F.col("reach") >= F.col("size")).select(
            "shingle",
            F.col("component").alias("other"),
            F.col("node").alias("a"),
            *(
                F.col(name).alias(f"a_{name}")
                for name in ("size", "reach", "sketch", "unshared")
            ),
        )
        size_bounds = smaller_side.groupBy("shingle", "other").agg(
            F.min("a_size").alias("least"), F.max("a_reach").alias("most")
        )
        probes = self._hot_shingles.join(postings, size_bounds, "node", "inner")
        probes = probes.where(
            (F.col("other") != F.col("component"))
            & (F.col("least") <= F.least("size", "reach"))
            & (F.col("size") <= F.col("most"))
        )
        pairs = self._hot_shingles.join(
            smaller_side, probes, "a", "inner", also_on=["other"]
        )
        b_size, a_size = F.col("size"), F.col("a_size")
        a_is_smaller = (a_size < b_size) | (
            (a_size == b_size) & (F.col("a") < F.col("node"))
        )
        pairs = pairs.where(
            (a_size <= F.col("reach")) & (b_size <= F.col("a_reach")) & a_is_smaller
        )
        return pairs.where(self._sketches_allow()).select("a", F.col("node").alias("b"))

    def _sketches_allow(self) -> Column:
        """Build the bitmap filter predicate for candidate pairs.

        Prefixes that share a shingle also share its bit, and the Hamming distance between two parity bitmaps is a
        lower bound on the size of the sets' symmetric difference.
        """
        num_words = _PARITY_WORDS + (self._orders - 1) * _PREFIX_WORDS
        word_pairs = [
            (F.get("a_sketch", index), F.get("sketch", index))
            for index in range(num_words)
        ]
        prefix_overlaps = (
            reduce(
                or_,
                (
                    a.bitwiseAND(b) != 0
                    for a, b in word_pairs[start : start + _PREFIX_WORDS]
                ),
            )
            for start in range(_PARITY_WORDS, num_words, _PREFIX_WORDS)
        )
        hamming_distance = sum(
            F.bit_count(a.bitwiseXOR(b)) for a, b in word_pairs[:_PARITY_WORDS]
        )
        min_difference = hamming_distance + F.col("a_unshared") + F.col("unshared")
        total_size = F.col("a_size") + F.col("size")
        return reduce(
            and_,
            prefix_overlaps,
            min_difference * (self._whole + self._part)
            <= total_size * (self._whole - self._part),
        )

    def _with_pivots(self, postings: DataFrame, pivot_score: Column) -> DataFrame:
        """Pair the highest-scoring set in each posting list with the sets in that list that could match it."""
        pivot = F.max(
            F.struct(pivot_score.alias("merit"), "node", "size", "reach", "component")
        ).alias("pivot")
        pivots = (
            postings.where(F.col("reach") >= F.col("size"))
            .groupBy("shingle")
            .agg(pivot)
        )
        candidates = self._hot_shingles.join(postings, pivots, "node", "inner")
        candidates = candidates.where(
            (F.col("pivot.component") != F.col("component"))
            & (F.col("pivot.size") <= F.col("reach"))
            & (F.col("size") <= F.col("pivot.reach"))
        )
        return candidates.select(
            F.col("pivot.node").alias("a"), F.col("node").alias("b")
        )


def _estimate_residual_work(postings: DataFrame) -> float:
    """Return an upper bound on the number of comparisons between postings and other components in their lists."""
    component_counts = postings.groupBy("shingle", "component").agg(
        F.count("*").cast("double").alias("sets"),
        F.max((F.col("reach") >= F.col("size")).cast("int")).alias("indexed"),
    )
    comparison_counts = component_counts.groupBy("shingle").agg(
        (
            F.sum("sets") * F.sum("indexed") - F.sum(F.col("sets") * F.col("indexed"))
        ).alias("meetings")
    )
    return comparison_counts.agg(F.sum("meetings")).first()[0] or 0


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard index of at least 0.85."""
    docs = spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))
    return JaccardJoin(width=4, threshold=0.85).groups(
        ensure_parallelism(docs, "doc_id")
    )


# Equivalent DuckDB query. Expects views named after the tables.
JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM intersections JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
