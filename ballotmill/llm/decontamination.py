"""Benchmark decontamination: find and remove benchmark passages in training texts with a generalised suffix automaton.

The automaton (Blumer et al., 1987) accepts exactly the word sequences that occur in some benchmark item. Streaming a
document through it gives, at each word, the longest match with an item that ends at that word. Matches that reach the
minimum length, or cover enough of their item, are merged into spans.

Documents are scanned map-side. A benchmark that is too large for one automaton is sharded, and the automata are built
in separate tasks; the corpus is then scanned once per shard, and only the matches are shuffled.
"""

import math
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ballotmill.llm.blocks import (
    TokenizedBlock,
    split_batches,
    sizes_to_offsets,
    sanitize_text,
)
from ballotmill.llm.skew import join_lookup
from ballotmill.llm.staging import materialize, row_struct
from ballotmill.operators.grouping import first_per_group
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import new_output_path, scratch_folder

WORD_CHARS = string.ascii_lowercase + string.digits

# Bytes of benchmark items per shard. The automaton needs about 10x this much memory, and 100x during construction.
SHARD_BYTES = 4 << 20

_ROOT, _NONE = 0, -1
_WORD_BITS = 32

# Automaton construction for one shard.
#
# A *window* is an n-gram of an item with the minimum length that qualifies as a match. Each belongs to exactly one
# state. The windows that end at a document position are those of the current state and of the states reachable
# through its suffix links. They are stored as a linked list, from longest to shortest.

_AUTOMATON_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "vocabulary": pa.list_(pa.string()),
        "move_keys": pa.list_(pa.int64()),
        **dict.fromkeys(
            ("move_targets", "first_moves", "links", "lengths"), pa.list_(pa.int32())
        ),
        **dict.fromkeys(
            ("first_windows", "next_windows", "window_sizes", "short_endings"),
            pa.list_(pa.int32()),
        ),
        "window_items": pa.list_(pa.list_(pa.int32())),
        "items": pa.list_(pa.string()),
    }
)


class _SuffixAutomatonBuilder:
    """Builds an automaton, storing each state's transitions (`moves`), suffix link and longest sequence length."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [_NONE], [0]

    def add(self, words: Iterable[int]) -> None:
        reduce(self._extended, words, _ROOT)

    def window_states(self, words: list[int], size: int) -> Iterator[int]:
        """Yield the state of every `size`-word window of an item. Call only after all items have been added."""
        state = _ROOT
        for position, word in enumerate(words, start=1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= size:
                state = self.links[state]
            if position >= size:
                yield state

    def _extended(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._solid_target(last, word)
        state = self._new_state({}, _ROOT, self.lengths[last] + 1)
        while last != _NONE and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.links[last]
        if last != _NONE:
            self.links[state] = self._solid_target(last, word)
        return state

    def _solid_target(self, source: int, word: int) -> int:
        """Return the state whose longest sequence is the source's plus `word`, cloning the target if it is longer."""
        target = self.moves[source][word]
        if self.lengths[target] == self.lengths[source] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.lengths[source] + 1
        )
        self.links[target] = clone
        while source != _NONE and self.moves[source][word] == target:
            self.moves[source][word] = clone
            source = self.links[source]
        return clone

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1


def _build_automaton(
    items: pa.Table, min_words: int, min_coverage: Fraction
) -> pa.Table:
    """Build the automaton for one shard's (shard, item, text) rows and serialise it as a single row of flat arrays."""
    tokens = TokenizedBlock(items["text"].combine_chunks(), WORD_CHARS)
    encoded = tokens.words.dictionary_encode()
    word_ids = encoded.indices.to_numpy().tolist()
    item_words = [word_ids[start:end] for start, end in pairwise(tokens.bounds)]
    builder = _SuffixAutomatonBuilder()
    for words in item_words:
        builder.add(words)

    windows = defaultdict(lambda: defaultdict(set))
    short_endings = set()
    for item_idx, words in enumerate(item_words):
        size = min(min_words, math.ceil(min_coverage * len(words)))
        short_endings.update(words[size - 1 :] if size < min_words else ())
        for state in builder.window_states(words, size):
            windows[state][size].add(item_idx)

    first_windows = [_NONE] * len(builder.links)
    next_windows = []
    window_sizes = []
    window_items = []
    for state in sorted(range(1, len(builder.links)), key=builder.lengths.__getitem__):
        first_windows[state] = first_windows[builder.links[state]]
        for size, item_indices in sorted(windows.pop(state, {}).items()):
            next_windows.append(first_windows[state])
            first_windows[state] = len(window_sizes)
            window_sizes.append(size)
            window_items.append(sorted(item_indices))

    automaton = {
        "shard": items["shard"][0].as_py(),
        "vocabulary": encoded.dictionary.to_pylist(),
        "move_keys": [
            state << _WORD_BITS | word
            for state, edges in enumerate(builder.moves)
            for word in sorted(edges)
        ],
        "move_targets": [
            edges[word] for edges in builder.moves for word in sorted(edges)
        ],
        "first_moves": sizes_to_offsets(list(map(len, builder.moves))).tolist(),
        "links": builder.links,
        "lengths": builder.lengths,
        "first_windows": first_windows,
        "next_windows": next_windows,
        "window_sizes": window_sizes,
        "short_endings": sorted(short_endings),
        "window_items": window_items,
        "items": items["item"].to_pylist(),
    }
    return pa.Table.from_pylist([automaton], _AUTOMATON_SCHEMA)


# Scanning blocks of documents with an automaton.

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "words", "start", "end"), pa.int64())
)
_FINDING_TYPE = pa.struct(
    {
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
        "longest_match": pa.int64(),
        "remainder": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "found": _FINDING_TYPE})


@dataclass
class _DocumentMatches:
    """The benchmark matches of one document. `runs` are [start, end) word ranges and may overlap."""

    runs: list[list[int]] = field(default_factory=list)
    items: set[str] = field(default_factory=set)
    longest_match: int = 0

    def add(self, start: int, end: int, match_len: int) -> None:
        if self.runs and self.runs[-1][0] <= start <= self.runs[-1][1]:
            self.runs[-1][1] = max(self.runs[-1][1], end)
        else:
            self.runs.append([start, end])
        self.longest_match = max(self.longest_match, match_len)

    def finding(self, tokens: TokenizedBlock, doc_idx: int) -> dict:
        """Return the merged spans, with word and code point offsets, and the text with those spans removed."""
        merged = _DocumentMatches()
        word_offset = tokens.bounds[doc_idx]
        for start, end in sorted(self.runs):
            merged.add(start, end, 0)
        byte_ranges = (
            (tokens.starts[word_offset + start], tokens.ends[word_offset + end - 1])
            for start, end in merged.runs
        )
        boundaries = [
            tokens.text_starts[doc_idx],
            *chain.from_iterable(byte_ranges),
            tokens.text_starts[doc_idx + 1],
        ]
        segments = [
            tokens.data[start:end].decode() for start, end in pairwise(boundaries)
        ]
        offsets = sizes_to_offsets(list(map(len, segments))).tolist()
        spans = [
            (start, end - start, *char_range)
            for (start, end), *char_range in zip(
                merged.runs, offsets[1::2], offsets[2::2]
            )
        ]
        result = {
            "spans": spans,
            "items": sorted(self.items),
            "longest_match": self.longest_match,
        }
        return result | {"remainder": "".join(segments[::2])}


class _SuffixAutomaton:
    """A serialised automaton, read in place from the arrays of its Arrow row."""

    def __init__(self, row: pa.Table, min_words: int):
        arrays = {name: row[name][0].values for name in _AUTOMATON_SCHEMA.names[1:]}
        self._min_words = min_words
        self._vocabulary = arrays.pop("vocabulary").cast(pa.large_string())
        self._items = arrays.pop("items")
        self._window_items = arrays.pop("window_items")
        self._numbers = {name: values.to_numpy() for name, values in arrays.items()}

    def scan(self, texts: pa.Array, prior_findings: pa.Array) -> pa.StructArray:
        """Return each text's word count and matches, merged with the `prior_findings` from other shards."""
        tokens = TokenizedBlock(texts, WORD_CHARS)
        matches = defaultdict(_DocumentMatches)
        windows = defaultdict(set)
        words = pc.index_in(tokens.words, self._vocabulary).fill_null(_NONE).to_numpy()
        sizes = memoryview(self._numbers["window_sizes"])
        for start, end in self._stretches(words, tokens.bounds):
            doc_idx = int(np.searchsorted(tokens.bounds, start, "right")) - 1
            offset = start - int(tokens.bounds[doc_idx])
            for position, match_len, window in self._stream(words[start:end].tolist()):
                matches[doc_idx].add(
                    offset + position - sizes[window], offset + position, match_len
                )
                windows[doc_idx].add(window)
        for doc_idx, doc_windows in windows.items():
            matches[doc_idx].items.update(self._items_of(doc_windows))
        for doc_idx in np.flatnonzero(prior_findings.is_valid()).tolist():
            for finding in prior_findings[doc_idx].as_py():
                matches[doc_idx].items.update(finding["items"])
                for span in finding["spans"]:
                    matches[doc_idx].add(
                        span["first_word"],
                        span["first_word"] + span["words"],
                        finding["longest_match"],
                    )
        findings = [
            matches[doc_idx].finding(tokens, doc_idx) if doc_idx in matches else None
            for doc_idx in range(len(texts))
        ]
        return pa.StructArray.from_arrays(
            [np.diff(tokens.bounds), pa.array(findings, _FINDING_TYPE)],
            fields=list(_SCAN_RESULT_TYPE),
        )

    def _stretches(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Return the candidate word ranges that may contain a window.

        A match cannot span a bigram that occurs in no item. This prefilter vectorises the automaton's first two
        transitions over all words, which leaves very little of a typical text to be scanned word by word.
        """
        keys = self._numbers["move_keys"]
        targets = self._numbers["move_targets"]
        in_vocab = np.flatnonzero((words[:-1] != _NONE) & (words[1:] != _NONE))
        # The root has a transition for every word, so its transitions come first and are indexed by word id.
        bigram_keys = (
            targets[words[in_vocab]].astype(np.int64) << _WORD_BITS
            | words[in_vocab + 1]
        )
        is_boundary = np.ones(len(words) + 1, bool)
        is_boundary[in_vocab + 1] = (
            keys.take(np.searchsorted(keys, bigram_keys), mode="clip") != bigram_keys
        )
        is_boundary[bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        short_ending_counts = sizes_to_offsets(
            np.isin(words, self._numbers["short_endings"])
        )
        is_candidate = (np.diff(boundaries) >= self._min_words) | (
            np.diff(short_ending_counts[boundaries]) > 0
        )
        return zip(
            boundaries[:-1][is_candidate].tolist(),
            boundaries[1:][is_candidate].tolist(),
        )

    def _stream(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (words consumed, longest match length, longest window) at each position where a window ends."""
        names = "move_keys move_targets first_moves links lengths first_windows next_windows window_sizes".split()
        (
            keys,
            targets,
            transition_offsets,
            links,
            lengths,
            first_windows,
            next_windows,
            sizes,
        ) = (memoryview(self._numbers[name]) for name in names)
        state, match_len = _ROOT, 0
        for position, word in enumerate(words, start=1):
            while True:
                key = state << _WORD_BITS | word
                end = transition_offsets[state + 1]
                transition = bisect_left(keys, key, transition_offsets[state], end)
                if transition < end and keys[transition] == key:
                    state = targets[transition]
                    match_len = match_len + 1
                    break
                if state == _ROOT:
                    break
                state = links[state]
                match_len = lengths[state]
            window = first_windows[state]
            while window != _NONE and sizes[window] > match_len:
                window = next_windows[window]
            if window != _NONE:
                yield position, match_len, window

    def _items_of(self, longest_windows: set[int]) -> list[str]:
        """Return the ids of the items that have one of these windows, or a shorter window that is a suffix of one."""
        visited = set()
        next_windows = memoryview(self._numbers["next_windows"])
        for window in longest_windows:
            while window != _NONE and window not in visited:
                visited.add(window)
                window = next_windows[window]
        return self._items.take(
            self._window_items.take(list(visited)).flatten().unique()
        ).to_pylist()


@dataclass(frozen=True)
class Decontaminator:
    """Finds the word sequences that documents share with benchmark items.

    A sequence is a match if it has at least `min_words` words or covers at least `min_coverage` of an item's words;
    by default, a shorter item must therefore occur in full. Only A to Z are lower-cased. A word is a run of ASCII
    letters, ASCII digits and non-ASCII characters.

    A null text has no words, and an item without words matches nothing. Item ids are compared as strings, with null
    treated as empty, and benchmark rows that share an id count as one item. Each document row is evaluated
    independently, even if its id is null or duplicated. Texts are never truncated, and scanning one takes about 20x
    its size in memory. Other columns are ignored or passed through. An empty benchmark leaves all documents clean,
    and empty input gives empty output.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    id_column: str = "doc_id"
    text_column: str = "text"
    item_id_column: str = "item_id"
    item_text_column: str = "text"
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and min_coverage above 0 and at most 1"
            )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per input row: its id, `n_words`, `n_hit` (words inside `spans`) and the sorted `items` ids.

        Each span has a zero-based `first_word`, a length in `words`, and `start` and `end` offsets in code points.
        `longest_match` is the length in words of the longest match with a single item, or 0 if there is none.
        """
        scanned_df = self._scanned(
            docs.select(F.col(self.id_column).alias("id"), self._text()), benchmark
        )
        return scanned_df.select(
            F.col("id").alias(self.id_column),
            "n_words",
            "n_hit",
            F.coalesce("found.spans", F.array()).alias("spans"),
            F.coalesce("found.items", F.array()).alias("items"),
            F.coalesce("found.longest_match", F.lit(0)).alias("longest_match"),
        )

    def cleaned(
        self, docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.5
    ) -> DataFrame:
        """Remove matched spans from each text, and drop rows whose fraction of matched words exceeds `max_hit_share`.

        All columns and all text outside the spans are preserved, so a text without spans (including null) is unchanged.
        """
        scanned_df = self._scanned(
            docs.select(row_struct(docs), self._text()), benchmark
        )
        columns = {name: F.col("row")[name] for name in docs.columns}
        columns[self.text_column] = F.coalesce(
            "found.remainder", columns[self.text_column]
        )
        filtered_df = scanned_df.where(
            F.col("n_hit") <= max_hit_share * F.col("n_words")
        )
        return filtered_df.select(
            *(value.alias(name) for name, value in columns.items())
        )

    def _text(self) -> Column:
        return sanitize_text(self.text_column).alias("text")

    def _scanned(self, df: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add the `n_words`, `n_hit` and `found` columns. `found` is null for a text without matches."""
        spark = df.sparkSession
        no_findings = F.lit(None).cast(from_arrow_type(pa.list_(_FINDING_TYPE)))
        with scratch_folder(spark) as scratch_dir:
            automata = self._automata(benchmark, scratch_dir)
            first_automaton = next(automata)
            keyed_df = df.withColumn("digest", F.sha2("text", 256))

            def scan_shard(automaton: pa.Table) -> DataFrame:
                finding = (
                    self._scan(automaton, no_findings)["found"]
                    .dropFields("remainder")
                    .alias("found")
                )
                matched_df = keyed_df.select("digest", finding).where(
                    F.isnotnull("found")
                )
                return materialize(
                    first_per_group(matched_df, ["digest"], ["found.longest_match"]),
                    scratch_dir,
                )

            if other_shard_dfs := list(map(scan_shard, automata)):
                by_digest = reduce(DataFrame.union, other_shard_dfs).groupBy("digest")
                prior_df = materialize(
                    by_digest.agg(F.collect_list("found").alias("earlier")),
                    new_output_path(spark, "findings"),
                )
                df = join_lookup(
                    keyed_df, prior_df, ["digest"], F.to_json(F.struct(df.columns[0]))
                )
        scan_result = self._scan(
            first_automaton, F.col("earlier") if other_shard_dfs else no_findings
        )
        n_hit = F.aggregate(
            "found.spans", F.lit(0).cast("long"), lambda acc, span: acc + span.words
        )
        df = df.withColumn("scanned", scan_result).select("*", "scanned.*")
        return df.withColumn("n_hit", F.coalesce(n_hit, F.lit(0)))

    def _automata(self, benchmark: DataFrame, scratch_dir: str) -> Iterator[pa.Table]:
        """Build one automaton per shard and collect them lazily. The items' total size sets the shard count (>= 1)."""
        item_id = F.coalesce(
            F.col(self.item_id_column).cast("string"), F.lit("")
        ).alias("item")
        items_df = benchmark.select(
            item_id, sanitize_text(self.item_text_column).alias("text")
        ).distinct()
        total_bytes = (
            items_df.agg(
                F.sum(F.octet_length("item") + F.octet_length("text"))
            ).first()[0]
            or 0
        )
        num_shards = total_bytes // self.shard_bytes + 1
        min_words = self.min_words
        coverage = Fraction(str(self.min_coverage))

        def build(shard: pa.Table) -> pa.Table:
            return _build_automaton(shard, min_words, coverage)

        # Add an empty item to each shard: it matches nothing, but ensures that empty shards also get an automaton.
        placeholders_df = benchmark.sparkSession.range(
            num_shards, numPartitions=1
        ).select(F.lit(""), F.lit(""), "id")
        items_df = items_df.withColumn(
            "shard", F.pmod(F.xxhash64("item", "text"), F.lit(num_shards))
        ).union(placeholders_df)
        automata_df = materialize(
            items_df.groupBy("shard").applyInArrow(
                build, from_arrow_schema(_AUTOMATON_SCHEMA)
            ),
            scratch_dir,
        )
        return (
            automata_df.where(F.col("shard") == shard).toArrow()
            for shard in range(num_shards)
        )

    def _scan(self, automaton: pa.Table, prior_findings: Column) -> Column:
        min_words = self.min_words

        @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
        def benchmark_overlap(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            scanner = _SuffixAutomaton(automaton, min_words)
            for block in split_batches(
                (
                    pa.record_batch(list(arrays), ["text", "earlier"])
                    for arrays in batches
                ),
                "text",
            ):
                yield scanner.scan(block["text"], block["earlier"])

        # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
        return benchmark_overlap.asNondeterministic()(F.col("text"), prior_findings)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram matches with benchmark items, and hash the ids of the matched items."""
    docs = ensure_parallelism(
        spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet")), "doc_id"
    )
    benchmark = spark.read.parquet(escape_glob(f"{data_dir}/benchmark.parquet"))
    return (
        Decontaminator(min_words=10)
        .overlaps(docs, benchmark)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


# Equivalent DuckDB query. Expects views named after the tables.
BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE item IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT text_no, doc_id, item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT *, row_number() OVER () AS text_no FROM worded)
    )
), runs AS (
    SELECT doc_id, item, place, size, array_to_string(ahead[:size], ' ') AS run
    FROM placed JOIN sizes ON place + size <= n_words
    WHERE item IS NULL OR size = least(n_words, 10)
), hits AS (
    SELECT d.doc_id, b.item, unnest(range(d.place, d.place + d.size)) AS place
    FROM runs d JOIN runs b USING (run) WHERE d.item IS NULL AND b.item IS NOT NULL
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hits.item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE worded.item IS NULL GROUP BY doc_id
"""
