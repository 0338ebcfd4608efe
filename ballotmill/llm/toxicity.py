"""Toxicity scoring with a learned lexicon, fuzzy term matching and context weighting."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ballotmill.llm.blocks import (
    Batches,
    CodePointBuffer,
    split_batches,
    to_python_strings,
    sanitize_text,
)
from ballotmill.llm.staging import materialize, row_struct
from ballotmill.operators.grouping import first_per_group
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import scratch_folder

# Fuzzy matching: a Levenshtein automaton intersected with a trie of the lexicon.
#
# Each state of the product automaton is the set of trie nodes reachable from the input so far, each with its minimum
# edit distance. States and transitions are built lazily and cached (Schulz and Mihov, 2002), so matching costs one
# table lookup per character regardless of lexicon size, and most words are rejected within a few characters.

# Leetspeak substitutions (characters that look or sound like a letter) and a wildcard that matches any letter.
# Neither counts towards the edit distance.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
LEET_SUBSTITUTIONS |= {"k": "c", "l": "i", "v": "u", "z": "s"}
WILDCARD = "*"

# A match with a different first letter is usually an unrelated word, so it is down-weighted by this factor.
INITIAL_MISMATCH_WEIGHT = 0.05

_STRETCHED = re.compile(r"(.)\1\1+")
_DOUBLED = re.compile(r"(.)\1+")


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short words are too similar to each other to allow any edits."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


def match_strength(word: str, term: str) -> float:
    """Return the weight of a match, reduced if the word's first character does not match the term's."""
    return (
        1.0
        if term[0] in word[0] + LEET_SUBSTITUTIONS.get(word[0], "")
        else INITIAL_MISMATCH_WEIGHT
    )


@dataclass(eq=False)
class _Node:
    """A trie node. `slack` is the largest edit distance allowed by any term with this prefix.

    `swaps` holds transposition edges. Each leads to an intermediate (`halfway`) node that accepts only the skipped letter.
    """

    children: dict[str, "_Node"] = field(default_factory=dict)
    swaps: dict[str, "_Node"] = field(default_factory=dict)
    slack: int = 0
    term: str | None = None
    halfway: bool = False

    def add(self, term: str) -> None:
        path, max_edits = [self], max_edit_distance(term)
        self.slack = max(self.slack, max_edits)
        for char in term:
            path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].slack = max(path[-1].slack, max_edits)
        path[-1].term = term
        for i in range(len(term) - 1):
            swap_node = path[i].swaps.setdefault(term[i + 1], _Node(halfway=True))
            swap_node.children[term[i]] = path[i + 2]
            swap_node.slack = max(swap_node.slack, max_edits)

    def allows_more_than(self, edits: int) -> bool:
        return edits < self.slack and not self.halfway


@dataclass(eq=False)
class _State:
    """An automaton state. `term` is the closest term matching the input so far, if any."""

    edits: dict[_Node, int]
    term: str | None
    following: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """Matches lowercase words to terms within `max_edit_distance`.

    An edit is an insertion, deletion, substitution or transposition of adjacent letters.
    """

    def __init__(self, terms: Iterable[str]):
        root, self._letters = _Node(), set()
        for term in terms:
            root.add(term)
            self._letters.update(term)
        self._states: dict[frozenset, _State] = {}
        self._start, self._dead = self._state([(root, 0)]), self._state([])

    def match(self, word: str) -> str | None:
        """Return the closest term by edit distance, breaking ties alphabetically, or None if no term matches.

        An unmatched word is retried with each run of three or more letters collapsed to one, then to two,
        and finally with doubled letters collapsed to one as well.
        """
        if (term := self._closest(word)) or not _DOUBLED.search(word):
            return term
        if _STRETCHED.search(word):
            term = self._closest(_STRETCHED.sub(r"\1", word)) or self._closest(
                _STRETCHED.sub(r"\1\1", word)
            )
        return term or self._closest(_DOUBLED.sub(r"\1", word))

    def _closest(self, word: str) -> str | None:
        state, dead_state = self._start, self._dead
        for char in word:
            state = state.following.get(char) or self._step(state, char)
            if state is dead_state:
                return None
        return state.term

    def _step(self, state: _State, char: str) -> _State:
        """Compute and cache the transition on `char` as a match, insertion, substitution or transposition."""
        reachable = []
        variants = (
            self._letters
            if char == WILDCARD
            else char + LEET_SUBSTITUTIONS.get(char, "")
        )
        for node, edits in state.edits.items():
            reachable += [
                (node.children[variant], edits)
                for variant in variants
                if variant in node.children
            ]
            if node.allows_more_than(edits):
                swap_nodes = [
                    node.swaps[variant] for variant in variants if variant in node.swaps
                ]
                reachable += [
                    (next_node, edits + 1)
                    for next_node in (node, *node.children.values(), *swap_nodes)
                ]
        state.following[char] = self._state(reachable)
        return state.following[char]

    def _state(self, reachable: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for these nodes and all nodes reachable from them by deletions."""
        min_edits: dict[_Node, int] = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, node.slack + 1):
                min_edits[node] = edits
                if node.allows_more_than(edits):
                    reachable += [
                        (child, edits + 1) for child in node.children.values()
                    ]
        key = frozenset(min_edits.items())
        if key not in self._states:
            matches = [
                (edits, n.term)
                for n, edits in min_edits.items()
                if n.term and edits <= max_edit_distance(n.term)
            ]
            self._states[key] = _State(min_edits, min(matches)[1] if matches else None)
        return self._states[key]


# Tokenization and classification of the context window around a word.

WINDOW_CHARACTERS = 120
WINDOW_WORDS = 5

# Default weight of a term in each context type, used as the prior when fitting on labelled documents.
CONTEXT_WEIGHTS = {
    "plain": 1.0,
    "addressed": 1.5,
    "reported": 0.4,
    "quoted": 0.07,
    "cited": 0.02,
}

# Reported-speech markers and second-person words in English, French, German and Spanish.
REPORTING_WORDS = frozenset("""
    said says wrote writes called shouted posted quoted quote reported according word words term slur insult
    dit écrit traité selon mot terme insulte
    sagte schrieb nannte laut wort begriff beleidigung
    dijo escribió llamó según palabra término insulto
""".split())
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself tu toi vous du dich dir tú eres usted".split()
)

# Symbols that replace letters in obfuscated words.
_MASK_CHARS = "@$!*"
_GAP, _LETTER, _MASK = range(3)

_QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)(?:"\S[^"]*"|'\S(?:[^']|'(?=\w))*'|“[^”]*”|‘[^’]*’|„[^“”]*[“”]|«[^»]*»)(?!\w)"""
)
_SENTENCE_END_PATTERN = re.compile(r"[.?!]\s")
_WORD_PATTERN = re.compile(r"\w+")


class WordOccurrences:
    """The lowercased tokens of a block of texts. Occurrence i is `vocabulary[kinds[i]]` in text `owners[i]`."""

    def __init__(self, texts: pa.Array):
        self._characters = characters = CodePointBuffer(
            to_python_strings(pc.utf8_lower(texts))
        )
        in_word = _is_word_character(characters)
        spans, starts = characters.cut(in_word[:-1] != in_word[1:])
        is_word = in_word[starts]
        words = spans.filter(is_word).dictionary_encode()
        self._starts = starts[is_word]
        self.vocabulary: pa.Array = words.dictionary
        self.kinds: np.ndarray = words.indices.to_numpy()
        self.owners = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(self._starts, characters.bounds)),
        )

    def context(self, occurrence: int, length: int) -> str:
        """Return the context type of an occurrence, given the length of its word."""
        doc_idx = self.owners[occurrence]
        start = int(self._starts[occurrence])
        text_start, text_end = self._characters.bounds[doc_idx : doc_idx + 2].tolist()
        text = self._characters.joined
        end = start + length
        before = text[max(start - WINDOW_CHARACTERS, text_start) : start]
        return classify_context(
            before, text[end : min(end + WINDOW_CHARACTERS, text_end)]
        )


def classify_context(before: str, after: str) -> str:
    """Return the `CONTEXT_WEIGHTS` key for a word, given the text before and after it.

    A word is "quoted" inside quotation marks or on a line starting with ">", "reported" if a reporting word is near
    it or its quotation in the same sentence, and "cited" if both apply. Outside quotations, "addressed" takes
    precedence over "reported", so that "I said you are ..." is not down-weighted.
    """
    before = before.rpartition("\n")[2]
    after = after.partition("\n")[0]
    is_quoted = before.startswith(">")
    line = f"{before}x{after}"
    word_offset = len(before)
    for quotation in _QUOTATION_PATTERN.finditer(line):
        if quotation.start() < word_offset < quotation.end():
            is_quoted = True
            before = line[: quotation.start()]
            after = line[quotation.end() :]
    window = _WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(before)[-1])[
        -WINDOW_WORDS:
    ]
    window += _WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(after)[0])[
        :WINDOW_WORDS
    ]
    is_reported = not REPORTING_WORDS.isdisjoint(window)
    if is_quoted:
        return "cited" if is_reported else "quoted"
    return (
        "addressed"
        if not SECOND_PERSON_WORDS.isdisjoint(window)
        else "reported" if is_reported else "plain"
    )


def _classify_character(character: str) -> int:
    return (
        _MASK
        if character in _MASK_CHARS
        else _LETTER if unicodedata.category(character)[0] in "LMN" else _GAP
    )


def _is_word_character(characters: CodePointBuffer) -> np.ndarray:
    """Flag word characters: letters, marks and digits, a mask symbol between two of them, and "$" before one."""
    char_classes = characters.mapped(_classify_character, np.uint8)
    in_word = char_classes == _LETTER
    mask_idx = np.flatnonzero(char_classes[:-1] == _MASK)
    follows_letter = in_word[mask_idx - 1] & ~np.isin(mask_idx, characters.bounds)
    precedes_letter = in_word[mask_idx + 1] & ~np.isin(mask_idx + 1, characters.bounds)
    in_word[mask_idx] = precedes_letter & (
        follows_letter | (characters.codes[mask_idx] == ord("$"))
    )
    return in_word


# Document scoring.
#
# The model is a noisy-OR: each term occurrence is an independent chance that the document is toxic. An occurrence adds
# its spelling weight times its context weight to the document's evidence, and the score is 1 - exp(-evidence).

TOXICITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity model. `terms` maps each lowercase term to its (exact, misspelled) weights.

    `innocent` is an allowlist of words never treated as misspellings, and `base` is every document's baseline evidence.
    Train a model with `fit_toxicity` or construct one directly.
    """

    terms: Mapping[str, tuple[float, float]]
    innocent: frozenset[str] = frozenset()
    contexts: Mapping[str, float] = field(default_factory=CONTEXT_WEIGHTS.copy)
    base: float = 0.001

    def scores(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, a `score` from 0 to 1 and the sorted matched `terms`, without a shuffle.

        The score depends only on the text, which is never truncated. Null or empty text is scored from `base` alone.
        Ids may be null or duplicated, other columns are ignored, and empty input gives empty output.
        """
        scored_df = docs.select(
            F.col(id_column).alias("id"),
            self._judge()(sanitize_text(text_column)).alias("judged"),
        )
        return scored_df.select(F.col("id").alias(id_column), "judged.*")

    def without_toxic(
        self,
        docs: DataFrame,
        threshold: float = TOXICITY_THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows that score below the threshold.

        Null, empty and very long texts are handled as in `scores`. Duplicate rows are all kept or all dropped,
        every column is preserved regardless of its name, and empty input gives empty output.
        """
        scored_df = docs.select(
            row_struct(docs), self._judge()(sanitize_text(text_column)).alias("judged")
        )
        return scored_df.where(F.col("judged.score") < threshold).select("row.*")

    def _judge(self) -> Callable:
        @F.arrow_udf("struct<score: double, terms: array<string>>")
        def score_toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = FuzzyLexicon(self.terms)
            for block in split_batches(
                (pa.record_batch({"text": texts}) for texts in text_batches), "text"
            ):
                yield self._judge_block(block["text"], lexicon)

        return score_toxicity

    def _judge_block(self, texts: pa.Array, lexicon: FuzzyLexicon) -> pa.StructArray:
        evidence = np.full(len(texts), self.base)
        matched_terms = [set() for _ in range(len(texts))]
        for doc_idx, word, term, context in find_terms(
            WordOccurrences(texts), lexicon, self.innocent
        ):
            evidence[doc_idx] += (
                self.terms[term][word != term]
                * match_strength(word, term)
                * self.contexts[context]
            )
            matched_terms[doc_idx].add(term)
        terms = pa.array(map(sorted, matched_terms), pa.list_(pa.string()))
        return pa.StructArray.from_arrays(
            [pa.array(-np.expm1(-evidence)), terms], ["score", "terms"]
        )


def find_terms(
    words: WordOccurrences, lexicon: FuzzyLexicon, innocent: frozenset[str]
) -> Iterator[tuple[int, str, str, str]]:
    """Yield (text index, word, term, context) for each term occurrence. Each distinct word is matched only once."""
    vocabulary = to_python_strings(words.vocabulary)
    terms = list(map(lexicon.match, vocabulary))
    matched_ids = [word_id for word_id, term in enumerate(terms) if term]
    is_hit = np.zeros(len(terms), bool)
    is_hit[
        [
            i
            for i in matched_ids
            if vocabulary[i] == terms[i] or vocabulary[i] not in innocent
        ]
    ] = True
    for occurrence in np.flatnonzero(is_hit[words.kinds]).tolist():
        word_id = words.kinds[occurrence]
        word = vocabulary[word_id]
        yield int(words.owners[occurrence]), word, terms[word_id], words.context(
            occurrence, len(word)
        )


# Model training.
#
# Spark computes each word's document frequency in toxic and clean documents. Words strongly associated with the toxic
# label become candidate terms, and their fuzzy matches that are used in clean documents are allowlisted. Term,
# misspelling and context weights are then fitted by expectation-maximisation (EM), which explains away candidates that
# only co-occur with real terms.

MAX_LABELLED_ROWS = 100_000

# Assumed fraction of toxic documents among those that contain a real term.
_TERM_PRECISION = 0.9
# Expected number of terms in a vocabulary, and the minimum posterior odds for a word to become a candidate.
_EXPECTED_TERMS, _CANDIDATE_ODDS = 50, 0.1
# Odds at which a term is high-confidence. If it is in no clean document, it keeps this weight even if it only ever
# co-occurs with other terms.
_SURE_ODDS, _SURE_WEIGHT = 10_000, 1.5
_MISSPELLING_SHARE = 0.5
_CONTEXT_PRIOR_EVIDENCE = 200
_MIN_WEIGHT = 0.02
_CONVERGENCE_TOLERANCE = 1e-4


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labelled: int = MAX_LABELLED_ROWS,
) -> ToxicityModel:
    """Fit a model on a hash sample of at most `max_labelled` labelled rows, which bounds broadcast and collect sizes.

    There is no cap on the terms and allowlisted words learned from the sample. If duplicate ids would exceed the row
    limit, one text is kept per id. Labels with a null id or value are ignored, and an id with conflicting labels is
    treated as toxic. Duplicate texts count once.
    Unless both classes are present, the model has no terms and scores every text as the fraction of toxic labels.
    """
    labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    labels = _sample_by_hash(
        labels.groupBy("id").agg(F.max("toxic").alias("toxic")), max_labelled
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        labelled_df = docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        labelled_df = labelled_df.join(
            F.broadcast(materialize(labels, scratch_dir)), "id"
        )
        if labelled_df.count() > max_labelled:
            labelled_df = first_per_group(labelled_df, ["id"], [F.xxhash64("text")])
        example_hash = F.xxhash64("text", "toxic").alias("example")
        labelled_df = labelled_df.select(
            sanitize_text("text").alias("text"), "toxic", example_hash
        )

        counts_df = materialize(_count_words_by_label(labelled_df), scratch_dir)
        candidates = _select_candidate_terms(counts_df)
        terms = candidates["word"].to_pylist()
        benign_words = _find_benign_words(counts_df, terms)
        hit_type = "struct<term int, misspelled boolean, context int, times double>"
        schema = f"example long, toxic boolean, hits array<{hit_type}>"
        examples = labelled_df.mapInArrow(
            partial(_build_training_examples, terms, benign_words), schema
        )
        examples = examples.dropDuplicates(["example"]).toArrow().sort_by("example")
    return _fit_weights(examples, candidates, frozenset(benign_words))


def _sample_by_hash(labels: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows by id hash.

    Hashes are uniform, so prefiltering on them leaves only about twice `size` rows for the single-task limit.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    return (
        labels.where(unit_hash < 2 * size / max(labels.count(), 1))
        .orderBy(unit_hash, "id")
        .limit(size)
    )


def _count_words_by_label(labelled_df: DataFrame) -> DataFrame:
    """Count each word's `toxic` and `clean` documents, and its distinct `settings` in toxic documents.

    A setting is the pair of words around a word's first occurrence in a document. Duplicates and near-duplicates
    share settings, so a heavily duplicated toxic document does not make all its rare words look like terms.
    """
    occurrences_df = labelled_df.mapInArrow(
        _extract_word_occurrences, "word string, setting long, toxic long, clean long"
    )
    label_sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    return occurrences_df.groupBy("word").agg(
        *label_sums, F.count_distinct("setting").alias("settings")
    )


def _extract_word_occurrences(batches: Batches) -> Batches:
    for block in split_batches(batches, "text"):
        words = WordOccurrences(block["text"])
        vocabulary = words.vocabulary.cast(pa.string())
        _, first_idx = np.unique(
            words.owners * len(vocabulary) + words.kinds, return_index=True
        )
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[
            words.owners[first_idx]
        ]
        clean_counts = np.bincount(
            words.kinds[first_idx[~is_toxic]], minlength=len(vocabulary)
        )
        clean_word_ids, toxic_idx = np.flatnonzero(clean_counts), first_idx[is_toxic]

        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, to_python_strings(vocabulary))),
            np.uint64,
        ).view(np.int64)
        hashes, doc_idx = np.pad(hashes[words.kinds], 1), np.pad(
            words.owners, 1, constant_values=-1
        )
        prev_hash, next_hash = (
            hashes[toxic_idx + offset]
            * (doc_idx[toxic_idx + offset] == doc_idx[toxic_idx + 1])
            for offset in (0, 2)
        )
        is_toxic_row = np.arange(len(clean_word_ids) + len(toxic_idx)) >= len(
            clean_word_ids
        )
        yield pa.record_batch(
            {
                "word": vocabulary.take(
                    np.append(clean_word_ids, words.kinds[toxic_idx])
                ),
                "setting": pa.array(
                    np.append(clean_word_ids, 3 * prev_hash + next_hash),
                    mask=~is_toxic_row,
                ),
                "toxic": is_toxic_row.astype(np.int64),
                "clean": np.pad(clean_counts[clean_word_ids], (0, len(toxic_idx))),
            }
        )


def _select_candidate_terms(counts_df: DataFrame) -> pa.Table:
    """Return the words strongly associated with the toxic label, with the `log_odds` that each is a term.

    Only high-confidence terms get a significant `floor` weight. Confidence drops if a word's toxic documents are
    near-duplicates of each other.
    """
    toxic_total, clean_total, vocab_size = counts_df.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not toxic_total or not clean_total:
        return (
            counts_df.select(
                "word", F.lit(0.0).alias("log_odds"), F.lit(0.0).alias("floor")
            )
            .limit(0)
            .toArrow()
        )
    base_rate = toxic_total / (toxic_total + clean_total)

    def log_likelihood(toxic_rate: float) -> Column:
        return F.col("settings") * math.log(toxic_rate) + F.col("clean") * math.log1p(
            -toxic_rate
        )

    log_ratio = log_likelihood(
        max(_TERM_PRECISION, (1 + base_rate) / 2)
    ) - log_likelihood(base_rate)
    log_prior = -math.log1p(vocab_size / _EXPECTED_TERMS)
    uncertainty = _SURE_ODDS * F.exp(
        -log_prior - log_ratio * F.try_divide("settings", "toxic")
    )
    score_cols = {
        "log_odds": log_prior + log_ratio,
        "floor": _SURE_WEIGHT / (1 + uncertainty) / (1 + F.col("clean")),
    }
    candidates_df = counts_df.withColumns(score_cols).where(
        (F.col("settings") > 1) & (F.col("log_odds") >= math.log(_CANDIDATE_ODDS))
    )
    return candidates_df.select("word", *score_cols).toArrow().sort_by("word")


def _find_benign_words(counts_df: DataFrame, terms: list[str]) -> dict[str, int]:
    """Return clean document counts for inexact term matches with at least as many clean documents as toxic settings."""

    def filter_fuzzy_matches(batches: Batches) -> Batches:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            is_fuzzy_match = [
                lexicon.match(word) not in (None, word)
                for word in to_python_strings(batch["word"])
            ]
            yield batch.filter(pa.array(is_fuzzy_match, pa.bool_()))

    benign_df = counts_df.where(
        (F.col("clean") > 0) & (F.col("clean") >= F.col("settings"))
    ).select("word", "clean")
    return dict(benign_df.mapInArrow(filter_fuzzy_matches, benign_df.schema).collect())


def _build_training_examples(
    terms: list[str], innocent: dict[str, int], batches: Batches
) -> Batches:
    """Compute each document's term hits leave-one-out, so that a document cannot allowlist its own words."""
    lexicon = FuzzyLexicon(terms)
    term_ids = {term: term_id for term_id, term in enumerate(terms)}
    confirmed_benign = frozenset(
        word for word, clean_count in innocent.items() if clean_count > 1
    )
    contexts = list(CONTEXT_WEIGHTS)
    hit_type = pa.struct(
        {
            "term": pa.int32(),
            "misspelled": pa.bool_(),
            "context": pa.int32(),
            "times": pa.float64(),
        }
    )
    for block in split_batches(batches, "text"):
        is_toxic, hit_counts = block["toxic"].to_pylist(), [
            Counter() for _ in range(block.num_rows)
        ]
        for doc_idx, word, term, context in find_terms(
            WordOccurrences(block["text"]), lexicon, confirmed_benign
        ):
            if not (is_toxic[doc_idx] and word in innocent):
                hit_counts[doc_idx][
                    term_ids[term], word != term, contexts.index(context)
                ] += match_strength(word, term)
        hits = pa.array(
            [
                [(*key, count) for key, count in doc_hits.items()]
                for doc_hits in hit_counts
            ],
            pa.list_(hit_type),
        )
        yield block.select(["example", "toxic"]).append_column("hits", hits)


def _fit_weights(
    examples: pa.Table, candidates: pa.Table, innocent: frozenset[str]
) -> ToxicityModel:
    """Fit MAP weights under gamma priors by EM, updating one parameter group at a time until the scores converge.

    Each hit is modelled as emitting a latent Poisson count of events that trigger the toxic label. A weight is updated
    to the expected event count of its hits (zero in clean documents) divided by their exposure.
    """
    is_toxic = examples["toxic"].to_numpy().astype(bool)
    hit_lists = examples["hits"].combine_chunks()
    doc_idx = hit_lists.value_parent_indices().to_numpy()
    term_ids, is_misspelled, context_ids, hit_counts = (
        col.to_numpy(zero_copy_only=False) for col in hit_lists.flatten().flatten()
    )
    prior_rate = 1 + np.exp(-candidates["log_odds"].to_numpy())
    floor = candidates["floor"].to_numpy()
    context_priors = np.fromiter(CONTEXT_WEIGHTS.values(), float)
    weights, typo_factors, context_weights, base = (
        1 / prior_rate,
        np.full(len(prior_rate), _MISSPELLING_SHARE),
        context_priors,
        0.1,
    )

    def e_step() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        evidence = (
            hit_counts
            * weights[term_ids]
            * np.where(is_misspelled, typo_factors[term_ids], 1)
            * context_weights[context_ids]
        )
        scores = -np.expm1(-base - np.bincount(doc_idx, evidence, len(is_toxic)))
        return scores, evidence, evidence * (is_toxic / scores)[doc_idx]

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(term_ids, values, len(prior_rate))

    prev_scores = np.zeros(len(is_toxic))
    while True:
        scores, evidence, expected_counts = e_step()
        base = (np.sum(base * is_toxic / scores) + 0.1) / (len(is_toxic) + 1)
        weights = (sum_by_term(expected_counts) + floor) / (
            sum_by_term(evidence) / weights + prior_rate
        )

        _, evidence, expected_counts = e_step()
        typo_factors = (
            sum_by_term(expected_counts * is_misspelled) + _MISSPELLING_SHARE
        ) / (sum_by_term(evidence * is_misspelled) / typo_factors + 1)

        _, evidence, expected_counts = e_step()
        context_counts, context_evidence = (
            np.bincount(context_ids, values, len(context_weights))
            for values in (expected_counts, evidence)
        )
        context_weights = (
            context_counts + _CONTEXT_PRIOR_EVIDENCE * context_priors
        ) / (context_evidence / context_weights + _CONTEXT_PRIOR_EVIDENCE)
        context_weights[0] = context_priors[0]
        if np.abs(scores - prev_scores).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
        prev_scores = scores

    fitted = zip(
        candidates["word"].to_pylist(),
        weights.tolist(),
        (weights * np.minimum(typo_factors, 1)).tolist(),
    )
    terms = {
        word: (weight, typo_weight)
        for word, weight, typo_weight in fitted
        if weight >= _MIN_WEIGHT
    }
    return ToxicityModel(
        terms,
        innocent,
        dict(zip(CONTEXT_WEIGHTS, context_weights.tolist())),
        float(base),
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a model on the labelled documents outside the holdout set."""
    labels = spark.read.parquet(escape_glob(f"{data_dir}/labels.parquet"))
    return fit_toxicity(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = ensure_parallelism(
        spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet")), "doc_id"
    )
    scores_df = train_toxicity_model(spark, docs, data_dir).scores(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "terms"
    )
