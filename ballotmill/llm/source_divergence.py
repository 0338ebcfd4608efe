"""Measure how term distributions diverge between the sources of a corpus, using 3D cube partitioning.

Within each language, every source has a smoothed term distribution, stored in fixed point (parts per billion). Sources
are compared by Pearson's chi-squared divergence, the sum of (p - q)^2 / q over all terms, using integer arithmetic only.

Like a matrix product, the all-pairs comparison ranges over (source, source, term). This cube is partitioned into cells
of (source block, source block, term block). Each source's slice of a term block is replicated to the cells that need it.
Each cell computes partial divergences in bounded memory, which are then summed along the term axis.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.llm.blocks import (
    Batches,
    TokenizedBlock,
    split_batches,
    find_run_starts,
    sanitize_text,
)
from ballotmill.llm.skew import join_lookup
from ballotmill.llm.staging import materialize
from ballotmill.operators.grouping import top_per_group
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import new_output_path

FIXED_POINT_SCALE = 10**9
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 16_384

_GROUP_KEYS = ["lang", "source"]
_COUNT_BLOCK_BYTES = 6 << 20


@dataclass(frozen=True)
class SourceProfiles:
    """Term counts for each (lang, source) group in a corpus, used to compute `pairs` and `terms`.

    `counts` has one row per group and vocabulary term occurring in it. `groups` has one row per group, including
    groups with no terms.
    """

    counts: DataFrame
    groups: DataFrame
    smoothing: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_documents: int = 3,
        smoothing: int = 1,
        text_column: str = "text",
        lang_column: str = "lang",
        source_column: str = "source",
    ) -> "SourceProfiles":
        """Build profiles by counting terms: runs of a-z and non-ASCII characters, after lowercasing A-Z.

        A language's vocabulary consists of the terms that occur in at least `min_documents` of its rows. Additive
        smoothing adds `smoothing` to each term's count in every source. A null text, language or source is treated as
        an empty string, and rows are not deduplicated. Texts are never truncated and need about 20 times their size
        in memory. Other columns are ignored, and empty input produces no groups.
        """
        if smoothing < 1:
            raise ValueError("smoothing must be a positive integer")
        columns = {"lang": lang_column, "source": source_column, "text": text_column}
        df = docs.select(
            *(
                sanitize_text(F.col(column).cast("string")).alias(name)
                for name, column in columns.items()
            )
        )
        staging_dir = new_output_path(docs.sparkSession, "source-profiles")

        # Each block pre-aggregates to one row per group and term, so no term, source or language skews this shuffle.
        schema = (
            "lang string, source string, term string, occurrences int, documents int"
        )
        counts_df = (
            df.sortWithinPartitions(_GROUP_KEYS)
            .mapInArrow(_count_terms, schema)
            .repartition("lang", "term")
        )
        counts_df = counts_df.groupBy("lang", "term", "source").agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
        )
        term_window = Window.partitionBy("term", "lang")
        counts_df = counts_df.select(
            *_GROUP_KEYS,
            "term",
            "occurrences",
            F.sum("occurrences").over(term_window).alias("lang_occurrences"),
            (F.col("source") == F.min("source").over(term_window)).alias("is_first"),
            F.sum("documents").over(term_window).alias("documents"),
        )
        counts_df = materialize(
            counts_df.where(F.col("documents") >= min_documents).drop("documents"),
            staging_dir,
        )

        agg_exprs = F.coalesce(F.sum("occurrences"), F.lit(0)).alias(
            "total"
        ), F.count_if("is_first").alias("first_terms")
        groups_df = (
            counts_df.unionByName(df.select(_GROUP_KEYS), allowMissingColumns=True)
            .groupBy(_GROUP_KEYS)
            .agg(*agg_exprs)
        )
        lang_window = Window.partitionBy("lang")
        groups_df = groups_df.select(
            *_GROUP_KEYS,
            "total",
            (F.row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
            F.count("*").over(lang_window).alias("sources"),
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("first_terms").over(lang_window).alias("vocabulary"),
        )
        return cls(counts_df, materialize(groups_df, staging_dir), smoothing)

    def pairs(
        self,
        sources_per_block: int = SOURCES_PER_BLOCK,
        terms_per_block: int = TERMS_PER_BLOCK,
    ) -> DataFrame:
        """Return each group's `divergence` from every `other` source in the same language, with its `rank`.

        Sources are ranked by descending divergence, with ties broken by name. If a language has no terms, all of its
        divergences are 0.
        """
        num_term_blocks = F.greatest(
            F.ceil(F.col("vocabulary") / terms_per_block), F.lit(1)
        )
        source_cols = "lang", "number", "sources"
        shares_df = self._counts_with_totals().select(
            *source_cols,
            F.pmod(F.xxhash64("term"), num_term_blocks).alias("term_block"),
            "term",
            self._share(F.col("occurrences"), "total").alias("share"),
        )
        # Every slice, even an empty one, has a header row with the default share for terms missing from the source.
        headers_df = self.groups.withColumn(
            "term_block", F.explode(F.sequence(F.lit(0), num_term_blocks - 1))
        ).select(
            *source_cols,
            "term_block",
            "source",
            "vocabulary",
            self._share(F.lit(0), "total").alias("share"),
        )
        slices_df = shares_df.unionByName(headers_df, allowMissingColumns=True).where(
            F.col("sources") > 1
        )

        source_block, last_block = (
            F.floor(index / sources_per_block)
            for index in (F.col("number"), F.col("sources") - 1)
        )
        replicated_df = slices_df.withColumns(
            {"own": source_block, "facing": F.explode(F.sequence(F.lit(0), last_block))}
        ).select(
            "lang",
            F.least("own", "facing").alias("low_block"),
            F.greatest("own", "facing").alias("high_block"),
            "term_block",
            F.sign(F.col("own") - F.col("facing")).cast("byte").alias("side"),
            *("number", "term", "share", "source", "vocabulary"),
        )
        cells = replicated_df.groupBy("term_block", "lang", "low_block", "high_block")
        partials_df = cells.applyInArrow(
            _compute_partial_divergences,
            "lang string, source string, other string, divergence long",
        )
        pairs_df = partials_df.groupBy(*_GROUP_KEYS, "other").agg(
            F.sum("divergence").alias("divergence")
        )
        rank_window = Window.partitionBy(_GROUP_KEYS).orderBy(
            F.desc("divergence"), "other"
        )
        return pairs_df.withColumn("rank", F.row_number().over(rank_window))

    def terms(self, top: int = 200) -> DataFrame:
        """Return the `top` terms that occur in each group and are overrepresented relative to its language.

        `divergence` is the `term`'s contribution to the group's divergence from the language-wide distribution. Ties
        in `rank` are broken by term.
        """
        p, q = F.col("p"), F.col("q")
        shares_df = self._counts_with_totals().select(
            *_GROUP_KEYS,
            "term",
            self._share(F.col("occurrences"), "total").alias("p"),
            self._share(F.col("lang_occurrences"), "lang_total").alias("q"),
        )
        overrepresented_df = shares_df.where(p > q).select(
            *_GROUP_KEYS,
            "term",
            _integer_divide((p - q) * (p - q), q).alias("divergence"),
        )
        ranked_df = top_per_group(
            overrepresented_df, _GROUP_KEYS, [F.desc("divergence"), "term"], top
        )
        return ranked_df.withColumnRenamed("position", "rank")

    def _counts_with_totals(self) -> DataFrame:
        return join_lookup(self.counts, self.groups, _GROUP_KEYS, "term")

    def _share(self, occurrences: Column, total_column: str) -> Column:
        """Return a term's smoothed share in parts per billion, floored, plus 1. Uses decimals if a long would overflow."""
        numerator = occurrences.cast("long") + self.smoothing
        denominator = F.greatest(
            F.col(total_column) + self.smoothing * F.col("vocabulary"), numerator
        )
        decimal_share = _integer_divide(
            numerator.cast("decimal(19, 0)") * FIXED_POINT_SCALE, denominator
        )
        return 1 + F.when(
            numerator < (1 << 63) // FIXED_POINT_SCALE,
            _integer_divide(numerator * FIXED_POINT_SCALE, denominator),
        ).otherwise(decimal_share)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _count_terms(batches: Batches) -> Batches:
    """Yield the term frequency and document frequency for each group and term within each block."""
    for block in split_batches(batches, "text", _COUNT_BLOCK_BYTES):
        tokenized = TokenizedBlock(block["text"], string.ascii_lowercase)
        terms = tokenized.words.dictionary_encode()
        num_rows = block.num_rows
        lang_ids, source_ids = (
            block[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEYS
        )
        _, group_first_rows, row_group_ids = np.unique(
            lang_ids * num_rows + source_ids, return_index=True, return_inverse=True
        )

        vocab_size = max(len(terms.dictionary), 1)
        keys = np.repeat(
            row_group_ids * vocab_size * num_rows + np.arange(num_rows),
            np.diff(tokenized.bounds),
        )
        keys += terms.indices.to_numpy().astype(np.int64) * num_rows
        keys.sort()
        doc_starts = find_run_starts(keys)
        term_starts = find_run_starts(keys[doc_starts] // num_rows)
        group_ids, term_ids = np.divmod(
            keys[doc_starts[term_starts]] // num_rows, vocab_size
        )
        term_counts = {
            "term": terms.dictionary.cast(pa.string()).take(term_ids),
            "occurrences": np.diff(doc_starts[term_starts], append=len(keys)).astype(
                np.int32
            ),
            "documents": np.diff(term_starts, append=len(doc_starts)).astype(np.int32),
        }
        yield pa.record_batch(
            {
                name: block[name].take(group_first_rows[group_ids])
                for name in _GROUP_KEYS
            }
            | term_counts
        )


def _compute_partial_divergences(cell: pa.Table) -> pa.Table:
    """Compute one cell's contribution to the divergences between its two source blocks, in both directions.

    A cell only receives terms that occur in at least one of its sources. The first term block therefore adds a baseline
    that treats the entire vocabulary as missing from every source, and each cell corrects it for the terms it receives.
    """
    headers = cell.filter(cell["term"].is_null()).sort_by("number")
    shares = cell.filter(cell["term"].is_valid())
    terms = shares["term"].combine_chunks().dictionary_encode()
    default_shares = headers["share"].to_numpy()
    sides = headers["side"].to_numpy()
    matrix = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    row_indices = np.searchsorted(
        headers["number"].to_numpy(), shares["number"].to_numpy()
    )
    matrix[row_indices, terms.indices.to_numpy()] = shares["share"].to_numpy()
    num_unseen_terms = (
        headers["vocabulary"][0].as_py() if headers["term_block"][0].as_py() == 0 else 0
    ) - matrix.shape[1]

    pair_mask = (sides[:, None] == -sides) & ~np.eye(len(sides), dtype=bool)
    divergences = [
        ((matrix[i] - matrix[other_mask]) ** 2 // matrix[other_mask]).sum(axis=1)
        + num_unseen_terms
        * (
            (default_shares[i] - default_shares[other_mask]) ** 2
            // default_shares[other_mask]
        )
        for i, other_mask in enumerate(pair_mask)
    ]
    source_indices, other_indices = np.nonzero(pair_mask)
    partials = (
        headers.select(_GROUP_KEYS)
        .take(source_indices)
        .append_column("other", headers["source"].take(other_indices))
    )
    return partials.append_column("divergence", pa.array(np.concatenate(divergences)))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its 200 most distinctive terms."""
    profiles = SourceProfiles.of(
        ensure_parallelism(
            spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet")), "doc_id"
        )
    )

    def to_output_schema(
        part_name: str, ranked_df: DataFrame, item_column: str
    ) -> DataFrame:
        columns = (
            F.lit(part_name).alias("part"),
            F.col(item_column).alias("item"),
            F.col("divergence").alias("value"),
            "rank",
        )
        return ranked_df.select(*_GROUP_KEYS, *columns)

    return to_output_schema("pair", profiles.pairs(), "other").union(
        to_output_schema("term", profiles.terms(200), "term")
    )


# Equivalent DuckDB query. Expects views named after the input tables.
SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, in_lang, count(row_no) AS own
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (own + 1) // sum(own + 1) OVER g AS p,
           1 + 1000000000::HUGEINT * (in_lang + 1) // sum(in_lang + 1) OVER g AS q
    FROM counts WINDOW g AS (PARTITION BY lang, source)
), pairs AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(value) AS value FROM pairs WHERE source <> item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE own > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""
