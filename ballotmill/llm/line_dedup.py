"""Deduplicate repeated passages with sliding windows of lines, using only DataFrame operations.

Each window of consecutive lines is hashed, and an aggregation finds its first occurrence in the corpus. Lines
covered by later occurrences are merged into spans and removed. Only fixed-size hashes are shuffled to find the
duplicates. To handle skew, such as a window found in a third of the corpus, partial aggregation reduces each window
to one row per task, and hot keys are salted when the result is joined back to the occurrences. A bounded-size Bloom
filter then lets documents with nothing to remove skip the shuffle, so only the rest are joined to their spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.llm.skew import HotKeys
from ballotmill.llm.staging import materialize, row_struct
from ballotmill.operators.bloom import split_by_bloom_filter
from ballotmill.operators.shaping import with_pushdown_barrier
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.workspace import new_output_path, scratch_folder

WINDOW_LINES = 3

_DOCUMENT_KEYS = ["id", "text_key"]
_WINDOW_KEYS = ["hash_a", "hash_b"]


def find_repeated_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_lines: int = WINDOW_LINES,
) -> DataFrame:
    """Return (id, text_key, copies, first_line, last_line) for each maximal span of lines that repeats earlier text.

    Lines are split on line feeds, indexed from 0 and compared exactly, using a 128-bit hash per window. Blank lines
    are skipped when building windows. Occurrences are ordered by id (nulls first), then `text_key`, then position.
    `text_key` is the xxhash64 of the text and distinguishes rows that share an id. Rows with the same id and text
    are treated as one document, with their count in `copies`. A null text, or one with fewer lines than a window,
    has no spans. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        windows = materialize(
            _hash_line_windows(docs, id_column, text_column, window_lines), scratch_dir
        )
        position = F.struct(*_DOCUMENT_KEYS, "first_line")
        repeated = windows.groupBy(*_WINDOW_KEYS).agg(
            F.min(position).alias("earliest"), F.count("*").alias("places")
        )
        repeated = materialize(repeated.where(F.col("places") > 1), scratch_dir)
        occurrences = HotKeys(repeated, _WINDOW_KEYS, "places").join(
            windows, repeated, position, "inner"
        )
        duplicates = occurrences.where(position > F.col("earliest"))
        return materialize(
            _merge_windows(duplicates),
            new_output_path(docs.sparkSession, "repeated-spans"),
        )


def remove_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_lines: int = WINDOW_LINES,
    count_column: str = "removed_lines",
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each row's text and add a count of the removed lines.

    The remaining lines are joined with line feeds, so a text with no spans (including null) is unchanged and a fully
    duplicated text becomes empty. Other columns pass through, but an existing `count_column` is overwritten.
    Duplicate rows have the same lines removed, texts can be any length, and empty input produces empty output.
    """
    spans = find_repeated_spans(docs, id_column, text_column, window_lines)
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEYS, "copies").agg(
        F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("cuts")
    )
    df, unaffected_df = split_by_bloom_filter(
        docs.select(*_document_key(id_column, text_column), row_struct(docs)),
        spans.select(_DOCUMENT_KEYS),
    )

    # Salt by partition ID, since duplicate rows may be identical in every column.
    df = HotKeys(spans_by_doc, _DOCUMENT_KEYS, "copies").join(
        df, spans_by_doc, F.spark_partition_id()
    )
    df = df.unionByName(unaffected_df, allowMissingColumns=True)

    text = F.col("row")[text_column]
    df = df.select(
        "row", "cuts", F.when(F.isnotnull("cuts"), F.split(text, "\n")).alias("lines")
    )
    df = with_pushdown_barrier(df, "lines")
    prev_span_ends = F.concat(F.array(F.lit(-1)), "cuts.last_line")
    next_span_starts = F.concat("cuts.first_line", F.array(F.size("lines")))
    segments = F.zip_with(
        prev_span_ends,
        next_span_starts,
        lambda prev_end, next_start: F.slice(
            "lines", prev_end + 2, next_start - prev_end - 1
        ),
    )
    remaining_lines = F.flatten(segments)
    removed_count = F.aggregate(
        "cuts",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.last_line - span.first_line + 1,
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns[text_column] = F.when(F.isnull("cuts"), text).otherwise(
        F.array_join(remaining_lines, "\n")
    )
    columns[count_column] = F.coalesce(removed_count, F.lit(0))
    return df.select(*(column.alias(name) for name, column in columns.items()))


def _document_key(id_column: str, text_column: str) -> list[Column]:
    return [F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key")]


def _hash_line_windows(
    docs: DataFrame, id_column: str, text_column: str, window_lines: int
) -> DataFrame:
    """Return one row per window. Each line is hashed once with two seeds, and window hashes combine the line hashes."""

    def hash_nonblank_line(line: Column, line_number: Column) -> Column:
        hash_a = F.xxhash64(F.lit(1), line)
        hash_b = F.xxhash64(F.lit(2), line)
        return F.when(
            line.rlike(r"\S"),
            F.struct(line_number.alias("number"), hash_a.alias("a"), hash_b.alias("b")),
        )

    def build_window(first_line: Column, index: Column) -> Column:
        lines = [
            first_line,
            *(F.col("lines")[index + offset] for offset in range(1, window_lines)),
        ]
        return F.struct(
            F.xxhash64(*(line.a for line in lines)).alias("hash_a"),
            F.xxhash64(*(line.b for line in lines)).alias("hash_b"),
            first_line.number.alias("first_line"),
            lines[-1].number.alias("last_line"),
        )

    texts = docs.select(
        *_document_key(id_column, text_column),
        F.split(text_column, "\n").alias("lines"),
    )
    texts = texts.withColumn(
        "lines", F.array_compact(F.transform("lines", hash_nonblank_line))
    )
    texts = with_pushdown_barrier(texts, "text_key", "lines")
    first_lines = F.slice(
        "lines", 1, F.greatest(F.size("lines") - (window_lines - 1), F.lit(0))
    )
    return texts.select(
        *_DOCUMENT_KEYS, F.inline(F.transform(first_lines, build_window))
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent windows into spans. Sorting by start line also sorts by end line.

    Duplicate rows are aggregated first, so a window partition never holds more than one document's worth of rows.
    """
    windows = windows.groupBy(*_DOCUMENT_KEYS, "first_line", "last_line").agg(
        F.count("*").alias("copies")
    )
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("first_line")
    is_span_start = (
        F.col("first_line") > F.lag("last_line", default=-2).over(window_spec) + 1
    )
    with_span_ids = windows.withColumn("opens", is_span_start).withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    span_bounds = F.min("first_line").alias("first_line"), F.max("last_line").alias(
        "last_line"
    )
    return (
        with_span_ids.groupBy(*_DOCUMENT_KEYS, "copies", "span")
        .agg(*span_bounds)
        .drop("span")
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing runs of three or more lines that occur earlier in the corpus."""
    docs = spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))
    return remove_repeated_lines(docs.select("doc_id", "text"))


# Equivalent DuckDB query. Expects views named after the tables.
LINE_DEDUPLICATED_TEXTS_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number FROM split
), windows AS (
    SELECT doc_id, number, lead(number, 2) OVER w AS last, [line, lead(line) OVER w, lead(line, 2) OVER w] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW w AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT doc_id, number, last FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(number, last + 1)) AS number, true AS goes FROM later
), rebuilt AS (
    SELECT doc_id, count(goes) AS removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(removed_lines, 0) AS removed_lines FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
