"""Extract each form's counts from OCR service replies and export them as CSV files.

Reads `form_scans`, `ocr_responses`, `parties` and `rosters`. Each report is published in a single commit, so jobs are
safe to rerun.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.functions.alignment import (
    fuzzy_match_captions,
    align_in_order,
    align_with_gap_fill,
)
from ballotmill.functions.formats import (
    extract_cell_text,
    split_at_table,
    parse_json_object_exact,
    is_header_row,
    is_json_true,
    parse_json_object,
    get_json_string,
    looks_like_json_object,
    extract_row_cells,
    has_colspan,
    extract_table_rows,
    normalize_entities,
)
from ballotmill.functions.numbers import (
    parse_form_count,
    parse_digits,
    truncate_to_utc_hour,
)
from ballotmill.functions.text import (
    SPACE,
    THAI,
    THAI_DIGITS,
    to_ascii_digits,
    build_tally_path,
    build_tally_stem,
    string_array_literal,
    trim,
)
from ballotmill.jobs.loading import load_new_files
from ballotmill.jobs.mending import ARITHMETIC, repair_entries
from ballotmill.jobs.scans import REQUIRED_PAGES, chosen_forms
from ballotmill.jobs.validation import (
    FORM_KEY,
    check_entries,
    export_forms,
    list_findings,
    review_forms,
)
from ballotmill.operators.bloom import semi_join
from ballotmill.operators.grouping import first_per_group
from ballotmill.operators.joining import join_aggregated_lookup
from ballotmill.operators.shaping import with_pushdown_barrier
from ballotmill.operators.totals import located_votes, join_parties
from ballotmill.schemas import SCHEMAS
from ballotmill.sources.file_tree import FileTree
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.store import Store
from ballotmill.sources.table_set import Snapshot, TableSet
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import (
    checkpoint,
    new_output_path,
    run_concurrently,
    scratch_folder,
)
from ballotmill.vocabulary import (
    CHECK,
    CONST,
    CONSTITUENCY,
    HEADER_CAPTIONS,
    HEADER_LABELS,
    LIST,
    SCORES,
)

# Decode stored OCR replies into page text and errors.

REPLY_SCHEMA = """struct<results: array<struct<
    filename: string,
    success: variant,
    error: string,
    message: struct<choices: array<struct<message: struct<content: variant>>>>
>>>"""
CONTENT_SCHEMA = "struct<natural_text: variant>"

PAGE_KEY = ("form_id", "page_no")
HTTP_OK, HTTP_THROTTLED = 200, 429
DEFAULT_ERROR_MESSAGE = "no reason given"


def _extract_contents(results: Column) -> Column:
    """Return each successful result's content as `plain` and `parsed`. JSON content holds its text in natural_text."""
    successful = F.filter(results, lambda result: is_json_true(result.success))
    contents = F.transform(
        successful,
        lambda result: get_json_string(
            F.get(result.message.choices, 0).message.content
        ),
    )
    return F.transform(
        F.array_compact(contents),
        lambda content: F.struct(
            content.alias("plain"),
            parse_json_object(content, CONTENT_SCHEMA).alias("parsed"),
        ),
    )


def _extract_result_errors(results: Column) -> Column:
    failed = F.filter(results, lambda result: ~is_json_true(result.success))
    return F.transform(
        failed,
        lambda result: F.concat_ws(
            ": ",
            result.filename,
            F.coalesce(result.error, F.lit(DEFAULT_ERROR_MESSAGE)),
        ),
    )


def _get_nested_field(value: object, *path: str | int) -> object:
    for key in path:
        if not isinstance(value, list if key == 0 else dict) or not value:
            return None
        value = value[0] if key == 0 else value.get(key)
    return value


def _parse_body_exact(body: str | None) -> dict | None:
    """Parse a response body into texts and errors in Python, using the same rules as the Spark expressions above."""
    if body is None or (reply := parse_json_object_exact(body)) is None:
        return None
    unpacked = {"texts": [], "errors": []}
    for result in results if isinstance(results := reply.get("results"), list) else ():
        if _get_nested_field(result, "success") is not True:
            error_parts = (
                _get_nested_field(result, "filename"),
                _get_nested_field(result, "error") or DEFAULT_ERROR_MESSAGE,
            )
            unpacked["errors"].append(
                ": ".join(str(part) for part in error_parts if part is not None)
            )
        elif isinstance(
            content := _get_nested_field(
                result, "message", "choices", 0, "message", "content"
            ),
            str,
        ):
            natural_text = _get_nested_field(
                parse_json_object_exact(content), "natural_text"
            )
            unpacked["texts"].append(
                natural_text if isinstance(natural_text, str) else content
            )
    return {
        name: [text.encode(errors="replace") for text in texts]
        for name, texts in unpacked.items()
    }


def _unpack_exactly(bodies: pa.Array) -> pa.Array:
    string_list_type = pa.list_(pa.string())
    return pa.array(
        map(_parse_body_exact, bodies.to_pylist()),
        pa.struct({"texts": string_list_type, "errors": string_list_type}),
    )


@cache
def _body_parsing_steps() -> tuple[dict[str, Column], ...]:
    """Return the projections that parse a body in the JVM, keeping it only if it is unparsed or needs the fallback."""
    body, reply = F.col("body"), F.col("reply")
    texts = F.transform(
        "contents",
        lambda content: F.coalesce(
            get_json_string(content.parsed.natural_text), content.plain
        ),
    )
    errors = F.coalesce(_extract_result_errors(reply.results), F.array())
    content_parse_failed = F.exists(
        "contents",
        lambda content: content.parsed.isNull() & looks_like_json_object(content.plain),
    )
    return (
        {"reply": F.when(_is_http_ok(), parse_json_object(body, REPLY_SCHEMA))},
        {"contents": _extract_contents(reply.results)},
        {
            "unpacked": F.when(
                reply.isNotNull(),
                F.struct(texts.alias("texts"), errors.alias("errors")),
            ),
            "doubtful": F.when(
                reply.isNull(), _is_http_ok() & looks_like_json_object(body)
            ).otherwise(content_parse_failed),
        },
        {"body": F.when(reply.isNull() | F.col("doubtful"), body)},
    )


def _is_http_ok() -> Column:
    return F.col("http_status").eqNullSafe(HTTP_OK)


def decode_replies(responses: DataFrame) -> DataFrame:
    """Decode OCR replies. Each row is decoded independently, so this also works on a stream.

    `outcome` is ok, no_text, bad_json or http_error, and only ok rows have a `page_text`. `errors` holds the
    message of each failed result, or the raw body of a reply that could not be parsed. The Python fallback only
    parses the rare bodies in which Spark's parser rejected JSON that may be valid.
    """
    passthrough_columns = [name for name in responses.columns if name != "body"]
    for columns in _body_parsing_steps():
        responses = responses.withColumns(columns)
    responses = with_pushdown_barrier(
        responses.drop("reply", "contents"), "unpacked", "doubtful", "body"
    )
    fallback_udf = F.arrow_udf(
        _unpack_exactly, "struct<texts: array<string>, errors: array<string>>"
    )
    unpacked = F.coalesce(
        fallback_udf(F.when(F.col("doubtful"), F.col("body"))), "unpacked"
    )
    has_text = F.size("unpacked.texts") > 0
    outcome = (
        F.when(~_is_http_ok(), "http_error")
        .when(F.isnull("unpacked"), "bad_json")
        .when(has_text, "ok")
    )
    decoded = responses.withColumn("unpacked", unpacked).select(
        *passthrough_columns,
        outcome.otherwise("no_text").alias("outcome"),
        F.when(has_text, F.array_join("unpacked.texts", "\n")).alias("page_text"),
        F.coalesce(F.array_size("unpacked.errors"), F.lit(0)).alias("failed_results"),
        F.coalesce("unpacked.errors", F.array_compact(F.array("body"))).alias("errors"),
    )
    return with_pushdown_barrier(
        decoded, "outcome", "page_text", "failed_results", "errors"
    )


def deduplicate_replies(decoded: DataFrame) -> DataFrame:
    """Deduplicate replies by response_id. Rows that share an ID are redeliveries of the same reply."""
    return first_per_group(decoded, ["response_id"], ["answered_at"])


def reply_sort_key() -> Column:
    """Return the sort key that orders replies from earliest to latest."""
    return F.struct("answered_at", "response_id")


def flag_current_replies(decoded: DataFrame) -> DataFrame:
    """Deduplicate a stored table of replies and flag each page's latest ok reply as `is_current`.

    A later failure does not supersede an ok reply. The latest reply is selected from the narrow columns and joined
    back on response_id, which reuses the partitioning from deduplication, so page text is shuffled only once.
    """
    latest_id = F.max(reply_sort_key())["response_id"].alias("response_id")
    current = decoded.where(F.col("outcome") == "ok").groupBy(*PAGE_KEY).agg(latest_id)
    current = current.select("response_id", F.lit(True).alias("is_current")).hint(
        "merge"
    )
    return (
        deduplicate_replies(decoded)
        .join(current, "response_id", "left")
        .fillna({"is_current": False})
    )


def get_latest_readings(
    decoded: DataFrame, content: Sequence[str] = ("page_text",)
) -> DataFrame:
    """Return one row per form with `readings`: the latest ok reply for each page that can contain counts, or null.

    Each reading includes the `content` columns. Row size does not grow with the number of replies, so the row is
    also suitable as streaming aggregation state.
    """
    page_numbers = range(1, max(REQUIRED_PAGES.values()) + 1)
    reading = F.struct("answered_at", "response_id", "page_no", *content)
    latest_per_page = (
        F.max(F.when(F.col("page_no") == page_no, reading)) for page_no in page_numbers
    )
    ok_replies = decoded.where(F.col("outcome") == "ok").where(
        F.col("page_no").isin(*page_numbers)
    )
    return ok_replies.groupBy("form_id").agg(
        F.array(*latest_per_page).alias("readings")
    )


def get_failed_replies(decoded: DataFrame) -> DataFrame:
    """Return the distinct replies that have no text or at least one failed result, with their error messages."""
    return deduplicate_replies(
        decoded.where((F.col("outcome") != "ok") | (F.col("failed_results") > 0)).drop(
            "page_text"
        )
    )


def compute_hourly_health(decoded: DataFrame) -> DataFrame:
    """Count replies and failures per UTC hour, counting each response_id once. Supports batch and streaming input."""
    outcomes = {
        "ok": "ok",
        "http_errors": "http_error",
        "bad_json": "bad_json",
        "no_text": "no_text",
    }
    return (
        decoded.select("response_id", "answered_at", "outcome", "http_status")
        .distinct()
        .groupBy(truncate_to_utc_hour("answered_at").alias("hour_start"))
        .agg(
            F.count("*").alias("replies"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(name)
                for name, outcome in outcomes.items()
            ),
            F.count_if(F.col("http_status") == HTTP_THROTTLED).alias("throttled"),
        )
    )


# Extract counts from page text and match them to each form's template lines.
#
# In this section, `forms` are chosen forms with their current `pages`, as returned by `with_pages`. Each page holds
# either its raw text or the output of `parse_pages`.

# Matches a printed header count: "amount", the digits, "persons" or "ballots", then the count in words in parentheses.
HEADER_PHRASE_PATTERN = (
    rf"จำนวน{SPACE}+([0-9{THAI_DIGITS},]+){SPACE}+(?:คน|บัตร){SPACE}*\(([^)]+)\)"
)

SCANNED_FORM_KEY = ("form_id", "unit_folder", "election_type")
PARSED_CONTENT_COLUMNS = ("slots", "scores")

FieldGetter = Callable[[str], Column]


def with_pages(chosen: DataFrame, readings: DataFrame, how: str = "left") -> DataFrame:
    """Add `pages` to each chosen form: the latest reading of each required page, omitting pages without one."""
    pages = F.array_compact(F.slice("readings", 1, "needed_pages"))
    return (
        chosen.join(readings, "form_id", how)
        .withColumn("pages", F.coalesce(pages, F.array()))
        .drop("readings")
    )


def _parse_phrase_count(phrase: Column) -> tuple[Column, Column]:
    digits, word = (
        F.regexp_extract(phrase, HEADER_PHRASE_PATTERN, group) for group in (1, 2)
    )
    return parse_digits(to_ascii_digits(digits, dropping=",")), word


def parse_header_slots(page_text: Column | str) -> Column:
    """Parse a first page into eight (slot, digit, word) structs, each with the number of `phrases` found on the page.

    The n-th phrase before the table fills slot n regardless of its caption, so a missed phrase shifts all later
    ones. An unfilled slot has digit 0 and an empty word.
    """

    def build_slots(phrases: Column) -> Column:
        def build_slot(slot: Column) -> Column:
            digit, word = _parse_phrase_count(F.get(phrases, slot - 1))
            return F.struct(
                slot.alias("slot"),
                F.when(slot <= F.size(phrases), digit).otherwise(0).alias("digit"),
                F.coalesce(word, F.lit("")).alias("word"),
                F.size(phrases).alias("phrases"),
            )

        return F.transform(F.sequence(F.lit(1), F.lit(len(HEADER_LABELS))), build_slot)

    header_text = F.get(split_at_table(page_text), 0)
    return F.transform(
        F.array(F.regexp_extract_all(header_text, F.lit(HEADER_PHRASE_PATTERN), 0)),
        build_slots,
    )[0]


def header_counts(forms: DataFrame) -> DataFrame:
    """Return one row per header slot (see `parse_header_slots`) for every form that has a first page."""
    first_page = F.get("pages", 0)
    slots = (
        first_page.slots
        if _is_parsed(forms)
        else parse_header_slots(first_page.page_text)
    )
    return forms.where(first_page.page_no == 1).select(
        *SCANNED_FORM_KEY, F.inline(slots)
    )


def extract_header_prose(forms: DataFrame) -> DataFrame:
    """Return the text before the table as `prose` for every form that has a first page."""
    first_page = F.get("pages", 0)
    header_text = F.get(split_at_table(first_page.page_text), 0)
    return forms.where(first_page.page_no == 1).select(
        *SCANNED_FORM_KEY, header_text.alias("prose")
    )


def align_header_counts(
    header_texts: DataFrame, by_position: bool = False
) -> DataFrame:
    """Return eight (slot, phrase_no, digit, word) rows per `prose` value, assigning counts to slots by caption.

    A caption is the Thai letters between a phrase and the preceding phrase or newline. Captions are fuzzy-matched to
    slots, and the alignment maximizes the number of matches while preserving order, so a missed phrase leaves only
    its own slot empty. Unmatched slots have nulls.

    With `by_position`, a run of phrases with unmatched captions still fills a gap of exactly as many unmatched slots.
    """

    def extract_caption(preceding_text: Column) -> Column:
        return F.regexp_replace(
            F.substring_index(preceding_text, "\n", -1),
            f"[^{THAI}]++|[{THAI_DIGITS}]++",
            "",
        )

    keys = [name for name in header_texts.columns if name != "prose"]
    rows = with_pushdown_barrier(header_texts, "prose").withColumn(
        "phrases", F.regexp_extract_all("prose", F.lit(HEADER_PHRASE_PATTERN), 0)
    )
    captions = F.transform(
        F.slice(F.split("prose", HEADER_PHRASE_PATTERN), 1, F.size("phrases")),
        extract_caption,
    )
    caption_matches = F.transform(
        captions, lambda caption: fuzzy_match_captions(caption, HEADER_CAPTIONS)
    )
    pairs = align_in_order(caption_matches, len(HEADER_CAPTIONS))
    if by_position:
        pairs = align_with_gap_fill(pairs, len(HEADER_CAPTIONS), F.size("phrases"))
    rows = rows.withColumn("pairs", F.map_from_entries(pairs))
    slots = rows.withColumn(
        "slot", F.explode(F.sequence(F.lit(1), F.lit(len(HEADER_CAPTIONS))))
    )
    phrase_no = F.try_element_at("pairs", "slot")
    digit, word = _parse_phrase_count(F.get("phrases", phrase_no - 1))
    return slots.select(
        *keys,
        "slot",
        phrase_no.alias("phrase_no"),
        digit.alias("digit"),
        word.alias("word"),
    )


def _split_row(field: FieldGetter) -> dict[str, Column]:
    return {
        "cells": F.when(~is_header_row(field("row")), extract_row_cells(field("row")))
    }


def _parse_cells(field: FieldGetter) -> dict[str, Column]:
    score_index = F.when(F.col("election_type") == LIST, 2).otherwise(3)
    score_cell = F.get(field("cells"), score_index)
    word_cell = F.get(field("cells"), score_index + 1)
    return {
        "number": to_ascii_digits(
            extract_cell_text(F.get(field("cells"), 0)), dropping="."
        ),
        "score": F.regexp_replace(
            to_ascii_digits(extract_cell_text(score_cell)), r"\A\D++", ""
        ),
        "beside": F.when(
            ~has_colspan(score_cell), F.btrim(extract_cell_text(word_cell), F.lit("()"))
        ),
    }


def _parse_score(field: FieldGetter) -> dict[str, Column]:
    number, score = field("number"), field("score")
    merged_pattern = rf"\A(\d++){SPACE}*+\(([^)]++)\)"
    is_merged = score.rlike(merged_pattern)
    word = F.when(is_merged, F.regexp_extract(score, merged_pattern, 2)).otherwise(
        F.coalesce(field("beside"), F.lit(""))
    )
    return {
        "ballot_no": F.when(
            score.isNotNull() & number.rlike(r"\A\d{1,9}\z"), number.cast("int")
        ),
        "digit_text": F.when(
            is_merged, F.regexp_extract(score, merged_pattern, 1)
        ).otherwise(score),
        "word": trim(word),
    }


# Each step derives a table row's fields from the previous step's output, which may be columns or struct fields.
_ROW_STEPS = (_split_row, _parse_cells, _parse_score)


@cache
def _row_columns() -> tuple[dict[str, Column], ...]:
    return tuple(step(F.col) for step in _ROW_STEPS)


def _with_table_markup(pages: DataFrame) -> DataFrame:
    """Add each page's table HTML as `markup`. Later pages may continue the table without an opening table tag."""
    continuation_text = F.when(F.col("page_no") > 1, F.col("page_text"))
    pages = pages.withColumn(
        "markup", F.coalesce(F.get(split_at_table("page_text"), 1), continuation_text)
    )
    return with_pushdown_barrier(pages, "markup").withColumn(
        "markup", normalize_entities(F.col("markup"))
    )


def score_rows(forms: DataFrame) -> DataFrame:
    """Return (ballot_no, digit_text, word) for each numbered table row. The score and word may share a cell.

    Header rows and rows with too few cells are skipped, but still count toward `row_no`.
    """
    pages = forms.select("form_id", "election_type", F.inline("pages"))
    if _is_parsed(forms):
        return pages.select("form_id", "page_no", F.inline("scores"))
    indexed_rows = F.posexplode(extract_table_rows("markup")).alias("index", "row")
    rows = _with_table_markup(pages).select(
        "form_id", "election_type", "page_no", indexed_rows
    )
    for columns in _row_columns():
        rows = rows.withColumns(columns)
    rows = rows.select(
        "form_id",
        "page_no",
        (F.col("index") + 1).alias("row_no"),
        "ballot_no",
        "digit_text",
        "word",
    )
    return with_pushdown_barrier(rows, "ballot_no", "digit_text", "word").where(
        F.col("ballot_no").isNotNull()
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace page_text with the much smaller `PARSED_CONTENT_COLUMNS`. The input must include election_type.

    `slots` holds the header slots, and `scores` holds the last row for each ballot number. No shuffle is required.
    """

    def to_struct_transform(
        step: Callable[[FieldGetter], dict[str, Column]],
    ) -> Callable[[Column], Column]:
        return lambda row: F.struct(
            row.row_no.alias("row_no"),
            *(c.alias(n) for n, c in step(row.getField).items()),
        )

    rows = extract_table_rows("markup")
    rows = F.transform(
        rows, lambda row, index: F.struct((index + 1).alias("row_no"), row.alias("row"))
    )
    for step in _ROW_STEPS:
        rows = F.transform(rows, to_struct_transform(step))
    parsed_columns = {
        "slots": F.when(F.col("page_no") == 1, parse_header_slots("page_text")),
        "scores": F.reverse(rows),
    }
    pages = with_pushdown_barrier(
        _with_table_markup(pages)
        .withColumns(parsed_columns)
        .drop("page_text", "markup"),
        "scores",
    )
    pages = with_pushdown_barrier(
        pages.withColumn("numbers", F.col("scores.ballot_no")), "numbers"
    )
    distinct_numbers = F.array_compact(F.array_distinct("numbers"))
    last_rows = F.transform(
        distinct_numbers,
        lambda number: F.col("scores")[F.array_position("numbers", number) - 1],
    )
    return pages.withColumn("scores", last_rows).drop("numbers")


def _is_parsed(forms: DataFrame) -> bool:
    return "page_text" not in forms.schema["pages"].dataType.elementType.names


def build_template_lines(
    forms: DataFrame, parties: DataFrame | None, rosters: DataFrame | None
) -> DataFrame:
    """Return the score lines printed on each form: all parties, or its constituency's candidate roster.

    Forms get no lines if the template for their election type is None.
    """
    lines = []
    if parties is not None:
        # The party list fits on one paper form, so it is small enough to send to the tasks as a scalar subquery.
        line = F.struct(
            F.col("pid").alias("ballot_no"),
            "name",
            F.lit(None).cast("string").alias("party"),
        )
        party_list = parties.agg(F.collect_list(line)).scalar()
        lines.append(
            forms.where(F.col("election_type") == LIST).select(
                *SCANNED_FORM_KEY, F.inline(party_list)
            )
        )
    if rosters is not None:
        candidates = forms.where(F.col("election_type") == CONST).join(
            rosters, list(CONSTITUENCY)
        )
        lines.append(
            candidates.select(
                *SCANNED_FORM_KEY, F.col("ballot_no").cast("bigint"), "name", "party"
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), lines)


def assemble_scores(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each template line to its last score row, even if unreadable. Unmatched lines get "0" and `seen` false."""
    join_keys = ["form_id", "ballot_no"]
    rows = rows.withColumn("ballot_no", F.col("ballot_no").cast("bigint"))
    last_rows = first_per_group(rows, join_keys, [F.desc("page_no"), F.desc("row_no")])
    return lines.join(last_rows, join_keys, "left").select(
        *lines.columns,
        F.coalesce("digit_text", F.lit("0")).alias("digit_text"),
        F.coalesce("word", F.lit("")).alias("word"),
        F.col("digit_text").isNotNull().alias("seen"),
    )


def extract_entries(
    forms: DataFrame,
    parties: DataFrame | None,
    rosters: DataFrame | None,
    by_caption: bool = False,
) -> DataFrame:
    """Union header slots and score lines into one table: form key, entry_kind, line_no, name, party, digit and word.

    With `by_caption`, header counts come from `align_header_counts`, which requires pages with raw text.
    """
    labels = string_array_literal(labels[0] for labels in HEADER_LABELS.values())
    slots = (
        align_header_counts(extract_header_prose(forms), by_position=True)
        if by_caption
        else header_counts(forms)
    )
    headers = slots.select(
        *SCANNED_FORM_KEY,
        F.lit("header").alias("entry_kind"),
        F.col("slot").cast("bigint").alias("line_no"),
        F.element_at(labels, F.col("slot")).alias("name"),
        "digit",
        "word",
    )
    scores = assemble_scores(
        build_template_lines(forms, parties, rosters), score_rows(forms)
    ).select(
        *SCANNED_FORM_KEY,
        F.lit("score").alias("entry_kind"),
        F.col("ballot_no").alias("line_no"),
        "name",
        "party",
        parse_form_count(F.col("digit_text")).alias("digit"),
        "word",
    )
    return headers.unionByName(scores, allowMissingColumns=True)


# OCR progress: forms that are ready to digitize and pages that need reprocessing.


def get_expected_forms(chosen: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return the chosen forms that can be digitized after OCR, excluding constituency forms without a roster."""
    return _with_roster_flag(chosen, rosters).where(~_lacks_roster()).drop("has_roster")


def _with_roster_flag(forms: DataFrame, rosters: DataFrame) -> DataFrame:
    return join_aggregated_lookup(
        forms,
        rosters.select(*CONSTITUENCY, F.lit(True).alias("has_roster")).distinct(),
        CONSTITUENCY,
    )


def _lacks_roster() -> Column:
    return (F.col("election_type") == CONST) & F.isnull("has_roster")


def check_form_readiness(forms: DataFrame, rosters: DataFrame | None) -> DataFrame:
    """Add `missing_pages` and `problem` to the output of `with_pages`. `problem` is null if a form can be digitized."""
    forms = forms.withColumn(
        "missing_pages",
        F.array_except(F.sequence(F.lit(1), "needed_pages"), "pages.page_no"),
    )
    problem = F.when(F.size("missing_pages") > 0, "missing_pages")
    if rosters is not None:
        forms = _with_roster_flag(forms, rosters)
        problem = problem.when(_lacks_roster(), "no_roster")
    return forms.withColumn("problem", problem).drop("has_roster")


def find_incomplete_pages(forms: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the required pages that have no usable text yet, with their `reason`, `attempts` and `last_status`.

    All per-page signals are unioned into one table, so a single aggregation replaces four joins.
    """
    replies = responses.select(
        *PAGE_KEY, "answered_at", "response_id", "http_status"
    ).distinct()
    required_pages = forms.select(
        "form_id",
        F.explode(F.sequence(F.lit(1), "needed_pages")).alias("page_no"),
        F.lit(True).alias("needed"),
    )
    with_reply = replies.select(
        *PAGE_KEY, F.struct("answered_at", "response_id", "http_status").alias("reply")
    )
    with_text = forms.select(
        "form_id",
        F.explode("pages.page_no").alias("page_no"),
        F.lit(True).alias("has_text"),
    )
    with_phrases = header_counts(forms).select(
        "form_id", F.lit(1).alias("page_no"), "phrases"
    )
    with_rows = score_rows(forms).select(*PAGE_KEY, F.lit(True).alias("has_rows"))
    page_signals = (
        required_pages.unionByName(with_reply, allowMissingColumns=True)
        .unionByName(with_text, allowMissingColumns=True)
        .unionByName(with_phrases, allowMissingColumns=True)
        .unionByName(with_rows, allowMissingColumns=True)
    )
    page_status = page_signals.groupBy(*PAGE_KEY).agg(
        F.count("reply").alias("attempts"),
        *(
            F.max(name).alias(name)
            for name in ("needed", "reply", "has_text", "phrases", "has_rows")
        ),
    )
    reason = (
        F.when(F.col("attempts") == 0, "never_sent")
        .when(F.isnull("has_text"), "no_text")
        .when(F.col("phrases") < len(HEADER_LABELS), "few_phrases")
        .when(F.isnull("has_rows"), "no_rows")
    )
    return (
        page_status.where(F.col("needed"))
        .select(
            *PAGE_KEY,
            reason.alias("reason"),
            "attempts",
            F.col("reply.http_status").alias("last_status"),
        )
        .where(F.col("reason").isNotNull())
    )


def unpack_replies(responses: DataFrame, report_dir: str) -> Snapshot:
    """Publish the `replies` table: each distinct OCR reply with its outcome, text or errors, and `is_current` flag."""
    spark = responses.sparkSession
    decoded = decode_replies(responses)
    report = TableSet(spark, report_dir).begin()
    with scratch_folder(spark) as scratch:
        decoded.write.parquet(f"{scratch}/decoded")
        decoded = spark.read.schema(decoded.schema).parquet(
            escape_glob(f"{scratch}/decoded")
        )
        report.replace("replies", flag_current_replies(decoded))
    return report.commit()


def digitize_forms(
    form_scans: DataFrame,
    responses: DataFrame,
    csv_dir: str,
    report_dir: str,
    *,
    parties: DataFrame | None = None,
    rosters: DataFrame | None = None,
    mend: bool = False,
) -> Snapshot:
    """Extract and validate forms from stored OCR replies and export them as CSV. Failed checks never block an export.

    Party-list forms are processed if `parties` is given, and constituency forms if `rosters` is. Only the replies for
    those forms are decoded, once each. The report contains their `failed_replies`, the `skipped_forms`, the validated
    `entries`, their `findings`, one row per form in `forms`, and the exported `files`.

    With `mend`, header counts are aligned by caption, and missing or unreadable counts are repaired (see `mending`).
    Entries and findings then include `evidence`, and each form reports the number of counts `derived` from its sums.
    """
    election_types = [
        election_type
        for election_type, template in ((LIST, parties), (CONST, rosters))
        if template is not None
    ]
    if not election_types:
        raise ValueError("give parties, rosters or both")
    spark = form_scans.sparkSession
    report = TableSet(spark, report_dir).begin()
    with scratch_folder(spark) as scratch:
        chosen = chosen_forms(form_scans).where(
            F.col("election_type").isin(election_types)
        )
        chosen.write.parquet(f"{scratch}/chosen")
        chosen = spark.read.schema(chosen.schema).parquet(
            escape_glob(f"{scratch}/chosen")
        )

        decoded = decode_replies(semi_join(responses, chosen.select("form_id")))
        decoded.write.parquet(f"{scratch}/decoded")
        decoded = spark.read.schema(decoded.schema).parquet(
            escape_glob(f"{scratch}/decoded")
        )

        forms = check_form_readiness(
            with_pages(chosen, get_latest_readings(decoded)), rosters
        )
        forms.write.parquet(f"{scratch}/forms")
        forms = spark.read.schema(forms.schema).parquet(escape_glob(f"{scratch}/forms"))

        entries = extract_entries(
            forms.where(F.col("problem").isNull()), parties, rosters, by_caption=mend
        )
        if mend:
            entries.write.parquet(f"{scratch}/entries")
            entries = spark.read.schema(entries.schema).parquet(
                escape_glob(f"{scratch}/entries")
            )

        checked_entries = report.replace_all(
            entries=(
                repair_entries(entries, ["form_id"]) if mend else check_entries(entries)
            ),
            skipped_forms=forms.where(F.col("problem").isNotNull()).select(
                "form_id", "file_path", "problem", "missing_pages"
            ),
            failed_replies=get_failed_replies(decoded),
        )["entries"]
    run_concurrently(
        spark,
        lambda: report.replace(
            "findings", list_findings(checked_entries, SCANNED_FORM_KEY)
        ),
        lambda: report.replace("forms", _summarize_forms(checked_entries)),
        lambda: report.replace(
            "files", export_forms(checked_entries, csv_dir).drop("csv_text")
        ),
    )
    return report.commit()


def _summarize_forms(checked_entries: DataFrame) -> DataFrame:
    def collect_counts(entry_kind: str) -> Column:
        line = F.when(
            F.col("entry_kind") == entry_kind, F.struct("line_no", "final_count")
        )
        return F.sort_array(F.collect_list(line)).final_count

    aggregations = [
        collect_counts("header").alias("header_counts"),
        collect_counts("score").alias("scores"),
    ]
    if "evidence" in checked_entries.columns:
        aggregations.append(
            F.count_if(F.col("evidence") == ARITHMETIC).alias("derived")
        )
    stem = build_tally_stem(*FORM_KEY)
    paths = {
        "check_path": build_tally_path(stem, CHECK),
        "score_path": build_tally_path(stem, SCORES),
    }
    return review_forms(checked_entries, SCANNED_FORM_KEY, aggregations).withColumns(
        paths
    )


# Job entry points: read scans and OCR replies, and produce counts and CSV files.


def _load_forms_with_pages(
    spark: SparkSession, data_dir: str, responses: DataFrame
) -> DataFrame:
    form_scans = spark.read.schema(SCHEMAS["form_scans"]).parquet(
        escape_glob(f"{data_dir}/form_scans.parquet")
    )
    chosen = chosen_forms(form_scans)
    return with_pages(chosen, get_latest_readings(decode_replies(responses)))


def _digitize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *templates: str,
    mend: bool = False,
) -> Snapshot:
    out_dir = out_dir or new_output_path(spark, "digitized")
    form_scans = spark.read.schema(SCHEMAS["form_scans"]).parquet(
        escape_glob(f"{data_dir}/form_scans.parquet")
    )
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    return digitize_forms(
        form_scans,
        ensure_parallelism(responses, "response_id"),
        csv_dir=f"{out_dir}/csv",
        report_dir=f"{out_dir}/report",
        mend=mend,
        **{
            name: spark.read.schema(SCHEMAS[name]).parquet(
                escape_glob(f"{data_dir}/{name}.parquet")
            )
            for name in templates
        },
    )


def decode_ocr_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every distinct OCR reply with its text or errors, and flag each page's current reading."""
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    report = unpack_replies(
        ensure_parallelism(responses, "response_id"),
        out_dir or new_output_path(spark, "replies"),
    )
    return report.read("replies").select(
        "response_id",
        "form_id",
        "page_no",
        "outcome",
        "page_text",
        "failed_results",
        "is_current",
    )


def failed_ocr_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OCR replies that fully or partially failed, with the service's error messages."""
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    return get_failed_replies(
        decode_replies(ensure_parallelism(responses, "response_id"))
    )


def pages_to_reread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required pages that must be resubmitted for OCR, with the reason for each."""
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    forms = checkpoint(
        _load_forms_with_pages(
            spark, data_dir, ensure_parallelism(responses, "response_id")
        )
    )
    return find_incomplete_pages(forms, responses)


def extract_header_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight ballot-accounting counts from each form's first page, in digits and in words."""
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    forms = _load_forms_with_pages(
        spark,
        data_dir,
        ensure_parallelism(responses, "response_id").where(F.col("page_no") == 1),
    )
    return header_counts(forms).select("form_id", "slot", "digit", "word", "phrases")


def first_page_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form_id and header text (see `extract_header_prose`) of each chosen form."""
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    forms = _load_forms_with_pages(
        spark,
        data_dir,
        ensure_parallelism(responses, "response_id").where(F.col("page_no") == 1),
    )
    return extract_header_prose(forms).select("form_id", "prose")


def header_counts_by_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each form's eight ballot-accounting counts, aligned by caption so an OCR miss does not shift the rest."""
    return align_header_counts(first_page_prose(spark, data_dir))


def extract_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ballot number and the score in digits and words from each numbered row on the required pages."""
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    return score_rows(
        _load_forms_with_pages(
            spark, data_dir, ensure_parallelism(responses, "response_id")
        )
    )


def assemble_form_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every template line of each chosen form, joined to its last score row across all pages."""
    responses = spark.read.schema(SCHEMAS["ocr_responses"]).parquet(
        escape_glob(f"{data_dir}/ocr_responses.parquet")
    )
    forms = _load_forms_with_pages(
        spark, data_dir, ensure_parallelism(responses, "response_id")
    )
    parties = spark.read.schema(SCHEMAS["parties"]).parquet(
        escape_glob(f"{data_dir}/parties.parquet")
    )
    rosters = spark.read.schema(SCHEMAS["rosters"]).parquet(
        escape_glob(f"{data_dir}/rosters.parquet")
    )
    lines = build_template_lines(forms, parties, rosters)
    return assemble_scores(
        lines.drop("unit_folder", "election_type"), score_rows(forms)
    )


def digitize_list_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract, validate and export every party-list form with complete OCR text. Return one row per form."""
    forms = _digitize(spark, data_dir, out_dir, "parties").read("forms")
    return forms.select(
        "form_id",
        "header_counts",
        "scores",
        F.col("recovered").cast("int").alias("recovered"),
        F.col("mismatches").cast("int").alias("mismatches"),
        "verdict",
        "check_path",
        "score_path",
    )


def digitize_constituency_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract, validate and export every constituency form with OCR text and a roster. Return one row per form."""
    forms = _digitize(spark, data_dir, out_dir, "rosters").read("forms")
    return forms.select(
        "form_id",
        "header_counts",
        "scores",
        F.col("recovered").cast("int").alias("recovered"),
        F.col("mismatches").cast("int").alias("mismatches"),
        "verdict",
        "suggested_valid",
        "check_path",
        "score_path",
    )


def digitize_mended_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Digitize both election types with caption alignment and repair of unreadable counts. Return one row per form."""
    forms = _digitize(spark, data_dir, out_dir, "parties", "rosters", mend=True).read(
        "forms"
    )
    count_columns = ("header_counts", "scores", "recovered", "derived", "unreadable")
    return forms.select(
        "form_id",
        "election_type",
        *count_columns,
        "verdict",
        "check_path",
        "score_path",
    )


def forms_to_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: digitize forms to CSV, load them into a new store, and rank parties per election type."""
    out_dir = out_dir or new_output_path(spark, "count")
    _digitize(spark, data_dir, out_dir, "parties", "rosters")
    store = Store(spark, f"{out_dir}/store")
    load_new_files(store, FileTree(spark, f"{out_dir}/csv"))
    election = store.election()
    votes_by_party = join_parties(election, located_votes(election, ["lid"])).groupBy(
        "election_type", "party"
    )
    rank_window = Window.partitionBy("election_type").orderBy(F.desc("votes"), "party")
    return votes_by_party.agg(
        F.sum("votes").alias("votes"), F.count_distinct("lid").alias("units")
    ).withColumn("position", F.row_number().over(rank_window))


PLANS = (
    decode_ocr_responses,
    failed_ocr_replies,
    pages_to_reread,
    extract_header_counts,
    header_counts_by_caption,
    extract_score_rows,
    assemble_form_scores,
    digitize_list_forms,
    digitize_constituency_forms,
    digitize_mended_forms,
    forms_to_leaderboard,
)
