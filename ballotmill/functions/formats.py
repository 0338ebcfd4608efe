"""Column expressions for parsing CSV, JSON and HTML strings, and for writing CSV."""

import html
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotmill.functions.text import SPACE, trim

# CSV parsing for columns that hold one whole file per value.
#
# Spark's CSV source binds columns by position and cannot report which file is malformed or empty. Tally files are
# small, hand-edited and validated individually, so they are parsed here. All unbounded quantifiers in the patterns
# are possessive, which keeps matching linear and avoids stack overflows on long fields.

BOM = "\N{BYTE ORDER MARK}"
RECORD_END = "\r\n"

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def decode_utf8(content: Column) -> Column:
    """Decode file bytes as UTF-8 and strip a leading BOM. Invalid UTF-8 returns null."""
    return F.regexp_replace(
        F.try_validate_utf8(content.cast("string")), rf"\A{BOM}", ""
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether a quoted field is still open at the end of the file."""
    return text.contains('"') & ~text.rlike(
        rf"\A{_RECORD_PATTERN}(?:\r?\n{_RECORD_PATTERN})*+\z"
    )


def _unquote_field(field: Column) -> Column:
    pattern = rf'(?s)\A(?:"({_QUOTED_CONTENT_PATTERN})")?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.concat(unescaped, F.regexp_extract(field, pattern, 2))


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def split_records(text: Column) -> Column:
    """Split CSV text into field arrays, header first, skipping empty lines. The text must have no unclosed quotes."""
    quote_aware_records = F.regexp_extract_all(
        text, F.lit(rf"({_RECORD_PATTERN})(?:\r?\n|\z)"), 1
    )
    records = F.when(text.contains('"'), quote_aware_records).otherwise(
        F.split(text, r"\r?\n")
    )
    return F.transform(F.array_remove(records, ""), _split_fields)


def escape_csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting only if it contains a comma, quote or line break. Null becomes empty."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), "").when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
    )


# Strict JSON object parsing.
#
# `from_json` accepts truncated input and trailing text, and coerces any value to a string. Parsing to VARIANT and
# casting to the schema distinguishes a malformed document from a valid one with a field of an unexpected type.

_STRING_OR_BRACKET = re.compile(r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')
_MAX_PARSE_DEPTH = 200


def looks_like_json_object(text: Column) -> Column:
    """Check whether the text starts with `{` and ends with `}`, ignoring surrounding whitespace."""
    return text.rlike(r"\A[ \t\r\n]*+\{") & (
        text.endswith("}") | text.rlike(r"\}[ \t\r\n]++\z")
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the text into a `schema` struct, or null unless it is exactly one complete JSON object.

    Fields that cannot be cast are null. Spark's parser also rejects valid objects with duplicate keys, huge
    strings or very deep nesting. Use `parse_json_object_exact` as a fallback for text that looks like an object
    but returns null here.
    """
    # The parser stops after the first value, so wrap the text in an array with its checksum to detect trailing
    # content. The text cannot close the array early and supply its own checksum.
    checksum = F.md5(text)
    parsed_envelope = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    )

    def extract_payload(envelope: Column) -> Column:
        checksum_matches = F.try_variant_get(envelope, "$[1]", "string") == checksum
        return F.when(checksum_matches, F.try_variant_get(envelope, "$[0]", schema))

    return F.when(
        looks_like_json_object(text),
        F.transform(F.array(parsed_envelope), extract_payload)[0],
    )


def _parse_json(text: str) -> object:
    def reject_constant(literal: str) -> None:
        raise ValueError(f"{literal} is not JSON")

    return json.loads(text, parse_int=float, parse_constant=reject_constant)


def _parse_deep_json(text: str) -> object:
    """Parse JSON of any depth. Containers at multiples of `_MAX_PARSE_DEPTH` are validated separately and become null."""
    stack, depth, offset = [[]], 0, 0
    for match in _STRING_OR_BRACKET.finditer(text):
        depth += match[0] in "[{"
        if depth > 0 and depth % _MAX_PARSE_DEPTH == 0:
            if match[0] in "[{":
                stack[-1] += text[offset : match.start()], " null "
                stack.append([])
                offset = match.start()
            elif match[0] in "]}":
                _parse_json("".join([*stack.pop(), text[offset : match.end()]]))
                offset = match.end()
        depth -= match[0] in "]}"
    if depth:
        raise ValueError("the brackets do not match")
    return _parse_json("".join([*stack[0], text[offset:]]))


def parse_json_object_exact(text: str) -> dict | None:
    """Parse one complete JSON object into a dict, or return None. Duplicate keys keep their last value."""
    try:
        try:
            parsed = _parse_json(text)
        except RecursionError:
            parsed = _parse_deep_json(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_json_string(value: Column) -> Column:
    """Return a VARIANT's value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_json_true(value: Column) -> Column:
    """Check whether a VARIANT is the JSON literal true, as opposed to "true", 1 or a missing value."""
    return F.to_json(value).eqNullSafe("true")


# Parsing of flat HTML tables in OCR text, which are too often truncated or unbalanced for Spark's XPath functions.

_TAG_PATTERN = "<[A-Za-z/!?][^>]*+>"
# Entities decoded by `extract_cell_text`. The ampersand comes last to avoid double decoding.
_BASIC_ENTITIES = {"&nbsp;": "\xa0", "&lt;": "<", "&gt;": ">", "&amp;": "&"}
# Capture at most eight digits: that already exceeds the Unicode range, and Python's int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


def _build_element_pattern(tag: str, terminator_tags: str) -> str:
    """Build a regex for an opening tag and its content, up to one of `terminator_tags` or the end of the text."""
    return rf"(?i)<{tag}(?:{SPACE}[^>]*+)?>(?:[^<]++|<(?!(?:{terminator_tags})[{SPACE}>]))*+"


def split_at_table(text: Column | str) -> Column:
    """Split the text at the first table tag into [prose, markup], or return [prose] if there is no table."""
    return F.split(text, rf"(?i)<table[{SPACE}>]", 2)


def extract_table_rows(markup: Column | str) -> Column:
    """Extract all tr elements in order. An unclosed row ends at the next row or the end of the table or text."""
    return F.regexp_extract_all(
        markup, F.lit(_build_element_pattern("tr", "/?tr|/table")), 0
    )


def extract_row_cells(row: Column | str) -> Column:
    """Extract a row's td elements in order. An unclosed cell ends at the next cell or the end of the row."""
    return F.regexp_extract_all(row, F.lit(_build_element_pattern("td", "/?td|th")), 0)


def is_header_row(row: Column) -> Column:
    """Check whether a row contains a th cell."""
    return row.rlike(rf"(?i)<th[{SPACE}/>]")


def has_colspan(cell: Column) -> Column:
    """Check whether the opening td tag has a colspan other than 1."""
    return cell.rlike(
        rf"""(?i)\A<td[^>]*?{SPACE}colspan{SPACE}*+=[{SPACE}"']*+(?!0*1[{SPACE}"'/>])"""
    )


def _reduce_entities(markups: pa.Array) -> pa.Array:
    def normalize(markup: str) -> str:
        segments = re.split(
            f"({_TAG_PATTERN})", _DECIMAL_REFERENCE.sub(r"&#\1", markup)
        )
        segments[::2] = (
            html.escape(html.unescape(text), quote=False) for text in segments[::2]
        )
        return "".join(segments)

    return pa.array(
        [markup and normalize(markup) for markup in markups.to_pylist()], pa.string()
    )


def normalize_entities(markup: Column) -> Column:
    """Decode HTML5 character references, leaving only basic entities for `extract_cell_text` to decode.

    Only markup that contains a non-basic reference is sent to the Python UDF.
    """
    has_other_entities = markup.rlike(f"(?!{'|'.join(_BASIC_ENTITIES)})&")
    normalized = F.arrow_udf(_reduce_entities, "string")(
        F.when(markup.contains("&") & has_other_entities, markup)
    )
    return F.coalesce(normalized, markup)


def _decode_basic_entities(piece: Column) -> Column:
    for entity, character in _BASIC_ENTITIES.items():
        piece = F.replace(piece, F.lit(entity), F.lit(character))
    return trim(piece)


def extract_cell_text(cell: Column) -> Column:
    """Decode, trim and concatenate the text nodes of a td element already processed by `normalize_entities`."""
    decoded_text = F.array_join(
        F.transform(F.split(cell, _TAG_PATTERN), _decode_basic_entities), ""
    )
    plain_text = trim(
        F.regexp_replace(
            cell, rf"(?<!{SPACE}){SPACE}*+(?:{_TAG_PATTERN}{SPACE}*+)++", ""
        )
    )
    return F.when(cell.contains("&"), decoded_text).otherwise(plain_text)
