"""Column expressions for normalizing text and parsing a form's location from folder paths and file names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotmill import vocabulary as V

# Text normalization shared by every stage: Unicode whitespace, Thai digits and captions.

# Unicode White_Space characters, as a character set for trimming and as a regex class.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
SPACE = r"\p{IsWhite_Space}"

THAI = r"\p{InThai}"
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in trim leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace."""
    return F.regexp_replace(text, f"{SPACE}+", "")


def remove_captions(text: Column | str, *captions: str) -> Column:
    """Remove all occurrences of each caption, in the given order, then trim."""
    for caption in captions:
        text = F.replace(text, F.lit(caption))
    return trim(text)


def to_ascii_digits(text: Column | str, dropping: str = "") -> Column:
    """Convert Thai digits to 0-9 and remove the characters in `dropping`."""
    return F.translate(text, THAI_DIGITS + dropping, ASCII_DIGITS)


def unit_sort_key(label: Column | str) -> Column:
    """Return a natural sort key ("2" before "10") from the first digit sequence, of any length, defaulting to 0."""
    digits = F.regexp_extract(to_ascii_digits(label), r"(?=\d)0*(\d*)", 1)
    return F.struct(F.length(digits), digits)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array of single-line strings from one literal, which the optimizer constant-folds."""
    return F.split(F.lit("\n".join(values)), "\n")


def build_longest_match_pattern(words: Iterable[str]) -> str:
    """Build a regex alternation that prefers the longest matching word. The words are not escaped."""
    return "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"


# Location fields encoded in scan folder paths and tally file names.

FOLDER_CAPTIONS = {
    "province": V.PROVINCE_CAPTION,
    "area": V.AREA_CAPTIONS[0],
    "district": V.DISTRICT_CAPTION,
    "subdistrict": V.SUBDISTRICT_CAPTION,
    "unit": V.UNIT_CAPTION,
}
LEVELS = tuple(FOLDER_CAPTIONS)


def base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def get_parent_folder(path: Column | str) -> Column:
    """Return the path without its last segment, or an empty string for a file at the root."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def is_unit_folder(folder: Column | str) -> Column:
    """Check whether a folder path has exactly the five levels from province to unit."""
    return F.size(F.split(folder, "/")) == len(LEVELS)


def parse_folder_levels(folder: Column | str) -> dict[str, Column]:
    """Parse a unit folder path into columns keyed by level name, with captions removed."""
    levels = F.split(folder, "/")
    return {
        name: remove_captions(F.get(levels, i), caption)
        for i, (name, caption) in enumerate(FOLDER_CAPTIONS.items())
    }


def build_tally_stem(folder: Column | str, election_type: Column | str) -> Column:
    """Build the path prefix of a form's two tally files: district/subdistrict/ and the name up to the file kind."""
    levels = parse_folder_levels(folder)
    district, subdistrict = (F.get(F.split(folder, "/"), i) for i in (2, 3))
    area = F.concat(F.lit(V.AREA_CAPTIONS[-1]), levels["area"])
    unit = F.concat(F.lit(V.UNIT_CAPTION), levels["unit"])
    name = F.concat_ws(
        "_", levels["province"], area, district, subdistrict, unit, election_type
    )
    return F.concat_ws("/", district, subdistrict, name)


def build_tally_path(stem: Column | str, file_kind: str) -> Column:
    """Build the path of a form's check file or score file."""
    return F.concat(stem, F.lit(f"_{file_kind}.csv"))


def split_filename(filename: Column | str) -> Column:
    """Split a base name on underscores after removing every occurrence of ".csv"."""
    return F.split(F.replace(filename, F.lit(".csv")), "_")


def _is_counting_set(parts: Column) -> Column:
    return F.get(parts, 2) == V.OUTSIDE_MARKER


def is_valid_filename(parts: Column) -> Column:
    """Check whether a file name has a part for every level. Shorter names would put values in the wrong fields."""
    return F.size(parts) >= F.when(_is_counting_set(parts), 5).otherwise(7)


def parse_filename_fields(parts: Column) -> dict[str, Column]:
    """Parse the levels, election_type and file_kind. District and subdistrict are empty for a counting set."""
    is_counting_set = _is_counting_set(parts)

    def get_part(position: int, *captions: str) -> Column:
        return remove_captions(F.try_element_at(parts, F.lit(position)), *captions)

    return {
        "province": get_part(1, V.PROVINCE_CAPTION),
        "area": get_part(2, *V.AREA_CAPTIONS),
        "district": F.when(is_counting_set, "").otherwise(
            get_part(3, V.DISTRICT_CAPTION)
        ),
        "subdistrict": F.when(is_counting_set, "").otherwise(
            get_part(4, V.SUBDISTRICT_CAPTION)
        ),
        "unit": F.when(is_counting_set, get_part(-3, V.SET_CAPTION)).otherwise(
            get_part(5, V.UNIT_CAPTION)
        ),
        "election_type": get_part(-2),
        "file_kind": get_part(-1),
    }


def load_priority(filename: Column) -> Column:
    """Return a file's load order. Party-list scores go first, as they define the parties that candidates reference."""
    return (
        F.when(filename.contains(f"{V.LIST}_{V.SCORES}"), 0)
        .when(filename.contains(V.LIST), 1)
        .otherwise(2)
    )
