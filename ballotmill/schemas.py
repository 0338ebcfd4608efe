"""Explicit schemas for the input and store tables, so that reads never need schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_REAL = DoubleType()
_TIME = TimestampType()
_BYTES = BinaryType()


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


RASTER_SCHEMA = _build_schema(
    page_no=_INT, height=_INT, width=_INT, channels=_INT, pixels=_BYTES
)

SCHEMAS = {
    "form_scans": _build_schema(
        form_id=_LONG,
        file_path=_TEXT,
        page_count=_INT,
        uploaded_at=_TIME,
        rasters=ArrayType(RASTER_SCHEMA),
    ),
    "ocr_responses": _build_schema(
        response_id=_LONG,
        form_id=_LONG,
        page_no=_INT,
        answered_at=_TIME,
        http_status=_INT,
        body=_TEXT,
    ),
    "form_entries": _build_schema(
        entry_id=_LONG,
        unit_folder=_TEXT,
        election_type=_TEXT,
        entry_kind=_TEXT,
        line_no=_INT,
        name=_TEXT,
        party=_TEXT,
        digit_text=_TEXT,
        word=_TEXT,
        checked_count=_INT,
    ),
    "rosters": _build_schema(
        province=_TEXT, area=_TEXT, ballot_no=_INT, name=_TEXT, party=_TEXT
    ),
    "tally_files": _build_schema(file_path=_TEXT, modified_at=_TIME, content=_BYTES),
    "late_files": _build_schema(file_path=_TEXT, modified_at=_TIME, content=_BYTES),
    "coordinates": _build_schema(
        district=_TEXT, subdistrict=_TEXT, area=_TEXT, lat=_REAL, lon=_REAL
    ),
    "locations": _build_schema(
        lid=_TEXT,
        election_year=_TEXT,
        province=_TEXT,
        area=_TEXT,
        district=_TEXT,
        subdistrict=_TEXT,
        unit=_TEXT,
        location_type=_TEXT,
    ),
    "parties": _build_schema(pid=_LONG, name=_TEXT),
    "candidates": _build_schema(
        cid=_TEXT, candidate_number=_INT, name=_TEXT, party_number=_LONG
    ),
    "ballot_stats": _build_schema(
        stat_id=_LONG,
        location_key=_TEXT,
        election_type=_TEXT,
        total_voters=_INT,
        voters_turnout=_INT,
        valid_ballots=_INT,
        invalid_ballots=_INT,
        blank_ballots=_INT,
        remaining_ballots=_INT,
        source_file=_TEXT,
    ),
    "votes": _build_schema(
        vid=_LONG,
        location_key=_TEXT,
        election_type=_TEXT,
        candidate_key=_TEXT,
        party_key=_LONG,
        votes_received=_INT,
        source_file=_TEXT,
    ),
    "processed_files": _build_schema(filename=_TEXT, processed_at=_TIME),
    "load_failures": _build_schema(
        failed_at=_TIME, filename=_TEXT, folder=_TEXT, error=_TEXT
    ),
    "load_reports": _build_schema(
        run_no=_INT, finished_at=_TIME, section=_TEXT, item=_TEXT, amount=_LONG
    ),
}

STORE_TABLES = (
    "locations",
    "parties",
    "candidates",
    "ballot_stats",
    "votes",
    "processed_files",
)
FACT_TABLES = ("ballot_stats", "votes")
LOAD_LOG_TABLES = ("load_failures", "load_reports")

# Partition column of the fact tables in a store that has been partitioned by province.
PROVINCE_KEY = "province_key"

# Maps the short measure names used in results to the six `ballot_stats` columns.
MEASURES = {
    "eligible": "total_voters",
    "turnout": "voters_turnout",
    "valid": "valid_ballots",
    "invalid": "invalid_ballots",
    "blank": "blank_ballots",
    "remaining": "remaining_ballots",
}
