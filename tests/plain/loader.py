"""Reference implementation of tally file parsing and sequential loading into an in-memory store."""

import copy
import re

from ballotmill.schemas import STORE_TABLES
from ballotmill.vocabulary import (
    CHECK,
    DOMESTIC,
    HEADER_LABELS,
    OUTSIDE,
    OUTSIDE_MARKER,
    SCORES,
)
from tests.plain.words import LIST, to_ascii, trim


def base_name(file):
    return file["file_path"].split("/")[-1]


def parse_name(filename):
    parts = filename.replace(".csv", "").split("_")
    match parts:
        case [province, area, marker, *_, election_type, kind] if (
            marker == OUTSIDE_MARKER
        ):
            location = ["", "", parts[-3].replace("ชุดที่", "")]
        case [province, area, district, subdistrict, unit, *_, election_type, kind]:
            location = [
                text.replace(prefix, "")
                for text, prefix in zip(
                    (district, subdistrict, unit), ("อำเภอ", "ตำบล", "หน่วยที่")
                )
            ]
        case _:
            return None
    for caption in ("เขตเลือกตั้งที่", "เขตเลือกตั้ง", "เขต"):
        area = area.replace(caption, "")
    levels = [
        trim(level)
        for level in ("2566", province.replace("จังหวัด", ""), area, *location)
    ]
    fields = dict(
        zip(
            ("election_year", "province", "area", "district", "subdistrict", "unit"),
            levels,
        )
    )
    fields |= {
        "lid": "-".join(filter(None, levels)),
        "election_type": trim(election_type),
        "file_kind": trim(kind),
    }
    if fields["district"] or fields["subdistrict"]:
        return fields | {"location_type": DOMESTIC}
    return fields | {"location_type": OUTSIDE, "district": None, "subdistrict": None}


def split_csv(text):
    """Parse CSV text character by character into lists of fields. Return None on an unterminated quote."""
    records = []
    fields = []
    field = ""
    pos = 0
    line_start = 0
    field_start = 0
    while pos <= len(text):
        if pos == field_start and text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        elif pos == len(text) or text.startswith(("\n", "\r\n"), pos):
            if pos > line_start:
                records.append([*fields, field])
            pos += 2 if text.startswith("\r", pos) else 1
            fields = []
            field = ""
            line_start = pos
            field_start = pos
        elif text[pos] == ",":
            pos += 1
            fields = [*fields, field]
            field = ""
            field_start = pos
        else:
            field += text[pos]
            pos += 1
    return records


def read_csv(content):
    """Return (header, records as dicts), or None if the content cannot be parsed."""
    try:
        records = split_csv(content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return None
    if not records or max(map(len, records)) > len(records[0]):
        return None
    header, *rows = records
    return header, [
        {name: (row + [""] * len(header))[header.index(name)] for name in header}
        for row in rows
    ]


def number(text):
    """Parse a field as an integer, or return None if it is not numeric. Raise OverflowError beyond 32 bits."""
    text = to_ascii(trim(text.replace(",", "")))
    if not re.fullmatch(
        r"(?ia)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)", text
    ):
        return None
    if not -(2**31) <= int(float(text)) < 2**31:
        raise OverflowError(text)
    return int(float(text))


def _parse_stats(rows, location_type):
    text_by_label = {row["รายการ"]: row["ตัวเลข"] for row in rows}

    def get_count(name):
        return (
            number(
                next(
                    (
                        text_by_label[label]
                        for label in HEADER_LABELS[name]
                        if label in text_by_label
                    ),
                    "",
                )
            )
            or 0
        )

    voters = (
        (get_count("used"),) * 2
        if location_type == OUTSIDE
        else (get_count("eligible"), get_count("turnout") or get_count("used"))
    )
    ballots = {
        f"{name}_ballots": get_count(name)
        for name in ("valid", "invalid", "blank", "remaining")
    }
    return dict(zip(("total_voters", "voters_turnout"), voters)) | ballots


def _parse_vote(row_no, row, election_type):
    vote = {"row_no": row_no, "votes_received": number(row["คะแนน"]) or 0}
    ballot_no = number(row["หมายเลข"]) or 0
    if election_type == LIST:
        return vote | {
            "party_key": ballot_no,
            "candidate_name": None,
            "candidate_number": None,
            "party": trim(row["ชื่อพรรค"]),
        }
    candidate = {
        "candidate_name": trim(row["ชื่อผู้สมัคร"]),
        "candidate_number": ballot_no,
    }
    return vote | candidate | {"party_key": None, "party": trim(row["พรรค"])}


def sound(file):
    """Return the file with its parsed filename fields and fact rows, or None if it is invalid."""
    name_fields = parse_name(base_name(file))
    table = read_csv(file["content"])
    if not name_fields or not table:
        return None
    (header, rows), kind, election_type = (
        table,
        name_fields["file_kind"],
        name_fields["election_type"],
    )
    score_columns = {"หมายเลข", "คะแนน"} | (
        {"ชื่อพรรค"} if election_type == LIST else {"ชื่อผู้สมัคร", "พรรค"}
    )
    if {CHECK: {"รายการ", "ตัวเลข"}, SCORES: score_columns}.get(kind, set()) - set(
        header
    ):
        return None
    lineage = {
        "source_file": base_name(file),
        "location_key": name_fields["lid"],
        "election_type": election_type,
    }
    try:
        stats = (
            [lineage | _parse_stats(rows, name_fields["location_type"])]
            if kind == CHECK
            else []
        )
        votes = (
            [lineage | _parse_vote(*row, election_type) for row in enumerate(rows, 1)]
            if kind == SCORES
            else []
        )
    except OverflowError:
        return None
    return (
        file
        | name_fields
        | {"filename": base_name(file), "ballot_stats": stats, "votes": votes}
    )


def failure_reason(file):
    """Return why a file with a valid name failed validation. If its header alone passes, the cause must be overflow."""
    if not (table := read_csv(file["content"])):
        return "unreadable"
    header = ",".join('"' + name.replace('"', '""') + '"' for name in table[0])
    return (
        "overflow" if sound(file | {"content": header.encode()}) else "missing_column"
    )


def classify_files(files, processed_files, sort_key=lambda file: file["file_path"]):
    processed_names = {entry["filename"] for entry in processed_files}
    loaded_names = set()
    classified = []
    for file in sorted(files, key=sort_key):
        name = base_name(file)
        if not name.endswith(".csv"):
            outcome = "ignored"
        elif name in processed_names:
            outcome = "known"
        elif not sound(file):
            outcome = "failed" if parse_name(name) else "bad_name"
        else:
            outcome = "duplicate" if name in loaded_names else "loaded"
            file = sound(file)
            loaded_names.add(name)
        classified.append(file | {"filename": name, "outcome": outcome})
    return classified


def loadable_files(*args):
    return [file for file in classify_files(*args) if file["outcome"] == "loaded"]


def resolve_party(text, parties):
    """Resolve a free-text party name to (pid, matched_by), preferring exact over substring matches."""
    normalized = trim(text.replace("พรรค", ""))
    exact = [party["pid"] for party in parties if text and party["name"] == text]
    partial = [
        (len(party["name"]), party["pid"])
        for party in parties
        if normalized and normalized in party["name"]
    ]
    return (
        (min(exact), "exact")
        if exact
        else (min(partial)[1], "contained") if partial else (None, "none")
    )


class Store(dict):
    """In-memory store holding each of the six tables as a list of rows."""

    def __init__(self, tables=None):
        super().__init__(
            {
                name: copy.deepcopy(tables[name]) if tables is not None else []
                for name in STORE_TABLES
            }
        )

    def load(self, files, *sort_args):
        return self.add(loadable_files(files, self["processed_files"], *sort_args))

    def add(self, files):
        location_ids = {location["lid"] for location in self["locations"]}
        sorted_candidates = sorted(
            self["candidates"], key=lambda candidate: candidate["cid"], reverse=True
        )
        candidates_by_key = {
            (candidate["name"], candidate["candidate_number"]): candidate
            for candidate in sorted_candidates
        }
        load_order = {
            file["filename"]: (
                f"{LIST}_{SCORES}" not in file["filename"],
                LIST not in file["filename"],
            )
            for file in files
        }
        files = sorted(
            files, key=lambda file: (load_order[file["filename"]], file["file_path"])
        )
        for file in files:
            if file["lid"] not in location_ids:
                location_ids.add(file["lid"])
                self["locations"].append(file | {"is_new": True})
            self["ballot_stats"] += file["ballot_stats"]
            self["processed_files"].append({"filename": file["filename"]})
        votes = [
            vote | {"candidate_key": None} for file in files for vote in file["votes"]
        ]
        for vote in votes:
            if vote["party_key"] is not None and all(
                party["pid"] != vote["party_key"] for party in self["parties"]
            ):
                self["parties"].append(
                    {"pid": vote["party_key"], "name": vote["party"], "is_new": True}
                )
        for vote in (vote for vote in votes if vote["party_key"] is None):
            name, ballot_no = key = vote["candidate_name"], vote["candidate_number"]
            if key not in candidates_by_key:
                candidates_by_key[key] = {
                    "cid": f"new {key}",
                    "name": name,
                    "candidate_number": ballot_no,
                    "party_number": None,
                }
                self["candidates"].append(candidates_by_key[key])
            if candidates_by_key[key]["party_number"] is None:
                candidates_by_key[key]["party_number"] = resolve_party(
                    vote["party"], self["parties"]
                )[0]
            vote["candidate_key"] = candidates_by_key[key]["cid"]
        self["votes"] += votes
        return self

    def delete(self, filenames):
        for table, column in (
            ("ballot_stats", "source_file"),
            ("votes", "source_file"),
            ("processed_files", "filename"),
        ):
            self[table] = [row for row in self[table] if row[column] not in filenames]
        return self

    def relink(self, files):
        party_by_candidate = {}
        for file in sorted(files, key=lambda file: file["file_path"]):
            table = (
                base_name(file).endswith(".csv")
                and SCORES in base_name(file)
                and read_csv(file["content"])
            )
            for row in (
                table[1]
                if table and {"หมายเลข", "ชื่อผู้สมัคร", "พรรค"} <= set(table[0])
                else []
            ):
                pid, _ = resolve_party(trim(row["พรรค"]), self["parties"])
                try:
                    party_by_candidate |= (
                        {}
                        if pid is None
                        else {(trim(row["ชื่อผู้สมัคร"]), number(row["หมายเลข"])): pid}
                    )
                except OverflowError:
                    pass
        for candidate in self["candidates"]:
            if candidate["party_number"] is None:
                candidate["party_number"] = party_by_candidate.get(
                    (candidate["name"], candidate["candidate_number"])
                )
        return self

    def totals(self, column):
        """Group the fact tables by `column` and return a function that looks up row counts and sums by key."""
        groups = {}
        for table, measure in (
            ("ballot_stats", "valid_ballots"),
            ("votes", "votes_received"),
        ):
            for row in self[table]:
                groups.setdefault((table, row[column]), []).append(row[measure])

        def get_totals(key):
            stats = groups.get(("ballot_stats", key), [])
            votes = groups.get(("votes", key), [])
            return {
                "stats_rows": len(stats),
                "vote_rows": len(votes),
                "valid_ballots": sum(stats),
                "votes": sum(votes),
            }

        return get_totals
