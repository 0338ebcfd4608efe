"""Reference implementation of scan cataloging, OCR response decoding, extraction and export."""

import csv
import html
import io
import json
import re

from ballotmill.vocabulary import HEADER_CAPTIONS, HEADER_LABELS
from tests.plain.words import (
    CONST,
    LIST,
    SPACES,
    validate_entry,
    diagnose_form,
    edits,
    extract_thai_letters,
    to_ascii,
    trim,
)

SPACE = f"[{SPACES}]"
PHRASE = rf"จำนวน{SPACE}+([0-9๐-๙,]+){SPACE}+(?:คน|บัตร){SPACE}*\(([^)]+)\)"
LEVELS = {
    "province": "จังหวัด",
    "area": "เขตเลือกตั้งที่",
    "district": "อำเภอ",
    "subdistrict": "ตำบล",
    "unit": "หน่วยที่",
}


def parse_levels(folder):
    return {
        name: trim(part.replace(caption, ""))
        for (name, caption), part in zip(LEVELS.items(), folder.split("/"))
    }


def catalog(scans):
    forms = [
        {
            "form_id": scan["form_id"],
            "file_path": scan["file_path"],
            "unit_folder": scan["file_path"].rsplit("/", 1)[0],
            "election_type": LIST if scan["page_count"] == 4 else CONST,
            "rasters": scan["rasters"],
            **parse_levels(scan["file_path"]),
        }
        for scan in scans
        if scan["file_path"].endswith(".pdf")
        and scan["file_path"].count("/") == 5
        and scan["page_count"] is not None
    ]
    forms.sort(key=lambda form: form["file_path"])
    last_paths = {
        (form["unit_folder"], form["election_type"]): form["file_path"]
        for form in forms
    }
    for form in forms:
        form["chosen"] = (
            last_paths[form["unit_folder"], form["election_type"]] == form["file_path"]
        )
        form["needed_pages"] = (
            {LIST: 3, CONST: 1}[form["election_type"]] if form["chosen"] else None
        )
    return forms


def unit_scans(scans):
    forms = {form["file_path"]: form for form in catalog(scans)}
    units = {}
    for scan in (scan for scan in scans if scan["file_path"].count("/") == 5):
        path = scan["file_path"]
        folder = scan["file_path"].rsplit("/", 1)[0]
        defaults = dict.fromkeys(("list_path", "const_path")) | dict.fromkeys(
            ("ignored", "unreadable", "superseded"), 0
        )
        unit = units.setdefault(
            folder,
            defaults
            | {"unit_folder": folder, "province": parse_levels(folder)["province"]},
        )
        if path in forms and forms[path]["chosen"]:
            unit[
                "list_path" if forms[path]["election_type"] == LIST else "const_path"
            ] = path
        else:
            unit[
                (
                    "superseded"
                    if path in forms
                    else "unreadable" if path.endswith(".pdf") else "ignored"
                )
            ] += 1
    return list(units.values())


def _parse_json_object(text):
    try:
        parsed = json.loads(text)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _get_nested(value, *path):
    for key in path:
        if not isinstance(value, list if key == 0 else dict) or not value:
            return None
        value = value[0] if key == 0 else value.get(key)
    return value


def decode(response):
    payload = _parse_json_object(response["body"])
    if response["http_status"] != 200 or payload is None:
        outcome = "bad_json" if response["http_status"] == 200 else "http_error"
        return response | {"outcome": outcome, "page_text": None, "failed_results": 0}
    results = payload["results"] if isinstance(payload.get("results"), list) else []
    successful = [
        result for result in results if _get_nested(result, "success") is True
    ]
    texts = []
    for content in (
        _get_nested(result, "message", "choices", 0, "message", "content")
        for result in successful
    ):
        if isinstance(content, str):
            natural_text = _get_nested(_parse_json_object(content), "natural_text")
            texts.append(natural_text if isinstance(natural_text, str) else content)
    return response | {
        "outcome": "ok" if texts else "no_text",
        "page_text": "\n".join(texts) if texts else None,
        "failed_results": len(results) - len(successful),
    }


def decode_replies(responses):
    """Deduplicate and decode responses, oldest first, flagging the latest successful one per page."""
    distinct = {response["response_id"]: response for response in responses}.values()
    decoded = sorted(
        map(decode, distinct),
        key=lambda reply: (reply["answered_at"], reply["response_id"]),
    )
    current = {
        (reply["form_id"], reply["page_no"]): reply
        for reply in decoded
        if reply["outcome"] == "ok"
    }
    return [
        reply
        | {"is_current": current.get((reply["form_id"], reply["page_no"])) is reply}
        for reply in decoded
    ]


def read_forms(tables):
    """Return the chosen forms with their ballot lines and the current OCR response for each required page."""
    current = {
        (r["form_id"], r["page_no"]): r
        for r in decode_replies(tables["ocr_responses"])
        if r["is_current"]
    }
    party_list = [
        {"ballot_no": party["pid"], "name": party["name"], "party": None}
        for party in tables["parties"]
    ]
    forms = [form for form in catalog(tables["form_scans"]) if form["chosen"]]
    for form in forms:
        keys = [
            (form["form_id"], page_no) for page_no in range(1, form["needed_pages"] + 1)
        ]
        form["pages"] = {key[1]: current[key] for key in keys if key in current}
        roster = [
            line
            for line in tables["rosters"]
            if all(line[level] == form[level] for level in ("province", "area"))
        ]
        form["lines"] = sorted(
            party_list if form["election_type"] == LIST else roster,
            key=lambda line: line["ballot_no"],
        )
    return forms


def _find_table_start(text):
    match = re.search(f"<table[{SPACES}>]", text, re.I)
    return match.start() if match else None


def text_before_table(form):
    text = form["pages"][1]["page_text"]
    return text[: _find_table_start(text)]


def align_header(text):
    """Return the eight header slots, filled from the best order-preserving alignment of phrases to captions."""
    phrases, alignments = list(re.finditer(PHRASE, text)), [[]]
    for phrase_no, phrase in enumerate(phrases, start=1):
        prefix = text[
            phrases[phrase_no - 2].end() if phrase_no > 1 else 0 : phrase.start()
        ].split("\n")[-1]
        caption = extract_thai_letters(to_ascii(prefix))
        matching_slots = [
            slot
            for slot, expected in enumerate(HEADER_CAPTIONS, start=1)
            if edits(caption, expected) <= 2
        ]
        alignments += [
            [*pairs, (slot, phrase_no)]
            for pairs in alignments
            for slot in matching_slots
            if not pairs or pairs[-1][0] < slot
        ]
    slots = [
        {"slot": slot, "phrase_no": None, "digit": None, "word": None}
        for slot in range(1, 9)
    ]
    for slot, phrase_no in min(alignments, key=lambda pairs: (-len(pairs), pairs)):
        digits = phrases[phrase_no - 1][1].replace(",", "")
        word = phrases[phrase_no - 1][2]
        slots[slot - 1] |= {
            "phrase_no": phrase_no,
            "digit": int(digits) if 1 <= len(digits) <= 12 else None,
            "word": word,
        }
    return slots


def header(form):
    phrases = re.findall(PHRASE, text_before_table(form))
    slots = []
    for slot, (number, word) in zip(range(1, 9), phrases + [("0", "")] * 8):
        digits = number.replace(",", "")
        digit = int(digits) if 1 <= len(digits) <= 12 else None
        slots.append(
            {
                "form_id": form["form_id"],
                "slot": slot,
                "digit": digit,
                "word": word,
                "phrases": len(phrases),
            }
        )
    return slots


def _parse_table_rows(markup):
    """Return the cells of each <tr>, including unclosed rows. Rows containing a <th> yield an empty list."""
    rows, row, cell = [], None, None
    for index, token in enumerate(re.split("(<[A-Za-z/!?][^>]*>)", markup)):
        tag = re.match(rf"<(/?t[rdh]|/table)(?:{SPACE}[^>]*)?>\Z", token, re.I)
        name = tag.group(1).lower() if tag else None
        if name in ("tr", "/tr", "/table"):
            row, cell = {"cells": [], "heading": False} if name == "tr" else None, None
            rows += [row] if row else []
        elif row is None:
            continue
        elif name == "th":
            row["heading"] = True
        elif name == "td":
            colspan = re.search(r"""\scolspan\s*=["'\s]*(\w*)""", token, re.I)
            cell = {"text": "", "wide": bool(colspan) and colspan.group(1) != "1"}
            row["cells"].append(cell)
        elif name == "/td":
            cell = None
        elif cell and index % 2 == 0:
            cell["text"] += trim(html.unescape(token))
    return [[] if row["heading"] else row["cells"] for row in rows]


def parse_score_rows(form):
    column = 2 if form["election_type"] == LIST else 3
    rows = []
    for page_no, reply in sorted(form["pages"].items()):
        start = _find_table_start(reply["page_text"])
        markup = "" if start is None and page_no == 1 else reply["page_text"][start:]
        for row_no, cells in enumerate(_parse_table_rows(markup), 1):
            if len(cells) <= column or not re.fullmatch(
                "[0-9๐-๙]{1,9}", ballot_no := cells[0]["text"].replace(".", "")
            ):
                continue
            score_text = re.search(
                "(?s)[0-9].*|\\Z", to_ascii(cells[column]["text"])
            ).group()
            next_cell_text = (
                ""
                if cells[column]["wide"]
                else "".join(cell["text"] for cell in cells[column + 1 : column + 2])
            )
            merged = re.match(rf"([0-9]+){SPACE}*\(([^)]+)\)", score_text)
            digit_text, word = (
                merged.groups() if merged else (score_text, next_cell_text.strip("()"))
            )
            position = {
                "form_id": form["form_id"],
                "page_no": page_no,
                "row_no": row_no,
            }
            rows.append(
                position
                | {
                    "ballot_no": int(ballot_no),
                    "digit_text": digit_text,
                    "word": trim(word),
                }
            )
    return rows


def scores(form):
    last_rows = {
        row["ballot_no"]: row | {"seen": True} for row in parse_score_rows(form)
    }
    default_row = {
        "form_id": form["form_id"],
        "digit_text": "0",
        "word": "",
        "seen": False,
    }
    return [
        line | last_rows.get(line["ballot_no"], default_row) for line in form["lines"]
    ]


def build_form_files(folder, election_type, entries):
    """Build the check and score CSV files for a form."""
    level, (_, _, district, subdistrict, _) = parse_levels(folder), folder.split("/")
    name = f"{level['province']}_เขต{level['area']}_{district}_{subdistrict}_หน่วยที่{level['unit']}_{election_type}"
    name_columns = (
        {"name": "ชื่อพรรค"}
        if election_type == LIST
        else {"name": "ชื่อผู้สมัคร", "party": "พรรค"}
    )
    layouts = (
        ("check", "header", {"name": "รายการ", "final_count": "ตัวเลข"}),
        (
            "ผลคะแนน",
            "score",
            {"line_no": "หมายเลข", **name_columns, "final_count": "คะแนน"},
        ),
    )
    files = []
    for kind, entry_kind, columns in layouts:
        lines = sorted(
            (entry for entry in entries if entry["entry_kind"] == entry_kind),
            key=lambda line: line["line_no"],
        )
        buffer = io.StringIO()
        csv.DictWriter(buffer, columns, extrasaction="ignore").writerows(
            [columns, *lines]
        )
        path = f"{district}/{subdistrict}/{name}_{kind}.csv"
        files.append(
            {"file_path": path, "records": len(lines), "csv_text": buffer.getvalue()}
        )
    return files


def digitize_forms(tables, header=header, mend=list):
    """Return every complete form with its counts, verdict and export files."""
    labels = [names[0] for names in HEADER_LABELS.values()]
    digitized = []
    for form in read_forms(tables):
        if len(form["pages"]) < form["needed_pages"] or (
            form["election_type"] == CONST and not form["lines"]
        ):
            continue
        slots = [
            validate_entry(
                s | {"entry_kind": "header", "line_no": s["slot"], "name": n}
            )
            for s, n in zip(header(form), labels)
        ]
        lines = [
            validate_entry(line | {"entry_kind": "score", "line_no": line["ballot_no"]})
            for line in scores(form)
        ]
        entries = mend(slots + lines)
        slots, lines = entries[: len(slots)], entries[len(slots) :]
        files = build_form_files(
            form["unit_folder"], form["election_type"], slots + lines
        )
        summary = {
            "entries": entries,
            "unreadable": sum(entry["final_count"] is None for entry in entries),
            "header_counts": [slot["final_count"] for slot in slots],
            "scores": [line["final_count"] for line in lines],
            "recovered": sum(entry["recovered"] for entry in slots + lines),
            "mismatches": sum(entry["word_differs"] for entry in slots + lines),
            "check_path": files[0]["file_path"],
            "score_path": files[1]["file_path"],
            "files": files,
            "completed_at": max(
                reply["answered_at"] for reply in form["pages"].values()
            ),
        }
        digitized.append(
            form | summary | diagnose_form(slots + lines, form["election_type"])
        )
    return digitized
