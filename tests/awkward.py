"""Generate a small election dataset in which nearly every row is an edge case.

All names, responses and files are synthetic test data, and the malformed ones are intentional.
"""

import json
import math
import random

from ballotmill.vocabulary import (
    CHECK,
    CONST,
    DOMESTIC,
    HEADER_LABELS,
    LIST,
    OUTSIDE,
    OUTSIDE_MARKER,
    SCORES,
)
from tests.plain.words import numeral
from tests.support import at_minute

PARTIES = [
    (1, "พรรคกข"),
    (2, "พรรคก"),
    (3, "พรรคกข"),
    (4, " พรรคก\xa0"),
    (5, "พรรค_%"),
    (6, "พรรคยาวมากมาย"),
    (7, ""),
    (9, "พรรค"),
]
TYPED_PARTIES = [
    "พรรคก",
    " พรรคกข\t",
    "ก",
    "ข",
    "มากมาย",
    "พรรค มาก",
    "_",
    "%%",
    "",
    "พรรค",
    "พรรคพรรค",
    "ไม่มี",
    "ใหม่",
]
NAMES = [
    "นาย กา",
    "นายกา",
    "นายกาง",
    "นายขาง",
    "นายขางง",
    "นาง ข,ค",
    'นาง "ง"',
    "nan",
    "",
    "A",
    "a",
    "𝒜b",
    "ｚb",
]
JUNK_NUMBERS = [
    "",
    "-",
    "12d",
    "nan",
    "1,234",
    " ๑๒ ",
    "1.9",
    "-1.9",
    "1e2",
    ".5e1",
    "5.",
    "+7",
    "1 2",
    "0x1",
    "1_0",
    "2147483647.9",
]
OVERFLOWS = ["2147483648", "-Inf", "1e400", "infinity"]


def make_reply_body(content, extra_fields=""):
    """Build a successful OCR response body with a single result."""
    result = {
        "success": True,
        "message": {"choices": [{"message": {"content": content}}]},
    }
    return json.dumps({"results": [result]})[:-1] + extra_fields + "}"


# Maps each response body to its expected outcome and page text.
EDGE_CASE_BODIES = {
    make_reply_body("T", ',"id":1,"id":2'): ("ok", "T"),
    make_reply_body("T", ',"results":[]'): ("no_text", None),
    make_reply_body("T", f',"deep":{"[" * 1500}{"]" * 1500},"long":{"9" * 5000}'): (
        "ok",
        "T",
    ),
    make_reply_body("T", ',"deep":' + '[{"]\\"":' * 50_000 + "1" + "}]" * 50_000): (
        "ok",
        "T",
    ),
    make_reply_body("T", f',"deep":{"[" * 100_000}1,{"]" * 100_000}'): (
        "bad_json",
        None,
    ),
    make_reply_body("x" * 21_000_000): ("ok", "x" * 21_000_000),
    make_reply_body('{"natural_text":"T","a":1,"a":2}'): ("ok", "T"),
    make_reply_body('{"natural_text":"T"},"x":{}'): (
        "ok",
        '{"natural_text":"T"},"x":{}',
    ),
    make_reply_body("T") + ',"x":1': ("bad_json", None),
    make_reply_body("T") + "}]] junk": ("bad_json", None),
    make_reply_body("T") + ',"x"] {}': ("bad_json", None),
    make_reply_body("T") + ",{}": ("bad_json", None),
    make_reply_body("T", ',"seconds":NaN'): ("bad_json", None),
}

# Maps the HTML rows of one party-list table to their expected ballot number, digits and number word.
EDGE_CASE_ROWS = {
    "<tr><td>1</td><td>A</td><td>12 &lpar;สิบสอง&rpar;</td></tr>": (1, "12", "สิบสอง"),
    "<tr><td>2</td><td>B<td>34</td><td>(สามสิบสี่)</td></tr>": (2, "34", "สามสิบสี่"),
    "<tr><td>3&period;</td><td>C</td><td>7&nbsp</td></tr>": (3, "7", ""),
    "<tr><th>4<td>4<td>D<td>9": None,
    f"<tr><td>7<td>&#{'1' * 5000};<td>&#{'0' * 5000}57;<td>&#{'9' * 5000}": (
        7,
        "9",
        "\ufffd",
    ),
    "<tr><td>4<td>D<td>&#x35; <td> (&lt;td&gt;&amp;lt;) ": (4, "5", "<td>&lt;"),
    "<TR><TD>5<TD>E<TD>6</table> (หก) <td>x": (5, "6", ""),
    "<tr><td>6</td><td>F</td><td>8 </td>between<td>(แปด": (6, "8", "แปด"),
}


def tables(seed=0):
    rng = random.Random(seed)
    scans = _random_scans(rng)
    rows_by_table = {
        **_random_store(rng),
        "form_scans": scans,
        "ocr_responses": _random_responses(rng, scans),
        "form_entries": _random_entries(rng),
        "rosters": [
            ("ก", "1", no, NAMES[no], rng.choice([None, *TYPED_PARTIES]))
            for no in (1, 2, 3, 5, 6)
        ],
        "tally_files": _random_tally_files(rng),
    }
    return rows_by_table | {
        "late_files": _random_late_files(rng, rows_by_table["tally_files"])
    }


def _random_file_name(rng):
    unit = rng.choice(["1", "2", " 3", "๕", "07", "8", "9"])
    location = rng.choice(
        [
            f"อำเภอด_ตำบลต_หน่วยที่{unit}",
            f"ด_ต_{unit}_x",
            f"อำเภอ_ตำบล_หน่วยที่{unit}",
            f"_ต_{unit}",
            "ด_ต",
        ]
        + [
            f"{OUTSIDE_MARKER}_ชุดที่{unit}",
            f"{OUTSIDE_MARKER}_ถุง2_ชุดที่{unit}",
            OUTSIDE_MARKER,
        ]
    )
    ballot = rng.choice([LIST, LIST, CONST, CONST, "แบ่งเขต", f"{LIST} "])
    kind = rng.choice([CHECK, CHECK, SCORES, SCORES, SCORES, "notes", f"{CHECK}.csv"])
    return f"{rng.choice(['ก', 'จังหวัดก'])}_{rng.choice(['เขต1', 'เขตเลือกตั้งที่ 1'])}_{location}_{ballot}_{kind}.csv"


def _random_store(rng):
    districts = ["ด", " ด\t", "", "NaN", None, "ｚ", "𝒜"]
    subdistricts = ["ต", "ต\xa0", "น", "nan", None]
    units = [
        "1",
        "2",
        "10",
        " 2",
        "๕",
        "07",
        "3ก",
        "ก",
        "",
        "9" * 25,
        *map(str, range(11, 20)),
    ]
    locations = [
        ("2566-ก-1-ด-ต-1", "2566", "ก", "1", "ด", "ต", "1", DOMESTIC),
        ("idle", "2500", "ว่าง", "1", "ด", "ต", "1", None),
    ]
    for i in range(120):
        area = (
            (rng.choice(districts), rng.choice(subdistricts)) if i % 2 else ("ด", "ต")
        )
        geography = (
            rng.choice(["ก", "ก", " ก", "ข"]),
            rng.choice(["1", "10", "2 "]),
            *area,
            rng.choice(units),
        )
        locations.append(
            (
                f"l{i}",
                "2566",
                *geography,
                rng.choice([DOMESTIC] * 4 + [OUTSIDE] * 2 + [None, "all"]),
            )
        )
    candidates = [
        (
            f"c{n:02}",
            rng.randint(1, 3),
            rng.choice(NAMES),
            rng.choice([None, 1, 2, 3, 4, 99]),
        )
        for n in range(30)
    ]
    processed_files = {
        _random_file_name(rng): rng.choice(
            [None, *map(at_minute, (5, 59, 60, 400, -(10**7)))]
        )
        for _ in range(150)
    }

    def random_location_and_ballot():
        location_id = rng.choice(
            [
                "l0",
                "l0",
                None,
                "gone",
                *(rng.choice(locations[2:])[0] for _ in range(6)),
                locations[0][0],
            ]
        )
        return location_id, rng.choice([LIST] * 5 + [CONST] * 5 + ["แบ่งเขต"])

    def random_count():
        return rng.choice(
            [
                0,
                0,
                1,
                1,
                2,
                8,
                160,
                -3,
                rng.randint(0, 900),
                2**31 - 1 if rng.random() < 0.1 else 5,
            ]
        )

    source_files = [None, "unlisted.csv", *list(processed_files)[:100]]
    candidate_keys = [None, "nobody", *(row[0] for row in candidates)]
    party_keys = [None, 99, *(party_id for party_id, _ in PARTIES)]
    votes = [
        (
            *random_location_and_ballot(),
            rng.choice(candidate_keys),
            rng.choice(party_keys),
            random_count(),
            rng.choice(source_files),
        )
        for _ in range(1200)
    ]
    duplicate_file_cases = {
        "a": [(1, 2), (2, 1)],
        "b": [(2, 1), (1, 2)],
        "c": [(1, 1), (2, 2)],
        "d": [(1, 2), (2, 1)] * 2,
        "e": [(None, 1)],
        "f": [(None, 1)],
    }
    votes += [
        ("l1", LIST, None, *row, name)
        for name, rows in duplicate_file_cases.items()
        for row in rows
    ]
    latitudes = [13.0, 13.03, 13.06, 13.2, 100.0, None, math.nan]
    coordinates = [
        (
            rng.choice(districts),
            rng.choice([*subdistricts, "ไกล"]),
            "1",
            rng.choice(latitudes),
            100.0,
        )
        for _ in range(70)
    ]
    return {
        "locations": locations,
        "parties": PARTIES,
        "candidates": candidates,
        "processed_files": list(processed_files.items()),
        "votes": [(vote_id, *vote) for vote_id, vote in enumerate(votes)],
        "ballot_stats": [
            (
                n,
                *random_location_and_ballot(),
                *(random_count() for _ in range(6)),
                rng.choice(source_files),
            )
            for n in range(500)
        ],
        "coordinates": [*coordinates, *coordinates[:5], (None,) * 5],
    }


def _random_csv(rng, file_name):
    def random_number():
        return rng.choice(
            rng.choices(
                [["0", "1", "2", "3", "8", "44"], JUNK_NUMBERS, OVERFLOWS], [60, 20, 1]
            )[0]
        )

    labels = [label for names in HEADER_LABELS.values() for label in names] + [
        " บัตรดี",
        "รวม",
    ]
    if CHECK in file_name:
        columns = [("รายการ", labels), ("ตัวเลข", None)]
    elif LIST in file_name:
        columns = [
            ("หมายเลข", None),
            ("ชื่อพรรค", ["พรรคใหม่", " พรรคอื่น ", ""]),
            ("คะแนน", None),
        ]
    else:
        columns = [
            ("หมายเลข", None),
            ("ชื่อผู้สมัคร", [*NAMES, " A\n"]),
            ("พรรค", TYPED_PARTIES),
            ("คะแนน", None),
        ]
    columns += rng.choice(
        [[], [], [("note", ["x\r\n\r\ny", "z," * 9000, '""'])], columns[:1]]
    )
    rng.shuffle(columns)

    def format_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"\r\n') or rng.random() < 0.05
            else text
        )

    records = [[header for header, _ in columns]]
    records += [
        [rng.choice(values) if values else random_number() for _, values in columns]
        for _ in range(rng.choice([0, 3, 12]))
    ]
    lines = [",".join(map(format_field, record)) for record in records]
    edge_case_lines = [
        "",
        "",
        "",
        "",
        " ",
        "1",
        '""',
        '2,a"b',
        '3,"a"b"',
        "1,a\rb",
        '1,"open',
        "1,2,3,4,5,6,7",
    ]
    lines.insert(
        rng.randint(0 if rng.random() < 0.2 else 1, len(lines)),
        rng.choice(edge_case_lines),
    )
    text = rng.choice(["\r\n", "\n"]).join(lines) + rng.choice(["", "\r\n"])
    return text.encode(
        rng.choice(["utf-8-sig"] * 12 + ["utf-8"] * 6 + ["cp874"]), "replace"
    )


def _random_tally_files(rng):
    names = [_random_file_name(rng) for _ in range(260)]
    names += names[:20] * 2 + ["notes.csv", ".csv", names[0].upper(), names[1] + ".bak"]
    files = [
        (
            f"{n % 7}/{n}/{name}",
            at_minute(rng.randint(0, 12) * 30),
            _random_csv(rng, name),
        )
        for n, name in enumerate(names)
    ]
    return [
        *files,
        (_random_file_name(rng), at_minute(1), b""),
        ("0/" + _random_file_name(rng), at_minute(1), b"\xef\xbb\xbf"),
    ]


def _random_late_files(rng, existing_files):
    folders = [
        "_new",
        ".old",
        "[1] 5%",
        "k=v#",
        "x.csv",
        "_packed",
        "..",
        "a//b",
        "ยาว" * 40,
    ]
    paths = [
        f"{rng.choice(folders)}/{rng.choice(['', '_', '._'])}{_random_file_name(rng)}"
        for _ in range(80)
    ]
    paths = dict.fromkeys(paths + [path for path, *_ in existing_files[::3]])
    return [
        (
            path,
            at_minute(rng.randint(0, 20) * 30),
            _random_csv(rng, path) * (rng.random() < 0.9),
        )
        for path in paths
    ]


def _random_count_word(rng, count):
    word = numeral(count)
    pos = rng.randrange(len(word))
    corrupted = [
        word[:pos] + word[pos + 1 :],
        word[:pos] + "ธ" + word[pos + 1 :],
        word[:pos] + "\xa0" + word[pos:],
        f"( {word})",
    ]
    return rng.choice(
        [word] * 8
        + corrupted
        + [
            word + " คะแนน...",
            "",
            "...",
            "ศูนธ์",
            "หมึ่ง",
            numeral(count + 1),
            word * 40,
        ]
    )


def _random_digit_text(rng, count):
    thai_digits = str(count).translate(str.maketrans("0123456789", "๐๑๒๓๔๕๖๗๘๙"))
    return rng.choice(
        [str(count)] * 16
        + [
            thai_digits,
            f" 0{count}\xa0",
            f"{count}7",
            f"{count}x",
            "",
            "1,234",
            "ศูนธ์",
            "1" * 12,
            "1" * 13,
        ]
    )


def _random_true_counts(rng, num_lines):
    scores = [rng.choice([0, 1, 11, 21, 101, 250]) for _ in range(num_lines)]
    ballots_used = sum(scores) + 7
    return [
        ballots_used + rng.choice([90, -1]),
        ballots_used,
        ballots_used + 30,
        ballots_used,
        sum(scores),
        4,
        3,
        30,
    ], scores


def _random_entries(rng):
    folders = [
        f"จังหวัดก/เขตเลือกตั้งที่ {n % 3}/อำเภอด/ตำบลต/หน่วยที่ {n}" for n in range(40)
    ]
    folders += [
        "ก/0 /อำเภอด/ตำบลต/0",
        "too/short",
        "ก/1/../ต/1",
        "ก/1/ด/ต/" + "ยาว" * 40,
    ]
    rows = []
    for folder in folders:
        for ballot in (LIST, CONST, "แบ่งเขต")[: rng.choice([2, 2, 3])]:
            for kind, counts in zip(("header", "score"), _random_true_counts(rng, 5)):
                for line_no, count in enumerate(
                    counts if rng.random() < 0.95 else [], 1
                ):
                    ocr_values = [
                        None if rng.random() < 0.03 else text
                        for text in (
                            _random_digit_text(rng, count),
                            _random_count_word(rng, count),
                        )
                    ]
                    names = rng.choice([*NAMES, " two\nlines "]), rng.choice(
                        [None, "พรรคก"]
                    )
                    rows.append(
                        (
                            folder,
                            ballot,
                            kind,
                            line_no,
                            *names,
                            *ocr_values,
                            rng.choice([None, count]),
                        )
                    )
    return [
        (entry_id, *row)
        for entry_id, row in zip(rng.sample(range(-(10**6), 10**6), len(rows)), rows)
    ]


def _random_raster(rng, page_no):
    height = rng.choice([401, 402, 440, 440, 300])
    width = rng.choice([1, 2, 37, 37, 0])
    channels = rng.choice([1, 3, 3, 4])
    raster = {
        "page_no": page_no,
        "height": height,
        "width": width,
        "channels": channels,
    }
    raster["pixels"] = rng.randbytes(
        height * width * channels + rng.choice([0] * 8 + [1])
    )
    return raster | ({rng.choice(list(raster)): None} if rng.random() < 0.1 else {})


def _random_scans(rng):
    scans = []
    for form_id in range(90):
        unit = rng.randint(1, 45)
        folder = f"จังหวัด{'ก' if unit % 9 else ''}/เขตเลือกตั้งที่ {1 if unit % 7 else 2}/อำเภอด/ตำบล ต/หน่วยที่ {unit}"
        path = f"{folder}/{rng.choice([''] * 20 + ['old/'])}{form_id}{rng.choice(['.pdf'] * 20 + ['.PDF'])}"
        rasters = (
            [None, *(_random_raster(rng, page_no) for page_no in (2, 1, 1, 3, 4))]
            if form_id % 3 == 0
            else None
        )
        scans.append(
            (
                form_id,
                path,
                rng.choice([4] * 6 + [1, 2, 2, 5, 0, None]),
                at_minute(form_id),
                rasters,
            )
        )
    return scans


def _random_table_row(rng, ballot_no, count, num_name_cells):
    digits = _random_digit_text(rng, count)
    word = _random_count_word(rng, count)
    ballot_no_html = rng.choice(
        [f"{ballot_no}"] * 6
        + [f"<b> {ballot_no}.</b>", f"&#{48 + ballot_no};", "๑", "รวม", "1 .", "1" * 10]
    )
    score_cells = rng.choice(
        [f"<td>{digits}</td><td>({word})</td>"] * 4
        + [
            f'<td colspan="2">..{digits}&nbsp;({word}) x</td>',
            f"<td COLSPAN = '2'>{digits}</td><td>{word}</td>",
            f"<td colspan=1><i colspan=2> {digits} </i><br></td><td>&lt;b&gt; &apos;{word}&amp;lt;</td>",
            f"<td\n>{digits} ()</td >",
            f"<td>-</td><td>(({word} ))</td>",
            f"<th>x</th><td>{digits}</td>",
            "",
        ]
    )
    row = f"<tr class='x'><td>{ballot_no_html}</td>{'<td>a < b</td>' * num_name_cells}{score_cells}{rng.choice(['</tr>'] * 15 + [''])}\n"
    return row.replace("tr", "TR").replace("td", "Td") if rng.random() < 0.1 else row


def _random_page(rng, page_no, is_party_list):
    header_counts, scores = _random_true_counts(rng, 6)
    header_lines = [
        f"จำนวน\xa0{_random_digit_text(rng, count)} {rng.choice(['คน', 'บัตร '])}({_random_count_word(rng, count)})"
        for count in header_counts
    ]
    rows = [
        _random_table_row(rng, i + page_no, count, 1 if is_party_list else 2)
        for i, count in enumerate(scores)
    ]
    opening_tag = rng.choice(
        ["<table>"] * 5 + ["<TABLE\tborder=1><thead></thead>", "<tablet>", ""]
    )
    header_text = "\n".join(header_lines * rng.choice([1, 1, 1, 2]))
    return (
        header_text
        + opening_tag
        + "".join(rows * rng.choice([1, 1, 1, 0, 30]))
        + header_lines[0]
    )


def _random_body(rng, text):
    def make_result(content, success=True):
        return {
            "filename": "p.jpg",
            "success": success,
            "message": {"choices": [{"message": {"content": content}}, {}]},
        }

    wrapped = json.dumps({"natural_text": text})
    results = rng.choice(
        [[make_result(text)]] * 8
        + [[make_result(wrapped)]] * 4
        + [
            [
                make_result(text[:200]),
                {"filename": "p.jpg", "success": False, "error": "too blurred"},
                make_result(text[200:]),
            ],
            [
                None,
                3,
                make_result(text, "true"),
                make_result(text, 1),
                make_result(5),
                make_result({"a": 1}),
                make_result(None),
            ],
            [
                {"success": True, "message": {"choices": []}},
                {"success": True, "message": "x"},
            ],
            [
                make_result(wrapped + "}"),
                make_result('{"natural_text": 5}'),
                make_result(""),
            ],
            [],
            "none",
        ]
    )
    body = json.dumps(
        {"results": results, "seconds": 1.5}, ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [body] * 30
        + [
            f"\n {body} ",
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
            "{'results': []}",
            "",
            None,
        ]
    )


def _random_responses(rng, scans):
    responses = []
    for form_id, _, page_count, *_ in [*scans, (999, "unknown", 4)]:
        for page_no in (0, 1, 2, 3, 4):
            for _ in range(
                rng.choice([0, 1, 2, 2, 3, 3, 3, 3])
                if 1 <= page_no <= 3
                else rng.choice([0] * 9 + [1])
            ):
                status = rng.choice([200] * 14 + [429, 503, None])
                body = _random_body(rng, _random_page(rng, page_no, page_count == 4))
                responses.append(
                    (
                        len(responses),
                        form_id,
                        page_no,
                        at_minute(rng.randint(0, 4) * 45),
                        status,
                        body,
                    )
                )
    return rng.sample(responses + responses[::9], len(responses) + len(responses[::9]))
