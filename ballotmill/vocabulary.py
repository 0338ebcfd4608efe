"""Thai terms that are part of the data format. Column names are in English; stored values remain in Thai."""

# The two ballot types that every voter casts: party list and constituency.
LIST = "แบบบัญชีรายชื่อ"
CONST = "แบบแบ่งเขต"
BALLOTS = (LIST, CONST)

# The two tally files for each form: ballot accounting and vote counts.
CHECK = "check"
SCORES = "ผลคะแนน"

# Location types: polling units, and counting sets for out-of-area and overseas ballots (with their file name marker).
DOMESTIC = "ในเขต"
OUTSIDE = "นอกเขตและนอกราชอาณาจักร"
OUTSIDE_MARKER = "ล่วงหน้านอกเขตและนอกราชอาณาจักร"

# Default election year (Buddhist Era) for loaded locations.
DEFAULT_YEAR = "2566"

# Prefixes that identify each geographic level in directory and file names.
PROVINCE_CAPTION = "จังหวัด"
AREA_CAPTIONS = ("เขตเลือกตั้งที่", "เขตเลือกตั้ง", "เขต")
DISTRICT_CAPTION = "อำเภอ"
SUBDISTRICT_CAPTION = "ตำบล"
UNIT_CAPTION = "หน่วยที่"
SET_CAPTION = "ชุดที่"

# The word "party", the prefix of every official party name.
PARTY_CAPTION = "พรรค"

# The eight counts in a form's header, in printed order, each mapped to its labels in order of preference.
HEADER_LABELS = {
    "eligible": (
        "จำนวนผู้มีสิทธิเลือกตั้งตามบัญชีรายชื่อผู้มีสิทธิเลือกตั้ง",
        "จำนวนผู้มีสิทธิเลือกตั้ง",
    ),
    "turnout": ("จำนวนผู้มีสิทธิเลือกตั้งที่มาแสดงตน", "จำนวนผู้มาแสดงตน"),
    "allocated": ("บัตรเลือกตั้งที่ได้รับจัดสรร",),
    "used": ("บัตรเลือกตั้งที่ใช้",),
    "valid": ("บัตรดี",),
    "invalid": ("บัตรเสีย",),
    "blank": (
        "บัตรที่ไม่เลือกบัญชีรายชื่อของพรรคการเมืองใด",
        "บัตรที่ไม่เลือกผู้สมัครผู้ใด",
        "บัตรไม่เลือกใคร",
    ),
    "remaining": ("บัตรเลือกตั้งที่เหลือ", "บัตรเหลือ"),
}
HEADER_SLOTS = {name: slot for slot, name in enumerate(HEADER_LABELS, start=1)}

# The short caption printed on the form before each of the eight header counts.
HEADER_CAPTIONS = (
    "รายชื่อในหน่วย",
    "ผู้มาลงชื่อ",
    "รับบัตรมา",
    "จ่ายบัตรไป",
    "นับเป็นคะแนนได้",
    "นับไม่ได้",
    "งดเลือก",
    "คงเหลือ",
)

# Header names in the tally CSV files, and the columns of each of the three file layouts.
CSV_HEADERS = {
    "label": "รายการ",
    "value_text": "ตัวเลข",
    "number_text": "หมายเลข",
    "list_party": "ชื่อพรรค",
    "candidate": "ชื่อผู้สมัคร",
    "candidate_party": "พรรค",
    "votes_text": "คะแนน",
}
CHECK_LAYOUT = ("label", "value_text")
LIST_LAYOUT = ("number_text", "list_party", "votes_text")
CONST_LAYOUT = ("number_text", "candidate", "candidate_party", "votes_text")

# Display labels for the results pages: cast ballot categories, and ballot supply status (surplus, shortage or exact).
BALLOT_KINDS = {"valid": "บัตรดี", "invalid": "บัตรเสีย", "blank": "ไม่ลงคะแนน"}
SURPLUS = "เกิน"
SHORTAGE = "ขาด"
EXACT_SUPPLY = "พอดี"

# Filter columns of `locations` from coarsest to finest, and the two commonly used sets of grouping keys.
FILTER_LEVELS = (
    "location_type",
    "election_year",
    "province",
    "area",
    "district",
    "subdistrict",
    "unit",
)
CONSTITUENCY = ("province", "area")
PLACE_LEVELS = ("district", "subdistrict")
