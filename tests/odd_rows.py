"""Edge-case rows for all seven tables, covering the boundary conditions of every rule.

All data is synthetic, including the malformed texts and corrupt files.
"""

import datetime
import json
import math
from itertools import zip_longest

import pyarrow.parquet as pq

from fitrank import schemas
from fitrank.sources.export import EXPORT_SCHEMA
from tests.building import (
    build_docx,
    export_row,
    json_request,
    build_legacy_doc,
    profile_message,
    minutes_after_noon,
    opportunity,
    build_paragraphs_xml,
    build_pdf,
    student,
    upload,
    write_table,
)

# The sample tables use no ids or offsets at or above this value.
BASE_ID = 10**13
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

COMMON_SKILLS = ["Rowing", "Knots", "Tides", "Charts"]
SPELLING_VARIANTS = ["\tSQL\x0b", "sql", " ", None, "", "a \f\r\n b", "a_b", "a\xa0b"]
SPELLING_VARIANTS += ["ΟΔΟΣ", "İz", "É", "😀"]
LONG_LIST = [f"craft {n}" for n in range(300)]

POSTING = """Major: Boating

Required Skills:
- Rowing
• Knots
* Tides
– Charts

Relevant Courses:
— Sea Law

Additional Requirements:
- Minimum GPA: 2.75
- Studying Hours: 84
- Training Level: 2
"""


def students():
    # More students with identical skills than the candidate limit; those with a high GPA come last.
    tied_students = [
        student(
            BASE_ID + n,
            COMMON_SKILLS,
            gpa="3,9" if n >= 495 else "2,0",
            studying_hours=n % 7 or None,
        )
        for n in range(520)
    ]
    near_duplicates = [
        student(
            BASE_ID + 1000 + n,
            LONG_LIST[n : n + 9],
            full_name=("Ann  Lee", " ann lee")[n % 2],
        )
        for n in range(12)
    ]
    updated_at = datetime.date(2024, 5, 1)
    return [
        *tied_students,
        *near_duplicates,
        student(
            LARGEST,
            SPELLING_VARIANTS,
            courses=SPELLING_VARIANTS,
            major="\t",
            training=0,
            gpa="+3.",
        ),
        student(
            SMALLEST, ["sql"], major=" Sea\tLaw ", training=-1, email=" Desk@x.example"
        ),
        student(
            0,
            [],
            courses=[None],
            gpa="1e1",
            email="desk@X.example\n",
            updated_at=updated_at,
        ),
        student(-1, gpa="NaN", full_name="Ann Lee", email="desk"),
        student(-2, LONG_LIST, gpa="٣", email="desk", studying_hours=2**31 - 1),
        student(
            -3, LONG_LIST[1:], gpa=" -,5 ", full_name="", major="", studying_hours=0
        ),
        student(
            -4,
            [*COMMON_SKILLS, "sql"],
            courses=["Sea Law"],
            major="Boating",
            training=3,
            gpa="4",
        )
        | {"studying_hours": 200},
    ]


def opportunities():
    thresholds = (None, 0.0, -0.0, -1.0, 1e-300, 0.2, 1.0, 1.5, math.inf, -math.inf)
    cases = [
        *[
            {"skills": COMMON_SKILLS[:3], "min_similarity": threshold}
            for threshold in thresholds
        ],
        *[
            {"skills": COMMON_SKILLS, "posted_at": minutes_after_noon(10 * n)}
            for n in range(13)
        ],
        *[{"skills": LONG_LIST[n : n + 10]} for n in range(8)],
        {"skills": COMMON_SKILLS, "min_gpa": 3.9},
        {"skills": COMMON_SKILLS, "min_gpa": 4.5},
        {"skills": COMMON_SKILLS, "studying_hours": 7},
        {"skills": COMMON_SKILLS * 2},
        {"skills": COMMON_SKILLS * 3},
        {"skills": SPELLING_VARIANTS, "min_similarity": 0.3},
        {"skills": ["SQL", "sql"], "min_similarity": 0.1},
        {"skills": LONG_LIST, "studying_hours": -(2**31)},
        {"training": 0, "min_similarity": 0.0},
        {"skills": [" ", None], "major": "", "studying_hours": 0},
        {"min_gpa": 2.0},
    ]
    ids = [SMALLEST, LARGEST, *range(BASE_ID, BASE_ID + len(cases))]
    return [
        opportunity(opportunity_id, **fields)
        for opportunity_id, fields in zip(ids, cases)
    ]


PAYLOADS = [
    *(
        None,
        "",
        " \t\x0b",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        '[{"id":1}]',
        '{"id":1',
        "{'id':1}",
    ),
    *(
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        '{"id":1,}',
        "{id:1}",
    ),
    *(
        '{"id":1,"gpa":tru}',
        '{"id":1,"gpa":NaN}',
        '{"id":1,"a":"\n"}',
        '{"id":1,"a":"\\x"}',
    ),
    *(
        '\ufeff{"id":1}',
        '\f{"id":1}',
        '{"id":007}',
        '{"id":1,"skills":[1,}',
        '{"id":1}/**/',
    ),
    *(
        '{"ID":1}',
        '{"id":null}',
        '{"a":{"id":1}}',
        '{"id":"1"}',
        '{"id":""}',
        '{"id":1.0}',
    ),
    *(
        '{"id":1e2}',
        '{"id":true}',
        '{"id":[1]}',
        '{"id":{"id":1}}',
        '{"id":9223372036854775808}',
    ),
    ' \r\n{"id":-0,"full_name":"\\u00e9\\ud83d\\ude00\\"\\n"}\t',
    {
        "id": LARGEST,
        "gpa": 3.25,
        "major": {"a": [1, None]},
        "email": True,
        "full_name": ["x"],
    },
    {
        "skills": {"id": 5},
        "courses": "Sea Law",
        "training": [1],
        "id": BASE_ID + 2000,
        "major": "m",
    },
    {
        "training": 2**31,
        "studying_hours": 1.0,
        "id": BASE_ID + 2001,
        "skills": ["a", 1, None, [2]],
    },
    {
        "training": "1",
        "studying_hours": "",
        "skills": "",
        "id": BASE_ID + 2002,
        "$end": "x",
    },
    {
        "id": BASE_ID + 2003,
        "created_at": " 2024-3-7T25 ",
        "updated_at": "2024-02-30",
        "Major": "m",
    },
    {
        "id": BASE_ID + 2004,
        "created_at": 20240307,
        "updated_at": "2024-03-07x",
        "gender": {},
    },
    {
        "id": BASE_ID + 2005,
        "created_at": "0001-01-01",
        "updated_at": "1582-10-10",
        "skills": [],
    },
]


def messages():
    # One frequently updated student, with late, stale and duplicate messages and reverted values.
    minutes = (5, 20, 15, 20, 70, 65, 130, -600, 131)
    days = (3, 3, 1, 5, None, 4, 5, 3, 9)
    updates = [
        profile_message(
            BASE_ID + 1000 + i,
            {
                "id": -9,
                "skills": COMMON_SKILLS[: 4 - i % 3],
                "updated_at": day and f"2025-01-0{day}",
            },
            minutes_after_noon(minute),
            key="other",
        )
        for i, (minute, day) in enumerate(zip(minutes, days))
    ]
    timestamp = datetime.datetime(2025, 3, 30, 2, 30)
    malformed = [
        profile_message(BASE_ID + 2000 + n, payload, timestamp)
        for n, payload in enumerate(PAYLOADS)
    ]
    return [*updates, *malformed, *updates[2:5], *malformed[:3]]


def export():
    numbers = [
        " 12 ",
        "12.7",
        "-0.5",
        "+007",
        "12.",
        ".5",
        "1e3",
        "٣",
        "1 2",
        " ",
        "",
        "120h",
    ]
    numbers += [str(2**31), str(LARGEST), str(LARGEST + 1), "0" * 30 + "5"]
    lists = [
        "['a', \"b's\"]",
        '["a",1,null,true,{"x":1},[1,2]]',
        "[]",
        " [ ] ",
        "null",
        '"a"',
    ]
    lists += [
        "{}",
        '["a"] x',
        '["a"],["b"]',
        '["a",]',
        '["a"',
        "a, b",
        '["a"]]',
        "[NaN]",
        " ",
    ]
    dates = [
        "3/7/2024",
        " 03/07/2024 10:00",
        "2/30/2024",
        "2/29/2024x",
        "3/7/24",
        "2024-03-07",
    ]
    dates += ["13/1/2024", "0/1/2024", "1/1/0001", "10/10/1582", "003/7/2024"]
    texts = [
        'say "hi", \\"',
        "a\r\nb",
        "a\rb",
        "a\nb\n",
        " padded ",
        "#1",
        "\\",
        '"',
        "null",
        "\t",
    ]
    texts += ["\ufeffx", "a\x00b", "\r", '""']
    cases = [
        {
            "training": number,
            "gpa": number,
            "skills": items,
            "created_at": date,
            "full_name": text,
        }
        for number, items, date, text in zip_longest(numbers, lists, dates, texts)
    ]
    # One id with enough updates to span three batches.
    updates = [
        (str(BASE_ID + 50), {"skills": json.dumps(COMMON_SKILLS), "gpa": str(n)})
        for n in range(1100)
    ]
    rows = [(str(BASE_ID + n), fields) for n, fields in enumerate(cases)] + [
        (n, {}) for n in numbers
    ]
    return [
        export_row(BASE_ID + n, student_id, **fields)
        for n, (student_id, fields) in enumerate(rows + updates)
    ]


REQUEST_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        '[{"major":"m"}]',
        "{'major':'m'}",
        '{"major":"m"} {}',
    ),
    *(
        '{"training":1.0}',
        '{"training":1e0}',
        '{"training":-0}',
        '{"training":2147483648}',
    ),
    *(
        '{"major":"a","major":"b"}',
        '{"other":{"a":1,"a":2},"major":"m"}',
        '{"minGpa":NaN}',
    ),
    '{"major":"m","minGpa":25e-1,"minSimilarity":0.30000000000000000000000000000000000000000001}',
    '{"major":"m","minGpa":100000000000000000000,"minSimilarity":0.7000000000000001}',
    *(
        {"skills": items}
        for items in ("a", [None], ["a", None], ["a", 1], [["a"]], {}, [], [" "])
    ),
    *(
        {"major": 12},
        {"major": True},
        {"major": ["m"]},
        {"minGpa": "3"},
        {"training": "1"},
    ),
    *(
        {"studyingHours": 0},
        {"minGpa": 3, "Major": "m"},
        {"skills": None, "major": "\t"},
    ),
    {"skills": [" rowing", "KNOTS", "Tides", "Charts\n", ""], "training": None},
    {"skills": COMMON_SKILLS, "minGpa": 3.9},
]


def uploads():
    tabbed_xml = (
        "<w:p><w:r><w:t>Major:</w:t><w:tab/><w:t>Boa</w:t></w:r><w:r><w:t>ting</w:t>"
    )
    files = [
        ("a.TXT", POSTING.replace("\n", "\r\n"), {}),
        (
            "a.docx.txt",
            "\ufeff" + POSTING.replace("\n", "\r"),
            {"min_gpa": "4.", "major": " "},
        ),
        (
            "a.docx",
            build_docx(build_paragraphs_xml(*POSTING.splitlines())),
            {"min_similarity": ".5"},
        ),
        (
            "a.docx",
            build_docx(
                tabbed_xml
                + "<w:br/></w:r></w:p><w:p/>"
                + build_paragraphs_xml("Training-2")
            ),
            {},
        ),
        ("a.txt", "Skills:\n\nCourses:\n- A\n- B\n\nMajor: X\u2028Y", {}),
        ("a.txt", "Major:\nCS\nSkills: python, sql\n* x\nMinGPA-2,75", {}),
        ("a.txt", "SKILLS :\n• a\n** b\nplain\n-c\n- \n1. d\n-\xa0\nRetraining:2", {}),
        (
            "a.txt",
            "Training: 99999999999\nTraining: 1\nStudying\nHours:\n5\nMajor:",
            {},
        ),
        ("a.txt", b"Major: \xff\xe2\x82 \xed\xa0\x80 \xf0\x9f\x98 \xc0\xaf\x00", {}),
        (
            "a.pdf",
            build_pdf(b"BT /F1 9 Tf (Skills:) Tj T* (- sql) Tj ET"),
            {"min_similarity": "0.3"},
        ),
        ("a.DOC", build_legacy_doc(POSTING.replace("\n", "\r")), {}),
        *[
            (name, POSTING, {})
            for name in (".txt", "txt", "a.txt\n", "a.txt.exe", "a.doc", "")
        ],
        *[
            ("a.docx", content, {})
            for content in (b"", POSTING, build_docx("")[:60], build_docx("<w:p>"))
        ],
        *[("a.txt", b"", {}), ("a.txt", None, {"major": "m"}), (None, POSTING, {})],
        (
            "a.Json",
            json.dumps({"skills": COMMON_SKILLS}, indent=1),
            {"major": "ignored"},
        ),
        ("a.json", '\ufeff{"major":"m"}', {"major": "ignored"}),
        (
            "a.txt",
            POSTING,
            {"skills": ' Rowing,;Knots\r\n"Tides, Charts"', "min_gpa": "2,5"},
        ),
        (
            "a.txt",
            POSTING,
            {"studying_hours": " +7\t", "training": "2.0", "min_similarity": "1e0"},
        ),
        ("a.bin", b"", {"training": str(2**31), "courses": ",", "min_gpa": "."}),
    ]
    return [
        upload(BASE_ID + n, name, data, **form)
        for n, (name, data, form) in enumerate(files)
    ]


def json_requests():
    return [json_request(BASE_ID + n, body) for n, body in enumerate(REQUEST_BODIES)]


def progress():
    checkpoints = {"never": None, "damaged": "x", "older": " 9\n"}
    return [
        {"topic_name": topic, "last_sent_id": last_sent_id}
        for topic, last_sent_id in checkpoints.items()
    ]


TABLES = {
    "students": (students, schemas.STUDENT_SCHEMA),
    "opportunities": (opportunities, schemas.OPPORTUNITY_SCHEMA),
    "profile_messages": (messages, schemas.MESSAGE_SCHEMA),
    "cv_export": (export, EXPORT_SCHEMA),
    "json_requests": (json_requests, schemas.JSON_REQUEST_SCHEMA),
    "uploads": (uploads, schemas.UPLOAD_SCHEMA),
    "publish_progress": (progress, {"topic_name": "string", "last_sent_id": "string"}),
}


def write_tables(folder, sample_folder):
    for name, (build_rows, schema) in TABLES.items():
        sample_rows = pq.read_table(sample_folder / f"{name}.parquet").to_pylist()
        write_table(folder / f"{name}.parquet", sample_rows + build_rows(), schema)


def write_empty_tables(folder):
    for name, (_, schema) in TABLES.items():
        write_table(folder / f"{name}.parquet", [], schema)
