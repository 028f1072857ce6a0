"""Reference parsers for numbers, dates, JSON, tokens and document text."""

import datetime
import io
import json
import re
import zipfile
from xml.etree import ElementTree

WHITESPACE = " \t\n\x0b\f\r"
STORED_COLUMNS = "full_name email gpa major skills courses studying_hours training created_at updated_at".split()
REQUIREMENT_COLUMNS = (
    "skills courses major min_gpa min_similarity training studying_hours".split()
)
MALFORMED = object()


def trim(text):
    return (text or "").strip(WHITESPACE)


def bounded_int_or_none(number, bits):
    bound = 2 ** (bits - 1)
    return number if type(number) is int and -bound <= number < bound else None


def parse_integer(text, bits=32, fraction=False):
    match = re.fullmatch(
        r"([+-]?[0-9]+)" + (r"(\.[0-9]*)?" if fraction else ""), trim(text)
    )
    return bounded_int_or_none(int(match[1]), bits) if match else None


def parse_decimal(text):
    match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", trim(text))
    return float(match[0]) if match else None


def gpa(text):
    return parse_decimal((text or "").replace(",", "."))


def date(pattern, text):
    match = re.match(pattern, trim(text), re.ASCII)
    try:
        return match and datetime.date(
            int(match["y"]), int(match["m"]), int(match["d"])
        )
    except ValueError:
        return None


def export_date(text):
    return date(r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})(?!\d)", text)


def parse_message_date(text):
    return date(r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)([ T]|\Z)", text)


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_list(value):
    return [as_text(item) for item in value] if isinstance(value, list) else None


def export_list(text):
    def to_double_quoted(match):
        if match[1] is None:
            return match[0]
        escaped = re.sub(
            r'\\.|"', lambda m: {'"': '\\"', "\\'": "'"}.get(m[0], m[0]), match[1]
        )
        return f'"{escaped}"'

    string_pattern = r'"(?:\\.|[^"\\])*"|\'((?:\\.|[^\'\\])*)\''
    return as_list(
        parse_strict_json(re.sub(string_pattern, to_double_quoted, text or ""))
    )


EXPORT_PARSERS = {
    "id": lambda text: parse_integer(text, 64, fraction=True),
    "skills": export_list,
    "courses": export_list,
    "studying_hours": lambda text: parse_integer(text, fraction=True),
    "training": lambda text: parse_integer(text, fraction=True),
    "created_at": export_date,
    "updated_at": export_date,
}


def parse_payload(text):
    """Return the student id and stored fields of a message, or None if it is invalid."""
    fields = parse_strict_json(text)
    if (
        not isinstance(fields, dict)
        or bounded_int_or_none(fields.get("id"), 64) is None
    ):
        return None
    profile = {"student_id": fields["id"]}
    for name in STORED_COLUMNS:
        value = fields.get(name)
        if name in ("skills", "courses"):
            profile[name] = as_list(value)
        elif name in ("studying_hours", "training"):
            profile[name] = bounded_int_or_none(value, 32)
        else:
            profile[name] = (
                parse_message_date(as_text(value))
                if name.endswith("_at")
                else as_text(value)
            )
    return profile


def normal(text):
    return re.sub(f"[{WHITESPACE}]+", "_", trim(text).lower())


def spellings(row):
    """Return the row's (token, raw text) pairs, including duplicates."""
    raw_values = [("skill", text) for text in row["skills"] or []]
    raw_values += [("course", text) for text in row["courses"] or []]
    raw_values += [("major", row["major"]), ("training", as_text(row["training"]))]
    return [(f"{kind}:{normal(text)}", text) for kind, text in raw_values if trim(text)]


def tokens(row):
    return [token for token, _ in spellings(row)]


def status(row):
    if tokens(row):
        return "ok"
    return "no_input" if row["studying_hours"] is None else "no_tokens"


def slot(token):
    """Return the token's feature index: MurmurHash3 (x86, 32-bit, seed 42) modulo 2**18."""

    def rotate_left(value, bits):
        value &= 0xFFFFFFFF
        return (value << bits | value >> 32 - bits) & 0xFFFFFFFF

    data, state = token.encode(), 42
    for offset in range(0, len(data), 4):
        block = data[offset : offset + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15) * 0x1B873593
            & 0xFFFFFFFF
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & 0xFFFFFFFF
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & 0xFFFFFFFF
    return state % 2**18


def tidy(items):
    return [trim(item) for item in items or [] if trim(item)]


def json_request(text):
    """Parse and validate a JSON request body, returning its fields and status."""
    body = parse_strict_json(text)
    names = [
        "skills",
        "courses",
        "major",
        "minGpa",
        "minSimilarity",
        "training",
        "studyingHours",
    ]
    validators = (
        [
            lambda value: isinstance(value, list)
            and all(isinstance(item, str) for item in value)
        ]
        * 2
        + [lambda value: isinstance(value, str)]
        + [lambda value: type(value) in (int, float)] * 2
        + [lambda value: bounded_int_or_none(value, 32) is not None] * 2
    )
    if not isinstance(body, dict) or not all(
        body.get(name) is None or is_valid(body[name])
        for name, is_valid in zip(names, validators)
    ):
        return dict.fromkeys(REQUIREMENT_COLUMNS) | {"status": "invalid_json"}
    row = dict(zip(REQUIREMENT_COLUMNS, map(body.get, names)))
    row |= {
        "skills": tidy(row["skills"]),
        "courses": tidy(row["courses"]),
        "major": trim(row["major"]),
    }
    return row | {"status": status(row)}


def parse_form(upload):
    return {
        "skills": tidy(re.split("[,;\n]", upload["form_skills"] or "")),
        "courses": tidy(re.split("[,;\n]", upload["form_courses"] or "")),
        "major": trim(upload["form_major"]),
        "min_gpa": parse_decimal(upload["form_min_gpa"]),
        "min_similarity": parse_decimal(upload["form_min_similarity"]),
        "training": parse_integer(upload["form_training"]),
        "studying_hours": parse_integer(upload["form_studying_hours"]),
    }


def extract_file_text(upload):
    """Return the extraction status and text of an uploaded file."""
    name = upload["file_name"]
    content = upload["file_bytes"]
    if name is None or content is None:
        return "missing", ""
    if name.lower().endswith((".txt", ".json")):
        text = content.decode("utf-8", "replace")
    elif name.lower().endswith(".docx"):
        try:
            xml = ElementTree.fromstring(
                zipfile.ZipFile(io.BytesIO(content)).read("word/document.xml")
            )
        except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
            return "unreadable", ""
        whitespace_by_tag = {"tab": "\t", "br": "\n"}
        text = "\n".join(
            "".join(
                whitespace_by_tag.get(element.tag.split("}")[1], element.text or "")
                for element in paragraph.findall(".//{*}r/*")
            )
            for paragraph in xml.findall(".//{*}p")
        )
    else:
        return "unsupported", ""
    return "read", trim(re.sub("\r\n?", "\n", text))


def infer_requirements(text):
    def extract_bullets(heading):
        section_pattern = r"\s*:\s*\n(.*?)(?:\n\s*\w[^\n]{0,40}\s*:\s*\n|\Z)"
        match = re.search(heading + section_pattern, text, re.I | re.S | re.A)
        lines = tidy(match[1].split("\n")) if match else []
        return tidy(line[1:] for line in lines if line[0] in "-*•–—")

    def extract_field(label_pattern, value_pattern):
        match = re.search(
            rf"(?:{label_pattern})\s*[:-]\s*({value_pattern})", text, re.I | re.A
        )
        return match and match[1]

    return {
        "skills": list(
            dict.fromkeys(
                extract_bullets(r"Required\s*Skills") + extract_bullets("Skills")
            )
        ),
        "courses": list(
            dict.fromkeys(
                extract_bullets(r"Relevant\s*Courses") + extract_bullets("Courses")
            )
        ),
        "major": trim(extract_field("Major", r"\S.*")),
        "min_gpa": parse_decimal(
            extract_field(r"Minimum\s*GPA|Min\s*GPA", r"\d+(\.\d+)?")
        ),
        "studying_hours": parse_integer(extract_field(r"Studying\s*Hours", r"\d+")),
        "training": parse_integer(extract_field(r"Training\s*Level|Training", r"\d+")),
    }


def resolve_upload(upload, text=None):
    """Return an upload's origin, status and fields; `text` overrides its document text."""
    file_status, file_text = extract_file_text(upload)
    if file_status == "missing":
        return dict.fromkeys([*REQUIREMENT_COLUMNS, "origin"]) | {
            "status": "missing_file"
        }
    if upload["file_name"].lower().endswith(".json"):
        return json_request(file_text) | {"origin": "json"}
    row = parse_form(upload)
    if status(row) != "no_input":
        return row | {"origin": "form", "status": status(row)}
    document = infer_requirements(file_text if text is None else text) | {
        "min_similarity": row["min_similarity"]
    }
    if row["min_gpa"] is not None:
        document["min_gpa"] = row["min_gpa"]
    return document | {"origin": "document", "status": status(document)}
