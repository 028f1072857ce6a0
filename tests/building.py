"""Builders for test rows and files. All people, addresses and postings are synthetic."""

import datetime
import io
import json
import struct
import zipfile
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fitrank import schemas
from fitrank.sources.export import EXPORT_SCHEMA

NOON = datetime.datetime(2025, 2, 1, 12)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def minutes_after_noon(minutes):
    return NOON + datetime.timedelta(minutes=minutes)


def student(student_id, skills=None, **fields):
    return dict.fromkeys(schemas.STUDENT_SCHEMA) | {
        "student_id": student_id,
        "skills": skills,
        **fields,
    }


def opportunity(opportunity_id, skills=None, **fields):
    overrides = {
        "opportunity_id": opportunity_id,
        "posted_at": NOON,
        "skills": skills,
        **fields,
    }
    return dict.fromkeys(schemas.OPPORTUNITY_SCHEMA) | overrides


def profile_message(offset, payload, sent_at=NOON, key=None):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"msg_offset": offset, "sent_at": sent_at, "msg_key": key, "msg_value": text}


def json_request(request_id, body):
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"request_id": request_id, "received_at": NOON, "body": text}


def upload(upload_id, name, content, **form):
    content = content.encode() if isinstance(content, str) else content
    overrides = {
        "upload_id": upload_id,
        "received_at": NOON,
        "file_name": name,
        "file_bytes": content,
    }
    return (
        dict.fromkeys(schemas.UPLOAD_SCHEMA)
        | overrides
        | {f"form_{k}": v for k, v in form.items()}
    )


def export_row(line_no, id_text, **cells):
    return dict.fromkeys(EXPORT_SCHEMA) | {"line_no": line_no, "id": id_text, **cells}


def build_arrow_table(rows, column_types):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, rows, column_types):
    return spark.createDataFrame(
        build_arrow_table(rows, column_types), schemas.to_ddl(column_types)
    )


def write_table(path, rows, column_types):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(rows, column_types), path)
    return str(path)


def build_docx(body):
    """Build a .docx file with the given XML as its body."""
    namespace = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        xml = f'<w:document xmlns:w="{namespace}"><w:body>{body}</w:body></w:document>'
        archive.writestr("word/document.xml", xml)
    return buffer.getvalue()


def build_paragraphs_xml(*lines):
    return "".join(f"<w:p><w:r><w:t>{line}</w:t></w:r></w:p>" for line in lines)


def build_pdf(*pages, unicode_map=None):
    """Build a PDF file with one compressed content stream of drawing commands per page."""

    def build_stream(data):
        return (
            b"<< /Filter /FlateDecode >>\nstream\n"
            + zlib.compress(data)
            + b"\nendstream"
        )

    page_refs = b" ".join(b"%d 0 R" % (5 + 2 * i) for i in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] /Resources << /Font << /F1 3 0 R >> >> >>"
        % page_refs,
        b"<< /Type /Font %s >>"
        % (b"/ToUnicode 4 0 R" if unicode_map else b"/BaseFont /Helvetica"),
        build_stream(unicode_map or b""),
    ]
    for page in pages:
        objects += [
            b"<< /Type /Page /Contents %d 0 R >>" % (len(objects) + 2),
            build_stream(page),
        ]
    indirect_objects = [
        b"%d 0 obj\n%s\nendobj\n" % item for item in enumerate(objects, 1)
    ]
    return b"%PDF-1.4\n" + b"".join(reversed(indirect_objects)) + b"%%EOF"


def build_legacy_doc(cp1252_text, utf16_text=""):
    """Build a binary Word file with one CP-1252 text piece and one UTF-16 text piece."""
    end_of_chain, stream_size = 0xFFFFFFFE, 4096
    document = bytearray(stream_size)
    struct.pack_into("<I", document, 0x4C, len(cp1252_text) + len(utf16_text))
    document[1024 : 1024 + len(cp1252_text)] = cp1252_text.encode("cp1252")
    document[2048 : 2048 + 2 * len(utf16_text)] = utf16_text.encode("utf-16-le")
    bounds = 0, len(cp1252_text), len(cp1252_text) + len(utf16_text)
    piece_table = struct.pack(
        "<BI3I2xI2x2xI2x", 2, 28, *bounds, 0x40000000 | 2 * 1024, 2048
    )

    def pack_entry(name, first_sector, length):
        encoded = name.encode("utf-16-le")
        return struct.pack(
            "<64sH50xII4x", encoded, len(encoded) + 2, first_sector, length
        )

    # Sector 0 is the allocation table (FAT), sector 1 is the directory, and each stream
    # takes eight more sectors.
    header = bytearray(
        bytes.fromhex("d0cf11e0a1b11ae1").ljust(0x50, b"\0").ljust(512, b"\xff")
    )
    struct.pack_into("<H", header, 0x1E, 9)
    struct.pack_into(
        "<7I", header, 0x30, 1, 0, stream_size, end_of_chain, 0, end_of_chain, 0
    )
    fat = struct.pack(
        "<18I",
        end_of_chain,
        end_of_chain,
        *range(3, 10),
        end_of_chain,
        *range(11, 18),
        end_of_chain,
    )
    directory = (
        pack_entry("Root Entry", end_of_chain, 0)
        + pack_entry("WordDocument", 2, stream_size)
        + pack_entry("0Table", 10, stream_size)
    )
    sectors = (
        fat.ljust(512, b"\xff"),
        directory.ljust(512, b"\0"),
        document,
        piece_table.ljust(stream_size, b"\0"),
    )
    return bytes(header) + b"".join(sectors)
