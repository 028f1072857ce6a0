"""Text extraction for Word 97-2003 files, following the MS-CFB and MS-DOC open specifications."""

import re
import struct

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
MAX_REGULAR_SECTOR = 0xFFFFFFFA
MINI_SECTOR_BYTES = 64
MINI_STREAM_CUTOFF = 4096

# Flags and byte offsets in the WordDocument stream header.
ENCRYPTED, SECOND_TABLE = 0x0100, 0x0200
FLAGS_AT = 0x0A
TEXT_LENGTH_AT = 0x4C
PIECE_TABLE_AT = 0x1A2
COMPRESSED_TEXT_FLAG = 0x40000000

# Word control characters for cell ends, line and page breaks, hyphens, images and field delimiters.
CONTROL_CHAR_MAP = str.maketrans(
    {"\x07": "\n", "\x0b": "\n", "\x0c": "\n", "\x1e": "-"}
    | dict.fromkeys("\x01\x08\x14\x15\x1f")
)
FIELD_INSTRUCTION = re.compile("\x13[^\x13\x14\x15]*")


def legacy_word_text(content: bytes) -> str:
    """Extract the main text using the document's piece table."""
    streams = _read_streams(content, {"WordDocument", "0Table", "1Table"})
    document = streams["WordDocument"]
    (flags,) = struct.unpack_from("<H", document, FLAGS_AT)
    if flags & ENCRYPTED:
        raise ValueError("The document is encrypted")
    table = streams["1Table" if flags & SECOND_TABLE else "0Table"]
    (text_length,) = struct.unpack_from("<I", document, TEXT_LENGTH_AT)
    (offset,) = struct.unpack_from("<I", document, PIECE_TABLE_AT)
    while table[offset] == 1:
        # Skip the formatting blocks that precede the piece table.
        offset += 3 + struct.unpack_from("<H", table, offset + 1)[0]
    piece_count = (struct.unpack_from("<I", table, offset + 1)[0] - 4) // 12
    char_positions = struct.unpack_from(f"<{piece_count + 1}I", table, offset + 5)
    pieces = []
    for i in range(piece_count):
        (start,) = struct.unpack_from(
            "<2xI", table, offset + 5 + 4 * (piece_count + 1) + 8 * i
        )
        char_count = max(0, min(char_positions[i + 1], text_length) - char_positions[i])
        if start & COMPRESSED_TEXT_FLAG:
            start = (start ^ COMPRESSED_TEXT_FLAG) // 2
            pieces.append(
                document[start : start + char_count].decode("cp1252", "replace")
            )
        else:
            pieces.append(
                document[start : start + 2 * char_count].decode("utf-16-le", "replace")
            )
    return FIELD_INSTRUCTION.sub("", "".join(pieces)).translate(CONTROL_CHAR_MAP)


def _read_streams(content: bytes, stream_names: set[str]) -> dict[str, bytes]:
    """Read the named streams from a compound file using its file allocation table (FAT)."""
    if not content.startswith(SIGNATURE):
        raise ValueError("Not a compound file")
    sector_size = 1 << struct.unpack_from("<H", content, 0x1E)[0]
    directory_sector, _, _, mini_fat_sector, _, difat_sector, difat_count = (
        struct.unpack_from("<7I", content, 0x30)
    )
    body = content[sector_size:]
    fat_sectors = _unpack_uint32s(content[0x4C:0x200])
    for _ in range(min(difat_count, len(body) // sector_size)):
        *difat_entries, difat_sector = _unpack_uint32s(
            body[difat_sector * sector_size : (difat_sector + 1) * sector_size]
        )
        fat_sectors += difat_entries
    fat = _unpack_uint32s(
        b"".join(body[n * sector_size : (n + 1) * sector_size] for n in fat_sectors)
    )
    entries = list(
        struct.iter_unpack(
            "<64sH50xII4x", _read_sector_chain(body, sector_size, fat, directory_sector)
        )
    )
    mini_stream = _read_sector_chain(body, sector_size, fat, entries[0][2])
    mini_fat = _unpack_uint32s(
        _read_sector_chain(body, sector_size, fat, mini_fat_sector)
    )
    streams = {}
    for raw_name, name_size, start_sector, stream_size in entries[1:]:
        name = raw_name[: max(0, name_size - 2)].decode("utf-16-le", "replace")
        if name in stream_names and name not in streams:
            in_mini_stream = stream_size < MINI_STREAM_CUTOFF
            chain_args = (
                (mini_stream, MINI_SECTOR_BYTES, mini_fat)
                if in_mini_stream
                else (body, sector_size, fat)
            )
            streams[name] = _read_sector_chain(*chain_args, start_sector)[:stream_size]
            if len(streams[name]) < stream_size:
                raise ValueError("The file is cut short")
    return streams


def _unpack_uint32s(block: bytes) -> list[int]:
    return [number for (number,) in struct.iter_unpack("<I", block)]


def _read_sector_chain(
    body: bytes, sector_size: int, fat: list[int], sector: int
) -> bytes:
    blocks = []
    while sector <= MAX_REGULAR_SECTOR:
        if len(blocks) > len(fat):
            raise ValueError("The sectors are linked in a circle")
        blocks.append(body[sector * sector_size : (sector + 1) * sector_size])
        sector = fat[sector]
    return b"".join(blocks)
