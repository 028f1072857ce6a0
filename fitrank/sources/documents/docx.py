"""Text extraction for .docx files, which are zip archives of XML parts (ECMA-376).

The XML is parsed as a stream during decompression, so memory use does not grow with the markup.
"""

import io
import zipfile
from collections.abc import Callable
from xml.parsers import expat

# Run-level elements that represent a single character.
TAG_CHARACTERS = {"tab": "\t", "br": "\n", "cr": "\n", "noBreakHyphen": "-"}

# Skip formatting, which defines its own tab stops, and content duplicated for older readers.
IGNORED_TAGS = {"pPr", "rPr", "Fallback"}


def docx_text(content: bytes) -> str:
    """Extract the main document's text, one line per paragraph, including those in tables."""
    collector = _TextCollector()
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        _parse(
            archive,
            _find_main_part(archive),
            collector.start,
            collector.end,
            collector.characters,
        )
    return collector.written.getvalue()


def _find_main_part(archive: zipfile.ZipFile) -> str:
    main_part = "word/document.xml"

    def handle_relationship(_: str, attributes: dict[str, str]) -> None:
        nonlocal main_part
        if attributes.get("Type", "").endswith("/officeDocument"):
            main_part = attributes["Target"].lstrip("/")

    if "_rels/.rels" in archive.namelist():
        _parse(archive, "_rels/.rels", handle_relationship)
    return main_part


def _parse(
    archive: zipfile.ZipFile,
    part_name: str,
    start_handler: Callable,
    end_handler: Callable | None = None,
    text_handler: Callable | None = None,
) -> None:
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartElementHandler, parser.EndElementHandler = start_handler, end_handler
    parser.CharacterDataHandler = text_handler
    with archive.open(part_name) as member:
        parser.ParseFile(member)


class _TextCollector:
    def __init__(self):
        self.written = io.StringIO(newline="")
        self._current: str | None = None
        self._muted = 0

    def start(self, tag: str, _: dict[str, str]) -> None:
        local_name = tag.rpartition(" ")[2]
        if self._current is None and local_name != "document":
            raise ValueError("The archive holds no word-processing document")
        self._current = local_name
        self._muted += local_name in IGNORED_TAGS
        self._write(TAG_CHARACTERS.get(local_name, ""))

    def end(self, tag: str) -> None:
        local_name, self._current = tag.rpartition(" ")[2], ""
        self._write("\n" if local_name == "p" else "")
        self._muted -= local_name in IGNORED_TAGS

    def characters(self, text: str) -> None:
        self._write(text if self._current == "t" else "")

    def _write(self, text: str) -> None:
        if not self._muted:
            self.written.write(text)
