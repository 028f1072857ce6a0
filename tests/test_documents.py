"""Tests for text and requirement extraction. All files, including corrupt ones, are synthetic."""

import time
import tracemalloc

import pytest

from fitrank.plans.documents import extract_texts
from fitrank.schemas import UPLOAD_SCHEMA
from fitrank.sources.documents import docx_text, legacy_word_text
from tests.building import build_docx, build_legacy_doc, build_paragraphs_xml


def test_docx_extracts_tables_and_ignores_tab_stops():
    tab_stops_xml = "<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r><w:t>a &amp; b</w:t></w:r></w:p>"
    table_xml = (
        f"<w:tbl><w:tr><w:tc>{build_paragraphs_xml('cell')}</w:tc></w:tr></w:tbl>"
    )
    assert (
        docx_text(build_docx(tab_stops_xml + "<w:p/>" + table_xml)) == "a & b\n\ncell\n"
    )


def test_legacy_word_extracts_field_result_without_field_code():
    assert (
        legacy_word_text(build_legacy_doc("é \x13 PAGE \x141\x15 ", "Чертежи"))
        == "é 1 Чертежи"
    )
