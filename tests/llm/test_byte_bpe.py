"""Tests that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitrank.llm import arrays, byte_bpe
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, words

EDGE_CASE_CHARS = "ab e'slr1.é漢😀 \n\t\u00a0\u2003\u0085\x1c\u0301"


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=40), max_size=8))
def test_encoding_matches_tiktoken(vocabulary, true_ids, texts):
    parts, offsets = byte_bpe.split_at_spaces(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    ids = arrays.concat_lists(vocabulary.encode(parts), offsets)
    assert ids.to_pylist() == [true_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_pre_tokens_at_bucket_boundaries(vocabulary, true_ids):
    letters = "".join(words(1, 20_000))
    lengths = [
        width + delta for width in byte_bpe.PADDED_WIDTHS for delta in (0, 1)
    ] + [len(letters)]
    texts = [letters[:length] for length in lengths] + [
        "a" * length for length in lengths
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        true_ids(text) for text in texts
    ]


def test_prefers_leftmost_merge_and_whole_token_match():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    ids = byte_bpe.Vocabulary(ranks).encode(pa.array(["aaa", "xyz", "xyzz"]))
    assert ids.to_pylist() == [[256, 97], [257], list(b"xyzz")]


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary, true_ids):
    texts = [*EDGE_CASE_TEXTS, "x", "y"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    encoded_df = byte_bpe.encode(create_documents_df(spark, texts, ids), vocabulary)
    assert_same_rows(
        byte_bpe.decode(encoded_df, vocabulary),
        [
            (doc_id, true_ids(text), (text or "").encode())
            for doc_id, text in zip(ids, texts)
        ],
    )
    assert byte_bpe.decode(
        byte_bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary, true_ids):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert byte_bpe.encode(docs_df, vocabulary).first().ids == true_ids("a\ufffdb")


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(1, [10**6]), (2, [-1]), (3, [5, None]), (4, None), (5, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = byte_bpe.decode(encoded_df, vocabulary).drop("ids")
    assert_same_rows(decoded_df, [(1, None), (2, None), (3, None), (4, b""), (5, b"")])
