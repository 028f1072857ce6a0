"""Test packed pieces against the tokenizers library and packing plans against their histograms."""

import random
import zlib
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fitrank.llm import packing_plan
from fitrank.llm.packing import Encoding, pack_documents, build_padded_sequences
from fitrank.llm.queries import get_tokenizer_path
from tests.brute_force.tables import group_by
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def encoding():
    return Encoding.load(
        get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )


@pytest.fixture(scope="module")
def ids_of(encoding):
    tokenizer = Tokenizer.from_str(encoding.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def concat_token_ids(pieces, position_column):
    """Concatenate token ids in `position_column` order, checking contiguity and checksums."""
    ids = []
    for piece in sorted(pieces, key=lambda piece: piece[position_column]):
        assert (piece[position_column], piece.length) == (len(ids), len(piece.ids))
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4"))
        ids += piece.ids
    return ids


def test_per_word_encoding_matches_full_text_encoding(encoding, ids_of):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aΣ's1.~ \n\xa0\u0301\x1c", k=30)) for _ in range(200)]
    texts += EDGE_CASE_TEXTS[1:]
    for by_word in (True, False):
        actual = replace(encoding, by_word=by_word).encoder()(pa.array(texts))
        assert actual.to_pylist() == [ids_of(text) for text in texts]


@pytest.mark.parametrize("copies", [0, 300])
def test_packs_each_token_once_with_little_padding(spark, encoding, ids_of, copies):
    # Each copy fills just over half a window, so some of them have to be split.
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n % 70) for n in range(300)),
        *["a " * 66] * copies,
    ]
    docs = create_documents_df(spark, texts)
    packed_df = pack_documents(docs, encoding, window=128)
    pieces = packed_df.collect()
    by_document = group_by(pieces, lambda piece: (piece.doc_id, piece.doc_tokens))
    expected = {
        (n, len(ids) + 1): [*ids, 1] for n, ids in enumerate(map(ids_of, texts))
    }
    assert {
        key: concat_token_ids(group, "start") for key, group in by_document.items()
    } == expected

    by_sequence = group_by(pieces, lambda piece: piece.sequence_id)
    sequences = [
        concat_token_ids(by_sequence[n], "offset") for n in range(len(by_sequence))
    ]
    assert 0 < min(map(len, sequences)) and max(map(len, sequences)) == 128
    assert sum(map(len, sequences)) > 0.99 * 128 * len(sequences)
    assert any(piece.start % 128 for piece in pieces) == bool(copies)
    positions_df = pack_documents(
        docs.repartition(2), encoding, window=128, with_ids=False
    )
    assert_same_rows(positions_df, [piece[:-1] for piece in pieces])

    padded = [
        ids if len(ids).bit_count() == 1 else [*ids, *[0] * 128][:128]
        for ids in sequences
    ]
    assert_same_rows(
        build_padded_sequences(packed_df, 0, 128).drop("pieces"), enumerate(padded)
    )


def test_packs_duplicate_rows_and_skips_padding_for_power_of_two_length(
    spark, encoding
):
    packed_df = pack_documents(
        create_documents_df(spark, [None, "", "a"], [4, 4, None]), encoding
    )
    assert_same_rows(packed_df.select("doc_id", "length"), [(4, 1), (4, 1), (None, 2)])
    assert len(build_padded_sequences(packed_df, 0).first().ids) == 4


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_finds_all_exact_combinations(depth):
    has_length = np.arange(25) % 5 != 2
    candidates = combinations_with_replacement(np.flatnonzero(has_length), depth)
    expected = [list(lengths) for lengths in candidates if sum(lengths) == 24]
    assert packing_plan.find_exact_combinations(has_length, depth).tolist() == expected


def test_least_squares_meets_the_optimality_conditions():
    target = np.append(0, np.random.default_rng(2).integers(0, 1000, 32)).astype(float)
    combinations = packing_plan.find_exact_combinations(target > 0, 3)
    repeats = packing_plan.non_negative_least_squares(
        combinations, target, tolerance=1e-12
    )
    matrix = np.array([np.bincount(row, minlength=33)[1:] for row in combinations])
    neg_gradient = matrix @ (target[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.1
        and np.abs(neg_gradient[repeats > 0]).max() < 0.1
    )


def test_plan_for_billions_of_pieces_is_compact_and_mostly_exact():
    histogram = (1e7 * np.exp(-np.arange(2049) / 900)).astype(np.int64)
    histogram[0] = 0
    _, remaining = packing_plan.plan_exact_layouts(histogram, 3)
    assert remaining.sum() < 0.15 * histogram.sum()
    slots = packing_plan.plan_slots(histogram, 3, 0.01)
    planned_counts = np.bincount(
        [slot.length for slot in slots], [slot.pieces for slot in slots]
    )
    assert np.array_equal(planned_counts, histogram) and len(slots) < 30_000
