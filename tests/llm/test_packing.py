import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from pointshoal.llm import pack_pieces, packed_sequences, packing, token_pieces
from pointshoal.llm.packing import OpenBins
from pointshoal.llm.tokens import _WordEncoder, _supports_word_encoding, tokenizer_path
from pointshoal.operators.relational import create_literal_df
from tests.llm.support import (
    sort_rows,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import physical_plan

WORD_TOKENIZER = "word_bpe_49k.json"


def assert_no_gaps(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length or 0))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [sum(lengths[:i]) for i in range(len(lengths))]
        assert sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_open_bins_use_best_fit_and_close_fullest_bin(lengths, max_open_bins):
    bins, free_spaces = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=20
        )
        if best_fit_space < 20:
            free_spaces.remove(best_fit_space)
        elif len(free_spaces) == max_open_bins and length < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - length] if best_fit_space > length else []
        assert bins.place(length)[1] == 20 - best_fit_space
        assert bins.n_open == len(free_spaces) <= max_open_bins


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x1c", " ", "'s", "'", ".", ",!", "É", "ß", "ÿ", "́", "Σ", "Ab", "7"]
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.just("<|endoftext|>") | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_encoding_matches_full_text_encoding(word_tokenizer, texts):
    ids, offsets = _WordEncoder(word_tokenizer).encode(pa.array(texts))
    expected = [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_extra_normalizer_disables_word_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    assert _supports_word_encoding(tokenizer)
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Replace("ad hoc", "adhoc"), tokenizer.normalizer]
    )
    assert not _supports_word_encoding(tokenizer)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_tokens(spark, name):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "Twice, here."),
        (3, "Twice, here."),
        (4, generate_text(1, 3000)),
    ]
    rows += [
        (5, "a " * 14 + "a"),
        (6, "a " * 15 + "a"),
        *((10 + seed, generate_text(seed, seed)) for seed in range(12)),
    ]
    docs = with_conflicting_columns(make_text_df(spark, rows), "ids")
    packed_df = pack_pieces(token_pieces(docs, tokenizer_path(name), 16), 16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packed_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert_no_gaps(pieces, 16)

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 16, start, ids[start : start + 16])
            for start in range(0, len(ids), 16)
        ]
    actual = [
        (*piece[:3], sequences[piece.sequence_id][piece.offset :][: piece.length])
        for piece in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("shuffle", [True, False], ids=["shuffled", "in place"])
def test_multi_stream_packing_is_deterministic_with_unique_sequence_ids(
    spark, monkeypatch, shuffle
):
    monkeypatch.setattr(packing, "STREAM_PIECES", 500)
    rng = random.Random(0)
    lengths = [None, 0, 100, 50, 50, *(rng.randint(1, 60) for _ in range(3000))]
    pieces_df = with_conflicting_columns(
        create_literal_df(spark, "length int", [[length] for length in lengths]),
        "OFFSET",
        "lot",
    )
    packed_df = pack_pieces(
        pieces_df, capacity=100, open_bins=32, lookahead=64, shuffle=shuffle
    )
    assert ("Exchange" in physical_plan(packed_df)) == shuffle
    assert packed_df.columns.count("offset") == 1 and "OFFSET" not in packed_df.columns
    rows = packed_df.collect()
    assert assert_no_gaps(rows, 100) <= sum(lengths[1:]) / 100 * 1.02
    assert {(row.lot, row.row, row["odd.name"]) for row in rows} == {("own",) * 3}
    assert packed_df.select("*").collect() == rows
    assert packed_df.filter("length > 30").collect() == [
        row for row in rows if (row.length or 0) > 30
    ]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            token_pieces(make_text_df(spark, []), tokenizer_path(WORD_TOKENIZER))
        ).collect()
        == []
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_literal_df(spark, "length int", [[5], [11]]), capacity=10)
