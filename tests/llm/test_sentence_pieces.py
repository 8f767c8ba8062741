import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pointshoal.llm import batches, decode_pieces, encode_pieces, sentence_pieces
from pointshoal.llm.backtracking import BacktrackingEncoder, merge_by_score
from pointshoal.llm.queries import PIECE_MODEL_FILE
from pointshoal.llm.tokens import tokenizer_path
from pointshoal.operators.relational import create_literal_df
from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.llm.support import sort_rows, make_text_df, with_conflicting_columns
from tests.support import physical_plan, collect_sorted

# Synthetic edge cases for the model: runs of spaces (whose pieces have tied scores), special tokens and unknown characters.
TRICKY_TEXTS = (
    *EDGE_CASE_TEXTS,
    *(f"{' ' * size}the{' ' * size}end{' ' * size}" for size in range(40)),
    "▁ ▁▁word▁",
    "<s> a </s><unk><0x41>",
    "int main() {\r\n\treturn 0;\r\n}\r\r\r",
    "日本語のテキスト𠀀𠀁 🦜🦜\U0010ffff�",
    "🦜",
    "🦜 x",
    "a" * 50_001,
    "=-" * 9_999,
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL_FILE)


def encode_protobuf_field(field_number, value):
    """Encode one Protocol Buffers field. Only small integers and short byte strings are supported."""
    return (
        bytes([field_number << 3 | 2, len(value)]) + value
        if isinstance(value, bytes)
        else bytes([field_number << 3, value])
    )


def write_tiny_model(model_dir, kind=2, extra=()):
    """Write a minimal model that collapses whitespace and has no byte fallback, with ``extra`` (text, type) pieces."""
    normal_pieces = [
        (text, 1)
        for text in (
            "ab",
            "bc",
            "▁a",
            "abc",
            "cab",
            "b▁",
            "b▁a",
            "aa",
            "ax",
            "a",
            "b",
            "c",
            "▁",
        )
    ]
    pieces = [("<unk>", 2), ("<s>", 3), ("</s>", 3), *extra, *normal_pieces]
    serialized_pieces = (
        encode_protobuf_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", -i)
        + encode_protobuf_field(3, piece_type)
        for i, (text, piece_type) in enumerate(pieces)
    )
    path = model_dir / "tiny.model"
    path.write_bytes(
        b"".join(encode_protobuf_field(1, piece) for piece in serialized_pieces)
        + encode_protobuf_field(2, encode_protobuf_field(3, kind))
        + encode_protobuf_field(3, b"")
    )
    return str(path)


def assert_matches_sentencepiece(spark, model_file, texts):
    processor = SentencePieceProcessor(model_file=model_file)
    encoded = encode_pieces(
        make_text_df(spark, enumerate(texts)).repartition(2), model_file
    )
    expected = [
        processor.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    actual = collect_sorted(decode_pieces(encoded, model_file), "doc_id", "ids", "text")
    assert actual == [
        (doc_id, ids, processor.decode(ids)) for doc_id, ids in enumerate(expected)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=5), st.integers(0, 6), max_size=40
    ),
    st.text("abcd"),
)
def test_backtracking_matches_bpe_merging_with_tied_scores(scores, text):
    assert BacktrackingEncoder(scores).split(text) == merge_by_score(text, scores)


def test_encoder_backtracks_from_longest_match():
    scores = {"bc": 3, "ab": 2, "cd": 1, "abcd": 0}
    assert BacktrackingEncoder(scores).split("abcd") == ["a", "bc", "d"]


def test_edge_case_texts_match_sentencepiece(spark, model_file):
    assert_matches_sentencepiece(spark, model_file, TRICKY_TEXTS)


def test_random_piece_sequences_match_sentencepiece_with_small_caches(
    spark, model_file, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "CACHE_BYTES", 5_000)
    monkeypatch.setattr(batches, "SLICE_BYTES", 20_000)
    processor = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(processor.vocab_size())
    ]
    assert_matches_sentencepiece(
        spark, model_file, ["".join(rng.choices(pieces, k=60)) for _ in range(1_500)]
    )


def test_handles_unknown_runs_user_defined_pieces_and_pieces_spanning_spaces(
    spark, tmp_path
):
    rng = random.Random(1)
    parts = [*"aabbc  xyé", "[a]", "[a]b", "[", "c c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)]
    assert_matches_sentencepiece(
        spark,
        write_tiny_model(tmp_path, extra=[("[a]", 4), ("[a]b", 4), ("c▁c", 4)]),
        texts,
    )


@pytest.mark.parametrize(
    "options", [{"kind": 1}, {"extra": [("ca", 5)]}], ids=["unigram", "disabled piece"]
)
def test_unsupported_models_fail_fast(spark, tmp_path, options):
    with pytest.raises(ValueError, match="merge-type"):
        encode_pieces(make_text_df(spark, []), write_tiny_model(tmp_path, **options))


def test_packed_ids_round_trip_without_bos_and_eos(spark, model_file):
    rows = [
        (None, "same text"),
        (None, "same text"),
        (1, None),
        (2, ""),
        (3, " naïve\n🦜"),
    ]
    encoded = encode_pieces(
        make_text_df(spark, rows),
        model_file,
        add_begin=False,
        add_end=False,
        packed=True,
    )
    processor = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    ids = {text: processor.encode(text or "") for _, text in rows}
    expected = [
        (doc_id, struct.pack(f"<{len(ids[text])}I", *ids[text]), text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted(
        decode_pieces(encoded, model_file), "doc_id", "ids", "text"
    ) == sort_rows(expected)


def test_invalid_utf8_bytes_become_replacement_characters(spark, model_file):
    docs = spark.range(1).select(F.lit(b"ab\xff\xc3 c").cast("string").alias("text"))
    assert collect_sorted(
        decode_pieces(encode_pieces(docs, model_file), model_file), "text"
    ) == [("ab�� c",)]


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model_file):
    ids_df = create_literal_df(
        spark,
        "at int, ids array<bigint>",
        enumerate([None, [], [None], [-1], [2**40], [1, 2]]),
    )
    unknown = SentencePieceProcessor(model_file=model_file).decode([0])
    assert [
        text
        for _, text in collect_sorted(decode_pieces(ids_df, model_file), "at", "text")
    ] == ["", "", *[unknown] * 3, ""]


def test_preserves_other_columns_without_shuffle_and_handles_empty_input(
    spark, model_file
):
    docs = with_conflicting_columns(
        make_text_df(spark, [(1, "one")]), "ids"
    ).withColumn("tags", F.expr("map('a', 'b')"))
    decoded = decode_pieces(encode_pieces(docs, model_file), model_file)
    assert decoded.columns == docs.columns
    assert decoded.drop("ids").collect() == docs.drop("ids").collect()
    assert "Exchange" not in physical_plan(decoded)
    assert (
        decode_pieces(encode_pieces(docs.limit(0), model_file), model_file).collect()
        == []
    )
