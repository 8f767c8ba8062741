import random
from collections import Counter

import pytest

from pointshoal.llm import drop_repeated_lines
from pointshoal.operators import skew
from tests.llm.support import sort_rows, make_text_df, with_conflicting_columns
from tests.support import collect_sorted

LONG_TEXT = "\n".join(f"line {number}\nMenu" for number in range(20_000))
CASES = [
    (1, "Menu\nfirst\n\n  MENU\r\nÉté", "first\n\nÉté", 5, [0, 3]),
    (2, "\x0bmenu\t\nété\n", "été\n", 3, [0]),
    (3, "menu", "", 1, [0]),
    (4, " menu\nété\nCafé X", " menu\nété", 3, [2]),
    (5, "café x\nown\nown\nown", "own\nown\nown", 4, [0]),
    (5, "café x\nown\nown\nown", "own\nown\nown", 4, [0]),
    (5, "own\nmenu", "own", 2, [1]),
    (None, "CAFé x\nCAFÉ X", "CAFÉ X", 2, [0]),
    (6, None, "", 1, []),
    (7, "", "", 1, []),
    (8, LONG_TEXT, LONG_TEXT.replace("\nMenu", ""), 40_000, list(range(1, 40_000, 2))),
]


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_drops_cross_document_duplicate_lines_and_preserves_order(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "KEY_ROWS", 5000)
    docs = with_conflicting_columns(
        make_text_df(spark, [case[:2] for case in CASES]), "dropped", "n_lines", "line"
    )
    cleaned_df = drop_repeated_lines(docs, min_documents=3)
    assert cleaned_df.columns == [*docs.columns, "dropped_lines"]
    actual = collect_sorted(
        cleaned_df, "doc_id", "text", "n_lines", "dropped_lines", "dropped", "key"
    )
    assert actual == sort_rows(
        (doc_id, *expected, "own", "own") for doc_id, _, *expected in CASES
    )


def test_random_texts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aAbÉé \t\r\n\n\n", k=rng.randrange(40)))
        for _ in range(400)
    ]

    def normalise_line(line):
        return line.encode().strip().lower()

    doc_frequency = Counter(
        key
        for text in texts
        for key in set(map(normalise_line, text.split("\n")))
        if key
    )
    expected = [
        "\n".join(
            line for line in text.split("\n") if doc_frequency[normalise_line(line)] < 4
        )
        for text in texts
    ]
    cleaned_df = drop_repeated_lines(
        make_text_df(spark, enumerate(texts)), min_documents=4
    )
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(enumerate(expected))


def test_keeps_lines_shorter_than_min_length(spark):
    cleaned_df = drop_repeated_lines(
        make_text_df(spark, [(1, "}\nfooter"), (2, "footer\n}")]), 2, min_length=2
    )
    assert collect_sorted(cleaned_df, "text") == [("}",), ("}",)]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_text_df(spark, [])).collect() == []
