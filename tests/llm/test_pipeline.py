from collections import Counter

import pytest

import corpus_pipeline
from pointshoal.llm.queries import SCHEMAS
from pointshoal.operators.relational import create_literal_df
from pointshoal.staging import stage
from tests.llm.support import generate_text, with_conflicting_columns
from tests.llm.test_packing import assert_no_gaps

FOOTER = "All rights reserved."
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 60) for doc_id in range(30)}
# Synthetic texts designed to fail the quality rules.
LOW_QUALITY_TEXTS = {
    100: None,
    101: "",
    102: "too short",
    103: "spam " * 90,
    104: generate_text(104, 50).upper(),
}
ROWS = [
    *(
        (doc_id, f"{text}\n{FOOTER}", "en", f"source{doc_id % 3}", 0)
        for doc_id, text in CLEAN_TEXTS.items()
    ),
    *(
        (doc_id, text, None, "source0", None)
        for doc_id, text in LOW_QUALITY_TEXTS.items()
    ),
    (200, CLEAN_TEXTS[1], "en", "source0", 0),
    (201, CLEAN_TEXTS[2] + " end", "en", "source0", 0),
    (300, generate_text(300, 5000), None, None, None),
    (300, generate_text(300, 5000), None, None, None),
    (None, generate_text(301, 60), "en", "source1", 0),
]


def test_each_stage_processes_previous_stage_output(spark):
    docs = create_literal_df(spark, SCHEMAS["documents"], ROWS)
    results = []
    for _, stage_function in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        docs = stage(
            stage_function(
                spark, with_conflicting_columns(docs, "kept", "size", "length"), ""
            )
        )
        results.append(docs.collect())
    filtered, cleaned, deduplicated, mixed, pieces = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*CLEAN_TEXTS, 200, 201, 300, 300, None]
    )
    assert {
        row.doc_id: row.text for row in cleaned if row.doc_id in CLEAN_TEXTS
    } == CLEAN_TEXTS
    assert len(cleaned) == len(filtered) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*CLEAN_TEXTS, 300, None]
    )
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert_no_gaps(pieces, 2048)


@pytest.mark.parametrize(
    ("rows", "doc_ids"), [([], set()), (ROWS[28:33], {28, 29})], ids=["empty", "small"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, doc_ids):
    create_literal_df(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == doc_ids


EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([None, "", " \n\t"], start=1)
    ),
    *[(4, generate_text(4, 40), "en", "source0", 0)] * 2,
    (5, generate_text(5, 60_000), "en", "source0", 0),
    (None, generate_text(6, 40), None, "source0", None),
]


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


@pytest.fixture
def apply_stage(spark):
    """Return a function that checks a stage yields no rows for empty input, then runs it on the edge-case documents."""

    def run_stage(stage_name):
        docs = with_conflicting_columns(
            create_literal_df(spark, SCHEMAS["documents"], EDGE_CASE_DOCUMENTS),
            "kept",
            "size",
            "ids",
        )
        stage_function = dict(corpus_pipeline.PIPELINE_STAGES)[stage_name]
        assert stage_function(spark, docs.limit(0), "").collect() == []
        return stage_function(
            spark, docs.selectExpr("*", "map(1, 2) AS tags"), ""
        ).collect()

    return run_stage


def test_quality_rules_drop_null_and_blank_texts(apply_stage):
    assert count_doc_ids(apply_stage("quality_rules")) == Counter([4, 4, 5, None])


def test_line_dedup_keeps_all_edge_case_rows(apply_stage):
    expected = [
        (doc_id, text or "", lang, source, len(text or ""))
        for doc_id, text, lang, source, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(map(tuple, apply_stage("line_dedup"))) == Counter(expected)


def test_jaccard_join_deduplicates_blank_texts_and_identical_rows(apply_stage):
    assert count_doc_ids(apply_stage("jaccard_join")) == Counter([1, 4, 5, None])


def test_source_mixing_drops_blank_texts_and_keeps_long_document_intact(apply_stage):
    mixed = apply_stage("source_mixing")
    assert (
        set(map(tuple, mixed)) == set(EDGE_CASE_DOCUMENTS[3:])
        and count_doc_ids(mixed)[5] == 1
    )


def test_packing_emits_pieces_for_all_edge_case_rows(apply_stage):
    pieces = apply_stage("best_fit_packing")
    assert count_doc_ids(piece for piece in pieces if piece.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert [piece.length for piece in pieces if piece.doc_id in (1, 2, 3)] == [1, 1, 1]
    assert_no_gaps(pieces, 2048)
