import hashlib
import re
import struct
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pointshoal.llm import queries, sql
from pointshoal.llm.tokens import tokenizer_path
from tests.llm.test_packing import assert_no_gaps
from tests.llm.test_secret_scan import reference_base_spans
from tests.support import assert_equals_sql, collect_sorted

EXPECTED_SQL = {
    queries.deduplicated_lines: sql.DEDUPLICATED_LINES_SQL,
    queries.embedding_duplicates: sql.EMBEDDING_DUPLICATES_SQL,
    queries.archived_pages: sql.ARCHIVED_PAGES_SQL,
    queries.similar_documents: sql.SIMILAR_DOCUMENTS_SQL,
    queries.rule_verdicts: sql.RULE_VERDICTS_SQL,
    queries.infilling_examples: sql.INFILLING_EXAMPLES_SQL,
}
JVM_ONLY_QUERIES = (
    queries.deduplicated_lines,
    queries.rule_verdicts,
    queries.source_mix,
)


@pytest.fixture
def run(spark, corpus_dir, checked_plans):
    """Return a function that runs a query on the sample corpus and checks the plan of every step."""
    return lambda query: checked_plans(
        query(spark, corpus_dir), python=query not in JVM_ONLY_QUERIES
    )


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(run, corpus, query):
    assert_equals_sql(run(query), corpus, EXPECTED_SQL[query])


def test_packed_documents_preserves_tokens_with_near_optimal_sequence_count(
    run, corpus
):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in corpus.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_ids),
                    zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids)),
                )
            )
    pieces = run(queries.packed_documents).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        assert_no_gaps(pieces, 2048)
        <= sum(piece.length for piece in pieces) / 2048 * 1.005
    )


def test_source_mix_meets_word_count_targets(run, corpus):
    docs = {
        row[0]: row[1:]
        for row in corpus.sql("SELECT doc_id, source, text FROM documents").fetchall()
    }
    mix = run(queries.source_mix).collect()
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, (_, text) in docs.items()
    }
    assert {row.doc_id: row.size for row in mix} == word_counts
    targets = {docs[row.doc_id][0]: row.target for row in mix}
    sampled_words = Counter()
    for row in mix:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[docs[row.doc_id][0]] += row.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in mix))
    assert dict(sampled_words) == pytest.approx(targets, abs=len(targets))


def test_document_secrets_includes_all_regex_matches(run, corpus):
    texts = dict(
        corpus.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
    results = run(queries.document_secrets).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        base_spans = reference_base_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in base_spans)
        assert [row.n_assign, row.n_access, row.n_hex] == [
            serialized.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("learned")
            )
            == serialized
        )
        for start, end in re.findall(r"learned:(\d+):(\d+)", row.spans):
            assert not texts[row.doc_id][int(start) : int(end)].isalpha()


def test_quality_scores_match_labels(run, corpus):
    scores = collect_sorted(run(queries.quality_scores), "doc_id", "page_id", "kept")
    assert [(len(scores),)] == corpus.sql(
        "SELECT count(*) + (SELECT count(*) FROM pages) FROM documents"
    ).fetchall()
    predictions = {doc_id: is_kept for doc_id, _, is_kept in scores}
    labels = corpus.sql(
        "SELECT doc_id, quality FROM labels WHERE doc_id >= 0 AND quality IS NOT NULL"
    ).fetchall()
    assert sum(
        predictions[doc_id] == bool(label) for doc_id, label in labels
    ) >= 0.98 * len(labels)


def test_text_languages_match_labels_and_urls(run, corpus):
    predictions = {
        row[:2]: row[2]
        for row in collect_sorted(
            run(queries.text_languages), "doc_id", "page_id", "language"
        )
    }
    labels = corpus.sql("""
        SELECT doc_id, NULL, lang FROM documents WHERE lang IS NOT NULL
        UNION ALL SELECT NULL, page_id, split_part(url, '/', 4) FROM pages WHERE url IS NOT NULL
    """).fetchall()
    assert sum(
        predictions[doc_id, page_id] == language for doc_id, page_id, language in labels
    ) >= 0.97 * len(labels)


def test_encoded_documents_match_sentencepiece(run, corpus):
    processor = SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    expected = []
    for doc_id, text in corpus.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = processor.encode(text, add_bos=True, add_eos=True)
        values = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(value).hexdigest() for value in values))
        )
    assert collect_sorted(run(queries.encoded_documents)) == sorted(expected)
