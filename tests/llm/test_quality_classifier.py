import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshoal.llm import QualityClassifier, priors, score_quality, web
from pointshoal.llm.priors import prior_strength
from pointshoal.llm.quality_classifier import N_FEATURES
from pointshoal.llm.queries import read_corpus
from pointshoal.operators.relational import create_literal_df
from tests.llm.support import (
    normalise_rows,
    reference_priors,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def test_classifies_held_out_documents_accurately(spark, corpus_dir):
    docs, labels = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    classifier = QualityClassifier.fit(
        docs, labels.filter("doc_id % 2 = 0"), max_examples=180
    )
    scored_df = score_quality(docs, classifier, [F.col("source")]).select(
        "doc_id", "kept"
    )
    predictions = collect_sorted(
        scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert np.mean([kept for label, kept in predictions if label == 1]) >= 0.97
    assert np.mean([kept for label, kept in predictions if label == 0]) <= 0.1


def test_rejects_texts_with_scrambled_words(spark, corpus_dir):
    docs, labels = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    classifier = QualityClassifier.fit(docs, labels.filter("doc_id % 2 = 0"))
    clean_texts = [
        text
        for text, in collect_sorted(
            docs.join(labels.filter("doc_id % 2 = 1 AND quality = 1"), "doc_id"), "text"
        )
    ]
    # Deliberately corrupt the texts in ways the classifier did not see during training.
    for scramble in (sorted, reversed):
        corrupted_texts = (
            re.sub(r"\w+", lambda match: "".join(scramble(match[0])), text)
            for text in clean_texts
        )
        assert (
            np.mean(
                collect_sorted(
                    score_quality(
                        make_text_df(spark, enumerate(corrupted_texts)), classifier
                    ),
                    "kept",
                )
            )
            <= 0.02
        )


def test_posteriors_match_reference(spark, monkeypatch):
    monkeypatch.setattr(priors, "prior_strength", lambda *_: 3.0)
    rng = random.Random(1)
    weights = np.zeros(N_FEATURES)
    weights[[ord("g"), ord("b")]] = 2, -1.5
    paths = [
        (rng.choice(["a", "b", "c", None]), rng.choice(["news", "shop", None]))
        for _ in range(60)
    ]
    texts = [rng.choice("ggx" if host == "a" else "gbbx") for host, _ in paths]
    rows = [
        (doc_id, *path, text) for doc_id, (path, text) in enumerate(zip(paths, texts))
    ]
    pages = create_literal_df(
        spark, "doc_id long, host string, section string, text string", rows
    )
    scored_df = score_quality(
        pages, QualityClassifier(weights), [F.col("host"), F.col("section")]
    )

    likelihoods = np.array([[np.exp(weights[ord(text)]), 1] for text in texts])
    class_priors = np.array([0.5, 0.5])
    for _ in range(200):
        class_priors = (normalise_rows(likelihoods * class_priors).sum(axis=0) + 1) / (
            len(texts) + 2
        )
    site_priors = reference_priors(
        paths, normalise_rows(likelihoods * class_priors), 3.0
    )
    expected = np.column_stack(
        [
            range(len(texts)),
            site_priors[:, 0],
            normalise_rows(likelihoods * site_priors)[:, 0],
        ]
    )
    assert np.array(
        collect_sorted(scored_df, "doc_id", "site_prior", "quality")
    ) == pytest.approx(expected)


def test_ambiguous_text_falls_back_to_section_then_host_then_corpus_prior(spark):
    weights = np.zeros(N_FEATURES)
    weights[[ord("g"), ord("b")]] = 8, -8
    section_texts = {
        "good.example/a": "g",
        "good.example/b": "g",
        "bad.example/a": "b",
        "bad.example/b": "b",
    }
    section_texts |= {
        "mixed.example/news": "g",
        "mixed.example/spam": "b",
        "other.example/a": "g",
    }
    rows = [
        (0, f"http://{section}/{page}", text)
        for section, text in section_texts.items()
        for page in range(30)
    ]
    cases = [
        (1, "http://mixed.example/news/1", "x", True),
        (2, "http://mixed.example/spam/1", "x", False),
        (3, "http://good.example/unseen/1", "x", True),
        (4, "http://bad.example/unseen/1", "x", False),
        (5, "http://bad.example/", "x", False),
        (6, "http://lone.example/a/1", "x", True),
        (7, None, "x", True),
        (7, None, "x", True),
        (8, "http://mixed.example/spam/2", "g" * 500_000, True),
        (9, "http://good.example/a/1", None, False),
        (None, "http://good.example/a/1", " ", False),
    ]
    pages = create_literal_df(
        spark,
        "doc_id long, url string, text string",
        rows + [case[:3] for case in cases],
    )
    levels = [web.extract_host(F.col("url")), web.extract_path_section(F.col("url"))]
    pages = with_conflicting_columns(pages, "quality", "prior")
    keep_columns = ["doc_id", "quality", "prior"]
    scored_rows = score_quality(
        pages, QualityClassifier(weights), levels, keep=keep_columns
    ).collect()
    assert len(scored_rows) == len(rows) + len(cases) and {
        row.prior for row in scored_rows
    } == {"own"}
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [rows_by_id[doc_id].kept for doc_id, *_ in cases] == [
        kept for *_, kept in cases
    ]
    assert (
        rows_by_id[6].site_prior
        == pytest.approx(rows_by_id[7].site_prior)
        == pytest.approx(4 / 7, abs=0.02)
    )


def test_recovers_strength_of_known_beta_prior(spark):
    rng, groups = random.Random(0), []
    for _ in range(3000):
        n = rng.randint(1, 40)
        n_positive = rng.binomialvariate(n, rng.betavariate(6, 2))
        groups.append((0, n, [float(n_positive), float(n - n_positive)], float(n)))
    groups = create_literal_df(
        spark, "parent long, n long, sums array<double>, squares double", groups
    )
    assert prior_strength(groups, n_classes=2) == pytest.approx(8, rel=0.15)


def test_empty_input_returns_zero_weights_and_no_rows(spark):
    docs = make_text_df(spark, [])
    classifier = QualityClassifier.fit(
        docs, create_literal_df(spark, "doc_id long, quality int")
    )
    assert not classifier.weights.any()
    assert score_quality(docs, classifier, [F.col("text")]).collect() == []
