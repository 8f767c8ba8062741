import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshoal.llm import LanguageModel, identify_language, priors, web
from pointshoal.llm.language_id import N_TRIGRAMS, _hash_trigrams
from pointshoal.llm.queries import read_corpus
from pointshoal.operators.relational import create_literal_df
from tests.llm.support import (
    normalise_rows,
    reference_priors,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ter", "sun"),
    "bb": ("zü", "qui", "ff", "yx", "wé"),
}
SCHEMA = "doc_id long, text string, declared string, host string"


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir, "documents")
    model = LanguageModel.fit(docs.filter("doc_id % 2 = 0"), max_examples=40)
    result_df = identify_language(
        docs.filter("doc_id % 2 = 1 AND lang IS NOT NULL"), model, keep=["lang"]
    )
    pairs = collect_sorted(result_df, "lang", "language")
    assert (
        sum(label == language for label, language in pairs) >= 0.97 * len(pairs) > 400
    )


def test_posteriors_match_reference(spark, monkeypatch):
    monkeypatch.setattr(priors, "prior_strength", lambda *_: 2.0)
    rng = random.Random(4)
    languages = ("aa", "bb", "cc")
    model = LanguageModel(
        languages, -3 * np.random.default_rng(4).random((len(languages), N_TRIGRAMS))
    )
    hosts = [
        None,
        *(
            f"{subdomain}.{site}.{tld}"
            for subdomain in ("www", "m")
            for site in "xy"
            for tld in ("aa", "org")
        ),
    ]
    rows = [
        (
            doc_id,
            generate_text(doc_id, 2),
            rng.choice([*languages, None]),
            rng.choice(hosts),
        )
        for doc_id in range(80)
    ]
    result_df = identify_language(
        create_literal_df(spark, SCHEMA, rows), model, F.col("declared"), F.col("host")
    )

    _, texts, declared, hosts = zip(*rows)
    text_probs = normalise_rows(
        np.exp(
            [
                model.log_chances[:, _hash_trigrams(text.encode())].sum(axis=1) / 3
                for text in texts
            ]
        )
    )
    counts = {lang: np.where(np.array(languages) == lang, 9, 0.5) for lang in languages}
    for lang, evidence in zip(declared, text_probs):
        if lang:
            counts[lang] += evidence - evidence.min()
    markup_likelihoods = [
        counts[lang] / sum(counts.values()) if lang else np.ones(len(languages))
        for lang in declared
    ]
    paths = [host.split(".")[::-1] if host else [] for host in hosts]
    posterior = normalise_rows(
        text_probs * markup_likelihoods * reference_priors(paths, text_probs, 2.0)
    )
    expected = [
        (doc_id, languages[probs.argmax()], pytest.approx(probs.max()))
        for doc_id, probs in enumerate(posterior)
    ]
    assert collect_sorted(result_df, "doc_id", "language", "confidence") == expected


def test_ambiguous_text_falls_back_to_markup_host_domain_and_tld(spark):
    examples = [
        (lang, generate_text(seed, 50, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    model = LanguageModel.fit(
        create_literal_df(spark, "lang string, text string", examples)
    )
    host_languages = {
        f"www.site{i}.{lang}": lang for lang in SYLLABLES for i in range(4)
    } | {"www.expat.aa": "bb"}
    rows = [
        (0, generate_text(seed, 30, SYLLABLES[lang]), lang, host)
        for host, lang in host_languages.items()
        for seed in range(15)
    ]
    cases = [
        (1, "12345", "aa", None, "aa", None),
        (2, None, "bb", None, "bb", None),
        (3, "", None, "www.expat.aa", "bb", None),
        (4, "", None, "shop.expat.aa", "bb", None),
        (5, "", "unknown", "new.aa", "aa", None),
        (6, "", None, "new.bb", "bb", None),
        (6, "", None, "new.bb", "bb", None),
        (
            7,
            "1 " * 100_000 + generate_text(1, 30, SYLLABLES["aa"]),
            "bb",
            "www.site0.bb",
            "aa",
            "aa",
        ),
        (None, generate_text(2, 30, SYLLABLES["bb"]), None, None, "bb", "bb"),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, SCHEMA, rows + [case[:4] for case in cases]),
        "language",
        "prior",
    )
    keep_columns = ["doc_id", "language", "prior"]
    result_rows = identify_language(
        docs, model, F.col("declared"), F.col("host"), keep=keep_columns
    ).collect()
    assert len(result_rows) == len(rows) + len(cases)
    assert all(0.5 < row.confidence <= 1 and row.prior == "own" for row in result_rows)
    predictions = {row.doc_id: (row.language, row.text_language) for row in result_rows}
    assert [predictions[case[0]] for case in cases] == [case[4:] for case in cases]


def test_empty_input_returns_undetermined_model_and_no_rows(spark):
    docs = create_literal_df(spark, "doc_id long, text string, lang string")
    model = LanguageModel.fit(docs)
    assert model.languages == ("und",)
    assert identify_language(docs, model).collect() == []


@pytest.mark.parametrize(
    ("url", "parts"),
    [
        (
            "https://me:x@WWW.Shop.co.uk:8080/en/a/b?q=/x/",
            ("www.shop.co.uk", "shop.co.uk", "uk", "en"),
        ),
        (
            "http://a.b.example.org./page.html",
            ("a.b.example.org", "example.org", "org", None),
        ),
        ("http://10.0.0.1/x/", ("10.0.0.1", None, None, "x")),
        ("not an address", (None,) * 4),
        (None, (None,) * 4),
    ],
)
def test_extracts_url_components(spark, url, parts):
    host = web.extract_host(F.col("url"))
    columns = (
        host,
        web.extract_domain(host),
        web.extract_tld(host),
        web.extract_path_section(F.col("url")),
    )
    assert (
        tuple(create_literal_df(spark, "url string", [[url]]).select(*columns).first())
        == parts
    )


def test_extracts_declared_language_and_visible_text_from_html(spark):
    html = "<HTML class=x LANG='pt-BR'><script>a='</p>'</script><nav>menu</nav>"
    html += "<p>1 < 2<!-- no --><p>b<b>c</b>&amp;d<style>"
    pages = create_literal_df(
        spark, "html string", [[html], ["<html><p lang=en>"], [None]]
    )
    result_rows = pages.select(
        web.extract_declared_language(F.col("html")),
        web.extract_visible_text(F.col("html")),
    ).collect()
    assert list(map(tuple, result_rows)) == [
        ("pt", "1 < 2 \nbc d"),
        (None, ""),
        (None, None),
    ]
