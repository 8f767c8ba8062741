# All credentials in this file are fake test data.
import base64
import math
import random
import re
import string
import uuid
from collections import Counter

import pytest

from pointshoal.llm import learn_formats, scan_secrets
from pointshoal.llm.automata import Automaton
from pointshoal.llm.secret_formats import generate_random_keys
from pointshoal.operators.relational import create_literal_df
from tests.llm.support import (
    sort_rows,
    generate_text,
    make_text_df,
    with_conflicting_columns,
    words,
)

BASE62 = string.ascii_letters + string.digits
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_key(seed, prefix="demo_", alphabet=BASE62, length=28):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "toKen",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "0123456",
        "abcdef",
        "XYZ",
    ]
    texts = [
        None,
        "",
        "token=token = abcdefghijklm",
        "é😀 passwd:'abcdefabcdef1234",
        "x " * 200_000 + "f" * 16,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    rows = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    scanned = scan_secrets(
        with_conflicting_columns(make_text_df(spark, rows), "secrets")
    ).collect()
    actual = [
        (
            row.doc_id,
            row.row,
            [span[:3] for span in row.secrets if span.kind != "learned"],
        )
        for row in scanned
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, "own", reference_base_spans(text or "")) for doc_id, text in rows
    )


def test_format_learned_from_assignments_detects_standalone_keys(spark):
    assignments = [
        f"{generate_text(seed, 10)} api_key = {make_fake_key(seed)} end"
        for seed in range(60)
    ]
    standalone = [f"see {make_fake_key(seed)} here" for seed in range(100, 150)]
    long_words = ["".join(words(seed, 8)) for seed in range(100)]
    non_secrets = [
        *long_words,
        *map(str.upper, long_words),
        "long-hyphenated-words",
        "getElementsByTagName",
        "_" * 30,
    ]
    non_secrets += [
        "SOME_LONG_CONSTANT_NAME",
        "usr/local/lib/python3/site-packages",
        "backup_2024-01-15_120000",
    ]
    hex_key = make_fake_key(0, "", "0123456789ABCDEF", 40)
    texts = [
        *assignments,
        *standalone,
        hex_key,
        *(f"{generate_text(i, 20)} {word} end" for i, word in enumerate(non_secrets)),
    ]
    scanned = scan_secrets(make_text_df(spark, enumerate(texts))).collect()
    spans = [
        (row.text, span)
        for row in scanned
        for span in row.secrets
        if span.kind == "learned"
    ]
    format_by_secret = {
        text[span.start : span.end]: span.format for text, span in spans
    }
    assert format_by_secret == {
        make_fake_key(seed): "assign" for seed in range(100, 150)
    } | {hex_key: "base16_upper"}


def make_fake_base64(seed, size):
    return base64.b64encode(random.Random(seed).randbytes(size)).decode()


SECRET_GENERATORS = {
    "short": lambda seed: make_fake_key(seed, "", length=12 + seed % 4),
    "dotted": lambda seed: ".".join(
        make_fake_key(f"{seed}{size}", "", length=size) for size in (10, 6, 12)
    ),
    "padded": lambda seed: make_fake_base64(seed, 64),
}
NON_SECRET_GENERATORS = {
    "uuid": lambda seed: str(
        uuid.UUID(int=random.Random(seed).getrandbits(128), version=4)
    ),
    "image": lambda seed: f"data:image/png;base64,{make_fake_base64(seed, seed - 980)}",
    "blob": lambda seed: make_fake_base64(seed, 3 * seed - 2_850),
    "tracking id": lambda seed: make_fake_key(
        seed, "", string.ascii_uppercase + string.digits, 26
    ),
}


def count_flagged_by_kind(spark, train_generators, eval_generators):
    """Count the flagged strings out of 100 per evaluation kind, after learning from 200 assignments per training kind."""
    rows = [
        (None, None, f"{generate_text(i, 9)} token = {generate(i)} end")
        for generate in train_generators.values()
        for i in range(200)
    ]
    values = (
        (kind, generate(seed))
        for kind, generate in eval_generators.items()
        for seed in range(1_000, 1_100)
    )
    rows += [
        (kind, value, f"{generate_text(value, 30)} é😀 {value}. The end")
        for kind, value in values
    ]
    flagged = Counter()
    for row in scan_secrets(
        create_literal_df(spark, "kind string, value string, text string", rows)
    ).collect():
        for span in row.secrets:
            assert (
                span.kind != "learned" or row.text[span.start : span.end] == row.value
            )
            flagged[row.kind] += span.kind == "learned"
    return {kind: flagged[kind] for kind in eval_generators}


def test_detects_short_and_dotted_keys_with_few_false_positives(spark):
    flagged = count_flagged_by_kind(
        spark, SECRET_GENERATORS, SECRET_GENERATORS | NON_SECRET_GENERATORS
    )
    assert min(flagged[kind] for kind in SECRET_GENERATORS) >= 90, flagged
    assert max(flagged[kind] for kind in NON_SECRET_GENERATORS) <= 2, flagged


def test_passphrase_assignments_do_not_flag_ordinary_words(spark):
    phrase_generators = {"words": lambda seed: "".join(words(seed, 6))}
    assert count_flagged_by_kind(spark, phrase_generators, phrase_generators) == {
        "words": 0
    }


def test_background_model_learns_common_formats_and_unseen_uuid_matches_none(spark):
    make_tracking_id = NON_SECRET_GENERATORS["tracking id"]

    def learn_with_background(unlabelled):
        examples = [
            ("token", make_fake_key(seed, "", BASE62 + "-_", 36)) for seed in range(99)
        ]
        examples += [("unlabelled", value) for value in unlabelled]
        return learn_formats(
            create_literal_df(spark, "label string, value string", examples).union(
                generate_random_keys(spark)
            )
        )

    formats = learn_with_background(words(0, 99))
    assert (
        formats.score(NON_SECRET_GENERATORS["uuid"](1))[1]
        < 0
        < 15
        < formats.score(make_tracking_id(-1))[1]
    )
    assert (
        learn_with_background(map(make_tracking_id, range(2, 99))).score(
            make_tracking_id(-1)
        )[1]
        < 5
    )


def test_classifies_held_out_keys_by_format(spark):
    key_specs = {
        "demo": ("demo_", BASE62),
        "upper": ("", string.hexdigits.upper()),
        "dashed": ("xx-9-", BASE62),
    }
    examples = [
        (label, make_fake_key(seed, *spec))
        for label, spec in key_specs.items()
        for seed in range(80)
    ]
    examples += [
        ("rare", "abc123abc123"),
        (None, "x"),
        ("demo", None),
        ("demo", "not a key"),
    ]
    examples += [("ordinary", word) for word in words(0, 300)]
    formats = learn_formats(
        create_literal_df(spark, "label string, value string", examples),
        max_examples=50,
    )
    assert formats.formats.keys() == key_specs.keys()
    for label, spec in key_specs.items():
        scores = [formats.score(make_fake_key(seed, *spec)) for seed in range(100, 200)]
        assert all(predicted == label and score > 15 for predicted, score in scores)


def test_state_merging_preserves_fixed_prefix_and_collapses_random_suffix():
    automaton = Automaton.infer(
        make_fake_key(seed, "Ak_", string.digits + "abcdef") for seed in range(300)
    )
    assert 4 <= len(automaton.steps) <= 8
    assert all(
        sum(math.exp(transition[0]) for transition in state.values())
        == pytest.approx(1)
        for state in automaton.steps
    )
    matching_key, wrong_prefix_key = (
        make_fake_key(999, prefix, "0123abcd") for prefix in ("Ak_", "Bm_")
    )
    assert (
        automaton.log_likelihood(matching_key)
        > automaton.log_likelihood(wrong_prefix_key) + 8
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_text_df(spark, [])).collect() == []
