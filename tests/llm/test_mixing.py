import random
from collections import Counter

import pytest

from pointshoal.llm import mix_documents, mix_sources
from pointshoal.operators import ranking, skew
from pointshoal.operators.relational import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import physical_plan, collect_sorted

SCHEMA = "doc_id long, source string, size long"


def make_documents(counts):
    rng = random.Random(0)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, source, rng.randint(1, 20)) for doc_id, source in enumerate(sources)
    ]


def totals_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column] or 0
    return dict(totals)


def allocate_budget(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (budget - sum(capped.values())) / sum(uncapped.values())
        shares = {
            source: weight * budget_per_weight for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, monkeypatch
):
    rows = make_documents({"b": 400, "B": 5, "～": 150, "😀": 60, "a": 200, None: 300})
    rows += [
        (None, "a", 7),
        (5000, "a", None),
        (5001, "b", 0),
        (5002, "a", 9),
        (5002, "a", 9),
        (5003, "b", 3000),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, SCHEMA, rows), "weight", "Taken", "epoch"
    )
    mixed_df = mix_sources(docs, (3, 1, 2), 1.5, whole_documents=False)
    mixed_rows = mixed_df.collect()
    output_columns = ("doc_id", "size", "taken", "mix_offsets")

    sizes = totals_by_source(mixed_rows, "size")
    weights = {"B": 3, "a": 1, "b": 2, "～": 3, "😀": 1, None: 2}
    targets = allocate_budget(sizes, weights, 1.5 * sum(sizes.values()))
    assert len(mixed_rows) == len(rows) and {row.weight for row in mixed_rows} == {
        "own"
    }
    assert {row.source: row.source_size for row in mixed_rows} == sizes
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert totals_by_source(mixed_rows, "taken") == pytest.approx(
        targets, abs=len(targets)
    )
    assert all(
        len(row.mix_offsets) == -(-row.taken // (row.size or 1)) <= 2
        for row in mixed_rows
    )

    monkeypatch.setattr(ranking, "WINDOW_ROWS", 50)
    repartitioned_df = mix_sources(
        docs.repartition(5), (3, 1, 2), 1.5, whole_documents=False
    )
    assert collect_sorted(repartitioned_df, *output_columns) == collect_sorted(
        mixed_df, *output_columns
    )


def test_stream_prefixes_contain_whole_documents_in_proportion_to_weights(spark):
    rows = (
        make_documents({"web": 900, "books": 300, "unlisted": 50})
        + [(None, "web", 5)] * 4
        + [(7, "web", None)]
    )
    docs = create_literal_df(spark, SCHEMA, rows).selectExpr(
        "*", "repeat('word ', size) AS text"
    )
    mixed_df = mix_documents(
        with_conflicting_columns(docs, "mix_offset"), {"web": 1, "books": 3}, 0.5
    )
    stream = mixed_df.orderBy("mix_offset").collect()
    assert [row.mix_offset + row.size for row in stream[:-1]] == [
        row.mix_offset for row in stream[1:]
    ]
    for end in (50, 200, len(stream)):
        totals = totals_by_source(stream[:end], "size")
        assert totals.keys() == {"web", "books"} and totals["books"] == pytest.approx(
            3 * totals["web"], abs=60
        )
    book_ids = [row.doc_id for row in stream if row.source == "books"]
    assert len(set(book_ids[:300])) == 300 < len(book_ids) and book_ids[:300] != sorted(
        book_ids[:300]
    )


def test_stream_matches_reference_weighted_fair_queue(spark):
    docs = create_literal_df(spark, SCHEMA, make_documents({"a": 90, "b": 20, "c": 60}))
    weights = {"a": 1, "b": 3, "c": 2}
    candidates = docs.selectExpr("*", "explode(array(1, 2)) AS epoch")
    candidates = (
        candidates.selectExpr("*", "xxhash64(doc_id, source, size, epoch, 7) AS draw")
        .orderBy("epoch", "draw")
        .collect()
    )
    sizes = totals_by_source(docs.collect(), "size")
    budget = 1.25 * sum(sizes.values())
    targets = allocate_budget(sizes, weights, budget)
    consumed = Counter()
    offsets = {row.doc_id: [] for row in candidates}
    queues = [[row for row in candidates if row.source == source] for source in weights]

    def finish_time_key(queue):
        return (consumed[queue[0].source] + queue[0].size) / targets[
            queue[0].source
        ], queue[0].draw

    while (
        consumed.total()
        + (row := min(filter(None, queues), key=finish_time_key).pop(0)).size
        <= budget
    ):
        offsets[row.doc_id].append(consumed.total())
        consumed[row.source] += row.size
    assert (
        dict(
            collect_sorted(
                mix_sources(docs, weights, 1.25, seed=7), "doc_id", "mix_offsets"
            )
        )
        == offsets
    )


@pytest.mark.parametrize(
    "copies", [1, 300], ids=["distinct rows", "a crowd of equal rows"]
)
def test_selects_same_documents_with_and_without_offsets(spark, monkeypatch, copies):
    monkeypatch.setattr(skew, "KEY_ROWS", 50)
    rows = (
        make_documents({"web": 200, None: 60, "unlisted": 9})
        + [(None, "copied", 5)] * copies
    )
    docs = create_literal_df(
        spark,
        SCHEMA,
        [*rows, (900, "books", 100_000), (901, "web", None), (902, "web", 0)],
    )
    docs = with_conflicting_columns(docs, "last").selectExpr(
        "*", "repeat('word ', size) text", "map('k', doc_id) tags"
    )
    weights = {"web": 3, None: 1, "copied": 2, "books": 150}
    ordered_df, unordered_df = (
        mix_documents(docs, weights, 1.5, offsets=offsets) for offsets in (True, False)
    )
    assert unordered_df.columns == docs.columns
    compared_columns = "doc_id", "source", "text", "tags.k", "last"
    assert collect_sorted(unordered_df, *compared_columns) == collect_sorted(
        ordered_df, *compared_columns
    )
    assert (900,) in collect_sorted(unordered_df, "doc_id") and (
        copies > 1 or "hashpartitioning" not in physical_plan(unordered_df)
    )


def test_oversized_budget_is_capped_at_two_epochs(spark):
    mixed_df = mix_sources(
        create_literal_df(spark, SCHEMA, [(1, "a", 4), (2, "b", 9), (3, "c", 0)]),
        (1,),
        budget_share=5,
    )
    assert collect_sorted(mixed_df, "doc_id", "target", "taken") == [
        (1, 8.0, 8),
        (2, 18.0, 18),
        (3, 0.0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_literal_df(spark, SCHEMA), (1, 2)).collect() == []
