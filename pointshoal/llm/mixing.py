"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents. A document's virtual finish time is the cumulative size of its queue,
including itself, divided by the source's target. Sorting by finish time gives a stream in which every contiguous
range has the target source proportions. The mix is the prefix of that stream that fits the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.llm.text import (
    nest_row,
    document_key,
    with_matching_key_type,
    named,
    unnest_row,
    text_or_empty,
    word_count,
)
from pointshoal.operators.ranking import with_row_number, with_running_total
from pointshoal.operators.relational import optimization_barrier
from pointshoal.operators.skew import Lookup, skew_join, find_skewed_join_keys
from pointshoal.staging import stage, stage_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        values = F.lit([float(weights[name]) for name in names]).cast("array<double>")
        mapped_weight = F.try_element_at(
            F.map_from_arrays(F.lit(names).cast("array<string>"), values), "source"
        )
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            F.coalesce(mapped_weight, F.lit(0.0))
        )
        return sources.withColumn("weight", weight)
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], "rank")
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.withColumn("weight", round_robin_weight).drop("rank")


def allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target``, each source's weighted share of the budget, to a DataFrame with ``source_size, weight``.

    A source is capped at what it can supply in ``max_epochs`` epochs. The excess is redistributed among the other
    sources until none exceeds its cap.
    """
    sources = stage(sources)
    cap = F.col("source_size") * float(max_epochs)
    budget_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * budget_per_weight >= cap)
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= budget_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * budget_per_weight)
            )
        budget_per_weight = (budget - capped_size) / uncapped_weight


def _shuffle_key(seed: int) -> Column:
    """Return the seeded hash that orders a source's documents within an ``epoch``."""
    return F.xxhash64("id", "source", "size", "epoch", F.lit(seed)).alias("draw")


def _explode_epochs(df: DataFrame, max_epochs: int) -> DataFrame:
    return df.filter("size > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    )


def _build_sampling_queue(
    df: DataFrame, targets: Lookup, max_epochs: int, whole_documents: bool, seed: int
) -> DataFrame:
    """Return ``number, epoch, size, finish, draw`` for every candidate occurrence of a whole or partial document."""
    queue = _explode_epochs(df, max_epochs).select(
        "number", "source", "size", "epoch", _shuffle_key(seed)
    )
    queue = targets.join(
        with_running_total(
            queue, ["epoch", "draw", "number"], F.col("size"), "end", ["source"]
        ),
        keys=df,
    )
    if not whole_documents:
        start = F.col("end") - F.col("size")
        end = F.col("end")
        cutoff = F.floor("target")
        head = F.struct(
            (F.least(end, cutoff) - start).alias("size"),
            F.least(end, cutoff).alias("end"),
        )
        tail = F.struct(
            (end - F.greatest(start, cutoff)).alias("size"), end.alias("end")
        )
        queue = queue.select(
            "number", "epoch", "draw", "target", F.inline(F.array(head, tail))
        ).filter("size > 0")
    finish_time = F.col("end") / F.col("target")
    return queue.filter("target > 0").select(
        "number", "epoch", "size", finish_time.alias("finish"), "draw"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    *,
    whole_documents: bool = True,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``mix_offsets`` to every document.

    The budget is ``budget_share`` times the total size. ``weights`` is either a mapping from source to weight, with
    unlisted sources defaulting to 0, or a list assigned round-robin to the sources in code point order, nulls last.
    ``target`` is the source's share of the budget. ``taken`` is the total size sampled from the document, at most
    ``max_epochs`` times its size, and ``mix_offsets`` holds the start offset of each occurrence in the mixed stream.

    With ``whole_documents``, a source misses its target by about one document. Otherwise the document that crosses
    each source's target is truncated, and targets are met up to rounding.

    A null source is treated as a separate source. A null or negative size counts as 0, and such a document is never
    sampled. Duplicate rows count as separate documents. The result is deterministic across reruns and partitionings,
    except for the order of rows with equal id, source and size. Other columns are staged and passed through unless
    they share a name with an output column; use ``mix_documents`` to avoid staging text. Empty input returns an
    empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "give weights and a budget_share that are not negative, and max_epochs of at least 1"
        )
    df = nest_row(
        docs,
        id=named(id_col),
        source=named(source_col).cast("string"),
        size=F.greatest(named(size_col).cast("long"), F.lit(0)),
        number=F.monotonically_increasing_id(),
    )
    df, metrics = stage_with_metrics(df, total=F.coalesce(F.sum("size"), F.lit(0)))
    budget = budget_share * metrics["total"]
    sources = _with_weights(
        df.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = Lookup(
        allocate_source_budgets(sources, budget, max_epochs).drop("weight"),
        [],
        ["source"],
    )

    queue = _build_sampling_queue(df, targets, max_epochs, whole_documents, seed)
    stream = with_running_total(
        queue, ["finish", "draw", "number"], F.col("size"), "end"
    ).filter(F.col("end") <= budget)
    parts = F.sort_array(
        F.collect_list(
            F.struct((F.col("end") - F.col("size")).alias("offset"), "epoch")
        )
    )
    sampled = stream.groupBy("number").agg(
        F.sum("size").alias("taken"), parts.alias("parts")
    )
    occurrences = F.filter(
        "parts",
        lambda part, i: ~part["epoch"].eqNullSafe(F.get("parts", i - 1)["epoch"]),
    )
    sampled = Lookup(
        sampled.select("number", "taken", occurrences["offset"].alias("mix_offsets")),
        ["number"],
    )
    return unnest_row(
        sampled.join_unsalted(targets.join(df), "left"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.coalesce("taken", F.lit(0)),
        mix_offsets=F.coalesce("mix_offsets", F.array()),
    )


def _sample_by_source_cutoff(
    df: DataFrame, mix: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return each row once per occurrence in ``mix``, using only each source's last sampled position as a cutoff.

    Rows with equal id, source and size tie on queue position, so the cutoff may fall within a group of ties.
    """
    n_occurrences = F.size("mix_offsets")
    position = F.struct("epoch", _shuffle_key(seed))
    ties = mix.groupBy("id", "source", "size")
    ties = ties.agg(
        F.max(n_occurrences).alias("epoch"),
        F.count("*").alias("n_alike"),
        F.sum(n_occurrences).alias("n_turns"),
    )
    cutoff = F.struct(
        position.alias("turn"), F.expr("n_alike * epoch - n_turns").alias("n_left_out")
    )
    cutoffs = (
        ties.filter("epoch > 0").groupBy("source").agg(F.max(cutoff).alias("last"))
    )
    cutoffs = Lookup(
        cutoffs, [], ["source"], n_split=F.count_if(F.col("last.n_left_out") > 0)
    )
    sampled = _explode_epochs(cutoffs.join(df, keys=mix), max_epochs).filter(
        position <= F.col("last.turn")
    )
    if not cutoffs.seen["n_split"]:
        return sampled
    needs_tiebreak = (position == F.col("last.turn")) & (F.col("last.n_left_out") > 0)
    ranked_ties = with_row_number(
        sampled.filter(needs_tiebreak), [F.xxhash64("text")], "place", ["source"]
    )
    return sampled.filter(~needs_tiebreak).unionByName(
        ranked_ties.filter("place > last.n_left_out").drop("place")
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    *,
    offsets: bool = True,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Sample whole documents with ``mix_sources``, sized by word count, and return one row per occurrence.

    Sort by ``mix_offset`` to get the mixed order. The mix is computed from sizes alone, so text is shuffled at most
    once. Among rows with equal id, source and text, one row supplies all of their occurrences. With
    ``offsets=False`` the same documents are returned unordered, and no text is shuffled.

    Null and blank texts are never sampled, and very long texts are never truncated. A null id or source is treated
    as a regular value. Other columns pass through, except that ``mix_offset`` is overwritten. Empty input returns
    an empty result.
    """
    if not offsets:
        df = nest_row(
            docs,
            id=named(id_col),
            source=named(source_col).cast("string"),
            text=text_or_empty(text_col),
        )
        df = df.withColumn("size", optimization_barrier(word_count(F.col("text"))))
        mix = mix_sources(
            df.drop("row", "text"),
            weights,
            budget_share,
            max_epochs,
            seed=seed,
            id_col="id",
        )
        return unnest_row(_sample_by_source_cutoff(df, mix, max_epochs, seed))

    join_key = document_key(id_col, text_col).withField("source", named(source_col))
    sizes = docs.select(
        join_key.alias("key"), word_count(text_or_empty(text_col)).alias("size")
    )
    sizes = sizes.select("*", "key.id", "key.source")
    mix = mix_sources(sizes, weights, budget_share, max_epochs, seed=seed, id_col="id")
    occurrences = mix.select("key", F.explode("mix_offsets").alias("mix_offset"))
    deduplicated = with_matching_key_type(docs, join_key, occurrences).dropDuplicates(
        ["key"]
    )
    sampled = skew_join(
        deduplicated,
        occurrences,
        ["key"],
        crowded=find_skewed_join_keys(occurrences.limit(0), occurrences, ["key"]),
    )
    return unnest_row(sampled, mix_offset=F.col("mix_offset"))
