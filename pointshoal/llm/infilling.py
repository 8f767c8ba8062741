"""Fill-in-the-middle examples (Bavarian et al., 2022): split a text in three and move the middle to the end.

Whole batches are processed with Arrow compute functions, so no text is converted to a Python object and there is
no shuffle. Split points are derived from a hash of the document id, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointshoal.llm.batches import (
    split_texts,
    to_byte_buffer,
    is_utf8_char_start,
    iter_text_slices,
)
from pointshoal.llm.text import WHITESPACE, nest_row, named, unnest_row, text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

_EXAMPLE_SCHEMA = (
    "text string, n_units long, form string, prefix_chars long, middle_chars long"
)
_ROLES = _PREFIX, _MIDDLE, _SUFFIX = range(3)
_IS_WHITESPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    is_whitespace = _IS_WHITESPACE.take(data)
    return is_whitespace[1:] & ~is_whitespace[:-1]


# Maps each unit type to a function that flags whether a unit ends between each pair of adjacent bytes.
_BOUNDARY_FINDERS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "word": _find_word_ends,
    "line": lambda data: data[:-1] == ord("\n"),
    "character": lambda data: is_utf8_char_start(data[1:]),
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each part. None may overlap itself or another, or examples would be ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        for (i, sentinel), (j, other) in product(enumerate(astuple(self)), repeat=2):
            if (i != j and sentinel in other) or other.startswith(
                tuple(sentinel[start:] for start in range(1, len(sentinel)))
            ):
                raise ValueError(f"the sentinels {sentinel!r} and {other!r} overlap")


DEFAULT_SENTINELS = Sentinels()


def _literal(text: str) -> pa.Scalar:
    return pa.scalar(text, pa.large_string())


def _concat(*parts: str | pa.Array) -> pa.Array:
    columns = (_literal(part) if isinstance(part, str) else part for part in parts)
    return pc.binary_join_element_wise(*columns, _literal(""))


def _remainder(dividend: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(dividend, pc.multiply(pc.divide(dividend, divisor), divisor))


def _split_prefix_middle_suffix(
    unit_lists: pa.LargeListArray, prefix_end: pa.Array, middle_end: pa.Array
) -> list[pa.Array]:
    """Split each list of units into prefix, middle and suffix, and join each part into a string."""
    units = pc.list_flatten(unit_lists)
    parent_indices = pc.list_parent_indices(unit_lists)
    positions = pc.subtract(
        pa.array(np.arange(len(units))), pc.take(unit_lists.offsets, parent_indices)
    )
    is_past_end = (
        pc.greater_equal(positions, pc.take(end, parent_indices)).cast(pa.int8())
        for end in (prefix_end, middle_end)
    )
    roles = pc.add(*is_past_end)
    sizes = {
        _PREFIX: prefix_end,
        _MIDDLE: pc.subtract(middle_end, prefix_end),
        _SUFFIX: pc.subtract(pc.list_value_length(unit_lists), middle_end),
    }

    def join_units(role: int) -> pa.Array:
        offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(sizes[role])])
        role_units = pa.LargeListArray.from_arrays(
            offsets, pc.filter(units, pc.equal(roles, pa.scalar(role, pa.int8())))
        )
        return pc.binary_join(role_units, _literal(""))

    return [join_units(role) for role in _ROLES]


@dataclass(frozen=True)
class _InfillingTransformer:
    unit: str
    percent: int
    spm_percent: int
    sentinels: Sentinels

    def examples(
        self, texts: pa.Array, random_values: pa.StructArray
    ) -> pa.StructArray:
        (data, offsets), sentinels = to_byte_buffer(texts), self.sentinels
        unit_lists = split_texts(data, offsets, _BOUNDARY_FINDERS[self.unit](data))
        n_units = pc.list_value_length(unit_lists)
        split_rand_a, split_rand_b, select_rand, spm_rand = random_values.flatten()

        is_ineligible = reduce(
            pc.or_,
            (pc.match_substring(texts, sentinel) for sentinel in astuple(sentinels)),
            pc.equal(n_units, 0),
        )
        is_selected = pc.and_not(
            pc.less(_remainder(select_rand, 100), self.percent), is_ineligible
        )
        split_points = [
            _remainder(rand, pc.add(n_units, 1)).filter(is_selected)
            for rand in (split_rand_a, split_rand_b)
        ]
        ends = pc.min_element_wise(*split_points), pc.max_element_wise(*split_points)
        prefix, middle, suffix = _split_prefix_middle_suffix(
            unit_lists.filter(is_selected), *ends
        )

        is_spm = pc.less(_remainder(spm_rand, 100), self.spm_percent).filter(
            is_selected
        )
        prefix_part = _concat(sentinels.prefix, prefix)
        suffix_part = _concat(sentinels.suffix, suffix)
        output = _concat(
            pc.if_else(is_spm, suffix_part, prefix_part),
            pc.if_else(is_spm, prefix_part, suffix_part),
            sentinels.middle,
            middle,
        )

        output_idx = pc.if_else(
            is_selected, pc.cumulative_sum(is_selected.cast(pa.int64()), start=-1), None
        )
        columns = {
            "text": pc.coalesce(output.take(output_idx).cast(texts.type), texts),
            "n_units": n_units,
            "form": pc.if_else(is_spm, SPM, PSM).take(output_idx).fill_null(PLAIN),
            "prefix_chars": pc.utf8_length(prefix).take(output_idx),
            "middle_chars": pc.utf8_length(middle).take(output_idx),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def _seeded_random_values(seed: int, doc_id: Column) -> Column:
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256
    )
    return F.struct(
        *(
            F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(4)
        )
    )


def fill_in_middle(
    docs: DataFrame,
    percent: int = 50,
    spm_percent: int = 50,
    *,
    unit: str = "word",
    sentinels: Sentinels = DEFAULT_SENTINELS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Transform about ``percent`` percent of the texts, and add ``n_units, form, prefix_chars, middle_chars``.

    A ``unit`` is a "word" with its leading whitespace (trailing whitespace is one extra unit), a "line" with its
    line feed, or a "character". Each row's random values are the first four 32-bit integers of the SHA-256 of
    ``<seed>:<id>``. The first two, modulo ``n_units + 1``, are the end offsets of the prefix and middle, in units.
    Modulo 100, the third is compared with ``percent`` and the fourth with ``spm_percent``. The output forms, with
    each part preceded by its sentinel, are:

    * ``psm``: prefix, suffix, middle;
    * ``spm``: suffix, prefix, middle;
    * ``plain``: the unchanged text, with null lengths. Empty texts and texts containing a sentinel always stay plain.

    A null text becomes empty, and a null id hashes like an empty one. Very long texts are not truncated or chunked.
    Equal split points give an empty middle. Duplicate rows produce identical output, and empty input returns an
    empty result. Other columns pass through, unless replaced by an added column of the same name.
    """
    if unit not in _BOUNDARY_FINDERS:
        raise ValueError(
            f"unit must be one of {sorted(_BOUNDARY_FINDERS)}, not {unit!r}"
        )
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("percent and spm_percent must lie between 0 and 100")
    transformer = _InfillingTransformer(unit, percent, spm_percent, sentinels)
    schema = StructType.fromDDL(_EXAMPLE_SCHEMA)

    def transform_batch(texts: pa.Array, random_values: pa.Array) -> pa.Array:
        chunks = list(iter_text_slices(texts)) or [slice(0)]
        return pa.concat_arrays(
            [
                transformer.examples(texts[chunk], random_values[chunk])
                for chunk in chunks
            ]
        )

    examples = nest_row(
        docs,
        example=F.arrow_udf(transform_batch, schema)(
            text_or_empty(text_col), _seeded_random_values(seed, named(id_col))
        ),
    )
    return unnest_row(
        examples,
        **{
            text_col if name == "text" else name: F.col("example")[name]
            for name in schema.names
        },
    )


def restored_text(
    example: Column, form: Column, sentinels: Sentinels = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the original text of a ``fill_in_middle`` example. Returns null if the example or form is null."""

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        context = F.substring_index(example, sentinels.middle, 1)
        return F.substring_index(
            F.substring_index(context, start_sentinel, -1), end_sentinel, 1
        )

    prefix = extract_between(sentinels.prefix, sentinels.suffix)
    suffix = extract_between(sentinels.suffix, sentinels.prefix)
    original_text = F.concat(
        prefix, F.substring_index(example, sentinels.middle, -1), suffix
    )
    return F.when(form == PLAIN, example).when(form.isin(PSM, SPM), original_text)
