"""Measure how many rows each filter removes under every possible filter ordering.

The set of filters that a document fails does not depend on their order, so Spark counts the
documents in each part by failure pattern only once. The counts form a contingency tensor with one
binary axis per filter. Every per-step metric is a contraction of that tensor, selecting the
passing, failing or all rows along each axis.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastekin.functions.numbers import column
from tastekin.llm.frames import stored
from tastekin.llm.words import WORD_PATTERN

PASS, FAIL, ALL = np.array([[1, 0], [0, 1], [1, 1]])
# With more filters, a single part has too many permutations to process in one task.
MAX_FILTERS = 8


def evaluate_quality_filters(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str] = (),
    min_words: int = 200,
    min_distinct_percent: int = 50,
    max_uppercase_percent: int = 3,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return each row's ``doc_id``, ``passthrough_cols`` and failure flags for five quality filters.

    The flags are ``short``, ``repetitive`` (too few distinct words), ``shouting`` (too many code
    points in A-Z), ``symbols`` (matches ``symbol_pattern``) and ``copy`` (a row with a smaller id
    has the same text, by SHA-256). Texts are never truncated or shuffled.

    Null text is treated as empty. Repeated rows are all retained and are not flagged as copies of
    each other. Rows with a null id are excluded from duplicate detection. Other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.struct("doc_id", *passthrough_cols), F.ifnull("text", F.lit(""))
    )
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    num_words, num_distinct = (
        F.size(col).cast("bigint") for col in ("words", F.array_distinct("words"))
    )
    num_uppercase = F.regexp_count("text", F.lit("[A-Z]")).cast("bigint")
    failure_flags = {
        "short": num_words < min_words,
        "repetitive": 100 * num_distinct < min_distinct_percent * num_words,
        "shouting": 100 * num_uppercase
        > max_uppercase_percent * F.length("text").cast("bigint"),
        "symbols": F.col("text").rlike(symbol_pattern),
    }
    flagged = (
        texts.toDF("row", "text").withColumn("words", words).withColumns(failure_flags)
    )
    flagged = flagged.selectExpr(
        "row.doc_id", "unhex(sha2(text, 256)) AS digest", "row", *failure_flags
    )
    flagged = stored(flagged, "verdicts")
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    originals = flagged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    joined = flagged.join(
        originals.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left"
    )
    return joined.selectExpr(
        "row.*", *failure_flags, "doc_id IS NOT NULL AND first IS NULL AS copy"
    )


def compute_filter_interactions(
    df: DataFrame,
    part: Column | str,
    filters: Mapping[str, Column | str],
    losses: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Compute metrics per ``part``, ``filter_order`` (concatenated names) and 1-based ``step``.

    Args:
        filters: maps each filter name to a condition that is true when a row fails it.
        losses: maps each extra output column to a condition. The column counts the rows removed at
            each step that satisfy the condition.

    Returns:
        kept: the number of rows remaining after the step.
        removed: the number of rows removed by the step.
        redundant: the number of rows that fail the step's filter but were already removed.
        unique_fails: the number of rows that fail only the step's filter.
        shapley: the number of rows removed by the step's filter, summed over all orderings. The
            ``losses`` columns precede this one.

    A null part is treated as the empty string, and a null condition as false. Duplicate rows are
    counted separately. Other columns are ignored, and empty input gives empty output. Each part is
    pre-aggregated, so its task receives at most one row per failure pattern regardless of its size.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"Give from 1 to {MAX_FILTERS} filters.")
    filter_names, losses = list(filters), losses or {}
    loss_names = list(losses)
    bits = (
        _to_indicator(condition) * 2**i
        for i, condition in enumerate(reversed(filters.values()))
    )
    cells = df.groupBy(
        F.ifnull(column(part).cast("string"), F.lit("")).alias("part"),
        sum(bits).alias("cell"),
    ).agg(
        F.array(
            F.count("*"),
            *(F.sum(_to_indicator(condition)) for condition in losses.values()),
        ).alias("sums")
    )
    metric_names = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_names,
        "shapley",
    ]
    schema = "part STRING, filter_order STRING, step INT, " + ", ".join(
        f"`{name}` BIGINT" for name in metric_names
    )
    return cells.groupBy("part").applyInArrow(
        lambda counts: _audit_part(counts, filter_names, loss_names), schema
    )


def contract_tensors(tensors: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Contract each tensor with each selector, which specifies PASS, FAIL or ALL for every axis."""
    num_axes = selectors.shape[1]
    tensor_axis = num_axes
    selector_axis = num_axes + 1
    operands = [
        term
        for axis in range(num_axes)
        for term in (selectors[:, axis], [selector_axis, axis])
    ]
    return np.einsum(
        tensors,
        [tensor_axis, *range(num_axes)],
        *operands,
        [tensor_axis, selector_axis],
    )


def _to_indicator(condition: Column | str) -> Column:
    return F.ifnull(condition, F.lit(False)).cast("int")


def _audit_part(
    counts: pa.Table, filter_names: list[str], loss_names: list[str]
) -> pa.Table:
    """Compute all output rows for one part from the ``sums`` in each ``cell`` of its tensor."""
    num_filters = len(filter_names)
    tensors = np.zeros((1 + len(loss_names), 2**num_filters), np.int64)
    tensors[:, counts["cell"].to_numpy()] = np.array(counts["sums"].to_pylist()).T
    tensors = tensors.reshape(-1, *[2] * num_filters)

    orders = np.array(list(permutations(range(num_filters))))
    steps = np.tile(np.arange(num_filters), len(orders))
    # Position of each filter relative to each output row's step (negative means it ran earlier).
    offsets = (np.argsort(orders).repeat(num_filters, axis=0) - steps[:, None])[
        ..., None
    ]

    def count_matching(
        earlier: np.ndarray, current: np.ndarray, later: np.ndarray
    ) -> np.ndarray:
        return contract_tensors(
            tensors, np.select([offsets < 0, offsets == 0], [earlier, current], later)
        )

    removed, *losses = count_matching(PASS, FAIL, ALL)
    is_current = (offsets[..., 0] == 0).astype(np.int64)
    return pa.table(
        {
            "part": pa.repeat(counts["part"][0], len(steps)),
            "filter_order": [
                "".join(order)
                for order in permutations(filter_names)
                for _ in filter_names
            ],
            "step": (steps + 1).astype(np.int32),
            "kept": count_matching(PASS, PASS, ALL)[0],
            "removed": removed,
            "redundant": count_matching(ALL, FAIL, ALL)[0] - removed,
            "unique_fails": count_matching(PASS, FAIL, PASS)[0],
            **dict(zip(loss_names, losses)),
            "shapley": is_current @ (removed @ is_current),
        }
    )
