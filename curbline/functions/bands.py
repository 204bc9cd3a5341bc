"""Labelled buckets for histograms."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Return the label of the bucket that contains ``value``.

    The first bucket excludes its upper edge; every other bucket includes it.
    Nulls get ``null_label``, or fall into the last bucket if it is not set.
    """
    if len(labels) != len(edges) + 1 or any(
        low >= high for low, high in pairwise(edges)
    ):
        raise ValueError(
            "edges must ascend, and there must be one more label than edges"
        )
    label_expr = F.when(value < edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:-1], strict=True):
        label_expr = label_expr.when(value <= edge, label)
    if null_label is not None:
        label_expr = label_expr.when(value.isNull(), null_label)
    return label_expr.otherwise(labels[-1])


def dollar_labels(edges: Sequence[float]) -> list[str]:
    """Build bucket labels such as ``<$5``, ``$5-$10`` and ``>$50``."""
    inner_labels = [f"${low:g}-${high:g}" for low, high in pairwise(edges)]
    return [f"<${edges[0]:g}", *inner_labels, f">${edges[-1]:g}"]


def mile_labels(edges: Sequence[float]) -> list[str]:
    """Build bucket labels such as ``<1 mile``, ``1-5 miles`` and ``>10 miles``."""
    inner_labels = [f"{low:g}-{_format_miles(high)}" for low, high in pairwise(edges)]
    return [
        f"<{_format_miles(edges[0])}",
        *inner_labels,
        f">{_format_miles(edges[-1])}",
    ]


def _format_miles(distance: float) -> str:
    return "1 mile" if distance == 1 else f"{distance:g} miles"
