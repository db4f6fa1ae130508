"""Class weights for handling class imbalance without dropping rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from buycast.functions.labels import is_labelled
from buycast.schema import CLASSES, LABEL

type ClassWeight = str | tuple[float, float]


def count_classes(df: DataFrame) -> tuple[int, int]:
    """Return the row counts of class 0 and class 1."""
    return tuple(df.agg(*(count_if(col(LABEL) == label) for label in CLASSES)).first())


def compute_class_weights(
    strategy: ClassWeight, class_counts: Sequence[int]
) -> tuple[float, float]:
    """Compute the weights of class 0 and class 1 from their row counts.

    'none' gives every row weight 1. 'balanced' preserves the total weight and splits it evenly
    between the classes. 'unbalance' keeps the majority class at 1 and upweights the minority
    class to match. An explicit pair of positive weights is used as is.
    """
    match strategy:
        case "none":
            return 1.0, 1.0
        case "balanced":
            return tuple(
                sum(class_counts) / (2 * max(count, 1)) for count in class_counts
            )
        case "unbalance":
            return tuple(max(class_counts) / max(count, 1) for count in class_counts)
        case (negative, positive) if negative > 0 and positive > 0:
            return float(negative), float(positive)
    raise ValueError(f"unknown class weight {strategy!r}")


def value_for_class(values: Sequence[float]) -> Column:
    """Return a column that evaluates to ``values[label]`` for each labelled row."""
    return when(col(LABEL) == 1, values[1]).otherwise(values[0])


def with_class_weights(
    df: DataFrame, strategies: Mapping[str, ClassWeight]
) -> DataFrame:
    """Return the labelled rows with one weight column per named weighting strategy."""
    class_counts = count_classes(df)
    return df.filter(is_labelled()).withColumns(
        {
            name: value_for_class(compute_class_weights(strategy, class_counts))
            for name, strategy in strategies.items()
        }
    )
