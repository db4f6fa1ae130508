"""Column expressions for labels, predictions and ensemble voting."""

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, when

from buycast.functions.missing import null_if_nan
from buycast.schema import CLASSES, LABEL

VOTE_COLUMNS = ("vote_majority", "vote_any")


def is_labelled() -> Column:
    """Return a predicate matching rows labelled 0 or 1, excluding null and invalid labels."""
    return col(LABEL).isin(*CLASSES)


def sigmoid(margin: Column) -> Column:
    """Convert ``margin`` from log odds to a probability."""
    return 1 / (1 + exp(-margin))


def predicted_class(probability: Column | str) -> Column:
    """Return 1 if the probability exceeds 0.5, null if it is missing, and 0 otherwise."""
    return (null_if_nan(probability) > 0.5).cast("int")


def ensemble_votes(n_positive: Column, n_models: Column) -> dict[str, Column]:
    """Return the majority-vote and any-vote expressions, keyed by column name.

    A tied majority vote resolves to 1. Both votes are null when there are no models.
    """
    return {
        "vote_majority": when(n_models > 0, (2 * n_positive >= n_models).cast("int")),
        "vote_any": when(n_models > 0, (n_positive > 0).cast("int")),
    }
