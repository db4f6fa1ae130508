"""Feature preprocessing: fit once on training data, then apply to any table or stream.

The steps, in order: count and flag nulls, impute numeric columns with their medians, clip them to
their lower bounds, standardize the wide-range ones, and index the categorical levels. Applying a
fitted state is a projection with no shuffle, unless a column has too many levels to broadcast.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, when

from buycast.functions.labels import is_labelled
from buycast.functions.missing import nan_to_null, null_count, null_flag
from buycast.functions.sql_text import literal, quoted
from buycast.operators import encoding
from buycast.operators.encoding import Levels, LevelTable
from buycast.operators.frames import create_small_df, union_by_name
from buycast.operators.imputation import NULL_COUNT, flag_name
from buycast.operators.profiling import Median, exact_medians
from buycast.operators.scaling import (
    Moments,
    fit_moments,
    apply_lower_bound,
    to_z_scores,
)
from buycast.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    NULL_FLAG_COLUMNS,
    ID,
    LABEL,
    NUMERIC_COLUMNS,
    SALARY_FLOOR,
    SCALED_COLUMNS,
)
from buycast.session import run_concurrently


@dataclass(frozen=True)
class FeatureSpec:
    """The columns each preprocessing step applies to. Defaults match the customer table."""

    numbers: tuple[str, ...] = NUMERIC_COLUMNS
    categories: tuple[str, ...] = CATEGORICAL_COLUMNS
    counted: tuple[str, ...] = ATTRIBUTES
    flagged: tuple[str, ...] = NULL_FLAG_COLUMNS
    scaled: tuple[str, ...] = SCALED_COLUMNS
    floors: Mapping[str, float] = field(
        default_factory=lambda: {"salary": SALARY_FLOOR}
    )

    @property
    def dense_names(self) -> list[str]:
        """Names of the features that are not one-hot encoded, in feature order."""
        return [*self.numbers, NULL_COUNT, *map(flag_name, self.flagged)]

    @property
    def compact_names(self) -> list[str]:
        """Dense feature names, followed by each categorical feature's active-indicator column."""
        return [*self.dense_names, *map(encoding.hot_name, self.categories)]

    def cleaned(self, name: str, median: float) -> Column:
        """Impute a numeric column with ``median`` and clip it to its lower bound, if any."""
        imputed_sql = f"coalesce(nanvl({quoted(name)}, null), {literal(median)})"
        floor = self.floors.get(name)
        return expr(
            imputed_sql
            if floor is None
            else f"greatest({imputed_sql}, {literal(floor)})"
        )


CUSTOMER_FEATURES = FeatureSpec()


@dataclass(frozen=True)
class FeatureState:
    """Preprocessing parameters fitted on the training data."""

    spec: FeatureSpec
    medians: dict[str, float]
    moments: dict[str, Moments]
    levels: Levels

    @property
    def feature_names(self) -> list[str]:
        """Names of all model input features, in order."""
        return [*self.spec.dense_names, *encoding.indicator_names(self.levels)]

    def apply(self, frame: DataFrame) -> DataFrame:
        """Preprocess ``frame``, overwriting numeric features and passing other columns through."""
        cleaned_df = nan_to_null(frame).withColumns(
            {
                NULL_COUNT: null_count(self.spec.counted),
                **{flag_name(name): null_flag(name) for name in self.spec.flagged},
                **{
                    name: self.spec.cleaned(name, median)
                    for name, median in self.medians.items()
                },
            }
        )
        return encoding.encode_levels(
            to_z_scores(cleaned_df, self.moments), self.levels
        )

    @property
    def level_tables(self) -> dict[str, LevelTable]:
        """Levels stored as lookup tables, keyed by categorical column."""
        return {
            name: levels
            for name, levels in self.levels.items()
            if isinstance(levels, LevelTable)
        }

    def listed(self) -> Self:
        """Return a copy with all levels collected into memory, so it needs no lookup tables."""
        return replace(
            self, levels={name: tuple(levels) for name, levels in self.levels.items()}
        )

    def narrowed_to(self, features: Collection[str]) -> Self:
        """Return a state without lookup tables, equivalent for a model using only ``features``."""
        selected_levels = {
            name: table.among(
                f[len(name) + 1 :] for f in features if f.startswith(f"{name}_")
            )
            for name, table in self.level_tables.items()
        }
        return replace(self, levels={**self.levels, **selected_levels})

    def to_document(self) -> dict:
        """Serialize the state to a JSON-compatible dict, referencing level tables by name."""
        table_refs = {
            name: {"name": table.name, "n_levels": len(table)}
            for name, table in self.level_tables.items()
        }
        return asdict(replace(self, levels={**self.levels, **table_refs}))

    @classmethod
    def from_document(
        cls, document: dict, load_table: Callable[[str], DataFrame] | None = None
    ) -> Self:
        """Deserialize ``to_document`` output; ``load_table`` loads a level table by name."""

        def parse_levels(serialized: list | dict) -> tuple[str, ...] | LevelTable:
            if isinstance(serialized, dict):
                return LevelTable(**serialized, table=load_table(serialized["name"]))
            return tuple(serialized)

        spec_fields = {key: tuple(columns) for key, columns in document["spec"].items()}
        return cls(
            FeatureSpec(**spec_fields | {"floors": document["spec"]["floors"]}),
            document["medians"],
            {name: Moments(*pair) for name, pair in document["moments"].items()},
            {
                name: parse_levels(serialized)
                for name, serialized in document["levels"].items()
            },
        )


class NumericStatistics(NamedTuple):
    """Medians of numeric columns and moments of scaled ones, keyed by ``(subset, column name)``."""

    medians: dict[tuple, Median]
    moments: dict[tuple, Moments]


def fit_numeric_statistics[K](
    frame: DataFrame, subsets: Mapping[K, Column], spec: FeatureSpec = CUSTOMER_FEATURES
) -> NumericStatistics:
    """Fit imputation and scaling statistics for each row subset, sharing passes over the data.

    Post-imputation moments are derived from pre-imputation ones, so the moments and medians
    can be computed concurrently.
    """
    moment_exprs = {}
    for subset, condition in subsets.items():
        for name in spec.scaled:
            clipped = apply_lower_bound(col(name), spec.floors.get(name, -math.inf))
            moment_exprs[subset, name, "values"] = when(condition, clipped)
            moment_exprs[subset, name, "gaps"] = when(
                condition, clipped.isNull().cast("double")
            )
    medians, observed_moments = run_concurrently(
        frame.sparkSession,
        [
            lambda: exact_medians(
                frame, _mask_columns_by_subset(subsets, spec.numbers)
            ),
            lambda: fit_moments(frame, moment_exprs),
        ],
    )

    def compute_imputed_moments(subset: K, name: str) -> Moments:
        null_fraction = observed_moments[subset, name, "gaps"].mean
        if null_fraction is None:
            return Moments(None, None)
        fill_value = max(
            medians[subset, name].fill, float(spec.floors.get(name, -math.inf))
        )
        return observed_moments[subset, name, "values"].after_filling(
            fill_value, null_fraction
        )

    moments = {
        key: compute_imputed_moments(*key) for key in product(subsets, spec.scaled)
    }
    return NumericStatistics(medians, moments)


def fit_feature_states[K](
    frame: DataFrame, subsets: Mapping[K, Column], spec: FeatureSpec = CUSTOMER_FEATURES
) -> dict[K, FeatureState]:
    """Fit one state per subset, using only the rows that match the subset's condition."""
    (medians, moments), levels = run_concurrently(
        frame.sparkSession,
        [
            lambda: fit_numeric_statistics(frame, subsets, spec),
            lambda: encoding.fit_levels(
                frame, _mask_columns_by_subset(subsets, spec.categories)
            ),
        ],
    )
    return {
        subset: FeatureState(
            spec,
            {name: medians[subset, name].fill for name in spec.numbers},
            {name: _fill_missing_mean(moments[subset, name]) for name in spec.scaled},
            {name: levels[subset, name] for name in spec.categories},
        )
        for subset in subsets
    }


def fit_feature_state(
    frame: DataFrame, spec: FeatureSpec = CUSTOMER_FEATURES
) -> FeatureState:
    """Fit a state on all rows of ``frame``, including unlabelled ones."""
    return fit_feature_states(frame, {"all": lit(True)}, spec)["all"]


def refit_scales_and_levels(state: FeatureState, frame: DataFrame) -> FeatureState:
    """Refit the scaling statistics and levels of ``state`` on ``frame``, keeping its medians.

    This makes scales and feature layouts differ between tables; it exists to reproduce old results.
    """
    spec = state.spec
    exprs = {name: spec.cleaned(name, state.medians[name]) for name in spec.scaled}
    return replace(
        state,
        moments={
            name: _fill_missing_mean(stats)
            for name, stats in fit_moments(frame, exprs).items()
        },
        levels=encoding.fit_levels(
            frame, {name: col(name) for name in spec.categories}
        ),
    )


def _mask_columns_by_subset(
    subsets: Mapping, columns: Sequence[str]
) -> dict[tuple, Column]:
    return {
        (subset, name): when(condition, col(name))
        for subset, condition in subsets.items()
        for name in columns
    }


def _fill_missing_mean(moments: Moments) -> Moments:
    return Moments(moments.mean or 0.0, moments.scale)


def to_wide_features(
    prepared_df: DataFrame, state: FeatureState, keep: Sequence[str] = (ID, LABEL)
) -> DataFrame:
    """Return the ``keep`` columns followed by all features, one column per one-hot indicator."""
    return encoding.expand_indicators(
        prepared_df, state.levels, [*keep, *state.spec.dense_names]
    )


def build_feature_matrix(prepared_df: DataFrame, state: FeatureState) -> DataFrame:
    """Return ``(id, label, features)`` per labelled row, with names in ``features`` metadata."""
    features = concat(
        array(*state.spec.dense_names).cast("array<double>"),
        *(
            encoding.indicator_array(name, len(levels))
            for name, levels in state.levels.items()
        ),
    )
    return prepared_df.filter(is_labelled()).select(
        ID,
        col(LABEL).alias("label"),
        features.alias("features", metadata={"feature_names": state.feature_names}),
    )


def feature_state_to_df(spark: SparkSession, state: FeatureState) -> DataFrame:
    """Return one row per fitted value, for inspection and auditing."""
    rows = [
        *((name, "median", "", median) for name, median in state.medians.items()),
        *((name, "floor", "", floor) for name, floor in state.spec.floors.items()),
        *((name, "mean", "", moments.mean) for name, moments in state.moments.items()),
        *(
            (name, "scale", "", moments.scale)
            for name, moments in state.moments.items()
        ),
        *(
            (name, "level", level, float(index))
            for name, levels in state.levels.items()
            if name not in state.level_tables
            for index, level in enumerate(levels)
        ),
    ]
    stats_df = create_small_df(
        spark,
        rows,
        "column_name string, statistic string, level string, fitted_value double",
    )
    level_dfs = [
        levels.table.select(lit(name), lit("level"), "level", "index").toDF(
            *stats_df.columns
        )
        for name, levels in state.level_tables.items()
    ]
    return union_by_name([stats_df, *level_dfs])
