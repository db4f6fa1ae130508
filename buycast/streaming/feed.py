"""Streaming jobs on the customer change feed, whose events can be late, duplicated or unordered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from buycast.learning.scoring import ModelSet
from buycast.operators.frames import broadcast_if_small
from buycast.operators.imputation import NULL_COUNT, with_null_count
from buycast.operators.preparation import FeatureState
from buycast.schema import ATTRIBUTES, CATEGORICAL_COLUMNS, ID, SALARY_FLOOR
from buycast.sources.storage import write_table
from buycast.streaming.deduplication import deduplicate_stream
from buycast.streaming.running import StreamJob, start
from buycast.streaming.tables import AppendTable, TotalsTable, UpsertTable

EVENT_ID = "event_id"
_DATE_COLUMN = "change_date"
# A customer's latest event is the maximum by these columns; nulls sort first.
_VERSION_COLUMNS = ("changed_at", EVENT_ID)

_VOTES_SCHEMA = "event_id bigint, id bigint, n_models int, n_yes int, vote_majority int, vote_any int"
_LATEST_PREDICTION_SCHEMA = "id bigint, changed_at timestamp_ntz, event_id bigint, probability double, prediction int"


def prepare_events(
    feed: DataFrame,
    state: FeatureState,
    output: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Deduplicate events, apply a fixed feature state, and append them to ``features``."""
    columns = [EVENT_ID, ID, *state.spec.compact_names]
    schema = state.narrowed_to(()).apply(feed).select(columns).schema
    table = AppendTable(f"{output}/features", schema)

    def write_batch(events: DataFrame, batch_id: int) -> None:
        table.append(state.apply(events).select(columns), batch_id)

    return StreamJob(
        start(
            deduplicate_stream(feed, [EVENT_ID]), write_batch, output, trigger_interval
        ),
        table,
    )


def vote_on_events(
    feed: DataFrame, models: ModelSet, output: str, trigger_interval: str | None = None
) -> StreamJob:
    """Deduplicate events and append each event's ensemble votes to ``predictions``."""
    table = AppendTable(f"{output}/predictions", StructType.fromDDL(_VOTES_SCHEMA))

    def write_batch(events: DataFrame, batch_id: int) -> None:
        table.append(models.vote(events).select(*table.schema.names), batch_id)

    return StreamJob(
        start(
            deduplicate_stream(feed, [EVENT_ID]), write_batch, output, trigger_interval
        ),
        table,
    )


def track_latest_predictions(
    feed: DataFrame,
    models: ModelSet,
    model_name: str,
    output: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Upsert the named model's prediction for each customer's latest event into ``predictions``.

    Predictions are null if the model does not exist. Events with a null id are quarantined in
    ``events_without_id``. The table resolves the latest version, so the query itself is stateless.
    Partial aggregation reduces a hot key to one event per task before the shuffle.
    """
    schema = StructType.fromDDL(_LATEST_PREDICTION_SCHEMA)
    predictions = UpsertTable(f"{output}/predictions", schema, [ID], _VERSION_COLUMNS)
    quarantine = UpsertTable(f"{output}/events_without_id", feed.schema, [EVENT_ID])

    def write_batch(events: DataFrame, batch_id: int) -> None:
        latest_event = F.max(struct(*_VERSION_COLUMNS, *ATTRIBUTES)).alias("event")
        latest = (
            events.dropna(subset=ID).groupBy(ID).agg(latest_event).select(ID, "event.*")
        )
        if model_name in models.models:
            latest = models.score(latest, [ID, *_VERSION_COLUMNS]).filter(
                col("model") == model_name
            )
        predictions.upsert(latest.to(schema), batch_id)
        quarantine.upsert(events.filter(isnull(ID)), batch_id)

    return StreamJob(start(feed, write_batch, output, trigger_interval), predictions)


def daily_checks(events: DataFrame, levels: DataFrame) -> DataFrame:
    """Count events per day with nulls, a salary below the floor, or a level not in ``levels``.

    Events are pre-aggregated by day and level before the join, so frequent levels cause no skew.
    """
    metrics = {
        "n_events": lit(1),
        "n_missing_values": col(NULL_COUNT),
        "n_incomplete": col(NULL_COUNT) > 0,
        "n_below_floor": col("salary") < SALARY_FLOOR,
    }
    per_event = with_null_count(events, ATTRIBUTES).select(
        col("changed_at").cast("date").alias(_DATE_COLUMN),
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        *CATEGORICAL_COLUMNS,
    )
    per_level = (
        per_event.unpivot(
            [_DATE_COLUMN, *metrics], list(CATEGORICAL_COLUMNS), "column_name", "level"
        )
        .groupBy(_DATE_COLUMN, "column_name", "level")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .join(
            levels.withColumn("is_known", lit(True)), ["column_name", "level"], "left"
        )
    )

    def sum_for_column(value: Column, column_name: str) -> Column:
        return coalesce(F.sum(when(col("column_name") == column_name, value)), lit(0))

    n_unseen = when(isnotnull("level") & isnull("is_known"), col("n_events"))
    return per_level.groupBy(_DATE_COLUMN).agg(
        *(
            sum_for_column(col(name), CATEGORICAL_COLUMNS[0]).alias(name)
            for name in metrics
        ),
        *(
            sum_for_column(n_unseen, name).alias(f"n_unseen_{name}")
            for name in CATEGORICAL_COLUMNS
        ),
    )


def check_inputs(
    feed: DataFrame,
    training: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain the ``daily_checks`` table, using the categorical levels seen in ``training``."""
    levels = (
        training.unpivot([], list(CATEGORICAL_COLUMNS), "column_name", "level")
        .dropna()
        .distinct()
    )
    levels = broadcast_if_small(write_table(levels, output, "training_levels"))
    events = deduplicate_stream(feed.dropna(subset="changed_at"), [EVENT_ID])
    table = TotalsTable(
        f"{output}/daily_checks", daily_checks(events, levels).schema, [_DATE_COLUMN]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(daily_checks(batch, levels), batch_id)

    return StreamJob(start(events, write_batch, output, trigger_interval), table)
