"""Mix sources according to target weights, using only DataFrame functions.

Each source's documents are ordered pseudo-randomly by hash and repeated until the source's word
budget is exhausted. Running totals are computed per hash range, so no source, however large, is
sorted in a single task. Texts are shuffled only in each source's boundary range, where its
budget runs out.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    ifnull,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
)

from buycast.functions.hashing import row_hash, hash_to_unit_interval
from buycast.functions.sql_text import quoted
from buycast.llm.expressions import WORD_PATTERN
from buycast.operators.frames import unique_column_name
from buycast.operators.lookups import join_lookup
from buycast.operators.running_totals import with_rank, with_running_totals
from buycast.session import checkpoint_df

_RANGES_PER_PARTITION = 8
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

type Weigh = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    ``weigh`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``; sources
    without a positive weight are excluded. A budget of ``scale`` times the total word count is
    allocated by weight. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the others.
    """

    weigh: Weigh
    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.scale < 0 or self.max_epochs < 1:
            raise ValueError(
                "scale cannot be negative, and max_epochs must be at least 1"
            )


def round_robin_weights(weights: Sequence[float]) -> Weigh:
    """Return a function that assigns ``weights`` to sources round-robin.

    Sources are sorted in code point order, nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_by = [col("source").asc_nulls_last()]
        ranked = with_rank(
            sources.withColumn("all", lit(0)), ["all"], order_by, "place"
        )
        weight = get(lit(list(map(float, weights))), (col("place") - 1) % len(weights))
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return ifnull(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def with_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: sources reach capacity in order of size-to-weight ratio. Assuming that a
    prefix of that order is at capacity gives a rate of words per unit weight for the remaining
    sources. The actual rate is the maximum over all prefixes.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weighted = checkpoint_df(mixture.weigh(sources).withColumn("weight", weight))
    total_budget = mixture.scale * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    capacity = col("source_size") * mixture.max_epochs
    running_totals = with_running_totals(
        weighted.filter("weight > 0").withColumn("all", lit(0)),
        ["all"],
        [capacity / col("weight"), "source"],
        {"supplied": capacity, "weighed": col("weight")},
    )
    words_left = total_budget - (col("supplied") - capacity)
    weight_left = col("weighed_total") - col("weighed") + col("weight")
    words_per_weight = (
        running_totals.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    )
    return weighted.withColumn(
        "target", least(capacity, col("weight") * words_per_weight)
    )


def _lot(mixture: Mixture) -> Column:
    return row_hash(["doc_id", "text"], mixture.seed, "mixture")


def _place(docs: DataFrame, mixture: Mixture) -> Column:
    """Return a struct of each document's ``source`` and hash ``range``."""
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_id = floor(
        hash_to_unit_interval(_lot(mixture)) * n_partitions * _RANGES_PER_PARTITION
    )
    return struct("source", range_id.alias("range"))


def _compute_range_offsets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each range's word count and starting offset, plus its source's size and target."""
    by_range = docs.groupBy(_place(docs, mixture).alias("place"))
    range_sizes = checkpoint_df(by_range.agg(F.sum(word_count("text")).alias("words")))
    source = col("place.source")
    sources = range_sizes.groupBy(source.alias("source")).agg(
        F.sum("words").alias("source_size")
    )
    running_total = F.sum("words").over(
        Window.partitionBy(source).orderBy("place.range")
    )
    return (
        range_sizes.withColumn("offset", running_total - col("words"))
        .join(with_source_targets(sources, mixture), source.eqNullSafe(col("source")))
        .select("place", "words", "offset", "source_size", "target")
    )


def _epochs_and_remainder() -> tuple[Column, Column]:
    """Return a source's number of full epochs and the word count of its final partial epoch."""
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    return call_function("div", budget, epoch_size), budget % epoch_size


def _plan_ranges(docs: DataFrame, offsets: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the ``plan_mixture`` columns to ``docs``, which must consist of complete hash ranges."""
    hash_col = unique_column_name("lot", docs)
    range_col = unique_column_name("place", docs)
    keyed = docs.drop("offset", "source_size", "target").withColumns(
        {
            "size": word_count("text"),
            hash_col: _lot(mixture),
            range_col: _place(docs, mixture),
        }
    )
    # Ranges are based on the unsigned hash, so rows within a range must sort the same way.
    window = Window.partitionBy(range_col).orderBy(
        shiftrightunsigned(hash_col, 1), "doc_id"
    )
    running_total = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
    full_epochs, remainder = _epochs_and_remainder()
    partial_epoch_words = greatest(least(remainder - col("offset"), "size"), lit(0))
    return (
        keyed.join(
            offsets.drop("words").withColumnRenamed("place", range_col), range_col
        )
        .withColumn("offset", col("offset") + running_total - col("size"))
        .withColumn("taken", full_epochs * col("size") + partial_epoch_words)
        .drop(hash_col, range_col)
    )


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``size``, ``offset``, ``source_size``, ``target`` and ``taken``, all measured in words.

    ``offset`` is the document's starting position within its source, and ``taken`` is the number
    of words sampled from it across all epochs. For each source, ``taken`` sums to the rounded
    ``target`` regardless of partitioning. Null texts have size 0, a null source is treated as a
    regular source, and duplicate rows count as separate documents.
    """
    return _plan_ranges(docs, _compute_range_offsets(docs, mixture), mixture)


def _with_last_range(packed: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add each source's ``whole_epochs`` and the ``last_range`` where its partial epoch ends."""
    full_epochs, remainder = _epochs_and_remainder()
    boundaries = offsets.filter(
        (remainder - col("offset")).between(0, col("words") - 1)
    ).select(
        struct("place.source").alias("key"),
        col("place.range").alias("last_range"),
        full_epochs.cast("int").alias("whole_epochs"),
    )
    # Wrap the join key in a struct to make the join null-safe.
    keyed = packed.withColumn("key", struct("source"))
    return join_lookup(keyed, boundaries, ["key"], ["doc_id"], "inner")


def _repeat_full_epochs(packed: DataFrame, n_epochs: Column) -> DataFrame:
    docs = packed.filter((n_epochs > 0) & col("text").rlike(WORD_PATTERN))
    return docs.select(
        "row", "text", explode(sequence(lit(0), n_epochs - 1)).alias("epoch")
    )


def _repeat_by_plan(plan: DataFrame) -> DataFrame:
    epochs = sequence(lit(0), ceil(col("taken") / col("size")).cast("int") - 1)
    words_left = col("taken") - col("epoch") * col("size")
    truncated = array_join(
        F.slice(split("text", _WORD_END), 1, words_left.cast("int")), ""
    )
    text = when(words_left < col("size"), truncated).otherwise(col("text"))
    repeated = plan.filter("taken > 0").withColumn("epoch", explode(epochs))
    return repeated.select("row", text.alias("text"), "epoch")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed corpus, with one row per sampled document and zero-based ``epoch``.

    The result contains exactly the words selected by ``plan_mixture``. In each source, the
    document that exhausts the budget is truncated after its last selected word. Documents without
    words are excluded.
    """
    columns = [quoted(name) for name in docs.drop("epoch").columns]
    packed = docs.select("doc_id", "source", "text", struct(*columns).alias("row"))
    packed = packed.withColumn("row", col("row").dropFields("text"))
    offsets = checkpoint_df(_compute_range_offsets(packed, mixture))
    packed = _with_last_range(packed, offsets)

    range_id = _place(packed, mixture)["range"]
    last_range = col("last_range")
    n_epochs = col("whole_epochs") + (range_id < last_range).cast("int")
    non_boundary = _repeat_full_epochs(packed.filter(range_id != last_range), n_epochs)
    boundary = _repeat_by_plan(
        _plan_ranges(packed.filter(range_id == last_range), offsets, mixture)
    )
    mixed = non_boundary.union(boundary).select("row.*", "text", "epoch")
    return mixed.select(*columns, "epoch")
