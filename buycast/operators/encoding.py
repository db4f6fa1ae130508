"""One-hot encoding with a fixed set of fitted levels.

Jobs represent a categorical column as a level index, ``NAME_index``, which is null for a missing
or unseen level. It is expanded into one 0/1 column per level only in output tables.
Levels are matched exactly and indexed from 0 in code point order; no level is dropped.
Up to a few thousand levels are held in a list; larger sets stay in a distributed table.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    broadcast,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from buycast.functions.sql_text import quoted, string_array_literal
from buycast.operators.frames import (
    MAX_BROADCAST_BYTES,
    fingerprint,
    estimate_size_bytes,
    create_small_df,
)
from buycast.operators.lookups import join_lookup
from buycast.operators.running_totals import with_rank
from buycast.session import checkpoint_df

# Levels are collected to the driver, and can be expanded into columns, only within both limits.
MAX_LISTED_LEVELS = 10_000
_MAX_LISTED_BYTES = 8 * 2**20
# Up to this many levels are looked up in an array literal; larger sets use a broadcast hash join.
_MAX_INLINED_LEVELS = 128


@dataclass(frozen=True)
class LevelTable:
    """A ``level`` to ``index`` lookup table of any size, named by its content fingerprint."""

    name: str
    n_levels: int
    table: DataFrame = field(compare=False)

    @classmethod
    def of(cls, distinct_df: DataFrame) -> Self:
        """Index the distinct ``level`` values of a DataFrame that has a single ``key``."""
        ranked_df = with_rank(distinct_df, ["key"], ["level"], "rank")
        table = checkpoint_df(ranked_df.selectExpr("level", "int(rank - 1) AS index"))
        return cls(fingerprint(table), table.count(), table)

    def __len__(self) -> int:
        return self.n_levels

    def __iter__(self) -> Iterator[str]:
        """Collect all levels after a size check, for the few outputs that list every level."""
        if estimate_size_bytes(self.table) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"the names of {self.n_levels} levels are too large to list"
            )
        return iter(self.table.toArrow().sort_by("index")["level"].to_pylist())

    def among(self, values: Iterable[str]) -> tuple[str, ...]:
        """Return the ``values`` that are known levels, sorted."""
        values_df = create_small_df(
            self.table.sparkSession, zip(values), "level string"
        )
        matched_df = self.table.join(broadcast(values_df), "level", "semi")
        return tuple(sorted(matched_df.toArrow()["level"].to_pylist()))


type Levels = Mapping[str, Sequence[str] | LevelTable]


def index_column_name(name: str) -> str:
    """Return the name of a category's level index column."""
    return f"{name}_index"


def hot_name(name: str) -> str:
    """Return the name of the column that identifies a category's active indicator."""
    return f"{name}_hot"


def indicator_names(levels: Levels) -> list[str]:
    """Return ``NAME_LEVEL`` for every level, in feature order."""
    return [
        f"{name}_{level}"
        for name, known_levels in levels.items()
        for level in known_levels
    ]


def fit_levels[K](
    df: DataFrame, categories: Mapping[K, Column]
) -> dict[K, tuple[str, ...] | LevelTable]:
    """Find each expression's sorted distinct non-null values, collecting only the small sets."""
    if not categories:
        return {}
    values = array(*(category.cast("string") for category in categories.values()))
    exploded_df = df.select(posexplode(values).alias("key", "level"))
    distinct_df = checkpoint_df(exploded_df.dropna().distinct())
    key = col("key")
    sizes_df = distinct_df.groupBy(key).agg(count("*"), F.sum(octet_length("level")))
    level_tables = {
        position: LevelTable.of(distinct_df.filter(key == position))
        for position, n_levels, n_bytes in sizes_df.collect()
        if n_levels > MAX_LISTED_LEVELS or n_bytes > _MAX_LISTED_BYTES
    }
    collected_levels = [[] for _ in categories]
    for position, level in distinct_df.filter(~key.isin(list(level_tables))).collect():
        collected_levels[position].append(level)
    return {
        name: level_tables.get(position) or tuple(sorted(collected_levels[position]))
        for position, name in enumerate(categories)
    }


def encode_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Add ``NAME_index`` and ``NAME_hot`` for each categorical column."""
    for name, known_levels in levels.items():
        df = _with_index(df, name, known_levels)
    return df.withColumns(
        {
            hot_name(name): when(
                isnotnull(index_column_name(name)), concat(lit(f"{name}_"), name)
            )
            for name in levels
        }
    )


def _with_index(df: DataFrame, name: str, known_levels: Sequence[str]) -> DataFrame:
    df, level = df.drop(index_column_name(name)), col(name).cast("string")
    if isinstance(known_levels, LevelTable):
        numeric_cols = [
            quoted(f.name) for f in df.schema if isinstance(f.dataType, NumericType)
        ]
        keyed_df = df.withColumn("_level", level)
        lookup_df = known_levels.table.toDF("_level", "_index")
        joined_df = join_lookup(
            keyed_df, lookup_df, ["_level"], spread_by=["_level", *numeric_cols]
        )
        return joined_df.withColumnRenamed("_index", index_column_name(name)).drop(
            "_level"
        )
    if len(known_levels) <= _MAX_INLINED_LEVELS:
        position = array_position(string_array_literal(known_levels), level)
        return df.withColumn(
            index_column_name(name), (nullif(position, lit(0)) - 1).cast("int")
        )
    index_df = create_small_df(
        df.sparkSession, enumerate(known_levels), "_index int, _level string"
    )
    return (
        df.join(broadcast(index_df), level == col("_level"), "left")
        .withColumnRenamed("_index", index_column_name(name))
        .drop("_level")
    )


def indicators(levels: Levels) -> list[tuple[str, Column]]:
    """Return the name and 0/1 column for each level of an encoded DataFrame, in feature order.

    A ``LevelTable`` has too many levels for one column each, so its category is output in
    sparse form: a single ``NAME_hot`` column that holds the name of the active indicator.
    """
    columns = []
    for name, known_levels in levels.items():
        if isinstance(known_levels, LevelTable):
            columns.append((hot_name(name), col(hot_name(name))))
            continue
        columns += [
            (
                f"{name}_{level}",
                expr(f"int({quoted(index_column_name(name))} <=> {index})"),
            )
            for index, level in enumerate(known_levels)
        ]
    return columns


def indicator_array(name: str, n_levels: int) -> Column:
    """Return all indicators of an encoded categorical column as a one-hot array."""
    zeros = array_repeat(lit(0), n_levels)
    return transform(
        zeros, lambda _, i: i.eqNullSafe(col(index_column_name(name))).cast("double")
    )


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Append ``~2``, ``~3``, etc. to names that duplicate an earlier one, ignoring case."""
    seen, result = set(), []
    for name in names:
        unique_name, suffix = name, 1
        while unique_name.casefold() in seen:
            suffix += 1
            unique_name = f"{name}~{suffix}"
        seen.add(unique_name.casefold())
        result.append(unique_name)
    return result


def select_with_unique_names(
    df: DataFrame, names: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Select columns under data-derived names, resolving case-insensitive collisions.

    Spark cannot distinguish ``gender_F`` from ``gender_f``, so the later column gets a suffix and
    keeps its original name in its metadata.
    """
    aliases = disambiguate_names(names)
    columns = [
        (
            column
            if name == alias
            else _as_column(column).alias(alias, metadata={"name": name})
        )
        for name, alias, column in zip(names, aliases, columns, strict=True)
    ]
    return df.select(*columns).toDF(*aliases)


def _as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def get_original_names(df: DataFrame) -> list[str]:
    """Return the column names without the suffixes added by ``select_with_unique_names``."""
    return [field.metadata.get("name", field.name) for field in df.schema]


def expand_indicators(
    encoded_df: DataFrame, levels: Levels, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns of an encoded DataFrame, followed by one 0/1 column per level."""
    named_columns = [*zip(keep, keep, strict=True), *indicators(levels)]
    return select_with_unique_names(encoded_df, *zip(*named_columns, strict=True))
