"""Counts, means and column profiles. Every aggregation here uses map-side partial aggregation."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from halfstar.functions.literals import named
from halfstar.operators.bundles import aggregate
from halfstar.operators.lookup import key_counts
from halfstar.runtime.measured import measure

VALUES_PER_TASK = 1_000_000


def count_by(df: DataFrame, *keys: str, weight: str | None = None) -> DataFrame:
    """Return the row count ``n`` per key. If given, the ``weight`` column is the number of rows each row represents."""
    return df.groupBy(*keys).agg(*named(n=f"sum({weight})" if weight else "count(1)"))


def aggregate_by_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], **aggregates: str
) -> list[DataFrame]:
    """Compute the SQL ``aggregates`` in a single pass and return one DataFrame per grouping set.

    Grouping sets must not share columns. The results are materialised together, so they should all be small.
    """
    flags = {
        f"_is_{i}": f"grouping({group[0]}) = 0" for i, group in enumerate(grouping_sets)
    }
    grouped = df.groupingSets(
        grouping_sets, *(name for group in grouping_sets for name in group)
    )
    aggregated_df = measure(grouped.agg(*named(**aggregates, **flags))).gathered()
    return [
        aggregated_df.where(flag).select(*group, *aggregates)
        for flag, group in zip(flags, grouping_sets, strict=True)
    ]


def mean_by(
    df: DataFrame,
    keys: Sequence[str] = (),
    value: str = "rating",
    weight: str | None = None,
) -> DataFrame:
    """Return ``n`` and ``mean_<value>`` per key, or over all rows. ``weight`` is as in ``count_by``."""
    count_sql, mean_sql = "count(1)", f"avg({value})"
    if weight:
        count_sql = f"coalesce(sum({weight}), 0)"
        mean_sql = f"sum({value} * {weight}) / sum({weight}) FILTER (WHERE {value} IS NOT NULL)"
    return df.groupBy(*keys).agg(*named(n=count_sql, **{f"mean_{value}": mean_sql}))


def value_shares(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return the count ``n`` and ``share`` of each distinct value, including null. ``weight`` is as in ``count_by``."""
    counts = (
        measure(count_by(df, column, weight=weight), weight="n")
        if weight
        else key_counts(df, [column])
    )
    return counts.df.selectExpr("*", f"n / {counts.totals['weight_sum']} AS share")


def activity(
    ratings: DataFrame, weight: str | None = None, users: DataFrame | None = None
) -> DataFrame:
    """Return the row count of every movie and every user as ``(entity, entity_id, n)``.

    ``weight`` is as in ``count_by``. If ``users`` supplies precomputed counts in ``n``, ``ratings`` needs no ``user_id``.
    """
    counts = {
        "movie": count_by(ratings, "movie_id", weight=weight),
        "user": count_by(ratings, "user_id", weight=weight) if users is None else users,
    }
    entity_dfs = (
        counts_df.selectExpr(f"'{name}' AS entity", f"{name}_id AS entity_id", "n")
        for name, counts_df in counts.items()
    )
    return reduce(DataFrame.unionByName, entity_dfs)


def combine_summaries(
    tables: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge the columns of summaries that each have one row, or one row per key, without a join."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return union_df.groupBy(*keys).agg(
        *named(**{c: f"max({c})" for c in union_df.columns if c not in keys})
    )


def profile(
    df: DataFrame,
    weight: str = "1",
    many_valued: Sequence[str] = (),
    about_rows: int = 0,
    only: Sequence[str] = (),
) -> DataFrame:
    """Profile all columns, or those in ``only``: type, row count, null count, exact distinct count, min and max.

    Null counts as one distinct value, and rows are weighted by the SQL expression ``weight``. One pass covers all
    columns except those in ``many_valued``, whose cardinality grows with the table. Each of those is aggregated
    separately, with enough partitions for ``about_rows`` values.
    """
    weighted_df = df.selectExpr("*", f"{weight} AS _weight")
    profiles = []
    if low_cardinality_fields := [
        df.schema[name] for name in only or df.columns if name not in many_valued
    ]:
        quoted_names = [f"`{column.name}`" for column in low_cardinality_fields]
        grouping_flags = {
            f"_is_{i}": f"grouping({name}) = 0" for i, name in enumerate(quoted_names)
        }
        by_value = weighted_df.groupingSets(
            [[name] for name in quoted_names], *quoted_names
        )
        profiles.append(
            _build_profile(
                by_value.agg(*named(_n="sum(_weight)", **grouping_flags)),
                low_cardinality_fields,
            )
        )
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(about_rows / VALUES_PER_TASK),
    )
    profiles += [
        _build_profile(
            _value_counts(weighted_df, name, n_partitions), [df.schema[name]]
        )
        for name in many_valued
    ]
    return reduce(DataFrame.unionByName, profiles)


def profile_counts(counts: DataFrame, column: str) -> DataFrame:
    """Return the ``profile`` of a column from precomputed value counts: one row per value, with its count in ``n``."""
    return _build_profile(
        counts.selectExpr(f"`{column}`", "n AS _n", "true AS _is_0"),
        [counts.schema[column]],
    )


def _value_counts(weighted_df: DataFrame, name: str, n_partitions: int) -> DataFrame:
    """Compute the weighted value counts of a high-cardinality column.

    Pre-aggregating each batch on the map side limits skew from hot keys without holding a whole file's values in memory.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from aggregate(pa.table(batch), [name], _weight="sum").to_batches()

    values_df = weighted_df.selectExpr(f"`{name}`", "_weight + 0L AS _weight")
    by_value = (
        values_df.mapInArrow(pre_aggregate, values_df.schema)
        .repartition(n_partitions, f"`{name}`")
        .groupBy(f"`{name}`")
    )
    return by_value.agg(*named(_n="sum(_weight)", _is_0="true"))


def _build_profile(counts_df: DataFrame, columns: Sequence[StructField]) -> DataFrame:
    """Build the profile from value counts: a row per value of the i-th column, with ``_is_<i>`` set and count ``_n``."""
    quoted_names = [f"`{column.name}`" for column in columns]

    def column_stats_sql(i: int, column: StructField) -> str:
        kind = "number" if isinstance(column.dataType, NumericType) else "text"
        min_max_exprs = {
            f"{func}_{kind}": f"{func}({quoted_names[i]})" for func in ("min", "max")
        }
        fields = (
            f"'{column.name}' AS column_name",
            f"'{column.dataType.simpleString()}' AS data_type",
            f"coalesce(sum(_n) FILTER (WHERE _is_{i}), 0) AS n_rows",
            f"coalesce(sum(_n) FILTER (WHERE _is_{i} AND {quoted_names[i]} IS NULL), 0) AS n_null",
            f"count_if(_is_{i}) AS n_distinct",
            *(
                f"double({min_max_exprs.get(name, 'NULL')}) AS {name}"
                for name in ("min_number", "max_number")
            ),
            *(
                f"string({min_max_exprs.get(name, 'NULL')}) AS {name}"
                for name in ("min_text", "max_text")
            ),
        )
        return f"struct({', '.join(fields)})"

    stats_sql = ", ".join(
        column_stats_sql(i, column) for i, column in enumerate(columns)
    )
    return counts_df.selectExpr(f"array({stats_sql}) AS columns").selectExpr(
        "inline(columns)"
    )


def distinct_counts(
    df: DataFrame, columns: Mapping[str, str], subsets: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``dataset`` in ``subsets`` (name to SQL condition), with ``n_rows`` and exact distinct counts.

    ``columns`` maps each count's name to its column; null counts as one value. Subsets may overlap or be empty.
    """
    subset_counts = {
        f"in_{name}": f"count_if({condition})" for name, condition in subsets.items()
    }
    grouping_flags = {
        f"is_{name}": f"grouping({column}) = 0" for name, column in columns.items()
    }
    by_value = df.groupingSets(
        [[column] for column in columns.values()], *columns.values()
    )
    counts_df = by_value.agg(*named(**subset_counts, **grouping_flags))

    def subset_stats_sql(subset: str) -> str:
        row_count_sql = f"coalesce(sum(in_{subset}) FILTER (WHERE {next(iter(grouping_flags))}), 0) AS n_rows"
        distinct_exprs = (
            f"count_if(is_{name} AND in_{subset} > 0) AS {name}" for name in columns
        )
        return f"struct('{subset}' AS dataset, {row_count_sql}, {', '.join(distinct_exprs)})"

    return counts_df.selectExpr(
        f"array({', '.join(map(subset_stats_sql, subsets))}) AS sets"
    ).selectExpr("inline(sets)")
