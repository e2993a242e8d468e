"""Data quality audits for the raw rating files, the ratings table and the dataset splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.functions.literals import named
from halfstar.functions.movies import release_year
from halfstar.functions.ratings import on_scale
from halfstar.operators.enrich import with_age_features
from halfstar.operators.lookup import lookup
from halfstar.operators.summaries import count_by, combine_summaries
from halfstar.plans.study import SPLIT_COLUMNS, StudyData
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import checkpoint, frees_scratch
from halfstar.settings import SEED
from halfstar.sources.schemas import RATINGS_SCHEMA
from halfstar.sources.tables import read_table
from halfstar.sources.text import REJECT_REASONS, validate_rating_lines

ROW_CHECKS = {
    "null_rating": "rating IS NULL",
    "off_scale": "rating IS NOT NULL AND NOT on_scale",
    "off_grid": "on_scale AND rating % 0.5D != 0",
    "null_ts": "ts IS NULL",
    "unknown_movie": "has_genres IS NULL",
    "no_genres": "NOT has_genres",
    "no_release_year": "has_genres IS NOT NULL AND release_year IS NULL",
    "before_release": "years_to_rating < 0",
}


def rating_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, duplicate and rejected lines in each rating file, with rejections broken down by reason."""
    validated = validate_rating_lines(
        read_table(spark, data_dir, "rating_lines", spread=True)
    )
    casts = {
        c.name: f"if(fault IS NULL, try_cast({c.name} AS {c.dataType.simpleString()}), NULL)"
        for c in RATINGS_SCHEMA
    }
    line_counts = count_by(
        validated.select("file_name", "fault", *named(**casts)),
        "file_name",
        "fault",
        *casts,
    )
    return line_counts.groupBy("file_name").agg(
        *named(
            n_lines="sum(n)",
            n_accepted="sum(if(fault IS NULL, n, 0))",
            **{
                reason: f"sum(if(fault = '{reason}', n, 0))"
                for reason in REJECT_REASONS
            },
            n_repeats="sum(if(fault IS NULL, n - 1, 0))",
        )
    )


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that fail each check: rating scale, timestamps, duplicates, known movies and release years."""
    ratings = read_table(spark, data_dir, "ratings")
    catalog = read_table(spark, data_dir, "movies").select(
        "movie_id",
        expr("coalesce(genres, '') != '' AS has_genres"),
        release_year().alias("release_year"),
    )
    enriched = with_age_features(
        lookup(ratings, measure(catalog), "movie_id")
    ).withColumn("on_scale", on_scale())
    violations = enriched.select(
        *named(
            n_rows="count(1)",
            **{name: f"count_if({sql})" for name, sql in ROW_CHECKS.items()},
        )
    )
    duplicates = (
        count_by(ratings, *RATINGS_SCHEMA.names)
        .groupBy("user_id", "movie_id")
        .agg(*named(n="sum(n)", n_distinct="count(1)"))
        .select(
            *named(
                exact_repeat="coalesce(sum(n - n_distinct), 0)",
                repeated_pair="coalesce(sum(n - 1), 0)",
            )
        )
    )
    counts = combine_summaries([violations, duplicates]).unpivot(
        "n_rows", None, "check_name", "n"
    )
    return counts.selectExpr("check_name", "n", "try_divide(n, n_rows) AS share")


@frees_scratch
def split_audit(
    spark: SparkSession, data_dir: str, seed: int = SEED, splits_dir: str | None = None
) -> DataFrame:
    """Compare rating distributions across splits, and count held-out rows that leak into train through duplicates.

    ``distance`` is the total variation distance from the train distribution. ``n_pair_in_train`` counts rows whose
    (user, movie) pair also appears in train, and ``n_copy_in_train`` those with an exact duplicate there.
    """
    splits = StudyData.read(spark, data_dir, seed, splits_dir, SPLIT_COLUMNS).splits
    labelled, sizes = splits.labelled(), splits.sizes
    count_aggs = named(**{name: f"count_if(split = '{name}')" for name in sizes})

    def unpivot_splits(df: DataFrame, **templates: str) -> DataFrame:
        """Unpivot per-split count columns to one row per split, substituting ``{split}`` and ``{size}`` in templates."""
        fields = ", ".join(f"{sql} AS {column}" for column, sql in templates.items())
        structs = (
            f"struct('{name}' AS split, {fields.format(split=name, size=n)})"
            for name, n in sizes.items()
        )
        return df.selectExpr(f"array({', '.join(structs)}) AS splits").selectExpr(
            "inline(splits)"
        )

    moments = labelled.groupBy("split").agg(
        *named(
            n_rows="count(1)",
            mean_rating="avg(rating)",
            sd_rating="stddev_samp(rating)",
        )
    )
    share_diff = (
        "try_divide({split}, {size})" + f" - try_divide(train, {sizes['train']})"
    )
    distances = unpivot_splits(
        labelled.groupBy("rating").agg(*count_aggs),
        distance=f"sum(abs({share_diff})) / 2",
    )
    pairs = (
        labelled.groupBy(*RATINGS_SCHEMA.names)
        .agg(*count_aggs)
        .groupBy("user_id", "movie_id")
        .agg(
            *named(**{name: f"sum({name})" for name in sizes}),
            *named(
                **{f"{name}_copies": f"sum(if(train > 0, {name}, 0))" for name in sizes}
            ),
        )
    )
    leakage = unpivot_splits(
        pairs,
        n_pair_in_train="sum(if(train > 0, {split}, 0))",
        n_copy_in_train="sum({split}_copies)",
    )
    return checkpoint(
        combine_summaries([moments, distances, leakage], ["split"]).where("n_rows > 0")
    )
