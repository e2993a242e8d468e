"""The end-to-end study pipeline: enrich, split, fit, clamp, validate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.dates import epoch_date, rating_year
from halfstar.functions.literals import sql_number
from halfstar.functions.ratings import on_scale
from halfstar.models.bias import BiasModel
from halfstar.models.metrics import evaluate
from halfstar.operators.enrich import (
    ENRICHED_COLUMNS,
    join_movie_features,
    movie_features,
)
from halfstar.operators.lookup import lookup
from halfstar.operators.split import (
    StratifiedSampler,
    Splits,
    train_validation_test_split,
)
from halfstar.runtime.measured import MeasuredTable
from halfstar.runtime.scratch import frees_scratch
from halfstar.settings import LAMBDA, SEED
from halfstar.sources.delivery import ParsedDelivery, find_archives
from halfstar.sources.output import OutputFolder, WriteSpec
from halfstar.sources.replay import restore_text_files
from halfstar.sources.schemas import RATINGS_SCHEMA
from halfstar.sources.tables import (
    fingerprint,
    fingerprint_tables,
    read_table,
    read_valid_ratings,
)
from halfstar.sources.text import MOVIE_FILE, RATING_FILES

SPLIT_TABLES = ("ratings", "movies")
SPLIT_COLUMNS = (*RATINGS_SCHEMA.names, "years_to_rating")
MODEL_COLUMNS = (*SPLIT_COLUMNS, "genres", "num_ratings_movie")


@dataclass(frozen=True)
class StudyData:
    """Shared job inputs: all ratings, movie features, and the train/test/validation split of the valid ratings.

    ``bare_train`` holds the train rows without the joined movie columns, which is all that fitting needs to read.
    """

    ratings: DataFrame
    movies: MeasuredTable
    splits: Splits
    bare_train: DataFrame
    seed: int

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        seed: int = SEED,
        splits_dir: str | None = None,
        columns: Sequence[str] = MODEL_COLUMNS,
    ) -> StudyData:
        """Read and split the tables in ``data_dir``, selecting only the enriched ``columns`` that the job needs.

        If ``splits_dir`` is set, load the split that ``save`` wrote there. It must come from the same input tables.
        """
        ratings = read_table(spark, data_dir, "ratings")
        if splits_dir:
            splits_folder = OutputFolder(spark, splits_dir)
            if not splits_folder.is_done(
                "split", fingerprint_tables(spark, data_dir, *SPLIT_TABLES)
            ):
                raise LookupError(f"{splits_dir} holds no split")
            return cls.load(ratings, splits_folder, seed, columns)
        movies = movie_features(ratings, read_table(spark, data_dir, "movies"))
        return cls.split(
            ratings,
            read_valid_ratings(spark, data_dir, spread=True),
            movies,
            seed,
            columns,
        )

    @classmethod
    def split(
        cls,
        ratings: DataFrame,
        valid_df: DataFrame,
        movies: MeasuredTable,
        seed: int,
        columns: Sequence[str],
    ) -> StudyData:
        """Enrich and split ``valid_df``, the valid rows of ``ratings``.

        Sampling uses only the columns it needs. The remaining movie columns are joined lazily when a split is read.
        """
        narrow_df = join_movie_features(valid_df, movies).selectExpr(*SPLIT_COLUMNS)
        splits = train_validation_test_split(
            narrow_df,
            sampler=StratifiedSampler(seed=seed),
            about_rows=movies.totals["weight_sum"],
        )
        movie_cols = [
            name
            for name in columns
            if name in movies.df.columns and name not in SPLIT_COLUMNS
        ]

        def add_features(df: DataFrame) -> DataFrame:
            df = lookup(df, movies, "movie_id", movie_cols) if movie_cols else df
            return df.withColumns(
                {"rating_date": epoch_date(), "rating_year": rating_year()}
            ).selectExpr(*columns)

        enriched_splits = {
            name: add_features(getattr(splits, name)) for name in splits.sizes
        }
        return cls(
            ratings, movies, replace(splits, **enriched_splits), splits.train, seed
        )

    def fit(self, lam: float = LAMBDA) -> BiasModel:
        """Fit the five-effect bias model on the train split."""
        return BiasModel.fit(self.bare_train, lam=lam, movies=self.movies)

    def save(self, output: OutputFolder, inputs: dict | None = None) -> None:
        """Publish ``splits`` partitioned by split, along with the ``returned`` rows and the ``movie_features``.

        Null and off-scale ratings are excluded from all splits and quarantined in ``unusable_ratings``.
        """
        sizes = self.splits.sizes
        output.publish(
            "split",
            notes={"seed": self.seed, "sizes": sizes},
            inputs=inputs,
            splits=WriteSpec(
                self.splits.labelled(),
                partition_by="split",
                expected_rows=sum(sizes.values()),
            ),
            returned=self.splits.returned,
            unusable_ratings=self.ratings.where(~on_scale()),
            movie_features=WriteSpec(self.movies.df, weight=self.movies.weight),
        )

    @classmethod
    def load(
        cls,
        ratings: DataFrame,
        output: OutputFolder,
        seed: int,
        columns: Sequence[str] = MODEL_COLUMNS,
    ) -> StudyData:
        """Load the data published by ``save``. Raises ``ValueError`` if it was split with a different seed."""
        splits_df = output.read("splits")
        notes = output.step("split").notes
        if notes["seed"] != seed:
            raise ValueError(
                f"{output.path} holds the split of seed {notes['seed']}, not of seed {seed}"
            )
        datasets = {
            name: splits_df.where(f"split = '{name}'").selectExpr(*columns)
            for name in notes["sizes"]
        }
        splits = Splits(
            **datasets, returned=output.read("returned"), sizes=notes["sizes"]
        )
        bare_train = splits_df.where("split = 'train'").selectExpr(*SPLIT_COLUMNS)
        return cls(ratings, output.measured("movie_features"), splits, bare_train, seed)


def publish_predictions(scored: DataFrame, n_rows: int, output: OutputFolder) -> None:
    """Publish the validation predictions, checking the row count to catch rows dropped or duplicated by scoring."""
    output.publish(
        "validate",
        predictions=WriteSpec(
            scored.selectExpr(*RATINGS_SCHEMA.names, "pred"), expected_rows=n_rows
        ),
    )


@frees_scratch
def validation_rmse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit the final model on the train split and report its RMSE on the held-out validation split.

    Returns one row: ``n_rows``, ``n_missing`` predictions, ``rmse`` and ``meets_target``. Publishes ``predictions``.
    """
    folder = OutputFolder(spark, output)
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    publish_predictions(
        study.fit(lam).predict(study.splits.validation),
        study.splits.sizes["validation"],
        folder,
    )
    return evaluate(folder.read("predictions"))


@frees_scratch
def run_study(
    spark: SparkSession,
    input_dir: str,
    output: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    line_end: str = "lf",
) -> DataFrame:
    """Run the full pipeline on ``ratings.dat`` and ``movies.dat``, each a text file or a directory of part files.

    ``line_end`` is ``lf``, ``crlf`` or ``any``. The files may also be in zip archives, with any line endings; in that
    case ``input_dir`` is an archive, or a directory containing the archives instead of the files.

    Publishes the typed tables, the rejected lines, the split, the model, the validation predictions and the
    one-row result. An interrupted run resumes after its last completed stage, provided that the files
    and settings are unchanged.
    """
    folder = OutputFolder(spark, output)
    archives = find_archives(spark, input_dir)
    paths = (
        [archives]
        if archives
        else [f"{input_dir}/{name}" for name in (RATING_FILES, MOVIE_FILE)]
    )
    inputs = {
        "files": [fingerprint(spark, path) for path in paths],
        "lam": lam,
        "seed": seed,
        "line_end": line_end,
    }

    if not folder.is_done("load", inputs):
        if archives:
            delivery = ParsedDelivery.from_archives(spark, archives)
        else:
            delivery = ParsedDelivery.from_files(spark, input_dir, line_end)
        folder.publish("load", inputs=inputs, **delivery._asdict())

    ratings = folder.read("ratings")
    if not folder.step("split"):
        movies = movie_features(ratings, folder.read("movies"))
        StudyData.split(ratings, ratings, movies, seed, ENRICHED_COLUMNS).save(folder)
    study = StudyData.load(ratings, folder, seed)
    splits = study.splits
    model = BiasModel.load_or_fit(folder, lambda: study.fit(lam))
    if not folder.step("validate"):
        publish_predictions(
            model.predict(splits.validation), splits.sizes["validation"], folder
        )

    if not folder.step("result"):
        metrics = {
            "n_lines": folder.count("ratings") + folder.count("quarantine"),
            "n_rejected": folder.count("quarantine"),
            **{
                f"n_{name}": splits.sizes[name]
                for name in ("train", "test", "validation")
            },
            "mu": model.mu,
        }
        columns = (f"{sql_number(value)} AS {name}" for name, value in metrics.items())
        result = evaluate(folder.read("predictions")).selectExpr(
            *columns, "rmse", "meets_target"
        )
        folder.publish("result", result=result)
    return folder.read("result")


def study_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = LAMBDA,
    seed: int = SEED,
) -> DataFrame:
    """Restore the archived raw rating and movie files and run the full pipeline on them; see ``run_study``."""
    folder = OutputFolder(spark, output)
    return run_study(
        spark,
        restore_text_files(data_dir, folder, RATING_FILES, MOVIE_FILE),
        folder.path,
        lam,
        seed,
    )
