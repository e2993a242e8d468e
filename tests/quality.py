"""Quality checks for jobs with no reference SQL, using brute-force comparison or accuracy on held-out data.

Each check takes the job's result and its data directory. Accuracy thresholds apply only when the dataset is large
enough for them to be meaningful.
"""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest

from halfstar.statements import expand_fragments
from tests.support import run_sql

LAMBDA = 4.25
USER_MOVIE_KEYS = ["user_id", "movie_id"]
MODEL_KEYS = ["movie_id", "user_id", "num_ratings_movie", "genres", "years_to_rating"]
CHECKS: dict[str, Callable[[pd.DataFrame, str], object]] = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def query(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, expand_fragments(sql)).to_pandas()


def rms(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def add_effect(
    ratings: pd.DataFrame, residual: pd.Series, key: str, lam: float
) -> pd.Series:
    """Fit one regularised effect on the training split and return the updated residuals for all rows."""
    in_train = ratings.split == "train"
    total, n = (
        terms.groupby(ratings[key], dropna=False).transform("sum")
        for terms in (residual * in_train, in_train)
    )
    return residual - (total / (n + lam)).fillna(0)


def assert_ranked(rankings: pd.DataFrame, group_col: str, score_col: str) -> None:
    groups = rankings.sort_values([group_col, "place"]).groupby(group_col)
    assert (
        groups.cumcount() + 1
    ).sort_index().tolist() == rankings.place.sort_index().tolist()
    assert (
        rankings[score_col].notna().all() and not (groups[score_col].diff() > 0).any()
    )


def student_t_probability(t: float, dof: float) -> float:
    """Integrate the Student's t density from 0 to ``t`` using Simpson's rule."""
    x, step = np.linspace(0, t, 20_001, retstep=True)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi * dof
    )
    density = scale * (1 + x * x / dof) ** (-(dof + 1) / 2)
    return step / 3 * (density[:-1:2] + 4 * density[1::2] + density[2::2]).sum()


def assert_confidence_band(
    found: pd.DataFrame, x: np.ndarray, y: np.ndarray, level: float = 0.95
) -> None:
    """Assert that ``(point, at, trend, std_error, df, low, high)`` rows match a dense-matrix LOESS reference."""

    def smoother_weights(x0: float) -> np.ndarray:
        bandwidth = np.sort(abs(x - x0))[3 * len(x) // 4 - 1]
        sqrt_weights = np.maximum(1 - (abs(x - x0) / bandwidth) ** 3, 0) ** 1.5
        return (
            np.linalg.pinv(np.vander((x - x0) / bandwidth, 3) * sqrt_weights[:, None])[
                -1
            ]
            * sqrt_weights
        )

    point, grid, trend, std_error, dof, low, high = (
        found.sort_values("point").to_numpy(float).T
    )
    np.testing.assert_allclose(
        [point, grid], [np.arange(80), np.linspace(x.min(), x.max(), 80)], atol=1e-9
    )
    smoother = np.array([*map(smoother_weights, grid)])
    residual_matrix = np.eye(len(x)) - np.array([*map(smoother_weights, x)])
    gram = residual_matrix.T @ residual_matrix
    sigma = np.linalg.norm(residual_matrix @ y) / math.sqrt(np.trace(gram))
    np.testing.assert_allclose(
        [trend, std_error],
        [smoother @ y, sigma * np.linalg.norm(smoother, axis=1)],
        0,
        1e-9,
    )
    np.testing.assert_allclose(
        dof, np.trace(gram) ** 2 / np.trace(gram @ gram), 0, 1e-9
    )
    t = (high[0] - trend[0]) / std_error[0]
    np.testing.assert_allclose(
        [low, high], [trend - t * std_error, trend + t * std_error], 0, 1e-9
    )
    assert student_t_probability(t, dof[0]) == pytest.approx(level / 2, abs=1e-11)


@check
def age_trend_band(found, data_dir):
    points = query(
        data_dir, "WITH $age_means SELECT * FROM age_means WHERE mean_rating >= 1.5"
    )
    assert list(found) == ["point", "age", "trend", "std_error", "df", "low", "high"]
    assert len(found) == 80 * bool(len(points))
    if len(points) >= 7:
        assert_confidence_band(
            found, points.years_to_rating.to_numpy(float), points.mean_rating.to_numpy()
        )


@check
def lambda_search(found, data_dir):
    ratings = query(
        data_dir, "WITH $splits SELECT * FROM splits WHERE split <> 'validation'"
    )
    (best,) = found.itertuples()
    if not (ratings.split == "test").any():
        assert found.isna().all(axis=None)
        return None

    def compute_rmse(lam):
        residual = ratings.rating - ratings.rating[ratings.split == "train"].mean()
        for key in MODEL_KEYS:
            residual = add_effect(ratings, residual, key, lam)
        return rms(residual[ratings.split == "test"])

    nearby_lambdas = np.clip(best.lam + np.array([-0.1, -0.01, 0.01, 0.1]), 0, 50)
    candidate_lambdas = [*np.expm1(np.linspace(0, math.log(51), 25)), *nearby_lambdas]
    assert 0 <= best.lam <= 50
    assert (best.rmse, best.rmse_default) == pytest.approx(
        (compute_rmse(best.lam), compute_rmse(LAMBDA)), rel=1e-9
    )
    assert best.rmse <= min(map(compute_rmse, candidate_lambdas)) + 1e-7
    return best.lam


@check
def greedy_effect_selection(found, data_dir):
    ratings = query(
        data_dir,
        """WITH $splits SELECT * FROM splits
           JOIN (SELECT user_id, count(*) AS activity FROM ratings GROUP BY ALL) USING (user_id)""",
    )
    candidates = dict(
        zip(["movie", "user", "popularity", "genres", "age"], MODEL_KEYS, strict=True)
    )
    candidates |= {name: name for name in ("activity", "rating_year", "release_year")}
    in_test = ratings.split == "test"
    residual = ratings.rating - ratings.rating[ratings.split == "train"].mean()
    effects, errors = ["mu"], [rms(residual[in_test])]
    while candidates and in_test.any():
        candidate_residuals = {
            name: add_effect(ratings, residual, key, LAMBDA)
            for name, key in candidates.items()
        }
        best = min(
            candidate_residuals,
            key=lambda name: round(rms(candidate_residuals[name][in_test]), 9),
        )
        if errors[-1] - rms(candidate_residuals[best][in_test]) <= 1e-5:
            break
        residual = candidate_residuals[best]
        effects.append(best)
        errors.append(rms(residual[in_test]))
        del candidates[best]
    found = found.sort_values("step")
    assert found.effect.tolist() == effects and found.step.tolist() == list(
        range(len(effects))
    )
    np.testing.assert_allclose(found.rmse, errors, atol=1e-9)


@check
def bootstrap_rmse_interval(found, data_dir):
    validation = query(
        data_dir,
        "WITH $final_model SELECT rating, pred FROM scored WHERE split = 'validation'",
    )
    squared_errors = (validation.rating - validation.pred) ** 2
    (row,) = found.itertuples()
    assert row.n == len(squared_errors) and row.n_resamples >= 200
    if squared_errors.empty:
        assert found[["rmse", "ci_low", "ci_high"]].isna().all(axis=None)
        return None
    assert (
        row.rmse == pytest.approx(math.sqrt(squared_errors.mean()))
        and row.ci_low <= row.ci_high
    )
    if len(squared_errors) < 500:
        return None
    std_error = squared_errors.std() / (2 * row.rmse * math.sqrt(len(squared_errors)))
    z_scores = (row.ci_low - row.rmse) / std_error, (row.ci_high - row.rmse) / std_error
    assert z_scores == pytest.approx((-1.96, 1.96), abs=1)
    return z_scores


@check
def joint_ridge_effects(found, data_dir):
    ratings = query(data_dir, "SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5")
    (user_idx, users), (movie_idx, movies) = (
        pd.factorize(ratings[key], sort=True) for key in USER_MOVIE_KEYS
    )
    centred = (ratings.rating - ratings.rating.mean()).to_numpy()
    b_user, delta = np.zeros(len(users)), 1.0
    while delta > 1e-9:
        b_movie = np.bincount(movie_idx, centred - b_user[user_idx]) / (
            np.bincount(movie_idx) + LAMBDA
        )
        previous = b_user
        b_user = np.bincount(user_idx, centred - b_movie[movie_idx]) / (
            np.bincount(user_idx) + LAMBDA
        )
        delta = np.abs(b_user - previous).max(initial=0)
    found = found.sort_values(["entity", "entity_id"])
    assert found.entity_id.tolist() == [*movies, *users]
    assert found.n.tolist() == [*np.bincount(movie_idx), *np.bincount(user_idx)]
    max_error = np.abs(found.bias.to_numpy() - np.r_[b_movie, b_user]).max(initial=0)
    assert max_error <= 0.004
    return max_error


@check
def residual_svd(found, data_dir):
    residuals = query(
        data_dir,
        "WITH $history_biases SELECT user_id, movie_id, avg(residual) AS x FROM residuals GROUP BY ALL",
    )
    if not (residuals.x.abs() > 1e-12).any():
        assert found.empty
        return
    (user_idx, _), (movie_idx, movies) = (
        pd.factorize(residuals[key], sort=True) for key in USER_MOVIE_KEYS
    )
    x = residuals.x.to_numpy()

    def gram_matvec(v):
        return np.bincount(
            movie_idx, x * np.bincount(user_idx, x * v[movie_idx])[user_idx]
        )

    # Use a large, fully reorthogonalised Krylov basis as the reference instead of a dense decomposition.
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(len(movies), 5)))[0]
    while basis.shape[1] < min(150, len(movies)):
        basis = np.linalg.qr(np.column_stack([basis, *map(gram_matvec, basis.T[-5:])]))[
            0
        ]
    eigenvalues = np.linalg.eigvalsh(np.array([*map(gram_matvec, basis.T)]) @ basis)[
        ::-1
    ][:5]
    expected = np.sqrt(eigenvalues[eigenvalues > 1e-10 * eigenvalues[0]])

    vectors = found.pivot(index="movie_id", columns="component", values="loading")
    assert vectors.index.tolist() == list(movies) and vectors.columns.tolist() == list(
        range(1, len(expected) + 1)
    )
    np.testing.assert_allclose(
        found.groupby("component").singular_value.first(), expected, rtol=1e-3
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-3)
    for v, s in zip(vectors.to_numpy().T, expected, strict=True):
        assert np.linalg.norm(gram_matvec(v) - s * s * v) <= 0.02 * s * s


@check
def rating_graph_components(found, data_dir):
    edges = query(
        data_dir,
        "SELECT *, movie_id AS component_id FROM ratings WHERE rating BETWEEN 0.5 AND 5",
    )
    while True:
        propagated_ids = (
            edges.component_id.groupby(edges.user_id)
            .transform("min")
            .groupby(edges.movie_id)
            .transform("min")
        )
        if propagated_ids.equals(edges.component_id):
            break
        edges["component_id"] = propagated_ids
    expected = edges.groupby("component_id").agg(
        n_users=("user_id", "nunique"),
        n_movies=("movie_id", "nunique"),
        n_ratings=("rating", "size"),
        mean_rating=("rating", "mean"),
    )
    pd.testing.assert_frame_equal(
        found.set_index("component_id").sort_index(), expected, rtol=1e-9
    )


@check
def approx_distinct_counts(found, data_dir):
    expected = query(
        data_dir,
        """WITH $enriched
           SELECT period, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
                  count(DISTINCT movie_id) AS n_movies, count(DISTINCT [genres]) AS n_genres
           FROM (SELECT *, unnest([coalesce(rating_year::VARCHAR, 'unknown'), 'all']) AS period FROM enriched)
           GROUP BY period""",
    )
    found, expected = (
        table.set_index("period").sort_index() for table in (found, expected)
    )
    assert found.n_rows.to_dict() == expected.n_rows.to_dict()
    assert ((found - expected).abs() <= np.maximum(2, 0.05 * expected)).all(axis=None)


@check
def approx_activity_quantiles(found, data_dir):
    activity = query(data_dir, "WITH $activity SELECT * FROM activity")
    assert len(found) == 7 * activity.entity.nunique()
    for row in found.itertuples():
        counts = activity.n[activity.entity == row.entity]
        min_rank = (counts < row.n_ratings).sum() + 1
        max_rank = (counts <= row.n_ratings).sum()
        tolerance = 0.0005 * len(counts) + 1
        assert row.n_keys == len(counts) and min_rank <= max_rank
        assert min_rank - tolerance <= row.p * len(counts) <= max_rank + tolerance


@check
def approx_most_rated(found, data_dir):
    exact = query(
        data_dir,
        """WITH $enriched
           SELECT rating_year, movie_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY rating_year)::BIGINT AS n_year
           FROM enriched WHERE ts IS NOT NULL GROUP BY rating_year, movie_id""",
    ).merge(found, how="left", validate="1:1")
    reported = exact.dropna()
    assert len(reported) == len(found)
    assert exact[exact.n >= 0.005 * exact.n_year].n_estimate.notna().all()
    assert (reported.n >= 0.0025 * reported.n_year).all()
    assert ((reported.n_estimate - reported.n).abs() <= 0.0025 * reported.n_year).all()


@check
def approx_similar_users(found, data_dir):
    pairs = query(data_dir, "SELECT DISTINCT user_id, movie_id FROM ratings")
    pairs = pairs[pairs.groupby("user_id").movie_id.transform("size") >= 20]
    (user_idx, users), (movie_idx, movies) = (
        pd.factorize(pairs[key]) for key in USER_MOVIE_KEYS
    )
    interactions = np.zeros((len(users), len(movies)), dtype=np.float32)
    interactions[user_idx, movie_idx] = 1
    intersection = (interactions @ interactions.T).astype(float)
    jaccard = intersection / (
        intersection.diagonal()[:, None] + intersection.diagonal() - intersection
    )
    np.fill_diagonal(jaccard, 0)
    assert found.user_id.isin(users).all() and found.neighbour_id.isin(users).all()
    reported_idx = users.get_indexer(found.user_id), users.get_indexer(
        found.neighbour_id
    )
    np.testing.assert_allclose(found.jaccard, jaccard[reported_idx])
    assert (found.jaccard > 0).all() and (found.place <= 5).all()
    assert not found.duplicated(["user_id", "neighbour_id"]).any()
    assert_ranked(found, "user_id", "jaccard")
    exact_top_k_sum = np.sort(jaccard, axis=1)[:, -5:].sum()
    assert found.jaccard.sum() >= 0.7 * exact_top_k_sum
    return found.jaccard.sum(), exact_top_k_sum


@check
def movie_factor_neighbours(found, data_dir):
    movies = query(
        data_dir,
        "SELECT movie_id, count(*) AS n FROM ratings WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL",
    )
    assert len(found) == len(movies) * min(10, max(0, len(movies) - 1))
    assert (found.movie_id != found.neighbour_id).all() and (
        found.similarity.abs() <= 1 + 1e-9
    ).all()
    assert_ranked(found, "movie_id", "similarity")
    if movies.n.sum() < 50_000:
        return None
    # Genres are not a model input, but popular movies should share one with their neighbours more often than by chance.
    genres = (
        query(data_dir, "WITH $catalog SELECT * FROM movie_genres")
        .groupby("movie_id")
        .genre.agg(set)
        .to_dict()
    )
    popular = found[found.movie_id.isin(movies.movie_id[movies.n >= 50])]
    assert popular.neighbour_id.isin(movies.movie_id[movies.n <= 2]).mean() <= 0.02

    def genre_overlap_rate(neighbours):
        return np.mean(
            [
                bool(genres.get(a, set()) & genres.get(b, set()))
                for a, b in zip(popular.movie_id, neighbours)
            ]
        )

    overlap_rates = genre_overlap_rate(popular.neighbour_id), genre_overlap_rate(
        popular.neighbour_id.sample(frac=1, random_state=0)
    )
    assert overlap_rates[0] > 1.3 * overlap_rates[1]
    return overlap_rates


@check
def liked_together_rules(found, data_dir):
    likes = query(
        data_dir,
        "SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating BETWEEN 4 AND 5",
    )
    n_users = likes.user_id.nunique()
    support_counts = {}
    itemset_users = {
        (movie,): set(users) for movie, users in likes.groupby("movie_id").user_id
    }
    while itemset_users := {
        itemset: users
        for itemset, users in itemset_users.items()
        if len(users) >= max(10, n_users / 1000)
    }:
        support_counts |= {
            itemset: len(users) for itemset, users in itemset_users.items()
        }
        pairs_by_prefix = (
            itertools.combinations(group, 2)
            for _, group in itertools.groupby(
                itemset_users, lambda itemset: itemset[:-1]
            )
        )
        itemset_users = {
            a + b[-1:]: itemset_users[a] & itemset_users[b]
            for pairs in pairs_by_prefix
            for a, b in pairs
        }
    expected = {}
    for itemset, n in support_counts.items():
        for i, consequent in enumerate(itemset if len(itemset) > 1 else ()):
            antecedent = itemset[:i] + itemset[i + 1 :]
            confidence = n / support_counts[antecedent]
            expected[",".join(map(str, antecedent)), consequent] = (
                n,
                confidence,
                confidence * n_users / support_counts[(consequent,)],
            )
    keys = list(zip(found.liked_ids, found.movie_id, strict=True))
    assert sorted(keys) == sorted(expected)
    np.testing.assert_allclose(
        found.iloc[:, 2:], np.reshape([expected[key] for key in keys], (-1, 3))
    )


def _assert_beats_bias_model(found, data_dir, by):
    validation = query(
        data_dir, "WITH $final_model SELECT * FROM scored WHERE split = 'validation'"
    )
    n_train = query(
        data_dir, "WITH $splits SELECT count(*) AS n FROM splits WHERE split = 'train'"
    ).n[0]
    key_cols = [*USER_MOVIE_KEYS, "rating", "ts"]
    pd.testing.assert_frame_equal(
        *(
            t[key_cols].sort_values(key_cols, ignore_index=True)
            for t in (found, validation)
        )
    )
    assert found.pred.between(0.5, 5).all()
    assert (
        found.groupby([*USER_MOVIE_KEYS, "ts"], dropna=False).pred.nunique() == 1
    ).all()
    if n_train < 5_000:
        return None
    rmse_ratio = rms(found.pred - found.rating) / rms(
        validation.pred - validation.rating
    )
    assert rmse_ratio <= (by if n_train >= 50_000 else 1.1), rmse_ratio
    return rmse_ratio


@check
def factor_model_predictions(found, data_dir):
    return _assert_beats_bias_model(found, data_dir, by=0.98)


@check
def feature_model_predictions(found, data_dir):
    return _assert_beats_bias_model(found, data_dir, by=0.99)


@check
def implicit_recommendations(found, data_dir):
    pairs = query(
        data_dir,
        "SELECT DISTINCT user_id, movie_id, md5(user_id || ':' || movie_id) < '2' AS hidden FROM ratings",
    )
    train = pairs[~pairs.hidden]
    held_out = pairs[pairs.hidden]
    movies_by_popularity = (
        train.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    seen_by_user = train.groupby("user_id").movie_id.agg(set)
    baseline = pd.DataFrame(
        [
            (user, movie)
            for user, seen in seen_by_user.items()
            if len(seen) >= 10
            for movie in [
                candidate
                for candidate in movies_by_popularity[: len(seen) + 10]
                if candidate not in seen
            ][:10]
        ],
        columns=USER_MOVIE_KEYS,
    )
    assert (
        found.groupby("user_id").movie_id.nunique().to_dict()
        == baseline.groupby("user_id").size().to_dict()
    )
    assert (
        len(found) == len(baseline)
        and found.movie_id.isin(movies_by_popularity).all()
        and found.merge(train).empty
    )
    assert_ranked(found, "user_id", "score")
    n_users = baseline.user_id.nunique()
    if n_users < 100:
        return None
    relative_hits = len(found.merge(held_out)) / len(baseline.merge(held_out))
    novelty = 1 - len(found.merge(baseline)) / len(found)
    assert relative_hits >= (0.9 if n_users >= 1000 else 0.5) and novelty >= 0.2, (
        relative_hits,
        novelty,
    )
    return relative_hits, novelty


@check
def liked_probability(found, data_dir):
    rating_events = query(
        data_dir, "WITH $feed SELECT event_id, rating >= 4 AS liked FROM rates"
    )
    history = query(
        data_dir,
        "SELECT rating >= 4 AS liked FROM ratings WHERE rating BETWEEN 0.5 AND 5",
    ).liked
    assert (
        len(found)
        == len(found.merge(rating_events, validate="1:1"))
        == len(rating_events)
    )
    assert found.probability.between(0, 1).all()
    if len(history) < 5_000:
        return None
    auc = (
        found.probability.rank()[found.liked].mean() - (found.liked.sum() + 1) / 2
    ) / (~found.liked).sum()
    brier_ratio = (
        rms(found.probability - found.liked) / rms(history.mean() - found.liked)
    ) ** 2
    assert (
        auc >= 0.6 if len(history) < 50_000 else auc >= 0.68 and brier_ratio <= 0.92
    ), (auc, brier_ratio)
    return auc, brier_ratio


@check
def taste_segments(found, data_dir):
    rated_genres = query(
        data_dir,
        "WITH $catalog SELECT DISTINCT user_id, movie_id, genre FROM ratings NATURAL JOIN movie_genres",
    )
    n_movies = rated_genres.groupby("user_id").movie_id.nunique()
    found = found.set_index("user_id", verify_integrity=True).sort_index()
    assert (
        found.n_movies.to_dict() == n_movies[n_movies >= 10].to_dict()
        and found.segment.between(0, 7).all()
    )
    if len(found) < 100:
        return None
    counts = (
        rated_genres.groupby(["user_id", "genre"])
        .size()
        .unstack(fill_value=0)
        .loc[found.index]
    )
    vectors = counts.div(counts.sum(axis=1), axis=0)
    assert (
        found.segment.groupby([vectors[genre] for genre in vectors]).nunique() == 1
    ).all()
    inertia_ratio = (
        rms(vectors - vectors.groupby(found.segment).transform("mean"))
        / rms(vectors - vectors.mean())
    ) ** 2
    assert inertia_ratio <= 0.55
    return inertia_ratio


@check
def new_movie_ratings(found, data_dir):
    movies = query(
        data_dir,
        """SELECT movie_id, count(rating) AS n, avg(rating) AS mean_rating,
                  n = 0 OR md5(movie_id::VARCHAR) < '2' AS is_new
           FROM movies LEFT JOIN (FROM ratings WHERE rating BETWEEN 0.5 AND 5) USING (movie_id) GROUP BY movie_id""",
    )
    tables = (found.drop(columns="pred"), movies[movies.is_new].drop(columns="is_new"))
    pd.testing.assert_frame_equal(
        *(table.sort_values("movie_id", ignore_index=True) for table in tables)
    )
    assert found.pred.between(0.5, 5).all()
    rated = found[found.n >= 10]
    if len(rated) < 100:
        return None
    rmse_ratio = rms(rated.pred - rated.mean_rating) / rms(
        movies.mean_rating[~movies.is_new].mean() - rated.mean_rating
    )
    assert rmse_ratio <= 0.97
    return rmse_ratio


@check
def stream_factor_updates(found, data_dir):
    ratings = query(
        data_dir,
        """WITH $feed SELECT user_id, movie_id, rating, true AS in_feed FROM rates
           UNION ALL SELECT user_id, movie_id, rating, false FROM ratings WHERE rating BETWEEN 0.5 AND 5""",
    )
    assert found.notna().all(axis=None)
    tables = {
        name: found[found.entity == name].set_index("entity_id").sort_index()
        for name in ("user", "movie")
    }
    for name, table in tables.items():
        min_counts, max_counts = (
            df.groupby(f"{name}_id").size()
            for df in (ratings.drop_duplicates(USER_MOVIE_KEYS), ratings)
        )
        assert (
            table.index.tolist() == min_counts.index.tolist()
            and table.n.between(min_counts, max_counts).all()
        )
    feed = ratings[ratings.in_feed]
    mu = ratings.rating[~ratings.in_feed].mean()
    if feed.empty:
        return None
    user_params, movie_params = (
        table.loc[feed[f"{name}_id"], "bias":].to_numpy()
        for name, table in tables.items()
    )
    predicted_offset = (
        user_params[:, 0]
        + movie_params[:, 0]
        + (user_params[:, 1:] * movie_params[:, 1:]).sum(axis=1)
    )
    assert rms(feed.rating - mu - predicted_offset) <= rms(feed.rating - mu) + 1e-6
    return rms(feed.rating - mu - predicted_offset)
