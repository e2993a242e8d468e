import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest

from halfstar.errors import DataCheckError
from halfstar.operators import selection, split
from halfstar.operators.split import (
    StratifiedSampler,
    repair_holdout,
    train_validation_test_split,
    stratified_split,
)
from tests.support import rows, count_scanned_rows

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
KEYS_SCHEMA = "user_id bigint, movie_id bigint, years_to_rating int"


def reference_stratified_sample(
    records: list[tuple], fraction: str, seed: int, stage: int = 1
) -> Counter:
    breaks = sorted(
        set(np.quantile([record[2] for record in records], [0, 0.25, 0.5, 0.75, 1]))
    )[1:-1]
    strata = defaultdict(list)
    for user, movie, rating, ts in records:
        hash_input = ":".join(
            str(part) for part in (seed, stage, user, movie, ts) if part is not None
        )
        stratum = int(sum(edge < rating for edge in breaks))
        strata[stratum].append(
            (
                hashlib.md5(hash_input.encode()).hexdigest(),
                rating,
                (user, movie, rating, ts),
            )
        )
    return Counter(
        (*record, stratum, rank < math.ceil(len(members) * Fraction(fraction)))
        for stratum, members in strata.items()
        for rank, (_, _, record) in enumerate(sorted(members))
    )


RNG = random.Random(3)
POPULATIONS = {
    "half stars": [
        (i % 37, i % 11, RNG.randint(1, 10) / 2, i if i % 9 else None)
        for i in range(400)
    ],
    "breaks between the stars": [
        (i, 1, [1, 1.2, 2, 3, 3.2, 3.5, 4, 4.2, 4.5, 5, 5, 5][i % 12], i)
        for i in range(96)
    ],
    "continuous": [(i, 1, RNG.uniform(0.5, 5), i) for i in range(400)],
    "thirty of one rating": [(i, 1, 4.0, i) for i in range(30)],
    "copies only": [(1, 1, 4.0, 5)] * 95,
    "one hash, many ratings": [(1, 1, 0.5 + i % 40 / 10, None) for i in range(130)],
    "one row": [(1, 1, 4.0, 5)],
}


@pytest.mark.parametrize("name", POPULATIONS)
def test_stratified_split_matches_sort_based_reference(table, name):
    split_df = stratified_split(table(RATINGS_SCHEMA, POPULATIONS[name]).repartition(3))
    assert Counter(rows(split_df)) == reference_stratified_sample(
        POPULATIONS[name], "0.1", seed=1
    )


def test_stratified_split_refines_coarse_histogram_bins(table, monkeypatch):
    monkeypatch.setattr(selection, "BINS", 4)
    split_df = stratified_split(table(RATINGS_SCHEMA, POPULATIONS["half stars"]))
    assert Counter(rows(split_df)) == reference_stratified_sample(
        POPULATIONS["half stars"], "0.1", seed=1
    )


def test_seed_and_fraction_are_honoured(table):
    split_df = stratified_split(
        table(RATINGS_SCHEMA, POPULATIONS["half stars"]),
        0.35,
        StratifiedSampler(seed=9),
    )
    assert Counter(rows(split_df)) == reference_stratified_sample(
        POPULATIONS["half stars"], "0.35", seed=9
    )


def test_null_target_is_rejected(table):
    with pytest.raises(DataCheckError):
        stratified_split(table(RATINGS_SCHEMA, [(1, 1, 4.0, 1), (2, 1, None, 1)]))


def test_quantiles_are_exact_with_wrong_range_hint_and_multiple_passes(
    table, monkeypatch
):
    monkeypatch.setattr(selection, "BINS", 16)
    values = [random.Random(i).lognormvariate(0, 2) for i in range(500)] + [1.0] * 250
    probabilities = [0, 0.1, 0.5, 0.9, 1]
    n_rows, actual = selection.quantiles(
        table("x double", [(x,) for x in values]), "x", probabilities, near=(-9.0, -8.0)
    )
    assert n_rows == 750 and actual == pytest.approx(
        np.quantile(values, probabilities), rel=1e-12
    )


def test_holdout_rows_with_any_unseen_key_return_to_train(table):
    train = [(1, 10, 0), (2, 20, 5), (2, 30, None)]
    retained = [(1, 20, 0), (1, 30, None)]
    returned = [
        (1, 40, 5, True, False, False),
        (2, 10, -1, False, False, True),
        (3, 10, 0, False, True, False),
        (3, 10, 0, False, True, False),
    ]
    sampled = retained + [row[:3] for row in returned]
    flagged_df = table(
        f"{KEYS_SCHEMA}, drawn boolean",
        [(*row, False) for row in train] + [(*row, True) for row in sampled],
    )
    holdout = repair_holdout(flagged_df, "drawn")
    assert (
        rows(holdout.kept.drop("drawn")) == retained
        and rows(holdout.returned.drop("drawn")) == returned
    )
    assert Counter(rows(holdout.rest.drop("drawn"))) == Counter(train + sampled[2:])
    assert (holdout.n_kept, holdout.n_returned) == (2, 4)


def test_null_key_missing_from_train_counts_as_unseen(table):
    holdout = repair_holdout(
        table(f"{KEYS_SCHEMA}, drawn boolean", [(1, 1, 3, False), (1, 1, None, True)]),
        "drawn",
    )
    assert rows(holdout.returned) == [(1, 1, None, True, False, False, True)]


def test_key_columns_of_different_types_are_checked_independently(table):
    flagged_df = table(
        "a bigint, b string, drawn boolean",
        [(1, "2", False), (2, "1", True), (1, "2", True)],
    )
    holdout = repair_holdout(flagged_df, "drawn", {"new_a": "a", "new_b": "b"})
    assert (
        rows(holdout.returned) == [(2, "1", True, True, True)] and holdout.n_kept == 1
    )


def test_coverage_check_error_names_missing_key(table, monkeypatch):
    monkeypatch.setattr(
        split,
        "_with_marks",
        lambda sampled_df, *_: sampled_df.selectExpr("*", "0 AS _marks"),
    )
    with pytest.raises(
        DataCheckError, match="unseen user_id: found 0 rows, expected 1"
    ):
        repair_holdout(
            table(
                f"{KEYS_SCHEMA}, drawn boolean",
                [(1, 1, None, False), (2, 1, None, True)],
            ),
            "drawn",
        )


def reference_split(records: list[tuple]) -> Counter:
    labelled = Counter()
    for stage, name in enumerate(["validation", "test"], start=1):
        flagged = list(reference_stratified_sample(records, "0.1", 1, stage).elements())
        train_keys = [{row[key] for row in flagged if not row[-1]} for key in (0, 1)]
        holdout = Counter(
            row[:4]
            for row in flagged
            if row[-1] and row[0] in train_keys[0] and row[1] in train_keys[1]
        )
        labelled.update((*row, name) for row in holdout.elements())
        records = list((Counter(records) - holdout).elements())
    return labelled + Counter((*row, "train") for row in records)


@pytest.mark.parametrize("is_foreseen", [True, False])
def test_second_repair_checks_only_at_risk_keys_unless_sample_exceeds_estimated_cutoff(
    table, monkeypatch, no_broadcasts, is_foreseen
):
    rng = random.Random(5)
    at_risk_counts = []
    uncovered_values = split._uncovered_values
    records = [
        (rng.randrange(2500), int(rng.paretovariate(0.6)), rng.randint(1, 5), i)
        for i in range(6000)
    ]

    def uncovered_values_spy(df, *args):
        at_risk_counts.append(df.where("_at_risk != 0").count())
        return uncovered_values(df, *args)

    monkeypatch.setattr(split, "_uncovered_values", uncovered_values_spy)
    if not is_foreseen:
        monkeypatch.setattr(split, "_REACH_RESERVE", 0.3)
    splits = train_validation_test_split(
        table(RATINGS_SCHEMA, records),
        keys={"new_user": "user_id", "new_movie": "movie_id"},
    )
    assert Counter(rows(splits.labelled())) == reference_split(records)
    assert at_risk_counts[0] == 6000 and (at_risk_counts[1] < 600) == is_foreseen


@pytest.mark.parametrize("name", ["half stars", "continuous", "one hash, many ratings"])
@pytest.mark.parametrize("about_rows", [1, 10**12])
def test_wrong_row_count_estimate_does_not_change_split(table, name, about_rows):
    records = POPULATIONS[name]
    keys = {"new_user": "user_id", "new_movie": "movie_id"}
    splits = train_validation_test_split(
        table(RATINGS_SCHEMA, records), keys=keys, about_rows=about_rows
    )
    assert Counter(rows(splits.labelled())) == reference_split(records)


def test_only_candidate_hashes_are_stored_and_second_sample_counts_only_candidate_rows(
    spark,
):
    ratings_df = spark.range(200_000).selectExpr("id % 999", "1L", "id % 5 + 1D", "id")
    ratings_df = ratings_df.toDF("user_id", "movie_id", "rating", "ts")
    with mock.patch.object(
        selection.JointHistogram, "of", wraps=selection.JointHistogram.of
    ) as histogram_spy:
        splits = train_validation_test_split(
            ratings_df, keys={"new_user": "user_id"}, about_rows=200_000
        )
    first_df, second_df = (call.args[0] for call in histogram_spy.call_args_list)
    assert splits.sizes == {"train": 162_000, "test": 18_000, "validation": 20_000}
    assert (
        first_df.where("_ticket1 IS NOT NULL").count() < 23_000
        and second_df.count() < 42_000
    )
    assert count_scanned_rows(splits.train) < 222_000
