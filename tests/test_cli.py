import pytest

from halfstar.cli import main


def test_runs_study_from_plain_text_files(spark, tmp_path, capsys):
    lines = [
        f"{user}::{movie}::{1 + (user + movie) % 5}::1600000000"
        for user in range(12)
        for movie in range(9)
    ]
    (tmp_path / "ratings.dat").write_text("\n".join([*lines, "not a rating"]))
    (tmp_path / "movies.dat").write_text(
        "\n".join(f"{movie}::Movie (1999)::Drama" for movie in range(9))
    )
    arguments = [
        "run_study",
        str(tmp_path),
        str(tmp_path / "out"),
        "--lam",
        "3",
        "--seed",
        "2",
    ]
    main([*arguments, "--save-result", str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result")).first()
    assert (
        result.n_lines,
        result.n_rejected,
        result.n_train + result.n_test + result.n_validation,
    ) == (109, 1, 108)
    assert "meets_target" in capsys.readouterr().out

    with pytest.raises(ValueError, match="other settings"):
        main([*arguments, "--lam", "4"])


def test_publishing_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        main(["fit_bias_model", "anywhere"])
    assert "--output" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [([], "validation_rmse"), (["three_way_split"], "--seed")],
)
def test_help_lists_jobs_and_their_options(capsys, arguments, expected):
    with pytest.raises(SystemExit):
        main([*arguments, "--help"])
    assert expected in capsys.readouterr().out
