import numpy as np
import pytest
from skein.plans import ratings as RP
from tests.oracle import assert_same_rows, duck

CASES = [
    (RP.ratings_parse, RP.RATINGS_PARSE_SQL),
    (RP.ratings_summary, RP.RATINGS_SUMMARY_SQL),
    (RP.mean_rating_baseline_mse, RP.MEAN_RATING_BASELINE_MSE_SQL),
    (RP.als_candidate_pairs, RP.ALS_CANDIDATE_PAIRS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, which):
    root = f"{data_root}/{which}"
    assert_same_rows(fn(spark, root), duck(root, sql))


def test_approx_summary_within_two_percent(spark, sf001):
    exact = RP.ratings_summary(spark, sf001).first()
    est = RP.ratings_summary_approx(spark, sf001).first()
    assert est["n_ratings"] == exact["n_ratings"]
    assert abs(est["n_users_est"] - exact["n_users"]) <= 0.02 * exact["n_users"]
    assert abs(est["n_movies_est"] - exact["n_movies"]) <= 0.02 * exact["n_movies"]


@pytest.fixture(scope="module")
def trained(spark, sf001):
    model, clean = RP.trained_model(spark, sf001)
    return model, clean


def test_holdout_scores_unseen_ratings(spark, sf001, tmp_path):
    errors = RP.recommender_holdout(spark, sf001, str(tmp_path / "holdout"))
    assert_same_rows(errors.drop("rank50_mse", "rank10_mse"), duck(sf001, RP.HOLDOUT_MEAN_ERROR_SQL))
    row = errors.first()
    for c in ("rank50_mse", "rank10_mse"):
        assert row["movie_mean_mse"] / 4 <= row[c] <= 3 * row["movie_mean_mse"]
    assert spark.read.parquet(str(tmp_path / "holdout" / "quarantine")).count() == RP.rating_quarantine(spark, sf001).count()
