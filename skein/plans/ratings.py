"""Movie recommendation: validated ratings, the reference factor model
(rank 50, 10 rounds, regularisation 0.01, seed 42), recommendations, error
yardsticks and cross-validated regularisation.

Input tables: ``ratings`` (user_id, movie_id, rating, rated_at) and
``movies`` (the catalogue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import recommend as R
from skein.operators.activity import active_users, add_active_days
from skein.session import scratch_path
from skein.sources.files import reported
from skein.sources.storage import written
from skein.sources.tables import load_table

RANK, ITERATIONS, REG, SEED = 50, 10, 0.01, 42
CHOSEN_USERS = (1, 1001, 10001)
TOP = 10
REG_GRID = (50.0, 10.0, 0.01)


def raw_ratings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "ratings").select("user_id", "movie_id", "rating", "rated_at")


def movies(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "movies").select("movie_id")


def _valid_rating() -> F.Column:
    return F.col("rating").isNotNull() & F.col("rating").between(0.5, 5.0)


def rating_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a missing or out-of-range rating, or an unknown movie."""
    raw = raw_ratings(spark, root)
    known = raw.join(movies(spark, root), "movie_id", "left_semi")
    unknown = raw.join(movies(spark, root), "movie_id", "left_anti").withColumn("reason", F.lit("unknown movie"))
    bad = known.where(~_valid_rating()).withColumn("reason", F.lit("rating missing or out of range"))
    return bad.unionByName(unknown)


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One latest valid rating per (user, movie); equal times go to the larger rating."""
    valid = raw_ratings(spark, root).where(_valid_rating()).join(movies(spark, root), "movie_id", "left_semi")
    latest = valid.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("l"))
    return latest.select("user_id", "movie_id", F.col("l.rating").alias("rating"), F.col("l.rated_at").alias("rated_at"))


def ratings_parse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The clean ratings, written to ``out_dir``/clean_ratings; unusable ones go
    to ``out_dir``/quarantine."""
    base = out_dir or scratch_path(spark, "ratings")
    rating_quarantine(spark, root).write.parquet(f"{base}/quarantine")
    return written(clean_ratings(spark, root), f"{base}/clean_ratings")


def ratings_summary(spark: SparkSession, root: str) -> DataFrame:
    return raw_ratings(spark, root).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"))


def ratings_summary_approx(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    return raw_ratings(spark, root).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
        F.approx_count_distinct("movie_id", rsd).alias("n_movies_est"))


def trained_model(spark: SparkSession, root: str, out_dir: str | None = None):
    """The factor model and the stored clean ratings that it was trained on."""
    clean = ratings_parse(spark, root, out_dir)
    return R.train_als(clean, RANK, ITERATIONS, REG, SEED), clean


def als_train_factors(spark: SparkSession, root: str) -> DataFrame:
    model, _ = trained_model(spark, root)
    return R.factors(model)


def als_score_pairs(spark: SparkSession, root: str) -> DataFrame:
    model, _ = trained_model(spark, root)
    pairs = raw_ratings(spark, root).select("user_id", "movie_id").distinct()
    return R.score_pairs(model, pairs)


def als_candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each chosen user with every movie of the clean ratings (an explode of the
    fixed user list per movie, not a join)."""
    movies_rated = clean_ratings(spark, root).select("movie_id").distinct()
    users = F.array(*[F.lit(u).cast("bigint") for u in CHOSEN_USERS])
    return movies_rated.select(F.explode(users).alias("user_id"), "movie_id")


def _chosen_top10(model, clean: DataFrame, base: str) -> DataFrame:
    users = clean.select("user_id").where(F.col("user_id").isin(list(CHOSEN_USERS))).distinct()
    return reported(R.recommend_for_users(model, users, TOP), f"{base}/top10")


def movie_recommend_top10(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ten best-scored movies of the chosen users, also written as text to
    ``out_dir``/top10 beside the clean and the unusable ratings."""
    base = out_dir or scratch_path(spark, "recommendations")
    return _chosen_top10(*trained_model(spark, root, base), base)


def recommend_all_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ten best-scored movies of every user, written to ``out_dir``/recommendations."""
    base = out_dir or scratch_path(spark, "recommendations")
    model, _ = trained_model(spark, root, base)
    return written(R.recommend_all(model, TOP), f"{base}/recommendations")


def similar_movies_top10(spark: SparkSession, root: str) -> DataFrame:
    """For every movie, the ten that the same users rate most alike."""
    return R.similar_items(clean_ratings(spark, root), TOP)


def active_raters_by_day(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Users who rated per day, per 7 and per 30 days, whatever they rated.  Adds
    the ratings to ``store``, by default a new one, and counts all that it holds."""
    store = store or scratch_path(spark, "active-raters")
    add_active_days(raw_ratings(spark, root), store)
    return active_users(spark, store)


def mean_rating_baseline_mse(spark: SparkSession, root: str) -> DataFrame:
    return R.item_mean_error(clean_ratings(spark, root))


def als_training_mse(spark: SparkSession, root: str) -> DataFrame:
    model, clean = trained_model(spark, root)
    return R.mean_squared_error(R.score_ratings(model, clean))


def als_cross_validate(spark: SparkSession, root: str) -> DataFrame:
    _, table = R.cross_validate(clean_ratings(spark, root), REG_GRID, folds=2, parallelism=2, seed=SEED)
    return table.orderBy(F.col("reg").desc())


def als_predict_training(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The tuning job: cross-validate the grid, refit the best regularisation on
    all clean ratings and score each of them.  Writes clean and unusable
    ratings, the grid's errors and the predictions under ``out_dir``."""
    base = out_dir or scratch_path(spark, "tuning")
    clean = ratings_parse(spark, root, base)
    model, table = R.cross_validate(clean, REG_GRID, folds=2, parallelism=2, seed=SEED)
    table.write.parquet(f"{base}/grid")
    scored = R.score_ratings(model, clean.select("user_id", "movie_id", "rating"))
    return written(scored, f"{base}/predictions")


def split_latest(clean: DataFrame) -> DataFrame:
    """The clean ratings with ``held_out``: true for the latest rating (ties:
    the larger movie) of every user with two or more."""
    latest = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("rated_at", "movie_id")).alias("latest"))
    held_out = (F.col("n") > 1) & (F.col("movie_id") == F.col("latest.movie_id"))
    return clean.join(latest, "user_id").select(*clean.columns, held_out.alias("held_out"))


def recommender_holdout(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Errors of two factor models and of each movie's mean on ratings that
    none of them has seen.

    Writes the rejected ratings and the split to ``out_dir``, by default a new
    folder in the checkpoint folder.  A held-out rating is scored if its movie
    has a training rating; then its user has one too, so every prediction
    exists."""
    base = out_dir or scratch_path(spark, "holdout")
    rating_quarantine(spark, root).write.parquet(f"{base}/quarantine")
    split_latest(clean_ratings(spark, root)).write.parquet(f"{base}/split")
    split = spark.read.parquet(f"{base}/split")
    training = split.where(~F.col("held_out"))

    means = training.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    scored = split.where("held_out").select("user_id", "movie_id", "rating").join(means, "movie_id")
    for rank in (RANK, 10):
        model = R.train_als(training, rank, ITERATIONS, REG, SEED)
        scored = R.score_ratings(model, scored).withColumnRenamed("prediction", f"rank{rank}")
    error = lambda c: F.avg(F.pow(F.col("rating") - F.col(c), 2)).alias(f"{c}_mse")
    sizes = split.agg(F.count_if(~F.col("held_out")).alias("training"), F.count_if("held_out").alias("heldout")).first()
    return scored.agg(
        F.lit(sizes["training"]).cast("bigint").alias("training_ratings"),
        F.lit(sizes["heldout"]).cast("bigint").alias("heldout_ratings"),
        F.count(F.lit(1)).alias("scored_ratings"), error("movie_mean"), error(f"rank{RANK}"), error("rank10"))


def run_recommendations(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The recommendation job: validate, count, train once and write the top
    tens of the chosen users and of all users."""
    ratings_summary(spark, root).write.parquet(f"{out_dir}/summary")
    model, clean = trained_model(spark, root, out_dir)
    written(R.recommend_all(model, TOP), f"{out_dir}/recommendations")
    return _chosen_top10(model, clean, out_dir)


# ---- reference SQL (DuckDB) over the stored tables -------------------------

RATINGS_PARSE_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 AND movie_id IN (SELECT movie_id FROM movies)
GROUP BY user_id, movie_id"""

RATINGS_SUMMARY_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM ratings"""

MEAN_RATING_BASELINE_MSE_SQL = "WITH clean AS (" + RATINGS_PARSE_SQL + """)
SELECT count(*) AS n, avg(power(rating - m, 2)) AS mse
FROM clean JOIN (SELECT movie_id, avg(rating) AS m FROM clean GROUP BY movie_id) USING (movie_id)"""

SIMILAR_MOVIES_TOP10_SQL = "WITH clean AS (" + RATINGS_PARSE_SQL + """),
distances AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM clean),
lengths AS (SELECT movie_id, sqrt(sum(x * x)) AS length FROM distances GROUP BY movie_id HAVING sqrt(sum(x * x)) > 0),
scaled AS (SELECT user_id, movie_id, x / length AS x FROM distances JOIN lengths USING (movie_id)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, round(sum(a.x * b.x), 6) AS similarity, count(*) AS common_users
    FROM scaled a JOIN scaled b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INT) AS rank,
    similar_movie_id, similarity, common_users
FROM pairs WHERE similarity > 0 QUALIFY rank <= 10"""

ALS_CANDIDATE_PAIRS_SQL = "WITH clean AS (" + RATINGS_PARSE_SQL + """)
SELECT CAST(u AS BIGINT) AS user_id, movie_id FROM (SELECT DISTINCT movie_id FROM clean), (VALUES (1), (1001), (10001)) t(u)"""

RATING_QUARANTINE_SQL = """
SELECT movie_id, user_id, rating, rated_at,
       CASE WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown movie'
            ELSE 'rating missing or out of range' END AS reason
FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) OR rating IS NULL OR rating NOT BETWEEN 0.5 AND 5.0"""

HOLDOUT_MEAN_ERROR_SQL = "WITH clean AS (" + RATINGS_PARSE_SQL + """),
split AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) > 1
            AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) = 1 AS held_out
  FROM clean
), means AS (SELECT movie_id, avg(rating) AS m FROM split WHERE NOT held_out GROUP BY movie_id)
SELECT (SELECT count(*) FROM split WHERE NOT held_out) AS training_ratings,
       (SELECT count(*) FROM split WHERE held_out) AS heldout_ratings,
       count(*) AS scored_ratings, avg(power(rating - m, 2)) AS movie_mean_mse
FROM split JOIN means USING (movie_id) WHERE held_out"""

ACTIVE_RATERS_BY_DAY_SQL = """
WITH pairs AS (SELECT DISTINCT CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE) AS day, user_id FROM ratings),
spans AS (
  SELECT d.day, p.user_id, d.day - p.day AS age
  FROM (SELECT DISTINCT day FROM pairs) d JOIN pairs p ON p.day BETWEEN d.day - 29 AND d.day
)
SELECT day, count(DISTINCT user_id) FILTER (age = 0) AS users_1d, count(DISTINCT user_id) FILTER (age < 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM spans GROUP BY day"""
