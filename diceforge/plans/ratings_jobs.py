"""Jobs over an exported ratings table (``rating_export``): cells, shape, summaries, splits.

Every job takes a Spark session and the folder holding the tables, and
returns a DataFrame.  Each ``*_SQL`` constant states the same result in
DuckDB SQL over the raw tables and is used to test the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.functions.hashing import u01_sql
from diceforge.operators import bias, metrics, ratings, splits
from diceforge.session import scalar, scratch_path
from diceforge.sources import ratings_file, tables

CELLS_CTE = "cells AS (SELECT DISTINCT user_id, system_id AS item_id, ratings AS rating FROM rating_export WHERE ratings <> 0)"


def load_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.utility_matrix(tables.rating_export(spark, folder))


def shape_of(spark: SparkSession, folder: str) -> tuple[int, int]:
    row = ratings.matrix_shape(tables.rating_export(spark, folder)).first()
    return int(row["m"]), int(row["n"])


def utility_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_cells(spark, folder)


UTILITY_MATRIX_SQL = f"WITH {CELLS_CTE} SELECT user_id, item_id, rating FROM cells"


def matrix_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.matrix_shape(tables.rating_export(spark, folder))


MATRIX_SHAPE_SQL = "SELECT (max(user_id) + 1)::BIGINT AS m, (max(system_id) + 1)::BIGINT AS n FROM rating_export"


def user_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_activity(load_cells(spark, folder))


USER_ACTIVITY_SQL = f"""WITH {CELLS_CTE}
SELECT user_id, count(DISTINCT item_id)::BIGINT AS systems, sum(rating)::BIGINT AS total FROM cells GROUP BY user_id"""


def distinct_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.distinct_users(tables.rating_export(spark, folder))


DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM rating_export"


def most_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.most_active_users(load_cells(spark, folder))


MOST_ACTIVE_USERS_SQL = f"""WITH {CELLS_CTE},
act AS (SELECT user_id, count(DISTINCT item_id)::BIGINT AS systems FROM cells GROUP BY user_id)
SELECT user_id, systems FROM act WHERE systems = (SELECT max(systems) FROM act)"""


def normalize_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.normalize_ratings(load_cells(spark, folder))


NORMALIZE_RATINGS_SQL = f"""WITH {CELLS_CTE}
SELECT user_id, item_id, rating,
       rating / sum(rating) OVER (PARTITION BY user_id) AS share,
       rating / max(rating) OVER (PARTITION BY user_id) AS scaled,
       ln(1 + rating) AS log_rating
FROM cells"""


def rating_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_pairs(load_cells(spark, folder))


RATING_PAIRS_SQL = f"WITH {CELLS_CTE} SELECT user_id::INTEGER AS user_id, item_id::INTEGER AS item_id, rating::FLOAT AS rating FROM cells"


def preview_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.preview(load_cells(spark, folder), 9).select("pos", "user_id", "item_id", "rating")


PREVIEW_ROWS_SQL = f"""WITH {CELLS_CTE}
SELECT (row_number() OVER (ORDER BY user_id, item_id))::INTEGER AS pos, user_id, item_id, rating
FROM cells ORDER BY user_id, item_id LIMIT 9"""


def global_mean_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return bias.global_mean(load_cells(spark, folder))


GLOBAL_MEAN_RATING_SQL = f"WITH {CELLS_CTE} SELECT avg(rating::DOUBLE) AS mu, count(*)::BIGINT AS cells FROM cells"


def _mean_scored(spark: SparkSession, folder: str) -> DataFrame:
    cells = load_cells(spark, folder).persist()
    mu = scalar(bias.global_mean(cells).select("mu"))
    return cells.withColumn("prediction", F.lit(mu).cast("double"))


def prediction_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rmse(_mean_scored(spark, folder))


PREDICTION_RMSE_SQL = f"""WITH {CELLS_CTE}, mu AS (SELECT avg(rating::DOUBLE) AS mu FROM cells)
SELECT count(*)::BIGINT AS n, sqrt(avg((rating - mu) * (rating - mu))) AS rmse FROM cells, mu"""


def max_abs_error_job(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.max_abs_error(_mean_scored(spark, folder))


MAX_ABS_ERROR_SQL = f"""WITH {CELLS_CTE}, mu AS (SELECT avg(rating::DOUBLE) AS mu FROM cells)
SELECT coalesce(max(abs(rating - mu)), 0.0) AS max_error FROM cells, mu"""


def rating_biases_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = load_cells(spark, folder).persist()
    m, n = shape_of(spark, folder)
    mu = scalar(bias.global_mean(cells).select("mu"))
    return bias.biases(cells, mu, m, n)


RATING_BIASES_SQL = f"""WITH {CELLS_CTE},
mu AS (SELECT avg(rating::DOUBLE) AS mu FROM cells),
shape AS (SELECT max(user_id) + 1 AS m, max(system_id) + 1 AS n FROM rating_export)
SELECT 'user' AS side, user_id AS id, sum(rating - mu) / any_value(n) AS bias FROM cells, mu, shape GROUP BY user_id
UNION ALL
SELECT 'item' AS side, item_id AS id, sum(rating - mu) / any_value(m) AS bias FROM cells, mu, shape GROUP BY item_id"""


def weighted_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return splits.weighted_split(load_cells(spark, folder), (6, 2, 2), seed=5)


WEIGHTED_SPLIT_SQL = f"""WITH {CELLS_CTE}
SELECT user_id, item_id, rating,
  CASE WHEN {u01_sql(5, 'user_id', 'item_id')} < 0.6 THEN 'train'
       WHEN {u01_sql(5, 'user_id', 'item_id')} < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM cells"""


def user_holdout_split_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = load_cells(spark, folder).persist()
    return splits.user_holdout(cells, 0.8, seed=0).select("user_id", "item_id", "rating", "split")


USER_HOLDOUT_SPLIT_SQL = f"""WITH {CELLS_CTE},
u AS (SELECT user_id, row_number() OVER (ORDER BY {u01_sql(0, 'user_id')}, user_id) AS rn,
             count(*) OVER () AS total FROM (SELECT DISTINCT user_id FROM cells))
SELECT c.user_id, c.item_id, c.rating, CASE WHEN u.rn <= floor(0.8 * u.total) THEN 'train' ELSE 'holdout' END AS split
FROM cells c JOIN u ON c.user_id = u.user_id"""


def entry_split(spark: SparkSession, folder: str, fraction: float = 0.8, seed: int = 0) -> DataFrame:
    cells = load_cells(spark, folder).persist()
    return splits.entry_holdout(cells, fraction, seed)


def entry_holdout_split_job(spark: SparkSession, folder: str) -> DataFrame:
    m, n = shape_of(spark, folder)
    return entry_split(spark, folder).select(
        "user_id", "item_id", "rating", "split", F.lit(m).cast("long").alias("m"), F.lit(n).cast("long").alias("n")
    )


ENTRY_SPLIT_CTE = f"""{CELLS_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY {u01_sql(0, 'user_id', 'item_id')}, user_id, item_id) AS rn,
                  count(*) OVER () AS total FROM cells),
split AS (SELECT user_id, item_id, rating,
                 CASE WHEN rn <= floor(0.8 * total) THEN 'train' ELSE 'holdout' END AS split FROM ranked)"""

ENTRY_HOLDOUT_SPLIT_SQL = f"""WITH {ENTRY_SPLIT_CTE}
SELECT user_id, item_id, rating, split,
       (SELECT max(user_id) + 1 FROM rating_export)::BIGINT AS m, (SELECT max(system_id) + 1 FROM rating_export)::BIGINT AS n
FROM split"""


def subtract_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    full = load_cells(spark, folder)
    train = entry_split(spark, folder).where(F.col("split") == "train")
    return ratings.subtract_entries(full, train)


SUBTRACT_ENTRIES_SQL = f"""WITH {ENTRY_SPLIT_CTE}
SELECT c.user_id, c.item_id, c.rating FROM cells c
ANTI JOIN (SELECT user_id, item_id FROM split WHERE split = 'train') t ON c.user_id = t.user_id AND c.item_id = t.item_id"""


def holdout_cell_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each held-out cell's value in the full and in the training matrix; a training value above 0 is a leak."""
    split = entry_split(spark, folder).persist()
    key = ["user_id", "item_id"]
    train = split.where(F.col("split") == "train").select(*key, F.col("rating").alias("train_rating"))
    held = split.where(F.col("split") == "holdout").select(*key, F.col("rating").alias("full_rating"))
    return held.join(train, key, "left").fillna(0, ["train_rating"])


HOLDOUT_CELL_VALUES_SQL = f"""WITH {ENTRY_SPLIT_CTE}
SELECT user_id, item_id, rating AS full_rating, 0::BIGINT AS train_rating FROM split WHERE split = 'holdout'"""


def baseline_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    m, n = shape_of(spark, folder)
    split = entry_split(spark, folder).persist()
    train = split.where(F.col("split") == "train")
    mu = scalar(bias.global_mean(train).select("mu"))
    user_bias, item_bias = bias.bias_tables(train, mu, m, n)
    holdout = split.where(F.col("split") == "holdout").select("user_id", "item_id", "rating")
    return bias.baseline_predict(holdout, mu, user_bias, item_bias).select("user_id", "item_id", "rating", "prediction")


BASELINE_PREDICT_SQL = f"""WITH {ENTRY_SPLIT_CTE},
train AS (SELECT * FROM split WHERE split = 'train'),
mu AS (SELECT avg(rating::DOUBLE) AS mu FROM train),
shape AS (SELECT max(user_id) + 1 AS m, max(system_id) + 1 AS n FROM rating_export),
bu AS (SELECT user_id, sum(rating - mu) / any_value(n) AS b FROM train, mu, shape GROUP BY user_id),
bi AS (SELECT item_id, sum(rating - mu) / any_value(m) AS b FROM train, mu, shape GROUP BY item_id)
SELECT h.user_id, h.item_id, h.rating, mu.mu + coalesce(bu.b, 0) + coalesce(bi.b, 0) AS prediction
FROM split h CROSS JOIN mu LEFT JOIN bu ON h.user_id = bu.user_id LEFT JOIN bi ON h.item_id = bi.item_id
WHERE h.split = 'holdout'"""


def write_ratings_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exported ratings as the pipe-separated text file; return its lines."""
    path = f"{scratch_path(spark, 'ratings-csv')}/ratings"
    export = tables.rating_export(spark, folder)
    ratings_file.write_ratings_csv(export, path, user_col="user_id", item_col="system_id", rating_col="ratings")
    return ratings_file.read_rating_lines(spark, path)


WRITE_RATINGS_CSV_SQL = "SELECT DISTINCT concat_ws('|', user_id, system_id, ratings) AS line FROM rating_export"
