"""Ratings file round trip, model comparison, sampled similarity and model choice."""

import glob
import math

from table_checks import assert_same_rows, duck
from diceforge.functions.hashing import u01_sql
from diceforge.operators import item_cf, ratings
from diceforge.plans import evaluation_jobs
from diceforge.plans.ratings_jobs import CELLS_CTE, load_cells, shape_of
from diceforge.session import scratch_path
from diceforge.sources import ratings_file, tables


def test_ratings_file_round_trip_with_crlf_and_rejects(spark, sf_tiny):
    path = f"{scratch_path(spark, 't-csv')}/ratings"
    export = tables.rating_export(spark, sf_tiny)
    ratings_file.write_ratings_csv(export, path, user_col="user_id", item_col="system_id", rating_col="ratings")
    raw = b"".join(open(f, "rb").read() for f in glob.glob(f"{path}/part-*"))
    lines = raw.split(b"\r\n")
    assert lines[-1] == b"" and all(b"\n" not in line and b"\r" not in line for line in lines)
    # Made-up malformed lines appended to the file for the reader to reject.
    bad = ["1|2", "a|2|3", "", "1|2|3|4", "5|6|99999999999999999999"]
    spark.createDataFrame([(x,) for x in bad], "value string").coalesce(1).write.mode("append").option("lineSep", "\r\n").text(path)
    rows, rejected = ratings_file.read_ratings_csv(spark, path)
    expected = duck(sf_tiny, "SELECT DISTINCT user_id, system_id AS item_id, ratings AS rating FROM rating_export")
    assert_same_rows(rows.toPandas(), expected)
    assert rejected.count() == len(bad)
    assert set(r["reason"] for r in rejected.collect()) >= {"empty line", "wrong field count", "non-integer field"}


def test_compare_models_scores_the_same_pairs(spark, sf_small):
    m, n = shape_of(spark, sf_small)
    out = evaluation_jobs.compare_models(load_cells(spark, sf_small), m, n).toPandas().set_index("model")
    assert sorted(out.index) == ["als", "baseline", "item_cf", "mean", "nmf"]
    assert out["n"].nunique() == 1
    assert all(math.isfinite(v) for v in out["rmse"])
    sql = f"""WITH {CELLS_CTE},
    lab AS (SELECT *, {u01_sql(0, 'user_id', 'item_id')} >= 0.7 AS test FROM cells),
    train AS (SELECT * FROM lab WHERE NOT test),
    pairs AS (SELECT * FROM lab WHERE test AND user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)),
    mu AS (SELECT avg(rating::DOUBLE) AS mu FROM train)
    SELECT count(*) AS n, sqrt(avg((rating - mu) * (rating - mu))) AS rmse FROM pairs, mu"""
    ref = duck(sf_small, sql).iloc[0]
    assert out.loc["mean", "n"] == ref["n"]
    assert abs(out.loc["mean", "rmse"] - ref["rmse"]) < 1e-9
    baseline_sql = sql.replace(
        "SELECT count(*) AS n, sqrt(avg((rating - mu) * (rating - mu))) AS rmse FROM pairs, mu",
        """, shape AS (SELECT max(user_id) + 1 AS m, max(system_id) + 1 AS n FROM rating_export),
        bu AS (SELECT user_id, sum(rating - mu) / any_value(n) AS b FROM train, mu, shape GROUP BY user_id),
        bi AS (SELECT item_id, sum(rating - mu) / any_value(m) AS b FROM train, mu, shape GROUP BY item_id)
        SELECT count(*) AS n, sqrt(avg(power(p.rating - (mu.mu + bu.b + bi.b), 2))) AS rmse
        FROM pairs p CROSS JOIN mu JOIN bu ON p.user_id = bu.user_id JOIN bi ON p.item_id = bi.item_id""",
    )
    assert abs(out.loc["baseline", "rmse"] - duck(sf_small, baseline_sql).iloc[0]["rmse"]) < 1e-9


def test_sampled_similarity_meets_its_error_bound(spark, sf_small):
    cells = load_cells(spark, sf_small).persist()
    _, n = shape_of(spark, sf_small)
    exact = item_cf.item_similarity(cells, n).where("item_id != neighbor_id").toPandas()
    approx = item_cf.approx_item_similarity(cells).toPandas()
    assert approx.duplicated(["item_id", "neighbor_id"]).sum() == 0
    assert approx["sim"].between(0.0, 1.0).all()
    merged = approx.merge(exact, on=["item_id", "neighbor_id"], how="left", suffixes=("", "_exact")).fillna({"sim_exact": 0.0})
    strong = exact[exact["sim"] >= 0.2]
    recall = len(strong.merge(approx, on=["item_id", "neighbor_id"])) / max(len(strong), 1)
    assert recall >= 0.9
    assert ((merged["sim"] - merged["sim_exact"]).abs() <= 0.05).mean() >= 0.95
    assert not ((merged["sim_exact"] == 0) & (merged["sim"] > 0.1)).any()
