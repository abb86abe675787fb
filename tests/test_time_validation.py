from __future__ import annotations

import pytest

from diceforge.plans import time_validation
from diceforge.sources.tables import REVIEW_DOCS_SCHEMA
from table_checks import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.001"])
def test_every_fold_equals_a_separate_count(spark, folder):
    folder = f"{data_dir()}/{folder}"
    found = time_validation.validate_over_time_job(spark, folder).toPandas()
    found["cutoff"] = found["cutoff"].dt.tz_localize("UTC")
    assert_same_rows(found, duck(folder, time_validation.VALIDATE_OVER_TIME_SQL))


def test_no_reviews(spark):
    rows = time_validation.validate_over_time(spark.createDataFrame([], REVIEW_DOCS_SCHEMA)).collect()
    assert len(rows) == 10 and all((r.train_users, r.n, r.rmse, r.mean_rmse) == (0, 0, None, None) for r in rows)
