"""Ratings that follow the stream, against SQL over the whole tables."""

from __future__ import annotations

import duckdb
import pytest

from diceforge.plans import live_ratings as live
from table_checks import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_ratings_match_sql(spark, folder):
    folder = f"{data_dir()}/{folder}"
    assert_same_rows(live.live_system_ratings_job(spark, folder).toPandas(), duck(folder, live.LIVE_SYSTEM_RATINGS_SQL))
