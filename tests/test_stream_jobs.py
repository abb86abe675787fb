"""Review event streams: copy resolution, counts, hourly activity and ingest, against reference SQL."""

import duckdb
import pytest

from table_checks import assert_same_rows, data_dir, duck
from diceforge.plans import stream_jobs
from diceforge.session import scratch_path

CASES = [
    (stream_jobs.stream_review_counts, stream_jobs.STREAM_REVIEW_COUNTS_SQL),
    (stream_jobs.stream_system_activity_hourly, stream_jobs.STREAM_SYSTEM_ACTIVITY_HOURLY_SQL),
]


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return f"{data_dir().rstrip('/')}/odd"


def _split_events(folder: str, out_dir: str) -> None:
    """Write the events as two files: the second holds the later copy of each repeated event
    and a later-received copy of some single events, so winners change between batches."""
    con = duckdb.connect()
    events = con.execute(f"SELECT * FROM '{folder}/review_events.parquet'").df()
    ranked = events.assign(_pos=range(len(events)))
    second = ranked.groupby("event_id")["_pos"].transform("max").eq(ranked["_pos"]) & ranked.duplicated("event_id", keep=False)
    first, rest = ranked[~second].drop(columns="_pos"), ranked[second].drop(columns="_pos")
    first.to_parquet(f"{out_dir}/part-0.parquet", index=False)
    rest.to_parquet(f"{out_dir}/part-1.parquet", index=False)


@pytest.mark.parametrize("job,sql", CASES, ids=["counts", "hourly"])
def test_stream_jobs_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    actual = job(spark, f"{odd_dir}/review_events.parquet", scratch_path(spark, "t")).toPandas()
    assert spark.conf.get(setting) == before
    assert_same_rows(actual, duck(odd_dir, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=["counts", "hourly"])
def test_restart_with_late_better_copies(spark, odd_dir, tmp_path, job, sql):
    """A second file arrives after the first run; rerunning on the same checkpoints gives the whole-table result."""
    src = tmp_path / "events"
    src.mkdir()
    _split_events(odd_dir, str(src))
    staged = tmp_path / "stream"
    staged.mkdir()
    (staged / "part-0.parquet").write_bytes((src / "part-0.parquet").read_bytes())
    work = scratch_path(spark, "t-restart")
    job(spark, str(staged), work)
    (staged / "part-1.parquet").write_bytes((src / "part-1.parquet").read_bytes())
    actual = job(spark, str(staged), work).toPandas()
    assert_same_rows(actual, duck(odd_dir, sql))
    changes = spark.read.parquet(f"{work}/changes").toPandas()
    assert (changes["sign"] == -1).any(), "the split should replace some winners"


def test_quarantine_holds_events_whose_winner_is_invalid(spark, odd_dir):
    work = scratch_path(spark, "t-quarantine")
    stream_jobs.stream_review_counts(spark, f"{odd_dir}/review_events.parquet", work)
    actual = stream_jobs.quarantined_events(spark, work).toPandas()
    sql = stream_jobs.EVENT_WINNERS_CTE.replace("valid AS (", "valid_rows AS (", 1)
    expected = duck(odd_dir, f"""WITH {sql}
        SELECT event_id FROM winners WHERE event_id NOT IN (SELECT event_id FROM valid_rows)""")
    assert sorted(actual["event_id"]) == sorted(expected["event_id"])
    assert actual["reason"].notna().all()
