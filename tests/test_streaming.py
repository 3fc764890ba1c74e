"""Streams that are lost in the middle of a batch must end up as if nothing had happened."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import monotonically_increasing_id

from tallyworks.cells.model import parse_family_definitions
from tallyworks.plans.cells import sql as cell_sql
from tallyworks.plans.index import sql as index_sql
from tallyworks.plans.ratings import sql as rating_sql
from tallyworks.plans.traffic import sql as traffic_sql
from tallyworks.sources.datasets import read_dataset, read_datasets
from tallyworks.sources.storage import Location
from tallyworks.streaming.cells import CellReplicaStream
from tallyworks.streaming.index import IndexStream
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.ratings import TopRatedStream, TrendingStream
from tallyworks.streaming.traffic import (
    CleanLogStream,
    PhoneTotalsStream,
    StationHoursStream,
)
from tests.support import (
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_files,
)

# Each stream with its input, its expected result, and the commit of a batch after which it is lost.
CRASH_CASES = [
    (PhoneTotalsStream, "flow_log", traffic_sql.PHONE_TOTALS_WITH_LINES, 1),
    (StationHoursStream, "flow_log", traffic_sql.STATION_HOURS, 1),
    (CleanLogStream, "flow_log", traffic_sql.DISTINCT_LINE_TOTALS, 1),
    (TopRatedStream, "ratings", rating_sql.TOP_RATED_BY_SEX, 1),
    (TopRatedStream, "ratings", rating_sql.TOP_RATED_BY_SEX, 2),
    (TrendingStream, "ratings", rating_sql.TRENDING_MOVIES, 1),
    (CellReplicaStream, "cell_calls", cell_sql.REPLAYED_CELLS, 1),
    (IndexStream, "file_changes", index_sql.UPDATED_POSTINGS, 1),
]


def create_job(stream: type[StreamJob], spark, data_dir: str, root: Path) -> StreamJob:
    """A new instance of a job, which knows only what earlier ones have saved."""
    folders = str(root / "inbox"), str(root / "state")
    if stream is TopRatedStream:
        return stream(
            spark, *folders, *read_datasets(spark, data_dir, "viewers", "movies")
        )
    if stream is CellReplicaStream:
        stored, definitions = read_datasets(
            spark, data_dir, "student_cells", "cell_families"
        )
        job = stream(
            spark,
            *folders,
            [family.name for family in parse_family_definitions(definitions)],
        )
        job.seed(stored)
        return job
    job = stream(spark, *folders)
    if stream is IndexStream:
        job.seed(read_dataset(spark, data_dir, "text_files"))
    return job


def deliver_and_process(job: StreamJob, rows) -> None:
    rows.write.format(job.file_format).mode("append").save(job.inbox)
    job.catch_up()


@pytest.mark.parametrize(
    ("stream", "dataset", "statement", "fatal_commit"),
    CRASH_CASES,
    ids=[f"{stream.__name__}-{commit}" for stream, _, _, commit in CRASH_CASES],
)
def test_a_lost_batch_is_neither_dropped_nor_counted_twice(
    spark, awkward_dir, tmp_path, monkeypatch, stream, dataset, statement, fatal_commit
):
    job = create_job(stream, spark, awkward_dir, tmp_path)
    rows = read_dataset(spark, awkward_dir, dataset)
    rows = rows.select("line") if job.file_format == "text" else rows
    comes_first = monotonically_increasing_id() % 2 == 0
    deliver_and_process(job, rows.filter(comes_first))

    publish = Location.publish_text
    commits = itertools.count(1)

    def publish_then_die(location: Location, text: str) -> None:
        publish(location, text)
        if next(commits) == fatal_commit:
            raise OSError("the machine was lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="was lost"
    ):
        patch.setattr(Location, "publish_text", publish_then_die)
        deliver_and_process(job, rows.filter(~comes_first))

    restarted = create_job(stream, spark, awkward_dir, tmp_path)
    restarted.catch_up()
    assert_results_equal(restarted.result(), run_sql(awkward_dir, statement))
    if job.refused(rows) is not None:
        assert_results_equal(spark.read.parquet(job.quarantine), job.refused(rows))
    assert not spark.streams.active


def test_a_file_counts_however_old_it_is_when_it_lands(spark, tmp_path):
    job = PhoneTotalsStream(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    made_up_line = "x\t200\tx\tx\tx\tx\tx\tx\t1\t2"
    for name, written_at in [
        ("recent.log", 1_700_000_000),
        ("ancient.log", 1_000_000_000),
    ]:
        write_files(tmp_path / "inbox", {name: made_up_line})
        os.utime(tmp_path / "inbox" / name, (written_at, written_at))
        job.catch_up()
    assert collect_sorted_rows(job.result()) == [("200", 2, 4, 6, 2)]


def test_a_revised_vote_replaces_the_earlier_one_and_an_older_does_not(spark, tmp_path):
    viewers = create_df(spark, "viewers", [(1, "F", None, None, None)] * 2)
    movies = create_df(spark, "movies", [(10, "Alpha", None)])
    folders = str(tmp_path / "inbox"), str(tmp_path / "state")
    job = TopRatedStream(spark, *folders, viewers, movies, more_than=0)
    for rate, times, standing in [(5, 10, 5.0), (2, 20, 2.0), (4, 15, 2.0)]:
        deliver_and_process(job, create_df(spark, "ratings", [(1, 10, rate, times)]))
        assert collect_sorted_rows(job.result()) == [("F", 1, 10, "Alpha", standing, 1)]


def test_a_delete_also_removes_older_puts_that_arrive_after_it(spark, tmp_path):
    job = CellReplicaStream(
        spark, str(tmp_path / "inbox"), str(tmp_path / "state"), ["info"]
    )
    deliver_and_process(
        job, create_df(spark, "cell_calls", [(1, "delete", "s1", None, None, None, 5)])
    )
    puts = [
        (version, "put", "s1", "info", f"q{version}", "x", version)
        for version in (4, 5, 6)
    ]
    deliver_and_process(job, create_df(spark, "cell_calls", puts))
    assert collect_sorted_rows(job.result()) == [("s1", "info", "q6", "x", 6)]
