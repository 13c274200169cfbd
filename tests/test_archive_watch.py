"""Missing snapshots found live, in any order of delivery and across restarts."""

import os

import pyarrow.parquet as pq
import pytest

from framecount.plans import archive, streams
from framecount.sources import tables
from framecount.streaming import jobs
from framecount.streaming.archive_watch import ArchiveWatch


def _deal(source, dest, name, parts, turn):
    """Write a table as files that each span the whole time, arriving one minute after another."""
    table = pq.read_table(f"{source}/{name}.parquet")
    for i in range(parts):
        path = f"{dest}/{name}-{i}.parquet"
        pq.write_table(table.take(list(range(i, len(table), parts))), path)
        os.utime(path, (1_700_000_000 + turn * 60 * i,) * 2)


@pytest.mark.parametrize("first", ["archive_files", "frame_records"])
def test_any_order_and_restarts(spark, sf01, scratch, first):
    wanted = {tuple(r) for r in archive.missing_from_stream(spark, sf01).collect()}
    second = {"archive_files": "frame_records", "frame_records": "archive_files"}[first]
    source = f"{scratch}/in"
    os.makedirs(source)
    reports = []
    for name in (first, second):  # the other table arrives only after a restart
        _deal(sf01, source, name, 2, 1)
        watch = ArchiveWatch(spark, f"{scratch}/out")
        streams_now = (tables.archive_file_stream(spark, source, 1), tables.frame_record_stream(spark, source, 1))
        jobs.run_to_end(watch.start(*streams_now, trigger=jobs.AVAILABLE_NOW))
        reports.append(watch.missing().count())
        watch.close()
    rows = [tuple(r) for r in watch.missing().collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted and wanted
    assert reports[0] == 0  # one feed alone shows nothing


def test_report_while_running_and_withdrawal(spark, scratch):
    # Made-up feeds of one camera: minutes 0, 1 and 5 are archived, minute 1 reaches the topic last.
    t0, minute = 1711800000000, 60_000
    watch = ArchiveWatch(spark, scratch)

    def deliver(batch_id, *rows):
        watch._per_batch(spark.createDataFrame(list(rows), "kind string, path string, camera_id long, ts_ms long"), batch_id)
        return {r.path for r in watch.missing().collect()}

    assert deliver(0, *(("file", f"f{m}", 7, t0 + m * minute) for m in (0, 1, 5))) == set()
    assert deliver(1, ("record", None, 7, t0 + 5 * minute), ("record", None, 7, t0 + 20_000)) == {"f1"}
    assert deliver(1, ("record", None, 7, t0 + 5 * minute), ("record", None, 7, t0 + 20_000)) == {"f1"}  # run again
    assert deliver(2, ("record", None, 8, t0 + minute)) == {"f1"}
    assert deliver(3, ("record", None, 7, t0 + minute + 30_000)) == set()


def test_job_equals_batch_job(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        found = sorted(map(tuple, streams.stream_missing_from_topic(spark, folder).collect()))
        assert found == sorted(map(tuple, archive.missing_from_stream(spark, folder).collect()))
