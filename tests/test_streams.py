"""Streams end equal to their batch forms after stops, restarts and a replayed
micro-batch, with repeats spread over several files."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ridepulse import jobs
from ridepulse.plans import changes, extracts, integrity
from ridepulse.sources.tables import read_table
from ridepulse.streaming import changes as stream_changes
from ridepulse.streaming import trips as stream_trips


def _same_rows(a, b) -> bool:
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files (its repeated rows land in different
    files, so repeats cross micro-batches); return the files in order."""
    staging = os.path.join(folder, "staging")
    df.repartition(parts).write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "*.parquet")))
    src = os.path.join(folder, "src")
    os.makedirs(src)
    out = []
    for n, f in enumerate(files):
        dst = os.path.join(src, f"part-{n:03d}.parquet")
        os.link(f, dst)
        out.append(dst)
    return out


def _feed(spark, files: list[str], upto: int, src: str):
    """Make the first ``upto`` files visible to the stream (hard links in ``src``)."""
    live = os.path.join(os.path.dirname(src), "live")
    os.makedirs(live, exist_ok=True)
    for f in files[:upto]:
        dst = os.path.join(live, os.path.basename(f))
        if not os.path.exists(dst):
            os.link(f, dst)
    return live


def _replay_last_batch(out_dir: str) -> None:
    """Forget the last commit, as if the job died after writing but before committing."""
    commits = sorted(glob.glob(os.path.join(out_dir, "_checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_validation_stream_survives_restart_and_replay(spark, folder):
    work = tempfile.mkdtemp(prefix="run-stream-")
    trips = read_table(spark, folder, "trips")
    customers, vehicles = read_table(spark, folder, "customers"), read_table(spark, folder, "vehicles")
    files = _split(trips.unionByName(trips.limit(50)), work, 5)
    out = os.path.join(work, "out")
    live = _feed(spark, files, 2, os.path.join(work, "src"))
    stream_trips.validate_trips(spark, live, customers, vehicles, out, max_files=1)
    _replay_last_batch(out)
    live = _feed(spark, files, 5, os.path.join(work, "src"))
    stream_trips.validate_trips(spark, live, customers, vehicles, out, max_files=1)
    got = stream_trips.clean_trips(spark, out)
    valid, _ = integrity.split_valid_trips(trips, customers, vehicles)
    assert got.count() == got.select("trip_id").distinct().count()
    assert _same_rows(got, valid)


def test_hourly_demand_stream_matches_batch(spark, folder):
    work = tempfile.mkdtemp(prefix="run-stream-")
    trips, vehicles = read_table(spark, folder, "trips"), read_table(spark, folder, "vehicles")
    files = _split(trips.unionByName(trips.limit(80)), work, 4)
    out = os.path.join(work, "out")
    live = _feed(spark, files, 2, os.path.join(work, "src"))
    stream_trips.hourly_demand_stream(spark, live, vehicles, out, max_files=1)
    _replay_last_batch(out)
    live = _feed(spark, files, 4, os.path.join(work, "src"))
    stream_trips.hourly_demand_stream(spark, live, vehicles, out, max_files=1)
    got = stream_trips.current_hourly_demand(spark, out)
    want = extracts.hourly_demand(trips, vehicles)
    assert _same_rows(got, want)


def test_change_streams_match_batch_after_restart(spark, folder):
    work = tempfile.mkdtemp(prefix="run-stream-")
    trips, feed = read_table(spark, folder, "trips"), read_table(spark, folder, "trip_changes")
    # Late and re-delivered changes: reverse the arrival order and repeat some rows.
    shuffled = feed.unionByName(feed.limit(40)).orderBy(F.col("changed_at").desc())
    files = _split(shuffled, work, 4)
    audit_out, table_out = os.path.join(work, "audit"), os.path.join(work, "table")
    live = _feed(spark, files, 2, os.path.join(work, "src"))
    stream_changes.fare_audit_stream(spark, live, audit_out, max_files=1)
    stream_changes.upsert_changes_stream(spark, live, table_out, max_files=1)
    _replay_last_batch(audit_out)
    live = _feed(spark, files, 4, os.path.join(work, "src"))
    stream_changes.fare_audit_stream(spark, live, audit_out, max_files=1)
    stream_changes.upsert_changes_stream(spark, live, table_out, max_files=1)

    audit = stream_changes.audit_log(spark, audit_out)
    want_audit = stream_changes.fare_changes(changes.distinct_changes(feed))
    assert audit.count() == audit.select("change_id").distinct().count()
    assert _same_rows(audit, want_audit)

    table = stream_changes.current_trips(spark, trips, table_out)
    want_table = changes.apply_trip_changes(trips, feed)
    assert _same_rows(table, want_table)


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_stored_as_a_file_or_a_folder(spark, tmp_path, files):
    source = data_dir("sf0.001")
    for name in ("trips", "trip_changes", "vehicles", "customers"):
        path = tmp_path / f"{name}.parquet"
        if files == 1:
            shutil.copy(f"{source}/{name}.parquet", path)
        else:
            spark.read.parquet(f"{source}/{name}.parquet").repartition(files).write.parquet(str(path))
    root = str(tmp_path)
    for stream, batch in (
        (jobs.stream_hourly_demand, jobs.hourly_demand),
        (jobs.stream_apply_trip_changes, jobs.apply_trip_changes),
        (jobs.stream_validate_trips, jobs.quarantine_invalid_trips),
    ):
        found, wanted = (sorted(map(repr, job(spark, root).collect())) for job in (stream, batch))
        assert found == wanted and found
    assert jobs.stream_fare_audit(spark, root).count() > 0
