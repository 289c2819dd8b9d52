"""Bucketed keyed tables: same results, and the stored side of a key join is not shuffled."""

import tempfile

from clipyard import schemas
from clipyard.operators import merge
from clipyard.plans import flows, jobs, keyed
from clipyard.sources.tables import Tables


def _scan_not_shuffled(df, table_marker):
    """The operator directly above the keyed table's scan is not an Exchange."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    i = next(n for n, line in enumerate(lines) if table_marker in line and "FileScan" in line)
    return i > 0 and "Exchange" not in lines[i - 1]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_on_keyed_table_reads_buckets_in_place(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="keyed-test-")
    stored = keyed.save_keyed(t.video_store, "videos_keyed_test", f"{root}/videos", "video_id", 4)
    result = merge.upsert_videos(stored, jobs.video_batch(t))
    assert _scan_not_shuffled(result, "videos_keyed_test")
    assert _same(result, jobs.upsert_videos(spark, odd_dir))
    again = keyed.register_keyed(spark, "videos_keyed_again", f"{root}/videos", schemas.VIDEOS, "video_id", 4)
    assert _same(again, t.video_store)


def test_flows_accept_keyed_tables(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="keyed-flow-")
    base = Tables(spark, odd_dir)
    stored = keyed.save_keyed(base.video_store, "videos_keyed_flow", f"{root}/videos", "video_id", 4)
    run = flows.extract_frames_run(Tables(spark, odd_dir, {"video_store": stored}), f"{root}/run")
    plain = flows.extract_frames_run(base, f"{root}/plain")
    assert _same(run.tables["videos"], plain.tables["videos"])


def test_ingest_run_can_leave_keyed_tables(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="keyed-ingest-")
    t = Tables(spark, odd_dir)
    keyed_run = flows.download_videos_run(t, f"{root}/k", keyed_buckets=4)
    plain_run = flows.download_videos_run(t, f"{root}/p")
    assert _same(keyed_run.tables["videos"], plain_run.tables["videos"])
    assert _same(keyed_run.tables["channels"], plain_run.tables["channels"])
    again = flows.download_videos_run(t, f"{root}/k", keyed_buckets=4)
    assert _same(again.tables["videos"], plain_run.tables["videos"])
    nxt = merge.upsert_videos(keyed_run.tables["videos"], jobs.video_batch(t))
    assert _scan_not_shuffled(nxt, "clipyard_")
