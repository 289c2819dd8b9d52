"""Plan shapes: no cartesian products, no row-at-a-time Python, filters and columns pushed."""

import pytest

from clipyard.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE_JOBS = ["pending_frame_chunks", "chunk_transcript", "route_ingestion", "upsert_videos", "upsert_channels",
               "isolate_failures", "point_id", "virality_score", "download_videos_run", "select_media_format",
               "pending_work_summary", "explode_playlist_items", "video_refresh_changes"]


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_native_jobs_have_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["similarity_search", "related_videos", "chunk_text_search"])
def test_search_jobs_have_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.pending_frames(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(frames_processed_at)]" in text
    assert "ReadSchema: struct<video_id:string,channel_id:string,duration_seconds:int,storage_uri:string," in text
