"""Media jobs on files the test writes: storing, decoding with a corrupt file, expiry plans."""

import datetime as dt
import os
import struct
import tempfile

import numpy as np
import pytest

from clipyard import schemas
from clipyard.operators import models as ml
from clipyard.plans import flows
from clipyard.sources.tables import Tables


def _manifest(spark, rows):
    return spark.createDataFrame(rows, schemas.MEDIA_FILES)


def _avi(frames: np.ndarray, fps: int, announced: int | None = None) -> bytes:
    """An uncompressed AVI file made up for the test; ``announced`` is the frame count its header gives."""
    def chunk(name: bytes, data: bytes) -> bytes:
        return name + struct.pack("<I", len(data)) + data + b"\0" * (len(data) % 2)

    n, height, width, _ = frames.shape
    rate = struct.pack("<4s4s12xIIII20x", b"vids", b"DIB ", 1, fps, 0, announced or n)
    picture = struct.pack("<IiiHHI20x", 40, width, height, 1, 24, 0)
    rows = np.pad(frames[:, ::-1, :, ::-1].reshape(n, height, -1), ((0, 0), (0, 0), (0, -width * 3 % 4)))
    streams = chunk(b"LIST", b"strl" + chunk(b"strh", rate) + chunk(b"strf", picture))
    pictures = b"".join(chunk(b"00db", frame.tobytes()) for frame in rows)
    return chunk(b"RIFF", b"AVI " + chunk(b"LIST", b"hdrl" + streams) + chunk(b"LIST", b"movi" + pictures))


def _pictures(n: int) -> np.ndarray:
    return (np.arange(n * 2 * 3 * 3) % 251).astype(np.uint8).reshape(n, 2, 3, 3)


def test_frame_run_over_media_fails_only_bad_videos(spark):
    frames = _pictures(100)
    whole = _avi(frames, 10)
    # made up for the test: a whole file, one that breaks off, one that is no video, and one that the model refuses
    marked = frames.copy()
    marked[30] = 255
    files = {"good": whole, "short": whole[:len(whole) // 2], "bad": b"not a video", "refused": _avi(marked, 10), "none": b""}
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    manifest = _manifest(spark, [(name, "mp4", f"/{name}", len(data), now, 10.0, 100) for name, data in files.items()])
    contents = spark.createDataFrame([(f"/{name}", bytearray(data)) for name, data in files.items() if data],
                                     "path string, content binary")
    blank = {f.name: None for f in schemas.VIDEOS}
    videos = spark.createDataFrame([{**blank, "video_id": name, "channel_id": "c", "frames_processed_at": now}
                                    for name in [*files, "gone"]], schemas.VIDEOS)

    def refusing():
        histogram = ml.colour_histogram_model()

        def encode(pictures):
            if any((picture == 255).all() for picture in pictures):
                raise ValueError("white picture")
            return histogram(pictures)
        return encode

    t = Tables(spark, "/nowhere", {"media_files": manifest, "video_store": videos})
    run = flows.reindex_frames_run(t, ml.ModelSpec("refusing", refusing, 512), tempfile.mkdtemp(prefix="reindex-test-"),
                                   contents=contents)
    points = run.tables["video_frames"].collect()
    assert sorted((p.video_id, p.timestamp) for p in points) == [
        *(("good", i / 10.0) for i in range(0, 100, 30)), ("short", 0.0), ("short", 3.0)]
    for p in points:
        expected = ml.colour_histogram_model()([frames[int(p.timestamp * 10)]])[0].astype(float)
        assert np.allclose(p.vector, expected / np.linalg.norm(expected))
    assert {r.video_id: r.reason for r in run.rejects["failed_videos"].collect()} == {
        "bad": "decode_failed: ValueError", "refused": "model_error: ValueError", "none": "decode_failed: FileNotFoundError",
        "gone": "no_media"}
    marked_videos = {r.video_id for r in run.tables["videos"].where("frames_processed_at is not null").collect()}
    assert marked_videos == {"good", "short"}
