"""Transcript operators: latest result per video, segment tables, greedy chunking, JSON.

A transcript is one row with its segment list. Chunking walks that list inside the row with
higher-order functions (``aggregate``/``transform``/``slice``), so it needs no shuffle and no
Python worker; only picking the latest transcript per video shuffles, by video id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard import schemas
from clipyard.functions.ids import point_id
from clipyard.functions.text import strip_ws, word_count
from clipyard.operators.common import latest_per_key

CHUNK_BUDGET_WORDS = 200
#: Chunk starts gathered in one list while a transcript is walked.
STARTS_PER_LIST = 64


def latest_transcripts(transcriptions: DataFrame) -> DataFrame:
    """One transcription per video: the one with the greatest ``transcribed_at``."""
    return latest_per_key(transcriptions, ["video_id"], [F.col("transcribed_at").desc()])


def explode_segments(transcripts: DataFrame) -> DataFrame:
    """Long table of segments keyed by ``(video_id, position)``, texts exactly as landed."""
    return (transcripts
            .select("video_id", F.posexplode(F.coalesce("segments", F.array().cast(schemas.SEGMENTS))))
            .select("video_id", F.col("pos").cast("int").alias("position"),
                    F.col("col.id").alias("segment_id"), F.col("col.start").alias("start"),
                    F.col("col.end").alias("end"), F.col("col.text").alias("text")))


def segment_text_stats(transcriptions: DataFrame) -> DataFrame:
    """Word count and stripped text of every segment of every transcription row."""
    return (transcriptions
            .select("video_id", "transcribed_at", F.posexplode(F.coalesce("segments", F.array().cast(schemas.SEGMENTS))))
            .select("video_id", "transcribed_at", F.col("pos").cast("int").alias("position"),
                    word_count(F.col("col.text")).alias("n_words"),
                    F.coalesce(strip_ws(F.col("col.text")), F.lit("")).alias("stripped")))


def chunk_starts(segments: Column, budget: int = CHUNK_BUDGET_WORDS) -> Column:
    """List positions where a new chunk begins under the greedy word budget.

    Walks the segments in list order: a segment opens a new chunk when the current chunk
    already holds a segment and its words plus this segment's exceed ``budget``. The starts
    are gathered in short lists, so a long transcript does not copy all of them at every chunk.
    """
    counts = F.transform(segments, lambda s: word_count(s["text"]))
    init = F.struct(F.lit(0).alias("n"), F.lit(0).alias("i"), F.array().cast("array<int>").alias("starts"),
                    F.array().cast("array<array<int>>").alias("full"))

    def step(acc: Column, w: Column) -> Column:
        opens = (acc["i"] == 0) | (acc["n"] + w > budget)
        turn = opens & (F.size(acc["starts"]) >= STARTS_PER_LIST)
        return F.struct(
            F.when(opens, w).otherwise(acc["n"] + w).alias("n"),
            (acc["i"] + 1).alias("i"),
            F.when(turn, F.array(acc["i"])).when(opens, F.concat(acc["starts"], F.array(acc["i"])))
            .otherwise(acc["starts"]).alias("starts"),
            F.when(turn, F.concat(acc["full"], F.array(acc["starts"]))).otherwise(acc["full"]).alias("full"))

    return F.aggregate(counts, init, step, lambda acc: F.concat(F.flatten(acc["full"]), acc["starts"]))


def chunk_transcript(transcripts: DataFrame, budget: int = CHUNK_BUDGET_WORDS,
                     extra: list[str] | None = None) -> DataFrame:
    """Pack each transcript's segments greedily into chunks of at most ``budget`` words.

    Input: one row per video with ``video_id`` and ``segments`` (pick the transcript first,
    e.g. with :func:`latest_transcripts`). Segments are never split: an oversized segment is
    a chunk of its own. Per chunk: ``chunk_no`` from 0, text of the stripped segment texts
    joined by one space, the first segment's start and the last segment's end, the segment
    ids in order, the word count and the point id of ``(video_id, start_time)``.
    ``extra`` columns are carried through unchanged.
    """
    extra = list(extra or [])
    segs = F.coalesce(F.col("segments"), F.array().cast(schemas.SEGMENTS))
    staged = (transcripts.select("video_id", *extra, segs.alias("__segs"))
              .withColumn("__starts", chunk_starts(F.col("__segs"), budget)))
    n_segs = F.size("__segs")

    def chunk_of(start: Column, j: Column) -> Column:
        stop = F.coalesce(F.try_element_at(F.col("__starts"), j + 2), n_segs)
        return F.struct(j.alias("chunk_no"), F.slice(F.col("__segs"), start + 1, stop - start).alias("segs"))

    chunks = staged.select("video_id", *extra, F.explode(F.transform("__starts", chunk_of)).alias("c"))
    seg_list = F.col("c.segs")
    body = chunks.select(
        "video_id", *extra,
        F.col("c.chunk_no").cast("int").alias("chunk_no"),
        F.array_join(F.transform(seg_list, lambda s: F.coalesce(strip_ws(s["text"]), F.lit(""))), " ").alias("text"),
        seg_list[0]["start"].alias("start_time"),
        F.element_at(seg_list, -1)["end"].alias("end_time"),
        F.transform(seg_list, lambda s: s["id"]).alias("segment_ids"),
        F.aggregate(F.transform(seg_list, lambda s: word_count(s["text"])), F.lit(0),
                    lambda a, x: a + x).alias("n_words"))
    return body.select("video_id", *extra, "chunk_no", point_id(F.col("video_id"), F.col("start_time")).alias("id"),
                       "text", "start_time", "end_time", "segment_ids", "n_words")


def assemble_chunks(long_segments: DataFrame) -> DataFrame:
    """Build chunk rows from a long segment table that already carries ``chunk_no``.

    Input columns: video_id, chunk_no, position, segment_id, start, end, text. Text joins
    the stripped segment texts by one space in position order; times come from the lowest
    and highest positions, not from min and max.
    """
    parts = F.array_sort(F.collect_list(F.struct(
        "position", "segment_id", "start", "end",
        F.coalesce(strip_ws(F.col("text")), F.lit("")).alias("stripped"))))
    grouped = long_segments.groupBy("video_id", "chunk_no").agg(parts.alias("p"))
    return grouped.select(
        "video_id", F.col("chunk_no").cast("int").alias("chunk_no"),
        F.array_join(F.transform("p", lambda s: s["stripped"]), " ").alias("text"),
        F.col("p")[0]["start"].alias("start_time"),
        F.element_at("p", -1)["end"].alias("end_time"),
        F.transform("p", lambda s: s["segment_id"]).alias("segment_ids"),
        F.size("p").cast("int").alias("n_segments"))


def spoken_context(frames: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every frame with the number, id and text of the chunk spoken at its timestamp (null when there is none).

    A chunk covers ``start_time <= timestamp < end_time``. Of several, the one with the greatest
    start time, then chunk number, counts. Frames meet only the short time spans of their video's
    chunks; the text is joined to the chosen chunk afterwards.
    """
    spans = chunks.groupBy("video_id").agg(F.collect_list(F.struct("start_time", "chunk_no", "end_time")).alias("spans"))
    at = F.col("timestamp")
    covering = F.filter("spans", lambda s: (s["start_time"] <= at) & (at < s["end_time"]))
    placed = (frames.select("video_id", "frame_index", "timestamp").join(spans, "video_id", "left")
              .select("video_id", "frame_index", "timestamp", F.array_max(covering)["chunk_no"].alias("chunk_no")))
    texts = chunks.select("video_id", "chunk_no", F.col("id").alias("chunk_id"), "text")
    return (placed.join(texts, ["video_id", "chunk_no"], "left")
            .select("video_id", "frame_index", "timestamp", "chunk_no", "chunk_id", "text"))


def segments_json(transcriptions: DataFrame) -> DataFrame:
    """Segment list of every transcription row as JSON text (an empty list gives ``[]``)."""
    return transcriptions.select(
        "video_id", "transcribed_at",
        F.to_json(F.coalesce("segments", F.array().cast(schemas.SEGMENTS))).alias("segments_json"))


def parse_segments_json(df: DataFrame, column: str = "segments_json") -> Column:
    """Read JSON text written by :func:`segments_json` back into the segment list."""
    return F.from_json(F.col(column), schemas.SEGMENTS)
