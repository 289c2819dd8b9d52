"""Explicit schemas of the landed inputs and the stored tables.

Nothing is inferred: every reader passes one of these, so a malformed file fails loudly or
yields nulls in known places instead of silently changing column types.
"""

from pyspark.sql import types as T

SEGMENT = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("end", T.DoubleType()),
    T.StructField("text", T.StringType()),
])
SEGMENTS = T.ArrayType(SEGMENT)

CHANNEL_HANDLES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("channel_handle", T.StringType()),
])

# The handle list as a CSV file: one column with a header line.
CHANNEL_HANDLES_CSV = T.StructType([T.StructField("channel_handle", T.StringType())])

_CHANNEL_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("customUrl", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("thumbnails", T.StructType([
            T.StructField("default", T.StructType([T.StructField("url", T.StringType())])),
        ])),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", T.StringType()),
        T.StructField("subscriberCount", T.StringType()),
        T.StructField("hiddenSubscriberCount", T.BooleanType()),
        T.StructField("videoCount", T.StringType()),
    ])),
    T.StructField("contentDetails", T.StructType([
        T.StructField("relatedPlaylists", T.StructType([T.StructField("uploads", T.StringType())])),
    ])),
])

CHANNEL_RESPONSES = T.StructType([
    T.StructField("handle", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(_CHANNEL_ITEM)),
])

PLAYLIST_PAGES = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("snippet", T.StructType([T.StructField("title", T.StringType())])),
        T.StructField("contentDetails", T.StructType([T.StructField("videoId", T.StringType())])),
    ]))),
])

FORMAT = T.StructType([
    T.StructField("format_id", T.StringType()),
    T.StructField("ext", T.StringType()),
    T.StructField("vcodec", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("acodec", T.StringType()),
    T.StructField("tbr", T.DoubleType()),
])

VIDEO_INFOS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("uploader", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("uploader_id", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("upload_date", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("webpage_url", T.StringType()),
    T.StructField("formats", T.ArrayType(FORMAT)),
    T.StructField("fetched_at", T.TimestampType()),
])

MEDIA_FILES = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("ext", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("fps", T.DoubleType()),
    T.StructField("total_frames", T.IntegerType()),
])

TRANSCRIPTIONS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("segments", SEGMENTS),
    T.StructField("transcribed_at", T.TimestampType()),
])

FRAME_FEATURES = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("frame_index", T.IntegerType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

CHANNELS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("handle", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("custom_url", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("hidden_subscriber_count", T.BooleanType()),
    T.StructField("video_count", T.IntegerType()),
    T.StructField("uploads_playlist_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("videos_last_processed", T.TimestampType()),
])

# Columns an ingest run writes; videos_last_processed belongs to the marker step.
CHANNEL_WRITE_COLUMNS = [f.name for f in CHANNELS.fields if f.name != "videos_last_processed"]

VIDEOS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("duration_seconds", T.IntegerType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("upload_date", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("webpage_url", T.StringType()),
    T.StructField("ext", T.StringType()),
    T.StructField("storage_uri", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("frames_processed_at", T.TimestampType()),
])

# Columns an ingest run writes; frames_processed_at belongs to the frame run.
VIDEO_WRITE_COLUMNS = [f.name for f in VIDEOS.fields if f.name != "frames_processed_at"]

TRANSCRIPTS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("segments", SEGMENTS),
    T.StructField("model_name", T.StringType()),
    T.StructField("transcribed_at", T.TimestampType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("query_vector", T.ArrayType(T.FloatType())),
    T.StructField("requested_at", T.TimestampType()),
])

CHUNK_POINTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("segment_ids", T.ArrayType(T.IntegerType())),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

FRAME_POINTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

# Landed and stored tables by name, for readers that take a folder of Parquet files.
TABLES = {
    "channel_handles": CHANNEL_HANDLES,
    "channel_responses": CHANNEL_RESPONSES,
    "playlist_pages": PLAYLIST_PAGES,
    "video_infos": VIDEO_INFOS,
    "media_files": MEDIA_FILES,
    "transcriptions": TRANSCRIPTIONS,
    "frame_features": FRAME_FEATURES,
    "channel_store": CHANNELS,
    "video_store": VIDEOS,
    "search_requests": SEARCH_REQUESTS,
}
