"""clipyard: DataFrame operators for a video-ingestion and vector-indexing system on Spark.

The package turns landed channel, playlist and video metadata into keyed tables, works out
which videos still need processing, splits transcripts into timestamped chunks, samples
frames, runs user-supplied models as distributed jobs and maintains vector collections.
Every operator takes and returns DataFrames; writes happen at the edges.
"""

__version__ = "0.1.0"
