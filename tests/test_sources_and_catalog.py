"""Handle-list CSV, catalog registration, vector collections and the speech-model job."""

import os
import tempfile

from clipyard import schemas
from clipyard.plans import catalog


def test_catalog_creates_missing_tables_and_never_replaces(spark, sf001):
    root = tempfile.mkdtemp(prefix="catalog-")
    locations = {"channels": f"{sf001}/channel_store.parquet", "video_metadata": f"{sf001}/video_store.parquet",
                 "transcripts": f"{root}/transcripts"}
    first = {r.table_name: (r.n_columns, r.n_rows) for r in
             catalog.catalog_tables(spark, locations, "catalog_test", f"{root}/db").collect()}
    assert first["transcripts"] == (6, 0) and first["channels"][0] == 14 and first["video_metadata"][0] == 16
    moved = dict(locations, channels=f"{sf001}/video_store.parquet")
    second = {r.table_name: (r.n_columns, r.n_rows) for r in
              catalog.catalog_tables(spark, moved, "catalog_test", f"{root}/db").collect()}
    assert second == first
