"""Split tables: an update equals merging the whole table, and leaves untouched parts where they are."""

import tempfile

import pytest

from clipyard.operators import merge
from clipyard.plans import jobs
from clipyard.plans.split import SplitTable
from clipyard.sources.tables import Tables

SCHEMA = "key long, value string"


def _table(spark, parts=16):
    schema = spark.createDataFrame([], SCHEMA).schema
    return SplitTable(tempfile.mkdtemp(prefix="split-test-") + "/table", schema, "key", parts)


def _replace(stored, batch):
    return merge.upsert_points(stored, batch, "key")


def test_small_update_leaves_other_parts_alone(spark):
    table = _table(spark)
    assert table.read(spark).count() == 0
    table.update(spark.range(1000).selectExpr("id AS key", "'old' AS value"), _replace)
    before = table.folders(spark)[1]
    files = set(table.read(spark).inputFiles())
    # the key is an int here and a long in the table
    after = table.update(spark.createDataFrame([(5, "new"), (2000, "new")], "key int, value string"), _replace)
    want = {i: "old" for i in range(1000)} | {5: "new", 2000: "new"}
    assert sorted(map(tuple, after.collect())) == sorted(want.items())
    assert len(before) == 16 and len(before.items() - table.folders(spark)[1].items()) <= 2
    assert len(files & set(after.inputFiles())) >= 14


def test_a_stopped_or_repeated_update_changes_nothing(spark):
    table = _table(spark)
    table.update(spark.range(50).selectExpr("id AS key", "'old' AS value"), _replace, version=1)

    def stops(stored, batch):
        return _replace(stored, batch).selectExpr("key", "IF(key = 7, raise_error('stopped'), value) AS value")

    new = spark.createDataFrame([(7, "new")], SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        table.update(new, stops, version=2)
    assert table.read(spark).where("value = 'new'").count() == 0
    table.update(new, _replace, version=2)
    table.update(spark.createDataFrame([(7, "again")], SCHEMA), _replace, version=2)  # already applied
    assert [tuple(r) for r in table.read(spark).where("value != 'old'").collect()] == [(7, "new")]


def test_merge_may_remove_all_rows_of_a_part_and_a_batch_may_be_empty(spark):
    table = _table(spark, parts=4)
    table.update(spark.createDataFrame([(1, "a"), (None, "b")], SCHEMA), lambda stored, batch: batch)
    gone = table.update(spark.createDataFrame([(1,)], "key long"), lambda stored, batch: stored.join(batch, "key", "left_anti"))
    assert [tuple(r) for r in gone.collect()] == [(None, "b")]
    assert table.update(spark.createDataFrame([], SCHEMA), _replace).count() == 1
    assert table.folders(spark)[0] == 3


def test_videos_updated_in_parts_equal_the_whole_upsert(spark, odd_dir):
    result, whole = jobs.upsert_videos_in_parts(spark, odd_dir), jobs.upsert_videos(spark, odd_dir)
    assert result.columns == whole.columns
    assert sorted(map(repr, result.collect())) == sorted(map(repr, whole.collect()))
    assert result.count() >= Tables(spark, odd_dir).video_store.count()
