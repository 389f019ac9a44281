"""Change logs applied in any order, with repeats and restarts."""

from __future__ import annotations

from canopy.session import fresh_dir
from canopy.sources.tables import list_folder
from canopy.streaming import read_changed_table, stream_change_log
from canopy.streaming.change_log import apply_changes

SCHEMA = "id bigint, name string, change int, deleted boolean"


def rows(spark, folder):
    return sorted(map(tuple, read_changed_table(spark, folder).collect()))


def test_highest_change_decides(spark):
    folder = fresh_dir(spark, "changes")
    apply = lambda batch, *changes: apply_changes(spark, spark.createDataFrame(list(changes), SCHEMA), batch, folder, buckets=2)
    apply(0, (1, "<b>Ann</b>", 2, False), (1, None, 1, False), (2, "Bob", 2, False), (3, None, 1, False))
    assert rows(spark, folder) == [(1, "Ann"), (2, "Bob"), (3, "-")]
    for _ in range(2):  # a batch that comes again changes nothing
        apply(1, (2, None, 3, True), (4, None, 3, True), (3, "Cy", 2, False), (3, "Cy", 2, False))
        assert rows(spark, folder) == [(1, "Ann"), (3, "Cy")]
    apply(2, (4, "late", 2, False), (2, "late", 1, False), (1, "late", 1, False))
    assert rows(spark, folder) == [(1, "Ann"), (3, "Cy")]
    apply_changes(spark, spark.createDataFrame([], SCHEMA), 3, folder, buckets=2)

    # A batch that was stopped before it was complete isn't seen.
    spark.createDataFrame([(1, "half", 9, False)], SCHEMA).write.parquet(f"{folder}/rows/batch=4/bucket=0")
    assert rows(spark, folder) == [(1, "Ann"), (3, "Cy")]


def test_stream_goes_on_after_a_stop(spark):
    work = fresh_dir(spark, "changes")
    for changes in ([(1, "Ann", 2, False), (2, "Bob", 2, False)], [(1, None, 3, True), (2, "old", 1, False)]):
        spark.createDataFrame(changes, SCHEMA).repartition(2).write.mode("append").parquet(f"{work}/in")
        stream_change_log(spark, f"{work}/in", f"{work}/raw", f"{work}/checkpoint", max_files_per_trigger=1)
    assert rows(spark, f"{work}/raw") == [(2, "Bob")]


def test_a_batch_writes_its_rows_once(spark):
    folder = fresh_dir(spark, "changes")
    apply_changes(spark, spark.createDataFrame([(1, "Ann", 2, False), (1, None, 1, False)], SCHEMA), 0, folder)
    assert [name for name, _ in list_folder(spark, folder)] == ["complete", "rows"]
