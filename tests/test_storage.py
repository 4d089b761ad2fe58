"""Tests for stored tables, upserts, scratch space and input files."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import table, collect_sorted_tuples, utc
from vacantia.errors import MissingInputError
from vacantia.operators.ordering import union_in_order
from vacantia.session import run_concurrently
from vacantia.sources import files, schemas, upserts
from vacantia.sources.scratch import materialize, release, scratch_scope
from vacantia.sources.stored import StoredTable, VersionedOutput, store
from vacantia.sources.tables import repartition_for_parallelism


def make_key_value_df(spark, *rows):
    return table(spark, "key string, n int", [{"key": key, "n": n} for key, n in rows])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path)).replace(
        make_key_value_df(spark, ("a", 1)), load_no=0
    )
    with pytest.raises(Exception, match="half way"):
        stored.replace(
            spark.range(1).select(
                F.raise_error("half way").cast("string").alias("key")
            ),
            load_no=1,
        )
    assert collect_sorted_tuples(stored.read()) == [("a", 1)]
    assert stored.has_load(0) and not stored.has_load(1)

    stored.replace(stored.read().withColumn("n", F.col("n") + 1))
    assert collect_sorted_tuples(stored.read()) == [("a", 2)]
    assert stored.unused_folders()[0] == str(tmp_path / "v00000001")


def test_write_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    store(make_key_value_df(spark, ("a", 1)), str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    assert store(make_key_value_df(spark), str(tmp_path)).isEmpty()
    assert paths_before < set(tmp_path.rglob("*"))


def test_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    key = F.col("key")
    assert stored.replace(make_key_value_df(spark), key).read().dtypes == [
        ("key", "string"),
        ("n", "int"),
    ]
    untouched_folders = stored.replace(
        make_key_value_df(spark, ("a/1", 1), ("b", 2)), key
    ).folders(["a/1"])
    stored.replace_slices(make_key_value_df(spark, ("b", 3)), key).append(
        make_key_value_df(spark, ("b", 4), ("c", 5)), key
    )
    assert collect_sorted_tuples(stored.read()) == [
        ("a/1", 1),
        ("b", 3),
        ("b", 4),
        ("c", 5),
    ]
    assert stored.folders(["a/1"]) == untouched_folders
    assert all("slice=c" in file for file in stored.read(["c"]).inputFiles())


def test_partition_over_folder_limit_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("vacantia.sources.stored.MAX_FOLDERS_PER_SLICE", 2)
    stored = StoredTable(spark, str(tmp_path))
    key = F.col("key")
    untouched_folders = stored.append(
        make_key_value_df(spark, ("busy", 1), ("quiet", 1)), key
    ).folders(["quiet"])
    stored.append(make_key_value_df(spark, ("busy", 2)), key).append(
        make_key_value_df(spark, ("busy", 3)), key
    )
    assert collect_sorted_tuples(stored.read()) == [
        ("busy", 1),
        ("busy", 2),
        ("busy", 3),
        ("quiet", 1),
    ]
    assert (
        len(stored.folders(["busy"])) == 1
        and stored.folders(["quiet"]) == untouched_folders
    )


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    missing_table = StoredTable(spark, str(tmp_path / "absent"))
    assert (
        missing_table.read(if_absent="a int").columns == ["a"]
        and missing_table.read(if_absent="a int").isEmpty()
    )
    with pytest.raises(MissingInputError):
        missing_table.read()


@pytest.mark.parametrize(("fold_at_share", "folders"), [(1000, 4), (0, 2)])
def test_upsert_results_match_with_and_without_compaction(
    spark, tmp_path, monkeypatch, fold_at_share, folders
):
    monkeypatch.setattr(upserts, "FOLD_AT_SHARE", fold_at_share)
    keyed_table = upserts.KeyedTable(
        spark, str(tmp_path), upserts.MergeRule(["key"], ["n"], last_wins=True)
    )
    for batch in (
        [("a", 1), ("b", 5), ("b", 4), ("d", 0)],
        [("b", 2), ("c", 3)],
        [("a", 9)],
        [("a", 9)],
    ):
        keyed_table.upsert(make_key_value_df(spark, *batch))
    assert collect_sorted_tuples(keyed_table.read()) == [
        ("a", 9),
        ("b", 5),
        ("c", 3),
        ("d", 0),
    ]
    assert collect_sorted_tuples(
        files.read_input(spark, str(tmp_path), ordered=False)
    ) == collect_sorted_tuples(keyed_table.read())
    assert len(StoredTable(spark, str(tmp_path)).folders()) == folders


def test_scratch_tables_persist_in_checkpoint_dir_until_released(
    spark, tmp_path, monkeypatch
):
    original_get = type(spark.conf).get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda conf, key, *args: overrides.get(key) or original_get(conf, key, *args),
    )
    unscoped_df = materialize(spark.range(3))
    assert all(
        Path(urlparse(file).path).is_relative_to(tmp_path)
        for file in unscoped_df.inputFiles()
    )
    with scratch_scope():
        run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert len(list(tmp_path.glob("*/step-*"))) == 2
    assert unscoped_df.count() == 3
    release(unscoped_df)
    assert not list(tmp_path.glob("*/step-*"))


def test_small_append_avoids_listing_versions_and_compacting_large_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vacantia.sources.stored.MAX_FOLDERS_PER_SLICE", 3)
    stored = StoredTable(spark, str(tmp_path)).replace(spark.range(100_000))
    large_folders = stored.folders()
    with monkeypatch.context() as patch:
        patch.setattr(
            VersionedOutput,
            "names",
            lambda versions: pytest.fail("listed all versions"),
        )
        for _ in range(3):
            stored.append(spark.range(1))
    assert stored.folders()[:-1] == large_folders
    for stale_or_truncated_pointer in (b"1", b""):
        (VersionedOutput(spark, str(tmp_path)).root / "_latest").overwrite(
            stale_or_truncated_pointer
        )
        assert stored.read().count() == 100_003


def test_repartitions_only_inputs_with_too_few_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        store(spark.range(0, 1000, 1, count), str(tmp_path / f"{count} files"))
        for count in (1, parallelism)
    )
    assert repartition_for_parallelism(multi_file_df) is multi_file_df
    assert (
        repartition_for_parallelism(single_file_df).rdd.getNumPartitions()
        == parallelism
    )


@pytest.mark.parametrize(("rows_per_group", "is_spread"), [(1, False), (10_000, True)])
def test_repartitions_large_file_only_with_too_few_row_groups(
    spark, tmp_path, monkeypatch, rows_per_group, is_spread
):
    monkeypatch.setattr("vacantia.sources.tables._SMALLEST_SPLIT_BYTES", 1)
    path = str(tmp_path / "rows.parquet")
    pq.write_table(
        pa.table({"row_no": range(1000)}), path, row_group_size=rows_per_group
    )
    df = spark.read.parquet(path)
    assert (repartition_for_parallelism(df) is not df) == is_spread


def test_raw_responses_get_request_params_from_partition_paths(spark, tmp_path):
    for mtime, folder in enumerate(
        ("search_query=data analyst/page_no=2", "search_query=c%2B%2B/page_no=1"), 1
    ):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "answer.json").write_text('{\n  "results": []\n}')
        os.utime(tmp_path / folder / "answer.json", (mtime, mtime))
    pages_df = files.read_pages(spark, str(tmp_path))
    assert collect_sorted_tuples(
        pages_df, "page_id", "search_query", "search_location", "page_no", "payload"
    ) == [
        (1, "data analyst", None, 2, '{\n  "results": []\n}'),
        (2, "c++", None, 1, '{\n  "results": []\n}'),
    ]


def test_csv_inputs_are_cast_to_schema_and_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "skills.csv"
    path.write_text(
        '\ufeffcanonical_skill,aliases,is_emerging_ai_skill\n"B, ""b""\nline", x ,true\nA,,perhaps\n'
    )
    df = files.read_input(spark, str(path), schemas.SKILL_TAXONOMY)
    assert collect_sorted_tuples(
        df, "skill_no", "canonical_skill", "aliases", "is_emerging_ai_skill"
    ) == [
        (1, 'B, "b"\nline', " x ", True),
        (2, "A", None, None),
    ]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_input_files_are_ordered_by_name(spark, tmp_path, file_format):
    df = spark.range(0, 3000, 1, 12).select(F.col("id").cast("string"))
    df.write.format(file_format).option("header", True).save(str(tmp_path / "in"))
    numbered_rows = collect_sorted_tuples(
        files.read_input(spark, str(tmp_path / "in")), "row_no", "id"
    )
    assert [int(value) for _, value in numbered_rows] == list(range(3000))


def test_csv_export_round_trips(spark, tmp_path):
    texts = ['a,"b"', "line\nbreak\r\nagain", " padded ", "back\\slash", "é🚀", None]
    schema = "row_no bigint, text string, moment timestamp"
    df = table(
        spark,
        schema,
        [{"text": text, "moment": utc("2024-01-02 03:04:05.678901")} for text in texts],
    )
    assert collect_sorted_tuples(
        files.read_input(spark, files.export_csv(df, str(tmp_path)), schema)
    ) == collect_sorted_tuples(df)


def test_nested_values_are_exported_as_json(spark, tmp_path):
    df = table(spark, "row_no bigint, skills array<string>", [{"skills": ["C", "a,b"]}])
    assert collect_sorted_tuples(
        files.read_input(spark, files.export_csv(df, str(tmp_path)))
    ) == [(1, '["C","a,b"]')]


def test_csv_export_preserves_union_order(spark, tmp_path):
    union_df = union_in_order(
        [table(spark, "row_no bigint", [{"row_no": 10}, {"row_no": 9}])] * 2
    )
    assert collect_sorted_tuples(
        files.read_input(spark, files.export_csv(union_df, str(tmp_path)))
    ) == collect_sorted_tuples(union_df)
