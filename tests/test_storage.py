from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.sources.published import publish, read_published, list_active_versions
from reelwright.sources.schema import RECORD_SCHEMA, leaf_paths, prune_schema
from reelwright.sources.upsert_table import UpsertTable
from reelwright.workspace import Staged, shared_folder
from tests.support import table, collect_sorted_tuples

UPSERT_SCHEMA = "key long, version long, text string"


def make_upsert_table(spark, table_dir: Path, **options) -> UpsertTable:
    return UpsertTable(
        spark,
        str(table_dir),
        StructType.fromDDL(UPSERT_SCHEMA),
        ["key"],
        ["version"],
        **options,
    )


def failing_rows(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    return spark.range(0, 8, 1, 4).selectExpr(
        "id AS key", "9L AS version", "if(id < 7, 'new', raise_error('lost')) AS text"
    )


def test_prune_schema_keeps_only_requested_fields():
    assert len(RECORD_SCHEMA) == 27
    paths = ["id", "credits.crew.job", "genres.name"]
    assert leaf_paths(prune_schema(RECORD_SCHEMA, paths)) == paths


def test_failed_publish_keeps_previous_version_active(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, output_dir)
    publish(spark.range(2), output_dir)
    with pytest.raises(PySparkException):
        publish(failing_rows(spark), output_dir)
    assert collect_sorted_tuples(read_published(spark, output_dir)) == [(0,), (1,)]

    published = publish(spark.range(3), output_dir, metrics={"total": F.sum("id")})
    assert (published.count, published.metrics) == (3, {"total": 3})
    assert read_published(spark, output_dir).count() == 3


def test_publish_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    first_version = publish(spark.range(1), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert first_version.read().count() == 1


def test_upserts_keep_highest_version_per_key_across_compaction(spark, tmp_path):
    upsert_table = make_upsert_table(spark, tmp_path, max_versions=2)
    assert upsert_table.read().isEmpty()
    for batch in (
        [(1, 5, "kept")],
        [(2, 1, "old")],
        [(1, 4, "late")],
        [(2, 2, None), (2, 2, None)],
    ):
        upsert_table.merge(table(spark, batch, UPSERT_SCHEMA))
    assert collect_sorted_tuples(upsert_table.read()) == [(1, 5, "kept"), (2, 2, None)]
    assert collect_sorted_tuples(
        UpsertTable.open(spark, str(tmp_path)).read()
    ) == collect_sorted_tuples(upsert_table.read())
    assert len(list_active_versions(spark, str(tmp_path))) == 2
    with pytest.raises(ValueError, match="only changes"):
        read_published(spark, str(tmp_path))


def test_many_small_merges_do_not_rewrite_large_base(spark, tmp_path):
    base_df = spark.range(0, 200_000, 1, 2).selectExpr(
        "id AS key", "0L AS version", "md5(string(id)) AS text"
    )
    make_upsert_table(spark, tmp_path).replace(base_df)
    upsert_table = make_upsert_table(spark, tmp_path, keep_replaced=2)
    for batch_id in range(1, 36):
        upsert_table.merge(
            table(spark, [(batch_id % 20, batch_id, "new")], UPSERT_SCHEMA), batch_id
        )

    *delta_versions, base_version = list_active_versions(spark, str(tmp_path))
    assert base_version.number == 1
    assert (
        spark.read.parquet(*(version.location for version in delta_versions)).count()
        == 20 + 4
    )
    assert len(list(tmp_path.iterdir())) == 1 + len(delta_versions) + 2
    assert collect_sorted_tuples(
        upsert_table.read().filter("version > 0"), "version"
    ) == [(batch_id,) for batch_id in range(16, 36)]


def test_base_is_compacted_with_similar_sized_deltas_but_not_deleted_by_another_writer(
    spark, tmp_path
):
    make_upsert_table(spark, tmp_path).replace(
        table(spark, [(1, 1, "base")], UPSERT_SCHEMA)
    )
    upsert_table = make_upsert_table(spark, tmp_path, max_versions=3, keep_replaced=0)
    for key in (2, 3, 4):
        upsert_table.merge(table(spark, [(key, 1, "new")], UPSERT_SCHEMA))
    assert [
        version.number for version in list_active_versions(spark, str(tmp_path))
    ] == [5, 4]
    assert sorted(path.name[:9] for path in tmp_path.iterdir()) == [
        "v00000001",
        "v00000004",
        "v00000005",
    ]
    assert collect_sorted_tuples(upsert_table.read(), "key") == [(1,), (2,), (3,), (4,)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    upsert_table = make_upsert_table(spark, tmp_path)
    upsert_table.replace(table(spark, [(1, 1, "old")], UPSERT_SCHEMA))
    with pytest.raises(PySparkException):
        upsert_table.merge(failing_rows(spark))
    assert collect_sorted_tuples(upsert_table.read()) == [(1, 1, "old")]
    upsert_table.merge(failing_rows(spark).filter("key = 1"))
    assert collect_sorted_tuples(upsert_table.read()) == [(1, 9, "new")]


def test_replayed_batch_returns_originally_written_rows(spark, tmp_path):
    upsert_table = make_upsert_table(spark, tmp_path, max_versions=1)
    upsert_table.merge(table(spark, [(1, 1, "first")], UPSERT_SCHEMA), batch_id=0)
    assert collect_sorted_tuples(
        upsert_table.merge(table(spark, [(1, 2, "again")], UPSERT_SCHEMA), batch_id=0)
    ) == [(1, 1, "first")]
    assert collect_sorted_tuples(upsert_table.read()) == [(1, 1, "first")]


def test_staged_table_uses_checkpoint_dir_and_discards_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    staged = Staged(spark.range(4), largest=F.max("id"))
    assert (staged.count, staged.metrics) == (4, {"largest": 3})
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    staged.discard()
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
