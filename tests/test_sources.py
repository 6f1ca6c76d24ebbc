from datetime import date
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from tallymill.operators.reshape import create_small_dataframe
from tallymill.sources import files
from tallymill.sources.database import read_database
from tallymill.sources.key_ranges import build_key_range_filter
from tallymill.sources.scratch import pin, get_shared_folder, short_lived_pins
from tallymill.sources.store import Store, StoredTable
from tallymill.sources.tables import ADVICE_POSTS, WEB_ORDERS, SchemaMismatchError
from tests.support import assert_same_rows, configured, make_df

SALES = StoredTable("sales", "month date, amount int", partition_by="month")
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change("first"):
        store.append(
            SALES,
            create_small_dataframe(
                spark, [(JAN, 1), (FEB, 2), (None, 3)], SALES.schema
            ),
        )
    return store


def amounts(store):
    return sorted(
        row.amount for row in Store(store.spark, store.root).read(SALES).collect()
    )


def test_partition_overwrite_preserves_other_partitions(spark, store):
    other_folders = store.folders(SALES, ["2024-02-01", "none"])
    old_folders = store.folders(SALES, ["2024-01-01"])
    with store.change():
        store.replace(
            SALES,
            create_small_dataframe(spark, [(JAN, 10)], SALES.schema),
            ["2024-01-01"],
        )
    assert amounts(store) == [2, 3, 10]
    assert set(other_folders) < set(store.folders(SALES))
    assert store.superseded_folders(SALES) == old_folders


def test_overwrite_with_empty_dataframe_drops_partition(spark, store):
    with store.change():
        store.replace(
            SALES, create_small_dataframe(spark, [], SALES.schema), ["2024-01-01"]
        )
    assert amounts(store) == [2, 3]


def test_repeated_appends_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("tallymill.sources.store.MAX_FOLDERS", 2)
    for amount in (4, 5, 6):
        with store.change():
            appended_df = store.append_and_read(
                SALES, create_small_dataframe(spark, [(JAN, amount)], SALES.schema)
            )
        assert appended_df.collect() == [(JAN, amount)]
    assert amounts(store) == [1, 2, 3, 4, 5, 6]
    assert len(store.folders(SALES, ["2024-01-01"])) == 2


def test_interrupted_transaction_is_rolled_back(spark, store):
    with pytest.raises(KeyboardInterrupt), store.change("second"):
        store.replace(SALES, create_small_dataframe(spark, [(JAN, 10)], SALES.schema))
        raise KeyboardInterrupt
    assert amounts(store) == [1, 2, 3]
    assert store.read(SALES).count() == 3
    assert store.is_done("first") and not store.is_done("second")


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = Store(spark, store.root)
    with store.change("second"):
        pass
    with pytest.raises(FileExistsError), stale_store.change("rival"):
        pass


@pytest.mark.parametrize(
    "file_format, write", [("csv", files.write_csv), ("json", files.write_json_lines)]
)
def test_text_files_round_trip(spark, tmp_path, file_format, write):
    # Synthetic post bodies covering edge cases in null handling, whitespace, escaping and Unicode.
    bodies = [None, "", " ", "\n", "￿", "\0", "\\n\\\\r\\", ' "a",\\\r\nb\n', "#null"]
    bodies.append("ёж🙂\N{COMBINING ACUTE ACCENT}\N{LINE SEPARATOR}")
    posts_df = make_df(
        spark,
        ADVICE_POSTS,
        [(1, "2024-03-10 02:30:00.000001", "ru", body) for body in bodies],
    )
    write(posts_df, str(tmp_path / "posts"))
    loaded_df = files.read_files(
        spark, ADVICE_POSTS, str(tmp_path / "posts"), file_format
    )
    assert_same_rows(loaded_df.collect(), [(*row, None) for row in posts_df.collect()])


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    invalid_df = (
        make_df(spark, WEB_ORDERS, [])
        .drop("revenue")
        .withColumnsRenamed({"category": "revenue"})
    )
    invalid_df.write.parquet(WEB_ORDERS.path(str(tmp_path)))
    with pytest.raises(
        SchemaMismatchError, match="category .* missing; revenue .* is string"
    ):
        WEB_ORDERS.read_checked(spark, str(tmp_path))


def test_jdbc_read_is_partitioned_by_key_bounds(spark):
    mock_spark = MagicMock()
    bounds_df = create_small_dataframe(spark, [(5, 900)], "low long, high long")
    mock_spark.read.load.side_effect = [bounds_df, make_df(spark, WEB_ORDERS, [])]
    read_database(
        mock_spark, WEB_ORDERS, "jdbc:made-up://shop", "order_id", connections=4
    )
    expected = {
        "partitionColumn": "order_id",
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert mock_spark.read.load.call_args.kwargs.items() >= expected.items()


def test_pin_writes_to_shared_folder(spark):
    pinned_df = pin(spark.range(3))
    assert all(
        Path(get_shared_folder(spark)).name in path for path in pinned_df.inputFiles()
    )
    assert pinned_df.count() == 3


def test_short_lived_pins_deletes_only_files_created_in_scope(spark):
    outer_df = pin(spark.range(3))
    with short_lived_pins():
        scoped_file = Path(urlparse(pin(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.parent.exists()
    assert outer_df.count() == 3


def test_shared_folder_must_be_configured_on_cluster(monkeypatch):
    monkeypatch.delenv("TALLYMILL_SCRATCH_DIR", raising=False)
    mock_spark = MagicMock(conf={"spark.sql.warehouse.dir": "file:/work/warehouse"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "local[2]"
    assert get_shared_folder(mock_spark) == "file:/work/warehouse/scratch"
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    posts_df = make_df(
        spark,
        ADVICE_POSTS,
        [(n, "2024-01-01", "en", "two\nlines") for n in range(2000)],
    )
    files.write_csv(posts_df.coalesce(1), str(tmp_path / "posts"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        loaded_df = files.read_files(
            spark, ADVICE_POSTS, str(tmp_path / "posts"), "csv"
        )
        assert loaded_df.rdd.getNumPartitions() > 3
        assert_same_rows(loaded_df.drop(files.RAW_LINE).collect(), posts_df.collect())


def test_conform_upcasts_narrower_types_and_rejects_wider_types(spark):
    expected_df = make_df(spark, WEB_ORDERS, [])
    narrower_df = expected_df.withColumns(
        {"order_id": lit(1), "revenue": lit(1).cast("decimal(9,1)")}
    )
    assert WEB_ORDERS.conform(narrower_df).dtypes == expected_df.dtypes
    wider_df = expected_df.withColumns(
        {"revision": col("order_id"), "revenue": lit(1).cast("decimal(9,3)")}
    )
    with pytest.raises(
        SchemaMismatchError, match="revision .* bigint; revenue .* decimal"
    ):
        WEB_ORDERS.conform(wider_df)


def test_jdbc_options_are_read_from_spark_conf(spark):
    mock_spark = MagicMock()
    bounds_df = create_small_dataframe(spark, [(5, 900)], "low long, high long")
    # Dummy password used only in this test.
    options = {"password": "made-up", "numPartitions": "3"}
    mock_spark.conf.getAll = {
        f"spark.tallymill.jdbc.{name}": value for name, value in options.items()
    }
    mock_spark.read.load.side_effect = [bounds_df, make_df(spark, WEB_ORDERS, [])]
    read_database(mock_spark, WEB_ORDERS, "jdbc:made-up://shop", "order_id")
    assert mock_spark.read.load.call_args.kwargs.items() >= options.items()


def test_compaction_merges_recent_appends_and_skips_large_old_folder(
    spark, monkeypatch
):
    monkeypatch.setattr("tallymill.sources.store.MAX_FOLDERS", 4)
    table = StoredTable(
        "counts",
        "id long, n long",
        key="id",
        fold=lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
    )
    store = Store(spark)
    for num_keys in (50_000, 3, 3, 3, 3):
        with store.change():
            store.append(table, spark.range(num_keys).withColumn("n", lit(1)))
    assert [spark.read.parquet(folder).count() for folder in store.folders(table)] == [
        50_000,
        3,
        3,
    ]
    assert sorted(store.read(table).filter("id < 4").collect()) == [
        (0, 5),
        (1, 5),
        (2, 5),
        (3, 1),
    ]


def test_key_range_filter_keeps_target_keys_with_few_false_positives(spark):
    def filter_keys(target_keys, all_keys):
        predicate = build_key_range_filter(
            create_small_dataframe(spark, zip(target_keys), "k long"), "k"
        )
        return [
            row.k
            for row in create_small_dataframe(spark, zip(all_keys), "k long")
            .filter(predicate)
            .collect()
        ]

    assert filter_keys([5, 6, 4000, 9000], range(10_000)) == [5, 6, 4000, 9000]
    assert filter_keys(
        [None, -(2**63), 2**63 - 1], [None, -(2**63), 0, 2**63 - 1]
    ) == [None, -(2**63), 2**63 - 1]
    assert filter_keys([], [None, 1]) == []
