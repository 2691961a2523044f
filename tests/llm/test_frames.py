import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tricurve.llm.frames import with_storage_position


def collect_positions(df):
    return dict(with_storage_position(df).select("id", "position").collect())


def test_recovers_storage_order_regardless_of_file_splits(
    spark, tmp_path, configure, any_limits
):
    for part, ids in {
        0: range(5),
        99_999: range(5, 3000),
        100_000: range(3000, 3500),
    }.items():
        pq.write_table(
            pa.table({"id": ids}),
            tmp_path / f"part-{part:05}.parquet",
            row_group_size=100,
        )
    configure("spark.sql.files.maxPartitionBytes", 4096)
    stored_df = spark.read.parquet(str(tmp_path))
    assert collect_positions(stored_df) == {i: i for i in range(3500)}
    assert collect_positions(stored_df.filter("id % 5 = 4")) == {
        i: i for i in range(4, 3500, 5)
    }


def test_assigns_positions_without_shuffle(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "table"))
    assert "hashpartitioning" not in get_executed_plan(
        with_storage_position(spark.read.parquet(str(tmp_path / "table")))
    )


def test_positions_follow_current_order_for_non_file_input(spark, many_partitions):
    assert collect_positions(spark.range(500).orderBy("id", ascending=False)) == {
        i: 499 - i for i in range(500)
    }


def test_assigns_unique_positions_to_edge_case_rows(spark):
    conflicting_cols = ["file", "index", "first", "_metadata"]
    result_df = with_storage_position(
        with_conflicting_columns(
            make_edge_case_documents(spark), *conflicting_cols, "POSITION"
        )
    )
    assert sorted(row.position for row in result_df.collect()) == list(range(14))
    assert_columns_preserved(result_df, *conflicting_cols)
    assert (
        with_storage_position(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )
