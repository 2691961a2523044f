"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

import json
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tricurve.operators.lookup import Lookup
from tricurve.runtime import new_work_folder, get_shuffle_partitions

_RANGES_PER_PARTITION = 3


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct, so their names cannot collide with the added ``extra_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``result_columns``, replacing any of the same name."""
    retained_columns = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in retained_columns), *result_columns
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings, such as rules or weights, embedded in the query plan as a literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def hash_uniform(*key_columns: Column | str) -> Column:
    """Hash ``key_columns`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*key_columns), 12) + 0.5) / float(1 << 52)


def with_cumulative_offset(
    df: DataFrame,
    group_key: str,
    group_fraction: Column,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``: the total ``size`` of the preceding rows with the same ``group_key``, ordered by ``draw``.

    To avoid processing a whole group in one task, each group is split into ranges of ``draw``, in proportion to its
    ``group_fraction`` of the table. Running sums are computed per range, and only the range totals share a partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    range_id = F.floor(
        F.col("draw") * F.ceil(group_fraction * num_partitions * _RANGES_PER_PARTITION)
    )
    df = df.withColumn(
        "stretch", F.struct(F.col(group_key).alias("of"), range_id.alias("number"))
    )

    def sum_preceding(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    totals_df = df.groupBy("stretch").agg(F.sum("size").alias("size"))
    offsets_df = totals_df.select(
        "stretch",
        sum_preceding(Window.partitionBy("stretch.of").orderBy("stretch")).alias(
            "base"
        ),
    )
    local_offset = sum_preceding(
        Window.partitionBy("stretch").orderBy("draw", *tiebreakers)
    )
    return (
        df.join(offsets_df, "stretch")
        .withColumn("offset", F.col("base") + local_offset)
        .drop("stretch", "base")
    )


def _pack_with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return pack_columns(df, file=metadata["file_path"], index=metadata["row_index"])


def with_storage_position(df: DataFrame) -> DataFrame:
    """Add ``position``: each row's zero-based index across the table's Parquet part files, in file order.

    Spark orders files by size and splits them when scanning, so a sorted table's write order has to be recovered.
    Only one count per file is shuffled. Filtered-out rows may leave gaps, and input not read directly from Parquet is
    first written out as is. Duplicate rows get distinct positions, and empty input gives an empty result.
    """
    try:
        packed_df = _pack_with_file_metadata(df)
    except AnalysisException:
        staging_path = new_work_folder(df.sparkSession, "numbered")
        df.write.parquet(staging_path)
        packed_df = _pack_with_file_metadata(
            df.sparkSession.read.schema(df.schema).parquet(staging_path)
        )

    # Part numbers can exceed five digits, so sorting file names lexicographically is not enough.
    part_number = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    file_window = Window.orderBy(
        F.regexp_extract("file", "^(.*)/", 1), part_number, "file"
    )
    sizes_df = packed_df.groupBy("file").agg((F.max("index") + 1).alias("size"))
    offsets_df = sizes_df.select(
        "file", (F.sum("size").over(file_window) - F.col("size")).alias("first")
    )
    joined_df = Lookup(offsets_df, "file", "octet_length(file)").attach_to(
        packed_df, ["index"]
    )
    return unpack_columns(
        joined_df.withColumn("position", F.col("first") + F.col("index")), "position"
    )
