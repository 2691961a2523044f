"""Write tiles once as partitioned Parquet in the shared folder, to be read by every cell that needs them.

A shuffle would write each tile once per cell, and the number of cells grows quadratically with the input size.
"""

import warnings
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve.runtime import (
    TILE_ROWS,
    cores,
    new_work_folder,
    get_setting,
    get_shuffle_partitions,
)
from tricurve.sources.folders import Folder

# Column of a tile reference row that holds the path to the tile's vectors.
TILE_FOLDER_COLUMN = "tile_folder"

# Up to this many tiles, replicating the vectors is faster than writing them and reading them back.
_MAX_INLINE_TILES = 4


def create_tile_folder(spark: SparkSession, num_vectors: int) -> str | None:
    """Return a new folder path for tiles, or None if ``num_vectors`` is small or Arrow cannot open the folder."""
    if num_vectors <= _MAX_INLINE_TILES * get_setting(spark, TILE_ROWS):
        return None
    folder = new_work_folder(spark, "tiles")
    Folder(spark, folder).touch("_started")
    try:
        filesystem, marker_path = FileSystem.from_uri(f"{folder}/_started")
        if filesystem.get_file_info(marker_path).type == FileType.File:
            return f"{folder}/vectors"
    except (OSError, pa.ArrowException):
        pass
    warnings.warn(
        f"Arrow cannot open {folder}, so vectors are shuffled, which takes far more disk",
        stacklevel=2,
    )
    return None


def store_tiles(
    vectors: DataFrame, key_columns: Sequence[str], folder: str
) -> DataFrame:
    """Write one tile per distinct value of ``key_columns``. Return those columns and ``TILE_FOLDER_COLUMN``."""
    spark = vectors.sparkSession
    tile_id = F.concat(F.lit("t"), F.md5(F.to_json(F.struct(*key_columns))))
    partitioned = (
        vectors.withColumn(TILE_FOLDER_COLUMN, tile_id)
        .drop(*key_columns)
        .repartition(
            max(cores(spark), get_shuffle_partitions(spark)), TILE_FOLDER_COLUMN
        )
    )
    partitioned.write.partitionBy(TILE_FOLDER_COLUMN).parquet(folder)
    return (
        vectors.select(*key_columns)
        .distinct()
        .withColumn(
            TILE_FOLDER_COLUMN,
            F.concat(F.lit(f"{folder}/{TILE_FOLDER_COLUMN}="), tile_id),
        )
    )


class TileReader:
    """Reads vectors cell by cell, caching the previous cell's tiles to avoid rereading them."""

    def __init__(self) -> None:
        self._held: dict[str, pa.Table] = {}

    def vectors(self, rows: pa.Table) -> pa.Table:
        """Return a cell's rows with each tile reference expanded to one row per vector in the tile."""
        if TILE_FOLDER_COLUMN not in rows.column_names:
            return rows
        folders = rows[TILE_FOLDER_COLUMN].to_pylist()
        metadata = rows.drop_columns(TILE_FOLDER_COLUMN)
        self._held = {
            folder: tile for folder, tile in self._held.items() if folder in folders
        }
        for folder in set(folders) - set(self._held):
            self._held[folder] = pq.read_table(
                folder, partitioning=None, use_threads=False, pre_buffer=False
            )
        tiles = [self._held[folder] for folder in folders]
        vectors = pa.concat_tables(tiles)
        metadata = metadata.take(
            pa.concat_arrays(
                [pa.repeat(row_idx, len(tile)) for row_idx, tile in enumerate(tiles)]
            )
        )
        return pa.table(
            vectors.columns + metadata.columns,
            vectors.column_names + metadata.column_names,
        )
