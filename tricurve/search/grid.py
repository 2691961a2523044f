"""Co-locate vectors for comparison without materialising pairs or triples as rows.

Targets and candidates are hash-partitioned into tiles of bounded size. A *cell* is one target tile with one or two
candidate tiles, and every pair or triple belongs to exactly one cell. Small inputs are replicated to their cells in one
shuffle. Large inputs are written once, tile by tile, and only references to each cell's tiles are shuffled. Vectors are
never broadcast, and distinct keys keep cell sizes balanced even with skewed groups: a group that holds a third of the
vectors simply gets more tiles.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil, isqrt, sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tricurve.runtime import (
    BROADCAST_BYTES,
    TILE_ROWS,
    checkpoint,
    cores,
    get_max_tasks,
    get_setting,
    get_shuffle_partitions,
)
from tricurve.search.cell import Cell, PairCache
from tricurve.search.tiles import (
    TILE_FOLDER_COLUMN,
    TileReader,
    create_tile_folder,
    store_tiles,
)

# Optional boolean column on candidates. If present, pairs without a lead candidate are excluded.
LEAD = "lead"

# Whether the cells of a task share targets or pairs. Per-target results benefit from the first, others from the second.
SAME_TARGETS, SAME_PAIRS = "targets", "pairs"

# Target tiles are larger because a cell's pairs are built once and reused for all its targets.
TARGET_TILE_FACTOR = 4

# Minimum tile size when a small input is split into more tiles than memory requires to keep all cores busy.
MIN_TILE_ROWS = 64

_SMALL_GRID_CELLS = 32

# Storing a vector costs about as much as shuffling it this many times.
_LOW_REPLICATION_FACTOR = 2

# Tasks per core: low enough for each to aggregate many cells with the same targets, high enough to avoid stragglers.
RUNS_PER_CORE = 8

# Task count multiplier that reduces collisions between groups. Empty tasks have negligible overhead.
_SPARE_TASKS = 4

# Maps a cell to batches of result rows, each a dict of equal-length columns.
Kernel = Callable[[Cell], Iterator[dict]]


class Tiling(NamedTuple):
    """Tile assignment for about ``size`` vectors. Rows with equal ``by`` columns are assigned to the same cells.

    ``to_cells`` explodes each row into one row per ``cell``, using only those columns. They include ``target_tiles``,
    and cells whose IDs differ by a multiple of it have the same targets.
    """

    members: DataFrame
    by: Sequence[str]
    to_cells: Callable[[DataFrame], DataFrame]
    size: int

    def grid(self, columns: Sequence[str], cells: int, **options) -> "Grid":
        """Build a grid by replicating the given ``columns`` of each vector to its cells."""
        replicated_df = self.to_cells(
            repartition_for_replication(self.members, cells)
        ).select(*columns, "cell")
        return Grid(replicated_df, cells, tiling=self, **options)

    def stored(self) -> DataFrame | None:
        """Write the tiles and return one row per tile and cell, or None if the vectors should be shuffled instead."""
        folder = create_tile_folder(self.members.sparkSession, self.size)
        if folder is None:
            return None
        (num_replicas,) = (
            self.to_cells(self.members.groupBy(*self.by).count())
            .selectExpr("sum(count)")
            .first()
        )
        if (num_replicas or 0) <= _LOW_REPLICATION_FACTOR * self.size:
            return None
        return self.to_cells(store_tiles(self.members, self.by, folder))


@dataclass(frozen=True)
class Grid:
    """Vectors replicated to the ``cells`` that need them. A ``tiling`` can avoid materialising all these ``rows``."""

    rows: DataFrame
    cells: int
    groups: Sequence[str] = ()
    needs_targets: bool = True
    cell_type: type[Cell] = Cell
    tiling: Tiling | None = None
    runs: str = SAME_TARGETS

    def apply(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on every cell and return the group columns followed by the columns of ``schema``.

        In ``schema``, ``{target}`` and ``{key}`` are placeholders for the target and candidate key types.
        """
        groups = list(self.groups)
        needs_targets = self.needs_targets
        cell_type = self.cell_type
        dtypes = dict(self.rows.dtypes)
        output_schema = StructType.fromDDL(
            ", ".join(
                [
                    *(f"{name} {dtypes[name]}" for name in groups),
                    schema.format(**dtypes),
                ]
            )
        )
        arrow_schema = to_arrow_schema(output_schema)
        reader = TileReader()
        pair_cache = PairCache() if self.runs == SAME_PAIRS else None

        def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell = cell_type(reader.vectors(pa.Table.from_batches(batches)))
            if needs_targets and not cell.has_both_sides:
                return
            if pair_cache:
                pair_cache.lend_to(cell)
            for columns in kernel(cell):
                num_rows = len(next(iter(columns.values())))
                if num_rows:
                    group_columns = {
                        name: pa.repeat(cell.candidate_rows[name][0], num_rows)
                        for name in groups
                    }
                    yield pa.record_batch(group_columns | columns).cast(arrow_schema)

        return (
            self._dealt_out()
            .groupBy("task", *groups, "cell")
            .applyInArrow(process_cell, output_schema)
        )

    def _dealt_out(self) -> DataFrame:
        """Distribute cells evenly across tasks. Spark sizes partitions by bytes, a poor proxy for a cell's cost."""
        spark, df = self.rows.sparkSession, self.rows
        num_tasks = min(max(self.cells, cores(spark)), get_max_tasks(spark))
        num_slots, slot = F.lit(num_tasks), F.col("cell")
        if self.tiling and (tiles_df := self.tiling.stored()) is not None:
            df, num_tasks = tiles_df, min(num_tasks, RUNS_PER_CORE * cores(spark))
            if self.runs == SAME_PAIRS:
                # Consecutive cells differ only in their targets, so a task combines each pair once and reuses it.
                num_slots = F.lit(num_tasks)
                slot = F.expr(f"cell * {num_tasks} DIV {self.cells}")
            elif self.groups:
                # Give each group a proportional share of the tasks, so cells per task match the ungrouped case.
                # Groups start at hashed offsets, and the extra tasks reduce collisions between large groups.
                num_slots = F.expr(
                    f"target_tiles * ceil({num_tasks} * (cells / {self.cells}) / target_tiles)"
                )
                num_tasks *= _SPARE_TASKS
            else:
                # Pin each task to one target tile, so it reads the tile once and merges results without a shuffle.
                num_slots = F.expr(
                    f"IF(target_tiles > {num_tasks}, {num_tasks}, {num_tasks} - {num_tasks} % target_tiles)"
                )
        group_offset = F.hash(*self.groups).cast("long") if self.groups else F.lit(0)
        task_id = (
            F.pmod(group_offset + F.pmod(slot, num_slots), F.lit(num_tasks))
            .cast("int")
            .alias("task")
        )
        columns = [
            name
            for name in df.columns
            if name in (*self.rows.columns, TILE_FOLDER_COLUMN)
        ]
        return df.select(*columns, task_id).repartitionById(num_tasks, "task")


def build_triple_grid(
    targets: DataFrame,
    candidates: DataFrame,
    groups: Sequence[str] = (),
    runs: str = SAME_TARGETS,
    tile_scale: int = 1,
) -> Grid:
    """Build a grid that matches each target with each unordered candidate pair in its group exactly once.

    ``tile_scale`` multiplies the number of vectors per tile.
    """
    tile_rows = (
        tile_scale * TARGET_TILE_FACTOR * get_setting(targets.sparkSession, TILE_ROWS)
    )
    grid = _assign_triple_cells(
        union_and_checkpoint(targets, candidates),
        groups,
        build_tile_count_sql("count(target)", tile_rows),
        tile_scale,
    )
    return replace(grid, runs=runs)


def build_pair_grid(candidates: DataFrame) -> Grid:
    """Build a grid without targets that covers each unordered candidate pair exactly once."""
    grid = _assign_triple_cells(
        union_and_checkpoint(candidates.where("false"), candidates),
        (),
        target_tiles="1",
    )
    return replace(grid, needs_targets=False)


def build_single_grid(
    targets: DataFrame, candidates: DataFrame, groups: Sequence[str] = ()
) -> Grid:
    """Build a grid that matches each target with each individual candidate in its group exactly once."""
    spark = targets.sparkSession
    members = union_and_checkpoint(targets, candidates)
    tile_rows = 2 * get_setting(spark, TILE_ROWS)
    desired_tiles = 1 if groups else isqrt(cores(spark))
    tile_count_exprs = {
        "target_tiles": build_tile_count_sql("count(target)", tile_rows, desired_tiles),
        "tiles": build_tile_count_sql("count(key)", tile_rows, desired_tiles),
    }
    with_counts_df, num_cells, num_vectors = _with_tile_counts(
        members, groups, tile_count_exprs, cells="bigint(target_tiles) * tiles"
    )
    own_tile_sql = "IF(key IS NULL, pmod(xxhash64(target), target_tiles), pmod(xxhash64(key), tiles)) AS own_tile"
    tiled_df = with_counts_df.selectExpr("*", "key IS NULL AS is_target", own_tile_sql)

    def explode_to_cells(df: DataFrame) -> DataFrame:
        candidate_cells_sql = (
            "sequence(own_tile * target_tiles, (own_tile + 1) * target_tiles - 1)"
        )
        cell_ids_sql = f"IF(is_target, sequence(own_tile, cells - 1, target_tiles), {candidate_cells_sql})"
        return df.selectExpr("*", f"explode({cell_ids_sql}) AS cell")

    tile_keys = [*groups, "target_tiles", "cells", "is_target", "own_tile"]
    return Tiling(tiled_df, tile_keys, explode_to_cells, num_vectors).grid(
        members.columns, num_cells, groups=groups
    )


class DiagonalSampler(NamedTuple):
    """A balanced sample of the cells that grows to cover all of them as ``width`` increases.

    Each candidate tile is paired with itself and the next ``width - 1`` tiles, wrapping around, and each tile pair is
    matched with a number of target tiles proportional to ``width``. Both tile counts are powers of two, so all tiles
    on the same side are sampled equally often.
    """

    target_tiles: int
    tiles: int
    width: int

    @property
    def pair_share(self) -> float:
        """The fraction of all pairs covered by the sample."""
        return min(1.0, (2 * self.width - 1) / self.tiles)

    @property
    def meetings(self) -> int:
        """The number of target tiles each sampled pair is compared with."""
        return min(
            self.target_tiles, self.width * max(1, self.target_tiles // self.tiles)
        )

    def grid(self, members: DataFrame) -> Grid:
        """Build the sampled grid from ``members``, the union of targets and candidates.

        Tile pair p consists of tile ``p % tiles`` and the tile at offset ``p DIV tiles`` from it.
        """
        target_tiles = self.target_tiles
        num_tiles = self.tiles
        cells_per_pair = self.meetings
        num_tile_pairs = min(self.width * num_tiles, num_tiles * (num_tiles + 1) // 2)
        num_cells = num_tile_pairs * cells_per_pair
        members = repartition_for_replication(members, num_cells)

        target_cells_sql = f"explode(sequence(pmod(xxhash64(target), {target_tiles}), {num_cells - 1}, {target_tiles})) AS cell"
        pair_ids_sql = f"array_distinct(array(gap * {num_tiles} + tile, gap * {num_tiles} + pmod(tile - gap, {num_tiles})))"
        candidates = (
            members.where("key IS NOT NULL")
            .selectExpr("*", f"pmod(hash(key), {num_tiles}) AS tile")
            .selectExpr(
                "*",
                f"explode(sequence(0L, {(num_tile_pairs - 1) // num_tiles})) AS gap",
            )
            .selectExpr(
                "*",
                f"explode(filter({pair_ids_sql}, pair -> pair < {num_tile_pairs})) AS pair",
            )
            .selectExpr(
                *members.columns,
                "tile",
                f"pmod(IF(pair % {num_tiles} = tile, tile + gap, tile - gap), {num_tiles}) AS partner",
                f"explode(sequence(pair * {cells_per_pair}, (pair + 1) * {cells_per_pair} - 1)) AS cell",
            )
        )
        return Grid(
            candidates.unionByName(
                members.where("key IS NULL").selectExpr("*", target_cells_sql), True
            ),
            num_cells,
        )


def union_and_checkpoint(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union targets and candidates, and checkpoint the result so that counting it does not cause recomputation.

    The target key column is renamed to ``target``. All other columns are passed through to the cells.
    """
    targets = targets.where("key IS NOT NULL").withColumnRenamed("key", "target")
    return checkpoint(
        targets.unionByName(
            candidates.where("key IS NOT NULL"), allowMissingColumns=True
        )
    )


def build_tile_count_sql(
    row_count_sql: str, tile_rows: int, desired_tiles: int = 1
) -> str:
    """Return SQL for the tile count: ``desired_tiles`` given enough rows, more if tiles would exceed ``tile_rows``."""
    return f"int(greatest(ceil({row_count_sql} / {tile_rows}), least({desired_tiles}, ceil({row_count_sql} / {MIN_TILE_ROWS}))))"


def count_tiles_for_parallelism(spark: SparkSession) -> int:
    """Return the number of candidate tiles needed to give every core a tile pair."""
    return ceil(sqrt(2 * cores(spark)))


def repartition_for_replication(members: DataFrame, cells: int) -> DataFrame:
    """Hash-partition rows based on the cell count to avoid skew, since some are replicated far more than others."""
    if cells <= _SMALL_GRID_CELLS:
        return members
    spark = members.sparkSession
    return members.repartition(
        min(cells, max(cores(spark), get_shuffle_partitions(spark))), "target", "key"
    )


def _with_tile_counts(
    members: DataFrame,
    groups: Sequence[str],
    tile_count_exprs: dict[str, str],
    cells: str,
) -> tuple[DataFrame, int, int]:
    """Add each group's tile counts and the derived ``cells`` count to its rows.

    Return the DataFrame, the total number of cells and the total number of vectors.
    """
    agg_exprs = [
        F.expr(f"{expr} AS {name}")
        for name, expr in (tile_count_exprs | {"members": "count(*)"}).items()
    ]
    group_counts_df = (
        members.groupBy(*groups).agg(*agg_exprs).selectExpr("*", f"{cells} AS cells")
    )
    if groups:
        total_exprs = [
            "sum(cells)",
            "sum(members)",
            "sum(octet_length(to_json(struct(*))))",
        ]
        num_cells, num_vectors, estimated_bytes = (
            group_counts_df.selectExpr(*total_exprs).fillna(0).first()
        )
        fits_broadcast = estimated_bytes <= get_setting(
            members.sparkSession, BROADCAST_BYTES
        )
        with_counts_df = members.join(
            F.broadcast(group_counts_df) if fits_broadcast else group_counts_df,
            list(groups),
        )
    else:
        global_counts = group_counts_df.first().asDict()
        num_cells = global_counts["cells"]
        num_vectors = global_counts["members"]
        with_counts_df = members.selectExpr(
            "*", *[f"{value} AS {name}" for name, value in global_counts.items()]
        )
    return with_counts_df.where("cells > 0"), num_cells, num_vectors


def _assign_triple_cells(
    members: DataFrame, groups: Sequence[str], target_tiles: str, tile_scale: int = 1
) -> Grid:
    """Assign vectors to the cells ``(low, high, target_tile)``, where ``low <= high`` are candidate tiles.

    Each target is replicated to every tile pair. Each candidate is replicated to every target tile, once per tile
    paired with its own. Lead candidates occupy the first tiles, and ``low`` ranges over those tiles only.
    """
    spark = members.sparkSession
    tile_rows = tile_scale * get_setting(spark, TILE_ROWS)
    desired_tiles = 1 if groups else count_tiles_for_parallelism(spark)
    is_lead_sql = LEAD if LEAD in members.columns else "true"
    tile_count_exprs = {
        "target_tiles": target_tiles,
        "lead_tiles": build_tile_count_sql(
            f"count_if(key IS NOT NULL AND {is_lead_sql})", tile_rows, desired_tiles
        ),
        "other_tiles": build_tile_count_sql(f"count_if(NOT {is_lead_sql})", tile_rows),
    }
    pair_count_sql = "(bigint(lead_tiles) * (lead_tiles + 1 + 2 * other_tiles) DIV 2)"
    with_counts_df, num_cells, num_vectors = _with_tile_counts(
        members, groups, tile_count_exprs, cells=f"target_tiles * {pair_count_sql}"
    )

    candidate_tile_sql = f"IF({is_lead_sql}, pmod(xxhash64(key), lead_tiles), lead_tiles + pmod(xxhash64(key), other_tiles))"
    own_tile_sql = f"IF(key IS NULL, pmod(xxhash64(target), target_tiles), {candidate_tile_sql}) AS own_tile"
    tiled_df = with_counts_df.selectExpr("*", "key IS NULL AS is_target", own_tile_sql)

    target_tile_ids_sql = (
        "IF(is_target, array(own_tile), sequence(0L, target_tiles - 1))"
    )
    tile_ids_sql = "IF(is_target, sequence(0L, lead_tiles - 1), array(own_tile))"
    partner_ids_sql = (
        "sequence(IF(is_target, tile, 0), IF(tile < lead_tiles, tiles, lead_tiles) - 1)"
    )
    # Pairs of distinct tiles are numbered in row-major order. A tile paired with itself is half the work, so
    # self-pairs come last to balance the load across the final tasks.
    pair_id_sql = f"IF(low < high, low * tiles - (low + 1) * (low + 2) DIV 2 + high, {pair_count_sql} - 1 - low)"

    def explode_to_cells(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(
                "*",
                "lead_tiles + other_tiles AS tiles",
                f"explode({target_tile_ids_sql}) AS target_tile",
            )
            .selectExpr("*", f"explode({tile_ids_sql}) AS tile")
            .selectExpr("*", f"explode({partner_ids_sql}) AS partner")
            .selectExpr(
                "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
            )
            .selectExpr("*", f"{pair_id_sql} * target_tiles + target_tile AS cell")
        )

    tile_keys = [*groups, *tile_count_exprs, "cells", "is_target", "own_tile"]
    return Tiling(tiled_df, tile_keys, explode_to_cells, num_vectors).grid(
        [*members.columns, "tile", "partner"], num_cells, groups=groups
    )
