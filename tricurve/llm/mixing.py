"""Source interleaving that keeps every prefix of the training stream at the target proportions.

Implements proportionate-fair scheduling (Baruah et al., "Proportionate Progress", 1996). Each source's documents are
shuffled, concatenated and split into fixed-size blocks, and each slot of the stream holds one block. Block ``k``
of a source with weight ``w`` is released at slot ``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Every
slot is assigned the released block with the earliest deadline, so after any ``t`` slots a source's block count differs
from ``w * t`` by less than one. The ``lane`` column is a source's index in the schedule.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tricurve.llm.frames import (
    with_cumulative_offset,
    literal_table,
    pack_columns,
    hash_uniform,
    unpack_columns,
)
from tricurve.runtime import checkpoint

# The schedule's period, in slots, is the weights' common denominator. These limits bound the size of one period, which
# depends only on the weights and is broadcast.
MAX_SOURCES = 4096
MAX_PERIOD = 1 << 16

_OUTPUT_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "span_start",
    "span_size",
    "position",
)

# For each slot, select the minimum (deadline, source) among the sources whose next block has been released.
_EARLIEST_DEADLINE_FIRST_SQL = """
aggregate(
    sequence(0L, period - 1),
    named_struct(
        'served', array_repeat(0L, size(quotas)),
        'turns', CAST(array() AS ARRAY<STRUCT<deadline BIGINT, lane INT, turn BIGINT, release BIGINT>>)),
    (state, slot) -> aggregate(
        array(array_min(filter(
            transform(state.served, (turn, lane) -> named_struct(
                'deadline', ((turn + 1) * period + quotas[lane] - 1) DIV quotas[lane],
                'lane', lane,
                'turn', turn,
                'release', turn * period DIV quotas[lane])),
            block -> block.release <= slot))),
        state,
        (so_far, chosen) -> named_struct(
            'served', transform(so_far.served, (turn, lane) -> turn + IF(lane = chosen.lane, 1, 0)),
            'turns', array_append(so_far.turns, chosen))),
    state -> state.turns)
"""


def text_bytes() -> Column:
    """Return the default document size: the length of ``text`` in UTF-8 bytes."""
    return F.octet_length("text")


def _clamp_size(size: Column | None) -> Column:
    return F.greatest((text_bytes() if size is None else size).cast("bigint"), F.lit(1))


def _collect_source_sizes(sizes_df: DataFrame) -> dict[str | None, int]:
    totals = (
        sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; put the small ones under a common name"
        )
    return dict(totals)


def tempered_weights(
    docs_df: DataFrame,
    exponent: float = 0.5,
    size: Column | None = None,
    resolution: int = 1000,
    max_lift: float = math.inf,
) -> dict[str | None, int]:
    """Return integer weights proportional to source size raised to ``exponent``, summing to about ``resolution``.

    An exponent of 1 preserves the corpus proportions and 0 weights all sources equally. Each weight is capped at
    ``max_lift`` times the source's share of the corpus, so small sources are not exhausted long before the others.
    The minimum weight of 1 overrides this cap, so very small sources are exhausted early; ``mix_tempered`` pools those.
    """
    sizes = _collect_source_sizes(
        docs_df.select(F.col("source").cast("string"), _clamp_size(size).alias("size"))
    )
    return _compute_tempered_weights(sizes, exponent, resolution, max_lift)


def _compute_tempered_weights(
    sizes: dict[str | None, int], exponent: float, resolution: int, max_lift: float
) -> dict[str | None, int]:
    corpus_size = sum(sizes.values())
    remaining_mass = sum(source_size**exponent for source_size in sizes.values())
    weights, remaining_weight = {}, resolution
    for source in sorted(sizes, key=sizes.get):
        mass = sizes[source] ** exponent
        target_weight = remaining_weight * mass / remaining_mass
        max_weight = max_lift * resolution * sizes[source] / corpus_size
        weights[source] = max(
            1, round(target_weight) if target_weight <= max_weight else int(max_weight)
        )
        remaining_weight = remaining_weight - min(target_weight, max_weight)
        remaining_mass = remaining_mass - mass
    return weights


def _weights_to_quotas(weights: list[float]) -> list[int]:
    """Return the smallest integers exactly proportional to the weights, using their printed decimal values."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    if period > MAX_PERIOD:
        raise ValueError(
            f"round the weights: their common denominator is {period}, above {MAX_PERIOD}"
        )
    return [int(weight / total * period) for weight in exact_weights]


def build_period_schedule(spark: SparkSession, quotas: list[int]) -> DataFrame:
    """Return ``(slot, deadline, lane, turn, release)`` for one period, giving lane ``i`` ``quotas[i]`` slots."""
    quotas_df = literal_table(
        spark,
        [(quotas, sum(quotas))] if quotas else [],
        "quotas array<bigint>, period bigint",
    )
    return quotas_df.selectExpr(
        f"posexplode({_EARLIEST_DEADLINE_FIRST_SQL}) AS (slot, chosen)"
    ).select("slot", "chosen.*")


def _schedule_blocks(
    blocks_df: DataFrame, schedule_df: DataFrame, period: int
) -> DataFrame:
    """Add the absolute release, deadline and slot to ``(lane, quota, block)`` rows by repeating the schedule."""
    scheduled_df = blocks_df.withColumn("turn", F.expr("block % quota")).join(
        F.broadcast(schedule_df), ["lane", "turn"]
    )
    period_offset = F.expr("block DIV quota") * period
    return scheduled_df.withColumns(
        {name: F.col(name) + period_offset for name in ("release", "deadline", "slot")}
    )


def _epoch_boundary_blocks(
    lanes_df: DataFrame, block_size: int, max_epochs: int
) -> DataFrame:
    """Return two blocks per lane: the first past its final epoch (``missing``) and the last of its first epoch."""
    stack_args = f"true, (total * {max_epochs} - 1) DIV {block_size} + 1, false, (total - 1) DIV {block_size}"
    return lanes_df.selectExpr(
        "lane", "quota", f"stack(2, {stack_args}) AS (missing, block)"
    )


def _slots_to_cover(
    coverage: float, totals: list[int], quotas: list[int], block_size: int
) -> int:
    """Return the slot count that guarantees the fraction ``coverage`` of the corpus is emitted, excluding repeats."""
    period, corpus_size = sum(quotas), sum(totals)

    def covered_size(num_slots: int) -> int:
        return sum(
            min(total, num_slots * quota // period * block_size)
            for total, quota in zip(totals, quotas)
        )

    return bisect_left(
        range((corpus_size // block_size + 1) * period),
        coverage * corpus_size,
        key=covered_size,
    )


def _stream_length(
    boundaries: list[Row], shortfall_budget: float, min_slots: int
) -> int:
    """Return the number of slots in the stream.

    The stream ends when all lanes are fully covered, or earlier once it has at least ``min_slots`` slots and the total
    quota of exhausted lanes exceeds ``shortfall_budget``.
    """
    full_coverage_slots = max(
        (boundary.slot + 1 for boundary in boundaries if not boundary.missing),
        default=0,
    )
    for slot, quota in sorted(
        (boundary.slot, boundary.quota) for boundary in boundaries if boundary.missing
    ):
        shortfall_budget -= quota
        if shortfall_budget < 0:
            return min(max(slot, min_slots), full_coverage_slots)
    return full_coverage_slots


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str | None, float],
    block_size: int = 8192,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
    max_shortfall: float = 0.0,
    min_coverage: float = 0.0,
) -> DataFrame:
    """Interleave ``(doc_id, source)`` rows according to ``weights``, returning one row per document span in a block.

    ``size`` is the document size, by default the byte length of ``text``; use ``lit(1)`` to mix by document count. The
    added columns are the source's normalised ``weight``, the zero-based ``epoch`` (pass over the source), the source's
    ``block`` with its ``release``, ``deadline`` and ``slot``, the span of the document in that block (``span_start``,
    ``span_size``), and the span's ``position`` in the stream.

    The stream ends when every source is fully covered, or earlier if one exhausts ``max_epochs``. Any data remaining in
    the other sources is dropped to preserve the proportions. Only a source's final block can be partial. Sources
    totalling up to the fraction ``max_shortfall`` of the weight may be exhausted without ending the stream; their later
    slots stay empty. Any number of sources may be exhausted until the fraction ``min_coverage`` of the total document
    size is covered; with 1, no document is dropped as surplus.

    A null source is valid and uses the key None. Sources without a positive weight are excluded, and weights of absent
    sources are ignored. Null or empty documents have size 1, and long ones span several blocks. Duplicate rows and null
    ids are treated as ordinary documents. Deadline ties are broken by ascending source name. Empty input returns an
    empty DataFrame.
    """
    if (
        block_size < 1
        or max_epochs < 1
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            "block_size and max_epochs must be positive, and no weight may be negative"
        )
    spark = docs_df.sparkSession
    size = _clamp_size(size)
    sort_key = hash_uniform(F.lit(seed), "doc_id", size)
    packed_df = pack_columns(
        docs_df, source=F.col("source").cast("string"), size=size, draw=sort_key
    )

    has_weight = F.col("source").isin(
        [source for source, weight in weights.items() if weight and source is not None]
    )
    totals = _collect_source_sizes(
        packed_df.filter(
            F.when(F.isnull("source"), bool(weights.get(None))).otherwise(has_weight)
        )
    )
    quotas = _weights_to_quotas([weights[source] for source in totals])
    lanes_df = literal_table(
        spark,
        zip(totals, range(len(totals)), quotas, totals.values()),
        "lane_source string, lane int, quota bigint, total bigint",
    )
    schedule_df = checkpoint(build_period_schedule(spark, quotas))
    period = sum(quotas)
    boundaries = _schedule_blocks(
        _epoch_boundary_blocks(lanes_df, block_size, max_epochs), schedule_df, period
    ).collect()
    min_slots = _slots_to_cover(min_coverage, list(totals.values()), quotas, block_size)
    num_slots = _stream_length(boundaries, max_shortfall * period, min_slots)

    packed_df = packed_df.join(
        F.broadcast(lanes_df), F.col("source").eqNullSafe(F.col("lane_source"))
    )
    spans_df = (
        with_cumulative_offset(
            packed_df, "lane", F.col("total") / max(sum(totals.values()), 1), ["size"]
        )
        .withColumn("epoch", F.expr(f"explode(sequence(0, {max_epochs - 1}))"))
        .withColumn("start", F.expr("offset + epoch * total"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))"
            ),
        )
        .withColumn("span_start", F.expr(f"greatest(block * {block_size} - start, 0)"))
        .withColumn(
            "span_size",
            F.expr(f"least((block + 1) * {block_size} - start, size) - span_start"),
        )
    )
    stream_df = _schedule_blocks(spans_df, schedule_df, period).filter(
        F.col("slot") < num_slots
    )
    stream_df = stream_df.withColumn(
        "position", F.expr(f"slot * {block_size} + (start + span_start) % {block_size}")
    )
    return unpack_columns(
        stream_df.withColumn("weight", F.col("quota") / max(period, 1)),
        *_OUTPUT_COLUMNS,
    )


def mix_tempered(
    docs_df: DataFrame,
    max_lift: float,
    exponent: float = 0.5,
    size: Column | None = None,
    resolution: int = 1000,
    **options: float,
) -> DataFrame:
    """Mix any number of sources using ``tempered_weights``, forwarding ``options`` to ``mix_sources``.

    Sources so small that the minimum weight would upsample them by more than ``max_lift`` are pooled and scheduled as
    one, weighted by their combined size. Their rows keep the original ``source``, but ``weight`` and ``block`` refer to
    the pool.
    """
    packed_df = pack_columns(
        docs_df,
        doc_id=F.col("doc_id"),
        source=F.col("source").cast("string"),
        size=_clamp_size(size),
    )
    totals_df = checkpoint(packed_df.groupBy("source").agg(F.sum("size").alias("size")))
    corpus_size = totals_df.agg(F.sum("size")).first()[0] or 0
    sizes = _collect_source_sizes(
        totals_df.filter(F.col("size") >= corpus_size / (max_lift * resolution))
    )
    if pooled_size := corpus_size - sum(sizes.values()):
        source_names = [source for source in sizes if source is not None]
        # The pool name sorts after all other names, so it cannot collide with them.
        pool_name = max(source_names, default="") + "+"
        is_unpooled = F.when(F.isnull("source"), None in sizes).otherwise(
            F.col("source").isin(source_names)
        )
        packed_df = packed_df.withColumn(
            "source", F.when(is_unpooled, F.col("source")).otherwise(pool_name)
        )
        sizes[pool_name] = pooled_size
    stream_df = mix_sources(
        packed_df,
        _compute_tempered_weights(sizes, exponent, resolution, max_lift),
        size=F.col("size"),
        **options,
    )
    return unpack_columns(stream_df, *_OUTPUT_COLUMNS)
