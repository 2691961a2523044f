"""Streaming jobs for watched triples."""

from collections.abc import Mapping
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricurve.functions.combiners import COMBINERS
from tricurve.functions.matrices import safe_divide, nan_to_null
from tricurve.operators.lookup import (
    Lookup,
    VectorLookup,
    attach_vectors,
    fits_broadcast,
)
from tricurve.runtime import HOT_KEY_ROWS, checkpoint, cores, get_setting
from tricurve.search.cell import slices
from tricurve.streaming.daily import daily_values_of_records, feed_records
from tricurve.streaming.job import StreamJob
from tricurve.watches import WatchedSeries

# Maps each watch column that references a series to the kind of that series.
_SERIES_KIND_BY_COLUMN = {
    "stock": "stock",
    "y1_article": "article",
    "y2_article": "article",
}

# Splits a hot key holding a third of a feed's rows into tasks of about 1% of the feed each.
_NUM_SALT_BUCKETS = 32

# Number of histories sorted and aggregated at a time, to bound memory usage.
_AGGREGATION_BATCH_ROWS = 256


class WatchAlerts(StreamJob):
    """Scores incoming watches against static series and appends an alert for each match."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        series: WatchedSeries,
        thresholds: Mapping[str, float],
    ):
        super().__init__(spark, base_dir)
        self.series, self.thresholds = series, thresholds
        self.sink = self.table(
            "alerts", "watch_id bigint, stock string, combiner string, score double"
        )

    def changes(self, watches: DataFrame) -> DataFrame:
        return watches

    def for_sink(self, batch_id: str, changes: DataFrame) -> DataFrame:
        return self.series.matches(changes, self.thresholds)


class RunningCosines(StreamJob):
    """Maintains cosine scores for static watches over each stock's priced days as prices and views stream in.

    Each batch rescores only the watches that reference a changed series. Scores are recomputed from the stored
    daily values, because adjusting running sums for late rows would accumulate rounding errors.

    Streaming state is used only to deduplicate views. Each batch stores one row of partial daily aggregates per
    series, and these rows are merged when a watch is rescored.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str, watches: DataFrame):
        super().__init__(spark, base_dir)
        self.sink = self.table(
            "pieces",
            "kind string, key string, vec array<double>",
            ["key", "kind"],
            replacing=False,
        )
        self.scores = self.table(
            "scores", "watch_id bigint, n_days bigint, score double", key=["watch_id"]
        )

        candidates = watches.filter("stock IS NOT NULL AND y1_article <> y2_article")
        valid_watches = candidates.filter(F.col("combiner").isin(*COMBINERS))
        series_exprs = [
            f"named_struct('kind', '{kind}', 'key', {col}) AS {col}"
            for col, kind in _SERIES_KIND_BY_COLUMN.items()
        ]
        self.watches = checkpoint(
            valid_watches.selectExpr("watch_id", "combiner", *series_exprs)
        )
        self.watched, self.watch_count = (
            checkpoint(_distinct_series(self.watches)),
            self.watches.count(),
        )
        self.few_watched = fits_broadcast(self.watched, "octet_length(key)")

    def changes(self, prices: DataFrame, view_log: DataFrame) -> DataFrame:
        return feed_records(
            self._if_watched(prices, "stock"), self._if_watched(view_log, "article")
        )

    def for_sink(self, batch_id: str, changes: DataFrame) -> DataFrame:
        interleaved = F.expr(
            "flatten(collect_list(array(double(unix_date(day)), value))) AS vec"
        )
        return daily_values_of_records(changes).groupBy("kind", "key").agg(interleaved)

    def _if_watched(self, df: DataFrame, kind: str) -> DataFrame:
        """Filter out unwatched series to keep them out of the state store.

        A stream cannot be counted up front to detect hot keys, so the non-broadcast join salts every key.
        """
        watched_keys = self.watched.filter(F.col("kind") == kind).selectExpr(
            f"key AS {kind}"
        )
        if self.few_watched:
            return df.join(F.broadcast(watched_keys), kind, "left_semi")
        salted_df = df.withColumn(
            "salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
        replicated_keys = watched_keys.withColumn(
            "salt", F.expr(f"explode(sequence(0L, {_NUM_SALT_BUCKETS - 1}))")
        )
        return salted_df.join(replicated_keys, [kind, "salt"], "left_semi").drop("salt")

    def mentions(self, batch_id: str) -> DataFrame:
        """Return each watch once per series of its own that the batch changed. Hot keys are split across tasks."""
        changed = (
            self.sink.written_by(batch_id)
            .selectExpr("struct(kind, key) AS series", "true AS touched")
            .distinct()
        )
        changed_lookup = Lookup(changed, "series", "octet_length(series.key)")
        by_series = self.watches.withColumn(
            "series", F.explode(F.array(*_SERIES_KIND_BY_COLUMN))
        )
        return (
            changed_lookup.attach_to(by_series, ["watch_id"])
            .filter("touched")
            .select(*self.watches.columns)
        )

    def follow_up(self, batch_id: str) -> None:
        num_partitions = max(
            cores(self.spark),
            ceil(self.watch_count / get_setting(self.spark, HOT_KEY_ROWS)),
        )
        affected = checkpoint(
            self.mentions(batch_id).repartition(num_partitions, "watch_id").distinct()
        )

        histories = VectorLookup(
            _build_history_vectors(self.sink.read(among=_distinct_series(affected)))
        )
        keyed = affected.withColumns(
            {col: _series_join_key(F.col(col)) for col in _SERIES_KIND_BY_COLUMN}
        )
        joined = attach_vectors(
            keyed, **dict.fromkeys(_SERIES_KIND_BY_COLUMN, histories)
        ).filter("stock_vec IS NOT NULL")
        cosine = F.arrow_udf(_cosines_on_priced_days, "double")(
            "combiner", *[f"{col}_vec" for col in _SERIES_KIND_BY_COLUMN]
        )
        self.scores.merge(
            batch_id,
            joined.withColumns(
                {"n_days": F.expr("size(stock_vec) DIV 2"), "score": cosine}
            ),
        )

    def read(self) -> DataFrame:
        return self.scores.read()


def _distinct_series(watches: DataFrame) -> DataFrame:
    return watches.select(F.inline(F.array(*_SERIES_KIND_BY_COLUMN))).distinct()


def _series_join_key(series: Column) -> Column:
    """Build a ``kind:key`` string join key. Joining on the struct would shuffle the vectors twice."""
    return F.concat_ws(":", series["kind"], series["key"])


def _build_history_vectors(partial_aggregates: DataFrame) -> DataFrame:
    """Build one vector per series of interleaved day numbers and values, in ascending day order."""

    @F.arrow_udf("array<double>")
    def aggregate_histories(kinds: pa.Array, histories: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _aggregate_by_day(kinds[chunk], histories[chunk])
                for chunk in slices(len(kinds), _AGGREGATION_BATCH_ROWS)
            ]
        )

    grouped = partial_aggregates.groupBy("kind", "key").agg(
        F.flatten(F.collect_list("vec")).alias("vec")
    )
    return grouped.select(
        _series_join_key(F.struct("kind", "key")).alias("key"),
        aggregate_histories("kind", "vec").alias("vec"),
    )


def _aggregate_by_day(kinds: pa.Array, histories: pa.Array) -> pa.Array:
    """Sort and aggregate each history by day, taking the maximum price for stocks and total views for articles."""
    keys, values = _flatten_histories(histories)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    row_indices, days = np.divmod(keys[order[group_starts]], 1 << 32)
    is_stock = pc.equal(kinds, "stock").to_numpy(zero_copy_only=False)[row_indices]
    values = np.where(
        is_stock,
        *(
            ufunc.reduceat(values[order], group_starts)
            for ufunc in (np.maximum, np.add)
        ),
    )
    offsets = 2 * np.searchsorted(row_indices, np.arange(len(histories) + 1))
    return pa.ListArray.from_arrays(
        offsets, np.column_stack([days - (1 << 31), values]).ravel()
    )


def _flatten_histories(histories: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten histories into packed ``(row, day)`` keys and their values.

    The row index occupies the upper 32 bits, so keys sort by row and then by day.
    """
    days, values = histories.flatten().to_numpy().reshape(-1, 2).T
    row_indices = np.repeat(
        np.arange(len(histories)),
        histories.value_lengths().fill_null(0).to_numpy() // 2,
    )
    return (row_indices << 32) + (1 << 31) + days.astype(np.int64), values


def _lookup_values(histories: pa.Array, keys: np.ndarray) -> np.ndarray:
    """Look up values by packed ``(row, day)`` key, returning 0 for missing keys."""
    history_keys, values = _flatten_histories(histories)
    positions = np.searchsorted(history_keys, keys)
    return np.where(
        np.append(history_keys, -1)[positions] == keys,
        np.append(values, 0)[positions],
        0,
    )


def _cosines_on_priced_days(
    combiners: pa.Array, stocks: pa.Array, firsts: pa.Array, seconds: pa.Array
) -> pa.Array:
    keys, prices = _flatten_histories(stocks)
    row_indices = keys >> 32
    y1_views = _lookup_values(firsts, keys)
    y2_views = _lookup_values(seconds, keys)
    combiner_indices = pc.index_in(combiners, pa.array(list(COMBINERS))).to_numpy()[
        row_indices
    ]
    combined = np.choose(
        combiner_indices,
        [combine(y1_views, y2_views) for combine in COMBINERS.values()],
    )
    dot, *squared_norms = (
        np.bincount(row_indices, terms, len(stocks))
        for terms in (prices * combined, prices**2, combined**2)
    )
    return nan_to_null(safe_divide(dot, np.sqrt(squared_norms).prod(axis=0)))
