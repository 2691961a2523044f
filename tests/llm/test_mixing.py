import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    assert_native_plan,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tricurve.llm import jobs
from tricurve.llm.mixing import (
    MAX_SOURCES,
    mix_sources,
    build_period_schedule,
    tempered_weights,
)

WEIGHTS = {"web": 0.5, "books": 0.3, "code": 0.15, None: 0.05}


def earliest_deadline_first(quotas, num_slots):
    weights = [Fraction(quota, sum(quotas)) for quota in quotas]
    served = [0] * len(quotas)
    order = []
    for slot in range(num_slots):
        released = [
            lane
            for lane, weight in enumerate(weights)
            if math.floor(served[lane] / weight) <= slot
        ]
        order.append(
            min(
                released, key=lambda lane: math.ceil((served[lane] + 1) / weights[lane])
            )
        )
        served[order[-1]] += 1
    return order


@pytest.fixture(scope="module")
def corpus(spark):
    sources = (
        ["web"] * 900
        + ["books"] * 150
        + ["code"] * 100
        + [None] * 50
        + ["unlisted"] * 20
    )
    return spark.createDataFrame(
        [(n, "é" * (n % 23 + 1), source) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


@pytest.mark.parametrize(
    "quotas", [[1], [1, 1, 1], [10, 6, 3, 1], [50, *[1] * 50], [7, 11, 13, 17, 19, 2]]
)
def test_period_schedule_matches_sequential_scheduler(spark, quotas):
    schedule = build_period_schedule(spark, quotas).orderBy("slot").collect()
    assert [row.lane for row in schedule] == earliest_deadline_first(
        quotas, sum(quotas)
    )
    assert all(row.release <= row.slot < row.deadline for row in schedule)


def test_every_prefix_is_within_one_block_of_target_weights(corpus):
    mixed_df = mix_sources(corpus, WEIGHTS, block_size=32)
    assert_native_plan(mixed_df)
    rows = mixed_df.collect()
    blocks = sorted({(row.slot, row.source, row.block) for row in rows})
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks))) and len(
        blocks
    ) > 300

    block_counts = Counter()
    for slot, source, block in blocks:
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - Fraction(str(weight)) * (slot + 1)) < 1
            for name, weight in WEIGHTS.items()
        )
    assert len({row.doc_id for row in rows if row.source == "books"}) == 150


def test_spans_are_contiguous_and_cover_whole_documents(corpus):
    rows = (
        mix_sources(corpus, WEIGHTS, block_size=32, max_epochs=9)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == [
        0,
        *(row.position + row.span_size for row in rows[:-1]),
    ]
    first_epoch_bytes = Counter()
    for row in rows:
        if row.epoch == 0:
            assert row.span_start == first_epoch_bytes[row.doc_id]
            first_epoch_bytes[row.doc_id] += row.span_size
    assert first_epoch_bytes == {
        doc_id: 2 * (doc_id % 23 + 1) for doc_id in range(1200)
    }


def test_order_depends_on_seed_not_partitioning(corpus, configure):
    def collect_order(docs, seed):
        return [
            row.doc_id
            for row in mix_sources(docs, WEIGHTS, 1, size=F.lit(1), seed=seed)
            .orderBy("slot")
            .collect()
        ]

    baseline = collect_order(corpus, 1)
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_order(corpus.repartition(5), 1) == baseline != collect_order(corpus, 2)
    )
    assert len(baseline) == len(set(baseline))


def test_tempered_weights_upweight_small_sources(corpus):
    weights = tempered_weights(
        corpus.filter("source IN ('web', 'code')"), 0.5, F.lit(1), resolution=100
    )
    assert weights == {"web": 75, "code": 25}


def test_max_shortfall_prevents_truncation_by_tiny_source(spark):
    source_expr = "CASE WHEN id = 0 THEN 'stray' WHEN id <= 200 THEN 'small' ELSE string(id % 2) END AS source"
    docs = spark.range(20_000).selectExpr("id AS doc_id", source_expr)
    unit_size = F.lit(1)
    weights = tempered_weights(docs, size=unit_size, max_lift=1.5)
    assert (weights["stray"], weights["small"]) == (1, 15)
    assert mix_sources(docs, weights, 1, size=unit_size).count() < 2000
    assert (
        mix_sources(docs, weights, 1, size=unit_size, max_shortfall=0.01).count()
        > 20_000 / 1.5
    )


@pytest.mark.parametrize(
    "source",
    [
        pytest.param(
            "IF(id < 300, string(id), IF(id % 2 = 0, 'web', NULL))",
            id="hundreds of strays",
        ),
        pytest.param(
            f"IF(id <= {MAX_SOURCES}, nullif(string(id), '0'), 'web')",
            id="thousands of strays",
        ),
        pytest.param(
            "IF(id < 12000, string(id DIV 25), IF(id < 12420, 's' || id % 30, 'web'))",
            id="too big to pool",
        ),
    ],
)
def test_long_tail_sources_do_not_truncate_mix(spark, tmp_path, source):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', 4000) AS text", f"{source} AS source"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    first_epoch_df = jobs.mixed_stream(spark, str(tmp_path)).filter("epoch = 0")
    doc_sizes = first_epoch_df.groupBy("doc_id", "source").sum("span_size").collect()
    mixed_ids = (
        corpus_pipeline.mix_by_source_weights(spark, docs, str(tmp_path))
        .select("doc_id")
        .collect()
    )
    assert (
        len(doc_sizes) == 20_000
        and len(mixed_ids) == len(set(mixed_ids)) >= 20_000 * 2 / 3
    ), (len(doc_sizes), len(mixed_ids))
    assert set(doc_sizes) == set(
        docs.select("doc_id", "source", F.length("text")).collect()
    )


def test_mixes_edge_case_documents(spark):
    docs = with_conflicting_columns(
        make_edge_case_documents(spark), "size", "draw", "lane", "offset", "SLOT"
    )
    mixed_df = mix_sources(
        docs, {"odd": 5, "web": 1, None: 1, "absent": 9}, block_size=1, size=F.lit(None)
    )
    assert sorted(row.slot for row in mixed_df.collect()) == list(range(14))
    assert_columns_preserved(mixed_df, "size", "draw", "lane", "offset")
    mixed_by_bytes_df = mix_sources(
        make_edge_case_documents(spark), {"odd": 1, "web": 0}
    )
    assert mixed_by_bytes_df.filter("span_start = 0").count() == 10


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert mix_sources(empty_df, tempered_weights(empty_df)).count() == 0


@pytest.mark.parametrize("weights", [{"web": -1}, {"web": math.pi, "code": 1}])
def test_rejects_invalid_weights(corpus, weights):
    with pytest.raises(ValueError):
        mix_sources(corpus, weights)
