"""Main text extraction from web pages using a tree-structured conditional random field (CRF) over the DOM.

Every block-level element and text block is a node labelled as content or boilerplate; an element is content if any of
its text is. Parent-child potentials couple the labels, so well-written paragraphs in a comment section score lower and
one-word paragraphs in an article score higher. Sum-product message passing gives exact marginals.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricurve.functions.matrices import from_matrix, to_matrix
from tricurve.llm.dom import Node, parse_html
from tricurve.llm.frames import pack_columns, unpack_columns
from tricurve.llm.page_features import NODE_KINDS, extract_page_features
from tricurve.llm.texts import text_blocks
from tricurve.llm.tree_field import Forest, TreeCRF, fit_tree_crf

BLOCK_SEPARATOR = "\n\n"

# Prior log-odds based on the markup. Training starts from these weights and regularises towards them.
_PRIOR_WEIGHTS = {
    "text": 1.0,
    "within furniture": -3.0,
    "beside main": -2.0,
    "text mostly linked": -2.0,
}


def _parse_pages(pages: list[bytes]) -> list[list[Node]]:
    return [parse_html(page.decode("utf-8-sig", "replace")) for page in pages]


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for html_block in text_blocks(batch["html"]):
            pages, batch_slice = _parse_pages(html_block), batch.slice(
                offset, len(html_block)
            )
            offset += len(html_block)
            article_blocks = [
                {" ".join(part.split()) for part in text.split(BLOCK_SEPARATOR)}
                for text in batch_slice["text"].to_pylist()
            ]
            is_content = [
                not node.tag and node.text in blocks
                for page, blocks in zip(pages, article_blocks)
                for node in page
            ]
            page_features = extract_page_features(pages)
            forest = page_features.forest
            node_ids = np.arange(len(is_content))
            yield pa.record_batch(
                {
                    "draw": batch_slice["draw"].take(np.cumsum(forest.is_root) - 1),
                    "node": node_ids - forest.root,
                    "up": np.where(forest.is_root, 0, node_ids - forest.parents),
                    "kind": page_features.kinds,
                    "label": (forest.below(np.array(is_content)) > 0).astype(np.int64),
                    "features": from_matrix(page_features.matrix()),
                }
            )


def fit_page_model(
    labelled_df: DataFrame, max_pages: int = 1000, max_nodes: int = 100_000
) -> TreeCRF:
    """Fit a tree CRF on ``(html, text)`` rows, where ``text`` is the article with blocks separated by blank lines.

    Trains on at most ``max_pages`` pages, sampled by hash, and at most ``max_nodes`` of their nodes. Rows with nulls
    and duplicate rows are dropped. If no pages remain, returns the markup-based prior.
    """
    feature_names = extract_page_features([]).features
    prior = TreeCRF(
        np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in feature_names]),
        np.zeros((len(NODE_KINDS), 2, 2)),
    )

    pages_df = labelled_df.select(
        "html", F.make_valid_utf8("text").alias("text")
    ).dropna()
    pages_df = pages_df.withColumn("draw", F.xxhash64("html", "text"))
    sample_keys_df = pages_df.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample_df = pages_df.join(
        F.broadcast(sample_keys_df), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    schema = "draw bigint, node bigint, up bigint, kind bigint, label bigint, features array<double>"
    nodes = (
        sample_df.mapInArrow(_extract_labelled_nodes, schema)
        .orderBy("draw", "node")
        .limit(max_nodes)
        .toArrow()
    )
    if not nodes.num_rows:
        return prior
    parent_offsets, kinds, labels = (
        nodes[name].to_numpy() for name in ("up", "kind", "label")
    )
    forest = Forest(
        np.where(
            parent_offsets > 0, np.arange(len(parent_offsets)) - parent_offsets, -1
        )
    )
    return fit_tree_crf(forest, to_matrix(nodes["features"]), kinds, labels, prior)


def _extract_articles(
    html_block: list[bytes], model: TreeCRF, threshold: float
) -> Iterator[str]:
    pages = _parse_pages(html_block)
    page_features = extract_page_features(pages)
    is_content = (
        model.chances(page_features.forest, page_features.matrix(), page_features.kinds)
        > threshold
    )
    for page, start in zip(pages, np.flatnonzero(page_features.forest.is_root)):
        yield BLOCK_SEPARATOR.join(
            node.text
            for node in compress(page, is_content[start : start + len(page)])
            if node.text
        )


def extract_main_text(
    pages_df: DataFrame, model: TreeCRF, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` whose content probability exceeds ``threshold``.

    Blocks are joined in document order with blank lines. Scripts, styles, form controls and hidden elements are always
    excluded. A null or empty page, or one without content, yields an empty string. Pages are parsed in full, even if
    long, deeply nested or malformed. Each is processed independently, so duplicate rows get the same text and no
    shuffle is needed. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        articles = (
            _extract_articles(html_block, model, threshold)
            for html_block in text_blocks(htmls)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in articles])

    return unpack_columns(
        pack_columns(pages_df, text=main_text(F.col("html").cast("string"))), "text"
    )
