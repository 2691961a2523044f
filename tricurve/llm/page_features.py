"""Per-node markup, text and position features for the main text extraction model."""

import re
from functools import cache
from typing import NamedTuple

import numpy as np

from tricurve.llm.dom import Node
from tricurve.llm.tree_field import Forest

# HTML tags for each node kind. Unlisted tags default to "container".
NODE_KINDS = {
    "container": (),
    "text": ("",),
    "paragraph": ("p", "pre", "blockquote"),
    "headline": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "list": ("ul", "ol", "dl", "li", "dt", "dd"),
    "table": ("table", "tr", "td", "th", "caption", "figure", "figcaption"),
}

# Maps each semantic role to the (tags, class/id/role attribute keywords) that indicate it.
ROLES = {
    "main": ("article main", "main articlebody"),
    "prose": ("", "article body content entry post prose story text"),
    "header": ("header hgroup", "header head masthead top topbar"),
    "furniture": (
        "aside dialog fieldset footer form menu nav",
        "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment commentlist "
        "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot "
        "footer gdpr legal login menu modal nav navbar navigation newsletter notice pager pagination popup promo rail "
        "recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
        "sponsored subscribe tags teaser toolbar trending widget",
    ),
}

# Phrases typical of notices, adverts and comment sections. Only matched against short blocks.
_BOILERPLATE_RE = re.compile(
    r"©|\b(?:cookies?|copyright|rights reserved|privacy|terms of|subscribe|newsletter|sign (?:in|up)|log ?in|"
    r"advertisement|sponsored|share (?:this|on)|follow us|read more|related|comments?|repl(?:y|ies)|says:|wrote:)"
)
_SHORT_BLOCK_CHARS = 240
_SENTENCE_CHARS = 60
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS_RE = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")

# Maps a feature name to a boolean mask over the nodes.
Flags = dict[str, np.ndarray]


class PageFeatures(NamedTuple):
    """Node kinds and features for a batch of pages, represented as one forest."""

    forest: Forest
    kinds: np.ndarray
    features: dict[str, np.ndarray]

    def matrix(self) -> np.ndarray:
        """Return the feature matrix, with one row per node and one column per feature."""
        return np.column_stack(list(self.features.values()))


def _classify_element(tag: str, names: str) -> tuple[int, ...]:
    """Return the element's kind index, followed by one flag per role."""
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_RE.findall(_MODIFIER_CLASS_RE.sub("", names))
    } | set(names.lower().split())
    kind = next(
        (index for index, tags in enumerate(NODE_KINDS.values()) if tag in tags), 0
    )
    return kind, *(
        tag in tags.split() or not tokens.isdisjoint(keywords.split())
        for tags, keywords in ROLES.values()
    )


def _text_features(node: Node) -> tuple[int, int, bool, bool]:
    has_boilerplate = 0 < len(node.text) < _SHORT_BLOCK_CHARS and bool(
        _BOILERPLATE_RE.search(node.text.lower())
    )
    return (
        len(node.text),
        node.link_chars,
        node.text.endswith((".", "!", "?", '"', "”", "。")),
        has_boilerplate,
    )


def _position_features(
    forest: Forest, name: str, region_mask: np.ndarray
) -> dict[str, np.ndarray]:
    """Flag each node's position relative to the single node of its page selected by ``region_mask``, if any."""
    inside = forest.above(region_mask) > 0
    contains_region = forest.below(region_mask) > 0
    node_ids = np.arange(len(region_mask))
    outside = contains_region[forest.root] & ~inside & ~contains_region
    region_start = forest.below(node_ids * region_mask)[forest.root]
    before = outside & (node_ids < region_start)
    after = outside & (node_ids > region_start)
    positions = {
        "inside": inside,
        "around": contains_region & ~inside,
        "before": before,
        "after": after,
    }
    return {f"{position} {name}": mask for position, mask in positions.items()}


def _role_features(
    forest: Forest,
    role_masks: Flags,
    is_headline: np.ndarray,
    block_counts: np.ndarray,
    page_share: np.ndarray,
) -> Flags:
    """Flag each node's own and inherited roles, and whether the markup places the main content elsewhere."""
    # An element containing the whole page, or the headline and most of the page, is a wrapper regardless of its role.
    has_headline_and_body = (page_share > 0.5) & (forest.below(is_headline) > 0)
    is_wrapper = (block_counts > 2) & (
        has_headline_and_body | (block_counts == block_counts[forest.root])
    )
    role_masks = role_masks | {
        name: role_masks[name] & ~is_wrapper for name in ("furniture", "header")
    }
    inherited_masks = {
        f"within {name}": forest.above(mask) > 0 for name, mask in role_masks.items()
    }

    is_main = (
        role_masks["main"] & ~inherited_masks["within furniture"] & (block_counts > 0)
    )
    main_counts = forest.below(is_main)
    beside_main = (
        (main_counts[forest.root] > 0)
        & (main_counts == 0)
        & (forest.above(is_main & (main_counts == 1)) == 0)
    )
    return role_masks | inherited_masks | {"beside main": beside_main}


def _region_features(
    forest: Forest,
    kind_masks: Flags,
    role_masks: Flags,
    prose_chars: np.ndarray,
    block_counts: np.ndarray,
) -> Flags:
    """Flag each node's position relative to its page's headline, story and core regions.

    Each text block adds its ``prose_chars`` to its container's score, and the core is the highest-scoring container.
    The story is the smallest element containing both the headline and over 15% of the page's sentence text.
    """
    node_ids = np.arange(len(prose_chars))
    parent_ids = np.maximum(forest.parents, forest.root)
    in_heading = (kind_masks["headline"] | kind_masks["heading"])[parent_ids]
    in_paragraph = (kind_masks["paragraph"] | kind_masks["list"])[parent_ids]
    outside_main = role_masks["beside main"] & ~in_heading
    prose_chars = (
        prose_chars * ~role_masks["within furniture"] * np.where(outside_main, 0.1, 1)
    )

    sentence_chars = forest.below(
        prose_chars
        * (prose_chars >= _SENTENCE_CHARS)
        * ~in_heading
        * ~role_masks["within header"]
    )
    prominence = np.where(
        kind_masks["headline"][parent_ids],
        1e6,
        ~role_masks["beside main"] / (1 + node_ids - forest.root) ** 2,
    )
    is_headline = forest.best(prose_chars * in_heading * prominence)
    is_story = forest.best(
        (node_ids + 1)
        * (forest.below(is_headline) > 0)
        * (sentence_chars > 0.15 * sentence_chars[forest.root])
    )

    is_container = kind_masks["container"] | kind_masks["table"]
    container_ids = forest.nearest(is_container)
    group_ids = forest.nearest(is_container & (block_counts > 1))
    scores = np.bincount(container_ids, prose_chars, len(node_ids)) + 0.7 * np.bincount(
        group_ids, prose_chars * (group_ids != container_ids), len(node_ids)
    )
    is_core = forest.best(scores * (1 + 2 * forest.above(is_story)))
    in_core = forest.above(is_core) > 0
    is_bare_text = kind_masks["text"] & ~in_paragraph & ~in_heading
    return {
        **_position_features(forest, "core", is_core),
        **_position_features(forest, "story", is_story),
        **_position_features(forest, "headline", is_headline),
        "in core and story": in_core & (forest.above(is_story) > 0),
        "nested in core": in_core & ~is_core[group_ids] & ~is_core[container_ids],
        "in heading": in_heading,
        "text beside main": kind_masks["text"] & outside_main,
        "loose text off core": is_bare_text & ~in_core,
        "last loose text": forest.best((node_ids + 1) * kind_masks["text"])
        & is_bare_text,
        "longest text": forest.best(prose_chars),
    }


def extract_page_features(pages: list[list[Node]]) -> PageFeatures:
    """Compute features for every node of the parsed pages. Each page's features are independent of the other pages."""
    nodes = [node for page in pages for node in page]
    page_sizes = np.array([len(page) for page in pages], np.int64)
    local_parent_ids = np.array([node.parent for node in nodes], np.int64)
    forest = Forest(
        np.where(
            local_parent_ids < 0,
            -1,
            local_parent_ids
            + np.repeat(np.cumsum(page_sizes) - page_sizes, page_sizes),
        )
    )

    cached_classify = cache(_classify_element)
    kinds, *role_flags = (
        np.array([cached_classify(node.tag, node.names) for node in nodes], np.int64)
        .reshape(-1, 1 + len(ROLES))
        .T
    )
    kind_masks = {name: kinds == index for index, name in enumerate(NODE_KINDS)}
    node_chars, link_chars, ends_sentence, has_boilerplate = (
        np.array([_text_features(node) for node in nodes], float).reshape(-1, 4).T
    )

    subtree_chars, block_counts, non_link_chars = map(
        forest.below, (node_chars, kind_masks["text"], node_chars - link_chars)
    )
    page_share = non_link_chars / np.maximum(non_link_chars[forest.root], 1)
    role_masks = _role_features(
        forest,
        {name: flag > 0 for name, flag in zip(ROLES, role_flags)},
        kind_masks["headline"],
        block_counts,
        page_share,
    )

    # Comments and teasers tend to be siblings with the same kind and subtree size.
    signatures = np.column_stack(
        [forest.parents, kinds, forest.below(np.ones(len(nodes))).astype(np.int64)]
    )
    _, signature_ids, signature_counts = np.unique(
        signatures, axis=0, return_inverse=True, return_counts=True
    )
    is_repeated = (
        (signature_counts[signature_ids] > 1)
        & (block_counts > 1)
        & ~kind_masks["table"]
        & ~forest.is_root
    )

    link_density = 1 - non_link_chars / np.maximum(subtree_chars, 1)
    block_divisor = np.maximum(block_counts, 1)
    text_stats = {
        "length": np.log1p(subtree_chars / block_divisor) / 4,
        "short": subtree_chars / block_divisor < _SENTENCE_CHARS / 2,
        "linked": link_density,
        "mostly linked": link_density > 0.6,
        "full stops": forest.below(ends_sentence) / block_divisor,
        "stock phrases": forest.below(has_boilerplate) / block_divisor,
    }
    features = {
        **kind_masks,
        **role_masks,
        **text_stats,
        **{
            f"text {name}": values * kind_masks["text"]
            for name, values in text_stats.items()
        },
        **_region_features(
            forest,
            kind_masks,
            role_masks,
            (node_chars - link_chars) * (1 - has_boilerplate),
            block_counts,
        ),
        "page": forest.is_root,
        "empty": block_counts == 0,
        "page share": page_share,
        "repeated": is_repeated,
        "within repeated": forest.above(is_repeated) > 0,
    }
    return PageFeatures(forest, kinds, features)
