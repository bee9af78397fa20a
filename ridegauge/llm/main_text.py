"""Extract the main text of web pages with a graphical model over their DOM trees.

Each element is classified as *frame* (an ancestor of the article), *content* or *clutter* (boilerplate). Parent-child
potentials propagate evidence between elements, and an element's text is kept if its content probability exceeds 0.5.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.batches import lengths_to_offsets, blockwise_udf, to_struct_array
from ridegauge.llm.corpus import bounded_sample, text_or_empty, with_struct_fields
from ridegauge.llm.dom import (
    FEATURES,
    PARAGRAPH_TAGS,
    Page,
    extract_node_features,
    parse_page,
)
from ridegauge.llm.tree_model import (
    Potentials,
    fit_potentials,
    build_forest,
    compute_marginals,
)
from ridegauge.session import checkpoint

FRAME, CONTENT, CLUTTER = range(3)
MAX_TRAINING_PAGES = 256
# Prior weights for (frame, content, clutter). They determine the result for cases the training data does not cover.
_PRIOR_BY_FEATURE = {
    "chrome_markup": (0, 0, 10),
    "chrome_name": (0, 0, 8),
    "inside_chrome": (0, 0, 3),
    "article_markup": (0, 10, 0),
    "inside_article": (0, 1, 0),
    "above_article": (5, 0, 0),
    "beside_article": (0, 0, 2),
    "article_name": (0, 1, 0),
    "densest": (0, 7, 0),
    "above_densest": (6, 0, -2),
    "beside_densest": (0, 0, 1.5),
    "headed": (0, 1.5, 0),
    "link_list": (0, 0, 7),
    "link_share": (0, 0, 1),
    "prose_share": (0, 4, 0),
}
PRIOR_POTENTIALS = Potentials(
    node=np.array([_PRIOR_BY_FEATURE[name] for name in FEATURES], float),
    edge=np.array([(-1, -3, 0), (-8, 0, -3), (-8, -8, 0)], float),
)


def _utf8_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def extract_main_text(pages: DataFrame, model: Potentials) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, and a ``confidence`` score. Requires no shuffle.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces. Confidence is the
    probability of each keep-or-drop decision, averaged over the page's prose. Null, empty and textless pages give an
    empty text with confidence 1; malformed HTML is parsed on a best-effort basis. Rows are processed independently.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        parsed_pages = [parse_page(html) for html in html_batch.to_pylist()]
        forest = build_forest(
            [extract_node_features(page) for page in parsed_pages],
            [page.parents() for page in parsed_pages],
        )
        content_probs = np.split(
            compute_marginals(forest, model)[0][:, CONTENT],
            lengths_to_offsets([len(p.nodes) for p in parsed_pages])[1:-1],
        )
        texts = [
            page.text_of((probs > 0.5).tolist())
            for page, probs in zip(parsed_pages, content_probs)
        ]
        return to_struct_array(
            text=pa.array(texts, pa.string()),
            confidence=list(map(_extraction_confidence, parsed_pages, content_probs)),
        )

    return with_struct_fields(
        pages, blockwise_udf(extract, "text string, confidence double")(_utf8_html())
    )


def _extraction_confidence(page: Page, content: np.ndarray) -> float:
    expected_error = np.minimum(content, 1 - content) @ [
        node.own_prose for node in page.nodes
    ]
    return 1 - expected_error / max(page.nodes[0].prose, 1)


def fit_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    prior_weight: float = 20.0,
) -> Potentials:
    """Train on a hash-based sample of at most ``max_pages`` rows of ``html`` and ground-truth main ``text``.

    Each page is also included without its markup and name features, so the model learns to classify pages without
    semantic markup by structure. Rows with a null in either column are ignored. Returns the prior if no rows remain.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            page = parse_page(row["html"])
            feature_variants = [
                extract_node_features(page, use_markup).ravel()
                for use_markup in (True, False)
            ]
            states = _derive_node_labels(page, row["text"])
            yield pa.record_batch(
                {
                    "features": feature_variants,
                    "parents": [page.parents()] * 2,
                    "states": [states] * 2,
                }
            )

    valid_pages = labelled_pages.dropna(subset=["html", "text"]).select(
        _utf8_html().alias("html"), "text"
    )
    sample = bounded_sample(valid_pages, F.xxhash64("html", "text"), max_pages)
    trees = sample.mapInArrow(
        build_examples,
        "features array<double>, parents array<long>, states array<long>",
    ).collect()
    if not trees:
        return PRIOR_POTENTIALS
    features, parents, states = zip(*trees)
    forest = build_forest(
        [np.reshape(values, (-1, len(FEATURES))) for values in features], parents
    )
    return fit_potentials(
        forest, np.concatenate(states), PRIOR_POTENTIALS, prior_weight
    )


def _derive_node_labels(page: Page, main_text: str) -> list[int]:
    """Derive node states from ``main_text``, rooting the content at the deepest container that holds all of it."""
    target_text = "".join(main_text.split())
    parents = page.parents()
    matched_chars = [0] * len(page.nodes)
    for node, text in page.runs:
        if node and (stripped_text := "".join(text.split())) in target_text:
            matched_chars[node.number] += len(stripped_text)
    for index in reversed(range(1, len(parents))):
        matched_chars[parents[index]] += matched_chars[index]
    states = [CLUTTER] * len(parents)
    if not matched_chars[0]:
        return states
    required_chars = min(matched_chars[0], len(target_text))
    content_root = max(
        node.number
        for node in page.nodes
        if matched_chars[node.number] >= required_chars
        and node.tag not in PARAGRAPH_TAGS
    )
    for index in range(content_root, len(parents)):
        if index == content_root or (
            matched_chars[index] and states[parents[index]] == CONTENT
        ):
            states[index] = CONTENT
    while (content_root := parents[content_root]) >= 0:
        states[content_root] = FRAME
    return states


def label_pages_from_markup(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Label up to ``max_pages`` training pages from their article markup, for crawls without manual labels."""

    def extract_article_text(html: str) -> str | None:
        page = parse_page(html)
        return (
            page.text_of(
                extract_node_features(page)[:, FEATURES.index("inside_article")]
            )
            or None
        )

    article_pages = pages.select(_utf8_html().alias("html")).filter(
        F.col("html").rlike(r"(?i)<(article|main)\b")
    )
    label_udf = blockwise_udf(
        lambda html_batch: pa.array(
            map(extract_article_text, html_batch.to_pylist()), pa.string()
        ),
        "string",
    )
    return checkpoint(
        bounded_sample(article_pages, F.xxhash64("html"), max_pages).withColumn(
            "text", label_udf("html")
        )
    )
