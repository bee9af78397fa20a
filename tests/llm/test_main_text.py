import html
import re
from itertools import product

import numpy as np
import pytest

from ridegauge.llm.corpus import read_corpus
from ridegauge.llm.main_text import (
    PRIOR_POTENTIALS,
    extract_main_text,
    fit_content_model,
    label_pages_from_markup,
)
from ridegauge.llm.queries import page_texts
from ridegauge.llm.tree_model import (
    Potentials,
    fit_potentials,
    build_forest,
    compute_marginals,
)
from tests.llm.corpora import prose, with_clashing_columns

# Synthetic HTML pages.
ONE = prose(1, 60)
TWO = prose(2, 45)
OTHER = prose(3, 25)
BODY = f"<h1>The title</h1><p>{ONE}<p>{TWO}</p>"
MAIN = f"The title {ONE} {TWO}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(6)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<article class='item'><p>{prose(seed, 70)}</p></article>"
    for seed in range(10, 40)
)
LAYOUTS = {
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main>{BODY}</main><aside><p>{OTHER}</aside><footer>{OTHER}": MAIN,
    f"<div id=topMenu>{NAV_LINKS_HTML}</div><div class='post-body'>{BODY}</div><div class=sidebar><p>{OTHER}</div>": MAIN,
    f"<div>{NAV_LINKS_HTML}</div><div><div>{BODY}</div><div><p>Buy now</p></div></div><div>All rights reserved</div>": MAIN,
    f"<div class=b7>{NAV_LINKS_HTML}</div><div class=c4ad1f>{BODY}</div><div class=e0><p>{ONE}<p>{ONE}<p>{OTHER}</div>": MAIN,
    f"<div><h1>Site</h1></div><div><p>{ONE}<p>{TWO}</div><div><p>{OTHER}</div>": f"{ONE} {TWO}",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY}<tr><td>All rights reserved</table>": MAIN,
    f"<article>{BODY}<div class=ad>{OTHER}</div><form><label>Mail</label></form>{NAV_LINKS_HTML}</article>": MAIN,
    f"<article>{BODY}<section id=comments><h2>Remarks</h2>{COMMENTS_HTML}</section></article>": MAIN,
    f"<div class=cookie-notice>{OTHER}</div><div>{BODY}</div><div class=comment-list>{COMMENTS_HTML}</div>": MAIN,
    f"<body class=has-sidebar><form><nav>{NAV_LINKS_HTML}</nav><div class=with-sidebar>{BODY}</div></form></body>": MAIN,
    f"<main><article>{BODY}</article><div><article><p>{OTHER}</p></article></div></main>": MAIN,
    f"<div><h1>The title</h1><div><p>{ONE}</p></div><div><p>{TWO}</p></div></div><div>{NAV_LINKS_HTML}</div>": MAIN,
    f"<title>T</title><script>x='<p>no</p>'</script><style>p{{}}</style><!-- no --><![if x]>{BODY}<p hidden>no": MAIN,
    "<article><p>A&amp;B &#233;&#x41; <b>bo</b>ld,\n  <a href=x>link</a><br>next<span class=ad>no</span></p>"
    "<ul><li>one<li>two</ul><table><tr><td>3<td>4</table><p><a href=y>only a link</a>"
    "<pre><span class=comment># code</span></pre></article>": "A&B éA bold, link next one two 3 4 only a link # code",
    f"<header><h1>Site</h1></header><article><header><h1>The title</h1></header><p>{ONE}<p>{TWO}</article>": MAIN,
    f"<div>{NAV_LINKS_HTML}</div><div><div class=entry-header><h1>The title</h1></div><div><p>{ONE}<p>{TWO}</div></div>": MAIN,
    f"<article><header>Posted in news</header>{BODY}<p aria-hidden=true>{OTHER}</article>": MAIN,
    f"<div class=has-sidebar><article>{BODY}</article></div><div id=comments>{COMMENTS_HTML}</div>": MAIN,
    f"<form><div id=menu>{NAV_LINKS_HTML}</div><div id=content><p>{ONE}<p>{TWO}</div></form>": f"{ONE} {TWO}",
    "plain text, 1 < 2": "plain text, 1 < 2",
    f"<p>bad &#{'9' * 5000}; &#xD800;": "bad \ufffd \ufffd",
    "<div>" * 3000 + ONE: ONE,
    f"<article>{f'<p>{ONE}</p>' * 4000}</article>": " ".join([ONE] * 4000),
    f"<nav>{NAV_LINKS_HTML}</nav><footer>{OTHER}</footer>": "",
    "": "",
    None: "",
}


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    parents = [-1, 0, 0, 1, 1, 3]
    features = rng.normal(size=(6, 2))
    model = Potentials(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    unary = features @ model.node
    node_beliefs = np.zeros((6, 3))
    edge_beliefs = np.zeros((3, 3))
    for states in product(range(3), repeat=6):
        edges = ([states[parent] for parent in parents[1:]], states[1:])
        weight = np.exp(unary[range(6), states].sum() + model.edge[edges].sum())
        node_beliefs[range(6), states] += weight
        np.add.at(edge_beliefs, edges, weight)
    actual = compute_marginals(build_forest([features] * 2, [parents] * 2), model)
    assert actual[0] == pytest.approx(
        np.vstack([node_beliefs] * 2) / node_beliefs[0].sum()
    )
    assert actual[1] == pytest.approx(2 * edge_beliefs / node_beliefs[0].sum())


def test_training_learns_that_child_state_matches_parent():
    zero_prior = Potentials(np.zeros((1, 2)), np.zeros((2, 2)))
    parents = [-1, 0, 1]
    forest = build_forest(
        [np.array([[sign], [0], [0]]) for sign in (1, -1)] * 20, [parents] * 40
    )
    states = np.array([1, 1, 1, 0, 0, 0] * 20)
    marginals, _ = compute_marginals(
        forest, fit_potentials(forest, states, zero_prior, prior_weight=0.1)
    )
    assert marginals[range(len(states)), states].min() > 0.9


def test_trained_model_generalizes_to_unseen_layouts(spark, data_root):
    model = fit_content_model(
        label_pages_from_markup(read_corpus(spark, str(data_root / "sf0.01"), "pages"))
    )
    assert not np.allclose(model.edge, PRIOR_POTENTIALS.edge)
    pages_df = with_clashing_columns(
        spark.createDataFrame([(page_html,) for page_html in LAYOUTS], "html string")
    )
    for row in extract_main_text(pages_df, model).collect():
        assert row.text == LAYOUTS[row.html], row.html[:80]
        assert 0.5 <= row.confidence <= 1 and row["_record"] == "_record"


def test_labels_override_the_prior(spark):
    pages = [
        (
            f"<article><p>{prose(n, 30)}</p></article><aside><p>{prose(-n, 9)}</p></aside>",
            n,
        )
        for n in range(1, 60)
    ]
    labelled_df = spark.createDataFrame(
        [(page, f"{prose(n, 30)} {prose(-n, 9)}") for page, n in pages],
        ["html", "text"],
    )
    model = fit_content_model(labelled_df.filter("hash(html) > 0"), prior_weight=0.01)
    assert (
        extract_main_text(labelled_df.withColumnRenamed("text", "wanted"), model)
        .filter("text != wanted")
        .isEmpty()
    )


def test_extracts_article_text_from_generated_pages(spark, small):
    expected = {}
    for page in read_corpus(spark, small.dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    result = page_texts(spark, small.dir).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)


def test_handles_empty_table(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert (
        extract_main_text(
            pages_df, fit_content_model(label_pages_from_markup(pages_df))
        ).collect()
        == []
    )
