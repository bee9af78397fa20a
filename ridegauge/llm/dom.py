"""Parse HTML into a tree of text-bearing elements and extract numeric features for each node."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# HTML tags by category.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend "
    "main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class/id keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies copyright foot "
    "footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
STORY_KEYWORDS = frozenset("article entry post story".split())
ARTICLE_KEYWORDS = STORY_KEYWORDS | {"content", "main"}
# Letters between digits are part of an auto-generated name, so they are not treated as tokens.
NAME_TOKEN_PATTERN = re.compile(
    r"(?:[A-Z][a-z]++|(?<![^\W_])(?:[a-z]++|[A-Z]++))(?!\d++[A-Za-z])"
)
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Weights of a paragraph's prose in its three nearest containers, as (without headline, with headline).
PROSE_WEIGHTS = ((1, 3), (0.5, 0.8), (0.25, 0.4))

FEATURES = (
    "chrome_markup",
    "chrome_name",
    "inside_chrome",
    "article_markup",
    "inside_article",
    "above_article",
    "beside_article",
    "article_name",
    "densest",
    "above_densest",
    "beside_densest",
    "headed",
    "link_list",
    "link_share",
    "prose_share",
)


@dataclass(eq=False)
class Node:
    """A DOM element. ``own_prose`` counts its own non-link characters; the other totals cover its subtree.

    ``holds`` is the set of article indicators in the subtree: the tags h1, main and article, and 'article name'.
    """

    parent: "Node | None"
    tag: str
    chrome_markup: bool = False
    names: frozenset = frozenset()
    article_header: bool = False
    number: int = 0
    own_prose: int = 0
    prose: int = 0
    chars: int = 0
    links: int = 0
    holds: frozenset = frozenset()


@dataclass
class Page:
    """A parsed page, with nodes in pre-order and text runs in document order. A run without a node is a separator."""

    nodes: list[Node]
    runs: list[tuple[Node | None, str]]

    def text_of(self, mask) -> str:
        """Return the text of the nodes selected by ``mask`` (indexed by node number), with whitespace collapsed."""
        return " ".join(
            "".join(
                text if node and mask[node.number] else " " for node, text in self.runs
            ).split()
        )

    def parents(self) -> list[int]:
        return [node.parent.number if node.parent else -1 for node in self.nodes]


class _TreeBuilder(HTMLParser):
    """Builds the tree, tolerating unbalanced tags. Inline elements become nodes only if marked as boilerplate."""

    def __init__(self):
        super().__init__()
        self.page = Page([Node(None, "html")], [])
        # One entry per open element: (tag, node, stack index of the nearest block element).
        self.stack = [("", self.page.nodes[0], 0)]
        self.open, self.unseen = Counter(), 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or tag == "br":
            self.page.runs.append((None, ""))
        while (
            tag in BLOCK_TAGS
            and not self.unseen
            and self.stack[self.stack[-1][2]][0]
            in ("p", *IMPLIED_END_TAGS.get(tag, ()))
        ):
            self._close_from(self.stack[-1][2])
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, node, block_index = self.stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        role = attributes.get("role", "").lower()
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        has_boilerplate_attrs = (
            is_hidden
            or role in BOILERPLATE_ROLES
            or attributes.get("aria-hidden") == "true"
        )
        has_boilerplate_markup = tag in BOILERPLATE_TAGS or has_boilerplate_attrs
        # Classes inside code blocks are for syntax highlighting (e.g. "comment"), not page structure.
        in_code = self.open["pre"] or self.open["code"]
        class_and_id = (
            ""
            if in_code
            else f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        name_tokens = frozenset(
            word.lower() for word in NAME_TOKEN_PATTERN.findall(class_and_id)
        )
        if (
            tag in BLOCK_TAGS
            or has_boilerplate_markup
            or name_tokens & BOILERPLATE_KEYWORDS
        ):
            is_header_only = ({tag} | name_tokens) & BOILERPLATE_KEYWORDS == {
                "header"
            } and not has_boilerplate_attrs
            is_article_header = is_header_only and bool(
                self.open["article"] or name_tokens & STORY_KEYWORDS
            )
            node = Node(
                node,
                role if role in ("main", "article") else tag,
                has_boilerplate_markup,
                name_tokens,
                is_article_header,
            )
            self.page.nodes.append(node)
        node.links += tag == "a"
        self.stack.append(
            (tag, node, len(self.stack) if tag in BLOCK_TAGS else block_index)
        )
        self.open[tag] += 1
        self.unseen += tag in IGNORED_TAGS

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.page.runs.append((None, ""))
        if self.open[tag]:
            self._close_from(
                next(
                    i
                    for i in reversed(range(len(self.stack)))
                    if self.stack[i][0] == tag
                )
            )

    def _close_from(self, stack_index: int) -> None:
        while len(self.stack) > stack_index:
            tag = self.stack.pop()[0]
            self.open[tag] -= 1
            self.unseen -= tag in IGNORED_TAGS

    def handle_data(self, data):
        if not self.unseen:
            node = self.stack[-1][1]
            n_chars = len(data.strip())
            node.chars += n_chars
            node.own_prose += 0 if self.open["a"] else n_chars
            self.page.runs.append((node if n_chars else None, data))


def parse_page(html: str) -> Page:
    """Parse HTML into a tree of the elements that contain visible text. The tree always has a root."""
    builder = _TreeBuilder()
    # HTMLParser may reject marked sections and oversized character references; browsers read them as comments and U+FFFD.
    builder.feed(OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<!-[")))
    builder.close()
    root, *descendants = builder.page.nodes
    descendants = [node for node in reversed(descendants) if _propagate_totals(node)]
    builder.page.nodes = [root, *reversed(descendants)]
    for index, node in enumerate(builder.page.nodes):
        node.number = index
    root.prose += root.own_prose
    return builder.page


def _propagate_totals(node: Node) -> bool:
    """Finalise a node's totals, add them to its parent and return whether the node contains any text."""
    if node.chars:
        node.prose += node.own_prose
        node.holds |= {node.tag} & {"h1", "main", "article"}
        if node.names & ARTICLE_KEYWORDS and not node.names & BOILERPLATE_KEYWORDS:
            node.holds |= {"article name"}
        node.parent.prose += node.prose
        node.parent.chars += node.chars
        node.parent.links += node.links
        node.parent.holds |= node.holds
    return node.chars > 0


def _is_boilerplate(node: Node, page_prose: int, has_single_h1: bool) -> bool:
    """Return whether a node is marked as boilerplate, excluding wrappers such as page-wide forms and article headers."""
    if "main" in node.holds or not (
        node.chrome_markup or node.tag == "form" or node.names & BOILERPLATE_KEYWORDS
    ):
        return False
    if node.article_header and "h1" in node.holds:
        return False
    has_article_name = node.names & ARTICLE_KEYWORDS or (
        node.tag == "form" and "article name" in node.holds
    )
    is_article_like = "h1" in node.holds or (
        ("article" in node.holds or has_article_name)
        and not node.names & COMMENT_KEYWORDS
    )
    is_dominant = 2 * node.prose > page_prose or (
        {"article", "h1"} <= node.holds and (node.tag == "article" or has_single_h1)
    )
    return node.chrome_markup or not (is_article_like and is_dominant)


def _is_link_list(node: Node) -> bool:
    return (
        node.tag in CONTAINER_TAGS and node.links > 2 and 10 * node.prose < node.chars
    )


def _descendants(nodes: list[Node], roots) -> set[Node]:
    subtree_nodes = set(roots)
    subtree_nodes.update(node for node in nodes if node.parent in subtree_nodes)
    return subtree_nodes


def _ancestors(nodes) -> set[Node]:
    ancestors = set()
    for node in nodes:
        while (node := node.parent) and node not in ancestors:
            ancestors.add(node)
    return ancestors


def _find_article_nodes(content_nodes: list[Node]) -> set[Node]:
    """Return the article elements among the non-boilerplate nodes, falling back to main elements.

    Selects those containing an h1 or, if none do, those with at least a third as much prose as the largest.
    """
    candidates = [node for node in content_nodes if node.tag == "article"] or [
        node for node in content_nodes if node.tag == "main"
    ]
    max_prose = max((node.prose for node in candidates), default=0)
    return {node for node in candidates if "h1" in node.holds} or {
        node for node in candidates if 3 * node.prose >= max_prose
    }


def _find_densest_container(content_nodes: list[Node]) -> Node | None:
    """Return the container with the highest distance-weighted prose score, boosting containers with a headline."""
    headline_containers = set()
    for headline in (node for node in content_nodes if node.tag == "h1"):
        ancestor = (
            headline.parent
            if headline.parent.prose > headline.prose
            else headline.parent.parent
        )
        if ancestor and ancestor.parent:
            headline_containers.add(ancestor)
    scores = Counter()
    for node in content_nodes:
        container = node.parent if node.tag in PARAGRAPH_TAGS else node
        for base_weight, headline_weight in PROSE_WEIGHTS:
            if container and node.own_prose:
                scores[container] += node.own_prose * (
                    headline_weight if container in headline_containers else base_weight
                )
                container = container.parent
    return max(scores, key=scores.get, default=None)


def extract_node_features(page: Page, use_markup: bool = True) -> np.ndarray:
    """Return one row of ``FEATURES`` per node. If ``use_markup`` is false, ignore semantic markup and class/id names."""
    nodes = page.nodes
    has_single_h1 = sum(node.tag == "h1" for node in nodes) == 1
    boilerplate = {
        node
        for node in nodes
        if use_markup and _is_boilerplate(node, nodes[0].prose, has_single_h1)
    }
    in_boilerplate = _descendants(nodes, boilerplate)
    in_link_list = _descendants(nodes, filter(_is_link_list, nodes))
    content_nodes = [
        node
        for node in nodes
        if node not in in_boilerplate and node not in in_link_list
    ]
    content_prose = max(sum(node.own_prose for node in content_nodes), 1)
    articles = _find_article_nodes(content_nodes) if use_markup else set()
    in_article = _descendants(nodes, articles)
    article_ancestors = _ancestors(articles)
    densest = _find_densest_container(
        [node for node in content_nodes if node in in_article or not articles]
    )
    if (
        use_markup
        and densest
        and any(
            node.article_header and node.parent is densest.parent
            for node in content_nodes
        )
    ):
        densest = densest.parent
    densest_roots = [densest] if densest else []
    in_densest = _descendants(nodes, densest_roots)
    densest_ancestors = _ancestors(densest_roots)

    def compute_features(node: Node) -> tuple:
        on_densest_path = node is densest or node in densest_ancestors
        link_density = 1 - node.prose / max(node.chars, 1)
        return (
            node in boilerplate and node.chrome_markup,
            node in boilerplate and not node.chrome_markup,
            node in in_boilerplate,
            node in articles,
            node in in_article
            and node not in in_boilerplate
            and node not in in_link_list,
            node in article_ancestors and node not in in_article,
            bool(articles) and node not in in_article and node not in article_ancestors,
            use_markup and on_densest_path and bool(node.names & ARTICLE_KEYWORDS),
            node is densest,
            node in densest_ancestors and node not in in_article,
            not articles and node not in in_densest and node not in densest_ancestors,
            node.tag == "h1" and node not in in_boilerplate,
            node in in_link_list,
            link_density if node not in in_article else 0,
            (
                node.own_prose / content_prose
                if node not in in_boilerplate and not articles
                else 0
            ),
        )

    return np.array([compute_features(node) for node in nodes], float)
