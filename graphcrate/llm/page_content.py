"""Main text of web pages, from a graphical model over the DOM tree.

Each block element is a node that is either content or not. What a node looks
like (its tag, words in its class, length, links) speaks for one of the two,
and so does the state of its parent. Sum-product messages from the leaves to
the root and back give every node's exact marginal. All potentials are
counted on labelled pages (:data:`LABELLED_PAGES`, or others given to
:func:`train`) and smoothed.

Defined results: null and empty pages give an empty text; unclosed tags end
with their parent; markup cut off at the end of a page is dropped; without any
likely node the text is empty.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

HIDDEN = "script|style|noscript|template|title|textarea|select|svg|iframe|object|canvas"
PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(>|\Z)|[^<]+|<",
    re.S | re.I,
)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LABEL = re.compile(r"data-main=\"([01])\"")
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th blockquote pre figure "
    "figcaption nav header footer aside form fieldset button label address details summary hr center head menu dialog".split()
)
VOID = {"hr"}
#: What a start tag ends, as HTML lets authors leave out the end tag.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table", "menu"}
SPACE = re.compile(r"\s+")

#: Invented pages for training; ``data-main`` says whether what is inside belongs to the main text.
LABELLED_PAGES = [
    """<html><head></head><body><nav><ul><li><a>Home</a></li><li><a>World news</a></li><li><a>Sport</a></li></ul></nav><div class="ad">Buy two
    pairs of shoes today and get one free.</div><article data-main="1"><h1>River rises after rain</h1><p>The river rose by two metres on Monday, and
    several roads were closed.</p><p>Short one.</p><ul><li>Check the forecast before you leave.</li></ul></article><footer>&copy; Daily, all rights reserved.
    <p>Contact</p></footer></body></html>""",
    """<body><header class="site-header"><div class="logo">Garden Club</div><form><label>Search</label><button>Go</button></form></header>
    <div class="cookie notice banner"><p>We use cookies to improve this site. Read our policy.</p><button>Accept</button></div><main data-main="1">
    <h1>Pruning roses</h1><p>Cut above a bud, at an angle, in late winter.</p><h2>Tools</h2><p>Use sharp shears and clean them, so that no disease
    is carried from plant to plant.</p><blockquote>Cut hard and feed well.</blockquote><table><tr><td>March</td><td>Prune</td></tr></table></main>
    <aside class="sidebar related"><h3>Popular</h3><ul><li><a>Ten plants for shade</a></li></ul></aside><section class="comments"><h3>2 comments</h3>
    <div class="comment"><p>Great article, thanks for the advice on shears.</p></div><form><textarea></textarea><button>Post</button></form></section>
    <footer><ul><li><a>Imprint</a></li></ul></footer></body>""",
    """<body><div id="menu" class="menu navigation"><a>Start</a> <a>Blog</a></div><div id="content" class="post content entry" data-main="1"><h2>A day at the sea</h2>
    <div><p>We left early and saw the sun come up over the water.</p></div><p>The boat came back at noon with all of us aboard.</p><pre>08:00 left
    12:00 back</pre></div><div class="share social"><a>Share</a></div><div id="comments" class="comments"><ol><li><p>I was there too and loved every minute
    of it.</p></li></ol></div><div class="newsletter signup promo"><p>Sign up for our letter and never miss a story.</p></div><div id="footer" class="footer">
    <p>Powered by a small engine.</p></div></body>""",
    """<body><nav class="breadcrumb"><a>Docs</a></nav><div class="advert sponsored ads"><p>Sponsored: the best deals on laptops are here, only this week.</p></div>
    <article data-main="1"><header><h1>Install the tool</h1></header><section><p>Download the archive and unpack it where you like.</p><ol><li>Open a shell.</li>
    <li>Run the script, then wait.</li></ol></section><figure><figcaption>The window after the start.</figcaption></figure><aside class="ad advertisement"
    data-main="0"><p>Try our hosting for free, no card needed.</p></aside><p>Now it runs.</p><p>The whole set-up takes about five minutes on most machines, and
    less if you have done it before.</p></article><aside><p>Other readers also liked the guide to updates.</p></aside><footer><p>Terms and privacy.</p></footer></body>""",
]


@dataclass
class Node:
    """A block element with its runs of text, each as (position on the page, text)."""

    tag: str
    attributes: str = ""
    parent: int = -1
    runs: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0


def parse(page: str) -> list[Node]:
    """Block elements in page order, parents first."""
    nodes, stack, run, links, at = [Node("page")], [0], [], 0, 0

    def close_run():
        nonlocal run, at
        text = SPACE.sub(" ", html.unescape("".join(run))).strip()
        if text:
            nodes[stack[-1]].runs.append((at, text))
            at += 1
        run = []

    for m in PIECE.finditer(page):
        tag = m.group(3)
        if tag is None:
            if m.group()[0] != "<" or m.group() == "<":
                run.append(m.group())
                nodes[stack[-1]].linked += len(m.group()) if links else 0
            continue
        tag = tag.lower()
        if not m.group(5):
            continue
        if tag == "a":
            links = 0 if m.group(2) else 1
        if tag == "br":
            run.append(" ")
        if tag not in BLOCKS:
            continue
        close_run()
        if m.group(2):
            depth = next((d for d in range(len(stack) - 1, 0, -1) if nodes[stack[d]].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        links = 0
        if nodes[stack[-1]].tag == "p":
            stack.pop()
        ended = ENDS.get(tag, ())
        for d in range(len(stack) - 1, 0, -1):
            if nodes[stack[d]].tag in LISTS:
                break
            if nodes[stack[d]].tag in ended:
                del stack[d:]
                break
        nodes.append(Node(tag, m.group(4), stack[-1]))
        if tag not in VOID:
            stack.append(len(nodes) - 1)
    close_run()
    return nodes


def features(node: Node) -> list[str]:
    text = " ".join(t for _, t in node.runs)
    size = len(text.split())
    found = [f"tag {node.tag}"]
    for m in NAMED.finditer(node.attributes):
        found += [f"named {w}" for w in {*re.findall(r"[a-z]+", (m.group(1) or m.group(2) or m.group(3) or "").lower())}]
    if size:
        found.append("long" if size > 12 else "short")
        found.append("links" if node.linked > 0.5 * len(text) else "no links")
    return found


@dataclass(frozen=True)
class TreeModel:
    """Log-odds of features for content, and chances of a child's state given its parent's."""

    odds: dict[str, float]
    follow: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of content for each node, by messages up and down the tree."""
        own = []
        for node in nodes:
            score = max(-30.0, min(30.0, sum(self.odds.get(f, 0.0) for f in features(node))))
            p = 1 / (1 + math.exp(-score))
            own.append((1 - p, p))
        follow, belief, up = self.follow, list(own), [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            b = belief[i]
            m = [follow[s][0] * b[0] + follow[s][1] * b[1] for s in (0, 1)]
            up[i] = (m[0] / sum(m), m[1] / sum(m))
            x = belief[nodes[i].parent]
            x = (x[0] * up[i][0], x[1] * up[i][1])
            belief[nodes[i].parent] = (x[0] / sum(x), x[1] / sum(x))
        for i in range(1, len(nodes)):
            above = belief[nodes[i].parent]
            rest = (above[0] / up[i][0], above[1] / up[i][1])
            x = [belief[i][s] * (rest[0] * follow[0][s] + rest[1] * follow[1][s]) for s in (0, 1)]
            belief[i] = (x[0] / sum(x), x[1] / sum(x))
        return [b[1] for b in belief]


def train(pages: list[str], smoothing: float = 0.25) -> TreeModel:
    """Count the potentials on pages whose elements carry ``data-main``; children inherit it."""
    seen, steps, totals = (Counter(), Counter()), Counter(), [0, 0]
    for page in pages:
        nodes, states = parse(page), []
        for node in nodes:
            label = LABEL.search(node.attributes)
            states.append(int(label.group(1)) if label else states[node.parent] if node.parent >= 0 else 0)
            totals[states[-1]] += 1
            seen[states[-1]].update(features(node))
            if node.parent >= 0:
                steps[states[node.parent], states[-1]] += 1
    chance = lambda f, s: (seen[s][f] + smoothing) / (totals[s] + 2 * smoothing)
    odds = {f: math.log(chance(f, 1) / chance(f, 0)) for f in seen[0] | seen[1]}
    follow = tuple(tuple((steps[a, b] + smoothing) / (steps[a, 0] + steps[a, 1] + 2 * smoothing) for b in (0, 1)) for a in (0, 1))
    return TreeModel(odds, follow)


def main_text(page: str, model: TreeModel) -> str:
    """Blocks of content in page order, one on each line."""
    nodes = parse(page)
    runs = [run for node, p in zip(nodes, model.marginals(nodes)) if p >= 0.5 for run in node.runs]
    return "\n".join(text for _, text in sorted(runs))


def extract(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page."""
    model = model or train(LABELLED_PAGES)

    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py() or "", model) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", pages["url"].cast("string").alias("url"), pages["html"].cast("string").alias("html"))
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
