"""Main text of web pages, by a conditional random field over the page's text blocks.

A page is read into leaf blocks: the texts between block-level tags, in page
order.  Each block has features of its ancestors (tags, and words in their class
and id) and of its text (length, links, punctuation).  A linear-chain field with
the labels "main text" and "rest" weighs them together with how labels follow
each other; Viterbi's algorithm finds the best labelling of the page.

The field is trained on labelled pages of common layouts, which
`labelled_pages` composes anew from a seed; training takes a few seconds.

Defined cases: null and empty pages, and pages without main text, give an empty
text; broken markup is read as far as it goes, a tag left open at the end of
the page is dropped; scripts, styles and hidden elements are never text.
"""

from __future__ import annotations

import random
import re
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.sources.tables import read_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)",
    re.DOTALL,
)
RAW = {"annotation", "annotation-xml", "script", "style", "textarea", "title", "iframe", "noscript", "noembed", "xmp"}
HIDDEN_TAGS = {"head", "template", "svg", "select", "object", "canvas", "audio", "video"}
# What may stand in the head; anything else begins the body, also where </head> is left out.
IN_HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "template"}
FOREIGN = {"svg"}  # the block element that "/>" closes
UNQUOTED = re.compile(r"=\s*[^\s\"']+$")  # a last "/" belongs to such a value
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr img nobr".split()
)
# Formulas are read as the text that they show; their source in other notations is not shown.
INLINE |= set("math annotation annotation-xml semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msup msub msubsup mover munder munderover mtable mtr mtd mstyle mpadded".split())
CLOSED_BY_SAME = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Tags that count as an ancestor, and what words in class and id attributes speak of.
ANCESTORS = "article main section nav header footer aside form ul ol li table figure figcaption blockquote pre button p h1 h2 h3 h4 dl address".split()
HINTS = {
    "advert": r"ads?|advert\w*|sponsor\w*|promo\w*|banner|adsense|dfp",
    "menu": r"nav\w*|menu\w*|breadcrumbs?|pagination|pager|tabs?|toc|toolbar",
    "side": r"side\w*|widgets?|related|recommend\w*|popular|trending|more|teasers?",
    "comments": r"comments?\w*|repl(?:y|ies)|discuss\w*|disqus|responses?|feedback|thread",
    "notice": r"cookies?\w*|consent|notices?|gdpr|popup|modal|overlay|alerts?|warning|disclaimer|paywall",
    "foot": r"foot\w*|copyright|legal|colophon|bottom",
    "head": r"head(?:er)?|masthead|top(?:bar)?|logo|brand\w*|site",
    "tools": r"share|sharing|social|login|signup|subscribe|newsletter|search|form|byline|meta|tags?|author",
    "content": r"content\w*|article\w*|post\w*|entry|story\w*|body|main\w*|text|copy|prose|page",
}
HINT = {name: re.compile(rf"(?:^|[^a-z])(?:{words})(?:$|[^a-z])") for name, words in HINTS.items()}
NAMED = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
NO_DISPLAY = re.compile(r"(?:^|[;\s\"'])display\s*:\s*none", re.IGNORECASE)
SIZES = (2, 5, 12, 30)  # words, as steps
FEATURES = [*ANCESTORS, *HINTS, *(f"over {n} words" for n in SIZES), "some links", "mostly links", "ends a sentence", "copyright sign", "always"]
BIT = {name: 1 << i for i, name in enumerate(FEATURES)}
HIDDEN = 1 << len(FEATURES)
SEED = 7
PAGES = 400


def _unseen(attributes: str) -> bool:
    """Whether an element is hidden by its own `hidden` attribute or style, whatever its other attributes speak of."""
    named = ((name.lower(), value) for name, value in ATTRIBUTE.findall(attributes))
    return any(name == "hidden" or name == "style" and bool(NO_DISPLAY.search(value)) for name, value in named)


@cache
def _attribute_features(attributes: str) -> int:
    found = HIDDEN if _unseen(attributes) else 0
    named = " ".join(NAMED.findall(attributes)).lower()
    named = re.sub(r"[_-]", " ", named)
    return found | sum(BIT[name] for name, hint in HINT.items() if hint.search(named)) if named else found


def _text_features(text: str, linked: int) -> int:
    words = text.count(" ") + 1
    found = BIT["always"] | sum(BIT[f"over {n} words"] for n in SIZES if words > n)
    if linked:
        found |= BIT["mostly links"] if 2 * linked > len(text) else BIT["some links"]
    if text[-1] in ".!?…:。»\"”":
        found |= BIT["ends a sentence"]
    return found | (BIT["copyright sign"] if "©" in text else 0)


def blocks(html: str) -> list[tuple[str, int]]:
    """Leaf blocks of a page in order: (text, features), without hidden ones."""
    found: list[tuple[str, int]] = []
    stack: list[tuple[str, int]] = [("", 0)]
    pieces: list[str] = []
    linked, in_link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text and not stack[-1][1] & HIDDEN:
            found.append((text, stack[-1][1] | _text_features(text, linked)))
        pieces.clear()
        linked = 0

    while True:
        match = TAG.search(html, at)
        text = html[at : match.start() if match else len(html)]
        if text:
            if stack[-1][0] == "head" and text.strip():
                stack.pop()
            pieces.append(text)
            linked += in_link * len(text)
        if match is None:
            break
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag or match[5] and not match[0].endswith(">"):
            continue
        closing, attributes = match[1] or match[4], match[3] or match[6] or ""
        if stack[-1][0] == "head" and not closing and tag not in IN_HEAD:
            stack.pop()
        if tag == "br":
            pieces.append(" ")
        elif tag in RAW and not closing:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        elif tag in INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
        elif tag in VOID or tag in FOREIGN and attributes.endswith("/") and not UNQUOTED.search(attributes):
            end_block()
        elif closing:
            end_block()
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            end_block()
            in_link = 0
            if tag in CLOSED_BY_SAME and stack[-1][0] == tag or stack[-1][0] == "p":
                stack.pop()  # a paragraph ends where the next block begins
            own = HIDDEN if tag in HIDDEN_TAGS else BIT.get(tag, 0) if tag in ANCESTORS else 0
            stack.append((tag, stack[-1][1] | own | (_attribute_features(attributes) if attributes else 0)))
    end_block()
    return found


def labelled_pages(count: int = PAGES, seed: int = SEED) -> list[list[tuple[int, int]]]:
    """Pages of common layouts as (features, label) per block; the layouts and words are made up for training."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu la me ni po ru sa te vi xo zu".split()
    mark = "\ue000"  # opens every block of main text

    def words(low: int, high: int, end: str = "") -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))).capitalize() + end

    def box(tag: str, name: str, inner: str) -> str:
        attribute = rng.choice(["class", "id", "class", ""])
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>' if attribute or tag == "div" and not name else f"<{tag}>{inner}</{tag}>"

    def named(tag: str, names: str, inner: str) -> str:
        return f'<{tag} {rng.choice(["class", "id"])}="{rng.choice(names.split())}">{inner}</{tag}>'

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 5)}</a></li>' for _ in range(rng.randint(low, high))) + "</ul>"

    def prose(n: int, sign: str = "") -> str:
        return "".join(f"<p>{sign}{words(*rng.choice([(1, 4), (5, 20), (20, 90)]), rng.choice(['.', '.', '.', '!', '']))}</p>" for _ in range(n))

    def rest() -> str:
        return rng.choice([
            lambda: named("div", "ad ads advert sponsored promo-box", words(3, 30, ".")),
            lambda: named("aside", "sidebar related widget", f"<h3>{words(1, 3)}</h3>" + rng.choice([links(2, 5), prose(2)])),
            lambda: f"<aside>{prose(rng.randint(1, 2))}</aside>",
            lambda: named("div", "sidebar related-posts recommended side", links(2, 6) + prose(rng.randint(0, 1))),
            lambda: named("div", "cookie-notice consent notice alert popup", prose(1) + "<button>" + words(1, 2) + "</button>"),
            lambda: named("div", "share social newsletter subscribe", words(2, 12) + "<form><label>" + words(1, 3) + "</label></form>"),
            lambda: f"<form><p>{words(2, 15, '.')}</p><button>{words(1, 2)}</button></form>",
        ])()

    def comments() -> str:
        one = lambda: named("div", "comment reply comment-body", f"<p>{words(1, 3)}</p>" + prose(rng.randint(1, 3)))
        return named(rng.choice(["section", "div"]), "comments comment-list discussion responses", f"<h2>{words(1, 3)}</h2>" + "".join(one() for _ in range(rng.randint(1, 6))))

    def article() -> str:
        parts = [f"<h1>{mark}{words(2, 12)}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.randint(1, 12)):
            parts.append(rng.choice([
                *[lambda: prose(rng.randint(1, 3), mark)] * 6,
                lambda: f"<h2>{mark}{words(1, 7)}</h2>",
                lambda: f"<p>{mark}{words(3, 20)} <a href='/y'>{words(1, 4)}</a> {words(3, 20, '.')}</p>",
                lambda: f"<ul><li>{mark}{words(2, 15)}</li><li>{mark}{words(2, 15, '.')}</li></ul>",
                lambda: f"<blockquote>{mark}{words(5, 40, '.')}</blockquote>",
                lambda: f"<pre>{mark}{words(2, 20)}</pre><table><tr><td>{mark}{words(1, 4)}</td><td>{mark}{words(1, 4)}</td></tr></table>",
            ])())
            if rng.random() < 0.12:
                parts.append(rest())
        if rng.random() < 0.2:
            parts.append(comments())
        return "".join(parts)

    pages = []
    for _ in range(count):
        wrap = rng.choice([
            *[lambda x: f"<article>{x}</article>"] * 4, lambda x: f"<main>{x}</main>", lambda x: f"<main><article>{x}</article></main>",
            lambda x: named("div", "content post entry-content article-body story main text", x), lambda x: f"<div>{x}</div>",
        ])
        top = rng.choice([lambda: "", lambda: f"<header><a href='/'>{words(1, 3)}</a><p>{words(2, 9)}</p></header>", lambda: named("div", "header masthead top", words(1, 6))])()
        menu = rng.choice([lambda: f"<nav>{links(3, 8)}</nav>", lambda: named("div", "menu nav navbar", links(3, 8)), lambda: ""])()
        foot = rng.choice([lambda: f"<footer>&copy; {words(1, 3)} &middot; {words(2, 12, '.')}</footer>", lambda: named("div", "footer copyright legal", words(3, 20, ".")), lambda: f"<footer>{links(2, 5)}{prose(1)}</footer>"])()
        outside = [rest() for _ in range(rng.randint(0, 3))]
        body = [top, menu, *outside[:1], wrap(article()), *outside[1:], comments() if rng.random() < 0.2 else "", foot]
        found = []
        for text, features in blocks("".join(body)):
            found.append((features, int(mark in text)))
        pages.append(found)
    return pages


class Field:
    """A linear-chain conditional random field with two labels, 1 for main text.

    `weights` say how much each feature speaks for label 1; `moves[a, b]` how well label b follows a.
    """

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self.known: dict[int, float] = {}

    def __reduce__(self):
        return Field, (self.weights, self.moves)

    def _speaks(self, features: int) -> float:
        if (found := self.known.get(features)) is None:
            found = self.known[features] = float(sum(w for i, w in enumerate(self.weights) if features >> i & 1))
        return found

    def labels(self, page: list[int]) -> list[int]:
        """The page's best labelling, by Viterbi's algorithm."""
        (stay0, go1), (go0, stay1) = self.moves.tolist()
        rest, main, came = 0.0, 0.0, []
        for i, features in enumerate(page):
            if i:
                a, b, c, d = rest + stay0, main + go0, rest + go1, main + stay1
                came.append((int(b > a), int(d > c)))
                rest, main = max(a, b), max(c, d)
            main += self._speaks(features)
        label, found = int(main > rest), []
        for before in reversed(came):
            found.append(label)
            label = before[label]
        return [*reversed([*found, label])] if page else []

    def text(self, html: str | None) -> str:
        """The page's main text, its blocks parted by empty lines."""
        page = blocks(html or "")
        return "\n\n".join(text for (text, _), label in zip(page, self.labels([f for _, f in page])) if label)


def train(pages: list[list[tuple[int, int]]], steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Fit the field to labelled pages by gradient ascent on their likelihood (forward-backward on all pages at once)."""
    pages = [p for p in pages if p]
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(FEATURES)))
    y = np.zeros((len(pages), longest), int)
    there = np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        for t, (features, label) in enumerate(page):
            x[i, t] = [features >> k & 1 for k in range(len(FEATURES))]
            y[i, t], there[i, t] = label, True
    pair = there[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pair).sum() for b in (0, 1)] for a in (0, 1)])
    weights, moves = np.zeros(len(FEATURES)), np.zeros((2, 2))
    momentum = [np.zeros_like(weights), np.zeros_like(moves)]
    scale = [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        speak = np.stack([np.zeros_like(y, float), x @ weights], -1) * there[..., None]
        forward, backward = np.zeros_like(speak), np.zeros_like(speak)
        forward[:, 0] = speak[:, 0]
        for t in range(1, longest):
            on = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, 1) + speak[:, t]
            forward[:, t] = np.where(there[:, t, None], on, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            on = np.logaddexp.reduce(moves + (speak[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(there[:, t + 1, None], on, 0)
        total = np.logaddexp.reduce(forward[:, -1], -1)
        chance = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * there
        both = np.exp(forward[:, :-1, :, None] + moves + (speak + backward)[:, 1:, None, :] - total[:, None, None, None]) * pair[..., None, None]
        gradients = [np.einsum("itk,it->k", x, y * there - chance) / len(pages) - decay * weights, (seen - both.sum((0, 1))) / len(pages) - decay * moves]
        for k, value in enumerate((weights, moves)):  # Adam's step
            momentum[k] = 0.9 * momentum[k] + 0.1 * gradients[k]
            scale[k] = 0.99 * scale[k] + 0.01 * gradients[k] ** 2
            value += rate * (momentum[k] / (1 - 0.9**step)) / (np.sqrt(scale[k] / (1 - 0.99**step)) + 1e-8)
    return Field(weights, moves)


def extractor(spark: SparkSession, field: Field | None = None):
    """A column function html -> main text."""
    shared = spark.sparkContext.broadcast(field or train(labelled_pages()))

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([shared.value.text(page.as_py()) for page in pages], pa.string())

    return extract


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = read_table(spark, tables, "pages")
    found = pages.select("page_id", "url", extractor(spark)("html").alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
