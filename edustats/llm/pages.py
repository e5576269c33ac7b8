"""Main text of web pages: a tree-structured graphical model over the DOM.

Every element is content or not. What an element shows (its tag, the words of
its class, id and role, how much of its text is links) speaks for one or the
other, and parent-child potentials say how likely a child is as its parent.
Messages passed up and down the tree give the exact probability of each
element. Evidence and potentials are counted from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from edustats.llm.tables import read_table
from edustats.llm.words import pieces

# A comment, a declaration, a tag with its attributes, text, or a stray "<".
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|[^<]+|<""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template textarea title iframe svg select".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr br img".split())
# What a starting tag ends when it is still open, and where that search stops.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
_SCOPE = frozenset("ul ol dl table body article main section aside nav div".split())


class Page(NamedTuple):
    """Elements in page order, each after its parent; blocks of text by element."""

    parent: list[int]
    names: list[str]  # tag, then class, id and role
    text: list[int]  # characters directly inside
    linked: list[int]  # of these, inside links
    blocks: list[tuple[int, str]]


def parse(html: str) -> Page:
    """The element tree of a page, however broken. Inline tags belong to the
    text around them; scripts, styles and the like hold none."""
    page = Page([-1], ["html"], [0], [0], [])
    stack, tags, open_tags, links = [0], ["html"], Counter(), 0
    words: list[str] = []

    def flush() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            page.blocks.append((stack[-1], text))

    def close(names: tuple[str, ...], scope: frozenset = frozenset()) -> None:
        for k in range(len(tags) - 1, 0, -1):
            if tags[k] in names:
                flush()
                open_tags.subtract(tags[k:])
                del stack[k:], tags[k:]
                return
            if tags[k] in scope:
                return

    at = 0
    while at < len(html):
        found = _TOKEN.match(html, at)
        at = found.end()
        tag = found[2]
        if tag is None:
            text = found[0]
            if text[0] != "<" or text == "<":
                text = unescape(text) if "&" in text else text
                words.append(text)
                size = len(text) - text.count(" ")
                page.text[stack[-1]] += size
                page.linked[stack[-1]] += size if links else 0
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if found[1] else 1
        if tag in _INLINE:
            if tag == "br":
                words.append(" ")
        elif found[1]:
            if open_tags[tag] > 0:
                close((tag,))
        else:
            if open_tags["p"] > 0:
                close(("p",))
            if tag in _ENDS:
                close(_ENDS[tag], _SCOPE)
            flush()
            if tag in _VOID:
                continue
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            given = _NAMES.findall(found[3]) if "=" in found[3] else ()
            page.parent.append(stack[-1])
            page.names.append(" ".join([tag, *("".join(x) for x in given)]))
            page.text.append(0)
            page.linked.append(0)
            stack.append(len(page.parent) - 1)
            tags.append(tag)
            open_tags[tag] += 1
            links = 0
    flush()
    return page


def _words(names: str) -> set[str]:
    """The tag, and the words of class, id and role in the singular."""
    tag, _, rest = names.partition(" ")
    split = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", rest)
    return {f"<{tag}>", *(w.lower().removesuffix("s") for w in split)}


def _density(text: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """0: no text, 1: little of it in links, 2: some, 3: most."""
    return np.where(text == 0, 0, 1 + (linked * 5 > text) + (linked * 2 > text))


class Model(NamedTuple):
    """Logarithms of probabilities; the last axis is the state, 1 for content."""

    words: dict[str, np.ndarray]
    density: np.ndarray
    root: np.ndarray
    child: np.ndarray  # parent's state x child's state

    def probability(self, pages: list[Page]) -> np.ndarray:
        """Probability of content for all elements of some pages, one after the other."""
        sizes = [len(p.parent) for p in pages]
        starts = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        parent = np.concatenate([p.parent for p in pages])
        top = parent < 0
        parent = np.where(top, -1, parent + starts)
        depth = np.zeros(len(parent), int)
        for k, up in enumerate(parent.tolist()):
            if up >= 0:
                depth[k] = depth[up] + 1
        known: dict[str, np.ndarray] = {}
        shown = []
        for p in pages:
            for names in p.names:
                if names not in known:
                    known[names] = sum((self.words[w] for w in _words(names) if w in self.words), np.zeros(2))
                shown.append(known[names])
        text, linked = (np.concatenate([getattr(p, k) for p in pages]) for k in ("text", "linked"))
        up = np.array(shown) + self.density[_density(text, linked)]
        up[top] += self.root
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        sent = np.zeros_like(up)
        for nodes in reversed(levels[1:]):
            sent[nodes] = np.logaddexp(self.child[:, 0] + up[nodes, :1], self.child[:, 1] + up[nodes, 1:])
            np.add.at(up, parent[nodes], sent[nodes])
        belief = up
        for nodes in levels[1:]:
            rest = belief[parent[nodes]] - sent[nodes]
            belief[nodes] += np.logaddexp(rest[:, :1] + self.child[0], rest[:, 1:] + self.child[1])
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700)))


# Elements of the labelled pages, as tag and class.
_CONTENT = ("article|article post|article entry|main|main content|div main content|div post body|div entry content|"
            "div article body|div story text|section article|div page content|section story|div blog post").split("|")
_BOILERPLATE = ("nav|nav menu|ul menu|ul nav bar|div navigation|div breadcrumb|header|header site header|div header top|"
                "div masthead|div banner|footer|footer site footer|div footer bottom|div copyright|aside|aside sidebar|"
                "div sidebar|div widget|div related|div recommended|div share|div social|div comments|section comments|"
                "div comment reply|ol comment list|div respond|div discussion|div cookie notice|div notice|div consent|"
                "div alert|div message|div popup|div modal overlay|div newsletter subscribe|div signup|form|form search|"
                "form login|div ad|div ads|div advert|div advertisement|div sponsored|div promo|ins ad|div pagination|"
                "div toolbar|div legal disclaimer|button|dialog|menu").split("|")


def labelled_pages() -> Iterable[tuple[str, set[str]]]:
    """Made-up pages to learn from, with the texts that are content. Each
    combines one kind of main element with boilerplate around and inside it."""
    def element(kind: str, inside: str) -> str:
        tag, _, names = kind.partition(" ")
        return f'<{tag} class="{names}">{inside}</{tag}>' if names else f"<{tag}>{inside}</{tag}>"

    for (k, kind), other in product(enumerate(_CONTENT), range(0, len(_BOILERPLATE), 5)):
        around = [_BOILERPLATE[(other + k + n * 11) % len(_BOILERPLATE)] for n in range(5)]
        lists = [element(b, f'<ul><li><a href="/">link {n}</a></li><li><a href="/">other {n}</a></li></ul>' if n % 2
                         else f"<h1>head {n}</h1><p>aside {n}</p><div><p>remark {n}</p></div>") for n, b in enumerate(around)]
        text = [f"text {n}" for n in range(8)]
        body = f"<h1>{text[0]}</h1><p>{text[1]}</p><h2>{text[2]}</h2><p>{text[3]}</p><blockquote>{text[4]}</blockquote>" \
               f"<ul><li>{text[5]}</li></ul><div><p>{text[6]}</p></div>{lists[0]}<p>{text[7]}</p>{lists[4]}"
        yield f"<html><body>{lists[1]}{lists[2]}<div>{element(kind, body)}</div>{lists[3]}</body></html>", set(text)
        if k % 2:  # a page without a main element
            yield f"<html><body><div>{body}</div>{lists[1]}</body></html>", set(text)
            yield f"<html><body>{body}</body></html>", set(text)


def train(pages: Iterable[tuple[str, set[str]]]) -> Model:
    """Count evidence and potentials on pages whose content blocks are given.
    An element is content if most text below it is."""
    words = {0: Counter(), 1: Counter()}
    density, child, root, count = np.ones((4, 2)), np.ones((2, 2)), np.ones(2), np.ones(2)
    for html, content in pages:
        page = parse(html)
        votes = np.zeros(len(page.parent))
        for node, text in page.blocks:
            votes[node] += 1 if text in content else -1
        for k in range(len(votes) - 1, 0, -1):
            votes[page.parent[k]] += votes[k]
        state = (votes > 0).astype(int)
        amount = _density(np.array(page.text), np.array(page.linked))
        for k, s in enumerate(state):
            words[s].update(_words(page.names[k]))
            density[amount[k], s] += 1
            count[s] += 1
            if k:
                child[state[page.parent[k]], s] += 1
        root[state[0]] += 1
    every = {w: np.log([(words[s][w] + 0.1) / (count[s] + 0.2) for s in (0, 1)]) for w in {*words[0], *words[1]}}
    return Model(every, np.log(density / density.sum(0)), np.log(root / root.sum()), np.log(child / child.sum(1, keepdims=True)))


def main_text(html: Column, model: Model | None = None) -> Column:
    """The content of a page: blocks of text in page order, joined by an empty
    line. Null, empty and text-free pages give an empty string."""
    model = model or train(labelled_pages())

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for _, some in pieces(pages):
            parsed = [parse(html or "") for html in some.to_pylist()]
            chance, begin = model.probability(parsed), 0
            for page in parsed:
                out.append("\n\n".join(text for node, text in page.blocks if chance[begin + node] >= 0.5))
                begin += len(page.parent)
        return pa.array(out, pa.string())
    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
