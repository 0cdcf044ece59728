"""Main text of web pages, from the container that the pages of a host agree on.

Every page scores its containers by the running text that stands in them, goes
from the best one out to the container of the whole article, with its title,
and votes for that one's path of generalised tags and classes.  The votes are
added up per host, and each page is then read again from the container on its
host's winning path; a page without such a container uses its own best one.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..session import stage
from .url_filter import host_and_path

# Repeats never give back what they took, and a tag has up to 1,000 quoted and unquoted parts, so that broken markup costs little.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"']++){0,1000}+)>""", re.DOTALL)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
# Elements that never hold an article's text.
NOISE = frozenset("head nav header footer aside form button select dialog menu svg canvas object audio video".split()) | RAW
# Elements that start and end a block of text but are no containers.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr hr address summary".split())
CONTAINERS = frozenset("html body div section article main table tbody thead tfoot ul ol dl figure details center fieldset".split())
# Containers that are part of a text, never the whole of it.
LISTS = frozenset("ul ol dl figure details".split())
# Words in a class, id or role that mark a part of the page beside the article.
NOISE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo popup modal cookie cookies
    consent notice alert nav navbar navigation menu breadcrumb breadcrumbs sidebar side aside widget header footer masthead comment
    comments disqus respond complementary contentinfo share sharing social related recommended newsletter subscribe login signup search pagination""".split())
# Elements that hold the page or the article itself, whatever their classes say.
KEPT = frozenset("html body article main".split())
# These are never cleared of being noise, however much text they hold.
NEVER_CLEARED = RAW | frozenset("""head nav footer aside select svg comment comments disqus respond ad ads advert adverts advertisement
    advertising banner sponsor sponsored promo popup modal cookie cookies consent""".split())
_WORDS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    path: tuple[str, ...]  # containers from the outermost in, each with its place in the page
    text: str
    linked: int  # characters inside links


def _label(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """An element's tag with its classes, digits generalised; the words that mark it as noise."""
    if "=" not in attributes:
        return tag, frozenset()
    found = [(kind.lower(), (a or b or c).lower().split()) for kind, a, b, c in _CLASS.findall(attributes)]
    names = {n for _, several in found for n in several}
    # Names like has-sidebar tell what stands beside the element, not what it is, and a
    # paragraph's id tells what it is about.
    own = " ".join(n for kind, several in found for n in several
                   if not n.startswith(("has-", "with-", "no-")) and not (kind == "id" and tag in TEXT_BLOCKS))
    marks = frozenset() if tag in KEPT else NOISE_WORDS.intersection(_WORDS.findall(own))
    return ".".join([tag, *sorted({_DIGITS.sub("#", n) for n in names})]), marks


class _Noise:
    """An element that looks like noise, with the running text inside it."""

    def __init__(self, around: _Noise | None, is_final: bool):
        self.around, self.is_final, self.running = around, is_final or bool(around and around.is_final), 0


def text_blocks(page: str | None) -> list[Block]:
    """Blocks of text in page order, without the noise, each with white space
    made single and character references decoded.

    An element that its tag or classes mark as noise is none if most of the page's
    running text stands in it, and no article element outside: such a form or
    sidebar layout goes around the article.
    Headers inside an article element belong to it."""
    page = page or ""
    blocks: list[tuple[Block, _Noise | None]] = []
    stack: list[tuple[str, str, _Noise | None]] = []  # tag, label, innermost noise around
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((Block(tuple(label for _, label, _ in stack), text, linked), stack[-1][2] if stack else None))
        parts.clear()
        linked = 0

    while True:
        tag = _TAG.search(page, at) if page.find(">", at) >= 0 or page.find("<!--", at) >= 0 else None
        if not (stack and stack[-1][2] and stack[-1][2].is_final):
            text = page[at:tag.start() if tag else len(page)]
            parts.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name, closes = (tag[2] or "").lower(), bool(tag[1])
        if name == "br":
            parts.append(" ")
        if not name or name in VOID:
            continue
        if name == "a":
            in_link = not closes
        if name in TEXT_BLOCKS or name in CONTAINERS or name in NOISE:
            end_block()
        if closes:
            if any(t == name for t, _, _ in stack):
                end_block()
                while stack.pop()[0] != name:
                    pass
            continue
        if name in TEXT_BLOCKS or name in CONTAINERS:
            # A paragraph ends where the next block starts, an item where the next item does.
            while stack and (stack[-1][0] == "p" or stack[-1][0] == name and name in TEXT_BLOCKS):
                stack.pop()
        label, marks = _label(name, tag[3])
        if (name == "header" or marks == {"header"}) and any(t == "article" for t, _, _ in stack):
            marks, is_noise = frozenset(), False
        else:
            is_noise = bool(marks) or name in NOISE
        if is_noise or name in CONTAINERS or name in NOISE:
            end_block()
            around = stack[-1][2] if stack else None
            inner = _Noise(around, name in NEVER_CLEARED or not marks.isdisjoint(NEVER_CLEARED)) if is_noise else around
            stack.append((name, f"{label}|{at}", inner))
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
    end_block()
    total = 0
    has_article = any(noise is None and any(re.match(r"(article|main)\b", label) for label in block.path) for block, noise in blocks)
    for block, noise in blocks:
        running = max(0, len(block.text) - block.linked)
        total += running
        while noise:
            noise.running += running
            noise = noise.around

    def is_kept(noise: _Noise | None) -> bool:
        return noise is None or not (noise.is_final or has_article) and 2 * noise.running > total and is_kept(noise.around)
    return [block for block, noise in blocks if is_kept(noise)]


def _general(path: tuple[str, ...]) -> str:
    return ">".join(label.rpartition("|")[0] for label in path)


def _whole_article(blocks: list[Block], best: tuple[str, ...]) -> tuple[str, ...]:
    """The outermost container around ``best`` that adds only text of the same article.

    An article element, or else a main element, holds all of it.  Beyond that, a
    container belongs to the article if running text, such as a title, stands
    directly in it.  The page's body and what surrounds an article element may
    hold other things too, so these must add nothing else."""
    tags = [label.partition("|")[0].partition(".")[0] for label in best]
    marked = next((t for t in ("article", "main") if t in tags), None)
    depth = tags.index(marked) + 1 if marked else len(best)
    while depth and tags[depth - 1] in LISTS:
        depth -= 1
    beside: dict[int, list[Block]] = {}  # by the number of containers shared with the best one
    for b in blocks:
        if b.path[:depth] != best[:depth]:
            shared = next((i for i, (x, y) in enumerate(zip(b.path, best)) if x != y), min(len(b.path), depth))
            beside.setdefault(shared, []).append(b)
    for around in sorted(beside, reverse=True):
        is_page = not around or tags[around - 1] in ("html", "body")
        own = [b for b in beside[around] if len(b.path) == around]
        only_own = len(own) == len(beside[around])
        if (sum(len(b.text) - 2 * b.linked for b in own) <= 0 or marked and is_page
                or not only_own and (is_page or marked)):
            break
        depth = around
    return best[:depth]


def best_container(blocks: list[Block]) -> tuple[tuple[str, ...], float]:
    """The container of the article with most running text, and the score of its
    best part.  A block counts its characters outside links for its own container
    and half as much for the one around it."""
    scores: dict[tuple[str, ...], float] = {}
    for b in blocks:
        running = max(0, len(b.text) - b.linked)
        for depth, weight in ((len(b.path), 1.0), (len(b.path) - 1, 0.5)):
            if depth >= 0:
                scores[b.path[:depth]] = scores.get(b.path[:depth], 0.0) + running * weight
    best = max(scores, key=lambda p: (scores[p], -len(p)), default=())
    return _whole_article(blocks, best), scores.get(best, 0.0)


def main_text(page: str | None, path: str | None) -> str:
    """Text of the containers on the generalised ``path``, or of the page's own
    best container where there is none, one line for each block."""
    blocks = text_blocks(page)
    depth = path.count(">") + 1 if path else 0
    inside = [b.text for b in blocks if path and _general(b.path[:depth]) == path]
    if not inside:
        best, _ = best_container(blocks)
        inside = [b.text for b in blocks if b.path[:len(best)] == best]
    return "\n".join(inside)


def page_votes(pages: pd.Series) -> pd.DataFrame:
    """Each page's best container as a generalised path, with its score."""
    votes = [best_container(text_blocks(p)) for p in pages]
    return pd.DataFrame({"path": [_general(p) for p, _ in votes], "score": [s for _, s in votes]})


def main_texts(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([main_text(p, path) for p, path in zip(pages, paths)], dtype=object)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path): the container path with most votes on each host; equal
    votes are decided by the summed scores, then by the path."""
    host, _ = host_and_path(F.col(url_col))
    vote = F.pandas_udf(page_votes, "path string, score double")
    votes = pages.select(host.alias("host"), vote(F.col(html_col)).alias("vote")).filter("vote.score > 0")
    return (votes.groupBy("host", "vote.path").agg(F.count(F.lit(1)).alias("pages"), F.sum("vote.score").alias("score"))
            .groupBy("host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("path")))


# Hosts and paths up to this many characters in all are sent to every executor.
BROADCAST_CHARS = 16_000_000


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``url_col`` and ``main_text``,
    which is empty for null pages and pages without text.  Pages without a
    host are taken as one host."""
    paths = stage(host_paths(pages, url_col, html_col))
    size = paths.agg(F.sum(F.length("host") + F.length("path") + 32)).first()[0] or 0
    host, _ = host_and_path(F.col(url_col))
    read = pages.select(F.col(id_col), F.col(url_col), F.col(html_col), host.alias("_host"))
    known = paths.select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    joined = read.join(F.broadcast(known) if size <= BROADCAST_CHARS else known, "_host", "left")
    extract = F.pandas_udf(main_texts, "string")
    return joined.select(id_col, url_col, extract(F.col(html_col), F.col("_path")).alias("main_text"))
