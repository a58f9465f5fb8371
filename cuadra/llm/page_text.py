"""The main text of web pages, without what their site repeats.

Every element with text gets a hash of its whole subtree: tags, texts and order, but no
attributes, which often vary. Spark counts on how many different pages of a host each
subtree stands, and subtrees that many pages share go: menus, notices, footers. Pages
with the same article count as one, so that copies of a page don't erase each other, and
inside an article its own paragraphs, headings, items and cells always stay. What a site
doesn't repeat word for word is known by its tag, class or id, such as a sidebar's.

Texts are split into blocks at block elements. Character references are decoded, each
run of white space becomes one space, and blocks are joined by an empty line.

Missing and empty pages have an empty text. Broken markup is read as browsers do: end
tags without a start are ignored, missing ones are implied. Time grows in proportion to a
page's length, whatever it holds. Repeated rows and repeated or missing ids return row
by row; pages without a readable host count as one site. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64

from cuadra.llm.tables import kept

# Subtrees on at least so many pages of a host, and on at least this share of them, are its template. The share also
# bounds a host's templates: there are at most 1 / SHARE times as many as elements on an average page.
PAGES = 3
SHARE = 0.01

MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
TAG_END = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is no markup and never part of the text.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements of running text; all others start and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
# An article's own words, which stay even where other pages repeat them.
PROSE = frozenset("blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li p pre table tbody td tfoot th thead tr".split())
MAIN = frozenset(["article", "main"])
ROOTS = frozenset(["html", "body"])
ASIDE_TAGS = frozenset("aside button dialog footer form header menu nav noscript object select svg template".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo share sharing sidebar "
    "social sponsor sponsored subscribe".split())


@dataclass
class Parsed:
    """A page's blocks and the elements around them; parents come before their children, and -1 is none."""

    texts: list[str] = field(default_factory=list)
    within: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    hashes: list[int | None] = field(default_factory=list)  # None: never a template
    aside: list[bool] = field(default_factory=list)
    article: int = 0


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """(text before, tag, attributes) per tag, end tags with a slash; at last the text after all tags."""
    start, last = 0, html.rfind(">")
    text = ""
    while m := MARKUP.search(html, start):
        text += html[start:m.start()]
        if m.start() > last:  # a tag that never ends
            start = len(html)
            break
        if m[1]:
            end = html.find("-->", m.end())
            start = len(html) if end < 0 else end + 3
            continue
        end = TAG_END.match(html, m.end())
        start = end.end() if end else html.find(">", m.end()) + 1
        if m[2]:
            continue
        tag = m[4].lower()
        yield text, m[3] + tag, html[m.end():start]
        text = ""
        if tag in RAW and not m[3]:
            close = re.compile(f"</{tag}(?=[\\s/>])[^>]*>", re.I).search(html, start)
            start = close.end() if close else len(html)
    yield text + html[start:], "", ""


def parse(html: str) -> Parsed:
    """Blocks, elements and subtree hashes of a page."""
    page, article, everything = Parsed(), xxh64(), xxh64()
    stack: list[list] = []  # tag, hash of the subtree so far, number among the elements, whether in an article, whether beside one
    opened, words, found_article = Counter(), [], False

    def end_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            page.texts.append(text)
            page.within.append(stack[-1][2] if stack else -1)
            for digest in [everything, *([stack[-1][1], *([article] if stack[-1][3] else [])] if stack else [])]:
                digest.update(text.encode("utf-8", "replace") + b"\n")

    def close() -> None:
        tag, digest, number, *_ = stack.pop()
        opened[tag] -= 1
        if page.hashes[number] is not None:
            page.hashes[number] = digest.intdigest() - 2 ** 63
        if stack:
            stack[-1][1].update(digest.digest())

    for text, tag, attributes in markup(html):
        words.append(text)
        if tag.lstrip("/") in INLINE:
            words.append(" " if tag == "br" else "")
            continue
        end_block()
        if tag.startswith("/"):
            if opened[tag[1:]]:
                while stack[-1][0] != tag[1:]:
                    close()
                close()
            continue
        if opened["p"]:  # a paragraph ends where the next block starts
            while stack[-1][0] != "p":
                close()
            close()
        if not tag or tag in VOID or tag in RAW:
            continue
        parent = stack[-1][2] if stack else -1
        in_article, beside = stack[-1][3:] if stack else (False, False)
        names = {w for m in NAMES.findall(attributes) for w in re.findall("[a-z]+", "".join(m).lower())}
        aside = tag not in ROOTS and (tag in ASIDE_TAGS and not (tag == "header" and in_article) or not names.isdisjoint(ASIDE_WORDS))
        if tag in MAIN and not aside and not (beside and found_article):
            in_article, beside, found_article = True, False, True  # a later one beside the article may be a comment
            while parent >= 0 and page.hashes[parent] is not None:  # what holds the article is no template
                page.hashes[parent], page.aside[parent] = None, False
                parent = page.parents[parent]
        own = tag in ROOTS or in_article and (tag in MAIN or tag in PROSE)
        page.parents.append(stack[-1][2] if stack else -1)
        page.hashes.append(None if own else 0)
        page.aside.append(aside)
        stack.append([tag, xxh64(tag), len(page.parents) - 1, in_article, beside or aside])
        opened[tag] += 1
    while stack:
        close()
    page.article = (article if article.digest() != xxh64().digest() else everything).intdigest() - 2 ** 63
    return page


def main_text(texts: list[str], within: list[int], parents: list[int], hashes: list[int | None], aside: list[bool],
              template: list[int]) -> str:
    """The blocks that lie neither in a template nor in an element beside the article."""
    template, gone = set(template), []
    for parent, digest, beside in zip(parents, hashes, aside):
        gone.append(beside or digest in template or parent >= 0 and gone[parent])
    return "\n\n".join(t for t, i in zip(texts, within) if i < 0 or not gone[i])


def templates(pages: DataFrame, least_pages: int = PAGES, least_share: float = SHARE) -> DataFrame:
    """Per host, the hashes of the subtrees that many of its pages share."""
    n_pages = pages.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    found = (pages.select("host", "article", F.explode(F.array_distinct("hashes")).alias("hash")).filter("hash is not null").distinct()
             .groupBy("host", "hash").agg(F.count("*").alias("n")).filter(F.col("n") >= least_pages))
    return (found.join(n_pages, "host").filter(F.col("n") >= F.col("n_pages") * least_share)
            .groupBy("host").agg(F.collect_list("hash").alias("template")))


def page_texts(pages: DataFrame, least_pages: int = PAGES, least_share: float = SHARE) -> DataFrame:
    """page_id, url and main text of every page, with its length in characters."""
    pages = pages.select("page_id", "url", "html")
    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    columns = ["texts", "within", "parents", "hashes", "aside"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse(html or "") for html in batch.column("html").to_pylist()]
            hosts = [re.sub(r"^[a-z][a-z0-9+.-]*://|[/?#].*", "", (url or "").lower(), flags=re.S) for url in batch.column("url").to_pylist()]
            kinds = [pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(hosts, pa.string()), pa.array([p.article for p in parsed], pa.int64()),
                 *(pa.array([getattr(p, c) for p in parsed], kind) for c, kind in zip(columns, kinds))],
                ["page_id", "url", "host", "article", *columns])

    parsed = kept(pages.mapInArrow(read, f"page_id {types['page_id']}, url {types['url']}, host string, article long, texts array<string>, "
                                         "within array<int>, parents array<int>, hashes array<long>, aside array<boolean>"), "parsed-pages")
    # Read back, the templates have a known size, by which Spark decides whether to broadcast them.
    shared = kept(templates(parsed, least_pages, least_share), "site-templates")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in [*columns, "template"]))
            texts = [main_text(*row[:-1], row[-1] or []) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return parsed.join(shared, "host", "left").select("page_id", "url", *columns, "template").mapInArrow(
        write, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
