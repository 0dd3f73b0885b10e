"""Main text of web pages, agreed on by the pages of each host.

Every page names the container that best holds its article. The containers'
paths, generalised to tags and classes, are counted per host by grouped
aggregation, and each page is then read again through its host's most voted
paths; where it has none of them, through its own choice. All containers of the path
are read, as an article may be spread over several.

Within the container, menus, headers, footers, sidebars, notices, adverts,
forms, reader comments, scripts and styles are left out, as elements or by
name; headings, paragraphs and quotes within a declared article stay whatever
their names. Character references
are decoded, every run of white space becomes one space, and blocks follow in
page order, one space apart. Null and empty pages have an empty text. A page
whose URL names no host uses its own container. Repeated pages are each read
alike, and pages of any length are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotflow.tables import broadcast_if_small, read_table, reliable_checkpoint

#: Winning paths kept per host, and hosts that may be broadcast (about 200 bytes each).
PATHS_PER_HOST = 3
BROADCAST_HOSTS = 200_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"'=]|=\s*\"[^\"]*\"|=\s*'[^']*'|[=\"'])*+)>"
    r"|<[a-z/!?][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|itemprop)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var img input wbr".split())
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
    "ol p pre section table ul".split())
#: A new element of these kinds ends an open one of the same group, unless the container lies between.
_SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

_LEFT_OUT = frozenset("nav footer aside form button select dialog menu noscript template svg canvas audio video object datalist".split())
_LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
_LEFT_OUT_NAME = re.compile(
    r"ads?|advert(s|isements?|ising|orial)?|adbox|adslot|banner|sponsor(ed|s)?|promo(s|tion|tions)?|cookies?|consent|gdpr|notices?|notification|alerts?"
    r"|popup|modal|overlay|sidebar|widgets?|menu|nav|navbar|navigation|breadcrumbs?|toolbar|masthead|header|footer|comments?|commentlist|disqus"
    r"|respond|replies|reply|social|share|sharing|related|recommended|recommendations|newsletter|subscribe|subscription|signup|login|search"
    r"|pagination|pager|skip|disclaimer|copyright|outbrain|taboola", re.IGNORECASE)
#: What an article's own text is made of. Within a declared article no name takes these out: they may be about comments or adverts.
_TEXT_PARTS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre header hgroup".split())
_CONTENT_NAME = re.compile(r"article|content|post|entry|story|articlebody|main|maincontent|postbody|bodytext", re.IGNORECASE)


class Page:
    """Elements of a page in document order, with their text."""

    def __init__(self, html: str) -> None:
        self.parent, self.tag, self.label, self.left_out, self.rank = [-1], [""], [""], [False], [0]
        self.pieces: list[tuple[int, str]] = []
        stack, at = [0], 0
        for m in _TOKEN.finditer(html):
            if m.start() > at:
                self.pieces.append((stack[-1], html[at:m.start()]))
            at = m.end()
            tag = m["tag"]
            if tag is None:
                continue
            tag = tag.lower()
            if tag not in _INLINE:
                self.pieces.append((stack[-1], " "))
            if m["end"]:
                self._close(stack, tag)
            elif tag not in _VOID:
                self._open(stack, tag, m["rest"])
        if at < len(html):
            self.pieces.append((stack[-1], html[at:]))

    def _close(self, stack: list[int], tag: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            here = self.tag[stack[depth]]
            if here == tag:
                del stack[depth:]
                return
            if (tag in _INLINE or tag == "p") and here not in _INLINE:
                return  # an inline end tag does not end the block around it

    def _open(self, stack: list[int], tag: str, rest: str) -> None:
        if tag in _ENDS_PARAGRAPH:
            self._close(stack, "p")
        elif tag in _SIBLINGS:
            ended, around = _SIBLINGS[tag]
            for depth in range(len(stack) - 1, 0, -1):
                here = self.tag[stack[depth]]
                if here in around:
                    break
                if here in ended:
                    del stack[depth:]
        names, out, rank = [], tag in _LEFT_OUT, {"article": 3, "main": 2}.get(tag, 0)
        in_article = any(self.rank[e] >= 2 for e in stack)
        if rest and not rest.isspace():
            for key, *values in _ATTRIBUTE.findall(rest):
                value, key = "".join(values), key.lower()
                if key == "hidden":
                    out = True
                elif key == "role":
                    out |= value.lower() in _LEFT_OUT_ROLES
                    rank = max(rank, 2 * (value.lower() == "main"))
                elif key == "itemprop":
                    rank = max(rank, 3 * (value.lower() == "articlebody"))
                elif tag not in ("html", "body"):
                    for name in value.split():
                        words = re.split(r"[-_]+|(?<=[a-z])(?=[A-Z])", name)
                        if words[0].lower() not in ("has", "with", "no", "is"):
                            if tag not in ("main", "h1") and not (in_article and tag in _TEXT_PARTS):
                                # An article's header holds its title.
                                out |= any(_LEFT_OUT_NAME.fullmatch(w) and not (in_article and w.lower() == "header") for w in words)
                            rank = max(rank, bool(_CONTENT_NAME.fullmatch(words[-1])))
                        if key == "class":
                            names.append(re.sub(r"\d+", "#", name))
        if tag == "header":
            out |= not in_article
        if rank >= 2 and not out:
            for e in stack:  # what surrounds an article is no sidebar or notice, whatever its name
                if self.tag[e] not in _LEFT_OUT:
                    self.left_out[e] = False
        self.parent.append(stack[-1])
        self.tag.append(tag)
        self.label.append(".".join([tag, *sorted(names)]))
        self.left_out.append(out)
        self.rank.append(0 if out else rank)
        stack.append(len(self.tag) - 1)

    def path(self, element: int) -> str:
        labels = []
        while element > 0:
            labels.append(self.label[element])
            element = self.parent[element]
        return ">".join(reversed(labels))

    def _inherit(self) -> None:
        for e in range(1, len(self.parent)):
            self.left_out[e] |= self.left_out[self.parent[e]]

    def container(self) -> tuple[int, int]:
        """The element that best holds the article, and its score: the text in it outside links.

        Declared article and main elements come first, then elements named as
        content, then the deepest one with four fifths of the page's text.
        """
        self._inherit()
        size, linked = [0] * len(self.parent), [False] * len(self.parent)
        for e in range(1, len(self.parent)):
            linked[e] = linked[self.parent[e]] or self.tag[e] == "a"
        for e, text in self.pieces:
            if not self.left_out[e] and not linked[e]:
                size[e] += len(text.strip())
        for e in range(len(size) - 1, 0, -1):
            size[self.parent[e]] += size[e]
        for rank in (3, 2, 1):
            ranked = [e for e in range(len(size)) if self.rank[e] == rank and not self.left_out[e] and size[e]]
            if ranked and (rank > 1 or max(size[e] for e in ranked) * 2 >= size[0]):
                return max(ranked, key=lambda e: (size[e], e)), max(size[e] for e in ranked)
        best = max((e for e in range(len(size)) if 5 * size[e] >= 4 * size[0]), default=0)
        return best, size[best]

    def text(self, paths: list[str]) -> str:
        """The text within the first of the paths that the page has, or else within its own container's path.

        An article may be spread over several containers of one path, with
        adverts between them, so all of them are read.
        """
        own, _ = self.container()
        paths = [*paths, self.path(own)]
        last = {x.rpartition(">")[2] for x in paths}
        have: dict[str, list[int]] = {}
        for e in range(1, len(self.label)):
            if self.label[e] in last and not self.left_out[e]:
                have.setdefault(self.path(e), []).append(e)
        chosen = set(next((have[x] for x in paths if x in have), [own]))
        inside = [e in chosen for e in range(len(self.parent))]
        for e in range(1, len(inside)):
            inside[e] |= inside[self.parent[e]]
        kept = (unescape(t) if "&" in t else t for e, t in self.pieces if inside[e] and not self.left_out[e])
        return " ".join("".join(kept).split())


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page = Page(html)
            element, score = page.container()
            if score:
                rows.append((host, page.path(element), score))
        yield pd.DataFrame(rows, columns=["host", "path", "score"])


def host_paths(pages: DataFrame, *, keep: int = PATHS_PER_HOST) -> DataFrame:
    """``host, paths``: the container paths that most pages of the host chose, best first; ``pages`` has host and html."""
    votes = pages.where("host is not null and html is not null").select("host", "html").mapInPandas(_votes, "host string, path string, score long")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    order = Window.partitionBy("host").orderBy(F.desc("pages"), F.desc("score"), "path")
    ranked = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)
    return ranked.groupBy("host").agg(F.expr("transform(array_sort(collect_list(struct(place, path))), x -> x.path)").alias("paths"))


def extract_text(pages: DataFrame, *, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` without its html, with the main text in the column ``into``."""
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    paths = reliable_checkpoint(host_paths(pages.select(F.when(host != "", host).alias("host"), F.col(html).alias("html"))))
    paths = paths.select(F.col("host").alias("_host"), F.col("paths").alias("_paths"))

    @F.pandas_udf("string")
    def read(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(h).text([] if p is None else list(p)) if h else "" for h, p in zip(html, paths, strict=True)], dtype=object)

    kept = [c for c in pages.columns if c not in (html, into, "_host", "_paths")]
    joined = pages.withColumn("_host", host).join(broadcast_if_small(paths, BROADCAST_HOSTS), "_host", "left")
    return joined.select(*kept, read(html, "_paths").alias(into))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
