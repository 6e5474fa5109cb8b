"""Main text of web pages, with each site's recurring template removed."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Set
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betsentry.llm.common import saved

#: Elements that never belong to an article's text.
DROPPED = frozenset(
    "head title script style noscript template iframe object svg canvas audio video nav header footer aside form button select textarea dialog menu".split()
)

#: Words in a class, id or role that mark such parts on elements of other names.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer contentinfo sidebar complementary widget related share sharing social newsletter subscribe subscription "
    "cookie cookies consent notice notices alert popup modal dialog comment comments disqus replies respond form login signup search hidden".split()
)

#: Words that mark what readers wrote; however long, it is not the article.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())

#: Of these words, the ones that inside an article must be a whole class name: "search-results" may be part of the story.
WHOLE_NAMES = frozenset("search form login notice notices header".split())

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe".split())

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that stand on lines of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul br".split()
)

#: Start tags that end an open element of the given names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements that may be a site's template; paragraphs, headings and what holds a whole article may not.
TEMPLATE_PARTS = BLOCKS - set("html body article main p h1 h2 h3 h4 h5 h6 blockquote pre br hr li td th tr tbody thead tfoot dt dd option".split())

#: A subtree is template if it stands on this many of a site's different pages, whatever the site's size,
#: or on at least this share of them, and on this many.
TEMPLATE_MANY, TEMPLATE_SHARE, TEMPLATE_PAGES = 10, 0.5, 5

#: Inside an article, only what stands on this share of the site's articles is template; a short answer or list may recur on many.
ARTICLE_SHARE = 0.9

#: Entries in the list of a page's subtrees that stand for the page itself, and for its having an article.
WHOLE_PAGE, HAS_ARTICLE = 0, 1

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.S
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
WORDS = re.compile(r"[a-z]+")


class Page:
    """A page's elements in document order (a parent before its children) and its text by element."""

    def __init__(self, html: str):
        self.tags, self.parents, self.marked, self.digests = ["#page"], [0], [False], [0]
        self.comments, self.in_article = [False], [False]
        self.texts: list[tuple[int, str]] = []
        self._parts: list[list[str]] = [[]]
        stack, opened = [0], {}
        at = 0
        while at < len(html):
            token = TOKEN.search(html, at)
            text = html[at : token.start()] if token else html[at:]
            if text:
                self._add(stack[-1], unescape(text))
            if not token:
                break
            at = token.end()
            closing, tag, attributes = (token[1], token[2], token[3]) if token[2] else (token[4], token[5], token[6])
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                if opened.get(tag):
                    self._close(stack, opened, {tag})
                elif tag in BLOCKS:
                    self._add(stack[-1], " ")
                continue
            if tag in BLOCKS and tag != "br" and opened.get("p"):
                self._close(stack, opened, {"p"})
            if tag in ENDS and self.tags[stack[-1]] in ENDS[tag]:
                self._close(stack, opened, ENDS[tag])
            if tag in VOID:
                if tag in BLOCKS:
                    self._add(stack[-1], " ")
                continue
            marks = " ".join(filter(None, sum(MARKS.findall(attributes), ()))) if "=" in attributes else ""
            self.tags.append(tag)
            self.parents.append(stack[-1])
            words = WORDS.findall(marks.lower()) if marks and tag not in ("html", "body", "main") else ()
            self.in_article.append(self.in_article[stack[-1]] or self.tags[stack[-1]] == "article")
            if self.in_article[-1]:
                # An article's own header holds its headline.
                names = marks.lower().split()
                words = [word for word in words if word not in WHOLE_NAMES or word in names]
            self.marked.append((tag in DROPPED and not (tag == "header" and self.in_article[-1])) or not DROPPED_WORDS.isdisjoint(words))
            self.comments.append(self.comments[stack[-1]] or not COMMENT_WORDS.isdisjoint(words))
            self.digests.append(0)
            self._parts.append([tag, marks])
            stack.append(len(self.tags) - 1)
            opened[tag] = opened.get(tag, 0) + 1
            if tag in BLOCKS:
                self._add(stack[-1], " ")
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
                self._parts[-1].append(html[at : end.start()] if end else html[at:])
                at = end.end() if end else len(html)
                self._close(stack, opened, {tag})
        while stack[1:]:
            self._close(stack, opened, {self.tags[stack[-1]]})
        self._keep_wrappers()

    def _keep_wrappers(self) -> None:
        """Takes the mark from elements that wrap the article, or most of the page's paragraph text."""
        if True not in self.marked:
            return
        everywhere = range(1, len(self.tags))
        paragraph, link, hidden = [False], [False], [False]
        for element in everywhere:
            parent, tag = self.parents[element], self.tags[element]
            paragraph.append(paragraph[parent] or tag == "p")
            link.append(link[parent] or tag in ("a", "button", "option"))
            hidden.append(hidden[parent] or self.marked[element])
        # What readers wrote counts only on a page that has nothing else, as when a mark on a wrapper only says that there are comments.
        for counted in (
            [p and not c for p, c in zip(paragraph, self.comments)],
            paragraph,
            [not x for x in link],
        ):
            held = [0] * len(self.tags)
            for element, text in self.texts:
                if counted[element]:
                    held[element] += len(text.strip())
            outside = sum(size for size, inside in zip(held, hidden) if not inside)
            for element in reversed(everywhere):
                held[self.parents[element]] += held[element]
            if held[0]:
                break
        if counted[0] and outside:
            return  # without paragraphs, marks are believed as long as they leave some text
        articles = [e for e in everywhere if self.tags[e] in ("article", "main") and held[e]]
        wrapped = max(articles, key=held.__getitem__, default=0)
        if any(not hidden[e] for e in articles) or held[wrapped] <= outside:
            wrapped = 0
        while wrapped:
            self.marked[wrapped] = False
            wrapped = self.parents[wrapped]
        for element in everywhere:
            if self.marked[element] and 2 * held[element] > held[0]:
                self.marked[element] = False

    def _add(self, element: int, text: str) -> None:
        self.texts.append((element, text))
        self._parts[element].append(text.strip())

    def _close(self, stack: list[int], opened: dict[str, int], tags: set[str]) -> None:
        """Ends the innermost open element of these names, and all inside it."""
        while True:
            element = stack.pop()
            tag = self.tags[element]
            opened[tag] -= 1
            digest = blake2b("\x1f".join(filter(None, self._parts[element])).encode("utf-8", "surrogatepass"), digest_size=8).digest()
            self._parts[element] = []
            # The last bit tells subtrees inside an article from others.
            self.digests[element] = int.from_bytes(digest, "big", signed=True) & ~1 | self.in_article[element]
            self._parts[stack[-1]].append(digest.hex())
            if tag in BLOCKS:
                self.texts.append((stack[-1], " "))
            if tag in tags:
                return

    def main_text(self, templates: Set[int] = frozenset()) -> str:
        """The article's text: blocks in page order, joined by one space."""
        dropped, inside = [False] * len(self.tags), [False] * len(self.tags)
        for element in range(1, len(self.tags)):
            parent, tag = self.parents[element], self.tags[element]
            template = self.digests[element] in templates and tag in TEMPLATE_PARTS
            dropped[element] = dropped[parent] or self.marked[element] or template
            inside[element] = inside[parent] or (tag in ("article", "main") and not dropped[element])
        chosen = inside if any(inside) else [True] * len(inside)
        return " ".join("".join(text for element, text in self.texts if chosen[element] and not dropped[element]).split())


def page_subtrees(pages: DataFrame) -> DataFrame:
    """(site, page, subtree, content): the element subtrees of each different page, and a digest of its main text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, key, html in zip(batch.column("site").to_pylist(), batch.column("page").to_pylist(), batch.column("html")):
                page = Page(html.as_py() or "")
                content = int.from_bytes(blake2b(page.main_text().encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)
                found = {digest for tag, digest in zip(page.tags, page.digests) if tag in TEMPLATE_PARTS}
                rows += [(site, key, subtree, content) for subtree in found | {WHOLE_PAGE} | ({HAS_ARTICLE} if "article" in page.tags else set())]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["site", "page", "subtree", "content"])

    return pages.mapInArrow(hashed, "site long, page long, subtree long, content long").distinct()


def site_templates(subtrees: DataFrame) -> DataFrame:
    """(site, subtree): the subtrees that recur on many different pages of a site, or inside nearly all its articles.

    Pages with the same main text count once, so an article that was copied
    does not pass for a template.
    """
    counts = saved(subtrees.select("site", "subtree", "content").distinct().groupBy("site", "subtree").agg(F.count("*").alias("pages")))
    pages_with = lambda entry: F.max(F.when(F.col("subtree") == entry, F.col("pages")))
    sites = counts.where(F.col("subtree").isin(WHOLE_PAGE, HAS_ARTICLE)).groupBy("site").agg(pages_with(WHOLE_PAGE).alias("all_pages"), pages_with(HAS_ARTICLE).alias("articles"))
    usual = F.least(F.lit(TEMPLATE_MANY), TEMPLATE_SHARE * F.col("all_pages"))
    least = F.when(F.col("subtree").bitwiseAND(F.lit(1)) == 1, ARTICLE_SHARE * F.col("articles")).otherwise(usual)
    often = (F.col("pages") >= TEMPLATE_PAGES) & (F.col("pages") >= least)
    return counts.where(~F.col("subtree").isin(WHOLE_PAGE, HAS_ARTICLE)).join(sites, "site").where(often).select("site", "subtree")


def extract_text(pages: DataFrame, most_held: int = 200_000) -> DataFrame:
    """The main text of every page (page_id, url, html); NULL html gives an empty text.

    Element subtrees are hashed and counted per host; those that recur on many of
    a host's pages are deleted, inside an article only those that nearly all articles have. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and reader comments that do not recur are known by
    their element, class, id or role. If an article or main element is left, its text is
    taken, else all that is left. Character references are decoded and white space
    becomes one space. An element that wraps the article or most of the page's paragraphs stays, whatever its name.
    Every task holds up to ``most_held`` templates; more are joined to the pages that they stand on.

    Returns page_id, url and text; other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    html = F.col("html").cast("string")
    sited = pages.select("page_id", "url", html.alias("html"), F.xxhash64(F.coalesce(host, F.lit(""))).alias("site"), F.xxhash64(html).alias("page"))
    subtrees = saved(page_subtrees(sited.select("site", "page", "html")))
    templates = saved(site_templates(subtrees))
    held: dict[int, set[int]] = defaultdict(set)
    if templates.count() <= most_held:
        for site, subtree in templates.collect():
            held[site].add(subtree)
        known = sited.withColumn("templates", F.lit(None).cast("array<long>"))
    else:
        own = subtrees.join(templates, ["site", "subtree"]).groupBy("site", "page").agg(F.collect_set("subtree").alias("templates"))
        known = sited.join(own, ["site", "page"], "left")
    known = known.select("page_id", "url", "html", "site", "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                Page(html.as_py() or "").main_text(held.get(site) or set(templates or ())).encode("utf-8", "replace").decode()
                for html, site, templates in zip(batch.column("html"), batch.column("site").to_pylist(), batch.column("templates").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    types = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return known.mapInArrow(extract, f"{types}, text string")
