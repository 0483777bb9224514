"""Main text of web pages by removal of what a site repeats.

Menus, footers, adverts and notices are the same elements on many pages of a
site. Every element outside the article gets a hash of its subtree: its tag,
class, text and children. Spark counts on how many different pages of a host a
hash occurs, and subtrees that recur on ``TEMPLATE_PAGES`` of them are deleted,
however many pages the host has. Copies of one
page count once, so that a repeated article is not taken for a template.

Sites with few pages have nothing to count. There, and for elements that differ
from page to page, the names of HTML decide: navigation, scripts and the like
are never main text. Forms and elements with a telling class are not either,
unless they are or hold an article or most of the page's running text.

Recurring is not enough, since articles repeat each other too: "Serves 4", an
ingredient, a table cell. What recurs is deleted according to what it is:

* A paragraph, heading, list item or cell stays. It only goes with a larger
  element around it.
* A box of several blocks goes; inside an article only if it has a link.
* An element that is mostly links goes.
* A piece of text straight in a ``div`` goes if the page otherwise writes
  paragraphs, or if it is above or below all that is the page's own, outside the
  article. A list or table goes only in the latter case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Run, read
from .url_filter import host_of

#: A subtree is a template if it is on at least so many different pages of its host.
TEMPLATE_PAGES = 5
#: The templates of all pages are sent to every task up to this number, and joined by page beyond it.
BROADCAST_TEMPLATES = 300_000

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
#: Blocks that end an open paragraph.
_ENDS_PARAGRAPH = _BLOCKS - frozenset("body html td th tr tbody thead tfoot caption legend summary".split())
#: Elements that go only with a larger one around them, unless they are mostly links.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dd dt li figcaption caption td th tr tbody thead tfoot".split())
_LISTS = frozenset("ul ol dl table".split())
#: Where a recurring element is deleted: anywhere, where it is unlike the other text or at an edge, or at an edge.
ANYWHERE, UNLIKE, EDGE = range(3)
_NEVER_TEXT = frozenset(
    "head title script style noscript template svg math iframe object nav footer aside button select "
    "option textarea dialog menu canvas audio video map".split())
#: Words of a class, id or role that mark what is probably not main text.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"consent|disqus|footer|form|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|"
    r"promo|promotion|related|replies|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])", re.I)
#: Names that say what an element lacks or has beside it, such as ``no-sidebar``.
_BESIDE = re.compile(r"(?:(?<=[\s_-])|^)(?:has|no|with)[_-]\S*", re.I)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_CLOSES_WITHIN = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"},
                  "th": {"table"}, "option": {"select"}}


class _Element:
    __slots__ = ("article", "articles", "chars", "digest", "doubtful", "first", "linked", "skipped", "tag")

    def __init__(self, tag: str, skipped: bool, article: bool, first: int, names: str, doubtful: bool = False,
                 articles: int = 0, chars: int = 0, linked: int = 0):
        self.tag, self.skipped, self.article, self.first = tag, skipped, article, first
        #: Whether its name speaks against it, and how many articles began before it.
        self.doubtful, self.articles = doubtful, articles
        #: Characters of the page before it, and those of them in links.
        self.chars, self.linked = chars, linked
        self.digest = xxhash.xxh3_64(f"{tag} {names}")


class Page(HTMLParser):
    """Blocks of text of one page, with the subtrees around them.

    ``blocks`` has the text of each block and whether it is inside an article;
    ``subtrees`` has hash, first and last block of each element that may be a
    template, and where it is deleted if it recurs. Elements that are not main text count as subtrees but leave no
    blocks, or empty ones.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.subtrees: list[tuple[int, int, int, int]] = []
        #: Whether each block is a paragraph, heading or the like.
        self._prose: list[bool] = []
        self._chars = self._linked = self._links = 0
        self._open: list[_Element] = [_Element("", False, False, 0, "")]
        self._text: list[str] = []
        self._articles = 0
        #: Characters of running text per block: none for list items.
        self._running: list[int] = []
        self._doubtful: list[tuple[int, int]] = []
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._end()
        self._flush()
        self._empty_doubtful()

    def _empty_doubtful(self) -> None:
        """Empty the doubtful elements, small ones first, that hold at most half of the running text still there."""
        sizes = [(sum(self._running[first:last]), first, last) for first, last in self._doubtful]
        total = sum(self._running)
        for _, first, last in sorted(sizes):
            size = sum(self._running[first:last])
            if 2 * size <= total:
                total -= size
                self._running[first:last] = [0] * (last - first)
                self.blocks[first:last] = [("", article) for _, article in self.blocks[first:last]]

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            top = self._open[-1]
            top.digest.update(text)
            if not top.skipped:
                self.blocks.append((text, top.article))
                self._running.append(0 if any(e.tag == "li" for e in self._open[-3:]) else len(text))
                self._prose.append(any(e.tag in _PROSE for e in self._open[-3:]))

    def _end(self) -> None:
        if self._open[-1].tag in _BLOCKS or self._open[-1].skipped or self._open[-1].doubtful:
            self._flush()
        done = self._open.pop()
        self._links -= done.tag == "a"
        if done.doubtful and done.articles == self._articles and done.first < len(self.blocks):
            self._doubtful.append((done.first, len(self.blocks)))
        if done.tag in _BLOCKS:
            value = done.digest.intdigest()
            self._open[-1].digest.update(value.to_bytes(8, "little"))
            where = self._deleted_where(done)
            if where is not None:
                self.subtrees.append((value - 2 ** 63, done.first, len(self.blocks), where))

    def _deleted_where(self, done: _Element) -> int | None:
        """Where a finished element is deleted if it recurs, None for nowhere."""
        if done.tag in ("html", "body", "article", "main"):
            return None
        linked = self._linked - done.linked
        if 2 * linked > self._chars - done.chars:
            return ANYWHERE
        if done.tag in _PROSE:
            return None
        if done.tag in _LISTS:
            return EDGE
        if len(self.blocks) - done.first > 1:
            return ANYWHERE if linked or not done.article else None
        return UNLIKE

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag in tags:
                while len(self._open) > at:
                    self._end()
                return
            if self._open[at].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self._text.append(" ")
            return
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, {"table", "button", "object"})
        if tag in _CLOSES:
            self._close(_CLOSES[tag], _CLOSES_WITHIN[tag])
        parent = self._open[-1]
        names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
        skipped = parent.skipped or tag in _NEVER_TEXT or (tag == "header" and not parent.article)
        doubtful = not skipped and tag not in ("html", "body", "article", "main") and (
            tag == "form" or bool(names and _ASIDE.search(names) and _ASIDE.search(_BESIDE.sub(" ", names))))
        if tag in _BLOCKS or skipped != parent.skipped or doubtful:
            self._flush()
        article = parent.article or tag in ("article", "main")
        self._open.append(_Element(tag, skipped, article, len(self.blocks), names, doubtful, self._articles,
                                   self._chars, self._linked))
        self._links += tag == "a"
        self._articles += tag in ("article", "main") and not skipped

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in _BLOCKS else set(_BLOCKS))

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        letters = len(data) - data.count(" ")
        self._chars += letters
        self._linked += letters * (self._links > 0)

    def main_text(self, templates: frozenset[int] | set[int]) -> str:
        """The blocks outside all templates, those of an article if there is one."""
        gone: set[int] = set()
        at_edge: set[int] = set()
        size = [len(text) for text, _ in self.blocks]
        paragraphs = 2 * sum(n for n, prose in zip(size, self._prose) if prose) > sum(size)
        for value, first, last, where in self.subtrees:
            if value in templates:
                everywhere = where == ANYWHERE or (where == UNLIKE and paragraphs)
                (gone if everywhere else at_edge).update(range(first, last))
        own = [i for i, (text, article) in enumerate(self.blocks) if text and i not in gone and (article or i not in at_edge)]
        if own:
            gone.update(i for i in at_edge if not own[0] < i < own[-1] and not self.blocks[i][1])
        kept = [block for i, block in enumerate(self.blocks) if block[0] and i not in gone]
        in_article = any(article for _, article in kept)
        return "\n\n".join(text for text, article in kept if article or not in_article)


def site_templates(pages: DataFrame) -> DataFrame:
    """Hashes of each page's subtrees that recur on its host: ``host``, ``html_md5`` and ``templates``, an array.

    An array holds no more than its page's own subtrees, whatever the size of
    the host. Pages without a host, or without templates, have no row.
    """
    run = Run(pages.sparkSession, "site_templates")

    @F.pandas_udf("page_key long, hashes array<long>")
    def subtrees(html: pd.Series) -> pd.DataFrame:
        rows = []
        for page in map(Page, html):
            hashes = {value for value, *_ in page.subtrees}
            content = "\n".join(text for text, _ in page.blocks if text)
            rows.append((xxhash.xxh3_64_intdigest(content) - 2 ** 63, sorted(hashes)))
        return pd.DataFrame(rows, columns=["page_key", "hashes"])

    found = pages.select(host_of(F.col("url")).alias("host"), F.md5("html").alias("html_md5"), "html") \
        .where("host <> '' AND html IS NOT NULL").select("host", "html_md5", subtrees("html").alias("page"))
    known = run.saved(found.groupBy("host", "html_md5").agg(F.min("page").alias("page"))
                      .select("host", "html_md5", "page.page_key", "page.hashes"), "pages")
    recurring = known.groupBy("host", "page_key").agg(F.min("hashes").alias("hashes")) \
        .select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash") \
        .agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES).select("host", "hash")
    # Both sides are written tables, so a hash on very many pages of a host is split over tasks.
    return known.select("host", "html_md5", F.explode("hashes").alias("hash")) \
        .join(run.saved(recurring, "recurring"), ["host", "hash"]) \
        .groupBy("host", "html_md5").agg(F.collect_list("hash").alias("templates"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns one row per input
    row: ``page_id``, ``url``, ``text`` (blocks in page order, joined by an empty
    line; white space inside a block is one space) and ``n_chars``. A NULL or
    empty page has an empty text.
    """
    run = Run(pages.sparkSession, "extract_main_text")
    templates = run.saved(site_templates(pages), "templates")
    many = templates.select(F.coalesce(F.sum(F.size("templates")), F.lit(0))).first()[0] > BROADCAST_TEMPLATES

    @F.pandas_udf("string")
    def main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, hashes in batches:
            yield pd.Series([Page(page).main_text(set() if known is None else set(known)) if page else ""
                             for page, known in zip(html, hashes)], dtype=object)

    known = templates if many else F.broadcast(templates)
    return pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.md5("html").alias("html_md5")) \
        .join(known, ["host", "html_md5"], "left") \
        .select("page_id", "url", main_text("html", "templates").alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def extract_main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read(spark, root, "pages"))
