"""The main text of web pages: boilerplate found by what the pages of a host repeat.

Each page is read into blocks of text. What the markup declares as something other
than the article (menus, footers, forms, adverts, comments and the like) goes at once.
The blocks left are compared across the host: the word streams of its pages are laid
end to end, and a suffix array over them brings equal runs of words together. Runs that
many different pages share are boilerplate, whatever their markup; the blocks they
cover are removed and the unique runs stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from tickscope.llm.words import hash_words, split_words, text_blocks

GROUP_PAGES = 256
# Elements whose content is never part of an article.
DROPPED = frozenset("script style noscript template head title textarea iframe object svg canvas dialog".split())
# Elements that stand beside an article, unless a page is wrapped in one or leaves out its end tag.
APART = frozenset("nav footer aside form button select menu".split())
# Elements whose text is no running text.
LABELS = ("a", "option", "label")
# Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Start tags that end open elements whose own end tag was left out: those elements, and what they are not looked for beyond.
_CELL, _LIST, _TERMS = ("td", "th"), ("ul", "ol", "menu"), ("dl",)
CLOSES = {"option": (("option",), ("select", "datalist")), "optgroup": (("option", "optgroup"), ("select",)),
          "li": (("li",), _LIST), "dt": (("dt", "dd"), _TERMS), "dd": (("dt", "dd"), _TERMS),
          "td": (_CELL, ("table",)), "th": (_CELL, ("table",)), "tr": ((*_CELL, "tr"), ("table",)),
          **dict.fromkeys(("thead", "tbody", "tfoot"), ((*_CELL, "tr", "thead", "tbody", "tfoot"), ("table",)))}
# Elements that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr li main menu nav ol p pre section table ul".split())
P_WALLS = ("table", "td", "th", "caption", "button", "object", "template")
# Whole class names, ids and roles of parts other than the article: such a word, alone or with words for its place or shape.
# Names like has-sidebar or comments-open tell something about an element that is no such part.
_PART = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|"
         r"subscri\w+|signup|login|menu\w*|nav\w*|breadcrumbs?|sidebar\w*|side|aside|footer|masthead|topbar|toolbar|search|share|"
         r"sharing|social|related|recommend\w*|comments?|commentlist|disqus|replies|respond|widget\w*|pagination|pager|copyright|"
         r"complementary|contentinfo|navigation)")
_PLACE = (r"(?:site|page|main|global|top|bottom|left|right|upper|lower|primary|secondary|header|area|bar|box|block|container|wrapper|"
          r"section|list|items?|links?|buttons?|form|posts?|articles?|stories|icons|\d+)")
PARTS = re.compile(rf"(?:^|\s)(?:{_PLACE}[_-]+)*{_PART}(?:[_-]+(?:{_PART}|{_PLACE}))*(?!\S)", re.IGNORECASE)
# Whole names of articles that are readers' comments.
COMMENTS = re.compile(r"(?:^|\s)(?:div-)?(?:comments?|reply|replies)(?:[_-]+(?:body|content|item|text|\d+))*(?!\S)", re.IGNORECASE)
_WHITE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects (text, whether inside a declared article, innermost part, characters of running text) of every block.

    Parts are elements that their tag or label calls something other than the article. They are judged when the whole
    page is read, see ``kept``.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, int, int]] = []
        self.open: list[tuple[str, bool, bool, int]] = []     # tag, starts a dropped part, starts an article, part around it
        self.around = [0]       # the part around each part; 0 is the page
        self.tags = [""]        # the tag of each part that its tag sets apart
        self.running = 0        # characters of running text in the current block
        self.part = 0
        self.places: dict[str, list[int]] = defaultdict(list)     # where each tag stands in ``open``
        self.dropped = self.articles = 0
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = _WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append((text, self.articles > 0, self.part, self.running))
        self.parts, self.running = [], 0

    def last(self, tags) -> int:
        """Place of the innermost open element with one of these tags, or -1."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            tag, drop, article, self.part = self.open.pop()
            self.places[tag].pop()
            self.dropped -= drop
            self.articles -= article

    def close_implied(self, tag: str) -> None:
        if tag in ENDS_P and (place := self.last(("p",))) > self.last(P_WALLS):
            self.close_from(place)
        if tag in ENDS_P and (place := self.last(("option",))) > self.last(("select", "datalist")):
            self.close_from(place)
        tags, walls = CLOSES.get(tag, ((), ()))
        if tags:
            wall = self.last(walls)
            if found := [place for x in tags if (place := self.last((x,))) > wall]:
                self.close_from(min(found))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            self.close_implied(tag)
        if tag in VOID:
            return
        named = dict(attrs)
        article = tag in ("article", "main") or named.get("role") in ("main", "article")
        labels = " ".join(named.get(k) or "" for k in ("class", "id", "role"))
        drop = tag in DROPPED or "hidden" in named
        apart = tag in APART or tag == "header" and not self.articles
        labelled = tag not in ("body", "html") and (COMMENTS if article else PARTS).search(labels) is not None
        article = article and not labelled
        self.places[tag].append(len(self.open))
        self.open.append((tag, drop, article, self.part))
        if labelled or apart:
            self.around.append(self.part)
            self.tags.append(tag if apart else "")
            self.part = len(self.around) - 1
        self.dropped += drop
        self.articles += article

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        place = self.last((tag,))
        # A stray end tag does not close the parts around it.
        if place >= 0 and not (tag in ("p", "li", "b", "i", "span") and self.last(("article", "main", "body")) > place):
            self.close_from(place)

    def handle_data(self, data):
        if not self.dropped:
            self.parts.append(data)
            if self.last(LABELS) < 0:
                self.running += len(data.strip())

    def without(self, blocks: list, apart: bool, least: float) -> list:
        """The blocks outside parts that their tag (``apart``) or else their label calls something other than the article.

        That does not count where the part holds more than ``least`` of the page's text, or the only declared article and
        that is longer than all text outside such parts.
        """
        home = [0] * len(self.around)
        for part in range(1, len(home)):
            home[part] = part if bool(self.tags[part]) == apart else home[self.around[part]]
        size, declared = [0] * len(home), [0] * len(home)
        for text, article, part, running in blocks:
            length = running if apart else len(text)
            size[home[part]] += length
            declared[home[part]] += article * length
        longest = float("inf") if declared[0] else size[0]
        parts = [part for part in range(1, len(home)) if home[part] == part]
        for part in reversed(parts):
            size[home[self.around[part]]] += size[part]
            declared[home[self.around[part]]] += declared[part]
        gone = {0: False}
        for part in parts:
            gone[part] = gone[home[self.around[part]]] or not (size[part] > least * size[0] or declared[part] > longest)
        # A menu without an end tag holds its links besides the article.
        return [block for block in blocks if not gone[place := home[block[2]]]
                and (block[3] or not apart or self.tags[place] in ("", "form"))]

    def kept(self) -> list[tuple[str, bool]]:
        """(text, whether inside a declared article) of the blocks that belong to the page's main text."""
        blocks = self.without(self.without(self.blocks, True, 0.8), False, 0.5)
        return [(text, article) for text, article, *_ in blocks]


def page_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether a page declares its article, and its blocks in order: those of the article, or else all that its markup
    does not declare as something else."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.kept()
    inside = [text for text, article in blocks if article]
    return bool(inside), inside or [text for text, _ in blocks]


def repeated_words(words: np.ndarray, page: np.ndarray, needed: np.ndarray, run: int) -> np.ndarray:
    """Which words lie in a run of ``run`` or more words that at least ``needed`` different pages share.

    ``needed`` has a number for each page.
    The suffix array is built by prefix doubling and stops at the depth of ``run`` words: suffixes that agree so far
    stand next to each other and have one rank.
    """
    n = len(words)
    covered = np.zeros(n, bool)
    if n < run:
        return covered
    ranks, depth = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while depth < run:
        step = min(depth, run - depth)
        ahead = np.full(n, -1, np.int64)
        ahead[:n - step] = ranks[step:]
        ranks = np.unique(ranks * (n + 1) + ahead + 1, return_inverse=True)[1].astype(np.int64)
        depth += step
    at = np.flatnonzero(page[:n - run + 1] == page[run - 1:])
    pairs = np.unique(ranks[at] * (int(page.max()) + 1) + page[at])
    pages = np.bincount(pairs // (int(page.max()) + 1), minlength=int(ranks.max()) + 1)
    starts = at[pages[ranks[at]] >= needed[page[at]]]
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, np.minimum(starts + run, n), -1)
    return np.cumsum(marks[:-1]) > 0


def unique_blocks(pages: list[list[str]], declared: list[bool], run: int = 6, share: float = 0.3,
                  declared_share: float = 0.75, least: int = 4) -> list[list[str]]:
    """The blocks of one host's pages without those that shared runs of words cover for the most part.

    A run is shared from ``share`` of the pages on, and at least ``least``; on pages that declare their article, where
    little else is left, from ``declared_share`` on. Pages with the same text are one page here, so copies of an
    article don't make it boilerplate.
    """
    texts = {"\n".join(blocks): k for k, blocks in enumerate(pages)}
    blocks = [(k, block) for k in sorted(texts.values()) for block in pages[k]]
    words, owner = [], []
    owners = np.array([k for k, _ in blocks], np.int64)
    for first, data, offsets in text_blocks(pa.array([block for _, block in blocks], pa.string())):
        starts, ends, block = split_words(data, offsets)
        words.append(hash_words(data, starts, ends, lower=True))
        owner.append(first + block)
    if not blocks:
        return pages
    words, owner = np.concatenate(words), np.concatenate(owner)
    needed = np.maximum(least, np.where(declared, declared_share, share) * len(texts))
    covered = repeated_words(words, owners[owner], needed, run)
    total = np.bincount(owner, minlength=len(blocks))
    common = {block for (_, block), n, all_ in zip(blocks, np.bincount(owner, covered, len(blocks)), total) if n > 0.8 * all_}
    return [[block for block in blocks if block not in common] for blocks in pages]


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page, its blocks joined by line feeds.

    ``pages`` needs page_id, url and html; other columns are ignored. White space inside a block is one space. A null
    or empty page has an empty text. Hosts are compared in groups of about 256 pages, so a host of any size is spread
    over tasks, and a run counts as boilerplate from 30 % of a group's pages on (75 % inside a declared article). Pages without a host are one host.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit("")))
    placed = pages.select("page_id", "url", "html", host.alias("host"))
    sizes = placed.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("groups"))

    def read(batches):
        packer = zstandard.ZstdCompressor(level=5)
        for batch in batches:
            out = []
            for html in batch.column(2):
                declared, blocks = page_blocks(html.as_py() or "")
                out.append(packer.compress("\n".join(["article" if declared else "", *blocks]).encode(errors="replace")))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(out, pa.binary())],
                                             ["page_id", "url", "host", "blocks"])

    def compare(table: pa.Table) -> pa.Table:
        unpacker = zstandard.ZstdDecompressor()
        pages = [unpacker.decompress(x.as_py()).decode().split("\n") for x in table.column("blocks")]
        texts = ["\n".join(x) for x in unique_blocks([blocks for _, *blocks in pages], [bool(mark) for mark, *_ in pages])]
        return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(texts, pa.string()),
                         "n_chars": pa.array([len(x) for x in texts], pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    blocks = placed.mapInArrow(read, f"page_id {kind}, url string, host string, blocks binary")
    # One key of host and part: with two, the rows would stay where the join by host has put them.
    part = F.concat_ws(" ", F.pmod(F.xxhash64("page_id", "url"), F.col("groups")), "host")
    return blocks.join(sizes, "host").withColumn("part", part).groupBy("part").applyInArrow(compare, f"page_id {kind}, url string, text string, n_chars bigint")
