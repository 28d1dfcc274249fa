"""Main text of web pages, from the containers that the pages of a host agree on.

Every page scores its containers and votes for the one that holds its text, by
a path of tags and classes in which numbers are generalised. It also names the
text it has in each container. Spark adds up both by host: the path with most
votes wins, and containers with the same text on many pages are boxes of the
site. Then every page is extracted again from the winning path without these
boxes. A page that follows another template uses its own container.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.session import cut_lineage, new_work_path

#: Share of a page's text that a container must hold to stand for the page.
MOST = 0.7
#: Least share of its text that a page must keep when the host's votes are followed.
FOLLOWS = 0.5
#: A block of text is repeated if this many pages of a host have it in containers with the same path.
REPEATED_PAGES = 3
#: A path leads to a box of the site if this share of its text is repeated, some of it on this share of the host's pages.
BOX_REPEATED, BOX_PAGES = 0.9, 0.1

#: Elements whose content is never main text.
ASIDE_TAGS = frozenset("aside audio button canvas datalist dialog embed footer head header iframe map menu nav "
                       "noscript object script select style svg template textarea title video".split())
#: Elements that are set aside unless they turn out to hold the page's text.
FORM_TAGS = frozenset("fieldset form".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies discussion disqus footer masthead menu menubar modal nav navbar navigation newsletter notice "
                        "notices notification pagination popup promo promoted recommended related replies respond responses share "
                        "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split())
#: Those of them that mark texts which can be longer than the article itself.
LONG_ASIDE_WORDS = frozenset("ad ads advert adverts advertisement alert comment comments consent cookie cookies discussion disqus "
                             "newsletter notice notices notification popup promo promoted recommended related replies respond "
                             "responses sponsor sponsored".split())
#: Words that make a compound name tell of a page's layout or topic, as in has-sidebar, no-comments and tag-cookies.
LAYOUT_WORDS = frozenset("category disabled enabled has hide layout no show tag with without".split())
#: Words that do so together, as in content-sidebar-wrap.
WRAPPER_WORDS = (frozenset("content main".split()), frozenset("container inner layout wrap wrapper".split()))
#: Elements that may hold an article.
CONTAINERS = frozenset("article body center div main section table tbody td".split())
#: Elements that begin and end a block of text, beside the containers and those set aside.
BLOCKS = frozenset("address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li ol p pre "
                   "summary tfoot thead th tr ul".split())
#: Elements without content or end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that an opened part of a table ends, since their end tags may be left out.
ENDED_BY = {"td": ("td",), "th": ("td",), "tr": ("td",)} | dict.fromkeys(("tbody", "tfoot", "thead"), ("td", "tbody"))

_ARTICLE = re.compile(r"article\b|main\b")


def _number(text: str) -> int:
    """A 64-bit number for a text, the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def path_number(steps: str) -> int:
    """The number by which a path such as `>body>div.post` is known; 0 is the page itself."""
    number = 0
    for step in steps.split(">")[1:]:
        number = _number(f"{number}>{step}")
    return number


def aside_words(names: str) -> set[str]:
    """The words in a list of classes, ids and roles that mark an element as set aside."""
    found: set[str] = set()
    for name in names.split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words.isdisjoint(LAYOUT_WORDS) and any(words.isdisjoint(some) for some in WRAPPER_WORDS):
            found |= words & ASIDE_WORDS
    return found


class Page(HTMLParser):
    """Blocks of text of a page, each with the open containers around it.

    Whether an element is set aside for its name is settled once the whole page
    is read: one that holds the article, or most of the text, is kept.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        # Of each container; one always comes after the container around it, and 0 is the page.
        self.steps = [""]
        self.paths = [0]
        self.parents = [0]
        self.blocks: list[tuple[int, str]] = []
        self._doubtful: dict[int, bool] = {}  # elements set aside for now, and whether they may be longer than the article
        self._open: list[tuple[str, int, bool]] = []  # tag, container around its content, whether set aside
        self._open_tags: Counter = Counter()
        self._text: list[str] = []
        self._link = self._prose = False  # whether a link is open, and whether the text has words outside links
        self._with_prose: set[int] = set()  # containers with such text directly in them
        self.feed(html or "")
        self.close()
        self._end_block()
        if self._doubtful:
            aside = self._within(self._set_aside())
            self.blocks = [(container, text) for container, text in self.blocks if not aside[container]]

    def _sizes(self, apart: Collection[int] = ()) -> list[int]:
        """Length of the text in each container, without that in containers of `apart` below it."""
        sizes = [0] * len(self.parents)
        for container, text in self.blocks:
            sizes[container] += len(text)
        return self._add_up(sizes, apart)

    def _add_up(self, numbers: list[int], apart: Collection[int] = ()) -> list[int]:
        """Add each container's number to those around it, but for the containers of `apart`."""
        for container in range(len(numbers) - 1, 0, -1):
            if container not in apart:
                numbers[self.parents[container]] += numbers[container]
        return numbers

    def _within(self, wanted: Collection[int]) -> list[bool]:
        """Whether each container is one of the wanted ones or inside one."""
        within = [0 in wanted]
        for container in range(1, len(self.parents)):
            within.append(container in wanted or within[self.parents[container]])
        return within

    def _set_aside(self) -> set[int]:
        """The doubtful elements that hold neither the article nor most of the text."""
        doubtful, long = set(self._doubtful), {c for c, may_be_long in self._doubtful.items() if may_be_long}
        sizes, in_doubt, in_long = self._sizes(long), self._within(doubtful), self._within(long)
        left = sum(len(text) for container, text in self.blocks if not in_doubt[container])
        articles, in_sight = [0] * len(self.steps), False
        for c, step in enumerate(self.steps):
            if sizes[c] and c not in doubtful and _ARTICLE.match(step):
                in_sight |= not in_doubt[c]
                articles[c] = int((sizes[c] >= left or step.startswith("main")) and (not in_long[c] or not left))
        articles = self._add_up(articles)
        kept = {c for c in doubtful if articles[c]}
        if not in_sight:
            kept |= {c for c in doubtful - long if sizes[c] >= MOST * sizes[0]}
        aside = doubtful - kept
        hidden = self._within(aside)
        if all(hidden[container] for container, _ in self.blocks):
            return set()  # nothing else is there to be the text
        return aside

    def _here(self) -> tuple[int, bool]:
        return self._open[-1][1:] if self._open else (0, False)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._here()[0], text))
            if self._prose:
                self._with_prose.add(self._here()[0])
        self._text.clear()
        self._prose = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        words = aside_words(named) if named and tag not in ("html", "body") else set()
        aside, doubtful = tag in ASIDE_TAGS, bool(words) or tag in FORM_TAGS
        if tag in ENDED_BY:
            self._end_cells(tag)
        if tag in CONTAINERS or tag in BLOCKS or aside or doubtful:
            self._end_block()
        elif tag in ("br", "wbr", "img", "td", "th"):
            self._text.append(" ")
        if tag in EMPTY:
            return
        self._link |= tag == "a"
        container, hidden = self._here()
        if (tag in CONTAINERS or doubtful) and not (aside or hidden):
            classes = next((v for k, v in attrs if k == "class" and v), "")
            step = ".".join([tag, *sorted({re.sub(r"\d+", "#", x) for x in classes.split()})])
            self.steps.append(step)
            self.paths.append(_number(f"{self.paths[container]}>{step}"))
            self.parents.append(container)
            container = len(self.paths) - 1
            if doubtful:
                self._doubtful[container] = not LONG_ASIDE_WORDS.isdisjoint(words)
        if tag in CONTAINERS or aside or doubtful:
            self._open.append((tag, container, aside or hidden))
            self._open_tags[tag] += 1

    def _end_cells(self, tag: str) -> None:
        """End the cell, and the part of the table, that this tag ends without an end tag."""
        for ended in ENDED_BY[tag]:
            if self._open_tags[ended]:
                i = next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] in (ended, "table"))
                if self._open[i][0] == ended:
                    self._end_block()
                    self._close_from(i)

    def _close_from(self, i: int) -> None:
        self._open_tags.subtract(tag for tag, *_ in self._open[i:])
        del self._open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag in CONTAINERS:
            self._link = False
        if tag in CONTAINERS or tag in BLOCKS or tag in ASIDE_TAGS or tag in FORM_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            i = next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag)
            if self._open[i][2]:
                self._text.clear()
            else:
                self._end_block()
            self._close_from(i)

    def handle_data(self, data: str) -> None:
        if not self._here()[1]:
            self._text.append(data)
            self._prose |= not self._link and any(map(str.isalnum, data))

    def best(self) -> int:
        """The innermost article or main element with most of the text.

        Without one, the innermost container around all text but links, since
        a heading or an introduction often stands outside the innermost.
        """
        sizes = self._sizes()
        filled = [c for c, size in enumerate(sizes) if size]
        named = [c for c in filled if sizes[c] >= MOST * sizes[0] and _ARTICLE.match(self.steps[c])]
        if named or not filled:
            return max(named, default=0)
        holders = [c for c in filled if c in self._with_prose] or filled[1:] or [0]
        below = [0] * len(sizes)
        for container in holders:
            below[container] = 1
        return max(c for c, n in enumerate(self._add_up(below)) if n == len(holders))

    def _below(self, containers: Collection[int]) -> list[str]:
        within = self._within(containers)
        return [text for container, text in self.blocks if within[container]]

    def text(self, path: int = 0, boxes: Collection[int] = ()) -> str:
        """The blocks below the containers with this path, without those directly in containers with the paths of `boxes`.

        A page that would lose more than half of its text by leaving out the
        boxes keeps them, and one that would by the path uses its own best
        container: it follows another template.
        """
        rest = [(container, text) for container, text in self.blocks if self.paths[container] not in boxes]
        if sum(len(text) for _, text in rest) >= FOLLOWS * sum(len(text) for _, text in self.blocks):
            self.blocks = rest
        own = self._below({self.best()})
        shared = self._below({c for c, p in enumerate(self.paths) if p == path}) if path else []
        return "\n".join(shared if shared and sum(map(len, shared)) >= FOLLOWS * sum(map(len, own)) else own)


def host(url: Column) -> Column:
    """The host of an address in lower case without user and port; null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@\s]+)", 1), F.lit(""))


def _survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """By host and path: the pages that vote for it (without block), and those with each block of text directly there."""
    for batch in batches:
        seen: Counter = Counter()
        for name, html in zip(batch["host"], batch["html"]):
            page = Page(html)
            if path := page.paths[page.best()]:
                seen[name, path, None, 0] += 1
            seen.update({(name, page.paths[container], _number(text), len(text)) for container, text in page.blocks})
        rows = pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["host", "path", "block", "chars", "pages"])
        yield rows.astype({"block": "Int64"})


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path, boxes) of every host in `pages` (host, html): the winning path, and those of the site's boxes."""
    seen = cut_lineage(pages.where("host is not null and html is not null").select("host", "html")
                       .mapInPandas(_survey, "host string, path long, block long, chars long, pages long")
                       .groupBy("host", "path", "block").agg(F.sum("pages").alias("pages"), F.max("chars").alias("chars")))
    winners = (seen.where("block is null").groupBy("host")
               .agg(F.max(F.struct("pages", "path")).alias("best"), F.sum("pages").alias("voters")).select("host", "best.path", "voters"))
    size = F.col("pages") * F.col("chars")
    texts = seen.where("block is not null").groupBy("host", "path").agg(
        F.sum(size).alias("size"), F.max("pages").alias("most"),
        F.sum(F.when(F.col("pages") >= REPEATED_PAGES, size).otherwise(0)).alias("repeated"))
    boxes = (texts.where(F.col("repeated") >= BOX_REPEATED * F.col("size")).withColumnRenamed("path", "box")
             .join(winners, "host").where(F.col("most") >= BOX_PAGES * F.col("voters"))
             .groupBy("host").agg(F.sort_array(F.collect_list("box")).alias("boxes")))
    return winners.drop("voters").join(boxes, "host", "left")


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = [Page(html).text(path, () if boxes is None else set(boxes))
                for html, path, boxes in zip(batch["html"], batch["path"], batch["boxes"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text}).assign(n_chars=[len(x) for x in text])


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of `pages` (page_id, url, html).

    Blocks are joined by line breaks, white space within them is one space. A
    null or empty page, or one without main text, has the text "". Ties between
    paths go to the one with the largest number. Repeated rows stay and vote
    each; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    # Read from files, the table has a known size, by which Spark picks the join; it splits large hosts if it shuffles.
    folder = new_work_path(spark, "host-paths")
    host_paths(pages).write.parquet(folder)
    nowhere = F.concat(F.lit(" "), F.col("page_id").cast("string"))  # spreads the pages without a host
    return (pages.withColumn("host", F.coalesce("host", nowhere)).join(spark.read.parquet(folder), "host", "left")
            .select("page_id", "url", "html", F.coalesce("path", F.lit(0)).alias("path"), "boxes").mapInPandas(
                _extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every row of the `pages` table."""
    return main_texts(spark, spark.read.parquet(f"{sf_dir}/pages.parquet"))
