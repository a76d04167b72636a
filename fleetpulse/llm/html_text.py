"""Main text of web pages, with the place of the article agreed on per host.

Pages of one site share a template. Every page votes for the containers that look like its
article, each known by its path of tags and classes without digits. The paths that a share of
their host's pages vote for are then used to extract all pages of that host again, so a page
whose own guess is off follows its siblings.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import new_work_folder

#: Paths that at least this share of a host's pages vote for are used for its pages.
WINNING_SHARE = 0.1
#: A container beside the article's largest one belongs to the article with this share of its unlinked text.
PART_SHARE = 0.2
#: So does one with the same parent and a paragraph of this many characters, at most a quarter of it links.
PROSE = 80

#: Elements whose content is never text of the page.
SKIPPED = {"script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas", "textarea", "title", "head"}
#: Elements whose raw content ends only at their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "svg"}
#: Elements that hold something other than the article.
NOISE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "fieldset", "label"}
#: Words in classes and ids that mark the same.
NOISE_WORDS = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "captcha",
    "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notification", "pager", "pagination", "popup", "promo", "promoted",
    "recommended", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget"}
#: Those that mark what readers wrote, which may be longer than the article.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
#: A marked element is a wrapper of the article if it holds this share of the page's unlinked text; the smaller one is for those with a title or article inside.
WRAPPER_SHARE, TITLED_SHARE = 0.8, 0.5
#: Elements that end the text before and after them.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
    "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Blocks that hold text of the container around them.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "blockquote", "pre", "dd", "dt", "dl", "td", "th", "tr",
          "tbody", "thead", "tfoot", "table", "figure", "figcaption", "header", "summary", "details", "caption"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: A start tag of the key ends an open element of the values.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
#: Implied ends don't reach beyond these.
SCOPES = {"ul", "ol", "dl", "table", "html", "body", "article", "main", "section", "div", "select"}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>\"']*+(?:\"[^\"]*+\"[^>\"']*+|'[^']*+'[^>\"']*+)*+)>"
    r"|</?[a-zA-Z][^>]*+(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DIGITS = re.compile(r"\d+")


@dataclass(eq=False)
class Mark:
    """An element that is noise by its names or as a form, where its tag starts, and what it holds."""

    at: int
    outer: Mark | None
    comments: bool
    unlinked: int = 0
    titled: bool = False
    article: bool = False


@dataclass(eq=False)
class Element:
    """``mark`` is the nearest mark on or around it; ``hidden`` elements are noise whatever they hold.

    ``path`` is a digest of the tags and classes down to here, so deep nesting costs no more.
    """

    tag: str
    path: int
    parent: Element | None
    noise: bool
    hidden: bool = False
    mark: Mark | None = None

    def __post_init__(self):
        around = self.parent
        #: The nearest element, itself included, that isn't just a part of the text around it.
        self.container: Element = self if not around or (self.tag in BLOCKS and self.tag not in LEAVES) else around.container
        #: The outermost ``article`` or ``main`` here.
        self.article: Element | None = (around and around.article) or (self if self.tag in ("article", "main") else None)


@dataclass
class Block:
    """A run of text between block boundaries, and the element that holds it."""

    owner: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())

    def unlinked(self) -> int:
        return sum(map(len, self.parts)) - self.linked

    def heading(self) -> bool:
        """Whether this is a main heading, which an inline element may surround or fill."""
        element = self.owner
        while element.parent and element.tag not in BLOCKS:
            element = element.parent
        return element.tag == "h1"


def _open(tag: str, attributes: str, parent: Element, at: int, wrappers: set[int]) -> Element:
    """The element of a start tag; its path names tags and classes without digits."""
    name, hidden, marked, comments = tag, parent.hidden or (tag in NOISE and tag != "form"), tag == "form", False
    if attributes and not attributes.isspace():
        for key, *values in NAMES.findall(attributes):
            value, key = "".join(values), key.lower()
            if key == "class":
                name += "".join(f".{DIGITS.sub('#', part)}" for part in sorted(value.split()))
            if key == "hidden" or (key == "aria-hidden" and value.lower() == "true"):
                hidden = True
            elif tag not in ("html", "body", "article", "main"):
                found = NOISE_WORDS.intersection(word.lower() for word in WORDS.findall(value))
                marked, comments = marked or bool(found), comments or not found.isdisjoint(COMMENT_WORDS)
    if tag == "header":
        hidden = hidden or not parent.article
    marked = marked and at not in wrappers
    mark = Mark(at, parent.mark, comments) if marked else parent.mark
    if mark and not hidden:
        mark.titled |= tag in ("h1", "main")
        mark.article |= tag == "article"
    path = xxhash.xxh64_intdigest(name.encode("utf-8", "replace"), parent.path) >> 1
    return Element(tag, path, parent, parent.noise or hidden or marked, hidden, mark)


def _wrappers(marks: list[Mark], unlinked: int) -> set[int]:
    """Where the marked elements start that hold most of the page and so can't be noise."""
    found = set()
    for mark in reversed(marks):
        titled = mark.titled or (mark.article and not mark.comments)
        if mark.unlinked and (mark.unlinked >= TITLED_SHARE * unlinked if titled else not mark.comments and mark.unlinked >= WRAPPER_SHARE * unlinked):
            found.add(mark.at)
        if mark.outer:
            mark.outer.unlinked += mark.unlinked
            mark.outer.titled |= mark.titled
            mark.outer.article |= mark.article and not mark.comments
    return found


def read_blocks(page: str) -> list[Block]:
    """The blocks of text outside scripts, menus, adverts and the like, in page order.

    An element that is named like those but holds most of the page's text is read as well.
    """
    blocks, wrappers = _read(page, set())
    return _read(page, wrappers)[0] if wrappers else blocks


def _read(page: str, wrappers: set[int]) -> tuple[list[Block], set[int]]:
    """The blocks outside noise, and where further elements start that wrap the article."""
    top = Element("html", 0, None, False)
    stack, blocks, block, links = [top], [], Block(top), 0
    at, size, marks, unlinked = 0, len(page), [], 0
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal block
        if block.parts and not block.owner.noise:
            blocks.append(block)
        block = Block(stack[-1])

    def close(start: int, end: int | None = None) -> None:
        opened.subtract(element.tag for element in stack[start:end])
        del stack[start:end]

    while at < size:
        tag = MARKUP.search(page, at)
        text = page[at:tag.start() if tag else size]
        if text and not links and not stack[-1].hidden:
            length = len(text.strip())
            unlinked += length
            if stack[-1].mark:
                stack[-1].mark.unlinked += length
        if text and not stack[-1].noise:
            block.parts.append(text)
            block.linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            block.parts.append(" ")
        elif tag[1]:
            if name == "p" and not opened["p"]:
                end_block()
                continue
            found = opened[name] and next(n for n in range(len(stack) - 1, 0, -1) if stack[n].tag == name)
            if found:
                if name in BLOCKS or stack[-1].noise:
                    close(found)
                    end_block()
                else:
                    close(found, found + 1)
                links -= name == "a"
        elif name in SKIPPED and name != "head":
            if name in RAW and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else size
        elif name not in VOID and name not in ("html", "head"):
            ended = {"p"} if name in BLOCKS else IMPLIED_ENDS.get(name, ())
            ended = {*ended, *IMPLIED_ENDS.get(name, ())}
            for number in range(len(stack) - 1, 0, -1) if any(opened[tag] for tag in ended) else ():
                if stack[number].tag in ended:
                    close(number)
                    break
                if stack[number].tag in SCOPES:
                    break
            element = _open(name, tag[3], stack[-1], tag.start(), wrappers)
            if element.mark and element.mark.at == tag.start():
                marks.append(element.mark)
            if not tag[3].endswith("/"):
                stack.append(element)
                opened[name] += 1
                links += name == "a"
            if name in BLOCKS or element.noise != stack[-1].noise or element.noise:
                end_block()
        elif name == "hr":
            end_block()
    end_block()
    return blocks, _wrappers(marks, unlinked)


def article_paths(blocks: list[Block]) -> list[int]:
    """The paths of the containers that look like the article, the likeliest first.

    Text outside links counts for its container, and less for each container around that.
    Inside an ``article`` or ``main`` element, the whole element is taken. An article may go on
    in further containers: those with much text, and those beside the first with a paragraph.
    """
    scores: dict[int, float] = defaultdict(float)
    holders: dict[int, Element] = {}
    for block in blocks:
        weight = block.unlinked()
        element = block.owner.container
        while element and weight >= 1:
            scores[element.path] += weight
            holders.setdefault(element.path, element)
            weight *= 0.6
            element = element.parent and element.parent.container
    if not scores:
        return []
    best = holders[max(scores, key=lambda path: (scores[path], path))]
    best = best.article or best
    inside = _under(blocks, {best.path})
    most = sum(block.unlinked() for block, own in zip(blocks, inside) if own)
    texts: Counter[int] = Counter()
    prose = set()
    for block, own in zip(blocks, inside):
        holder = block.owner.container
        if not own and holder.parent:
            texts[holder.path] += block.unlinked()
            if holder.parent is best.parent and block.unlinked() >= PROSE and block.linked <= block.unlinked() / 3:
                prose.add(holder.path)
    around, parent = set(), best.parent
    while parent:
        around.add(parent.path)
        parent = parent.parent
    return [best.path, *(path for path, size in texts.items() if path not in around and (path in prose or size >= PART_SHARE * most))]


def text_at(blocks: list[Block], paths: list[int]) -> str:
    """The text from the article's title to its end.

    The article is where the page and its host agree that it is, else where the host's first path
    found leads, else where the page alone has it. What stands between its parts belongs to it,
    and so does the nearest main heading before it, if it has none itself.
    """
    own = article_paths(blocks)
    agreed = set(own) & set(paths)
    for chosen in ([agreed] if agreed else [*({path} for path in paths), set(own)]):
        places = [n for n, (block, found) in enumerate(zip(blocks, _under(blocks, chosen))) if found and block.text()]
        if places:
            first, last = places[0], places[-1] + 1
            if not any(block.heading() for block in blocks[first:last]):
                first = next((n for n in range(first - 1, -1, -1) if blocks[n].heading()), first)
            return "\n".join(text for block in blocks[first:last] if (text := block.text()))
    return ""


def _under(blocks: list[Block], paths: set[int]) -> list[bool]:
    """Whether each block lies in an element with one of the paths."""
    known: dict[Element | None, bool] = {None: False}
    for block in blocks:
        element, passed = block.owner, []
        while element not in known and element.path not in paths:
            passed.append(element)
            element = element.parent
        found = known.setdefault(element, True)
        known.update(dict.fromkeys(passed, found))
    return [known[block.owner] for block in blocks]


def host_of(url: Column) -> Column:
    """The host of an address in lower case, null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [article_paths(read_blocks(page.as_py() or "")) for page in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.list_(pa.int64()))], ["host", "paths"])


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning paths of each host, most votes first; ``pages`` has ``host`` and ``html``."""
    votes = (pages.where("host is not null").select("host", "html").mapInArrow(_vote, "host string, paths array<long>")
             .where("size(paths) > 0")
             # The first path, one a page, also counts the host's pages.
             .select("host", F.posexplode("paths").alias("place", "path"))
             .groupBy("host", "path").agg(F.count("*").alias("votes"), F.count_if(F.col("place") == 0).alias("pages")))
    # Read twice below; stored, so that pages are parsed only once for it.
    folder = new_work_folder(pages.sparkSession, "host-votes")
    votes.write.parquet(folder)
    votes = pages.sparkSession.read.schema(votes.schema).parquet(folder)
    sizes = votes.groupBy("host").agg(F.sum("pages").alias("all_pages"))
    return (votes.join(sizes, "host").where(F.col("votes") >= WINNING_SHARE * F.col("all_pages"))
            .groupBy("host").agg(F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path"))).alias("ranked"))
            .select("host", F.col("ranked.path").alias("paths")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_at(read_blocks(page.as_py() or ""), paths.as_py() or [])
                 for page, paths in zip(batch["html"], batch["paths"])]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extracts the article of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line breaks in page order. An article may be split over several containers. A null or textless page gives an empty text. A
    page without a host is extracted by its own best path. Repeated rows give repeated results.
    """
    source = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                          F.col(html_col).cast("string").alias("html"), host_of(F.col(url_col)).alias("host"))
    kind = source.schema["page_id"].dataType.simpleString()
    # Stored, so that Spark knows how small the table is: pages then stay where they are.
    folder = new_work_folder(pages.sparkSession, "host-paths")
    host_paths(source).write.parquet(folder)
    winners = pages.sparkSession.read.schema("host string, paths array<long>").parquet(folder)
    return (source.join(winners, "host", "left").select("page_id", "url", "html", "paths")
            .mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long"))
