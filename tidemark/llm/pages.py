"""Main texts of web pages by wrappers inferred from all pages of the same host.

Pages are split into tags and text by the rules of HTML for quotes, comments and
elements whose end tags are left out. Blocks of text are aligned by their slot,
which is the path of elements around them. A page that marks an article or main
part is read from it, whole, but for furniture and reader comments within it. On
other pages the host's wrapper tells content from furniture: a block that stands in
the same slot on nearly every page belongs to the template, and blocks that vary are
content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored

# A block belongs to the template if it stands on so many different pages of a host, and on this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.9

# Quotes matter only where a value starts, and a value without quotes may hold any but white space and ">".
_VALUE = r"""\s*+=\s*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|([^\s>]*+))"""
_ATTRIBUTE = re.compile(rf"(=?[^\s/>=]++)(?:{_VALUE})?")
_TOKEN = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
                    rf"|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|=?[^\s/>=]++(?:{_VALUE})?|=)*+)(?:>|\Z)|[^<]++|<", re.DOTALL)

#: Elements without text of the page; all up to their end tag belongs to them.
OPAQUE = frozenset("script style noscript template textarea svg math title iframe noframes noembed xmp".split())
#: Elements that never hold article text, inline elements that do not part blocks, and elements without an end.
FURNITURE = frozenset("nav footer aside button select head menu dialog".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr del".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that a start tag ends. Any element that is not inline also ends a paragraph and the head.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}

#: Words in classes, ids and roles that name furniture or reader comments, and words that may stand beside them in such a name.
FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement advertisements advertising banner banners sponsor sponsored promo promos promotion nav navbar navigation
menu breadcrumb breadcrumbs footer sidebar aside complementary contentinfo cookie cookies notice notices consent gdpr popup modal dialog newsletter subscribe signup
social share sharing related login search""".split())
COMMENT_WORDS = frozenset("comment comments commentlist reply replies disqus".split())
BESIDE_WORDS = frozenset("""site page main top bottom left right global primary secondary box bar block container wrapper wrap inner outer area section list item items
link links button buttons widget slot unit thread form text content body reader readers user users post posts article articles side header""".split())


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """The page's blocks of text in order, as (slot, text with character references).

    A slot is the path of elements around the block. Each ends in "!" if it is
    furniture, "?" if it is furniture unless a marked article lies in it, "^" if it
    is a header and "~" if it holds reader comments.
    """
    names: list[str] = []
    steps: list[str] = []
    block: list[str] = []
    at = 0
    while at < len(page):
        match = _TOKEN.match(page, at)
        at = match.end()
        name = (match.group(2) or "").lower()
        if not name:
            if (token := match.group()) == "<" or token[0] != "<":
                block.append(token)
            continue
        if name in OPAQUE:
            if not match.group(1) and not (name in ("svg", "math") and match.group(3).endswith("/")):
                end = _end_tag(name).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "br":
                block.append(" ")
            continue
        if block:
            yield "/".join(steps), "".join(block)
            block = []
        if match.group(1):
            if name in names:
                while names.pop() != name:
                    steps.pop()
                steps.pop()
            continue
        if name in EMPTY and name != "hr":
            continue
        while names and (names[-1] in ("p", "head") or names[-1] in ENDS.get(name, ())):
            names.pop()
            steps.pop()
        if name != "hr":
            names.append(name)
            steps.append(name + _role(name, match.group(3)))
    if block:
        yield "/".join(steps), "".join(block)


@lru_cache(None)
def _end_tag(name: str) -> re.Pattern[str]:
    """The end of one of the few opaque elements."""
    return re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE)


@lru_cache(100_000)
def _role(name: str, attributes: str) -> str:
    """What an element's name, class, id and role say of it, as a mark of ``blocks``.

    A name such as "cookie-notice" or "site_footer2" counts; one with other words, such as "notice-period" or "no-sidebar", does not.
    """
    if name in FURNITURE:
        return "!"
    if name in ("html", "body", "main"):
        return ""
    named = " ".join(html.unescape(found[1] or found[2] or found[3]) for found in _ATTRIBUTE.findall(attributes) if found[0].lower() in ("class", "id", "role"))
    words = [set(re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", word).lower())) for word in named.split()]
    words = [parts for parts in words if parts <= FURNITURE_WORDS | COMMENT_WORDS | BESIDE_WORDS]
    if any(parts & COMMENT_WORDS for parts in words):
        return "~"
    if name == "article" or re.fullmatch("h[1-6]", name):
        return ""
    if name == "form" or any(parts & FURNITURE_WORDS for parts in words):
        return "?"
    return "^" if name == "header" or any("header" in parts for parts in words) else ""


@lru_cache(100_000)
def _place(slot: str) -> tuple[int, bool]:
    """How many marked articles or main parts lie around a slot, an article in a main part counting once, and whether it lies in furniture or comments."""
    steps = slot.split("/")
    start = next((i for i, step in enumerate(steps) if step in ("article", "main")), None)
    furniture = any(step[-1:] in ("!", "~") or step[-1:] == "?" and i >= (start or 0) or step[-1:] == "^" and start is None for i, step in enumerate(steps))
    return max(steps.count("article"), start is not None), furniture


def _line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _template_key(slot: str, line: str) -> str:
    return blake2b(f"{slot}\n{line}".encode("utf-8", "replace"), digest_size=12).hexdigest()


def candidates(page: str) -> tuple[bool, list[tuple[str, str]]]:
    """Whether the page marks an article, and the blocks of it, or else of the page, that are not furniture or comments.

    Articles within an article that has paragraphs of its own before them are answers to it.
    """
    found = [(slot, text) for slot, text in blocks(page) if not _place(slot)[1] and not text.isspace()]
    marked: list[tuple[str, str]] = []
    told = False
    for slot, text in found:
        depth = _place(slot)[0]
        if depth == 1 or depth > 1 and not told:
            marked.append((slot, text))
        told = told or "article" in slot.split("/") and depth == 1 and slot.endswith("/p")
    return bool(marked), marked or found


def evidence(page: str) -> set[str]:
    """What a page tells about its host's wrapper: keys of its blocks, and "" for the page. A marked article needs no wrapper and tells nothing."""
    marked, found = candidates(page)
    return set() if marked else {"", *(_template_key(slot, _line(text)) for slot, text in found)}


def read_page(page: str, wrapper: frozenset[str] = frozenset()) -> str:
    """The page's main text: a line for each block, white space within it collapsed.

    ``wrapper`` holds the keys of the host's template blocks. A page of template blocks alone keeps them.
    """
    marked, found = candidates(page)
    lines = [(slot, line) for slot, text in found if (line := _line(text))]
    own = lines if marked or not wrapper else [(slot, line) for slot, line in lines if _template_key(slot, line) not in wrapper]
    return "\n".join(line for _, line in own or lines)


def _tell(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        told = [(host, digest, key) for host, digest, page in zip(*(column.to_pylist() for column in batch.columns), strict=True) for key in evidence(page)]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in told], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.string()))],
                                         names=["host", "page", "key"])


def _read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        texts = [read_page(page.as_py() or "", frozenset(wrapper.as_py() or ())) for page, wrapper in zip(batch.column(2), batch.column(3), strict=True)]
        yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def infer_wrappers(hosted: DataFrame) -> DataFrame:
    """Wrappers (``host``, ``wrapper``) from all different pages (``host``, ``html``) of each host."""
    told = hosted.where(F.length("html") > 0).select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(_tell, "host string, page long, key string")
    slots = stored(told.distinct().groupBy("host", "key").agg(F.count("*").alias("pages")), "page-slots")
    whole = slots.where("key = ''").select("host", F.col("pages").alias("all_pages"))
    template = slots.where((F.col("key") != "") & (F.col("pages") >= TEMPLATE_PAGES)).join(whole, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    return template.groupBy("host").agg(F.collect_set("key").alias("wrapper"))


def extract_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of pages (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``, which is empty for null and empty
    pages and those without text. Pages without a url are one host. Other columns
    are ignored.
    """
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.\-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (hosted.join(infer_wrappers(hosted), "host", "left").select("page_id", "url", "html", "wrapper")
            .mapInArrow(_read, f"page_id {id_type}, url string, text string"))
