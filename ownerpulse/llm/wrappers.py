"""Extract the main text of web pages with wrappers inferred per host.

Pages of one host come from a few templates.  Each page is a stream of text blocks, each
with the elements around it.  The streams of a host are aligned one after the
other: text that is the same in all of them stays as it is, text that differs becomes a slot,
elements that some pages lack become optional, and neighbours of one kind a
repeated group.  What is left is a regular expression without alternatives, the wrapper.

The wrapper tells what to extract.  Text that it holds word for word belongs to the
template and is dropped, except in articles, of which everything is kept.  Of the
slots, those in articles are taken, or on pages without any, those elsewhere; slots in
menus, notices and the like never are.  An element counts as one of the latter by its
name, unless it holds most of the text that differs between pages.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import stable_copy
from ownerpulse.llm.near_duplicates import sized_side
from ownerpulse.llm.url_filter import host

SLOT = "#"
#: Text belongs to the template when it is on this many different pages of a host, and on this share of those with its elements.
_TEMPLATE_PAGES, _TEMPLATE_SHARE = 3, 0.9
_MERGE_TASKS = 32  # first alignments of a host's partial wrappers, so that a host with many doesn't load one task
_HOSTS_HELD = 1000  # wrappers that a task holds before it passes them on

#: Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|select|math|canvas|video|audio"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b(?:\"[^\"]*\"|'[^']*'|[^\"'>])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that don't interrupt a block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks and are closed by their own end tag.
_REGIONS = frozenset("article aside blockquote body button center details dialog div dl fieldset figure footer form head header main menu nav ol section table ul".split())
_ARTICLES = frozenset(["article", "main"])
#: Elements and names of classes, ids and roles that mark what isn't part of an article.
_ASIDE_TAGS = frozenset("aside button dialog fieldset footer form head header menu nav".split())
_ASIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination
    popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
_REMARKS = frozenset("ad ads advert adverts comment comments promo reply replies sponsored".split())
#: Words that may stand beside those names; with any other word ("share-prices", "with-sidebar") a name means something else.
_NEUTRAL = frozenset(
    "area bar block bottom box container form global inner item items left link links list main page panel post posts primary right secondary section site slot top wrap wrapper".split()
)


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Blocks of text in page order with the elements around them, outermost first."""
    regions: list[tuple[str, str]] = []
    leaf, pieces, at = "", [], 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            yield (*(name for _, name in regions), leaf or SLOT), text

    for token in _TOKEN.finditer(page):
        pieces.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        named = "" if token["end"] else _label(token["attributes"])
        aside = bool(named) and tag in _INLINE and bool(_aside_names(named))
        inline_end = token["end"] and tag in _INLINE and any(t == tag and n != tag for t, n in regions[-1:])
        if tag in _INLINE and not aside and not inline_end:
            continue
        yield from flush()
        if tag in _REGIONS or aside or inline_end:
            leaf = ""
            if not token["end"]:
                if tag == "body":
                    regions.clear()
                regions.append((tag, f"{tag}.{named}" if named else tag))
            elif any(t == tag for t, _ in regions):
                while regions.pop()[0] != tag:
                    pass
        else:
            leaf = "" if token["end"] else tag
    pieces.append(html.unescape(page[at:]))
    yield from flush()


def _label(attributes: str) -> str:
    """Names in the class, id and role, without numbers, which differ from page to page; words of a name are joined by hyphens."""
    if not attributes or "=" not in attributes:
        return ""
    names = (_WORDS.findall(name) for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split())
    return ".".join("-".join(words).lower() for words in names if words)


@lru_cache(maxsize=10_000)
def _aside_names(label: str) -> frozenset[str]:
    """Words by which a label names a menu, notice or the like."""
    names = [frozenset(name.split("-")) for name in label.split(".")]
    return frozenset().union(*(words & _ASIDE_NAMES for words in names if words <= _ASIDE_NAMES | _NEUTRAL))


class Item(NamedTuple):
    """A place for text in a wrapper: the elements around it, and its text or a slot."""

    path: str
    text: int | None  # id of a text that is the same on all pages so far, None for a slot
    mark: str  # "" for once, "+" for repeated, "?" for optional and "*" for both
    pages: float  # different pages that have it
    chars: float


def _text_id(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


@lru_cache(maxsize=100_000)
def _in_article(path: str) -> bool:
    return any(_is_article(name) for name in path.split("/"))


def _is_article(name: str) -> bool:
    tag, _, label = name.partition(".")
    return tag in _ARTICLES and _REMARKS.isdisjoint(_aside_names(label))


def stream(page: str, weight: float = 1.0) -> list[Item]:
    """The page as a wrapper of its own.  Text in articles always is a slot."""
    items = []
    for names, text in blocks(page):
        path = "/".join(names)
        items.append(Item(path, None if _in_article(path) else _text_id(text), "", weight, weight * len(text)))
    return _folded(items)


def _joint(*marks: str) -> str:
    joined = "".join(marks)
    repeated, optional = "+" in joined or "*" in joined, "?" in joined or "*" in joined
    return "*" if repeated and optional else "+" if repeated else "?" if optional else ""


def _folded(items: list[Item]) -> list[Item]:
    """Neighbouring slots in the same elements become one repeated slot; it takes in text that isn't on all pages."""
    out: list[Item] = []
    for item in items:
        last = out[-1] if out else None
        loose = last and last.path == item.path and (last.text is None or "?" in last.mark) and (item.text is None or "?" in item.mark)
        if loose and (last.text is None or item.text is None):
            mark = "+" if "" in (last.mark, item.mark) or "+" in (last.mark, item.mark) else "*"
            out[-1] = Item(item.path, None, mark, max(last.pages, item.pages), last.chars + item.chars)
        else:
            out.append(item)
    return out


def align(a: list[Item], b: list[Item]) -> list[Item]:
    """The wrapper that matches all that either of two wrappers matches.

    Items with the same text hold the streams together; between them, items in the
    same elements are the same slot, and what is left over is optional.
    """

    def both(x: Item, y: Item) -> Item:
        return Item(x.path, x.text if x.text == y.text else None, _joint(x.mark, y.mark), x.pages + y.pages, x.chars + y.chars)

    def between(xs: list[Item], ys: list[Item]) -> list[Item]:
        out = []
        for kind, x1, x2, y1, y2 in SequenceMatcher(None, [x.path for x in xs], [y.path for y in ys], autojunk=False).get_opcodes():
            if kind == "equal":
                out += map(both, xs[x1:x2], ys[y1:y2])
            else:
                out += [item._replace(mark=_joint(item.mark, "?")) for item in (*xs[x1:x2], *ys[y1:y2])]
        return out

    if [x.path for x in a] == [y.path for y in b]:
        return _folded(list(map(both, a, b)))
    out, i, j = [], 0, 0
    for x, y, n in SequenceMatcher(None, [x[:2] for x in a], [y[:2] for y in b], autojunk=False).get_matching_blocks():
        out += between(a[i:x], b[j:y])
        out += map(both, a[x : x + n], b[y : y + n])
        i, j = x + n, y + n
    return _folded(out)


def expression(wrapper: list[Item]) -> str:
    """The wrapper as a regular expression over elements, texts (by their ids) and slots."""
    return "".join(f"({item.path}:{SLOT if item.text is None else item.text}){item.mark}" for item in wrapper)


def template(wrapper: list[Item]) -> set[int]:
    """Ids of the texts that belong to the template: those on nearly all pages that have text in the same elements."""
    most: dict[str, float] = {}
    for item in wrapper:
        most[item.path] = max(most.get(item.path, 0), item.pages)
    least = _TEMPLATE_PAGES - 0.01  # pages are sums of fractions
    return {x.text for x in wrapper if x.text is not None and x.pages >= least and x.pages >= _TEMPLATE_SHARE * most[x.path] - 0.01}


def slots(wrapper: list[Item], constant: set[int]) -> dict[str, bool]:
    """Paths that may hold main text, each with whether it lies in an article."""
    inside: Counter[str] = Counter()
    with_article = set()
    for item in wrapper:
        names = item.path.split("/")
        for depth in range(1, len(names) + 1):
            prefix = "/".join(names[:depth])
            inside[prefix] += 0 if item.text in constant else item.chars
            if any(map(_is_article, names[depth - 1 :])):
                with_article.add(prefix)
    total = sum(0 if item.text in constant else item.chars for item in wrapper)

    def main(path: str) -> bool:
        names, in_article = path.split("/"), False
        for depth, name in enumerate(names, 1):
            tag, _, label = name.partition(".")
            aside, prefix = _aside_names(label), "/".join(names[:depth])
            title = in_article and (tag == "header" or "header" in aside) and aside <= {"header"}
            most = _REMARKS.isdisjoint(aside) and 2 * inside[prefix] > total
            if (tag in _ASIDE_TAGS or aside) and not title and not most and tag != "body" and prefix not in with_article:
                return False
            in_article = in_article or _is_article(name)
        return True

    return {path: _in_article(path) for path in {item.path for item in wrapper} if main(path)}


def infer_wrappers(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Wrappers of ``host`` and html: ``host``, ``wrapper`` (an expression), ``slots`` (path to whether in an article) and ``template``.

    ``template`` has the ids of texts that belong to the template.  Copies of a
    page count as one page.  Every task aligns the pages that it reads and passes on one
    wrapper per host; those are aligned in up to 32 tasks per host first and their results in one.
    """
    known = pages.select("host", html_col, F.xxhash64("host", html_col).alias("_page"))
    copied = stable_copy(known.groupBy("_page").agg(F.count("*").alias("_copies")).where("_copies > 1"))
    weighed = known.join(sized_side(copied), "_page", "left").select("host", html_col, (1 / F.coalesce("_copies", F.lit(1))).alias("weight"))

    def packed(wrappers: dict[str, list[Item]]) -> pa.RecordBatch:
        texts = [json.dumps(w, ensure_ascii=False, separators=(",", ":")) for w in wrappers.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(texts, pa.string())], names=["host", "items"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[Item]] = {}
        for batch in batches:
            for name, page, weight in zip(batch["host"].to_pylist(), batch[html_col].cast(pa.large_binary()), batch["weight"].to_pylist()):
                own = stream((page.as_py() or b"").decode("utf-8", "replace"), weight)
                found[name] = align(found[name], own) if name in found else own
                if len(found) > _HOSTS_HELD:
                    yield packed(found)
                    found = {}
        yield packed(found)

    def aligned(table: pa.Table) -> list[Item]:
        return reduce(align, [[Item(*x) for x in json.loads(w)] for w in sorted(table["items"].to_pylist())])

    def partly(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([packed({key[0].as_py(): aligned(table)})])

    def finished(key: tuple, table: pa.Table) -> pa.Table:
        wrapper = aligned(table)
        constant = template(wrapper)
        found = pa.array([sorted(slots(wrapper, constant).items())], pa.map_(pa.string(), pa.bool_()))
        return pa.table({"host": [key[0].as_py()], "wrapper": [expression(wrapper)], "slots": found, "template": pa.array([sorted(constant)], pa.list_(pa.int64()))})

    partial = stable_copy(weighed.mapInArrow(read, "host string, items string"))
    part = F.pmod(F.xxhash64("items"), F.lit(_MERGE_TASKS))
    merged = partial.groupBy("host", part.alias("part")).applyInArrow(partly, "host string, items string")
    return merged.groupBy("host").applyInArrow(finished, "host string, wrapper string, slots map<string,boolean>, template array<bigint>")


def main_text(page: str, slots_of_host: dict[str, bool], constant: frozenset[int] = frozenset()) -> str:
    """All text in article slots, or on pages without any, what isn't template text in the others; blocks are joined by one space."""
    kept = []
    for names, text in blocks(page):
        in_article = slots_of_host.get("/".join(names))
        if in_article or in_article is not None and _text_id(text) not in constant:
            kept.append((in_article, text))
    article = any(inside for inside, _ in kept)
    return " ".join(text for inside, text in kept if inside == article)


def _sent(of_host: DataFrame) -> DataFrame:
    """The wrappers go to every task when they have 32 MB at most, so that the pages stay where they are."""
    size = of_host.agg(F.sum(F.octet_length("_slots") + 100)).first()[0] or 0
    return F.broadcast(of_host) if size <= 32 << 20 else of_host


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``text``, the main text of each page.

    A null or empty page has an empty text; pages without a host in their URL
    share one wrapper.  A column named ``text`` in the input is replaced.
    Repeated rows stay.
    """
    named = pages.drop("text", "_slots").withColumn("_host", host(F.col(url_col)))
    wrappers = infer_wrappers(named.select(F.col("_host").alias("host"), html_col), html_col)
    of_host = stable_copy(wrappers.select(F.col("host").alias("_host"), F.to_json(F.struct("slots", "template")).alias("_slots")))
    joined = named.join(_sent(of_host), "_host").drop("_host")
    out = [c for c in joined.columns if c not in (html_col, "_slots")]
    schema = joined.select(*out).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[dict[str, bool], frozenset[int]]] = {}
        for batch in batches:
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            texts = []
            for page, of_host in zip(column[html_col].cast(pa.large_binary()), column["_slots"]):
                key = of_host.as_py()
                if key not in known:
                    wrapper = json.loads(key)
                    known = known if len(known) < 1000 else {}
                    known[key] = wrapper["slots"], frozenset(wrapper["template"])
                texts.append(main_text((page.as_py() or b"").decode("utf-8", "replace"), *known[key]))
            yield pa.RecordBatch.from_arrays([*(column[c] for c in out), pa.array(texts, pa.string())], names=[*out, "text"])

    return joined.mapInArrow(run, schema)
