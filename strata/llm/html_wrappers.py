"""Main text of web pages through wrappers inferred per site.

Pages of one host are made by few templates. Their token streams are aligned one after the
other: text that differs becomes a slot, a stretch that only some pages have becomes optional, and
neighbouring repeats of a stretch become one repeated group. What results is a regular expression
without alternatives, the host's wrapper. Text that all pages have in the same place belongs to the
template, as a notice does that each article repeats. The part of the pages that holds most of the rest
is their main text, less the regions whose tags or names say that they are menus, adverts or the like.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import read_table, saved, spread_join

#: What stands in a tag behind its name. A tag that isn't closed before the next one begins is text, so
#: every character is looked at a few times at most.
_INSIDE = r"(?:\"[^\"]*+\"|'[^']*+'|[^'\"<>])*+"
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*+>"
    rf"|<(/?)([a-zA-Z][\w:-]*+)({_INSIDE})>|[^<]+|<",
    re.S | re.I,
)
#: Regions nested deeper belong to the one at this depth.
DEPTH = 100
_NAMES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags within running text; all others begin or end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose end may be left out; they hold blocks of text, no regions.
OPEN_ENDED = set("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6".split())
#: Regions that never hold main text, by tag and by class, id or role. A name counts if it consists of
#: such words and of words for layout; `has-sidebar` and `comments-open` tell of the page, not of a region.
ASIDE_TAGS = set("nav header footer aside form button select dialog menu head title".split())
_ASIDE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|notices?"
    r"|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)"
)
_LAYOUT = (
    r"(?:site|page|main|post|posts|entry|article|articles|global|primary|secondary|top|bottom|left|right|area|bar|block|box|button|buttons|column|container|content"
    r"|form|icons|inner|item|links?|list|outer|panel|section|slot|text|thread|unit|wrap|wrapper|0)"
)
ASIDE_NAME = re.compile(rf"(?:{_LAYOUT}[-_]*)*{_ASIDE}(?:[-_]*(?:{_ASIDE}|{_LAYOUT}))*")
#: Tags that hold main text whatever they are called.
BODY_TAGS = set("html body main article".split())
MAIN_WORDS = re.compile(r"(?:^|[^a-z])(?:article|articlebody|main|post-?(?:body|content)|entry-?content|story)(?:[^a-z]|$)")


def tokens(page: str | None) -> Iterator[tuple[str, str, str]]:
    """(kind, path, value) of a page: 'open' and 'close' of blocks and regions, 'text'. The path names
    the open regions from the outside in, each by its tag and the names it carries."""
    stack: list[tuple[str, str]] = []
    deeper: dict[str, int] = defaultdict(int)
    path = ""
    for match in _TOKENS.finditer(page or ""):
        token, tag = match[0], (match[3] or "").lower()
        if not tag:
            if token[0] != "<" or token == "<":
                yield "text", path, html.unescape(token)
            elif match[1]:
                yield "open", path, match[1].lower()
            continue
        if tag in INLINE:
            continue
        if match[2]:
            if deeper[tag]:
                deeper[tag] -= 1
            elif tag not in OPEN_ENDED and any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
                path = "/".join(n for _, n in stack)
            yield "close", path, tag
            continue
        names = " ".join(sorted({(a or b or c).lower() for _, a, b, c in _NAMES.findall(match[4] or "")}))
        name = f"{tag} {re.sub(r'[0-9]+', '0', names)}".strip().replace("/", "|")
        yield "open", path, name
        if tag in VOID or tag in OPEN_ENDED or match[4].endswith("/"):
            continue
        if len(stack) == DEPTH:
            deeper[tag] += 1
        else:
            stack.append((tag, name))
            path = f"{path}/{name}" if path else name


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """(path, text) of a page's blocks of text, white space made single spaces."""
    where, parts = "", []
    for kind, path, value in [*tokens(page), ("close", "", "")]:
        if kind == "text":
            where = where if parts else path
            parts.append(value)
        elif value == "br":
            parts.append(" ")
        elif parts:
            if text := " ".join("".join(parts).split()):
                yield where, text
            parts = []


def folded(items: list) -> list:
    """A stream in which neighbouring repeats of a stretch are one group ['+', stretch]."""
    for size in range(1, 9):
        out, at = [], 0
        while at < len(items):
            stretch, end = items[at : at + size], at + size
            while len(stretch) == size and items[end : end + size] == stretch:
                end += size
            if end > at + size:
                group = stretch[0] if size == 1 and stretch[0][0] == "+" else ["+", stretch]
                out.append(group)
                at = end
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def template(page: str | None) -> list:
    """A page as a regular expression of its own: tags, text slots and repeated groups."""
    return folded([["#", path] if kind == "text" else [kind, path, value] for kind, path, value in tokens(page) if kind != "text" or value.strip()])


def aligned(wrapper: list, other: list) -> list:
    """The union-free expression that covers two expressions: what only one of them has becomes
    optional, ['?', stretch]."""
    plain = lambda items: [x for item in items for x in (item[1] if item[0] == "?" else [item])]
    left, right = plain(wrapper), plain(other)
    optional = {json.dumps(x) for side in (wrapper, other) for item in side if item[0] == "?" for x in item[1]}
    a, b = [json.dumps(x) for x in left], [json.dumps(x) for x in right]
    out: list = []

    def add(items: list, keys: list, always: bool) -> None:
        for item, key in zip(items, keys, strict=True):
            if always and key not in optional:
                out.append(item)
            elif out and out[-1][0] == "?":
                out[-1][1].append(item)
            else:
                out.append(["?", [item]])

    for action, a0, a1, b0, b1 in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        add(left[a0:a1], a[a0:a1], action == "equal")
        if action != "equal":
            add(right[b0:b1], b[b0:b1], False)
    return folded(out)


def slots(wrapper: list) -> set[str]:
    """The paths at which a wrapper has text."""
    return {path for item in wrapper for path in ([item[1]] if item[0] == "#" else slots(item[1]) if item[0] in "+?" else [])}


def is_aside(path: str) -> bool:
    for region in path.split("/"):
        tag, *names = region.split(" ")
        if tag in ASIDE_TAGS or (tag not in BODY_TAGS and any(ASIDE_NAME.fullmatch(name) for name in names)):
            return True
    return False


def _mark(path: str, text: str) -> str:
    """A short name for a text at its place."""
    return hashlib.blake2b(f"{path}\n{text}".encode(), digest_size=8).hexdigest()


@dataclass
class Wrapper:
    """What the pages of a host have in common.

    `expression` covers their tags and slots. `shared` has the texts outside menus and the like that all
    pages hold in the same place, with their path and length; `sizes` the characters at each path.
    `kinds` names up to three pages with different texts: fewer don't tell a template's text
    from an article that two pages both have.
    """

    expression: list
    pages: int
    kinds: list[str]
    shared: dict[str, tuple[str, int]]
    sizes: dict[str, int]

    @classmethod
    def of(cls, page: str | None) -> Wrapper:
        sizes, texts = defaultdict(int), {}
        for path, text in blocks(page):
            sizes[path] += len(text)
            if not is_aside(path):
                texts[_mark(path, text)] = path, len(text)
        return cls(template(page), 1, [_mark("", " ".join(sorted(texts)))] if texts else [], texts, sizes)

    def merge(self, other: Wrapper) -> None:
        """Cover the pages of another wrapper too. Pages without any text leave the shared texts be."""
        if other.expression != self.expression:
            self.expression = aligned(self.expression, other.expression)
        if self.kinds and other.kinds:
            self.shared = {k: v for k, v in self.shared.items() if k in other.shared}
        else:
            self.shared = self.shared or other.shared
        self.kinds = sorted({*self.kinds, *other.kinds})[:3]
        self.pages += other.pages
        for path, size in other.sizes.items():
            self.sizes[path] = self.sizes.get(path, 0) + size

    def template_texts(self) -> dict[str, tuple[str, int]]:
        return self.shared if len(self.kinds) == 3 else {}

    def main_region(self) -> str:
        """The region that holds the pages' main text: the outermost one marked as such, or else the
        innermost that holds most of the text in slots outside menus, notices and the like."""
        kept = {path: self.sizes.get(path, 0) for path in slots(self.expression) if not is_aside(path)}
        for path, size in self.template_texts().values():
            kept[path] = max(0, kept.get(path, 0) - size * self.pages)
        totals: dict[str, int] = defaultdict(int)
        for path, size in kept.items():
            regions = path.split("/")
            for depth in range(len(regions) + 1):
                totals["/".join(regions[:depth])] += size
        marked = [p for p in totals if p and (p.rpartition("/")[2].split(" ")[0] in ("article", "main") or MAIN_WORDS.search(p.rpartition("/")[2].partition(" ")[2]))]
        articles = [p for p in marked if p.rpartition("/")[2].split(" ")[0] == "article"] or marked
        if articles:
            return min(articles, key=lambda p: (-totals[p], p.count("/"), p))
        whole = totals.get("", 0)
        return max((p for p, n in totals.items() if n >= 0.8 * whole), key=lambda p: (p.count("/") + bool(p), p), default="")


def main_text(page: str | None, region: str, template_texts: set[str]) -> str:
    """The blocks of a page that lie in `region`, without menus, notices and the like and without the
    template's own texts; if the page has no such region, those of its whole body."""
    found = [(path, text) for path, text in blocks(page) if not is_aside(path)]
    inside = [x for x in found if not region or x[0] == region or x[0].startswith(region + "/")]
    return " ".join(text for path, text in inside or found if _mark(path, text) not in template_texts)


def _merged(parts: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from those of a host's pages."""
    wrapper = None
    for found in parts["wrapper"]:
        other = Wrapper(**json.loads(found))
        if wrapper is None:
            wrapper = other
        else:
            wrapper.merge(other)
    return pd.DataFrame({"host": [parts["host"].iloc[0]], "wrapper": [json.dumps(asdict(wrapper))]})


def wrappers(pages: DataFrame, tree: int = 64) -> DataFrame:
    """(host, wrapper) inferred from all pages (host, html) of each host. Tasks fold the
    pages they read into one wrapper per host, and these are merged in two steps, so a host with
    most pages is spread over `tree` tasks first."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, Wrapper] = {}
        covered: set[tuple[str, str]] = set()
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                found = Wrapper.of(page)
                key = host, _mark("", json.dumps(found.expression))
                if key in covered:
                    found.expression = known[host].expression
                covered.add(key)
                if host in known:
                    known[host].merge(found)
                else:
                    known[host] = found
        for host, wrapper in known.items():
            found = json.dumps(asdict(wrapper))
            yield pd.DataFrame({"host": [host], "part": [zlib.crc32(found.encode()) % tree], "wrapper": [found]})

    parts = pages.mapInPandas(infer, "host string, part int, wrapper string")
    some = parts.groupBy("host", "part").applyInPandas(_merged, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(_merged, "host string, wrapper string")


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per row of `pages` (page_id, url, html): the main text, empty
    if there is none. Pages without a host in their URL share one wrapper; a null html is an
    empty page, and repeated rows are read as often as they come."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Wrapper(**json.loads(w)) for w in batch["wrapper"]]
            yield pd.DataFrame(
                {"host": batch["host"], "n": [w.pages for w in found], "region": [w.main_region() for w in found], "template": [list(w.template_texts()) for w in found]}
            )

    chosen = saved(wrappers(rows.select("host", "html")).mapInPandas(choose, "host string, n long, region string, template array<string>"))

    @F.pandas_udf("string")
    def read(page: pd.Series, region: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, r, set(t)) for p, r, t in zip(page, region, template, strict=True)], dtype=object)

    placed = spread_join(rows, chosen, ["host"], ["page_id", "url"], carry=["region", "template"], most=1000)
    found = placed.select("page_id", "url", read("html", "region", "template").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, tables_dir, "pages"))
