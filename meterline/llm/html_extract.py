"""Main text of web pages by maximum-scoring subsequence."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table

# Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|textarea|select|title|object|canvas"
TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*>|[^>]*(?:>|\Z))|[^<]+|<""",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset(("article", "main"))
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button head".split())
# Words in class, id and role that mark what stands around an article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comentarios commentaires consent "
    "cookie cookies disqus footer form header login masthead menu nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Words that go with those in one name, as in "site-header" or "comments-area".
# Any other word makes it a name of something else, as in "no-sidebar".
COMPANIONS = frozenset(
    "area bar block bottom box button buttons container entry global google inner item items links list main mobile module outer page panel "
    "post primary secondary section site slot top unit widgets wrap wrapper".split()
)
# Elements that hold the article, whatever their names say of the page's layout.
HOLDERS = frozenset(("html", "body", *CONTENT_TAGS))

# Pages with known content that the weights start from, per kind of place.
PRIOR = {"content": (50.0, 1.0), "open": (50.0, 1.0), "beside": (1.0, 5.0)}
TAG_SHARE = 0.2
MARKUP = ("tag", "gap")


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS:
        return True
    if tag in HOLDERS or not attributes:
        return False
    for name in " ".join(NAMED.findall(attributes)).lower().replace('"', " ").replace("'", " ").split():
        words = set(re.split(r"[\W\d_]+", name)) - {""}
        if not ASIDE_NAMES.isdisjoint(words) and words <= ASIDE_NAMES | COMPANIONS:
            return True
    return False


def scan(html: str, in_form: bool = False) -> list[tuple[str, str]]:
    """The page as (kind, text) items in order.

    With ``in_form``, forms hold ordinary text, as on pages that lie in one form as
    a whole. The header of an article belongs to it; that of a page is an aside.

    Kinds of text: ``content`` inside article or main, ``aside`` inside anything
    around an article (also within one), ``beside`` for the rest of a page that
    has an article, ``open`` for the rest of one that has none. Tags are ``tag``
    items, or ``gap`` within an aside, whose text is a line break if they bound a
    block, else empty.
    """
    items: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    seen_content = False
    for token in TOKENS.finditer(html):
        tag = token[3]
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                items.append((stack[-1][1] if stack else "open", unescape(text)))
            continue
        tag = tag.lower()
        kept = in_form and tag == "form" or tag == "header" and stack and stack[-1][1] == "content"
        aside = not kept and _is_aside(tag, token[4])
        around = "gap" if aside or stack and stack[-1][1] == "aside" else "tag"
        items.append((around, "\n" if tag in BLOCKS else " " if tag == "br" else ""))
        if token[2]:
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in EMPTY and not token[4].endswith("/>"):
            kind = stack[-1][1] if stack else "open"
            if kind != "aside" and aside:
                kind = "aside"
            elif kind == "open" and tag in CONTENT_TAGS:
                kind, seen_content = "content", True
            # Inline elements that stay open would swallow what follows them.
            if tag in BLOCKS or tag in CONTENT_TAGS or kind == "aside":
                stack.append((tag, kind))
    return [("beside" if kind == "open" else kind, text) for kind, text in items] if seen_content else items


def weights(counts: Mapping[str, tuple[float, float]]) -> dict[str, float]:
    """Score of a word by its place, and of a tag, from labelled word counts.

    ``counts`` has the words inside and outside the main text per kind. A word
    scores the log-odds that its place is main text; a tag costs a part of the
    least positive word score, so that one-word paragraphs still pay off. What
    stands around an article is left out anyway and so scores nothing.
    """
    found = {}
    for kind, (inside, outside) in PRIOR.items():
        more = counts.get(kind, (0, 0))
        found[kind] = math.log((inside + more[0]) / (outside + more[1]))
    tag = -TAG_SHARE * min((w for w in found.values() if w > 0), default=1.0)
    return found | {"tag": tag, "gap": 0.0, "aside": 0.0}


def main_text(html: str | None, weight: Mapping[str, float]) -> str:
    """The blocks of the best-scoring contiguous part of a page.

    One pass finds the part whose words and tags add up to the most. Menus,
    adverts and the like inside it are left out, and so is what stands between two
    articles. White space within a block becomes one space; blocks are joined by an
    empty line. Only a page without any text outside its forms is read with them.
    """
    html = html or ""
    return _best_part(scan(html), weight) or ("<form" in html.lower() and _best_part(scan(html, in_form=True), weight)) or ""


def _best_part(items: list[tuple[str, str]], weight: Mapping[str, float]) -> str:
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, (kind, text) in enumerate(items):
        total += weight[kind] * (1 if kind in MARKUP else len(text.split()))
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    text = "".join(text if kind in MARKUP else text.replace("\n", " ") for kind, text in items[slice(*region)] if kind not in ("aside", "beside"))
    return "\n\n".join(block for line in text.split("\n") if (block := " ".join(line.split())))


def labelled_counts(pages: DataFrame, html_col: str = "html") -> dict[str, tuple[float, float]]:
    """Words inside and outside the main text, by kind, over labelled pages.

    A page labels itself when its author marked one article or main element.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside: Counter[str] = Counter()
        outside: Counter[str] = Counter()
        for batch in batches:
            for html in batch.column(0):
                words: Counter[str] = Counter()
                for kind, text in scan(html.as_py() or ""):
                    if kind not in MARKUP:
                        words[kind] += len(text.split())
                if words["content"]:
                    inside["content"] += words["content"]
                    outside.update({k: n for k, n in words.items() if k in PRIOR and k != "content"})
        kinds = list(PRIOR)
        yield pa.record_batch([pa.array(kinds), pa.array([inside[k] for k in kinds]), pa.array([outside[k] for k in kinds])], names=["kind", "inside", "outside"])

    rows = pages.select(F.col(html_col).cast("string")).mapInArrow(count, "kind string, inside long, outside long")
    return {r.kind: (r.inside, r.outside) for r in rows.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()}


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", also: tuple[str, ...] = ()) -> DataFrame:
    """The main text of every page: id, the ``also`` columns, text, n_chars.

    Null and empty pages, and pages without main text, give an empty text.
    Repeated rows give repeated results; other columns are ignored.
    """
    weight = weights(labelled_counts(pages, html_col))
    rows = pages.select(id_col, *also, F.col(html_col).cast("string").alias("__html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]) + ", text string, n_chars long"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), weight) for h in batch.column(batch.num_columns - 1)]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "text", "n_chars"])

    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page with its length."""
    return extract_text(read_table(spark, data_dir, "pages"), also=("url",))
