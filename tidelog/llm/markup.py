"""Main text of web pages, found by wrappers inferred per host and template.

Pages with the same skeleton of containers come from one template.  Its wrapper
has a slot for each place in the skeleton that holds text.  Text that hardly
differs between the template's pages belongs to the template, and lists of links
lead elsewhere.  All other slots are the article, wherever they stand.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, written
from tidelog.llm.urls import host

# A slot's text belongs to the template if each of its wordings stands on so many different pages on average.
REPEATED = 4

TOKEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select|button)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[^<>]*\Z")
NAMED = re.compile(r"(?is)\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")

CONTAINERS = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "head",
              "table", "ul", "ol", "dl"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "td", "th", "dt", "dd", "blockquote", "pre", "hr",
                       "figure", "figcaption", "address", "details", "summary", "caption"}
# Containers that articles have as they need them, so that they do not tell templates apart.
LISTS = {"table", "ul", "ol", "dl"}
# Containers of the page's own text, whatever their names say.
BODIES = {"html", "body", "main", "article"}
ASIDES = {"nav", "header", "footer", "aside", "form", "head"}
# Words in a class, id or role that mark what is not the article.
ASIDE_NAMES = re.compile(r"(?i)(?:^|\s|(?<!\bno)[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|nav\w*|"
                         r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])")


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, tag, text)`` of a page: "text", "open" or "close"; a container's tag has its class and id."""
    at = 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            yield "text", "", page[at:found.start()]
        at = found.end()
        if found[3]:
            tag = found[3].lower()
            if tag in CONTAINERS and not found[2]:
                names = " ".join(name.strip("\"'") for name in NAMED.findall(found[4]))
                yield "open", f"{tag} {names}".strip(), ""
            else:
                yield "close" if found[2] else "open", tag, ""
    if at < len(page):
        yield "text", "", page[at:]


def is_aside(tag: str, inside: list[str]) -> bool:
    """Whether a container holds what is not the article; a header ``inside`` an article is its own."""
    name, _, names = tag.partition(" ")
    if name in BODIES:
        return False
    own = name == "header" and any(t.partition(" ")[0] in ("main", "article") for t in inside)
    return name in ASIDES and not own or bool(names and ASIDE_NAMES.search(names))


def text_blocks(page: str) -> tuple[list[tuple[str, str, int]], list[str]]:
    """Blocks ``slot, text, linked`` of a page without asides, and its skeleton.

    A slot is the path of containers around a block, with numbers in their names
    as wildcards; ``linked`` counts the characters inside links.
    """
    blocks, words, open_, paths, skeleton = [], [], [], [""], set()
    aside, link, linked = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(words)).split())
        if block:
            blocks.append((paths[-1], block, min(linked, len(block))))
        words.clear()
        linked = 0

    for kind, tag, text in tokens(page):
        if kind == "text":
            if not aside:
                words.append(text)
                linked += len(text) if link else 0
            continue
        name = tag.partition(" ")[0]
        if name in BLOCKS:
            end_block()
            link = False  # pages may leave a link open
        elif name == "br":
            words.append(" ")
        elif name == "a":
            link = kind == "open"
        if name not in CONTAINERS:
            continue
        if kind == "open":
            aside += is_aside(tag, open_)
            open_.append(tag)
            paths.append(f"{paths[-1]}/{re.sub(r'[0-9]+', '*', tag)}")
            if not aside and not any(t.partition(" ")[0] in LISTS for t in open_):
                skeleton.add(paths[-1])
        elif any(t.partition(" ")[0] == name for t in open_):
            while True:
                closed = open_.pop()
                paths.pop()
                aside -= is_aside(closed, open_)
                if closed.partition(" ")[0] == name:
                    break
    end_block()
    return blocks, sorted(skeleton)


def slots(blocks: list[tuple[str, str, int]]) -> list[dict]:
    """Each slot of a page with its whole text.  Links inside a container that has text of its own belong to that text."""
    held: dict[str, list] = {}
    for slot, text, linked in blocks:
        whole = held.setdefault(slot, [[], 0, 0])
        whole[0].append(text)
        whole[1] += len(text)
        whole[2] += linked
    prose = [slot + "/" for slot, (_, chars, linked) in held.items()
             if 2 * linked <= chars and slot.rpartition("/")[2].partition(" ")[0] not in ("", "html", "body")]
    return [{"slot": slot, "wording": "\n".join(texts), "chars": chars, "linked": 0 if slot.startswith(tuple(prose)) else linked}
            for slot, (texts, chars, linked) in held.items()]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page in batch[3]:
            blocks, skeleton = text_blocks(page.as_py() or "")
            held = [slot | {"slot": _number(slot["slot"]), "wording": _number(slot["wording"])} for slot in slots(blocks)]
            rows.append(([{"slot": _number(slot), "text": text} for slot, text, _ in blocks], _number("\n".join(skeleton)),
                         _number("\n".join(text for _, text, _ in blocks)), held))
        block = pa.list_(pa.struct({"slot": pa.int64(), "text": pa.string()}))
        slot = pa.list_(pa.struct({"slot": pa.int64(), "wording": pa.int64(), "chars": pa.int64(), "linked": pa.int64()}))
        columns = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *(pa.array(c, kind) for c, kind in zip(columns, (block, pa.int64(), pa.int64(), slot)))],
            names=["page_id", "url", "host", "blocks", "template", "page", "slots"])


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row ``page_id, url, text, n_chars``.

    Character references are decoded, white space in a block is one space, and
    blocks are joined by a newline.  A null or empty page has an empty text.  A
    null URL belongs to the host without a name.  Repeated rows repeat, null ids
    stay, and other columns are not read.  An empty table gives no rows.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.col(html_col).cast("string").alias("html")).withColumn("host", host(F.col("url")))
    read = written(pages.select("page_id", "url", "host", "html").mapInArrow(
        _read, """page_id long, url string, host string, blocks array<struct<slot: long, text: string>>, template long, page long,
                  slots array<struct<slot: long, wording: long, chars: long, linked: long>>"""), "read_pages")
    # Pages with equal texts count once, so that copies of an article do not make it look like template text.
    wordings = (read.select("host", "template", "page", F.inline("slots")).distinct()
                .groupBy("host", "template", "slot", "wording")
                .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")))
    fixed = (wordings.groupBy("host", "template", "slot")
             .agg(F.count("*").alias("wordings"), *(F.sum(c).alias(c) for c in ("pages", "chars", "linked")))
             .filter(f"pages >= {REPEATED} * wordings or 2 * linked > chars"))
    wrappers = written(fixed.groupBy("host", "template").agg(F.collect_list("slot").alias("fixed")), "wrappers")
    article = F.filter("blocks", lambda block: ~F.array_contains(F.coalesce("fixed", F.array().cast("array<long>")), block["slot"]))
    # A page that has template text only is read as a whole.
    kept = F.when(F.size(article) > 0, article).otherwise(F.col("blocks"))
    return (read.join(wrappers, ["host", "template"], "left")
            .select("page_id", "url", F.array_join(kept["text"], "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
