"""Main text of web pages, without what a site repeats on its pages.

Subtrees of the markup outside the innermost article are hashed and counted for each host.  One
that recurs on many of its pages is part of the site's template and is deleted.  What
HTML itself marks as no content (menus, footers, forms, scripts, ...) goes everywhere, so
that hosts with few pages come out clean too.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from commentlens.llm.link_trust import host_of
from commentlens.llm.words import add_columns
from commentlens.session import materialize
from commentlens.sources.tables import read_table

# Comments and declarations; elements whose content isn't markup; tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<svg\b(?:[^>]*[^/>])?>.*?(?:</svg\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)"
    r"(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements within a line of text; all others start a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
# Elements without content; of svg, only those closed in their own tag are read as elements.
VOID = frozenset("area base br col embed hr img input link meta param source svg track wbr".split())
# Elements that end where the next one of the list begins.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
            "option": ("option",)}
# Elements that end a paragraph before them.
AFTER_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                    "header hgroup main menu nav ol p pre section table ul".split())
CONTENT = frozenset({"article", "main"})
NO_CONTENT = frozenset("nav footer aside form button select dialog menu head".split())
# Words in class, id or role that name parts other than the article.
NO_CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|sponsor|sponsored|promo|sidebar|nav|navbar|navigation|menu|"
    r"breadcrumbs?|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"comments?|disqus|respond|pagination|complementary|contentinfo)(?:$|[\s_-])", re.I)

# Within an article a class must consist of such words, apart from these, so that a heading of
# the text isn't taken for one of them.
PART_WORDS = re.compile(r"(?:[_-]|^)(?:box|bar|block|buttons?|links?|list|section|widget|wrapper|posts?|articles?|form|icons?)(?=$|[_-])", re.I)

# An article within a part named like that which is itself a reader's comment.
COMMENT_NAMES = re.compile(r"(?:^|\s)comment(?:$|[\s_-])", re.I)

# Stands for a page itself among the hashes of its subtrees.
WHOLE_PAGE = 0


def names_other_part(names: list[tuple[str, str]], within: bool) -> bool:
    """Whether the class, id or role of an element, as (attribute, value), names a part other than the article."""
    if not within:
        return any(NO_CONTENT_NAMES.search(value) for _, value in names)
    words = [PART_WORDS.sub("", word).strip("_-") for kind, value in names if kind != "id" for word in value.split()]
    return any(word and all(NO_CONTENT_NAMES.search(part) for part in re.split("[_-]+", word)) for word in words)


def read_page(html: str) -> tuple[list[tuple[str, list[int]]], set[int]]:
    """Text of a page in order, without what the markup itself marks as no content, and
    the hashes of all subtrees outside the article.

    Each piece of text comes with the hashes of the subtrees that it lies in.  Nothing within
    the innermost ``article`` is hashed, as a copied article is no template; nor is an element
    around an ``article`` or ``main``.  These two are content even where an element around them
    is named like another part (``has-sidebar``), unless its tag says so."""
    pieces: list[list] = []     # text, elements around it
    # Tag, start, no content, is or holds an article or main, hash, no content by tag, length of ``closed``.
    stack: list[list] = []
    closed: list[tuple[list, int]] = []     # elements to hash, with their ends
    last_article = -1           # start of the article that began last
    at = 0

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            if element[0] == "article" and element[1] == last_article:
                del closed[element[6]:]
            elif not element[3] and element[0] not in INLINE and element[0] not in ("html", "body"):
                closed.append((element, end))

    def write(text: str) -> None:
        if text and not (stack and stack[-1][2]):
            pieces.append([text, list(stack)])

    for m in MARKUP.finditer(html):
        write(html[at:m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            write(" ")
        if m["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth, at)
            continue
        if tag in VOID:
            continue
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in SIBLINGS.get(tag, ()):
                close(i, m.start())
                break
            if stack[i][0] not in INLINE and stack[i][0] != "p":
                break
        if tag in AFTER_P:
            block = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), 0)
            if stack and stack[block][0] == "p":
                close(block, m.start())
        within = tag in CONTENT or any(e[0] in CONTENT for e in stack)
        if tag in CONTENT:
            for element in stack:
                element[3] = True
        names = [(x[0].lower(), "".join(x[1:])) for x in NAMES.findall(m["rest"])] if "=" in m["rest"] else []
        # Some sites put a form around the whole page, with the article in it.
        by_tag = bool(stack and stack[-1][5]) or (tag in NO_CONTENT and tag != "form") or (tag == "header" and not within)
        inherited = bool(stack and stack[-1][2]) and (tag not in CONTENT or any(
            COMMENT_NAMES.search(value) for _, value in names))
        none = by_tag or inherited or tag == "form" or (
            tag not in CONTENT and tag not in ("html", "body") and names_other_part(names, within))
        if tag == "article":
            last_article = m.start()
        stack.append([tag, m.start(), none, tag in CONTENT, None, by_tag, len(closed)])
    write(html[at:])
    close(0, len(html))
    for element, end in closed:
        element[4] = xxhash.xxh64_intdigest(html[element[1]:end]) - (1 << 63)
    out: list[tuple[str, list[int]]] = []
    for text, around in pieces:
        subtrees = [e[4] for e in around if e[4] is not None]
        if out and out[-1][1] == subtrees:
            out[-1] = (out[-1][0] + text, subtrees)
        else:
            out.append((text, subtrees))
    return out, {element[4] for element, _ in closed}


def site_templates(pages: DataFrame, min_pages: int, min_share: float) -> tuple[DataFrame, DataFrame]:
    """(page, host, subtree) of all subtrees outside the articles of ``pages`` (page, host, html),
    and those (host, subtree) that many pages of a host have: ``min_pages`` or more, and
    ``min_share`` of its pages or more.  Pages with the same text count as one, as an article
    can be stored under several addresses."""
    def read(batches):
        for batch in batches:
            found, contents = [], []
            for html in batch.column(2).to_pylist():
                pieces, subtrees = read_page(html or "")
                found.append([WHOLE_PAGE, *sorted(subtrees - {WHOLE_PAGE})])
                contents.append(xxhash.xxh64_intdigest(" ".join("".join(text for text, _ in pieces).split())) - (1 << 63))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(contents, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["page", "host", "content", "subtrees"])

    rows = pages.mapInArrow(read, "page long, host string, content long, subtrees array<long>")
    rows = materialize(rows.dropDuplicates(["page"]).select("page", "host", "content", F.explode("subtrees").alias("subtree")),
                       "subtrees")
    counts = rows.groupBy("host", "subtree").agg(F.countDistinct("content").alias("n_pages"))
    counts = materialize(counts.filter((F.col("n_pages") >= min_pages) | (F.col("subtree") == WHOLE_PAGE)), "subtree-counts")
    hosts = counts.filter(F.col("subtree") == WHOLE_PAGE).select("host", F.col("n_pages").alias("n_all"))
    templates = counts.filter(F.col("subtree") != WHOLE_PAGE).join(hosts, "host").filter(
        F.col("n_pages") >= F.col("n_all") * min_share)
    return rows, templates.select("host", "subtree")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = 5,
                      min_share: float = 0.05, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``main_text``: the article as one line, blocks joined by a space.

    A subtree outside the article that ``min_pages`` or more pages of a host with different
    texts have, and ``min_share`` of them or more, is deleted, as are menus, footers, forms and the like on any page.  Null and empty pages
    give an empty text; pages without a host are counted together.  Repeated rows count as
    one page and all get its text.
    """
    own = [c for c in keep or [c for c in pages.columns if c != html] if c.lower() != "main_text"]
    rows = pages.select(F.struct(F.lit(None).alias("_"), *(F.col(f"`{c}`") for c in own)).alias("row"),
                        F.xxhash64(F.col(f"`{url}`"), F.col(f"`{html}`")).alias("page"),
                        host_of(F.col(f"`{url}`")).alias("host"), F.col(f"`{html}`").alias("html"))
    subtrees, templates = site_templates(rows.select("page", "host", "html"), min_pages, min_share)
    deleted = subtrees.join(templates, ["host", "subtree"], "left_semi").groupBy("page").agg(
        F.collect_set("subtree").alias("deleted"))

    def write(html: pa.Array, deleted: pa.Array) -> list[pa.Array]:
        texts = []
        for page, templates in zip(html.to_pylist(), deleted.to_pylist()):
            kept = [text for text, around in read_page(page or "")[0] if not set(around) & set(templates or ())]
            texts.append(" ".join(unescape("".join(kept)).split()))
        return [pa.array(texts, pa.string())]

    found = add_columns(rows.join(deleted, "page", "left"), "html", [StructField("main_text", StringType())], write,
                        ["row"], ("deleted",))
    return found.select(*(F.col(f"row.`{c}`") for c in own), "main_text")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every stored page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
