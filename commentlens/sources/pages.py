"""Comment threads out of stored page markup.

Pages are parsed where they are stored: ``mapInArrow`` hands each task Arrow
batches of ``(page_id, video_id, html)`` and a small tolerant parser (the
standard library's ``html.parser``) emits one row per thread.  Spark partitions
the pages, so the parsing scales with the number of executors; everything after
the parse (de-duplication, audits, scoring) is plain DataFrame work.

A thread is an element of tag ``comment-thread`` (configurable) whose class list
holds ``item-section``.  Within a thread, the body is the text of the first
element with id ``content-text`` and the author that of the first element with
id ``author-text`` (a reply's, when the thread's own is missing).  Text is the
element's character data with entities decoded and ``<br>`` as a line break;
script and style content is never text, and unclosed tags are closed by the
nearest enclosing end tag.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The parser runs in the executors' Python workers.  Ship this module's code
# with the task by value, so workers need only the standard library and
# pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

THREAD_TAG = "comment-thread"
THREAD_CLASS = "item-section"
BODY_ID = "content-text"
AUTHOR_ID = "author-text"

# Elements that never have content or an end tag.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})

THREAD_SCHEMA = ("page_id long, video_id string, pos int, author string, comment string, "
                 "has_author boolean, has_body boolean, replies array<string>")


@dataclass
class Thread:
    pos: int
    author: str | None = None
    body: str | None = None
    replies: list[str] = field(default_factory=list)


class _ThreadParser(HTMLParser):
    """Collects threads with their first author and body text; further bodies are replies."""

    def __init__(self, thread_tag: str, thread_class: str, body_id: str, author_id: str):
        super().__init__(convert_charrefs=True)
        self.thread_tag, self.thread_class = thread_tag, thread_class
        self.body_id, self.author_id = body_id, author_id
        self.stack: list[str] = []
        self.threads: list[Thread] = []
        self.thread_depth: int | None = None
        # Open captures: (field, depth of the captured element, pieces of text).
        self.captures: list[tuple[str, int, list[str]]] = []
        self.skip_depth: int | None = None

    def _current(self) -> Thread | None:
        return self.threads[-1] if self.thread_depth is not None else None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._text("\n")
            return
        if tag in VOID_TAGS:
            return
        self.stack.append(tag)
        depth = len(self.stack)
        if tag in ("script", "style") and self.skip_depth is None:
            self.skip_depth = depth
        attr = dict(attrs)
        if self.thread_depth is None:
            classes = (attr.get("class") or "").split()
            if tag == self.thread_tag and self.thread_class in classes:
                self.thread_depth = depth
                self.threads.append(Thread(pos=len(self.threads)))
            return
        thread = self._current()
        element_id = attr.get("id")
        if element_id == self.body_id:
            first = thread.body is None and not self._capturing("body")
            self.captures.append(("body" if first else "reply", depth, []))
        elif element_id == self.author_id and thread.author is None and not self._capturing("author"):
            self.captures.append(("author", depth, []))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self.stack[-1] == tag:
            self._close_to(len(self.stack))

    def _capturing(self, field: str) -> bool:
        return any(f == field for f, _, _ in self.captures)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack), 0, -1):
            if self.stack[depth - 1] == tag:
                self._close_to(depth)
                return

    def _close_to(self, depth: int) -> None:
        """Close every open element at ``depth`` or deeper."""
        thread = self._current()
        still_open = []
        for field, d, parts in self.captures:
            if d >= depth:
                if thread is not None and field == "reply":
                    thread.replies.append("".join(parts))
                elif thread is not None and getattr(thread, field) is None:
                    setattr(thread, field, "".join(parts))
            else:
                still_open.append((field, d, parts))
        self.captures = still_open
        if self.skip_depth is not None and self.skip_depth >= depth:
            self.skip_depth = None
        if self.thread_depth is not None and self.thread_depth >= depth:
            self.thread_depth = None
        del self.stack[depth - 1:]

    def handle_data(self, data):
        self._text(data)

    def _text(self, data: str) -> None:
        if self.skip_depth is None:
            for _, _, parts in self.captures:
                parts.append(data)

    def finish(self) -> list[Thread]:
        self.close()
        if self.stack:
            self._close_to(1)
        return self.threads


def parse_threads(html: str | None, thread_tag: str = THREAD_TAG,
                  thread_class: str = THREAD_CLASS, body_id: str = BODY_ID,
                  author_id: str = AUTHOR_ID) -> list[Thread]:
    """Threads of one page in document order; null or empty markup has none."""
    if not html:
        return []
    parser = _ThreadParser(thread_tag, thread_class, body_id, author_id)
    parser.feed(html)
    return parser.finish()


def _threads_of_batches(batches: Iterator[pa.RecordBatch], **selectors) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = {name: batch.column(name).to_pylist() for name in ("page_id", "video_id", "html")}
        out = {k: [] for k in ("page_id", "video_id", "pos", "author", "comment",
                               "has_author", "has_body", "replies")}
        for page_id, video_id, html in zip(cols["page_id"], cols["video_id"], cols["html"]):
            for t in parse_threads(html, **selectors):
                out["page_id"].append(page_id)
                out["video_id"].append(video_id)
                out["pos"].append(t.pos)
                out["author"].append(t.author)
                out["comment"].append(t.body)
                out["has_author"].append(t.author is not None)
                out["has_body"].append(t.body is not None)
                out["replies"].append(t.replies)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("page_id", pa.int64()), ("video_id", pa.string()), ("pos", pa.int32()),
            ("author", pa.string()), ("comment", pa.string()),
            ("has_author", pa.bool_()), ("has_body", pa.bool_()), ("replies", pa.list_(pa.string()))]))


def page_threads(pages: DataFrame, thread_tag: str = THREAD_TAG, thread_class: str = THREAD_CLASS,
                 body_id: str = BODY_ID, author_id: str = AUTHOR_ID) -> DataFrame:
    """One row per thread of every page: position, author, body, which were found, and replies.

    ``pages`` needs ``page_id``, ``video_id`` and ``html``; only those columns
    are sent to the parser.
    """
    selectors = dict(thread_tag=thread_tag, thread_class=thread_class,
                     body_id=body_id, author_id=author_id)
    return (pages.select("page_id", "video_id", "html")
            .mapInArrow(lambda it: _threads_of_batches(it, **selectors), THREAD_SCHEMA))


def extract_comments(pages: DataFrame, **selectors) -> DataFrame:
    """One row per thread that has a body: page_id, video_id, pos, author, comment."""
    threads = page_threads(pages, **selectors)
    return (threads.filter("has_body")
            .select("page_id", "video_id", "pos", "author", "comment"))
