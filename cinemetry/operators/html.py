"""Named selectors over stored HTML pages, evaluated in one parse per page.

Spark has no lenient HTML reader (its ``xpath`` functions need well-formed
XML), so this is the one Python stage of the page jobs: ``select_html`` runs
inside ``mapInArrow``, parses each page once with the standard library's
``html.parser`` into a light tree and evaluates every named selector on it,
returning one ``array<string>`` column per selector. Everything after that
(picking items, parsing numbers, joining like counts) is native Spark.

Selectors are plain data, not a query language: a ``Selector`` is a chain of
``Step``s (tag, child-or-any-depth, exact and containing attribute tests, a
first-text test, keep-first) and what to take from the matched elements
(direct text nodes, an attribute, text following the element, or the
element's single string).

The tree builder is lenient in the ways crawled pages need: void elements
never open, ``<script>``/``<style>`` bodies are raw text, an end tag closes
the nearest open element of its name (stray end tags are ignored), and a few
start tags implicitly close an open paragraph, list item, row or cell.
Entities are decoded in text and attribute values.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open <p>.
_CLOSES_P = frozenset(
    "address article aside blockquote details dialog dd div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul".split()
)

# open tag -> start tags that implicitly close it
_IMPLICIT_CLOSE = {
    "p": _CLOSES_P,
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "tr": frozenset({"tr", "tbody", "thead", "tfoot"}),
    "td": frozenset({"td", "th", "tr", "tbody", "thead", "tfoot"}),
    "th": frozenset({"td", "th", "tr", "tbody", "thead", "tfoot"}),
    "option": frozenset({"option", "optgroup"}),
}


#: Pages whose matches a task holds at a time.
PAGES_AT_ONCE = 100

# Tag of comment nodes, which count as children and match no step.
COMMENT = "#comment"


class Text:
    __slots__ = ("text", "parent", "order")

    def __init__(self, text: str, parent: Element, order: int):
        self.text = text
        self.parent = parent
        self.order = order


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "order")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None, order: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | Text] = []
        self.parent = parent
        self.order = order

    def elements(self) -> Iterator[Element]:
        for c in self.children:
            if isinstance(c, Element) and c.tag != COMMENT:
                yield c

    def descendants(self) -> Iterator[Element]:
        stack = list(reversed(list(self.elements())))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed(list(el.elements())))

    def texts(self) -> Iterator[Text]:
        """All text nodes below this element, in document order."""
        stack: list[Element | Text] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Text):
                yield node
            else:
                stack.extend(reversed(node.children))


class Document(Element):
    __slots__ = ("by_tag", "by_id")

    def __init__(self):
        super().__init__("#document", {}, None, 0)
        self.by_tag: dict[str, list[Element]] = {}
        self.by_id: dict[str, list[Element]] = {}

    def take_apart(self) -> None:
        """Cut the links between nodes, so that their memory is free at once and not when cycles are next looked for."""
        for same_tag in self.by_tag.values():
            for el in same_tag:
                el.children = []
        self.children, self.by_tag, self.by_id = [], {}, {}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.doc = Document()
        self.stack: list[Element] = [self.doc]
        self.counter = 1

    def _next(self) -> int:
        self.counter += 1
        return self.counter

    def handle_starttag(self, tag, attrs):
        closers = _IMPLICIT_CLOSE
        while len(self.stack) > 1 and tag in closers.get(self.stack[-1].tag, ()):
            self.stack.pop()
        values: dict[str, str] = {}
        for k, v in attrs:
            if k not in values:
                values[k] = "" if v is None else v
        parent = self.stack[-1]
        el = Element(tag, values, parent, self._next())
        parent.children.append(el)
        self.doc.by_tag.setdefault(tag, []).append(el)
        if "id" in values:
            self.doc.by_id.setdefault(values["id"], []).append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], Text):
            # the tokenizer reports a bare '<' apart from the text around it
            parent.children[-1].text += data
        elif data:
            parent.children.append(Text(data, parent, self._next()))

    def handle_comment(self, data):
        parent = self.stack[-1]
        parent.children.append(Element(COMMENT, {}, parent, self._next()))

    def parse_marked_section(self, i, report=1):
        # sections such as <![if ...]> are comments in HTML, whatever their name
        return self.parse_bogus_comment(i, report)


def parse_html(html: str) -> Document:
    """Parse a page leniently into a tree of elements and text nodes."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.doc


@dataclass(frozen=True)
class Step:
    """One location step.

    ``deep`` selects elements at any depth below the context (otherwise only
    children). ``attrs`` compares whole attribute values, ``attrs_contain``
    tests for a substring, ``text_contains`` tests the element's first text
    node, and ``first`` keeps only the first match in document order.
    """

    tag: str = "*"
    deep: bool = False
    attrs: tuple[tuple[str, str], ...] = ()
    attrs_contain: tuple[tuple[str, str], ...] = ()
    text_contains: str | None = None
    first: bool = False

    def matches(self, el: Element) -> bool:
        if self.tag != "*" and el.tag != self.tag:
            return False
        for k, v in self.attrs:
            if el.attrs.get(k) != v:
                return False
        for k, v in self.attrs_contain:
            got = el.attrs.get(k)
            if got is None or v not in got:
                return False
        if self.text_contains is not None:
            first_text = next((c.text for c in el.children if isinstance(c, Text)), "")
            if self.text_contains not in first_text:
                return False
        return True


def child(tag: str = "*", first: bool = False, text_contains: str | None = None, contains=None, **attrs) -> Step:
    """A child step; ``attrs`` must equal, ``contains`` maps attributes to substrings."""
    return Step(tag, False, _pairs(attrs), _pairs(contains or {}), text_contains, first)


def anywhere(tag: str = "*", first: bool = False, text_contains: str | None = None, contains=None, **attrs) -> Step:
    """A step matching elements at any depth below the context."""
    return Step(tag, True, _pairs(attrs), _pairs(contains or {}), text_contains, first)


def _pairs(d: Mapping[str, str]) -> tuple[tuple[str, str], ...]:
    # 'class_' stands for the reserved word 'class'
    return tuple((k.rstrip("_"), v) for k, v in d.items())


@dataclass(frozen=True)
class Selector:
    """A chain of steps and what to take from the elements it reaches.

    take: ``text`` direct text nodes; ``attr`` the value of ``attr``;
    ``following_text`` every text node of the following siblings and their
    descendants; ``string`` the element's single string (its only child when
    that is text, recursively through a single child element), else nothing.
    """

    steps: tuple[Step, ...]
    take: str = "text"
    attr: str | None = None


def _candidates(doc: Document, ctx: Element, step: Step):
    """Elements a step may match below ``ctx``, using the document's indexes from the root."""
    if not step.deep:
        return ctx.elements()
    if ctx is doc:
        if step.tag != "*":
            return doc.by_tag.get(step.tag, [])
        wanted_id = dict(step.attrs).get("id")
        if wanted_id is not None:
            return doc.by_id.get(wanted_id, [])
    return ctx.descendants()


def _apply_step(doc: Document, context: list[Element], step: Step) -> list[Element]:
    found: dict[int, Element] = {}
    for ctx in context:
        candidates = _candidates(doc, ctx, step)
        for el in candidates:
            if el.order not in found and step.matches(el):
                found[el.order] = el
    ordered = [found[k] for k in sorted(found)]
    return ordered[:1] if step.first else ordered


def _single_string(el: Element) -> str | None:
    while True:
        if len(el.children) != 1:
            return None
        only = el.children[0]
        if isinstance(only, Text):
            return only.text
        el = only


def evaluate(doc: Document, selector: Selector) -> list[str]:
    """All values a selector yields on a parsed page, in document order."""
    context: list[Element] = [doc]
    for step in selector.steps:
        context = _apply_step(doc, context, step)
        if not context:
            return []
    if selector.take == "attr":
        return [el.attrs[selector.attr] for el in context if selector.attr in el.attrs]
    if selector.take == "string":
        values = [_single_string(el) for el in context]
        return [v for v in values if v is not None]
    texts: dict[int, str] = {}
    for el in context:
        if selector.take == "text":
            for c in el.children:
                if isinstance(c, Text):
                    texts[c.order] = c.text
        elif selector.take == "following_text":
            parent = el.parent
            after = False
            for sib in parent.children if parent is not None else ():
                if sib is el:
                    after = True
                    continue
                if not after:
                    continue
                if isinstance(sib, Text):
                    texts[sib.order] = sib.text
                else:
                    for t in sib.texts():
                        texts[t.order] = t.text
        else:
            raise ValueError(f"unknown take {selector.take!r}")
    return [texts[k] for k in sorted(texts)]


def evaluate_all(html: str | None, selectors: Mapping[str, Selector]) -> dict[str, list[str]]:
    """Every selector's values on one page (empty lists for a missing page)."""
    if html is None:
        return {name: [] for name in selectors}
    doc = parse_html(html)
    found = {name: evaluate(doc, sel) for name, sel in selectors.items()}
    doc.take_apart()
    return found


def select_html(
    df: DataFrame,
    selectors: Mapping[str, Selector],
    html_col: str = "html",
    keep: Sequence[str] = (),
    min_partitions: int | None = None,
) -> DataFrame:
    """Evaluate named selectors on every page of ``df``.

    Returns the ``keep`` columns plus one ``array<string>`` column per
    selector (empty, never null, when nothing matches). Pages are parsed in
    Arrow batches inside the executors; when the input has fewer partitions
    than ``min_partitions`` (default: the cluster's parallelism) it is first
    spread round-robin so every core parses. Streams always are.
    """
    # Ship this module's parser and selector classes with the task closure, so
    # executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keep = list(keep)
    names = list(selectors)
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    src = df.select(*keep, html_col)
    if df.isStreaming or src.rdd.getNumPartitions() < target:
        src = src.repartition(target)
    out_schema = T.StructType(
        [df.schema[k] for k in keep] + [T.StructField(n, T.ArrayType(T.StringType(), False), False) for n in names]
    )
    keep_idx = list(range(len(keep)))
    list_type = pa.list_(pa.string())
    sels = dict(selectors)

    def run(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(first, PAGES_AT_ONCE)
                got = [evaluate_all(h.as_py(), sels) for h in batch.column(len(keep))]
                arrays = [batch.column(i) for i in keep_idx]
                arrays += [pa.array([g[n] for g in got], type=list_type) for n in names]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + names)

    return src.mapInArrow(run, out_schema)
