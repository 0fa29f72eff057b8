"""Main text of web pages by wrapper induction.

Pages of one host come from the same template.  All pages of a host are aligned by
the elements that lead to each place; a text that nearly all pages with a place have
there is the template's, other texts are content.  The host's wrapper lists the
template's texts with their places.  A page loses only what equals them.

Two things are known without a wrapper.  Parts that name themselves as menus,
footers, adverts, forms, comments and the like are never content, however much they
vary, unless they enclose the page's own article or all that it has.  And where a
page marks its article, that is the content, with all that the host's articles have in
common, such as headings and bylines.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.llm.words import slices
from tessera.operators.joins import bounded_side
from tessera.session import shared_dir

#: Different pages of a host that must have a text at one place, at least, and their
#: percentage of all its pages with text there.
LEAST_PAGES = 3
LEAST_PERCENT = 90
#: Levels of nested blocks that a wrapper tells apart.
LEVELS = 60

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]{0,65536}+"|'[^']{0,65536}+')*+)>"""
    r"""|<[!?/][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>""",
    re.S,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is not text for readers.
_HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg",
           "math", "canvas", "object", "select", "button", "head"}
_RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
#: Elements that frame an article.
_FRAME = {"nav", "footer", "aside", "form", "dialog", "menu", "header"}
_ARTICLE = {"article", "main"}
#: Elements that may hold a whole page, whatever their names say.
_CONTAINERS = {"div", "section", "form", "table", "center"}
#: Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
#: Elements inside a line of text; all others start a new block.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
           "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike",
           "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "label"}
#: A start tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = {"ul", "ol", "dl", "table"}
#: Names by which parts of a page say that they are not its text.
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|"
    r"popup|modal|newsletter|subscribe|subscription|sidebar|side-bar|nav\w*|menu|breadcrumbs?|"
    r"footer|masthead|comments?|commentlist|disqus|repl(?:y|ies)|respond|related|recommended|"
    r"share|sharing|social|search|login|complementary|contentinfo|navigation)(?:$|[\s_-])",
    re.I,
)
#: The same inside a marked article, where a name may as well tell what the text is about.
_NO_ARTICLE = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsored|banner|cookies?|consent|gdpr|notices?|popup|modal|"
    r"newsletter|subscribe|sidebar|side-bar|nav|navbar|navigation|menu|breadcrumbs?|footer|"
    r"(?:ad|advert|cookie|comment|comments|newsletter|sidebar|nav|menu|footer)[_-][\w-]+|"
    r"comments?|commentlist|disqus|replies|respond|complementary|contentinfo)(?:$|\s)",
    re.I,
)


@dataclass
class Node:
    """An element, with its own text and child elements in page order."""

    label: str
    open: bool = True  # whether text here may be content
    article: bool = False
    hidden: bool = False
    framing: bool = False  # whether its own name or kind says that it is no content
    parts: list = field(default_factory=list)


def parse_page(page: str) -> Node:
    """The block elements of a page as a tree; inline markup joins their text."""
    root = Node("")
    stack, at, opened = [root], 0, Counter()
    while True:
        found = _MARKUP.search(page, at)
        stack[-1].parts.append(page[at : found.start() if found else len(page)])
        if not found:
            _open_enclosed(root)
            return root
        at = found.end()
        closing, name, rest = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        name = (name or "").lower()
        if not name:
            continue
        if not closing and name in _RAW:
            end = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _INLINE and not _is_boilerplate(_names(rest), stack[-1].article):
            continue
        if name in _VOID:
            stack[-1].parts.append("\n")
        elif closing:
            _close(stack, opened, name if opened[name] else None)
        else:
            _end_open(stack, name, opened)
            stack.append(_child(stack[-1], name, _names(rest)))
            opened[name] += 1


def _names(attributes: str | None) -> str:
    return " ".join("".join(m) for m in _NAMED.findall(attributes or ""))


def _is_boilerplate(names: str, in_article: bool) -> bool:
    return bool((_NO_ARTICLE if in_article else _BOILERPLATE).search(names))


def _name(node: Node) -> str:
    return node.label.split(".")[0]


def _close(stack: list[Node], opened: Counter, name: str | None) -> None:
    """Close the innermost open ``name`` and all that it holds."""
    ended = None
    while name and ended != name:
        ended = _name(stack.pop())
        opened[ended] -= 1


def _end_open(stack: list[Node], name: str, opened: Counter) -> None:
    """Close the elements whose end tag a start tag implies."""
    if _name(stack[-1]) == "p":
        _close(stack, opened, "p")
    ended = _ENDS.get(name, ())
    if not any(opened[e] for e in ended):
        return
    for node in reversed(stack):
        if _name(node) in ended:
            _close(stack, opened, _name(node))
            return
        if _name(node) in _LISTS:
            return


def _child(parent: Node, name: str, names: str) -> Node:
    hidden = parent.hidden or name in _HIDDEN
    framing = name in _FRAME and not (name == "header" and parent.article)
    # Whole-page elements often carry names of their layout, such as "has-sidebar".
    named = name not in ("html", "body", "main", "article") and _is_boilerplate(names, parent.article)
    child = Node(
        f"{name}.{'.'.join(sorted(names.split()))}" if names else name,
        parent.open and not hidden and not framing and not named,
        parent.article or name in _ARTICLE,
        hidden,
        framing or named,
    )
    parent.parts.append(child)
    return child


def _below_node(root: Node) -> list[Node]:
    """A node and all elements in it, each after its parent."""
    nodes = [root]
    for node in nodes:
        nodes += [part for part in node.parts if isinstance(part, Node)]
    return nodes


def _text_size(nodes: list[Node]) -> int:
    return sum(len(p.strip()) for n in nodes for p in n.parts if isinstance(p, str))


def _open_enclosed(root: Node) -> None:
    """Open the page's content where an element that looks like boilerplate holds it.

    Comments and teasers are often marked as articles too.  The page's own article
    is one with more text than all that is open.
    """
    nodes = _below_node(root)
    shown = [n for n in nodes if n.open]
    if _text_size([n for n in shown if n.article]):
        return
    size = _text_size(shown)
    outermost = [part for n in nodes if not n.article for part in n.parts
                 if isinstance(part, Node) and part.article and not part.open and not part.hidden]
    articles = [(_text_size([n for n in _below_node(a) if not n.hidden]), a) for a in outermost]
    largest, article = max(articles, key=lambda found: found[0], default=(0, None))
    if largest > size:
        _open(article)
    elif not size:
        # Without any other text, the outermost containers are the page's layout.
        for node in shown:
            for part in node.parts:
                if isinstance(part, Node) and part.framing and not part.hidden \
                        and _name(part) in _CONTAINERS:
                    _open(part)


def _open(top: Node) -> None:
    """Open an element and what isn't boilerplate by itself in it."""
    top.open = True
    for node in _below_node(top):
        for part in node.parts:
            if isinstance(part, Node):
                part.open = node.open and not part.hidden and not part.framing


def tidy(text: str) -> str:
    """Decode character references and turn white space into single spaces."""
    return " ".join(html.unescape(text).split())


def _below(path: str, label: str) -> str:
    """The place of a child element; deep places share one name."""
    return f"{path}/{label}" if path.count("/") < LEVELS else path


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def place_texts(root: Node) -> dict[str, int]:
    """Hash of the text at each place of a page that may hold content.

    Repeated siblings, such as paragraphs, count as one place.
    """
    texts: dict[str, list[str]] = {}
    todo = [(root, "")]
    while todo:
        node, path = todo.pop()
        for part in node.parts:
            if isinstance(part, str) and node.open:
                texts.setdefault(path, []).append(part)
        todo += [(part, _below(path, part.label)) for part in reversed(node.parts)
                 if isinstance(part, Node)]
    tidied = ((path, tidy(" ".join(parts))) for path, parts in texts.items())
    return {path: _hash(f"{path}\n{text}") for path, text in tidied if text}


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The page's article where one is marked, else what varies within its host.

    ``template`` holds the hashes that :func:`place_texts` gives for the host's
    constant texts.  A page with nothing but those gives their text.
    """
    root = parse_page(page)
    constant = frozenset(p for p, text in place_texts(root).items() if text in template) \
        if template else frozenset()
    return _varying(root, constant) or (_varying(root, frozenset()) if constant else "")


def _varying(root: Node, template: frozenset[str]) -> str:
    found: dict[bool, list[str]] = {True: [], False: []}
    todo = [(root, "", False)]
    while todo:
        node, path, article = todo.pop()
        if isinstance(node, str):
            found[article].append(node)
            continue
        for part in reversed(node.parts):
            if isinstance(part, Node):
                edge = ("\n", "", node.article)
                todo += [edge, (part, _below(path, part.label), part.article), edge]
            elif node.open and (node.article or path not in template):
                todo.append((part, "", node.article))
    return tidy("".join(found[True])) or tidy("".join(found[False]))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of ``pages`` (``page_id``, ``url``, ``html``).

    Returns a row per page: ``page_id``, ``url``, ``text`` (blocks in page order,
    joined by one space; empty if there is none) and ``n_chars``.  NULL and
    empty pages give empty text.  Pages without a host share one wrapper.
    """
    shared_dir(pages.sparkSession)
    own = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    wrappers, _ = bounded_side(_wrappers(own), max_rows=20_000)
    return (
        own.join(wrappers, "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(_texts, "page_id long, url string, text string, n_chars long")
    )


def with_text(pages: DataFrame) -> DataFrame:
    """Put the main text of each page in place of its ``html``, as ``text``.

    Works without wrappers, for uses that a stray menu entry doesn't harm.
    """
    fields = [f for f in pages.schema.fields if f.name != "html"]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "html")):
            texts = [main_text(page or "") for page in batch["html"].to_pylist()]
            yield pa.record_batch([*(batch[f.name] for f in fields), pa.array(texts, pa.string())],
                                  names=[*(f.name for f in fields), "text"])

    return pages.mapInArrow(replace, StructType([*fields, StructField("text", StringType())]))


def host_of(url: str):
    """Host part of an address column in lower case; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z]+://([^/:?#]*)", 1))


def _wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host: texts that nearly all its pages have at the same place."""
    # Copies of one page count once.
    texts = (
        pages.where("html <> ''")
        .select("host", "html")
        .mapInArrow(_places, "host string, page long, place long, text long")
        .distinct()
    )
    return (
        texts.groupBy("host", "place", "text")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host", "place")
        .agg(F.max(F.struct("n", "text")).alias("most"), F.sum("n").alias("pages"))
        .where((F.col("most.n") >= LEAST_PAGES)
               & (F.col("most.n") * 100 >= F.col("pages") * LEAST_PERCENT))
        .groupBy("host")
        .agg(F.collect_list("most.text").alias("template"))
    )


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "html")):
        rows = [
            (host, _hash(page), _hash(place), text)
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True)
            for place, text in place_texts(parse_page(page)).items()
        ]
        hosts, *hashes = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.record_batch([pa.array(hosts, pa.string()), *(pa.array(h, pa.int64()) for h in hashes)],
                              names=["host", "page", "place", "text"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole, "html")):
        texts = [
            main_text(page or "", frozenset(template or ()))
            for page, template in zip(
                batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True
            )
        ]
        yield pa.record_batch(
            [batch["page_id"].cast(pa.int64()), batch["url"], pa.array(texts, pa.string()),
             pa.array([len(text) for text in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )
