"""Main text of web pages by deducing the template of each host.

The structural tags of a page and its blocks of text, each with its path, are its
tokens.  Tokens that occur equally often on the same pages of a host form an
equivalence class.  Large classes found on most pages are the host's template: their
text is boilerplate, and what remains in the slots between is the pages' own.  A slot
holds main text by the names of its elements and by how much of its text are links,
over all pages of the host.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import join_small, map_batches, staged

# Elements that structure a page; paths are made of these.
STRUCTURE = {"html", "head", "body", "header", "footer", "nav", "aside", "main", "article", "section", "div", "form", "ul", "ol",
             "dl", "table", "figure", "details", "dialog", "menu", "fieldset"}
# Elements that end a block of text without structuring the page.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "blockquote", "pre", "hr",
          "figcaption", "address", "summary", "legend", "title", "option"}
# Elements whose content is no text of the page, and those that hold controls.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "button", "object", "canvas", "annotation", "annotation-xml"}
APART = {"head", "nav", "footer", "aside", "form", "menu", "dialog"}
NAMES = re.compile(r"(^|(?<!with)(?<!has)(?<!no)[^a-z])(ad|ads|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|sidebar|side|widget|related|"
                   r"recommend\w*|footer|comments?|commentlist|repl(y|ies)|respond|disqus|cookies?|consent|notice|alert|popup|"
                   r"modal|newsletter|subscribe|signup|login|share|sharing|social|form|search|pagination|pager|toolbar)($|[^a-z])")
HEADERS = re.compile(r"(^|[^a-z])(header|masthead)($|[^a-z])")  # of the page, not of an article in it
MAIN = {"article", "main"}
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>?|<[a-zA-Z][^<>]*\Z", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SIGNS = {"class": "", "id": "=", "role": "@"}  # what stands before these in a path
COMMENTS = re.compile(r"(^|[^a-z])(comments?|commentlist|repl(y|ies)|respond|disqus)($|[^a-z])")
SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/\Z")  # a slash that doesn't end an unquoted address
LAYOUT = 4  # an element named like a sidebar or a menu is the page's frame if it holds over so many times the other main text
PATH_DEPTH = 64  # elements in a path; deeper ones belong to the last of these
# Text belongs to the template if its class has so many words and tags, and lies on so many pages and half of the host's.
CLASS_SIZE, CLASS_PAGES = 3, 3


def page_blocks(page: str) -> tuple[list[str], list[tuple[str, str, int]]]:
    """The structural tokens of a page in order, and its text blocks as (slot, text, characters in links)."""
    stack, opened, tokens, blocks, text, links = [], Counter(), [], [], [], 0
    at, in_link = 0, False
    path = ""

    def flush():
        nonlocal links
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((path, words, links))
        text.clear()
        links = 0

    def add(end: int):
        nonlocal links
        if end > at:
            text.append(page[at:end])
            links += (end - at) * in_link

    while match := TAG.search(page, at):
        add(match.start())
        at = match.end()
        closing, name = match[1], (match[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN and not closing and not SELF_CLOSED.search(match[3]):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            text.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in STRUCTURE:
            flush()
            if closing:
                while opened[name]:
                    last, _ = stack.pop()
                    opened[last] -= 1
                    if last == name:
                        break
            else:
                marks = " ".join(SIGNS[kind.lower()] + word for kind, a, b, c in ATTRIBUTE.findall(match[3] or "") for word in (a or b or c).lower().replace("/", "|").split())
                stack.append((name, f"{name}[{' '.join(re.sub(r'[0-9]+', '#', marks).split())}]" if marks else name))
                opened[name] += 1
            path = "/".join(label for _, label in stack[:PATH_DEPTH])
            if not closing:
                tokens.append(path)
        elif name in BLOCKS:
            flush()
        elif name == "br":
            text.append(" ")
    add(len(page))
    flush()
    return tokens, blocks


def is_main(label: str) -> bool:
    name, _, marks = label.partition("[")
    return name in MAIN or marks in ("main]", "=main]") or "@main" in marks[:-1].split()


@lru_cache(10000)
def telling_marks(label: str) -> list[str]:
    """Tokens of an element's classes and ids that may set it apart inside main text.

    Ids there are often made from headings ("search-algorithms"), so only a whole id tells.
    """
    marks = [] if is_main(label) else label.partition("[")[2][:-1].split()
    return [f"~{m}" for m in marks if (NAMES.fullmatch(m.rstrip("-_#")) if m[0] == "=" else NAMES.search(m))]


def marks_in_main(slot: str) -> set[str]:
    labels = slot.split("/")
    first = next((k for k, label in enumerate(labels) if is_main(label)), len(labels))
    return {mark for label in labels[first + 1:] for mark in telling_marks(label)}


@lru_cache(10000)
def named_apart(label: str) -> bool:
    """Whether the classes or ids of an element outside of the main text name something beside it."""
    name, _, marks = label.partition("[")
    return name not in {"html", "body"} and bool(HEADERS.search(marks) or not is_main(label) and NAMES.search(marks))


@lru_cache(1000)
def wrapper_ends(slot: str) -> tuple[int, ...]:
    """Where in a slot's path the elements end that only their classes or ids set apart, outermost first."""
    ends, at = [], -1
    for label in slot.split("/"):
        at += len(label) + 1
        if named_apart(label):
            ends.append(at)
        if is_main(label):
            break
    return tuple(ends)


def named_wrapper(slot: str, layout: set[str]) -> str | None:
    """The path of the outermost such element around a slot, without those known as the page's frame."""
    return next((slot[:end] for end in wrapper_ends(slot) if slot[:end] not in layout), None)


@lru_cache(1000)
def beside_main(slot: str) -> bool:
    return any(label.partition("[")[0] in APART or about_comments(label) for label in slot.split("/"))


def set_apart(slot: str, template: dict[str, bool], layout: set[str]) -> bool:
    """Whether a slot is named as something beside the main text; inside it, only names of the host's template count."""
    inside = False
    for label in slot.split("/"):
        name = label.partition("[")[0]
        if name in APART or not inside and name == "header":
            return True
        inside |= is_main(label)
    return named_wrapper(slot, layout) is not None or any(mark in template for mark in marks_in_main(slot))


def about_comments(label: str) -> bool:
    marks = label.partition("[")[2][:-1].split()
    return bool(marks) and all(map(COMMENTS.search, marks))


@lru_cache(10000)
def may_be_layout(label: str) -> bool:
    """Whether the names of an element may only describe it ("sidebar-right"), as none ends in the thing itself ("left-sidebar")."""
    ends = [re.split("[^a-z]+", mark.rstrip("-_#"))[-1] for mark in label.partition("[")[2][:-1].split()]
    return not about_comments(label) and not any(NAMES.fullmatch(end) or HEADERS.fullmatch(end) for end in ends)


@lru_cache(1000)
def in_main(slot: str) -> bool:
    return any(map(is_main, slot.split("/")))


def text_token(slot: str, words: str) -> str | None:
    """The token of a block of text: its words and the names of the elements around it.

    What a page marks as its main text is never the template's.
    """
    names = "/".join(label.partition("[")[0] for label in slot.split("/"))
    return None if in_main(slot) else f"{names}={xxhash.xxh3_128_hexdigest(words)}"


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``slots``: JSON of its template's tokens, false for its text and for slots where most of the text is links.

    The occurrence vector of a token over the pages of a host is kept as the sum
    of a hash of page and count, so that no group gathers its pages.  Pages with
    the same tags and text count as one, else copies of a page would pass for a template.
    """
    def count(batch):
        out = {k: [] for k in ("host", "page", "token", "words", "n", "chars", "links")}
        for host, text in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
            tokens, blocks = page_blocks(text)
            page = xxhash.xxh64_intdigest(repr((tokens, blocks)).encode("utf-8", "replace")) - (1 << 63)
            n, chars, links, size = Counter(tokens), Counter(), Counter(), {}
            n.update({mark for slot in set(tokens) for mark in marks_in_main(slot)})
            for slot, words, linked in blocks:
                chars[slot] += len(words)
                links[slot] += min(linked, len(words))
                if token := text_token(slot, words):
                    n[token] += 1
                    size[token] = len(words.split())
            for token in n | chars:
                for k, v in zip(out, (host, page, token, size.get(token, 0), n[token], chars[token], links[token])):
                    out[k].append(v)
        return {k: pa.array(v, pa.string() if k in ("host", "token") else pa.int64()) for k, v in out.items()}

    seen = map_batches(pages, "host string, page long, token string, words long, n long, chars long, links long", lambda: count).distinct()
    tokens = staged(seen.groupBy("host", "token", "words").agg(
        F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector"), F.count("*").alias("pages"),
        F.sum("chars").alias("chars"), F.sum("links").alias("links")).where((F.col("words") == 0) | (F.col("pages") >= CLASS_PAGES)), "tokens")
    # Equivalence classes: tokens of equal vectors.  A text counts as many tokens as it has words.
    classes = tokens.groupBy("host", "vector").agg(F.max("pages").alias("pages"), F.sum(F.greatest("words", F.lit(1))).alias("size"),
                                                   F.collect_list(F.struct("token", "words", "chars", "links")).alias("members"))
    largest = tokens.groupBy("host").agg(F.max("pages").alias("most"))
    members = classes.join(largest, "host").select("host", "pages", "size", "most", F.inline("members"))
    # One page does not make a slot, unless the host has no other.  An id on few pages can come from a heading.
    valid = members.where(F.when(F.col("token").startswith("~="), F.expr("pages > 1 and 10 * pages >= most"))
                          .when(F.col("words") == 0, F.expr("pages > 1 or most = 1"))
                          .otherwise((F.col("size") >= CLASS_SIZE) & (2 * F.col("pages") >= F.col("most"))))
    return valid.groupBy("host").agg(F.to_json(F.map_from_entries(F.collect_list(
        F.struct("token", F.expr("words = 0 and 2 * links <= chars"))))).cast("binary").alias("slots"))


def slots_text(blocks: list[tuple[str, str, int]], template: dict[str, bool], layout: set[str]) -> list[tuple[str, str, int]]:
    """The blocks in main slots, without the template's own; slots outside the template nest in the next one around them."""
    known: dict[str, bool] = {}

    def keeps(slot: str) -> bool:
        if slot not in known:
            around = slot
            while around and around not in template:
                around = around.rpartition("/")[0]
            known[slot] = not set_apart(slot, template, layout) and template.get(around, True)
        return known[slot]

    kept = [block for block in blocks if keeps(block[0])]
    article = [block for block in kept if in_main(block[0])]
    return [block for block in article or kept if template.get(text_token(*block[:2]), True)]


def main_text(page: str, template: dict[str, bool]) -> str:
    """Text of the main slots of a page.

    Classes like "container sidebar-right" or "post comments-open" can stand on the frame
    around everything.  So an element whose classes may only describe it is judged
    by its text: if it holds nearly all of the page's, its names don't count.
    """
    blocks, layout, sizes = page_blocks(page)[1], set(), Counter()
    for slot, text, links in blocks:
        if not beside_main(slot):
            sizes[slot] += len(text) - min(links, len(text))
    while True:
        kept = slots_text(blocks, template, layout)
        held = Counter()
        for slot, chars in sizes.items():
            wrapper = named_wrapper(slot, layout)
            if wrapper and may_be_layout(wrapper.rpartition("/")[2]):
                held[wrapper] += chars
        wrapper, chars = max(held.items(), key=lambda item: item[1], default=("", 0))
        if chars <= LAYOUT * sum(len(text) for _, text, _ in kept):
            return "\n".join(text for _, text, _ in kept)
        layout.add(wrapper)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text``, the main text of every page.

    Text that most pages of a host repeat word for word is left out, unless it
    lies in an article or main element.  Null pages are empty and give an empty text.  Pages without a host share
    one template.  Repeated rows stay.  An empty table gives no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url_col}`"), "^[A-Za-z][^:/]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page"), F.col(f"`{url_col}`").alias("url"), host.alias("host"),
                        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    templates = staged(host_templates(rows.select("host", "html")), "templates")

    def make():
        read: dict[str, dict[str, bool]] = {}

        def each(batch):
            texts = []
            for host, page, slots in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "slots"))):
                if host not in read:
                    if len(read) > 1000:
                        read.clear()
                    read[host] = json.loads(slots) if slots else {}
                texts.append(main_text(page, read[host]))
            return {"id": batch.column("page"), "url": batch.column("url"), "text": texts}
        return each

    return map_batches(join_small(rows, templates, "host", ["slots"]), "id long, url string, text string", make)
