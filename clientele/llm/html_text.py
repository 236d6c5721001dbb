"""The main text of web pages, by line-block distribution.

Markup is stripped so that each block of text becomes a line; what stands in menus,
adverts and the like leaves lines without text. The sums of text lengths over sliding
windows of lines then surge where the article starts and dive to nothing where it ends.
The text between is kept. In a page that marks its article as an element, the element
says where that is, and all of its text counts as a surge.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from clientele.llm.blocks import add_columns

#: Lines in a window.
WINDOW = 3
#: In a page without an article element, the least sum of a window where its main text
#: surges. The page's main heading counts as much.
SURGE = 80

#: Where markup may begin, and one piece of markup: a comment, a declaration or a tag with
#: its name and attributes. Quotes matter only around a whole value and where they close.
_OPEN = re.compile(r"<(?=[a-zA-Z!?]|/[a-zA-Z])")
_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|(?=["'])|[^\s>"'][^\s>]*+|(?=>)|\Z))*+)>)""", re.S
)
_RAW = {name: re.compile(rf"</{name}\s*>|\Z", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "svg", "iframe")}
#: Elements that nest and that a page may mark as something else than its article.
_PARTS = {"article", "aside", "body", "div", "dl", "fieldset", "footer", "form", "header", "main", "menu", "nav", "ol", "section", "table", "ul", "head", "button", "select", "dialog", "blockquote", "details", "figure"}
#: Elements that end where the next one of their kind in the same list begins.
_ITEMS = {"li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}}
#: Elements that end where any other block begins.
_LINES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "address"}
_ASIDE = {"aside", "footer", "form", "head", "header", "menu", "nav", "button", "select", "dialog"}
_MAIN = {"article", "main"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_SPACE = {"br", "td", "th"}
_VALUES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*)""", re.I)
_NAMES = r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav(?:bar|igation)?|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe{})(?![a-z])"
_MARKED, _MARKED_OR_HEADER = (re.compile(_NAMES.format(more), re.I) for more in ("", "|header"))


def marked(attributes: str, header: bool) -> bool:
    """Whether a class, id or role says that an element is no part of the article. `header`
    counts only for containers outside the article; inside, it names the article's own."""
    names = _MARKED_OR_HEADER if header else _MARKED
    return any(names.search(value[1]) for value in _VALUES.finditer(attributes))


def lines_of(html: str) -> tuple[list[tuple[str, int]], bool]:
    """The page's lines as (text, length that counts), and whether it has an article or
    main element; then only lines inside it count. Each part of the page that is set
    aside leaves a window of lines without text."""
    lines: list[tuple[str, int]] = []
    parts: list[tuple[str, bool, bool]] = []  # open elements: name, set aside, in the main element
    text: list[str] = []
    opened: Counter[str] = Counter()
    aside = main = found = heading = False
    at = 0

    def end_line() -> None:
        if text:
            line = " ".join(unescape("".join(text)).split())
            if line:
                lines.append((line, 0 if aside else max(len(line), SURGE * heading), main))
            text.clear()

    def close(first: int) -> None:
        opened.subtract(part[0] for part in parts[first:])
        del parts[first:]

    while True:
        start = _OPEN.search(html, at)
        tag = start and _TAG.match(html, start.start())
        if tag is None:  # no tag is closed from here on
            break
        if tag.start() > at and not aside:
            text.append(html[at : tag.start()])
        at = tag.end()
        name = tag[2].lower() if tag[2] else ""
        if not name or name in _INLINE:
            continue
        if name in _SPACE:
            text.append(" ")
            continue
        if name in _RAW:
            if not tag[1] and not (name == "svg" and tag[3].endswith("/")):
                at = _RAW[name].search(html, at).end()
            continue
        end_line()
        was, heading = aside, name == "h1" and not tag[1]
        if parts and parts[-1][0] in _LINES and not (tag[1] and tag[2].lower() == parts[-1][0]):
            close(len(parts) - 1)
        if tag[1]:
            if opened[name] > 0:
                close(next(i for i in range(len(parts) - 1, -1, -1) if parts[i][0] == name))
        elif name in _MAIN:  # an article is never part of an unclosed menu or advert
            parts.append((name, main and aside, True))
            opened[name] += 1
            found = True
        else:
            if name in _ITEMS and any(opened[item] > 0 for item in _ITEMS):
                for i in range(len(parts) - 1, -1, -1):
                    if parts[i][0] in _ITEMS[name]:
                        break
                    if parts[i][0] in _ITEMS and _ITEMS[parts[i][0]] == _ITEMS[name]:
                        close(i)
                        break
            _, outer, _ = parts[-1] if parts else ("", False, False)
            container = name in _PARTS
            out = outer or (name in _ASIDE and not (name == "header" and main)) or name != "body" and marked(tag[3], container and not main)
            if container or name in _ITEMS or (out and name in _LINES):
                parts.append((name, out, main))
                opened[name] += 1
        _, aside, main = parts[-1] if parts else ("", False, False)
        if aside and not was:
            lines += [("", 0, main)] * WINDOW
    if not aside:
        text.append(html[at:])
    end_line()
    return [(line, n if inside or not found else 0) for line, n, inside in lines], found


def main_text(html: str) -> str:
    """Blocks of the main text, joined by an empty line."""
    lines, article = lines_of(html)
    least = 1 if article else SURGE
    sizes = [n for _, n in lines] + [0] * WINDOW
    kept: list[str] = []
    held: list[str] = []
    window = top = 0
    runs = []
    for i, (line, n) in enumerate(lines):
        window = sum(sizes[i : i + WINDOW])
        if n:
            held.append(line)
            top = max(top, window)
        if not window and held:  # a dive ends what the last surge began
            runs.append((top, held))
            held, top = [], 0
    if held:
        runs.append((top, held))
    all_top = max((t for t, _ in runs), default=0)
    surges = [i for i, (t, _) in enumerate(runs) if t >= min(least, all_top)]
    for _, block in runs[surges[0] : surges[-1] + 1] if surges else []:  # short ones between long ones belong to them
        kept += block
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """`pages` with `text`, the main text of the whole page, and `n_chars`, its length,
    in place of the column `html`. A page that is null, empty or without text gets an
    empty text. Input columns named like the new ones are replaced."""
    fields = StructType().add("text", StringType()).add("n_chars", LongType())

    def extract(raw, at):
        data = raw.tobytes()
        texts = [main_text(data[a:b].decode()) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, html, fields, lambda: extract).drop(html)
