"""Main text of web pages by the text that each tag path carries."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.corpus import utf8

#: A comment or declaration, a tag, or text; a "<" that opens none of these is text. A quote opens a value only after "=".
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*)|[^>=])*+)(?:>|\Z)|([^<]+|<)", re.S)
NAMES = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is no text of the page, up to their end tag.
SILENT = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "math", "object"}
SILENT_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in SILENT}
#: Silent elements that may end in their own start tag, as in "<svg/>".
SELF_CLOSING = {"svg", "math"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run on within a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "meter", "q", "ruby", "rt", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements, and words in class, id and role, that hold what surrounds an article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
ASIDE_NAMES = {"ad", "advert", "advertisement", "alert", "banner", "breadcrumb", "comment", "consent", "cookie",
               "copyright", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "reply", "replies", "share", "side", "sidebar", "social",
               "sponsored", "subscribe", "widget"}
#: Elements that are never set aside for their names, which there describe the whole page.
WHOLE_PAGE = {"html", "body", "main"}
#: First words of names that tell what a layout has, not what an element is, such as "has-sidebar".
LAYOUT = {"has", "no", "with", "without"}
#: Names of an article's own parts, whose header holds its heading.
OWN_PARTS = {"article", "entry", "post", "story"}
#: Names of readers' remarks, which may well be longer than the article.
REMARKS = re.compile("comment|reply|replies", re.I)
#: Elements that tell where the article is.
LANDMARKS = {"article", "h1", "main"}
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Open elements that the start of another one ends.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 512
#: Elements that are parts of a text and never all of it.
PARTS = {"blockquote", "dd", "details", "dl", "dt", "figure", "li", "ol", "pre", "ul"}
#: Characters, or share of the page's text, from which a tag path belongs to the article whatever its ratios.
MUCH_TEXT, MUCH_SHARE = 200, 0.05
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_PARTS = PARTS | HEADINGS | {"p", "table"}
#: What stands beside the article's element belongs to it from this share of its text on.
BESIDE_SHARE = 0.25
#: Links with fewer characters on average, and a mark of punctuation in less than every second, make up a menu.
MENU_LINK = 25
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


def _surrounds(tag: str, attributes: str, around: list[str]) -> frozenset[str] | None:
    """The names for which an element is set aside, none if its tag alone says so; null if it is not."""
    inside_article = "article" in around or "main" in around
    if tag == "form":
        return frozenset([tag])
    if tag in ASIDE or tag == "header" and not inside_article:
        return frozenset()
    if tag in WHOLE_PAGE or tag == "article" and "article" not in around:
        return None
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).split()
    names = {name: [word.lower() for word in NAME_WORDS.findall(name)] for name in names}
    words = {name: {*own, *(word.removesuffix("s") for word in own)} for name, own in names.items()
             if own and own[0] not in LAYOUT}
    found = {name: ASIDE_NAMES & own for name, own in words.items() if ASIDE_NAMES & own}
    if set().union(*found.values()) == {"header"} and (inside_article or OWN_PARTS & set().union(*words.values())):
        return None
    return frozenset(found) or None


def _about_its_text(names: frozenset[str]) -> bool:
    """Whether names may tell what a part of an article is about, as in "share-prices", where the last word counts."""
    last = [NAME_WORDS.findall(name)[-1].lower() for name in names if NAME_WORDS.search(name)]
    return not any(REMARKS.search(name) for name in names) and not any(
        {word, word.removesuffix("s")} & ASIDE_NAMES for word in last)


def _wrappers(blocks: list[tuple], holders: set[str], landmark: bool) -> set[str]:
    """Names that do not set an element aside on this page, as most of its text is in elements so named.

    ``holders`` are the names of elements around or inside a landmark. If the
    page has a ``landmark`` that no name sets aside, only these can qualify.
    """
    total, held = 0, defaultdict(int)
    for _, text, linked, marks, _ in blocks:
        if not linked and all(marks) and all(not REMARKS.search(name) or name in holders for own in marks for name in own):
            total += len(text)
            for name in frozenset().union(*marks):
                held[name] += len(text)
    wrappers = {name for name, size in held.items() if 2 * size > total and (name in holders or not landmark)}
    if any(not linked and all(own & wrappers for own in marks) for _, _, linked, marks, _ in blocks):
        return wrappers
    return {name for _, _, _, marks, _ in blocks for own in marks for name in own}


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str, int, bool, tuple[int, ...]]]:
    """Blocks of text in page order: tag path, text, links if they hold most of it, whether outside the article,
    and the numbers of the elements on the path.

    Paths leave out inline elements. Unclosed paragraphs, list items and
    cells end where the next begins; an end tag closes everything up to its
    start tag and is ignored without one. A name such as "sidebar" sets an
    element aside unless it turns out to hold most of the page's text, or names
    what a part of an article with mostly whole sentences is about. What a
    silent element holds is not read as tags, since a script may compare with "<".
    """
    stack: list[tuple[str, frozenset[str] | None, int]] = []
    topics: dict[int, int] = {}
    blocks, parts, linked, total, links = [], [], 0, 0, 0
    holders, landmark, position, in_link, opened = set(), False, 0, False, 0

    def close_block():
        nonlocal parts, linked, total, links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            path = [(tag, number) for tag, _, number in stack if tag not in INLINE]
            mostly_linked = max(links, 1) if 2 * linked > total else 0
            marks = [(own, number) for _, own, number in stack if own is not None]
            blocks.append((tuple(tag for tag, _ in path), text, mostly_linked, marks, tuple(number for _, number in path)))
            for number in topics.keys() & {number for _, number in marks}:
                topics[number] += len(text) if not mostly_linked and PUNCTUATION.search(text) else -len(text)
        parts, linked, total, links = [], 0, 0, 0

    while match := TOKENS.match(html, position):
        position = match.end()
        ending, tag, attributes, text = match.groups()
        if text is not None:
            parts.append(text)
            size = len(text.strip())
            total += size
            linked += size * (in_link and any(tag == "a" for tag, *_ in stack))
        elif tag is not None:
            tag = tag.lower()
            if tag not in INLINE:
                close_block()
            elif tag == "a":
                in_link = not ending and "href" in attributes.lower()
                links += in_link
            if ending:
                if any(tag == open_tag for open_tag, *_ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag in SILENT:
                if not (tag in SELF_CLOSING and attributes.endswith("/")):
                    end = SILENT_ENDS[tag].search(html, position)
                    position = end.end() if end else len(html)
            elif tag not in VOID and len(stack) < DEEPEST:
                while stack and (stack[-1][0] in CLOSES.get(tag, ()) or tag in CLOSES and stack[-1][0] in INLINE):
                    stack.pop()
                around = [open_tag for open_tag, *_ in stack]
                own, opened = _surrounds(tag, attributes, around), opened + 1
                if own and ("article" in around or "main" in around):
                    holders.update(name for name in own if not REMARKS.search(name))
                    if _about_its_text(own) and tag not in ASIDE:
                        topics[opened] = 0
                if tag in LANDMARKS:
                    marks = [names for _, names, _ in stack if names is not None]
                    landmark = landmark or not marks
                    holders.update(name for names in marks for name in names if tag != "article" or not REMARKS.search(name))
                stack.append((tag, own, opened))
    close_block()
    blocks = [(path, text, links, [own for own, number in marks if topics.get(number, 0) <= 0], elements)
              for path, text, links, marks, elements in blocks]
    wrappers = _wrappers(blocks, holders, landmark)
    return [(path, text, links, not all(own & wrappers for own in marks), elements) for path, text, links, marks, elements in blocks]


def _menus(blocks: list[tuple]) -> list[bool]:
    """Whether each block belongs to a run of links that are short and without punctuation on its tag path.

    Headings are no menu, nor is a list that a heading or a colon announces within an article, such as its sources.
    """
    menus, before = [], None
    for is_run, run in groupby(blocks, lambda block: block[2] > 0 and not HEADINGS & set(block[0])):
        run = list(run)
        announced = before and {"article", "main"} & set(run[0][0]) and (
            HEADINGS & set(before[0]) and "h1" not in before[0] or before[1].endswith((":", "：")))
        ratios = defaultdict(lambda: [0, 0, 0])
        for path, text, links, *_ in run if is_run and not announced else ():
            own = ratios[path]
            own[0] += links
            own[1] += len(text)
            own[2] += len(PUNCTUATION.findall(text))
        several = sum(links for links, _, _ in ratios.values()) > 1
        plain = {path for path, (links, size, marks) in ratios.items() if size < MENU_LINK * links and 2 * marks < links}
        menus += [several and block[0] in plain for block in run]
        before = run[-1]
    return menus


def main_text(html: str) -> str:
    """The article's blocks, joined by line breaks; empty for a page without text.

    Each tag path gets two ratios: characters of text per block, and marks of
    punctuation per block. Both are smoothed with the paths around them in the
    page and multiplied, so that paths with long, punctuated text stand out.
    The paths above the mean mark the article: all blocks in the element that
    holds them belong to it, headings and short lines included, but for menus
    and the parts that surround an article. Without an article or main element
    around them, paths with much text count as well, since a single long
    quotation can lift the mean above all other text, and the element is the
    one that holds most of their text.
    """
    blocks = text_blocks(html)
    menus = _menus(blocks)
    unlinked = any(not (linked or aside) for _, _, linked, aside, _ in blocks)
    sums: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for (path, text, linked, aside, _), menu in zip(blocks, menus):
        if not (aside or menu or linked and unlinked):
            own = sums[path]
            own[0] += len(text)
            own[1] += len(PUNCTUATION.findall(text))
            own[2] += 1
    if not sums:
        return ""
    order = list(sums)
    ratios = [(sums[path][0] / sums[path][2], (sums[path][1] + 1) / sums[path][2]) for path in order]

    def smooth(i: int, which: int) -> float:
        around = [ratios[j][which] for j in (i - 1, i, i, i + 1) if 0 <= j < len(ratios)]
        return sum(around) / len(around)

    fused = {path: smooth(i, 0) * smooth(i, 1) for i, path in enumerate(order)}
    mean = sum(fused.values()) / len(fused)
    content = [path for path in order if fused[path] >= mean]
    root = _article_element(content)
    if root is None:
        much = min(MUCH_TEXT, MUCH_SHARE * sum(size for size, _, _ in sums.values()))
        content = [path for path in order if fused[path] >= mean or sums[path][0] >= much]
        article = _article_blocks(blocks, [not (block[3] or menu) and block[0] in content for block, menu in zip(blocks, menus)])
    else:
        article = [block[0][:len(root)] == root for block in blocks]
    return "\n".join(text for (path, text, _, aside, _), menu, own in zip(blocks, menus, article)
                     if own and not aside and not (menu and path not in content))


def _article_element(paths: list[tuple[str, ...]]) -> tuple[str, ...] | None:
    """The article, or else the main element, that holds all the paths, if there is one."""
    for name in ("article", "main"):
        if all(name in path for path in paths):
            found = {path[:path.index(name) + 1] for path in paths}
            if len(found) == 1:
                return found.pop()
    return None


def _article_blocks(blocks: list[tuple], content: list[bool]) -> list[bool]:
    """Which blocks belong to the article of a page that does not mark it, given those on its tag paths.

    Goes down from the page to the element that holds most of that text, as
    long as what stands beside it is short and has no main heading. Headings,
    paragraphs, quotations and the like are the text of the element they stand in.
    """
    chosen = list(range(len(blocks)))
    for depth in range(DEEPEST):
        parts: dict[int, list[int]] = defaultdict(list)
        for i in chosen:
            path, numbers = blocks[i][0], blocks[i][4]
            parts[numbers[depth] if len(path) > depth and path[depth] not in TEXT_PARTS else 0].append(i)
        held = {number: sum(len(blocks[i][1]) for i in own if content[i]) for number, own in parts.items()}
        heads = {number: {tag for i in own if not blocks[i][3] for tag in HEADINGS & set(blocks[i][0][depth:])}
                 for number, own in parts.items()}
        largest = max(held, key=held.get)
        kept = [number for number, own in parts.items() if number == largest or held[number] >= BESIDE_SHARE * held[largest]
                or "h1" in heads[number] or heads[number] and not heads[largest] and own[0] < parts[largest][0]]
        chosen = sorted(i for number in kept for i in parts[number])
        if kept != [largest] or not largest:
            break
    own = set(chosen)
    return [i in own for i in range(len(blocks))]


def page_text(html: Column) -> Column:
    """``main_text`` of a column of whole pages; null counts as empty."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(raw.decode("utf8", "replace")) for raw in utf8(pages)], pa.string())
    return extract(html)
