"""The main text of web pages, found by tag-path ratios.

A page's text blocks are gathered by their tag path, the block elements from
the root down to the text.  Paths that hold an article carry long, punctuated
text; menus and link lists carry many short scraps.  Each path's characters
and punctuation per block are fused into one ratio, smoothed over the order of
the page, and paths above a threshold are the content.  What stands in the
same container as content, such as headings and lists, belongs to it, and so do
a lead, a caption or a signature in containers of their own beside it, unless
they are links.

Elements that are never part of an article, such as menus and footers, are left
out beforehand.  Words in a class, id or role are weaker evidence, since layouts
also name an article's own container after what stands beside it or is missing:
they lower a path's ratio, and only elements named otherwise than the best path's
are left out.  So do forms and headers, which some layouts wrap around the whole
page or leave open.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, an element whose content isn't markup, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)""", re.S | re.I)

NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br img input".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that are never part of an article.
OUTSIDE = frozenset("head nav footer aside button select menu dialog".split())

#: Elements that speak against it, as names do; a header inside an article doesn't.
DOUBTFUL = frozenset("header form fieldset".split())

#: Words in an element's class, id or role that speak against its being part of the article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())

#: Elements that a new one of the same kind ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
#: Elements inside which an open one of those is another list's or table's.
SCOPE = frozenset("ul ol dl table body article section div main blockquote".split())

#: The level of a short sentence: 50 characters with one mark.
SENTENCE = 100

PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


#: A block's tag path, its text and whether that is mostly links.
Block = tuple[tuple[str, ...], str, bool]


def text_blocks(html: str) -> list[Block]:
    """Each block with text, in page order, without elements outside any article."""
    blocks: list[Block] = []
    open_: list[tuple[str, str, bool]] = []  # name, step in the path, whether outside the article
    parts: list[str] = []
    links: list[int] = []  # where in the parts links begin and end, in turn

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text and not (open_ and open_[-1][2]):
            ends = [*links, len(parts)] if len(links) % 2 else links
            linked = sum(len("".join(parts[a:b]).strip()) for a, b in zip(ends[::2], ends[1::2], strict=True))
            blocks.append((tuple(step for _, step, _ in open_), text, 2 * linked > len(text)))
        parts.clear()
        links.clear()

    at = 0
    for tag in MARKUP.finditer(html):
        parts.append(html[at:tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a" and bool(tag[2]) == len(links) % 2:
                links.append(len(parts))
            continue
        end_block()
        if tag[2]:
            place = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if place is not None:
                del open_[place:]
            continue
        if open_ and open_[-1][0] == "p":
            open_.pop()  # a paragraph ends where the next block begins
        for i in range(len(open_) - 1, -1, -1):
            if open_[i][0] in ENDED_BY.get(name, ()):
                del open_[i:]
                break
            if open_[i][0] in SCOPE:
                break
        if name in VOID:
            continue
        words = " ".join("".join(found) for found in NAMES.findall(tag[4])).lower() if tag[4] else ""
        outside = (bool(open_) and open_[-1][2]) or name in OUTSIDE
        open_.append((name, f"{name}.{words}" if words else name, outside))
    parts.append(html[at:])
    end_block()
    return blocks


def outside_names(path: tuple[str, ...]) -> list[set[str]]:
    """The ``OUTSIDE_WORDS`` in each element's name, for the elements of the path that have any.

    A word that is only part of a name, as in ``no-comments``, begins with a
    hyphen.  ``DOUBTFUL`` elements add their tag, as in ``<form>``.
    """
    found, in_article = [], False
    for tag, _, names in (step.partition(".") for step in path):
        in_article |= tag == "article"
        words = {f"<{tag}>"} if tag in DOUBTFUL and not (in_article and tag == "header") else set()
        if names and tag not in ("html", "body"):
            words |= {name if name in OUTSIDE_WORDS else f"-{word}" for name in names.split()
                      for word in OUTSIDE_WORDS.intersection(re.split(r"[^a-z]+", name))}
        found.append(words)
    return [words for words in found if words]


def path_levels(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Each path's ratio, squared, smoothed over the order of the page."""
    on_path = defaultdict(list)
    for i, (path, _, _) in enumerate(blocks):
        on_path[path].append(i)
    ratio = np.zeros(len(blocks))
    for places in on_path.values():
        chars = sum(len(blocks[i][1]) for i in places) / len(places)
        marks = sum(len(PUNCTUATION.findall(blocks[i][1])) for i in places) / len(places)
        ratio[places] = np.sqrt(chars * (1 + marks))
    around = np.pad(ratio, 1, mode="edge")
    smooth = (around[:-2] + 2 * around[1:-1] + around[2:]) / 4
    return {path: smooth[places].mean() * ratio[places[0]] for path, places in on_path.items()}


def content_blocks(blocks: list[Block], least_share: float = 0.25) -> list[str]:
    """Texts of the blocks on content paths.

    A path is content if its smoothed ratio reaches ``least_share`` of the
    page's best one.  For the choice of the best, each element named as no
    part of an article lowers a path's ratio to ``least_share`` of it.  Should
    such a path be the best, sentences outside elements so named are content
    too: long comments don't displace a short article.
    """
    if not blocks:
        return []
    names = {path: outside_names(path) for path, _, _ in blocks}
    usual: set[str] = set()
    if any(names.values()):
        level = path_levels(blocks)
        best = max(level, key=lambda path: level[path] * least_share ** (2 * len(names[path])))
        usual = set().union(*names[best])
        usual |= {f"-{word}" for word in usual}
        blocks = [block for block in blocks if usual.issuperset(set().union(*names[block[0]]))]
    level = path_levels(blocks)
    least = least_share ** 2 * max(level.values())
    content = {path for path, reached in level.items() if path[-1:] and path[-1] not in HEADINGS and (
        reached >= least or (usual and not names[path] and reached >= SENTENCE))}
    content = content or set(level)
    # The body too, if content lies directly in it: menus, footers and adverts are gone by now.
    containers = {path[:-1] for path in content}
    # What surrounds a container, short of the body, holds what belongs to it.
    around = {path[:-1] for path in containers if path[:-1] and path[-2] not in ("html", "body")}
    return [text for path, text, linked in blocks
            if path in content or any(path[:n] in containers for n in range(len(path) + 1))
            or (not linked and any(path[:n] in around for n in range(len(path) + 1)))
            or (path[-1:] and path[-1] in HEADINGS and any(path[:-1] == c[:-1] for c in content))]


def extract_text(html: str) -> str:
    return "\n".join(content_blocks(text_blocks(html)))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every row's page.

    Returns ``id_col``, ``url_col``, ``text`` (blocks in page order, one per
    line, white space inside a block as one space, character references
    decoded) and ``n_chars``.  Null or empty pages and pages without content
    have an empty text.  Other columns are not read; repeated rows are
    extracted each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_col, url_col, "text", "n_chars"])

    rows = pages.select(F.col(id_col), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
    id_type = pages.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, `{url_col}` string, text string, n_chars long")
