"""Main text of web pages by two-pass block rules.

First pass: each block of a page is content or boilerplate by its share of stop
words, its length and its share of linked text (by the last two only, if the page is
in a language without a list of stop words); containers that say what they
hold (a menu, an advert, an article) decide for the blocks inside them. Short
blocks that none of this settles stay open. Second pass: an open block takes the
label of the nearest decided block, content if two are equally near.

On a page with articles, text elsewhere is a notice or the like, unless there is more of
it than in the articles. Without them, a short block between two blocks of content is
open even if it looks like boilerplate (a line of names, a sentence full of links), but
not if all of it is a link.

An article in a container that only its class or id marks as boilerplate is content
all the same, unless the page has an article elsewhere: the container is then a
wrapper of the whole page, not a list of teasers or comments.

A null page or one without text gives an empty text. Every other column of the
input is left out of the result but ``page_id`` and ``url``.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from switchboard.sources.tables import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it not of on or that the this to was were which with you
als auf auch aus das dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von war zu
au aux avec ce ces dans de des du elle en est et il la le les mais ne par pas pour que qui sont sur un une
al como con de del el en es esta la las lo los más no para pero por que se son su un una y
""".split())

LONG = 140  # characters from which a block can be settled by its words alone
SHORT = 30
STOPS_HIGH, STOPS_LOW = 0.30, 0.15
STOPS_KNOWN = 0.20  # share in the unlinked text of a page from which its language has a list
LINKS_HIGH = 0.4

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|select|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside details dialog div footer form header main menu nav ol section table ul".split())
_BOILERPLATE = frozenset("aside dialog footer form menu nav".split())
_CONTENT = frozenset(["article", "main"])
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Words of a class, id or role that name what a container holds.
_NAMED = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|"
    r"masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])",
    re.I)
# Words that may stand beside these in a name inside an article. Others make it a name of the
# article's own subjects (related-work, share-price).
_HOLDER = re.compile(r"(?:area|articles?|bar|block|box|buttons?|container|content|form|icons?|inline|inner|items?|left|links?|list|panel|"
                     r"posts?|right|section|signup|slot|stories|top|bottom|unit|widget|wrap|wrapper|\d+|)", re.I)
# Words with which a name tells what is beside or missing (no-sidebar, with-comments).
_BESIDE = re.compile(r"(?<![a-z])(?:no|not|non|with|without|has|have|hide|hidden|layout|enabled|disabled)(?![a-z])", re.I)


def _named(attributes: str, whole: bool) -> bool:
    """Whether a class, id or role names boilerplate; whole: and nothing else."""
    names = [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    return any(_NAMED.search(name) and not _BESIDE.search(name)
               and (not whole or all(_NAMED.fullmatch(part) or _HOLDER.fullmatch(part) for part in re.split("[-_]+", name))) for name in names)


@dataclass
class Block:
    text: str
    linked: int  # characters of it inside links
    inside: bool | None  # what the container says: content, boilerplate or nothing
    reopened: bool  # content in a container whose name says boilerplate


def blocks(page: str) -> list[Block]:
    """Text blocks in page order, with references decoded and white space joined."""
    found: list[Block] = []
    text: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, bool | None, bool, bool]] = [("", None, False, False)]  # tag, inside, boilerplate by name only, reopened
    in_link, at = False, 0

    def close() -> None:
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            found.append(Block(whole, len(" ".join(html.unescape("".join(linked)).split())), open_tags[-1][1], open_tags[-1][3]))
        text.clear()
        linked.clear()

    def add(piece: str) -> None:
        text.append(piece)
        if in_link:
            linked.append(piece)

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag in ("br", "img"):
                add(" ")
            continue
        close()
        in_link = False
        if tag not in _CONTAINERS:
            continue
        if m[2]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
        elif not m[4].endswith("/"):
            _, says, by_name, reopened = open_tags[-1]
            named = _named(m[4], says is True)
            if tag in _CONTENT and not named:
                reopened |= by_name
                says, by_name = says is not False or by_name, False
            elif tag in _BOILERPLATE or tag == "header" and says is not True:
                says, by_name = False, False
            elif named:
                says, by_name = False, says is not False or by_name
            open_tags.append((tag, says, by_name, reopened))
    if at < len(page):
        add(page[at:])
    close()
    if any(b.inside and not b.reopened for b in found):
        for b in found:
            b.inside = b.inside if not b.reopened else False
    return found


def _stops(text: str) -> tuple[int, int]:
    """Stop words and words of a text."""
    tokens = text.lower().split()
    return sum(t.strip(".,;:!?\"'()") in STOP_WORDS for t in tokens), len(tokens)


def _size(text: str) -> int:
    """Characters, those of scripts that write a syllable or word in one (from U+2E80) as three."""
    return len(text) if text.isascii() else len(text) + 2 * sum(c >= "\u2e80" for c in text)


def _first_pass(block: Block, known: bool) -> bool | None:
    """known: the page's language has a list of stop words."""
    if block.inside is not None:
        return block.inside
    if block.linked > LINKS_HIGH * len(block.text):
        return False
    size = _size(block.text)
    if size < SHORT:
        return None
    if not known:
        return True if size >= LONG else None
    found, tokens = _stops(block.text)
    stops = found / tokens
    if size >= LONG:
        return True if stops >= STOPS_HIGH else None if stops >= STOPS_LOW else False
    return None if stops >= STOPS_LOW else False


def _known(every: list[Block]) -> bool:
    """Whether stop words are frequent in the running text of a page."""
    counts = [_stops(b.text) for b in every if b.linked <= LINKS_HIGH * len(b.text) and _size(b.text) >= SHORT]
    return sum(found for found, _ in counts) >= STOPS_KNOWN * sum(tokens for _, tokens in counts)


def main_text(page: str | None) -> str:
    """Content blocks of one page, joined by line feeds."""
    every = blocks(page or "")
    known = any(b.inside is None for b in every) and _known(every)
    first = [_first_pass(b, known) for b in every]
    beside = [i for i, b in enumerate(every) if b.inside is None and first[i] is not False]
    if sum(len(b.text) for b in every if b.inside) > sum(len(every[i].text) for i in beside):
        for i in beside:
            first[i] = False
    between = [i for i in range(1, len(every) - 1) if first[i - 1] and first[i + 1] and first[i] is False and every[i].inside is None
               and not any(every[k].inside for k in (i - 1, i + 1)) and _size(every[i].text) < LONG and every[i].linked < len(every[i].text) - 1]
    for i in between:
        first[i] = None
    before, after = [(len(every) + 1, False)] * len(every), [(len(every) + 1, False)] * len(every)
    for order, nearest in ((range(len(every)), before), (range(len(every) - 1, -1, -1), after)):
        distance, label = len(every) + 1, False
        for i in order:
            distance, label = (0, first[i]) if first[i] is not None else (distance + 1, label)
            nearest[i] = (distance, label)
    keep = [b if b[0] < a[0] else a if a[0] < b[0] else (a[0], a[1] or b[1]) for b, a in zip(before, after)]
    return "\n".join(block.text for block, (_, content) in zip(every, keep) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html") \
        .mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
