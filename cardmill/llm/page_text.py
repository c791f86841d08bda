"""Main text of web pages by two passes of block rules.

A page is cut into blocks, the text between two block-level tags. The first pass looks
at each block alone: its stop-word density, length and link density, and the part of
the page it lies in. Short blocks that say little stay undecided. In the second pass
they take the label of the nearest decided neighbour. Blocks inside and outside of articles
are labelled apart, as a page's text may stand beside articles that only announce others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cardmill.llm.arrow import with_fields
from cardmill.llm.words import slices

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i if in is it its not of on or our she so
    that the their there they this to was we were what when which who will with you
    aber als am auch auf aus bei bis das dass dem den der des die ein eine einen einer er es für hat ich im
    ist mit nach nicht noch nur oder sich sie sind so um und uns von vor war wie wir wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par
    pas plus pour qu que qui sa se ses son sont sur un une vous
    al como con del el ella era esta este fue ha hay las lo los me mi muy no nos para pero por se si sin
    sobre su sus también te tiene todo un una y ya yo""".split()
)
#: Elements that end a block where they start and where they end.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead title tr ul""".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text; ``header`` and ``footer`` may do so inside an article.
ASIDE = frozenset("aside button canvas datalist dialog footer head header iframe menu nav noscript object select svg template title".split())
#: Words in class, id and role names that mark such parts.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|replies|respond|share|sharing|sidebar|sponsor\w*"
    r"|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that do so only alone or beside words for a part's form: "related posts", but not "related work".
LOOSE_NAMES = re.compile(
    r"[\s_-]*(?:(?:related|social)(?:$|[\s_-]+)|(?:area|articles?|bar|block|box|buttons?|clearfix|col|container|content|follow|icons?|inner|items?|links?|list|media"
    r"|more|news|pages?|panel|posts?|row|section|stories|topics|widgets?|wrap|wrapper)(?:$|[\s_-]+))+",
    re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|\b(hidden)\b(?!\s*=\s*["']?until)""", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
#: A comment, an element whose content is no markup, a tag, or text. Unfinished ones reach to the end.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|(?P<text>[^<]++|<)""",
    re.IGNORECASE | re.DOTALL,
)


class Rules(NamedTuple):
    """Limits of the first pass."""

    short: int = 70  #: characters under which a block says little
    long: int = 140  #: characters from which a block is running text in any language
    link_density: float = 0.4  #: share of linked characters from which a block is a menu
    stop_words: float = 0.2  #: share of stop words from which a shorter block is running text
    menu: int = 3  #: list items in a row, all of them links, from which they are a menu


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    aside: bool
    article: bool
    form: bool
    item: bool  # in a list


class Open(NamedTuple):
    """An element that has begun: what holds for the text in it."""

    tag: str
    aside: bool
    article: bool
    link: bool
    form: bool
    item: bool


def set_apart(name: str, value: str) -> bool:
    """Whether an attribute marks a part as no main text."""
    if name.lower() == "style":
        return bool(HIDDEN.search(value))
    return bool(ASIDE_NAMES.search(value) or re.search("related|social", value, re.IGNORECASE) and LOOSE_NAMES.fullmatch(value))


def blocks(html: str) -> list[Block]:
    """Blocks with text, in page order."""
    out: list[Block] = []
    stack = [Open("", False, False, False, False, False)]
    # how often each element is open, and where block-level ones stand, so that no tag searches the whole stack
    opened: Counter[str] = Counter()
    levels: list[int] = []
    parts: list[tuple[str, bool]] = []
    where = stack[0]

    def finish() -> None:
        if parts:
            text = " ".join(unescape("".join(p for p, _ in parts)).split())
            if text:
                out.append(Block(text, sum(len(p) for p, link in parts if link), where.aside, where.article, where.form, where.item))
            parts.clear()

    def close(tags: set[str]) -> None:
        """Leave the innermost open element with one of these names, and all inside it."""
        while True:
            tag = stack.pop().tag
            opened[tag] -= 1
            if tag in BLOCKS:
                levels.pop()
            if tag in tags:
                return

    for token in TOKEN.finditer(html):
        if token["text"]:
            if not parts:
                where = stack[-1]
            parts.append((token["text"], stack[-1].link))
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            parts.append((" ", False)) if parts else None
            continue
        if tag in BLOCKS:
            finish()
        if token["end"]:
            if opened[tag]:
                close({tag})
            continue
        if tag in BLOCKS and levels:  # a paragraph ends where another block starts, and so do items and cells at the next one
            closes = {"p", tag} if tag in ("li", "dt", "dd", "tr", "td", "th") else {"p"}
            if stack[levels[-1]].tag in closes:
                close(closes)
        if tag in VOID:
            continue
        above, names = stack[-1], ATTRIBUTE.findall(token["rest"]) if token["rest"] else ()
        named = tag not in ("html", "body") and any(n[4] or set_apart(n[0], n[1] or n[2] or n[3]) for n in names)
        aside = named or tag in ASIDE and not (above.article and tag == "header") or above.aside and tag != "main"
        main = tag in ("article", "main") and not aside
        opened[tag] += 1
        if tag in BLOCKS:
            levels.append(len(stack))
        stack.append(Open(tag, aside, above.article or main, above.link or tag == "a", tag == "form" or above.form and not main, tag == "li" or above.item and tag not in BLOCKS))
    finish()
    return out


def judge(block: Block, rules: Rules) -> bool | None:
    """First pass: whether the block is main text; None if it does not tell."""
    if block.aside:
        return False
    if block.linked >= rules.link_density * len(block.text) and not (block.article and len(block.text) >= rules.short):
        return None if block.article else False
    if block.article or len(block.text) >= rules.long:
        return True
    if len(block.text) < rules.short:
        return None
    words = [w.strip(".,;:!?\"'()«»") for w in block.text.lower().split()]
    return sum(w in STOP_WORDS for w in words) >= rules.stop_words * len(words) or None


def main_text(html: str, rules: Rules = Rules()) -> str:
    """Main text of a page, its blocks joined by line ends. Forms hold some only if
    nothing else does and they hold running text, as on pages wrapped in one form."""
    found = blocks(html)
    text = chosen([b for b in found if not b.form], rules)
    return text if text or not any(b.form and judge(b, rules) for b in found) else chosen(found, rules)


def menus(found: list[Block], rules: Rules) -> set[int]:
    """Places of list items in a row that are nothing but links."""
    out: set[int] = set()
    for menu, run in groupby(range(len(found)), lambda i: found[i].item and found[i].linked >= 0.9 * len(found[i].text)):
        places = list(run)
        if menu and len(places) >= rules.menu:
            out.update(places)
    return out


def chosen(found: list[Block], rules: Rules) -> str:
    """Both passes over the blocks, and the text of those that are main text."""
    links = menus(found, rules)
    labels = [False if i in links else judge(b, rules) for i, b in enumerate(found)]
    outside = [i for i, b in enumerate(found) if not b.article]
    if not any(labels[i] for i in outside):  # short blocks are the text if they hold more than the articles
        unsaid = [i for i in outside if labels[i] is None]
        most = sum(len(found[i].text) for i in unsaid) > sum(len(b.text) for b, label in zip(found, labels, strict=True) if b.article and label)
        for i in unsaid:
            labels[i] = most
    nearest: list[tuple[int, bool]] = [(len(found), False)] * len(found)
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last: dict[bool, tuple[int, bool]] = {}
        for i in order:
            at, label = last.get(found[i].article, (None, False))
            if labels[i] is not None:
                last[found[i].article] = i, bool(labels[i])
            elif at is not None and (abs(i - at), not label) < (nearest[i][0], not nearest[i][1]):
                nearest[i] = (abs(i - at), label)
    return "\n".join(b.text for b, label, (_, near) in zip(found, labels, nearest, strict=True) if (near if label is None else label))


def extract(df: DataFrame, html: str = "html", text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Add the main text of each whole page and its length in characters, ``n_chars``.

    Null and empty pages, and pages without main text, give an empty text. White space
    inside a block becomes one space; blocks are joined by a line end; character references
    are decoded. A neighbour of main text wins a tie. Columns named like the new ones are
    replaced; all other columns and all rows stay. No shuffle takes place.
    """
    schema, kept = with_fields(df, **{text: "string", "n_chars": "long"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html):
                texts = [main_text(h or "", rules) for h in part.column(html).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*kept, text, "n_chars"])

    return df.mapInArrow(run, schema)
