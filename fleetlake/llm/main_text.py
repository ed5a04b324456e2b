"""The main text of web pages by scoring containers in the element tree.

Each block of text passes points for its length and commas to the container it
stands in and, in part, to the containers around that. A container's score is
discounted by the share of its text that is links. The best container and those
of its siblings that score well are kept; menus, page headers, footers, sidebars,
notices, adverts, forms and reader comments are left out wherever they stand. An
element that only its name marks as such stays if it holds the page's article or
most of its text, as a wrapper called "content-sidebar-wrap" does. So does a form
around nearly the whole text, as some site builders put around every page. Ids
made from a heading's own words, such as ``related-work``, mark nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from .texts import map_texts

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>?|<[!?][^>]*+>?""", re.S
)
#: Elements whose content is no text of the page.
SILENT = set("script style noscript template title textarea select iframe object svg math canvas audio video".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("html body main article section div td blockquote center".split())
BLOCKS = CONTAINERS | set(
    "p h1 h2 h3 h4 h5 h6 pre ul ol li dl dt dd table thead tbody tfoot tr caption figure figcaption header footer nav"
    " aside form fieldset address details summary dialog menu hgroup".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FLOW = {"p", "pre", "ul", "ol", "dl", "table", "figure", "blockquote"}
LEFT_OUT = {"nav", "footer", "aside", "menu", "dialog", "button", "fieldset"}
#: Words in an element's class, id or role that mark it as not part of the article.
SIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header"
    r"|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|promoted|related|replies|search|share|sharing"
    r"|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget|alert|contentinfo|complementary)(?=$|[\s_-]|s\b)",
    re.I,
)
#: Of these, the words for parts that may well have more text than a short article.
WORDY = re.compile(r"(?:^|[\s_-])(?:ad|advert|comment|consent|cookie|disqus|footer|gdpr|notice|promo|related|replies|sponsor|contentinfo)", re.I)
#: The header of an article, which holds its title.
TITLE_NAMES = re.compile(r"(?:article|content|entry|post|story)[_-]+header", re.I)
#: Words that go with those for side parts; an id with any further word is taken to speak of the article's subject.
COMPANIONS = set(
    "and area articles bar block box bottom by container content form here inner links list main now outer page posts"
    " section signup site stories the this to top up us wrap wrapper your".split()
)
#: The share of a page's text beyond which an element stays in spite of its name, and the same for wordy parts.
MOST, NEARLY_ALL = 0.5, 0.9
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: An opening tag ends an open element of these, unless one of the second set is open inside.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Characters that a block needs to pass points on, and the score of a sibling that is kept, as a share of the best.
LEAST_CHARS, SIBLING_SHARE = 25, 0.2
WHOLE_PAGE = {"main", "article"}


def slug(text: str) -> str:
    """Words in lower case, joined by hyphens, as ids are made from headings."""
    return "-".join(re.findall(r"\w+", text.lower().replace("_", " ")))


def speaks_of_subject(name: str) -> bool:
    """Whether an id has a word besides those for side parts and their companions."""
    return any(len(w) > 1 and w not in COMPANIONS and not SIDE_WORDS.search(w) for w in slug(name).split("-"))


class Page:
    """The element tree of a page: for each node its parent, tag and whether it is left out, and the blocks of text."""

    def __init__(self, source: str):
        self.parent, self.tag, self.out = [0], ["html"], [False]
        #: Elements with a side word in their name, and whether it is a wordy one.
        self.side: dict[int, bool] = {}
        #: Of these, the ones that only their id marks, by that id: a heading inside may show where it comes from.
        self._by_id: dict[str, int] = {}
        self.blocks: list[tuple[int, str, int]] = []
        self._open, self._count = [0], Counter()
        self._text: list[str] = []
        self._links = 0
        self._read(source)

    def _read(self, source: str) -> None:
        at, end = 0, len(source)
        while at < end:
            m = TAG.search(source, at)
            if not m:
                break
            self._add(source[at : m.start()])
            at, name = m.end(), (m[2] or "").lower()
            if not name:
                continue
            if m[1]:
                self._close(name)
            elif name in SILENT:
                close = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(source, at)
                at = close.end() if close else end
            elif name in VOID:
                self._text.append(" ") if name == "br" else None
                if name == "hr":
                    self._flush()
            else:
                self._start(name, m[3])
        self._add(source[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if text:
            self._text.append(text)
            if self._count["a"]:
                self._links += len(text.strip())

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        if text:
            node = self._open[-1]
            while self.tag[node] not in BLOCKS:
                node = self.parent[node]
            self.blocks.append((node, text, min(self._links, len(text))))
            if self._by_id and self.tag[node] in HEADINGS:
                named = self._by_id.pop(slug(text), None)
                if named in self._open:
                    del self.side[named]
        self._text, self._links = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body") and self._count[name]:
            return
        if name in BLOCKS:
            self._flush()
            if self._count["p"]:
                self._end_open({"p"}, BLOCKS - {"p"})
        if name in ENDED_BY:
            self._end_open(*ENDED_BY[name])
        inside = self._open[-1]
        out = self.out[inside] or name in LEFT_OUT
        if name == "header":
            out = out or not any(self._count[x] for x in WHOLE_PAGE)
        if name == "form":
            self.side[len(self.tag)] = True
        if not out and attributes and name not in ("html", "body"):
            self._judge_names(name, attributes)
            out = name not in WHOLE_PAGE and bool(HIDDEN.search(attributes))
        self.parent.append(inside)
        self.tag.append(name)
        self.out.append(out)
        self._open.append(len(self.tag) - 1)
        self._count[name] += 1

    def _judge_names(self, name: str, attributes: str) -> None:
        """Notes the next element as a side part if its class, role or id says so."""
        node, named, own_id = len(self.tag), "", ""
        for kind, a, b, c in NAMES.findall(attributes):
            if kind.lower() == "id":
                own_id = a or b or c
            else:
                named += " " + (a or b or c)
        in_article = any(self._count[x] for x in WHOLE_PAGE)
        if name in HEADINGS:
            # A title called "header" is one; a heading of the comments isn't the article's.
            if WORDY.search(named) or WORDY.search(own_id) and not speaks_of_subject(own_id):
                self.side[node] = True
            return
        own_header = re.compile("header", re.I) if name == "header" else TITLE_NAMES
        named, plain_id = own_header.sub("", named), own_header.sub("", own_id)
        wordy = self.side.get(node, False) or bool(WORDY.search(f"{named} {plain_id}"))
        if SIDE_WORDS.search(named):
            self.side[node] = wordy
        elif SIDE_WORDS.search(plain_id):
            subject = speaks_of_subject(own_id)
            if not (subject and in_article and name == "section"):
                self.side[node] = wordy
                if subject and name in CONTAINERS:
                    self._by_id[slug(own_id)] = node

    def _end_open(self, names: set[str], limits: set[str]) -> None:
        for node in reversed(self._open):
            if self.tag[node] in names:
                self._close(self.tag[node])
                return
            if self.tag[node] in limits:
                return

    def _close(self, name: str) -> None:
        if name in BLOCKS:
            self._flush()
        while self._count[name]:
            tag = self.tag[self._open.pop()]
            self._count[tag] -= 1
            if tag == name:
                return

    def _container(self, node: int) -> int:
        while node and self.tag[node] not in CONTAINERS:
            node = self.parent[node]
        return node

    def _within(self, nodes: set[int]) -> list[bool]:
        """For each node, whether it is left out, as one of ``nodes`` or inside one."""
        out = self.out[:]
        for node in range(1, len(out)):
            out[node] = out[node] or node in nodes or out[self.parent[node]]
        return out

    def _prose(self, out: list[bool]) -> list[int]:
        """For each node, the characters in it that are neither links, headings nor left out."""
        chars = [0] * len(self.tag)
        for node, text, linked in self.blocks:
            if not out[node] and self.tag[node] not in HEADINGS:
                chars[node] += len(text) - linked
        for node in range(len(chars) - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
        return chars

    def _left_out(self) -> list[bool]:
        """For each node, whether it is left out, once wrappers of the page's text are told from side parts."""
        side = {n for n in self.side if self.tag[n] not in WHOLE_PAGE}
        if not side:
            return self.out
        out, prose = self._within(side), self._prose(self.out)
        # An article named as a comment or advert isn't the page's.
        named = [n for n, t in enumerate(self.tag) if prose[n] and (t == "main" or t == "article" and n not in self.side)]
        named = [n for n in named if self.tag[n] == "main"] or named
        if named and all(out[n] for n in named):
            node = max(named, key=prose.__getitem__)
            if self.tag[node] == "main" or prose[node] > self._prose(out)[0]:
                while node:
                    side.discard(node)
                    node = self.parent[node]
        side -= {n for n in side if self.side[n] and prose[n] > NEARLY_ALL * prose[0]}
        prose = self._prose(self._within({n for n in side if self.side[n]}))
        return self._within({n for n in side if self.side[n] or prose[n] <= MOST * prose[0]})

    def main_text(self) -> str:
        """The kept blocks in page order, joined by an empty line."""
        out = self._left_out()
        blocks = [b for b in self.blocks if not out[b[0]]]
        score, chars, links = ([0.0] * len(self.tag) for _ in range(3))
        for node, text, linked in blocks:
            chars[node] += len(text)
            links[node] += linked
            if len(text) < LEAST_CHARS or self.tag[node] in HEADINGS:
                continue
            points, holder = 1 + text.count(",") + min(len(text) / 100, 3), self._container(node)
            for part in (1, 2, 3):
                score[holder] += points / part
                if not holder:
                    break
                holder = self._container(self.parent[holder])
        for node in range(len(self.tag) - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
            links[self.parent[node]] += links[node]
        score = [s * (1 - k / max(1, n)) for s, n, k in zip(score, chars, links)]
        best = max(range(len(score)), key=score.__getitem__)
        if not score[best]:
            # Nothing but short blocks: the page's article if it names one.
            best = next((i for i, t in enumerate(self.tag) if t in WHOLE_PAGE and chars[i] > links[i]), 0)
        around = best
        while around:
            if self.tag[around] in WHOLE_PAGE:
                best = around
            around = self.parent[around]
        kept = [False] * len(self.tag)
        kept[best] = True
        for node in range(1, len(self.tag)):
            if kept[self.parent[node]]:
                kept[node] = True
            elif node != best and self.parent[node] == self.parent[best]:
                good = score[node] > SIBLING_SHARE * score[best]
                kept[node] = good or self.tag[node] in HEADINGS or self._is_prose(node, chars, links)
        return "\n\n".join(text for node, text, _ in blocks if kept[node])

    def _is_prose(self, node: int, chars: list[float], links: list[float]) -> bool:
        """Text or a list beside the best container belongs to it, unless it is mostly links."""
        return self.tag[node] in FLOW and 2 * links[node] < chars[node]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col, text, n_chars``: the main text of each whole page, and its length in code points.

    A null or empty page, and one without main text, gives the empty text.
    """

    def make() -> Callable:
        def run(sources: list) -> list:
            texts = [Page((s or b"").decode("utf-8", "replace")).main_text() for s in sources]
            return [texts, [len(t) for t in texts]]

        return run

    return map_texts(pages, id_col, html_col, {"text": "string", "n_chars": "long"}, make)
