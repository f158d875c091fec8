"""The main text of web pages, found by scoring the elements that hold it.

Every block of text gives its container points for its length and commas; the
container's own container gets half of them, and those further out less.  An
element's points are discounted by the share of its text that is links.  The
element with the most points holds the article, along with its siblings that
are much like it, are headings, or are plain paragraphs.  Where that element lies in an
``<article>``, the ``<article>`` is the whole text.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
comments are recognised by tag, role and class, or as lists of links alone, and give
neither points nor text.  A header inside the article keeps its headings.

White space in a block becomes one space and ``<br>`` counts as white space.
Markup errors are read much as browsers do: paragraphs and list items close by
themselves, and a tag cut off by the end of the page is none.  A NULL, empty or
textless page has an empty text.  Each row is judged alone, so repeated rows give
repeated results.
"""

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import text_function

#: Elements that never hold article text.
SKIPPED = frozenset("title script style noscript template svg canvas iframe object video audio map button select "
                    "textarea dialog menu nav footer aside".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text counts for their container.
PARAGRAPHS = HEADINGS | frozenset("p li dt dd pre td th caption figcaption summary address".split())
#: Elements that stand beside a container as a part of the same text.
PROSE = HEADINGS | frozenset("p pre blockquote ul ol dl table figure".split())
BLOCKS = SKIPPED | PARAGRAPHS | PROSE | frozenset(
    "html body main article section header div form fieldset center details tbody thead tfoot tr".split())
#: A start tag that closes an open element, unless a container of the second set lies between.
LISTS = frozenset("ul ol dl table".split())
CLOSED_BY = {"li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, LISTS), "dd": ({"dt", "dd"}, LISTS),
             "td": ({"td", "th"}, LISTS), "th": ({"td", "th"}, LISTS), "tr": ({"tr"}, LISTS)}
NOT_IN_PARAGRAPHS = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "title", "script", "style",
                              "noscript", "template", "svg", "canvas", "iframe", "object", "video", "audio", "map",
                              "button", "select", "textarea"}

#: A comment, a tag, or a declaration.  What the page's end cuts off reaches to the end.
MARKUP = re.compile(r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
     (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""", re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>"']++)))?+""")
#: Elements whose contents are no markup, with the end of each.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
       for tag in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}

SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu "
                          "menubar toolbar".split())
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
COMMENTS = re.compile(r"(?<![a-z])(comment\w*|disqus\w*|repl(y|ies)|respond|discussion)(?![a-z])")
HEADER = re.compile(r"(?<![a-z])(header|masthead|topbar)(?![a-z])")
#: Class and id names of what surrounds an article.  Wrappers of a whole page bear them too, but hold its article.
SURROUNDINGS = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|advertising|adsense|sponsor(ed|s)?|promos?|promotions?|banners?|"
    r"sidebars?|menus?|nav|navbar|navigation|breadcrumbs?|footer|cookies?|consent|gdpr|notices?|popups?|modal|"
    r"overlay|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|"
    r"recommendations|pagination|pager|toolbar|widgets?|search|skip|copyright|disclaimer|paywall)(?![a-z])")
#: Names that say what a page has or lacks, not what the element is.
ABOUT_PAGE = re.compile(r"(has|no|not|with|without|is)[-_]")
CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
COMMA = re.compile("[,،、，]")

#: Share of the page's points above which a form is a wrapper of the whole page.
WRAPPER_SHARE = 0.5
#: Share of the best container's points that makes a sibling a part of the text.
SIBLING_SHARE = 0.2
MENU_LINKS = 3
MENU_SHARE = 0.8
NEVER_MENUS = HEADINGS | {"p", "li", "html", "body", "main", "article"}


class _Page:
    """The elements of a page in order of their start, and its blocks of text with their elements."""

    def __init__(self, html: str):
        self.tag, self.parent, self.names = ["html"], [0], [""]
        #: "skip", "comments", "surroundings", "header", "form" or None for each element.
        self.kind: list[str | None] = [None]
        #: For each block: its element, text, linked characters and number of links.
        self.blocks: list[tuple[int, str, int, int]] = []
        self.open, self.n_open = [0], Counter()
        self.text, self.linked, self.links, self.link_owner = [], 0, 0, None
        at = 0
        while found := MARKUP.search(html, at):
            self.add_text(html[at:found.start()])
            at = found.end()
            if tag := (found["tag"] or "").lower():
                (self.end if found["end"] else self.start)(tag, found["attributes"])
                if tag in RAW and not found["end"]:
                    at = RAW[tag].search(html, at).start()
        self.add_text(html[at:])
        self.end_block()

    def add_text(self, text: str):
        if text:
            self.text.append(unescape(text))
            if self.link_owner is not None:
                self.linked += len(self.text[-1])

    def end_block(self):
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.open[-1], text, min(self.linked, len(text)), self.links))
        self.text, self.linked, self.links = [], 0, 0

    def close_from(self, depth: int):
        self.end_block()
        closed = self.open[depth:]
        if self.link_owner in closed:
            self.link_owner = None
        self.n_open.subtract(self.tag[i] for i in closed)
        del self.open[depth:]

    def close_tags(self, tags: set[str], within: frozenset[str] = frozenset()):
        """Closes the innermost open element of these tags, if none of ``within`` lies inside it."""
        if any(self.n_open[tag] for tag in tags):
            for depth in range(len(self.open) - 1, 0, -1):
                tag = self.tag[self.open[depth]]
                if tag in tags:
                    self.close_from(depth)
                if tag in tags or tag in within:
                    break

    def start(self, tag: str, attributes: str):
        if tag == "a":
            self.link_owner, self.links = self.open[-1], self.links + 1
        elif tag == "br":
            self.text.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in BLOCKS:
            if tag in NOT_IN_PARAGRAPHS and self.tag[self.open[-1]] == "p":
                self.close_from(len(self.open) - 1)
            if tag in CLOSED_BY:
                self.close_tags(*CLOSED_BY[tag])
            self.end_block()
            values = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
            self.parent.append(self.open[-1])
            self.open.append(len(self.tag))
            self.n_open[tag] += 1
            self.tag.append(tag)
            self.names.append(values.get("class", ""))
            self.kind.append(_kind(tag, values))

    def end(self, tag: str, _attributes: str):
        if tag == "a":
            self.link_owner = None
        elif tag in BLOCKS:
            self.close_tags({tag})


def _kind(tag: str, attributes: dict) -> str | None:
    """What an element is by its tag, role and names, if not a part of an article."""
    if (tag in SKIPPED or attributes.get("role") in SKIPPED_ROLES or "hidden" in attributes
            or attributes.get("aria-hidden") == "true" or HIDDEN.search(attributes.get("style", ""))):
        return "skip"
    if tag == "header":
        return "header"
    if tag == "form":
        return "form"
    if tag in ("html", "body", "main"):
        return None
    names = [CAPITAL.sub("-", name).lower() for key in ("class", "id") for name in attributes.get(key, "").split()]
    names = " ".join(name for name in names if not ABOUT_PAGE.match(name))
    return ("comments" if COMMENTS.search(names) else "header" if HEADER.search(names)
            else "surroundings" if SURROUNDINGS.search(names) else None)


def _points(text: str) -> float:
    return (len(text) >= 25) + len(COMMA.findall(text)) + min(len(text) / 100, 3)


def _sums(page: _Page, dropped: list[bool]) -> tuple[list[int], list[int], list[int], list[float]]:
    """For each element: characters, linked characters, links and points of the text inside."""
    size = len(page.tag)
    length, linked, links, points = [0] * size, [0] * size, [0] * size, [0.0] * size
    for owner, text, in_links, n_links in page.blocks:
        if not dropped[owner]:
            length[owner] += len(text)
            linked[owner] += in_links
            links[owner] += n_links
            points[owner] += _points(text)
    for i in range(size - 1, 0, -1):
        for total in (length, linked, links, points):
            total[page.parent[i]] += total[i]
    return length, linked, links, points


def _without(page: _Page, unwanted: list[bool]) -> list[bool]:
    """Which elements are unwanted or lie in an unwanted one."""
    dropped = [unwanted[0]]
    for i in range(1, len(page.tag)):
        dropped.append(unwanted[i] or dropped[page.parent[i]])
    return dropped


def _dropped(page: _Page) -> list[bool]:
    """Which elements lie in something that isn't the article."""
    size = len(page.tag)
    holds_article = [tag in ("article", "main") and kind is None for tag, kind in zip(page.tag, page.kind)]
    holds_title = [tag == "h1" for tag in page.tag]
    for i in range(size - 1, 0, -1):
        holds_article[page.parent[i]] |= holds_article[i]
        # The title in a page's header is the site's.
        holds_title[page.parent[i]] |= holds_title[i] and page.kind[i] is None
    dropped = _without(page, [
        kind == "skip" or kind in ("comments", "header") and not article
        or kind == "surroundings" and not article and not title
        for kind, article, title in zip(page.kind, holds_article, holds_title)])
    points = _sums(page, dropped)[3]
    dropped = _without(page, [gone or kind == "form" and not article and of < WRAPPER_SHARE * points[0]
                              for gone, kind, article, of in zip(dropped, page.kind, holds_article, points)])
    length, linked, links, _ = _sums(page, dropped)
    return _without(page, [gone or tag not in NEVER_MENUS
                           and n >= MENU_LINKS and of_links >= MENU_SHARE * of
                           for gone, tag, n, of_links, of in zip(dropped, page.tag, links, linked, length)])


def _scores(page: _Page, dropped: list[bool]) -> list[float]:
    """Each element's points from the paragraphs in it, less the share of links."""
    scores = [0.0] * len(page.tag)
    for owner, text, _, _ in page.blocks:
        if dropped[owner]:
            continue
        at = page.parent[owner] if page.tag[owner] in PARAGRAPHS else owner
        points = _points(text)
        for share in (1, 1 / 2, 1 / 6, 1 / 9):
            scores[at] += points * share
            if not at:
                break
            at = page.parent[at]
    length, linked, _, _ = _sums(page, dropped)
    return [score * (1 - of_links / max(of, 1)) for score, of_links, of in zip(scores, linked, length)]


def _article(page: _Page, dropped: list[bool]) -> set[int]:
    """The elements that hold the article: the best container with its siblings."""
    scores = _scores(page, dropped)
    best = max(range(len(scores)), key=scores.__getitem__)
    around = best
    while around and page.tag[around] != "article":
        around = page.parent[around]
    if around:
        return {around}
    kept = {best}
    length, linked, _, _ = _sums(page, dropped)
    for i in range(1, len(page.tag)):
        if best and page.parent[i] == page.parent[best] and length[i]:
            alike = page.names[best] and page.names[i] == page.names[best]
            if (scores[i] >= SIBLING_SHARE * scores[best] or alike
                    or page.tag[i] in PROSE and linked[i] < length[i] / 2):
                kept.add(i)
    return kept


def main_text(html: str | None) -> str:
    """The article of one page, a line for each block."""
    page = _Page(html or "")
    dropped = _dropped(page)
    kept = _article(page, dropped)
    inside = [0 in kept]
    in_header = [False]
    for i in range(1, len(page.tag)):
        up = page.parent[i]
        inside.append(i in kept or inside[up])
        # Only a header within the article, or the headings in it, can be a part of it.
        in_header.append(inside[up] and page.tag[up] != "body" and page.kind[i] == "header" and not dropped[up]
                         or in_header[up] and page.kind[i] is None)
    return "\n".join(text for owner, text, _, _ in page.blocks if inside[owner] and (
        not dropped[owner] or in_header[owner] and page.tag[owner] in HEADINGS))


def _extractor():
    return lambda pages: [(main_text(html),) for html in pages]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page's ``html``."""
    text = text_function(_extractor, "text string")
    return (pages.select("page_id", "url", text(F.col("html")).alias("found"))
            .select("page_id", "url", "found.text"))
