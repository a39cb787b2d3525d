"""Lenient HTML parsing into a flat list of nodes in document order, each classified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag names, grouped by behaviour.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _name_set(
    "p pre blockquote address figure figcaption summary details hgroup"
)
LIST_TAGS = _name_set("ul ol dl table")
LIST_CHILD_TAGS = _name_set("li dt dd caption thead tbody tfoot tr th")
CONTAINER_TAGS = _name_set(
    "html body main article section div center td form fieldset header footer nav aside menu dialog"
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS | LIST_TAGS | LIST_CHILD_TAGS | CONTAINER_TAGS | _name_set("br hr")
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _name_set(
    "title script style noscript template iframe object svg canvas audio video select textarea button"
)
_BOILERPLATE_TAGS = _name_set("nav aside footer menu dialog")
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), LIST_TAGS | _name_set("menu")),
    "dt": (_name_set("dt dd"), LIST_TAGS),
    "dd": (_name_set("dt dd"), LIST_TAGS),
    "td": (_name_set("td th"), _name_set("tr table")),
    "th": (_name_set("td th"), _name_set("tr table")),
    "tr": (_name_set("tr"), _name_set("table")),
    "a": (_name_set("a"), BLOCK_TAGS),
}

# ARIA roles and class/id keywords that indicate boilerplate around the main content.
_BOILERPLATE_ROLES = _name_set(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu"
)
_BOILERPLATE_KEYWORDS = _name_set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer foot copyright"
    " sidebar aside widget related recommended share sharing social cookie cookies consent gdpr notice popup modal"
    " banner ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe signup login"
    " comment comments reply replies respond"
)
# Tokens after a qualifier describe a property of the element rather than its role, as in "has-sidebar".
_QUALIFIERS = _name_set("has with without no tag category")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Element categories; "furniture" means boilerplate. LIKELY_FURNITURE covers class/id keyword matches
# and forms, either of which may wrap a whole page.
ARTICLE = "article"
HEADER = "header"
FURNITURE = "furniture"
LIKELY_FURNITURE = "likely furniture"


@dataclass
class Node:
    """An element or a text node (empty ``tag``). Its descendants follow it, up to index ``end`` (exclusive)."""

    tag: str
    parent: int
    end: int
    text: str = ""
    classes: str = ""
    purpose: str | None = None
    is_link: bool = False


def parse_nodes(html: str) -> list[Node]:
    """Parse a page into its visible nodes, starting with the body.

    Missing and unmatched end tags are tolerated, and unterminated tags and comments are dropped, as in a browser.
    """
    parser = _NodeParser()
    # Browsers tolerate overlong character references and unknown marked sections, but HTMLParser rejects both.
    sanitized = _OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html).replace("<![", "<!-[")
    # The "<" flushes trailing text. Calling close() instead would rescan a truncated tag once per character.
    parser.feed(f"{sanitized}<")
    return parser.finished()


class _NodeParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._nodes = [Node("body", parent=0, end=1)]
        self._open = [0]
        self._open_tags = Counter()
        self._unseen_depth = 0

    def finished(self) -> list[Node]:
        while self._open:
            self._close_innermost()
        return self._nodes

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br" and not self._unseen_depth:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        attributes = {name: value or "" for name, value in attrs}
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        purpose = None if in_code else _classify_element(tag, attributes)
        is_link = tag == "a" and "href" in attributes
        self._add(tag, is_link, classes=attributes.get("class", ""), purpose=purpose)
        if tag not in _VOID_TAGS:
            self._open.append(len(self._nodes) - 1)
            self._open_tags[tag] += 1
            self._unseen_depth += tag in _IGNORED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._add("", text=data)

    def _add(self, tag: str, is_link: bool = False, **fields: str | None) -> None:
        parent = self._open[-1]
        is_link = is_link or self._nodes[parent].is_link
        self._nodes.append(
            Node(tag, parent, len(self._nodes) + 1, is_link=is_link, **fields)
        )

    def _close_implied(
        self, tags_to_close: frozenset[str], scope_tags: frozenset[str]
    ) -> None:
        if not any(self._open_tags[tag] for tag in tags_to_close):
            return
        tags = (self._nodes[index].tag for index in reversed(self._open))
        nearest = next(tag for tag in tags if tag in tags_to_close or tag in scope_tags)
        if nearest in tags_to_close:
            self.handle_endtag(nearest)

    def _close_innermost(self) -> str:
        node = self._nodes[self._open.pop()]
        node.end = len(self._nodes)
        self._open_tags[node.tag] -= 1
        self._unseen_depth -= node.tag in _IGNORED_TAGS
        return node.tag


def _classify_element(tag: str, attributes: dict[str, str]) -> str | None:
    role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return FURNITURE
    if tag == "main" or role == "main":
        return ARTICLE
    tokens = _extract_class_id_tokens(tag, attributes)
    if tag == "form" or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS):
        return LIKELY_FURNITURE
    if tag == "header" or ("header" in tokens and tag in CONTAINER_TAGS):
        return HEADER
    return ARTICLE if "article" in (tag, role) else None


def _extract_class_id_tokens(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the class and id tokens that indicate an element's role. Skip heading ids, which only repeat the text."""
    names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
    tokens = set()
    for name in names.split():
        for token in map(str.lower, _WORD_PATTERN.findall(name)):
            if token in _QUALIFIERS:
                break
            tokens.add(token)
    return tokens
