"""Parse a web page into a token sequence of block-level start tags, end tags and text blocks.

A token's id hashes its path from the root, so identical markup or text at another path gets a different id.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Token id of the page root. Start tags and text blocks have even ids; an end tag's id is its start tag's plus one.
ROOT = 0

# HTML tag names grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | {"p"}
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
WIDGETS = frozenset("audio button canvas object select svg template video".split())
BLOCKS = (
    HEADINGS
    | CONTAINERS
    | BOILERPLATE_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary
    tfoot th thead ul""".split()
    )
)
# Maps a start tag to the open elements it implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADINGS, HEADINGS),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    "li": ("li",),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Keywords that distinguish an article header from a site header, as in entry-header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Prefixes of CSS classes that describe a page's state or topic, such as has-sidebar or tag-cookies.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
# Bonus weight so that even a short article element with a headline outranks a few paragraphs elsewhere.
_ARTICLE_HEADLINE_WEIGHT = 2000

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Numeric references this long are not valid characters, and Python's int() rejects thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[A-Za-z][a-z])(?=[A-Z][a-z]{2})")


class ElementRole(NamedTuple):
    """Classification of an element, derived from its start tag.

    `furniture` flags boilerplate. `header` is set when being a header is the only reason for that flag.
    """

    name: str
    furniture: bool = False
    header: bool = False
    names_article: bool = False


@dataclass(slots=True)
class Element:
    token: int
    tag: str
    parent: "Element | None"
    role: ElementRole
    furniture: bool = False
    in_article: bool = False
    unnamed_children: int = 0


@dataclass(slots=True)
class TextBlock:
    token: int
    element: Element
    text: str
    link_chars: int

    @property
    def weight(self) -> int:
        """Content score used to locate the article. Boilerplate and link lists score zero."""
        element = self.element
        text_length = len(self.text)
        if element.furniture:
            return 0
        if element.in_article:
            return 4 * text_length + (
                _ARTICLE_HEADLINE_WEIGHT if element.tag == "h1" else 0
            )
        if self.link_chars > 0.7 * text_length:
            return int(element.tag in PROSE)
        return text_length


@dataclass
class Page:
    """A parsed page with `tokens` in document order. Common markup errors are repaired as in a browser."""

    tokens: list[int] = field(default_factory=lambda: [ROOT])
    elements: list[Element] = field(
        default_factory=lambda: [Element(ROOT, "", None, ElementRole(""))]
    )
    blocks: list[TextBlock] = field(default_factory=list)

    def main_text(
        self, region: int = ROOT, template_tokens: Collection[int] = ()
    ) -> str:
        """Return the text inside the `region` element, excluding boilerplate and blocks in `template_tokens`.

        If the region has no content, fall back to detecting one from this page. If the region has no
        headline, prepend the nearest preceding one.
        """
        blocks = [block for block in self.blocks if block.weight]
        if _is_article_misclassified_as_template(blocks, template_tokens):
            return self.main_text()
        blocks = [block for block in blocks if block.token not in template_tokens]
        content_indices = self._places_inside(blocks, region) if region != ROOT else []
        content_indices = content_indices or self._places_inside(
            blocks, self._own_region(blocks)
        )
        headline_indices = [
            i for i, block in enumerate(blocks) if block.element.tag == "h1"
        ]
        if content_indices and set(content_indices).isdisjoint(headline_indices):
            content_indices[:0] = [
                i for i in headline_indices if i < content_indices[0]
            ][-1:]
        return "\n\n".join(blocks[i].text for i in content_indices)

    def _own_region(self, blocks: list[TextBlock]) -> int:
        weights = Counter()
        for block in blocks:
            weights[block.element.token] += block.weight
        return find_main_region(
            {elem.token: (elem.parent.token, elem.tag) for elem in self.elements[1:]},
            weights,
        )

    def _places_inside(self, blocks: list[TextBlock], region: int) -> list[int]:
        subtree_tokens = {region}
        for element in self.elements[1:]:
            if element.parent.token in subtree_tokens:
                subtree_tokens.add(element.token)
        return [
            i for i, block in enumerate(blocks) if block.element.token in subtree_tokens
        ]


def _is_article_misclassified_as_template(
    blocks: list[TextBlock], template_tokens: Collection[int]
) -> bool:
    """Check whether the article was classified as template text, as happens on hosts with duplicate pages.

    True if only template text is present, or if template prose outweighs all non-template text. Template
    prose counts only if it is inside an article or the page has no non-template heading.
    """
    content_blocks = [block for block in blocks if block.token not in template_tokens]
    has_heading = any(block.element.tag in HEADINGS for block in content_blocks)
    template_prose = (
        block
        for block in blocks
        if block.token in template_tokens and block.element.tag in PROSE
    )
    template_weight = sum(
        block.weight
        for block in template_prose
        if block.element.in_article or not has_heading
    )
    return template_weight > sum(block.weight for block in content_blocks) or (
        bool(blocks) and not content_blocks
    )


def find_main_region(
    elements: Mapping[int, tuple[int, str]],
    weights: Mapping[int, float],
    repeated_tokens: Collection[int] = (),
) -> int:
    """Find the main content element by descending from the root while one container holds most of the weight.

    `elements` maps each token to (parent, tag). The descent stops at an article or at an element with its
    own paragraphs. Records in `repeated_tokens`, such as comments and teasers, get a quarter of their weight.
    """
    children = defaultdict(list)
    for token, (parent, _) in elements.items():
        children[parent].append(token)
    bfs_order = [ROOT]
    for token in bfs_order:
        bfs_order += children[token]
    subtree_weights = Counter(weights)
    for token in reversed(bfs_order[1:]):
        parent, tag = elements[token]
        if token in repeated_tokens and tag in ("article", "div", "li"):
            subtree_weights[token] /= 4
        subtree_weights[parent] += subtree_weights[token]

    region = ROOT
    while containers := [
        token for token in children[region] if elements[token][1] in CONTAINERS
    ]:
        best_child = max(containers, key=subtree_weights.__getitem__)
        tag = elements[best_child][1]
        if 2 * subtree_weights[best_child] <= subtree_weights[region]:
            break
        child_tags = {
            elements[token][1] for token in children[region] if subtree_weights[token]
        }
        # A section or text-only container with a sibling headline is only part of the article.
        has_paragraphs = "p" in child_tags or (
            "h1" in child_tags and (tag == "section" or not children[best_child])
        )
        if has_paragraphs and region != ROOT and tag not in ("article", "main"):
            break
        region = best_child
        if tag == "article":
            break
    return region


class PageParser:
    """Parses pages sequentially, caching start tag roles across pages."""

    def __init__(self):
        self._roles: dict[tuple[str, str], ElementRole] = {}

    def read(self, html: bytes) -> Page:
        if len(self._roles) > 2**14:
            self._roles.clear()
        self._page = page = Page()
        self._open, self._depths = page.elements[:], Counter()
        self._pieces, self._link_chars = [], 0
        # `skipped_tag` is the open inline element or widget whose text is excluded from the page.
        in_link, skipped_tag, skip_depth = False, None, 0
        parts = [None] * 4 + _MARKUP.split(html.decode("utf-8-sig", errors="replace"))
        self._ever_closed = {
            tag.lower() for closing, tag in zip(parts[1::5], parts[2::5]) if closing
        }
        for closing, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            tag = tag and tag.lower()
            if skipped_tag and tag == skipped_tag:
                skip_depth += -1 if closing else 1
                skipped_tag = skipped_tag if skip_depth else None
            elif skipped_tag in WIDGETS:
                continue
            elif tag in BLOCKS and closing:
                skipped_tag, in_link = None, False
                self._end(tag)
            elif tag in BLOCKS:
                skipped_tag = None
                self._start(tag, attributes)
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag and not closing and self._hides_text(tag, attributes):
                skipped_tag, skip_depth = tag, 1
            if text and not skipped_tag:
                self._pieces.append(
                    unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                    if "&" in text
                    else text
                )
                self._link_chars += len(text.strip()) if in_link else 0
        self._end_block()
        while self._open:
            self._close()
        _propagate_boilerplate(page)
        return page

    def _hides_text(self, tag: str, attributes: str) -> bool:
        if (
            tag not in self._ever_closed
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            return False
        return tag in WIDGETS or self._role(tag, attributes).furniture

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while self._open[-1].tag == "p" or self._open[-1].tag in implied_end_tags:
            self._close()
        if tag == "hr":
            return
        parent = self._open[-1]
        role = self._role(tag, attributes)
        name = role.name
        if name in ("div", "td"):
            parent.unnamed_children += 1
            name = f"{name} {parent.unnamed_children}"
        in_article = tag == "article" or parent.in_article
        element = Element(
            _hash_token(f"<{name}>", parent),
            tag,
            parent,
            role,
            role.furniture,
            in_article,
        )
        self._open.append(element)
        self._depths[tag] += 1
        self._page.elements.append(element)
        self._page.tokens.append(element.token)

    def _end(self, tag: str) -> None:
        self._end_block()
        depth = self._depths[tag]
        while 0 < depth == self._depths[tag]:
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        self._page.tokens.append(element.token + 1)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = TextBlock(
                    _hash_token(f" {text}", self._open[-1]),
                    self._open[-1],
                    text,
                    self._link_chars,
                )
                self._page.blocks.append(block)
                self._page.tokens.append(block.token)
            self._pieces, self._link_chars = [], 0

    def _role(self, tag: str, attributes: str) -> ElementRole:
        if (tag, attributes) not in self._roles:
            self._roles[tag, attributes] = _parse_role(tag, attributes)
        return self._roles[tag, attributes]


def _parse_role(tag: str, attributes: str) -> ElementRole:
    """Classify a start tag. The role name is the tag plus its first class or id, with digits removed.

    Heading ids are ignored because they only repeat the heading text.
    """
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    label_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    labels = " ".join(attrs.get(name, "") for name in label_attrs)
    variants = f"{labels} {_CAMEL_CASE_BOUNDARY.sub('-', labels)}".lower().split()
    words = set(
        re.findall(
            "[a-z]+",
            " ".join(
                label for label in variants if not label.startswith(_MODIFIER_PREFIXES)
            ),
        )
    )
    reasons = ({tag} & BOILERPLATE_TAGS) | (
        set() if tag == "h1" else words & _BOILERPLATE_WORDS
    )
    style = attrs.get("style", "").lower().replace(" ", "")
    if "hidden" in attrs or "display:none" in style or "visibility:hidden" in style:
        reasons.add("hidden")
    name = ".".join([tag, *(re.sub(r"\d+", "", label) for label in variants[:1])])
    return ElementRole(
        name, bool(reasons), reasons == {"header"}, not words.isdisjoint(_ARTICLE_WORDS)
    )


def _hash_token(content: str, parent: Element) -> int:
    return xxh64_intdigest(content.encode(errors="replace"), parent.token) >> 2 << 1


def _propagate_boilerplate(page: Page) -> None:
    """Propagate the boilerplate flag from flagged elements to their descendants, with three adjustments.

    A wrapper containing the headline and most of the text is unflagged. Headings in an article's own
    headers are kept. A small nested article after the outer article's paragraphs is flagged as a comment.
    """
    paragraph_chars = Counter()
    headline_counts = Counter()
    main_ancestors = set()
    for block in page.blocks:
        if block.element.tag == "h1":
            headline_counts[id(block.element)] = 1
        elif block.element.tag == "p":
            paragraph_chars[id(block.element)] += len(block.text)
    for element in reversed(page.elements[1:]):
        paragraph_chars[id(element.parent)] += paragraph_chars[id(element)]
        headline_counts[id(element.parent)] += headline_counts[id(element)]
        if element.tag == "main" or id(element) in main_ancestors:
            main_ancestors.add(id(element.parent))

    root = id(page.elements[0])
    enclosing_article = {root: None}
    articles_with_paragraphs = set()
    in_main = set()
    in_article_header = set()
    for element in page.elements[1:]:
        key, parent = id(element), element.parent
        is_minor = 2 * paragraph_chars[key] <= paragraph_chars[root]
        enclosing_article[key] = (
            key if element.tag == "article" else enclosing_article[id(parent)]
        )
        if element.tag == "main" or id(parent) in in_main:
            in_main.add(key)
        if (
            element.furniture
            and element.tag in CONTAINERS
            and (headline_counts[key] or key in main_ancestors)
        ):
            element.furniture = is_minor
        if (
            element.tag == "article"
            and is_minor
            and enclosing_article[id(parent)] in articles_with_paragraphs
        ):
            element.furniture = True

        if element.role.header and element.furniture and not parent.furniture:
            is_main_header = key in in_main and (
                element.tag in HEADINGS
                or 0 < headline_counts[key] == headline_counts[root]
            )
            if element.in_article or element.role.names_article or is_main_header:
                in_article_header.add(key)
        elif id(parent) in in_article_header and (
            element.role.header or not element.furniture
        ):
            in_article_header.add(key)
        is_article_heading = key in in_article_header and element.tag in HEADINGS
        element.furniture = (
            element.furniture or parent.furniture
        ) and not is_article_heading
        if element.tag == "p" and element.in_article and not element.furniture:
            articles_with_paragraphs.add(enclosing_article[key])
