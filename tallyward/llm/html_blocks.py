"""Parse a web page into blocks of visible text, each with its DOM path."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Deeper elements become siblings, as in browsers, so that unclosed tags cannot slow down parsing.
# They still inherit the properties derived from their ancestors' markup.
MAX_DEPTH = 128

# Elements that start a new block. All others, including unknown ones, are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main "
    "menu nav ol p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button", "select"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav search select".split()
)
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog disqus foot footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class name prefixes that describe a state or topic, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has is no tag with without".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>])[^>]*+(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class DomPath(NamedTuple):
    """The path of tags and classes that locates an element in a site's layout.

    Attributes:
        key: a hash of the path, identical for the same path on every page.
        parent: the path of the parent element.
        depth: the number of ancestors.
        tag: the element's tag name.
        furniture: whether the markup identifies it as boilerplate, such as a menu, ad or comment.
        suspicions: the number of enclosing headers, forms and elements with boilerplate keywords.
        article: whether this element itself is marked up as the main content.
    """

    key: int
    parent: DomPath | None
    depth: int
    tag: str
    furniture: bool
    suspicions: int
    article: bool


class TextBlock(NamedTuple):
    """A block of visible text, with its DOM path and the number of characters inside links."""

    slot: DomPath
    text: str
    link_chars: int


ROOT = DomPath(0, None, 0, "", furniture=False, suspicions=0, article=False)


def stable_hash(*parts: str | int) -> int:
    """Return a signed 64-bit hash, stable across processes. Parts must not contain line breaks."""
    return xxhash.xxh3_64_intdigest("\n".join(map(str, parts)).encode()) - 2**63


def parse_blocks(html: str, path_cache: dict[tuple, DomPath]) -> list[TextBlock]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. ``path_cache`` caches DOM paths across pages.
    """
    blocks, text_parts, stack, open_tags = [], [], [ROOT], Counter()
    link_chars, in_link = 0, False

    def flush_block() -> None:
        nonlocal link_chars
        if text_parts:
            if text := " ".join("".join(text_parts).split()):
                blocks.append(TextBlock(stack[-1], text, link_chars))
            text_parts.clear()
            link_chars = 0

    def pop_element() -> str:
        open_tags[stack[-1].tag] -= 1
        return stack.pop().tag

    hidden_tag, hidden_depth = None, 0
    tokens = iter(
        [*_MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}")), *[None] * 4]
    )
    for text, _, closing, tag, attributes in zip(*[tokens] * 5):
        if text and not hidden_depth:
            text_parts.append(unescape(text))
            link_chars += len(text_parts[-1].strip()) if in_link else 0
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            flush_block()
            hidden_depth = 0
            if not closing:
                while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
                    pop_element()
                stack.append(_get_dom_path(stack[-1], tag, attributes, path_cache))
                open_tags[tag] += 1
            elif open_tags[tag]:
                in_link = False
                while pop_element() != tag:
                    continue
        elif tag in ("br", "hr"):
            text_parts.append(" ")
        elif hidden_depth:
            hidden_depth += (-1 if closing else 1) * (tag == hidden_tag)
        elif attributes and _is_inline_boilerplate(tag, attributes, path_cache):
            hidden_tag, hidden_depth = tag, 1
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
    flush_block()
    return blocks


def _is_inline_boilerplate(
    tag: str, attributes: str, path_cache: dict[tuple, DomPath]
) -> bool:
    if tag in _VOID_TAGS or attributes.endswith("/"):
        return False
    may_be_hidden = "hidden" in attributes or "none" in attributes
    return may_be_hidden and _get_dom_path(ROOT, tag, attributes, path_cache).furniture


def _get_dom_path(
    parent: DomPath, tag: str, attributes: str, path_cache: dict[tuple, DomPath]
) -> DomPath:
    if path := path_cache.get((parent.key, tag, attributes)):
        return path
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    tokenized_labels = [
        words for label in labels if (words := re.findall("[a-z]+", label))
    ]
    has_boilerplate_keyword = any(
        words[0] not in _QUALIFIERS and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        for words in tokenized_labels
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    has_boilerplate_hint = (
        tag in ("form", "header")
        or has_boilerplate_keyword
        and tag not in ("body", "html")
    )
    roles = {tag, attrs.get("role"), attrs.get("itemprop")}
    features = {
        "furniture": parent.furniture or is_hidden or tag in _BOILERPLATE_TAGS,
        "suspicions": parent.suspicions + has_boilerplate_hint,
        "article": not roles.isdisjoint({"article", "articlebody", "main"}),
    }
    within_depth_limit = parent.depth < (2 * MAX_DEPTH if parent.article else MAX_DEPTH)
    effective_parent = parent if within_depth_limit else parent.parent
    key = stable_hash(
        effective_parent.key,
        tag,
        *features.values(),
        *attrs.get("class", "").split()[:1],
    )
    path = path_cache[parent.key, tag, attributes] = DomPath(
        key, effective_parent, effective_parent.depth + 1, tag, **features
    )
    return path
