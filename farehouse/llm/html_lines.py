"""Split an HTML page into text lines annotated with structural features from the markup."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

_TOKEN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?
    | ([^<]++|<)
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "article blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address aside body br center details dialog div dl fieldset figure footer form header hgroup hr html
    main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# Start tags mapped to the open elements they implicitly close.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
# Names with these prefixes describe the layout or topic, not the element itself: "has-sidebar", "tag-social".
_MODIFIER_PREFIXES = set("category has is no tag with without".split())


class Line(NamedTuple):
    text: str
    slot: int
    """Hash of the DOM path. Equal, within a page, for lines under the same block tags and classes."""
    is_furniture: bool
    """Whether the line is hidden or boilerplate: a menu, header, footer, sidebar, notice, ad, form or comment."""
    is_links: bool
    is_prose: bool
    """Whether the line is in a heading, or in a paragraph, list item or similar element with no CSS class."""
    nearness: int
    """Content level: 2 inside an article, 1 inside the page's main content, otherwise 0."""


class _Element(NamedTuple):
    name: str = ""
    block: str = ""
    slot: int = 0
    is_furniture: bool = False
    in_link: bool = False
    is_prose: bool = False
    nearness: int = 0


def extract_text_lines(page: str) -> list[Line]:
    """Return text blocks in order, unescaped and whitespace-normalized. Malformed HTML is parsed best-effort."""
    lines = []
    fragments = []
    stack = [_Element()]
    open_tag_counts = Counter()

    def flush_line() -> None:
        # Drop inline boilerplate, such as a button or ad, but keep the surrounding sentence.
        content = [(text, elem) for text, elem in fragments if not elem.is_furniture]
        selected = content if any(text.strip() for text, _ in content) else fragments
        if text := " ".join("".join(text for text, _ in selected).split()):
            elements = [elem for fragment, elem in selected if fragment.strip()]
            links_only = any(elem.in_link for elem in elements)
            links_only = links_only and not any(
                re.search(r"\w", fragment)
                for fragment, elem in selected
                if not elem.in_link
            )
            elem = elements[0]
            lines.append(
                Line(
                    text,
                    elem.slot,
                    elem.is_furniture,
                    links_only,
                    elem.is_prose,
                    elem.nearness,
                )
            )
        fragments.clear()

    def close_element(name: str) -> None:
        while open_tag_counts[name]:
            closed = stack.pop().name
            open_tag_counts[closed] -= 1
            if closed == name:
                break

    for _, slash, name, attributes, text in _TOKEN.findall(page):
        name = name.lower()
        if text:
            fragments.append((html.unescape(text), stack[-1]))
        elif name in _BLOCK_TAGS and fragments:
            flush_line()
        if slash:
            close_element(name)
        elif (
            name
            and name not in _VOID_TAGS
            and not (attributes.endswith("/") and name not in _BLOCK_TAGS | {"a"})
        ):
            while name in _BLOCK_TAGS and (
                stack[-1].block == "p"
                or stack[-1].block in _IMPLIED_END_TAGS.get(name, ())
            ):
                close_element(stack[-1].block)
            stack.append(_open_element(stack[-1], name, attributes))
            open_tag_counts[name] += 1
    flush_line()
    return lines


@lru_cache(maxsize=4096)
def _open_element(parent: _Element, name: str, attribute_text: str) -> _Element:
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role")
    css_class = attributes.get("class", "")
    is_article = (
        "article" in (name, role) or attributes.get("itemprop") == "articleBody"
    )
    content_level = max(
        parent.nearness, 2 if is_article else int("main" in (name, role))
    )
    is_boilerplate = (
        parent.is_furniture
        or _is_boilerplate(name, attributes)
        or (name == "header" and not content_level)
    )
    element = parent._replace(
        name=name, is_furniture=is_boilerplate, nearness=content_level
    )
    if name in _BLOCK_TAGS:
        is_prose = name in _HEADING_TAGS or (name in _PROSE_TAGS and not css_class)
        return element._replace(
            block=name, slot=hash((parent.slot, name, css_class)), is_prose=is_prose
        )
    return element._replace(
        in_link=parent.in_link or (name == "a" and "href" in attributes)
    )


def _is_boilerplate(name: str, attributes: dict[str, str]) -> bool:
    if name in ("html", "body", "main"):
        return False
    if (
        name in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", ""))
    ):
        return True
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    tokenized = (
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)]
        for label in labels
    )
    return any(
        _BOILERPLATE_KEYWORDS.intersection(words) and words[0] not in _MODIFIER_PREFIXES
        for words in tokenized
    )
