"""Parse HTML into text blocks annotated with their structure and boilerplate hints."""

import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

import zstandard

# HTML tags grouped by how they are rendered.
TITLE_TAGS = {"h1", "h2", "h3"}
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = set(
    "address article body center details div dl fieldset figure form hgroup html legend main ol"
    " section summary table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate adverts, reader comments and notices.
_NON_ARTICLE_WORDS = set(
    "ad ads advert advertisement advertising adverts comment comments consent cookie cookies disqus"
    " gdpr modal newsletter popup promo replies reply sponsor sponsored".split()
)
# All keywords that indicate boilerplate, including those above.
_BOILERPLATE_WORDS = _NON_ARTICLE_WORDS | set(
    "banner breadcrumb breadcrumbs byline complementary contentinfo copyright dialog footer header"
    " login masthead menu nav navbar navigation notice pager pagination recommended related search"
    " share sharing sidebar signup social subscribe toolbar topbar widget".split()
)
# Neutral words that accompany those keywords and only describe an element's shape or position.
_LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons container content div form global inner item items"
    " left links list main module note outer page panel posts primary right secondary section site"
    " slot stories thread top unit wrap wrapper".split()
)
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateHint(IntEnum):
    """How strongly an element's class, id or role indicates that it is not part of the article."""

    NONE = 0
    # A boilerplate keyword mixed with unrelated words, as in "related-work".
    IN_PASSING = 1
    # Only boilerplate and layout keywords, as in "share-bar".
    PLAIN = 2
    # An advert, comment, notice or form.
    FOREIGN = 3


@dataclass
class Layout:
    """A parsed page as two sets of parallel lists: text blocks, then block-level elements.

    Elements are indexed in document order, and index 0 is the page root.
    """

    texts: list[str] = field(default_factory=list)
    tags_before: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    elements: list[int] = field(default_factory=list)

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [0])
    # Hash of the tags and classes on the path from the root to each element.
    paths: list[int] = field(default_factory=lambda: [0])
    is_plain_prose: list[bool] = field(default_factory=lambda: [False])
    is_furniture: list[bool] = field(default_factory=lambda: [False])
    namings: list[int] = field(default_factory=lambda: [BoilerplateHint.NONE])

    def packed(self) -> bytes:
        """Serialize and compress the layout for shuffling. Use ``unpack`` to restore it."""
        payload = json.dumps(
            list(vars(self).values()), ensure_ascii=False, separators=(",", ":")
        )
        return zstandard.compress(payload.encode(), level=1)

    @classmethod
    def unpack(cls, packed: bytes) -> "Layout":
        return cls(*json.loads(zstandard.decompress(packed)))

    def totals(self, block_values: list[float]) -> list[float]:
        """Sum ``block_values`` over the blocks in each element's subtree."""
        totals = [0] * len(self.tags)
        for element, value in zip(self.elements, block_values):
            totals[element] += value
        for element in range(len(totals) - 1, 0, -1):
            totals[self.parents[element]] += totals[element]
        return totals


def parse_layout(html: str) -> Layout:
    """Parse possibly malformed ``html``, decoding character references and collapsing whitespace."""
    parser = _LayoutParser()
    # The standard parser rejects unknown marked sections, which browsers read as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.finish()


class _LayoutParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._layout = Layout()
        self._named_furniture: list[int] = []
        # Stack of open tags as (tag name, current block-level element, whether it is hidden).
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block(f"<{tag}>")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = tag in _SKIPPED_TAGS or bool(attributes) and _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            self._end_block(
                tag_token := f"<{'.'.join([tag, *attributes.get('class', '').split()])}>"
            )
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, self._add_element(tag, tag_token, attributes), is_hidden)
        elif is_hidden or self._open[-1][2]:
            self._push(tag, self._open[-1][1], is_hidden)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block(f"</{tag}>")
        if tag == "a" or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS:
            self._in_link = False
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def finish(self) -> Layout:
        """Finalize boilerplate flags. A hint never flags an element that may contain the article."""
        self._open[-1] = (*self._open[-1][:2], False)
        self._end_block("")
        layout = self._layout
        if any(layout.namings):
            tags = [layout.tags[element] for element in layout.elements]
            char_counts = layout.totals(list(map(len, layout.texts)))
            headline_counts = layout.totals([tag == "h1" for tag in tags])
            title_counts = layout.totals([tag in TITLE_TAGS for tag in tags])
            for element, hint in enumerate(layout.namings):
                if (
                    hint
                    and headline_counts[element]
                    and 2 * char_counts[element] >= char_counts[0]
                ):
                    layout.namings[element] = BoilerplateHint.NONE
                elif hint == BoilerplateHint.FOREIGN and not title_counts[element]:
                    layout.is_furniture[element] = True
        for element, parent in enumerate(layout.parents):
            layout.is_furniture[element] |= layout.is_furniture[parent]
        return layout

    def _add_element(self, tag: str, tag_token: str, attributes: dict[str, str]) -> int:
        layout, parent = self._layout, self._open[-1][1]
        kinds = f"{attributes.get('class', '')} {attributes.get('role', '')}"
        own_id = attributes.get("id", "")
        # A header inside an article contains its headline, so it is not treated as boilerplate.
        exempt_word = "header" if self._open_tags["article"] else ""
        hint = (
            BoilerplateHint.NONE
            if tag in ("html", "body", "main")
            else _get_boilerplate_hint(kinds, own_id, exempt_word)
        )
        layout.namings.append(BoilerplateHint.FOREIGN if tag == "form" else hint)
        if attributes.get("itemprop") == "articleBody" or attributes.get("role") in (
            "article",
            "main",
        ):
            tag = "main" if attributes.get("role") == "main" else "article"
        layout.tags.append(tag)
        layout.parents.append(parent)
        layout.paths.append(zlib.crc32(tag_token.encode(), layout.paths[parent]))
        layout.is_plain_prose.append(tag in PROSE_TAGS and not (kinds + own_id).strip())
        layout.is_furniture.append(tag in _BOILERPLATE_TAGS and tag != exempt_word)
        return len(layout.tags) - 1

    def _end_block(self, tag: str) -> None:
        _, element, is_hidden = self._open[-1]
        if is_hidden:
            return
        if self._text and (text := " ".join("".join(self._text).split())):
            self._layout.texts.append(text)
            self._layout.tags_before.append(" ".join(self._tags))
            self._layout.link_chars.append(min(self._link_chars, len(text)))
            self._layout.elements.append(element)
            self._tags.clear()
        self._text.clear()
        self._link_chars = 0
        self._tags.append(tag)

    def _push(self, tag: str, element: int, is_hidden: bool) -> None:
        self._open.append((tag, element, is_hidden or self._open[-1][2]))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        return tag


@lru_cache(maxsize=4096)
def _get_boilerplate_hint(kinds: str, own_id: str, spared: str) -> BoilerplateHint:
    """Return the strongest hint from an element's classes and roles (``kinds``) and its id.

    Names with a qualifier, such as "has-sidebar", are ignored, as is the ``spared`` keyword. An id
    is often just an anchor generated from a heading, so one keyword within it is not conclusive.
    """
    strongest = BoilerplateHint.NONE
    for name, is_id in [*((kind, False) for kind in kinds.split()), (own_id, True)]:
        words = set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) - {spared}
        if words & _QUALIFIERS or not words & _BOILERPLATE_WORDS:
            continue
        has_only_keywords = not words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
        if words & _NON_ARTICLE_WORDS and (has_only_keywords or not is_id):
            return BoilerplateHint.FOREIGN
        strongest = max(
            strongest,
            BoilerplateHint.PLAIN if has_only_keywords else BoilerplateHint.IN_PASSING,
        )
    return strongest


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
