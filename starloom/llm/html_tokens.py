"""Tokenize HTML, even if malformed, into a well-nested stream of block tags and text tokens."""

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Tokens for a prose block, a block that is mostly links, and the end of the innermost open element.
TEXT, LINKS, CLOSE = "#text", "#links", "/"

# Label prefix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var "
    "wbr".split()
)

# Inline tags that are treated as separate elements when marked as boilerplate.
_INLINE_CONTAINER_TAGS = frozenset({"ins", "small", "span"})
_VOID_TAGS = frozenset(
    "area base body col embed head hr html link meta param track".split()
)

# Elements that each start tag implicitly closes when they are innermost, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share side sidebar social sponsor sponsored subscribe topbar widget".split()
)

# Keywords that distinguish an article header from a page header.
_ARTICLE_KEYWORDS = frozenset({"article", "entry", "post", "story"})

# Matches the heading of a comments section in English, German, French or Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:comments|1 comment|replies|kommentare|commentaires|comentarios)[\d\W]*",
    re.IGNORECASE,
)

# Cap the nesting depth, as browsers do; deeper elements only act as block separators.
_MAX_DEPTH = 100
_LINK_DENSITY_THRESHOLD = 0.7

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe|svg)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# No valid code point has this many digits, and Python refuses to parse very long integers.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Name fragments such as "has-sidebar" describe an element's surroundings, not the element itself.
_LAYOUT_FLAG_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Page(NamedTuple):
    """A tokenized page. ``blocks`` holds the text of each ``TEXT`` or ``LINKS`` token, in order."""

    tokens: tuple[str, ...]
    blocks: list[str]


def tokenize(markup: str) -> Page:
    """Tokenize an HTML page. An opening token is a label such as ``p`` or ``!div.sidebar``.

    Inline elements are merged into their enclosing block, where character references are decoded
    and whitespace is collapsed. Scripts, styles, the title and HTML comments are dropped.
    """
    tokenizer = _HtmlTokenizer()
    parts = _MARKUP_PATTERN.split(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", markup))
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            tokenizer.add_text(text)
        if tag:
            tokenizer.add_tag(tag.lower(), bool(closing), attributes)
    tokenizer.add_text(parts[-1])
    tokenizer.end_block()
    return Page(
        (*tokenizer.tokens, *[CLOSE] * len(tokenizer.open_tags)), tokenizer.blocks
    )


class _HtmlTokenizer:
    def __init__(self):
        self.tokens = []
        self.blocks = []
        self.open_tags = []
        self.pending, self.link_chars = [], 0
        self.in_link = self.after_break = False

    def add_text(self, raw: str) -> None:
        text = html.unescape(raw)
        self.pending.append(text)
        self.after_break = self.after_break and text.isspace()
        if self.in_link:
            self.link_chars += len(text.strip()) + 1

    def add_tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not closing and "href" in attributes.lower()
        elif tag == "br" and not self.after_break:
            self.pending.append(" ")
            self.after_break = True
        elif tag not in _INLINE_TAGS:
            self.end_block()
            if closing:
                self._close(tag)
            elif tag != "br" and tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._open(tag, attributes)
        elif tag in _INLINE_CONTAINER_TAGS:
            self._add_inline_box(tag, closing, attributes)

    def end_block(self) -> None:
        if self.pending:
            if block := " ".join("".join(self.pending).split()):
                if _COMMENTS_HEADING_PATTERN.fullmatch(block) and self._heads_a_box():
                    self.tokens[-2] = BOILERPLATE_MARKER + self.tokens[-2]
                self.tokens.append(
                    LINKS
                    if self.link_chars > _LINK_DENSITY_THRESHOLD * len(block)
                    else TEXT
                )
                self.blocks.append(block)
            self.pending, self.link_chars, self.after_break = [], 0, False

    def _heads_a_box(self) -> bool:
        """Return whether the last two tokens open a div or section that starts with a subheading."""
        container, heading = (
            token.partition(".")[0] for token in ["", "", *self.tokens[-2:]][-2:]
        )
        return (
            container in ("div", "section")
            and heading in HEADING_TAGS
            and heading != "h1"
        )

    def _add_inline_box(self, tag: str, closing: bool, attributes: str) -> None:
        if closing and tag in self.open_tags:
            self.end_block()
            self._close(tag)
        elif (
            tag in self.open_tags
            or attributes
            and self._label(tag, attributes)[0] == BOILERPLATE_MARKER
        ):
            self.end_block()
            self._open(tag, attributes)

    def _open(self, tag: str, attributes: str) -> None:
        tags_to_close = (
            () if tag in _INLINE_TAGS else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        )
        while self.open_tags and self.open_tags[-1] in tags_to_close:
            self._close(self.open_tags[-1])
        if len(self.open_tags) < _MAX_DEPTH:
            self.tokens.append(self._label(tag, attributes))
            self.open_tags.append(tag)

    def _close(self, tag: str) -> None:
        if tag in self.open_tags:
            self.in_link = False
            self.tokens.append(CLOSE)
            while self.open_tags.pop() != tag:
                self.tokens.append(CLOSE)

    def _label(self, tag: str, attributes: str) -> str:
        label, keywords, hidden = tag, {tag}, False
        if attributes:
            pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            values = defaultdict(
                str, {key.lower(): value.strip("\"'") for key, value in pairs}
            )
            # Ignore heading ids: they are generated from the heading text and don't indicate a role.
            element_id = "" if tag in HEADING_TAGS else values["id"]
            names = _CAMEL_CASE_BOUNDARY_PATTERN.sub(
                "-", f"{values['class']} {values['role']} {element_id}"
            )
            names = _LAYOUT_FLAG_PATTERN.sub("", names.lower())
            # aria-label is free text, so match the whole value rather than individual words.
            keywords.update(re.findall("[a-z]+", names), [values["aria-label"].lower()])
            label = ".".join([tag, *re.findall("[a-z][a-z_-]*", names)[:1]])
            hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values["style"])
        return (
            BOILERPLATE_MARKER + label
            if hidden or self._is_furniture(tag, keywords)
            else label
        )

    def _is_furniture(self, tag: str, keywords: set[str]) -> bool:
        if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords):
            return True
        if "header" in keywords and _ARTICLE_KEYWORDS.isdisjoint(keywords):
            return {"article", "main"}.isdisjoint(self.open_tags)
        return False
