"""Listing-card extraction from one HTML page (the per-page helper of extraction).

The page is read once, tag by tag, without building a tree.  Every ``div.list-item``
that is open is a card, and an opening element files itself with the card under the
field it belongs to.  Text goes to the elements that asked for it.  When the card
closes, its fields are read off what was filed.

An element's depth is the number of elements open around it.  So whatever was opened at
the same depth or deeper is closed, and "inside" is a comparison of two numbers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

from chargegrid.schemas import LISTING_COLUMNS, SPEC_LABEL_COLUMNS

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound command frame image isindex keygen menuitem nextid spacer".split()
)
SILENT_ELEMENTS = frozenset({"script", "style", "template"})
# Elements whose content is not read as ordinary markup.
RAW_ELEMENTS = frozenset("script style textarea title iframe noembed noframes noscript plaintext xmp".split())

# Tags as nearly all pages write them, short enough to be remembered; HTMLParser reads every other one.
PLAIN_START = re.compile(r'<[a-zA-Z][a-zA-Z0-9]*(?: +[a-zA-Z][-a-zA-Z0-9]*="[^"]*")*>')
LONGEST_KEPT = 400
PLAIN_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")
ATTRIBUTE = re.compile(r' +([a-zA-Z][-a-zA-Z0-9]*)="([^"]*)"')

Text = list[str]


def _described(attrs: list[tuple[str, str | None]]) -> tuple[list[str], str | None]:
    """The classes of an element and its tooltip, if it has one."""
    values = dict(attrs)
    return (values.get("class") or "").split(), (values["data-tooltip"] or "") if "data-tooltip" in values else None


@lru_cache(maxsize=4096)
def _plain_tag(text: str) -> tuple[str, list[str], str | None]:
    """Name, classes and tooltip of a plain start tag; a page repeats the same few tags for every card."""
    name = text[1:-1].split(" ", 1)[0].lower()
    return name, *_described([(key.lower(), unescape(value)) for key, value in ATTRIBUTE.findall(text)])


def _first_filled(texts: list[Text]) -> str:
    return next(("".join(t) for t in texts if t), "")


class Card:
    """What the elements of one card have filed so far."""

    def __init__(self, depth: int):
        self.depth = depth
        self.anchors: list[dict] = []
        self.blocks: list[dict] = []
        self.firsts: dict[str, Text] = {}
        self.drivetrain: str | None = None
        self.segment_tip = ""
        self.scopes: dict[str, int | None] = {}
        self.error: str | None = None

    def _inside_first(self, name: str, depth: int, opens: bool) -> bool:
        """Whether an element lies in the card's first ``name`` element; notes where that opens and ends."""
        if name not in self.scopes:
            if opens:
                self.scopes[name] = depth
            return False
        start = self.scopes[name]
        if start is not None and depth <= start:
            self.scopes[name] = start = None
        return start is not None

    def file(self, tag: str, classes: list[str], tip: str | None, depth: int, text: Callable[[], Text]) -> None:
        shown = tag == "span" and "hidden" not in classes
        for anchor in self.anchors:
            if anchor["ended"] or depth <= anchor["depth"]:
                anchor["ended"] = True
            elif tag == "span" and "model" in classes:
                anchor["model"].append(text())
            elif shown:
                anchor["names"].append(text())
        if tag == "a":
            self.anchors.append({"depth": depth, "ended": False, "title": "title" in classes, "names": [], "model": []})

        if self._inside_first("icons-row-1", depth, "icons-row-1" in classes) and self.drivetrain is None:
            self.drivetrain = tip
        if tip is not None and "Market Segment" in tip and "segment" not in self.firsts:
            self.firsts["segment"], self.segment_tip = text(), tip
        if "tooltip-wrapper" in classes:
            self.firsts.setdefault("seat", text())
        if tag == "div" and "price_buy" in classes:
            self.firsts.setdefault("price", text())

        if self._inside_first("specs", depth, tag == "div" and "specs" in classes):
            if depth == self.scopes["specs"] + 1:
                self.blocks.append({"label": None, "values": []})
            elif tag == "span" and "label" in classes and self.blocks[-1]["label"] is None:
                self.blocks[-1]["label"] = text()
            elif shown:
                self.blocks[-1]["values"].append(text())

    def pairs(self) -> list[tuple[str, str]]:
        """(label, value) of every specification that has a label."""
        return [("".join(b["label"]), _first_filled(b["values"])) for b in self.blocks if b["label"] is not None]

    def fields(self) -> dict | None:
        """The sixteen listing fields, or None for a card without an anchor."""
        if not self.anchors:
            return None
        anchor = next((a for a in self.anchors if a["title"]), self.anchors[0])
        shown = {name: "".join(text) for name, text in self.firsts.items()}
        price = shown.get("price", "")
        own = {
            "company": _first_filled(anchor["names"]),
            "model": "".join(anchor["model"][0]) if anchor["model"] else "",
            "drivetrain": (self.drivetrain or "").strip(),
            "class": shown.get("segment") or self.segment_tip.rpartition(":")[2].strip(),
            "seat": shown.get("seat", ""),
            "price_raw": price if price.startswith("£") else None,
        }
        # Of several specifications for one column the last counts, even an empty one.
        specs = {SPEC_LABEL_COLUMNS[label]: value for label, value in self.pairs() if label in SPEC_LABEL_COLUMNS}
        return {column: specs.get(column, own.get(column)) for column in LISTING_COLUMNS}


class PageReader(HTMLParser):
    """Feeds the elements and texts of a page to the cards that are open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards: list[Card] = []
        self.open_cards: list[Card] = []
        self.open_tags: list[str] = []
        self.open_texts: list[tuple[int, Text]] = []
        self.data: list[str] = []

    def updatepos(self, i, j):
        """Line numbers are not needed, so they are not counted."""
        return j

    def parse_starttag(self, i):
        plain = PLAIN_START.match(self.rawdata, i)
        if plain and plain.end() - i <= LONGEST_KEPT:
            tag, classes, tip = _plain_tag(plain.group())
            if tag not in RAW_ELEMENTS:
                self.open_element(tag, classes, tip)
                return plain.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i):
        plain = PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain:
            self.handle_endtag(plain.group(1).lower())
            return plain.end()
        return super().parse_endtag(i)

    def handle_starttag(self, tag, attrs):
        self.open_element(tag, *_described(attrs))

    def open_element(self, tag: str, classes: list[str], tip: str | None) -> None:
        self.end_text()
        depth = len(self.open_tags)
        own: Text = []

        def text() -> Text:
            if tag not in VOID_ELEMENTS and not (self.open_texts and self.open_texts[-1][1] is own):
                self.open_texts.append((depth, own))
            return own

        for card in self.open_cards:
            try:
                card.file(tag, classes, tip, depth, text)
            except Exception as problem:  # one card's fault must not stop the page
                card.error = card.error or f"{type(problem).__name__}: {problem}"
        if tag == "div" and "list-item" in classes:
            self.cards.append(Card(depth))
            self.open_cards.append(self.cards[-1])
        if tag not in VOID_ELEMENTS:
            self.open_tags.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.end_text()
        if tag not in self.open_tags:
            return
        while self.open_tags.pop() != tag:
            pass
        depth = len(self.open_tags)
        self.open_texts = [t for t in self.open_texts if t[0] < depth]
        self.open_cards = [c for c in self.open_cards if c.depth < depth]

    def handle_data(self, data):
        self.data.append(data)

    def handle_comment(self, data):
        self.end_text()

    def parse_marked_section(self, i, report=1):
        """Read ``<![...]>`` as browsers do: as a comment, whatever it holds."""
        return self.parse_bogus_comment(i)

    def end_text(self):
        """Hand over the text since the last tag as one piece; a bare ``<`` does not split it."""
        if not self.data:
            return
        piece = "".join(self.data).strip()
        self.data.clear()
        if piece and not SILENT_ELEMENTS.intersection(self.open_tags):
            for _, text in self.open_texts:
                text.append(piece)

    def close(self):
        super().close()
        self.end_text()


def cards(html: str | None) -> Iterator[tuple[int, dict | None, list[tuple[str, str]], str | None]]:
    """Yield ``(item_pos, fields | None, pairs, error)`` for every card of a page.

    ``fields`` is None for a card without an anchor (dropped by extraction).  A card that
    fails is reported with its error and the others continue; if the page itself cannot be
    read to its end, that is reported at position 0 after the cards before it.
    """
    if not html:
        return
    page, broken = PageReader(), None
    try:
        page.feed(html)
        page.close()
    except Exception as problem:
        broken = f"page: {type(problem).__name__}: {problem}"
    for position, card in enumerate(page.cards, start=1):
        error, fields, pairs = card.error, None, []
        if not error:
            try:
                fields = card.fields()
                pairs = card.pairs() if fields is not None else []
            except Exception as problem:
                error, fields = f"{type(problem).__name__}: {problem}", None
        yield position, fields, pairs, error
    if broken:
        yield 0, None, [], broken
