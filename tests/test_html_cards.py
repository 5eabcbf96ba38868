"""Card extraction rules on small pages written for these tests (all markup is made up)."""

from chargegrid.operators.html_cards import cards


def _card(inner: str) -> str:
    return f'<div class="list-item">{inner}</div>'


def _one(html):
    out = list(cards(html))
    assert len(out) == 1
    return out[0]


def test_full_card():
    html = _card(
        '<a class="title" href="#"><span class="hidden">x</span><span>Acme</span><span class="model">One</span></a>'
        '<div class="icons"><div class="icons-row-1"><span data-tooltip=" All Wheel Drive "></span></div>'
        '<div class="icons-row-2"><span data-tooltip="Market Segment">C</span><span class="tooltip-wrapper">5</span></div></div>'
        '<div class="specs"><div><span class="label">Range*</span><span class="hidden">0</span><span>250 mi</span></div>'
        '<div><span class="label">Weight*</span><span>9 kg</span></div></div>'
        '<div class="price_buy">£39,990</div>'
    )
    pos, fields, pairs, error = _one(html)
    assert pos == 1 and error is None
    assert fields["company"] == "Acme" and fields["model"] == "One"
    assert fields["drivetrain"] == "All Wheel Drive" and fields["class"] == "C" and fields["seat"] == "5"
    assert fields["range_raw"] == "250 mi" and fields["weight"] is None
    assert fields["price_raw"] == "£39,990"
    assert pairs == [("Range*", "250 mi"), ("Weight*", "9 kg")]


def test_no_anchor_is_dropped_but_numbered():
    html = _card("<span>nothing</span>") + _card('<a href="#"><span>Bolt</span></a>')
    out = list(cards(html))
    assert out[0][1] is None and out[1][0] == 2 and out[1][1]["company"] == "Bolt"


def test_model_split_by_tags_and_entities():
    html = _card('<a class="title"><span>Dart &amp; Co</span><span class="model">Model <b>3</b></span></a>')
    fields = _one(html)[1]
    assert fields["model"] == "Model3" and fields["company"] == "Dart & Co"


def test_class_from_tooltip_and_prices():
    html = _card('<a class="title"><span>A</span></a><span data-tooltip="Market Segment: C"></span><div class="price_buy">€39,990</div>')
    fields = _one(html)[1]
    assert fields["class"] == "C" and fields["price_raw"] is None
    html = _card('<a class="title"><span>A</span></a><div class="price_buy">*£39,990</div>')
    assert _one(html)[1]["price_raw"] is None


def test_last_label_wins_and_hidden_only_value():
    html = _card(
        '<a class="title"><span>A</span></a><div class="specs">'
        '<div><span class="label">Range</span><span>100 mi</span></div>'
        '<div><span class="label">Range*</span><span>200 mi</span></div>'
        '<div><span class="label">Battery</span><span class="hidden">50 kWh</span></div></div>'
    )
    fields = _one(html)[1]
    assert fields["range_raw"] == "200 mi" and fields["battery"] == ""


def test_scripts_comments_void_tags_and_stray_end_tags():
    html = (
        "<script>var t = \"<div class='list-item'><a><span>Fake</span></a></div>\";</script>"
        "<!-- <div class='list-item'><a><span>Ghost</span></a></div> -->"
        + _card('<a class="title"><span>Real<br>Name</span></a></p></span>')
    )
    out = list(cards(html))
    assert len(out) == 1 and out[0][1]["company"] == "RealName"


def test_anchor_without_title_class():
    html = _card('<a href="#"><span class="model">M</span><span>Maker</span></a><a class="other"><span>X</span></a>')
    fields = _one(html)[1]
    assert fields["company"] == "Maker" and fields["model"] == "M"


def test_empty_and_missing_html():
    assert list(cards(None)) == [] and list(cards("")) == [] and list(cards("<p>no cards</p>")) == []


def test_text_with_a_bare_sign_stays_whole():
    assert _one(_card('<a class="title"><span>A < B</span></a>'))[1]["company"] == "A < B"


def test_malformed_declaration_is_passed_over():
    out = list(cards(_card("<a><span>One</span></a>") + "<![foo[x]]>" + _card("<a><span>Two</span></a>")))
    assert [(pos, fields["company"], error) for pos, fields, _, error in out] == [(1, "One", None), (2, "Two", None)]


def test_failing_card_and_page_are_reported_beside_their_neighbours(monkeypatch):
    from chargegrid.operators.html_cards import Card, PageReader

    page = "".join(_card(f"<a><span>{name}</span></a>") for name in ("One", "Two", "Three"))
    plain = Card.fields
    monkeypatch.setattr(Card, "fields", lambda self: plain(self) if plain(self)["company"] != "Two" else 1 / 0)
    out = list(cards(page))
    assert [f and f["company"] for _, f, _, _ in out] == ["One", None, "Three"]
    assert [e for _, _, _, e in out] == [None, "ZeroDivisionError: division by zero", None]
    monkeypatch.setattr(PageReader, "handle_comment", lambda self, data: 1 / 0)
    out = list(cards(_card("<a><span>One</span></a>") + "<!-- x -->" + _card("<a></a>")))
    assert [(pos, error is None) for pos, _, _, error in out] == [(1, True), (0, False)]


def test_nested_cards_and_scopes():
    inner = _card('<a><span>Inner</span></a><div class="price_buy">£1</div>')
    outer = _card('<a class="title"><span>Outer</span></a><i class="icons-row-1"></i><b data-tooltip="no"></b>' + inner)
    first, second = list(cards(outer))
    assert first[1]["company"] == "Outer" and first[1]["price_raw"] == "£1" and first[1]["drivetrain"] == ""
    assert second[1]["company"] == "Inner"


def test_pages_are_read_few_at_a_time():
    import pyarrow as pa

    from chargegrid.operators.extract import PAGES_AT_ONCE, _card_batches, _count_batches

    # A made-up page with one card.
    html = '<div class="list-item"><a class="title" href="/x"><span>Skyra</span> One</a></div>'
    n = 2 * PAGES_AT_ONCE + 1
    sent = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "html": [html] * n})
    for read in (_card_batches, _count_batches):
        got = [b.column("page_id").to_pylist() for b in read([sent])]
        assert len(got) == 3 and sum(got, []) == list(range(n))
