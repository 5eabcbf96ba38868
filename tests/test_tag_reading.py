"""Every way to write a tag gives the same card (all markup is made up)."""

from html.parser import HTMLParser

from chargegrid.operators.html_cards import cards

CARD = (
    '<div class="list-item"><a class="title" href="/car/{n}"><span class="hidden">x</span><span>Acme</span>'
    '<span class="model">One &amp; only</span></a><div class="icons-row-1"><span data-tooltip="All &quot;Wheel&quot;"></span></div>'
    '<div class="specs"><div><span class="label">Weight</span><span>9 kg</span></div></div></div>'
)


def test_other_forms_of_a_tag_give_the_same_card():
    plain = list(cards(CARD))
    assert plain[0][1]["drivetrain"] == 'All "Wheel"' and plain[0][1]["model"] == "One & only"
    spaced = CARD.replace('">', '" >').replace("</span>", "</span >").replace("<div ", "<DIV\n")
    assert list(cards(spaced)) == plain
    assert list(cards(CARD.replace('class="label"', "class=label").replace('class="model"', "class='model'"))) == plain
    assert list(cards(CARD.replace("/car/", "/car/" + "9" * 1000))) == plain


def test_markup_inside_raw_elements_is_no_card():
    assert list(cards(f"<script>{CARD}</script>")) == []
    assert len(list(cards(f'<script type="text/plain">{CARD}</script>{CARD}'))) == 1


def test_repeated_tags_are_not_taken_apart_again(monkeypatch):
    slow = []
    read = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: slow.append(i) or read(self, i))
    assert len(list(cards(CARD * 50))) == 50
    assert slow == []
