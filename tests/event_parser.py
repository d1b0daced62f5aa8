"""Record extraction with the standard library's event parser, to compare with the library's tokenizer."""

from __future__ import annotations

from html.parser import HTMLParser

from shelfwatch.functions.html import _Builder


class EventParser(HTMLParser):
    def __init__(self, builder: _Builder):
        super().__init__(convert_charrefs=True)
        self.builder = builder

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, {k: ("" if v is None else v) for k, v in attrs})

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def extract_by_events(html: str, specs: tuple) -> list:
    builder = _Builder(specs)
    parser = EventParser(builder)
    parser.feed(html)
    parser.close()
    return [(r.spec_idx, r.card_idx, r.values) for r in builder.finish()]
