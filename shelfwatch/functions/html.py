"""Record extraction from HTML documents.

A record is an element matching a selector; each field is the text or an
attribute of the first descendant matching the field's selector.  This is the
only Python that runs inside Spark tasks: ``extract_arrow_batches`` is handed
to ``DataFrame.mapInArrow`` and parses each document of an Arrow batch.  Documents that
close every element they open, in order, are cut at their tags and paired up as arrays
(``_regular_records``); any other is read tag by tag, keeping a stack of open elements.

Matching follows the common HTML-soup rules: a one-word class matches any of
an element's classes, a class with spaces must equal the whole attribute,
search is recursive (nested records are records too), text is all descendant
text joined with no separator or trimming, entities decoded.  An end tag closes
everything opened after its most recent open element of that name; an end tag
with no open element is ignored; void elements never hold children.
"""

from __future__ import annotations

from dataclasses import dataclass, field
import re
from html import unescape
from itertools import count, groupby, repeat
from operator import itemgetter
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())


@dataclass(frozen=True)
class Cond:
    """One attribute test: ``word`` (one of the space separated words), ``equals``
    (whole value) or ``contains`` (substring)."""

    attr: str
    mode: str
    value: str

    def test(self, attrs: dict, class_words: tuple) -> bool:
        if self.mode == "word":
            words = class_words if self.attr == "class" else tuple((attrs.get(self.attr) or "").split())
            return self.value in words
        actual = attrs.get(self.attr)
        if actual is None:
            return False
        if self.mode == "equals":
            return actual == self.value
        return self.value in actual


@dataclass(frozen=True)
class Selector:
    """A tag name (None for any) and alternative condition sets; an element matches
    when its tag matches and all conditions of any one alternative hold."""

    tag: str | None
    alternatives: tuple = ((),)

    def maybe(self, raw: str) -> bool:
        """False when the raw attribute text (free of entities) cannot satisfy any
        alternative, because a required value does not occur in it."""
        return any(all(c.value in raw for c in conds) for conds in self.alternatives)

    def matches(self, tag: str, attrs: dict, class_words: tuple) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        for conds in self.alternatives:
            if all(c.test(attrs, class_words) for c in conds):
                return True
        return False


def css(tag: str | None = None, *, cls: str | None = None, **attrs: str) -> Selector:
    """Build a selector.  ``cls`` with one word matches a class word; with spaces it
    must equal the class attribute.  Other keywords are exact attribute values
    (``data_testid`` names ``data-testid``)."""
    conds = []
    if cls is not None:
        conds.append(Cond("class", "equals" if " " in cls else "word", cls))
    for name, value in attrs.items():
        conds.append(Cond(name.replace("_", "-"), "equals", value))
    return Selector(tag, (tuple(conds),))


def any_of(*selectors: Selector) -> Selector:
    """Selector matching any of the given selectors of one tag name."""
    tags = {s.tag for s in selectors}
    if len(tags) != 1:
        raise ValueError("any_of needs selectors of one tag name")
    return Selector(tags.pop(), tuple(alt for s in selectors for alt in s.alternatives))


def attr_contains(tag: str, attr: str, value: str) -> Selector:
    return Selector(tag, ((Cond(attr, "contains", value),),))


@dataclass(frozen=True)
class Field:
    """A record field: the first descendant matching ``selector``.

    ``attr`` takes that element's attribute (null when it lacks it) instead of
    its text; ``exists`` gives '1' when there is such an element; ``within``
    restricts the search to the first descendant matching ``within``.
    """

    name: str
    selector: Selector
    attr: str | None = None
    exists: bool = False
    within: Selector | None = None


@dataclass(frozen=True)
class RecordSpec:
    """Records of one kind: elements matching ``record`` (the whole document when
    None) and their fields."""

    name: str
    record: Selector | None
    fields: tuple = field(default_factory=tuple)


class _Record:
    __slots__ = ("spec_idx", "card_idx", "values", "done", "within")

    def __init__(self, spec_idx: int, card_idx: int, n_fields: int):
        self.spec_idx = spec_idx
        self.card_idx = card_idx
        self.values = [None] * n_fields
        self.done = [False] * n_fields
        self.within = [0] * n_fields


#: Tags whose meaning is kept.  Pages repeat the same few tags on every card.
KEPT_TAGS = 20_000

# What a tag does: nothing, end an element, open one without anything of interest, or open another.
_NOTHING, _END, _PLAIN, _OPEN = range(4)


class _Tags(dict):
    """What each tag, as written, means to the selectors of ``specs``: (step, name, plan, closed).

    A plan is None if no selector matches, else the specs whose records the element
    opens, the matching fields of each spec, and the element's attributes.  Fields are
    (index, field, matches ``within``, matches ``selector``).  A closed tag ends its own element.
    """

    def __init__(self, specs: tuple):
        self.specs = specs
        selectors = [s for spec in specs for s in
                     (spec.record, *(f.selector for f in spec.fields), *(f.within for f in spec.fields)) if s is not None]
        self.selectors = {name: [s for s in selectors if s.tag in (None, name)] for name in {None, *(s.tag for s in selectors)}}
        self.nesting = _Nesting(self)

    def meaning(self, m: re.Match) -> tuple:
        """The meaning of a match of ``_TOKEN``."""
        end_name, start_name, rest = m.groups()
        if end_name is not None:
            return _END, end_name.lower(), None, False
        if start_name is None:
            return _NOTHING, None, None, False
        name = start_name.lower()
        plan = self.plan(name, rest)
        closed = rest.endswith("/") and not _OPEN_VALUE.search(rest)
        if plan is None and name in VOID_ELEMENTS:
            return _NOTHING, name, plan, closed
        return _OPEN if plan is not None or closed or name in _RAW_TEXT else _PLAIN, name, plan, closed

    def learn(self, m: re.Match) -> tuple:
        """The meaning of a match of ``_TOKEN`` that is not known yet."""
        meaning = self.meaning(m)
        if meaning[1] is not None:
            if len(self) >= KEPT_TAGS:
                self.clear()
            self[m[0]] = meaning
        return meaning

    def plan(self, tag: str, attrs):
        """The plan of a start tag; ``attrs`` is a dict or the raw attribute text."""
        raw = attrs if isinstance(attrs, str) else None
        quick = raw is not None and "&" not in raw
        own = self.selectors.get(tag, self.selectors[None])
        if not own or quick and not any(s.maybe(raw) for s in own):
            return None
        parsed = None

        def test(selector: Selector | None) -> bool:
            nonlocal parsed
            if selector is None or selector.tag not in (None, tag) or quick and not selector.maybe(raw):
                return False
            if parsed is None:
                ad = attrs if raw is None else _attributes(raw)
                cls = ad.get("class")
                parsed = (ad, tuple(cls.split()) if cls else ())
            return selector.matches(tag, *parsed)

        opened = tuple(i for i, spec in enumerate(self.specs) if test(spec.record))
        fields = [tuple(hit for hit in ((fi, f, test(f.within), test(f.selector)) for fi, f in enumerate(spec.fields)) if hit[2] or hit[3])
                  for spec in self.specs]
        return (opened, fields, parsed[0]) if opened or any(fields) else None


class _Irregular(Exception):
    """The document must be read tag by tag."""


# What a tag does to the nesting, in the low bits of its code.  The selectors it matches
# and the number of its element name are in the bits above.
_ENDS, _OPENS, _RAW = 1, 2, 4
_FIRST_SELECTOR, _FIRST_NAME = 3, 44


class _Nesting(dict):
    """A code for each tag, as written, and the attributes of those that a selector matches."""

    def __init__(self, tags: _Tags):
        self.tags = tags
        self.attrs: dict = {}
        self.names: dict = {}
        bits = (1 << i for i in count(_FIRST_SELECTOR))
        #: Bits of each spec's record, and of each field's selector and ``within``.
        self.bits = [(next(bits), [(next(bits), next(bits) if f.within else 0) for f in spec.fields]) for spec in tags.specs]
        self.usable = next(bits) <= 1 << _FIRST_NAME

    def __missing__(self, tag: str) -> int:
        m = _TOKEN.fullmatch(tag)
        if m is None or tag.startswith("<!--") and not (tag.endswith("-->") and len(tag) >= 7):
            raise _Irregular
        step, name, plan, closed = self.tags.meaning(m)
        code = 0
        if step == _END:
            code = _ENDS
        elif step != _NOTHING and not closed and name not in VOID_ELEMENTS:
            code = _OPENS | (_RAW if name in _RAW_TEXT else 0)
        if code:
            number = self.names.setdefault(name, len(self.names))
            if number >> 63 - _FIRST_NAME:
                raise _Irregular
            code |= number << _FIRST_NAME
        if plan is not None:
            opened, fields, self.attrs[tag] = plan
            for i, (record, of_fields) in enumerate(self.bits):
                code |= record if i in opened else 0
                for fi, _, in_within, in_selector in fields[i]:
                    code |= (of_fields[fi][0] if in_selector else 0) | (of_fields[fi][1] if in_within else 0)
        self[tag] = code
        return code

    def codes(self, tags: list) -> np.ndarray:
        if len(self) >= KEPT_TAGS:
            for kept in (self, self.attrs, self.names):
                kept.clear()
        return np.fromiter(map(self.__getitem__, tags), np.int64, len(tags))


class _Builder:
    """Element stack and open records, fed with start tags, end tags and text.

    An open element is on ``stack`` by its name alone if nothing ends with it, else as
    its name, records, captures and searched fields.
    """

    def __init__(self, specs: tuple, tags: _Tags | None = None):
        self.specs = specs
        self.tags = _Tags(specs) if tags is None else tags
        self.stack: list = []
        self.active: list = []
        self.captures: list = []
        self.records: list = []
        self.counters = [0] * len(specs)
        for i, spec in enumerate(specs):
            if spec.record is None:
                self._open_record(i, None)

    def _open_record(self, spec_idx: int, entry) -> None:
        self.counters[spec_idx] += 1
        rec = _Record(spec_idx, self.counters[spec_idx], len(self.specs[spec_idx].fields))
        self.records.append(rec)
        self.active.append(rec)
        if entry is not None:
            entry[1].append(rec)

    def start(self, tag: str, attrs: dict) -> None:
        """Open an element with these attributes."""
        self.open(tag, self.tags.plan(tag, attrs))

    def open(self, tag: str, plan: tuple | None) -> None:
        """Open an element that means ``plan`` to the selectors."""
        entry = tag
        if plan is not None:
            opened, fields, ad = plan
            entry = (tag, [], [], [])
            for rec in self.active:
                for fi, f, in_within, in_selector in fields[rec.spec_idx]:
                    if rec.done[fi]:
                        continue
                    if f.within is None:
                        self._resolve(rec, fi, f, ad, entry)
                    elif rec.within[fi] == 0:
                        if in_within:
                            rec.within[fi] = 1
                            entry[3].append((rec, fi))
                    elif rec.within[fi] == 1 and in_selector:
                        self._resolve(rec, fi, f, ad, entry)
            for si in opened:
                self._open_record(si, entry)
        if tag not in VOID_ELEMENTS:
            self.stack.append(entry)
        elif plan is not None:
            self._close(entry)

    def _resolve(self, rec, fi: int, f, ad: dict, entry) -> None:
        rec.done[fi] = True
        if f.exists:
            rec.values[fi] = "1"
        elif f.attr is not None:
            rec.values[fi] = ad.get(f.attr)
        else:
            cap = (rec, fi, [])
            self.captures.append(cap)
            entry[2].append(cap)

    def end(self, tag: str) -> None:
        stack = self.stack
        for i in range(len(stack) - 1, -1, -1):
            entry = stack[i]
            if entry == tag or entry[0] == tag and entry.__class__ is tuple:
                while len(stack) > i:
                    entry = stack.pop()
                    if entry.__class__ is tuple:
                        self._close(entry)
                return

    def data(self, text: str) -> None:
        for cap in self.captures:
            cap[2].append(text)

    def _close(self, entry) -> None:
        _, records, captures, searched = entry
        for cap in captures:
            rec, fi, parts = cap
            rec.values[fi] = "".join(parts)
            self._drop(self.captures, cap)
        for rec in records:
            self._drop(self.active, rec)
        for rec, fi in searched:
            rec.within[fi] = 2

    @staticmethod
    def _drop(items: list, item) -> None:
        if items[-1] is item:
            items.pop()
        else:
            items.remove(item)

    def finish(self) -> list:
        while self.stack:
            entry = self.stack.pop()
            if entry.__class__ is tuple:
                self._close(entry)
        for rec, fi, parts in self.captures:
            rec.values[fi] = "".join(parts)
        self.captures = []
        return self.records


# One pass over a document: comments, declarations, end tags and start tags
# (quoted attribute values may hold '>'); text is what lies between matches.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<![^<>]*>"
    r"|<\?[^<>]*>"
    r"|</([a-zA-Z][^\s/<>]*+)[^<>]*+>"
    r"|<([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>]++)*+)>",
    re.S)
_ATTR = re.compile(r"""([^\s/>"'=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW_TEXT = {name: re.compile(r"</%s(?=[\s/>])" % name, re.I) for name in ("script", "style")}


def _decoded(text: str) -> str:
    """``text`` with its character references decoded."""
    if "&" not in text:
        return text
    try:
        return unescape(text)
    except ValueError:  # a numeric reference of thousands of digits is no character and stays as written
        return text


def _attributes(text: str) -> dict:
    ad = {}
    for m in _ATTR.finditer(text):
        dq, sq, bare = m.group(2), m.group(3), m.group(4)
        value = dq if dq is not None else sq if sq is not None else bare
        if value is None:
            ad[m.group(1).lower()] = ""
        else:
            ad[m.group(1).lower()] = _decoded(value)
    return ad


# An attribute value without quotes that runs to the end of its tag, slash included.
_OPEN_VALUE = re.compile(r"""=\s*[^\s"'][^\s]*/\Z""")


def _tokenize(doc: str, builder: _Builder) -> None:
    """Feed a builder by scanning the document with compiled regular expressions.

    Text is only sliced and decoded while some field is capturing it.
    """
    pos = 0
    skip_to = 0
    captures, stack, tags = builder.captures, builder.stack, builder.tags
    for m in _TOKEN.finditer(doc):
        start, end = m.span()
        if start < skip_to:
            continue
        if captures and start > pos:
            text = _decoded(doc[pos:start])
            for cap in captures:
                cap[2].append(text)
        pos = end
        step, tag, plan, closed = tags.get(m[0]) or tags.learn(m)
        if step == _PLAIN:
            stack.append(tag)
        elif step == _END:
            # Most tags hold nothing of interest and end the element opened last.
            if stack and stack[-1] == tag:
                stack.pop()
            else:
                builder.end(tag)
        elif step == _OPEN:
            builder.open(tag, plan)
            if closed:
                builder.end(tag)
            elif tag in _RAW_TEXT:
                stop = _RAW_TEXT[tag].search(doc, pos)
                raw_end = stop.start() if stop else len(doc)
                if raw_end > pos and captures:
                    builder.data(doc[pos:raw_end])
                pos = skip_to = raw_end
    if pos < len(doc) and captures:
        builder.data(_decoded(doc[pos:]))


_TAG = re.compile(r"(<[^<>]*>)")
# A script or style element up to its end tag, or to the end of the document; its text may hold anything else.
_RAW_ELEMENT = re.compile(r"(<([sS](?:[cC][rR][iI][pP][tT]|[tT][yY][lL][eE]))(?=[\s/>])[^<>]*+(?<!/)>).*?(?:(?=</(?i:\2)[\s/>])|\Z)", re.S)


def _end_tags(codes: np.ndarray) -> np.ndarray:
    """For each tag that opens an element the place of its end tag, for others their own place; at last -1."""
    ends = np.arange(len(codes) + 1)
    ends[-1] = -1
    step = ((codes & _OPENS) >> 1) - (codes & _ENDS)
    depth = step.cumsum()
    if len(depth) and (depth[-1] != 0 or depth.min() < 0):
        raise _Irregular
    # In order of depth, each opening tag comes directly before the end tag of its element.
    places = step.nonzero()[0]
    level = (depth + (step < 0))[places]
    places = places[level.argsort(kind="stable")]
    opening, ending = places[0::2], places[1::2]
    if (codes[opening] >> _FIRST_NAME != codes[ending] >> _FIRST_NAME).any():
        raise _Irregular
    ends[opening] = ending
    return ends


def _regular_records(doc: str, specs: tuple, tags: _Tags) -> list:
    """The records of a document whose elements all end in order, as ``extract`` returns them.

    Raises ``_Irregular`` for other documents, and where a tag can't be told from text so simply.
    """
    doc = _RAW_ELEMENT.sub(r"\1", doc)
    parts = _TAG.split(doc)
    found = parts[1::2]
    # Each '<' must begin a tag: others are text, or belong to quoted values and comments with tags in them.
    if doc.count("<") != len(found) or not tags.nesting.usable:
        raise _Irregular
    codes = tags.nesting.codes(found)
    ends = _end_tags(codes)
    raw = (codes & _RAW).nonzero()[0]
    if (ends[raw] != raw + 1).any():
        raise _Irregular

    def first_inside(bit: int, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first tag with ``bit`` inside each element, and its end; both -1 if there is none."""
        places = np.append((codes & bit).nonzero()[0], len(codes))
        at = places[places.searchsorted(start, "right")]
        at[at >= end] = -1
        return at, ends[at]

    def values(f: Field, at: list, end: list) -> list:
        if f.exists:
            return ["1" if e >= 0 else None for e in end]
        if f.attr is not None:
            return [tags.nesting.attrs[found[a]].get(f.attr) if e >= 0 else None for a, e in zip(at, end)]
        texts = [parts[2 * a + 2] if e == a + 1 else "".join(parts[2 * a + 2:2 * e + 1:2]) if e >= 0 else None for a, e in zip(at, end)]
        if "&" in doc:
            for i, text in enumerate(texts):
                if text and "&" in text:
                    texts[i] = "".join(map(_decoded, parts[2 * at[i] + 2:2 * end[i] + 1:2]))
        return texts

    rows = []
    for i, (spec, (record, bits)) in enumerate(zip(specs, tags.nesting.bits)):
        if spec.record is None:
            start, end = np.array([-1]), np.array([len(found)])
        else:
            start = (codes & record).nonzero()[0]
            end = ends[start]
        columns = []
        for f, (selector, within) in zip(spec.fields, bits):
            at, to = first_inside(selector, *(first_inside(within, start, end) if f.within else (start, end)))
            if len(raw) and not f.exists and f.attr is None and (raw.searchsorted(at) < raw.searchsorted(to)).any():
                raise _Irregular
            columns.append(values(f, at.tolist(), to.tolist()))
        rows += zip(start.tolist(), repeat(i), count(1), map(list, zip(*columns)) if columns else ([] for _ in start))
    if len(specs) > 1:
        rows.sort(key=lambda row: row[:2])
    return [row[1:] for row in rows]


def extract(html: str, specs: tuple, tags: _Tags | None = None) -> list:
    """All records of ``specs`` in one document, in document order of their start tags.

    Returns ``(spec_index, card_idx, values)`` triples; ``card_idx`` counts from 1
    per spec.  Malformed markup is no error: unclosed elements end with the document.
    ``tags`` may carry what was found out about tags from one document to the next.
    """
    tags = _Tags(specs) if tags is None else tags
    try:
        return _regular_records(html, specs, tags)
    except _Irregular:
        pass
    builder = _Builder(specs, tags)
    _tokenize(html, builder)
    records = builder.finish()
    return [(r.spec_idx, r.card_idx, r.values) for r in records]


def output_fields(specs: tuple) -> list:
    """Union of field names over the specs, in first-seen order."""
    names: list = []
    for spec in specs:
        for f in spec.fields:
            if f.name not in names:
                names.append(f.name)
    return names


def extract_arrow_batches(batches: Iterable[pa.RecordBatch], specs: tuple, keep: list,
                          html_col: str = "html", chunk_rows: int = 256,
                          headers: bool = False, by: str | None = None) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: one output row per record of every document.

    ``keep`` columns of the input row are repeated on each of its records; the
    output adds ``record`` (spec name), ``card_idx`` and one string column per
    field.  With ``headers`` every non-empty document also gets one row with a
    null ``record`` and ``card_idx`` 0, so callers can reason about documents
    without reading them again.  ``by`` is a column that names each document's
    one spec; without it every document is searched for all of them.  Input batches are processed in slices of
    ``chunk_rows`` documents so memory stays bounded by the slice, not the batch.
    """
    names = output_fields(specs)
    slot = {n: i for i, n in enumerate(names)}
    spec_slots = [[slot[f.name] for f in spec.fields] for spec in specs]
    spec_names = [spec.name for spec in specs]
    single = {spec.name: (i, (spec,), _Tags((spec,))) for i, spec in enumerate(specs)}
    every = (0, specs, _Tags(specs))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_rows):
            part = batch.slice(start, chunk_rows)
            docs = part.column(part.schema.get_field_index(html_col)).to_pylist()
            chosen = [single.get(name, (0, (), None)) for name in part.column(by).to_pylist()] if by else [every] * len(docs)
            src, kinds, cards = [], [], []
            cols = [[] for _ in names]
            for i, doc in enumerate(docs):
                if not doc:
                    continue
                if headers:
                    src.append(i)
                    kinds.append(None)
                    cards.append(0)
                    for c in cols:
                        c.append(None)
                first, own, tags = chosen[i]
                for spec_idx, records in groupby(extract(doc, own, tags), itemgetter(0)):
                    _, numbers, values = zip(*records)
                    n = len(numbers)
                    src += [i] * n
                    kinds += [spec_names[first + spec_idx]] * n
                    cards += numbers
                    found = dict(zip(spec_slots[first + spec_idx], zip(*values)))
                    for s, c in enumerate(cols):
                        c += found.get(s) or [None] * n
            kept = pa.Table.from_batches([part.select(keep)]).take(pa.array(src, type=pa.int64()))
            arrays = [kept.column(k).combine_chunks() for k in keep]
            arrays += [pa.array(kinds, type=pa.string()), pa.array(cards, type=pa.int32())]
            arrays += [pa.array(c, type=pa.string()) for c in cols]
            yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["record", "card_idx"] + names)
