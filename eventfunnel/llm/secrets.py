"""Credentials in texts, also inside encoded and compressed layers."""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventfunnel.llm.common import texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
# One line or several, up to the dashes that close a PEM block: encoders wrap long output.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*(?!-----)[A-Za-z0-9+/_-]+)*"
                    r"(?:(?:[ \t]*\r?\n[ \t]*)?=){0,2}(?![A-Za-z0-9+/_=-])")
# One fast scan by Arrow decides which texts can hold a secret or a layer at all.
WORTH_A_LOOK = (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
                r"""|%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{16}""")
# A compressed layer is unpacked and scanned in pieces of this size, so that memory stays bounded.
UNPACK_BYTES = 1 << 20


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of the secrets written openly, by place and then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], x[2]))


class Layer:
    """A decoded text and where it comes from in the document.

    ``place`` is one span for the whole text, as all of what is unpacked from an encoded value
    has; otherwise ``starts`` and ``ends`` hold the span of every character.  ``block`` is the
    span of the wrapped lines that the text is only one line of.
    """

    def __init__(self, text: str, place: tuple[int, int] | None = None, starts=(), ends=(),
                 block: tuple[int, int] | None = None):
        self.text, self.place, self.starts, self.ends, self.block = text, place, starts, ends, block

    def span(self, start: int, end: int) -> tuple[int, int]:
        return self.place or (self.starts[start], self.ends[end - 1])


def _spliced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match replaced by what ``decode`` makes of it; None if nothing changes."""
    if layer.place:
        text, n = pattern.subn(decode, layer.text)
        return Layer(text, layer.place, block=layer.block) if n else None
    text, starts, ends, at = [], array("q"), array("q"), 0
    for m in pattern.finditer(layer.text):
        new = decode(m)
        text += [layer.text[at:m.start()], new]
        starts.extend(layer.starts[at:m.start()])
        ends.extend(layer.ends[at:m.start()])
        a, b = layer.span(m.start(), m.end())
        starts.extend([a] * len(new))
        ends.extend([b] * len(new))
        at = m.end()
    if not text:
        return None
    text.append(layer.text[at:])
    starts.extend(layer.starts[at:])
    ends.extend(layer.ends[at:])
    return Layer("".join(text), starts=starts, ends=ends, block=layer.block)


def _percent(m: re.Match) -> str:
    return bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")


def _readings(data: bytes) -> Iterator[str]:
    """The data as text; bytes that are none are replaced, so that they hide nothing beside them."""
    yield data.decode("utf-8", "replace")
    if b"\0" in data:  # as every ASCII letter has in UTF-16
        yield data.decode("utf-16-le", "replace")
        yield data.decode("utf-16-be", "replace")


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The pieces of gzip or zlib streams, one behind the other, or nothing; pieces overlap so that no secret is cut."""
    tail = b""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] << 8 | data[1]) % 31 == 0:
        reader = zlib.decompressobj(47)
        try:
            while not reader.eof:
                piece = reader.decompress(data, UNPACK_BYTES)
                data = reader.unconsumed_tail
                if piece:
                    yield tail + piece
                    tail = piece[-4096:]
                elif not data and not reader.eof:
                    return
        except zlib.error:
            return
        data = reader.unused_data.lstrip(b"\0")  # zeros may fill the space between streams


def _encoded(m: re.Match) -> Iterator[tuple[int, int, str, tuple[int, int] | None]]:
    """``(start, end, characters, block)`` of what may be one encoded value in a match of ``BASE64``.

    Lines of one length, with a shorter one after them, are a wrapped value.  A list of values
    looks the same, so every line is given alone too, after the block it stands in.
    """
    lines = [(m.start() + x.start(), m.start() + x.end(), x[0]) for x in re.finditer(r"\S+", m[0])]
    sizes = [len(x) for _, _, x in lines]
    first, block = 0, None
    while first < len(lines):
        last = first
        while last + 1 < len(lines) and sizes[last + 1] == sizes[first]:
            last += 1
        end = last + 1 + (last + 1 < len(lines) and sizes[last + 1] < sizes[first])
        if end - first > 1 and sizes[first] >= 16:
            block = lines[first][0], lines[end - 1][1]
            yield *block, "".join(x for _, _, x in lines[first:end]), None
        for a, b, x in lines[first:last + 1]:
            if len(x.rstrip("=")) >= 16:
                yield a, b, x, block if block and b <= block[1] else None
        first = last + 1


def _inner_layers(layer: Layer) -> Iterator[Layer]:
    """Each text found one step below ``layer``."""
    if "%" in layer.text and (below := _spliced(layer, PERCENT, _percent)):
        yield below
    if "\\" in layer.text and (below := _spliced(layer, UNICODE, lambda m: chr(int(m[1] or m[2], 16)))):
        yield below
    for m in BASE64.finditer(layer.text):
        for start, end, raw, block in _encoded(m):
            raw = raw.rstrip("=")
            raw = raw[:len(raw) - (len(raw) % 4 == 1)]  # a character left over holds no byte
            data = base64.b64decode(raw.translate({45: 43, 95: 47}) + "=" * (-len(raw) % 4), validate=True)
            a, b = layer.span(start, end)
            for piece in chain([data], _unpacked(data)):
                for text in _readings(piece):
                    yield Layer(text, (a, b), block=layer.block or block and layer.span(*block))


def find_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, end, kind, depth)`` of every secret; depth 0 is the text itself.

    Opened layers wait in a worklist while what they decode to is scanned and opened in turn,
    until nothing new appears.  Of a large layer only the piece at hand is unpacked.  A text
    seen before, at any depth, is not opened again, so layers that decode to each other end;
    where it stands once more, the secrets found in it are reported there too.  A secret of an
    inner layer is placed at the part of the document that encodes it; one that an outer layer
    already reports there is not repeated.
    """
    found = {(a, b, k): 0 for a, b, k in plain_secrets(text)}
    if not ("%" in text or "\\" in text or BASE64.search(text)):
        return _listed(found)
    index = range(len(text) + 1)
    inside: dict[bytes, dict[int, int]] = {_digest(text): {}}  # kinds in a text seen before -> layers around them
    opened = [(_inner_layers(Layer(text, starts=index[:-1], ends=index[1:])), {})]

    def report(layer: Layer, span: tuple[int, int], kind: int, depth: int) -> None:
        for level, (_, kinds) in enumerate(opened):
            kinds[kind] = min(depth - level, kinds.get(kind, depth))
        if not layer.block or (*layer.block, kind) not in found:
            found[*span, kind] = min(depth, found.get((*span, kind), depth))

    while opened:
        below = next(opened[-1][0], None)
        if below is None:
            opened.pop()
            continue
        key, depth = _digest(below.text), len(opened)
        if key in inside:
            for k, d in list(inside[key].items()) if below.place else ():
                report(below, below.place, k, depth + d)
            continue
        kinds = inside[key] = {}
        for a, b, k in plain_secrets(below.text):
            kinds[k] = 0
            report(below, below.span(a, b), k, depth)
        opened.append((_inner_layers(below), kinds))
    return _listed(found)


def _digest(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _listed(found: dict[tuple[int, int, int], int]) -> list[tuple[int, int, int, int]]:
    return sorted(((a, b, k, d) for (a, b, k), d in found.items()), key=lambda x: (x[0], x[2], x[1]))


def redact(text: str, spans: list[tuple[int, int, int, int]], mark: str = "[secret]") -> str:
    """The text with every span, overlapping ones merged, replaced by ``mark``."""
    out, at = [], 0
    for a, b, _, _ in spans:
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every secret of every text.

    Returns one row per input row: ``doc_id`` and ``secrets``, an array of ``kind`` (assign,
    access or hex), ``start`` and ``end`` in code points, end exclusive, and ``depth``, the
    number of layers around it.  A null or empty text has none.  Other columns are not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            worth = pc.match_substring_regex(b.column(1), WORTH_A_LOOK).to_pylist()
            out = [[{"kind": KINDS[k], "start": s, "end": e, "depth": d} for s, e, k, d in find_secrets(t.as_py())]
                   if w else [] for t, w in zip(b.column(1), worth)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out, pa.list_(span))], names=["doc_id", "secrets"])

    return texts(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, secrets array<struct<kind:string,start:long,end:long,depth:long>>")


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its secrets replaced by a mark in ``text_col``; every row and column stays, nulls too."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            worth = pc.match_substring_regex(b.column(at), WORTH_A_LOOK).to_pylist()
            out = [redact(s, find_secrets(s)) if w else s for t, w in zip(b.column(at), worth) for s in [t.as_py()]]
            cols = list(b.columns)
            cols[at] = pa.array(out, b.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(cols, schema=b.schema)

    return docs.mapInArrow(run, docs.schema)
