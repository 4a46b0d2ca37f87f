"""Secrets in whole texts: known credential formats, and strings that do not compress.

A random key costs nearly its own length when it is compressed, an identifier next to nothing
once the compressor knows the surrounding text and common names. So a long string near a word
such as ``secret`` is reported if it adds many compressed bytes to what surrounds it. So are the
strings that adjoin it, as the lines of a private key do.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import log
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tidelog.llm.words import slices, text_column

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Shortest value of an assignment.
ASSIGNED = 12

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"passw|secret|token|key|credential|auth|bearer|private|signature|cookie|session", re.IGNORECASE)
#: The short last line of a key.
LAST_LINE = re.compile(r"\W*([A-Za-z0-9+/=]{1,15})\W*?-----END")
#: Characters on each side of a candidate in which a sensitive word counts, and that prime the compressor.
NEAR, AROUND = 48, 400
#: Share of a random string's compressed bytes from which a string counts as random. Identifiers have about 0.7.
NOVEL = 0.85
#: Alphabets of random strings, the narrowest first.
ALPHABETS = [digits, digits + "ABCDEF", digits + "abcdef", ascii_uppercase, ascii_lowercase, digits + ascii_uppercase,
             digits + ascii_lowercase, ascii_letters, digits + ascii_letters, digits + ascii_letters + "+/_=-"]

#: Names and phrases that are common in code and configuration.
IDENTIFIERS = """
abstract accessToken apiKey application arguments attribute authentication authorization Authorization: Bearer
background boolean callback className clientId clientSecret collection com.example component configuration connection
constructor container content-type continue controller credentials database DEFAULT_TIMEOUT delete description
development directory document element encoding endpoint environment exception expression extends filename
function generator getElementById hostname https://www.example.com/ identifier implementation import initialize
instance integer interface iterator javascript keyboard language length localhost location manager message metadata
middleware module namespace navigation next_page_token node_modules notification number object observer
operation options organization package parameter parent password permission placeholder platform position
primary_key private_key production property protected protocol provider publicKey reference refresh_token registry
repository request_id resource response return schema secret_key security sequence serialize server service
session_id settings signature snapshot specification standard statement static status storage strategy string
structure subscription template temporary timestamp token_type transaction transform undefined unique update
user_name username validation value variable version visibility window workspace ABCDEFGHIJKLMNOPQRSTUVWXYZ
abcdefghijklmnopqrstuvwxyz 0123456789
"""
#: How often letters follow each other in words, and how often they come before another.
LETTER_PAIRS = Counter(a + b for word in re.findall("[a-z]+", IDENTIFIERS.lower())
                       if word != ascii_lowercase for a, b in zip(word, word[1:]))
FIRST_LETTERS = Counter(pair[0] for pair in LETTER_PAIRS.elements())


class Span(NamedTuple):
    start: int
    order: int
    kind: str
    end: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def known_spans(text: str) -> list[Span]:
    """Spans of the known formats by start, then kind: leftmost matches that do not overlap within a kind."""
    spans = [Span(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    for order, kind, pattern in ((1, "access", ACCESS), (2, "hex", HEX)):
        spans += [Span(m.start(), order, kind, m.end()) for m in pattern.finditer(text)]
    return sorted(spans)


def marginal_bytes(text: str, start: int, end: int) -> int:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings and common identifiers."""
    around = text[max(0, start - AROUND):start] + text[end:end + AROUND]
    primed = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False,
                                        write_checksum=False, write_dict_id=False).compress
    return len(compress(text[start:end].encode())) - len(compress(b""))


@lru_cache(maxsize=4096)
def random_bytes(length: int, alphabet: str) -> int:
    """Compressed bytes of a random string."""
    return marginal_bytes("".join(Random(length).choices(alphabet, k=length)), 0, length)


def like_words(string: str) -> bool:
    """Whether the letter pairs of words explain a string without digits better than random letters do."""
    if re.search("[0-9]", string):
        return False
    pairs = [a + b for part in re.findall("[a-z]+", string.lower()) for a, b in zip(part, part[1:])]
    return sum(log(26 * (LETTER_PAIRS[pair] + 0.5) / (FIRST_LETTERS[pair[0]] + 13)) for pair in pairs) >= 0


def is_random(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` adds nearly as many compressed bytes as a random string of its length and alphabet."""
    string = text[start:end]
    if like_words(string):
        return False
    used = set(string.rstrip("="))
    alphabet = next(letters for letters in ALPHABETS if used <= set(letters))
    # Lengths in steps of an eighth: long strings of similar length cost the same for each character.
    length = len(string) if len(string) < 128 else len(string) >> (len(string).bit_length() - 4) << (len(string).bit_length() - 4)
    return marginal_bytes(text, start, end) * length >= NOVEL * random_bytes(length, alphabet) * len(string)


def novel_spans(text: str, known: list[Span]) -> Iterator[Span]:
    """Incompressible strings in sensitive context that no known span covers.

    The context reaches on through incompressible strings with no word between them.
    """
    places = [match.span() for match in CANDIDATE.finditer(text)]
    near = [bool(SENSITIVE.search(text, max(0, start - NEAR), start) or SENSITIVE.search(text, end, end + NEAR))
            for start, end in places]
    novel: dict[int, bool] = {}
    todo = [i for i, sensitive in enumerate(near) if sensitive]
    while todo:
        i = todo.pop()
        if i in novel:
            continue
        start, end = places[i]
        novel[i] = is_random(text, start, end)
        if novel[i]:
            todo += [j for j in (i - 1, i + 1) if 0 <= j < len(places)
                     and not re.search(r"\w", text[places[min(i, j)][1]:places[max(i, j)][0]])]
    # Of the known spans that start before a string, does the farthest reach its end?
    starts, reach = [span.start for span in known], list(accumulate((span.end for span in known), max))
    for i in sorted(i for i in novel if novel[i]):
        found = [places[i]]
        if last := LAST_LINE.match(text, places[i][1]):
            found.append(last.span(1))
        for start, end in found:
            before = bisect_right(starts, start)
            if not before or reach[before - 1] < end:
                yield Span(start, 3, "novel", end)


def redact(text: str, spans: list[Span], mark: str) -> str:
    """The text with every stretch of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def _scanned(text: str) -> list[Span]:
    known = known_spans(text)
    return sorted([*known, *novel_spans(text, known)])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Spans come by start, then kind, in code points with the end exclusive. Kinds are
    ``assign``, ``access`` and ``hex`` for the known formats and ``novel`` for random strings in
    sensitive context. A null or empty text has no spans. Columns besides ``doc_id`` and
    ``text`` are not read.
    """
    spans = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in _scanned(text)]
                     for text in text_column(batch).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                 "spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts stay null, other
    columns stay as they are."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text and redact(text, _scanned(text), mark) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
