"""Find secrets in text: known patterns, and strings that a primed compressor cannot shorten."""

from __future__ import annotations

import random
import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings that may be secrets, and the words before them that make them suspicious.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(r"key|auth|bearer|credential|passw|pwd|secret|token|private|signature|login", re.I | re.A)

#: Characters before a candidate searched for such a word, and around it that prime the compressor.
BEFORE, AROUND = 40, 2000

#: Share of a random string's bytes that a candidate must add after priming.
NOVEL = 0.7

#: Common parts of identifiers in code and configuration.
IDENTIFIERS = """access account address admin api application array attribute authorization await base64 boolean browser
buffer callback certificate character client column command component config connection constructor container content
context controller count create credential database default delete description development directory document element
enabled environment error example exception export expires factory false field filename format function generator
handler header height hostname identifier implements import index initialize instance integer interface internal
iterator language length library listener local location manager message method module name namespace notification
number object operation option organization package parameter password path pattern permission platform position
primary private process production project property protected protocol provider public queue reference register
repository request resource response result return schema secret security sequence server service session settings
signature source standard static status storage string struct subscription system table target template test thread
timestamp token transaction true type undefined update upload username utility validation value variable version
window abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx"""

SPANS = "array<struct<kind:string, start:int, end:int>>"


def added_bytes(candidate: str, context: str) -> int:
    """Compressed bytes that a string adds after the identifiers and its surroundings are known."""
    primer = zstandard.ZstdCompressionDict((IDENTIFIERS + context).encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    tool = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False)
    return len(tool.compress(candidate.encode("utf-8", "replace"))) - len(tool.compress(b""))


@lru_cache(maxsize=1 << 14)
def random_bytes(length: int, letters: int) -> int:
    """Compressed bytes of a random string over so many different characters, one a character at most."""
    text = bytes(random.Random(length).choices(range(letters), k=length))
    tool = zstandard.ZstdCompressor(level=3, write_content_size=False)
    return min(length, len(tool.compress(text)) - len(tool.compress(b"")))


def surroundings(text: str, start: int, end: int) -> str:
    """The text around a candidate, with blanks where the candidate or the value in it stands again.

    A secret that is used twice is no less a secret.
    """
    found = text[start:end]
    value = found.rstrip("=").rpartition("=")[2]
    before, after = text[max(0, start - AROUND - len(found)):start], text[end:end + AROUND + len(found)]
    for copy in (found, value) if len(value) >= 16 else (found,):
        before, after = before.replace(copy, " " * len(copy)), after.replace(copy, " " * len(copy))
    return before[-AROUND:] + after[:AROUND]


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets of a text as (kind, start, end) in characters, by start and then kind.

    ``assign``: a value of 6 or more characters given to a password, secret,
    token or API key.  ``access``: an access key id.  ``hex``: a run of 24 or
    more hex digits.  ``novel``: any other string with letters and digits
    after a sensitive word that stays incompressible although the compressor
    has seen the text around it.
    """
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(found)
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        if (_SENSITIVE.search(text, max(0, start - BEFORE), start) and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
                and all(b <= start or a >= end for a, _, b in known)
                and added_bytes(m[0], surroundings(text, start, end)) >= NOVEL * random_bytes(len(m[0]), len(set(m[0])))):
            found.append((start, 3, end))
    return [(("assign", "access", "hex", "novel")[kind], start, end) for start, kind, end in sorted(found)]


def secret_spans(text: Column) -> Column:
    """The secrets of each whole text (null counts as empty), see :func:`find_spans`."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), x)) for x in find_spans(t.as_py() or "")] for t in texts], kind)

    return spans(text.cast("string"))
