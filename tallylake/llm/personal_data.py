"""Personal data in texts, disguised or not, with spans in the source text.

Detectors for e-mail addresses, IPv4 addresses, card and phone numbers run over
the text as it stands.  Small transducers then rewrite disguises (look-alike
letters, spelled-out digits, "at" and "dot") while keeping a map of offsets, the
same detectors run over the rewritten text, and what they find there is mapped
back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from tallylake.llm.batches import with_columns

KINDS = ("email", "ip", "card", "phone")
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("disguised", "boolean"))

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address, found from its @ sign so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Every IPv4 address; longer dotted numbers are read four parts at a time."""
    for m in _DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") < 256 for p in four):
                yield start, end
            start = end + 1


def detect(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything that looks like personal data, kind by kind."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", a, b) for a, b in addresses(text)]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


# Letters of other scripts that look like Latin ones: Cyrillic, then Greek.
LOOKALIKES = dict(zip("асеіјорѕухАВСЕНІЈКМОРЅТХαικνορυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aceijopsyxABCEHIJKMOPSTXaikvopuxABEZHIKMNOPTYX", strict=True))
# Digits from 0 on in English, German, French and Spanish.
_NAMES = """zero one two three four five six seven eight nine
null eins zwei drei vier fünf sechs sieben acht neun
zéro un deux trois quatre cinq six sept huit neuf
cero uno dos tres cuatro cinco seis siete ocho nueve"""
DIGIT_WORDS = {w: str(d) for line in _NAMES.splitlines() for d, w in enumerate(line.split())} | {"zwo": "2", "fuenf": "5"}

_LONGEST_FIRST = sorted(DIGIT_WORDS, key=len, reverse=True)
_WORD = "|".join(_LONGEST_FIRST)
# Three digits or more, at least one of them a word: "five five 5", "nine-one-one".
_SPELLED = re.compile(rf"(?<!\w)(?:[0-9]+[ -])*(?:{_WORD})(?:[ -](?:{_WORD}|[0-9]+))+(?!\w)", re.IGNORECASE)
_DIGIT_WORD = re.compile("|".join(f"({w})" for w in _LONGEST_FIRST), re.IGNORECASE)
_GAP = re.compile(r"[ -]")

_AT, _DOT = "at|arroba|arobase", "dot|punkt|punto|point"
_OPEN, _CLOSE = r"\s?[(\[{<]\s?", r"\s?[)\]}>]\s?"
_BRACKETED = re.compile(rf"{_OPEN}(?:({_AT})|({_DOT})){_CLOSE}", re.IGNORECASE)
_SIGN = rf"(?:@|{_OPEN}(?:{_AT}){_CLOSE})"
_SPOKEN_DOT = rf"(?: (?:{_DOT}) |{_OPEN}(?:{_DOT}){_CLOSE})"
_HOST = rf"[\w-]++(?:(?:{_SPOKEN_DOT}|\.)[\w-]++)*"
# "name at host dot org": plain words count only with a well-known ending or that of a country.
_ENDINGS = "|".join(
    """com org net edu gov info biz eu
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz
    ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et fi fj fk fm fo fr
    ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp
    ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt
    mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw
    sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz
    ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split()
)
# "look at the dot in the middle" names no host.
_PROSE = r"(?:a|an|any|each|every|one|that|the|this) dot (?:am|as|at|be|do|in|is|me|my|no|so|to)\b"
_SPOKEN = re.compile(
    rf"(?<![\w.+-])[\w.+-]++(?:{_SIGN}| (?:{_AT}) (?!{_PROSE})){_HOST}{_SPOKEN_DOT}(?:{_ENDINGS})(?![\w-])", re.IGNORECASE
)
# After a sign for "at", any ending will do.
_SIGNED = re.compile(rf"{_SIGN}[\w-]++(?:(?: dot |\.)[\w-]++)+", re.IGNORECASE)
# "name[@]host[.]org", "name @ host . org" and "10 dot 1 dot 2 dot 3".
_SIGN_IN_BRACKETS = re.compile(rf"(?<=\w)(?:{_OPEN}(@){_CLOSE}|{_OPEN}\.{_CLOSE})(?=\w)")
_SPACED = re.compile(r"(?<![\w.+-])[\w.+-]++ @ [\w-]++(?:(?: \. |\.)[\w-]++)+")
_SPACED_SIGN = re.compile(r" (?:(@)|\.) ")
_SPOKEN_ADDRESS = re.compile(rf"(?<![\w.])[0-9]{{1,3}}(?: (?:{_DOT}) [0-9]{{1,3}}){{3}}(?![\w.])", re.IGNORECASE)
_SPOKEN_PART = re.compile(rf" (?:({_AT})|({_DOT})) ", re.IGNORECASE)


def plain_letters(text: str) -> str:
    """Replace look-alike letters and digits of any script, one character for one."""
    if text.isascii():
        return text
    table = {}
    for c in set(text):
        if c in LOOKALIKES:
            table[ord(c)] = LOOKALIKES[c]
        elif not c.isascii() and (c.isdecimal() or unicodedata.east_asian_width(c) == "F"):
            table[ord(c)] = str(unicodedata.decimal(c)) if c.isdecimal() else unicodedata.normalize("NFKC", c)[:1]
    return text.translate(table) if table else text


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """Start, end and replacement of every disguise, in order and without overlaps."""
    found, lower = [], text.lower()
    # Plain searches spare most texts the patterns.
    if any(f"{name}{gap}" in lower for name in f"{_AT}|{_DOT}".split("|") for gap in (")", "]", "}", ">", " )", " ]", " }", " >")):
        found += [(*m.span(), "@" if m[1] else ".") for m in _BRACKETED.finditer(text)]
    if any(sign in text for sign in ("@)", "@]", "@}", "@>", "@ ", ".)", ".]", ".}", ".>", ". ]", ". )")):
        found += [(*m.span(), "@" if m[1] else ".") for m in _SIGN_IN_BRACKETS.finditer(text)]
        if " @ " in text:
            found += [(*p.span(), "@" if p[1] else ".") for m in _SPACED.finditer(text) for p in _SPACED_SIGN.finditer(text, *m.span())]
    if found or any(f" {name} " in lower for name in _DOT.split("|")):
        for m in (*_SPOKEN.finditer(text), *_SIGNED.finditer(text), *_SPOKEN_ADDRESS.finditer(text)):
            parts = _SPOKEN_PART.finditer(text, m.start(), m.end())
            found += [(*p.span(), "@" if p[1] else ".") for p in parts]
    if any(f"{name}{gap}" in lower for name in DIGIT_WORDS for gap in " -"):
        for m in _SPELLED.finditer(text):
            words = _GAP.split(m[0].lower())
            # Rows of "null" stand for missing values.
            if len(words) >= 3 and set(words) != {"null"}:
                # Gaps stay, so that a number keeps the separators of its notation.
                found += [(*w.span(), DIGIT_WORDS[_LONGEST_FIRST[w.lastindex - 1]]) for w in _DIGIT_WORD.finditer(text, m.start(), m.end())]
    found.sort()
    kept: list[tuple[int, int, str]] = []
    for rewrite in found:
        if not kept or rewrite[0] >= kept[-1][1]:
            kept.append(rewrite)
    return kept


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where its stretches begin there and in the source.

    Both lists have one entry for each copied or rewritten stretch.  Offsets
    inside a copied stretch move along with its beginning.
    """
    letters = plain_letters(text)
    out, there, here, length, at = [], [0], [0], 0, 0
    for start, end, new in _rewrites(letters):
        out += [letters[at:start], new]
        length += start - at
        there += [length, length + len(new)]
        here += [start, end]
        length, at = length + len(new), end
    return "".join([*out, letters[at:]]), there, here


def find_personal_data(text: str) -> list[Span]:
    """All spans, in the order of ``KINDS`` and then of their place.

    Spans of the text as it stands are always kept; one found only after
    removing disguises is added where none of its kind overlaps it.
    """
    plain = detect(text)
    spans = [Span(*found, False) for found in plain]
    clear, there, here = undisguise(text)
    if clear != text:
        taken: dict[str, list[tuple[int, int]]] = {k: sorted((a, b) for kind, a, b in plain if kind == k) for k in KINDS}
        for kind, start, end in detect(clear):
            a = bisect_right(there, start) - 1
            b = bisect_right(there, end - 1) - 1
            first = here[a] + start - there[a]
            # A rewritten stretch ends where the next one begins in the source.
            rewritten = b + 1 < len(there) and here[b + 1] - here[b] != there[b + 1] - there[b]
            last = here[b + 1] if rewritten else here[b] + end - there[b]
            near = bisect_right(taken[kind], (last, -1))
            if not near or taken[kind][near - 1][1] <= first:
                spans.append(Span(kind, first, last, True))
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def mark_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add an array of spans (kind, start, end, disguised) to every row.

    Offsets count code points, the end exclusive.  A null text counts as empty.
    An input column with the added name is replaced.
    """
    docs = docs.drop(spans)

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_personal_data(t or "")] for t in batch.column(text).to_pylist()]
            yield with_columns(batch, {spans: pa.array(found, kind)})

    return docs.mapInArrow(marked, StructType(docs.schema.fields[:]).add(spans, SPANS))
