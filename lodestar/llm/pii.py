"""Personal data in texts, plain or disguised, as spans of the source text.

Plain identifiers are found in the text as it stands. Disguised ones are found in
a normalised copy: look-alike letters become ASCII, spelled digits become digits,
and "at" and "dot" in their usual disguises become signs. Every normalised
character remembers which source characters it came from, so a match leads back
to the exact place in the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from lodestar.llm.shared import per_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where no digit precedes, which spares long runs a second look.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    """E-mail addresses: from each '@' back over the name and on over the domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done, "email"
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans of plainly written identifiers, in order of start and kind."""
    found = list(emails(text))
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


# Letters and signs that look like ASCII ones, in pairs of the look-alike and its reading.
HOMOGLYPHS = {
    # Cyrillic
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ԝ": "w", "х": "x",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P",
    "Ѕ": "S", "Т": "T", "У": "Y", "Х": "X",
    # Greek
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X",
    # Latin and signs
    "ı": "i", "ɑ": "a", "ɡ": "g", "﹫": "@", "․": ".", "。": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-",
}
# Full-width forms lie a fixed distance above ASCII.
READINGS = str.maketrans(HOMOGLYPHS | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})
LOOKS_ALIKE = re.compile("[" + "".join(map(re.escape, map(chr, READINGS))) + "]")
# Characters without width, used to break up identifiers.
INVISIBLE = re.compile("[­​‌‍⁠﻿]+")

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
}
_WORDS = "|".join(DIGIT_WORDS)
#: Digits in a row, some of them spelled, with an optional plus.
SPELLED = re.compile(
    rf"(?i)(?<![0-9])\b(?:plus[ -]+)?(?:[0-9]{{1,9}}[ ,.-]+){{0,4}}+(?:{_WORDS})(?:[ ,.-]+(?:{_WORDS}|[0-9]+)){{3,}}+\b"
)
SPELLED_ITEM = re.compile(rf"(?i)plus|{_WORDS}|[0-9]+")

_NAME, _LABEL = r"[A-Za-z0-9_%+-]+", r"[A-Za-z0-9-]+"
_BRACKETED_AT = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
_BRACKETED_DOT = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*"
_AT = rf"(?:{_BRACKETED_AT}|\s+at\s+|\s*@\s*)"
_DOT = rf"(?:{_BRACKETED_DOT}|\s+dot\s+)"
#: Top-level domains that make "name at host dot com" an address though nothing is bracketed:
#: the generic ones and those of all countries, but for English words.
TOP_LEVEL = "|".join("""
com org net edu gov mil int arpa info biz name mobi coop aero museum tel asia app dev xyz wiki gmbh ltd llc
ngo ong eus gal bzh scot wales london paris berlin hamburg wien koeln cologne ruhr bayern swiss brussels vlaanderen
amsterdam istanbul moscow tokyo osaka nyc sydney melbourne quebec africa xn--[a-z0-9-]+
ac ae af ag ai al ao aq ar au aw az ba bb bd bf bg bh bi bj bm bn bo br bs bt bw bz ca cc cd cf cg ch ci ck cl cm cn co
cr cu cv cw cx cy cz de dj dk dm dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt
gu gw gy hk hn hr ht hu ie il io iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz lb lc li lk lr ls lt lu lv ly mc md
mg mh mk ml mm mn mo mp mq mr mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz om pe pf pg ph pk pl pn pr ps pt pw py
qa ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn tr tt tv tw tz
ua ug uk us uy uz va vc ve vg vi vn vu wf ws yt za zm zw
""".split())
#: Those that are English words count where a phrase ends or after "co dot": "ana at ditta dot it", not "the dot it made".
WORD_TOP_LEVEL = "|".join("""
ad am as at be by do gd hm id im in is it la ma me ms my no pa pm re so to ye pro jobs travel post online site website web
store shop club top page tech cloud space world life live today news zone link art team work group company center network
agency academy cat email blog consulting solutions systems software technology digital media studio design services support
""".split())
_PHRASE_END = r"(?![^\S\r\n]*[\w'’-])"
_ENDING = rf"(?:(?:com?|org|net|edu|gov|ac)(?:{_DOT}|\.)(?:{WORD_TOP_LEVEL})\b|(?:{TOP_LEVEL})\b)"
#: What follows "at" in everyday text: "look at the dot".
_ARTICLE = r"(?:the|an?|this|that|each|every)\s"
#: An '@' that is not the start of a "@name", and whose host is not complete before the first "dot".
_SIGN = rf"(?:@\s*|\s+@\s+)(?![A-Za-z0-9.-]+\.(?:{TOP_LEVEL}|{WORD_TOP_LEVEL})\s)"
#: An address in which "at" or a "dot" is disguised; names and hosts have a few parts at most.
DISGUISED = re.compile(
    rf"(?i)(?<![A-Za-z0-9_%+-]){_NAME}(?:(?:{_DOT}|\.){_NAME}){{0,4}}+(?:"
    rf"{_SIGN}{_LABEL}(?:\.{_LABEL}){{0,4}}{_DOT}{_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{0,4}}"
    rf"|{_AT}(?!{_ARTICLE}){_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{0,4}}{_DOT}(?:{WORD_TOP_LEVEL})\b{_PHRASE_END}"
    rf"|{_AT}{_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{0,4}}{_DOT}{_ENDING}"
    rf"|{_BRACKETED_AT}{_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{1,5}}"
    rf"|{_AT}{_LABEL}(?:\.{_LABEL}){{0,4}}(?:{_BRACKETED_DOT}{_LABEL}(?:\.{_LABEL}){{0,4}}){{1,5}})"
)
NUMBER_DOT = re.compile(rf"(?i)(?<=[0-9]){_DOT}(?=[0-9])")
AT_OR_DOT = re.compile(rf"(?i)(?P<dot>{_DOT})|(?P<at>{_AT})")
#: What a disguised address cannot do without.
DISGUISE_SIGN = re.compile(r"(?i)[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]|\sdot\s")


class Mapped:
    """A text with the source range of every character."""

    def __init__(self, text: str, starts: list[int] | range, ends: list[int] | range):
        self.text, self.starts, self.ends = text, starts, ends

    def rewrite(self, changes: list[tuple[int, int, str]]) -> Mapped:
        """Replace ranges; each new character stands for its whole range."""
        if not changes:
            return self
        parts, starts, ends, at = [], [], [], 0
        for start, end, new in [*changes, (len(self.text), len(self.text), "")]:
            parts += [self.text[at:start], new]
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            if new:
                starts += [self.starts[start]] * len(new)
                ends += [self.ends[end - 1]] * len(new)
            at = end
        return Mapped("".join(parts), starts, ends)


def read_lookalikes(source: Mapped) -> Mapped:
    """Look-alikes to ASCII, one for one; invisible characters go."""
    gone = [(*m.span(), "") for m in INVISIBLE.finditer(source.text)]
    rest = source.rewrite(gone)
    return Mapped(rest.text.translate(READINGS), rest.starts, rest.ends)


def read_digits(source: Mapped) -> Mapped:
    """Runs of spelled digits to digits without separators."""
    changes = []
    for run in SPELLED.finditer(source.text):
        items = list(SPELLED_ITEM.finditer(source.text, *run.span()))
        at = run.start()
        for item in items:
            if item.start() > at:
                changes.append((at, item.start(), ""))
            word = item[0].lower()
            changes.append((*item.span(), "+" if word == "plus" else DIGIT_WORDS.get(word, word)))
            at = item.end()
    return source.rewrite(changes)


def read_addresses(source: Mapped) -> Mapped:
    """'At' and 'dot' within disguised addresses, and 'dot' between numbers, to their signs."""
    source = source.rewrite([(*m.span(), ".") for m in NUMBER_DOT.finditer(source.text)])
    changes = []
    for address in DISGUISED.finditer(source.text):
        changes += [(*m.span(), "." if m["dot"] else "@") for m in AT_OR_DOT.finditer(source.text, *address.span())]
    return source.rewrite(changes)


def disguised_spans(text: str) -> list[Span]:
    """Source spans of identifiers that only the normalised text shows."""
    odd = not text.isascii() and (LOOKS_ALIKE.search(text) or INVISIBLE.search(text))
    spelled, signs = SPELLED.search(text), DISGUISE_SIGN.search(text)
    if not (odd or spelled or signs):
        return []
    made = Mapped(text, range(len(text)), range(1, len(text) + 1))
    made = read_addresses(read_digits(read_lookalikes(made) if odd else made))
    found = plain_spans(made.text)
    # Ten to fifteen digits that were spelled out are a telephone number without its plus.
    for run in re.finditer(r"(?<![0-9+])[0-9]{10,15}(?![0-9])", made.text):
        if made.ends[run.end() - 1] - made.starts[run.start()] >= 3 * len(run[0]):
            found.append((*run.span(), "phone"))
    return [(made.starts[a], made.ends[b - 1], kind) for a, b, kind in found]


def listed(spans: list[Span]) -> str:
    """Spans as kind:start:end, comma-joined."""
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and these with the disguised ones that lie in none of them."""
    base = plain_spans(text)
    extra, at, done = [], 0, 0
    for a, b, kind in sorted(set(disguised_spans(text)), key=lambda x: (x[0], -x[1])):
        while at < len(base) and base[at][0] <= a:
            done, at = max(done, base[at][1]), at + 1
        if b > done:
            extra.append((a, b, kind))
            done = b
    return base, sorted(base + extra, key=lambda x: (x[0], KINDS.index(x[2])))


def _row(text: bytes) -> tuple:
    base, spans = personal_data(text.decode("utf-8", "replace"))
    counts = [sum(kind == x[2] for x in base) for kind in KINDS]
    return (*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row for each input row: the id, ``n_email``, ``n_ip``, ``n_card``
    and ``n_phone`` for plainly written identifiers, ``base_sha256`` over their
    spans, and ``spans`` with the disguised ones too. A span is kind:start:end in
    code points, the end exclusive. Null texts are empty and have none.
    """
    ddl = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return per_text(docs, [doc_id], text, _row, ddl)
