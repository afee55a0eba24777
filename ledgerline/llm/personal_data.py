"""Personal data: e-mail addresses, IP addresses, card and phone numbers, plain or disguised.

Plain identifiers are matched on the text itself.  For disguised ones the text is rewritten in two
steps.  The first works on characters: lookalikes, styled letters and digits of any script become
ASCII, and invisible characters go.  The second works on what that gives: spelled digits and the
letter O within a number become digits, and forms such as ``name [at] host (dot) com`` or
``10[.]0[.]0[.]1`` get their signs back.  Each step remembers where its rewritten parts come from, so
what is found in the end is reported where it stands in the source.  Offsets count code points; ends
are exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import map_batches

KINDS = ("email", "ip", "card", "phone")

# Letters of other alphabets that look like an ASCII letter, and the letter.
LOOKALIKES = dict(zip("асеорхуіјѕԁɡһνοραικ", "aceopxyijsdghvopaik", strict=False))
LOOKALIKES |= {"А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X"}
LOOKALIKES |= dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True))
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}



def _ascii_form(c: str) -> str | None:
    """What a character outside ASCII stands for: one ASCII character, nothing if it is invisible, or None."""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    if unicodedata.category(c) == "Cf" or "\ufe00" <= c <= "\ufe0f":  # format characters and variation selectors
        return ""
    if c.isdecimal():
        return str(unicodedata.decimal(c))
    form = unicodedata.normalize("NFKC", c)
    raised = unicodedata.decomposition(c).startswith(("<super>", "<sub>"))  # footnote marks and powers
    return form if len(form) == 1 and form.isascii() and not raised else None


# The first two planes hold all letters with a styled form; the tags are invisible.
_planes, _tags = range(0x80, 0x20000), range(0xE0000, 0xE0080)
ASCII_FORMS = {c: form for c in map(chr, chain(_planes, _tags)) if (form := _ascii_form(c)) is not None}

_local = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_email = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_numbers = re.compile(r"[0-9+][0-9+().\x20-]{6,}")
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_digit_word = "(?ai:" + "|".join(DIGIT_WORDS) + ")"
_letter_o = re.compile(r"\b(?:[0-9]+[Oo]|[Oo]+[0-9])[0-9Oo]*\b")
_spelled = re.compile(rf"\b{_digit_word}(?:[\s-]+{_digit_word})*\b")
_between_digits = " \t\n\r().-"
_at = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
_dot = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+"
# A bare "at" counts only if a disguised dot follows the next word.
_signs = re.compile(rf"(?P<at>{_at}|\s+at\s+(?=[\w-]+(?:{_dot})))|(?P<dot>{_dot})", re.I)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(index in KINDS, start, end) of every identifier that stands in the text as it is."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _local:
            start -= 1
        m = _email.match(text, start) if start < at else None
        if m:
            found.append((0, start, m.end()))
        end = m.end() if m else at + 1
        at = text.find("@", end)
    for part in _numbers.finditer(text):
        within = part.span()
        for m in _ip.finditer(text, *within):
            if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _card.finditer(text, *within):
            if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
                found.append((2, *m.span()))
        for m in _phone.finditer(text, *within):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append((3, *m.span()))
    return sorted(found)


def _beside_digit(text: str, start: int, end: int) -> bool:
    """Whether the next character on either side is a digit, but for a few that stand within numbers."""
    before, after = text[max(0, start - 4) : start].rstrip(_between_digits), text[end : end + 4].lstrip(_between_digits)
    return bool(_digits(before[-1:] + after[:1]))


# A rewritten part: start, end, source start, source end.
Change = tuple[int, int, int, int]


def rewrite(text: str, parts: list[tuple[int, int, str]]) -> tuple[str, list[Change]]:
    """``text`` with each (start, end, new text) put in, and where the new parts stand.

    Of parts that overlap, the first and longest counts.
    """
    out, changes, end, size = [], [], 0, 0
    for start, stop, new in sorted(parts, key=lambda p: (p[0], -p[1])):
        if start < end:
            continue
        out += [text[end:start], new]
        size += start - end
        changes.append((size, size + len(new), start, stop))
        size, end = size + len(new), stop
    return "".join([*out, text[end:]]), changes


def source_span(changes: list[Change], start: int, end: int) -> tuple[int, int, bool]:
    """Where a span of a rewritten text stands in its source, and whether it holds a rewritten part.

    A part that was dropped counts if it stood within the span, not at its edges.
    """
    first = bisect_right(changes, start, key=lambda c: c[0]) - 1
    last = bisect_right(changes, end - 1, key=lambda c: c[0]) - 1
    place = lambda at, k: at if k < 0 else changes[k][3] + at - changes[k][1]
    a = changes[first][2] if first >= 0 and start < changes[first][1] else place(start, first)
    b = changes[last][3] if last >= 0 and end <= changes[last][1] else place(end, last)
    return a, b, last > first or (last >= 0 and start < changes[last][1])


def undisguise(text: str) -> tuple[str, list[list[Change]]]:
    """The rewritten text and the changes of each step, last step first."""
    steps = []
    if not text.isascii() and (odd := ASCII_FORMS.keys() & set(text)):
        text, changes = rewrite(text, [(*m.span(), ASCII_FORMS[m[0]]) for m in re.finditer(f"[{''.join(sorted(odd))}]", text)])
        steps.append(changes)
    parts = []
    for m in _spelled.finditer(text):
        words = re.split(r"[\s-]+", m[0].lower())
        if len(words) > 1 or _beside_digit(text, *m.span()):
            parts.append((*m.span(), "".join(DIGIT_WORDS[w] for w in words)))
    for m in _letter_o.finditer(text):
        parts += [(k, k + 1, "0") for k in range(*m.span()) if text[k] in "Oo"]
    if "dot" in (low := text.lower()) or re.search(r"[\[({<]\s*(?:at\b|[@.])", low):
        parts += [(*m.span(), "@" if m["at"] else ".") for m in _signs.finditer(text)]
    text, changes = rewrite(text, parts)
    return text, [changes, *steps]


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the rewritten text shows, at their places in ``text``.

    A span must hold a rewritten part and not lie within a plain span of its kind.  Where only a part
    of an identifier is disguised, the rest may be a plain span; the whole is then reported beside it.
    """
    clean, steps = undisguise(text)
    found = []
    for kind, a, b in plain_spans(clean) if any(steps) else []:
        rewritten = False
        for changes in steps:
            a, b, here = source_span(changes, a, b)
            rewritten |= here
        if rewritten and not any(k == kind and s <= a and b <= e for k, s, e in plain):
            found.append((kind, a, b))
    return found


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: the number of plain identifiers of each kind, the plain spans and all spans.

    Spans are written ``kind:start:end``, by kind and start, joined by commas.  A NULL text counts
    as empty and has none; equal rows get equal results.
    """
    def find(batch):
        rows = []
        for text in batch["text"].to_pylist():
            plain = plain_spans(text or "")
            every = sorted(plain + disguised_spans(text or "", plain))
            rows.append((*(sum(s[0] == k for s in plain) for k in range(4)), written(plain), written(every)))
        yield [batch["doc_id"], *(list(c) for c in zip(*rows, strict=True))] if rows else [[]] * 7

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), find,
                       "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")
