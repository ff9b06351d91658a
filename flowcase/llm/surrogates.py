"""Replacement of personal data by keyed surrogates of the same type and format.

Every kind of entity is mapped by a keyed permutation of all values of its
format.  The same value gets the same surrogate in every document, so mentions
still refer to each other.  Different values cannot get the same one, and none
maps to itself; no table of values has to be built or kept.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import ROW, nested, unnested

#: Common given names by gender; a name is replaced by another of its list.
GIVEN = {
    "female": "Alice Anna Carmen Charlotte Claire Elena Emily Emma Julia Laura Lucia Maria Marie Martha Olivia Sarah Sofia Susan".split(),
    "male": "Adam Carlos David Diego Hans James John Jose Juan Louis Lukas Mark Michael Paul Peter Pierre Robert Thomas".split(),
}
DIGITS = "0123456789"
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"

#: Titles that announce a name.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "M.", "Monsieur", "Mme", "Madame", "Mlle",
          "Sr", "Señor", "Sra", "Señora", "Srta"]
#: Words before a given name that make it a place or a saint.
PLACES = ["San", "Saint", "Sainte", "St.", "Santa"]
#: Small words within a name.
PARTICLES = "da de del den der di du la las le los van von y".split()

TITLE = rf"(?:(?:{'|'.join(t for t in TITLES if t != 'M.')})\b\.?|M\.)"
CAPITALISED = r"[^\W\d_a-zß-öø-ÿœ][^\W\d_]+"
#: A word that can be part of a name: capitalised, or in a script without capitals; also O'Brien and Jean-Pierre.
NAME = rf"(?!{TITLE})(?:[DO]['’])?{CAPITALISED}(?:-{CAPITALISED})*"
#: A further name, with the small words before it.
FURTHER = rf"(?: (?:{'|'.join(PARTICLES)})\b){{0,3}} {NAME}"
#: A listed given name that needs no title when another name follows.
KNOWN = rf"{''.join(f'(?<!{re.escape(place)}[ -])' for place in PLACES)}(?<![\w-])(?:{'|'.join(itertools.chain(*GIVEN.values()))})(?:-{CAPITALISED})*"

#: Signs between the groups of a phone number.
GAP = r"[ \xa0\u202f./()\u2010-\u2013-]"
#: Layouts of phone numbers, from their second character on.
PHONES = [
    # North American, with or without a country code: +1 (212) 555-0100, 212-555-0100
    r"(?:(?<=\+)\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{3}(?=[ .-]))|(?<=\()\d{2,4}\)|(?<=\d)\d\d(?=[ .-]))[ .-]?\d{3}[ .-]?\d{4}",
    # International: +49-30-1234567, +33.1.23.45.67.89, +49 (0)30 12345678, 0049 30 1234567
    rf"(?:(?<=\+)[1-9]|(?<=0)0[1-9]\d{{0,2}}(?={GAP}))(?:{GAP}{{0,3}}\d){{7,14}}",
    # French: 01 23 45 67 89, 0123456789
    rf"(?<=0)(?<!\d[.,/-].)[1-9](?P<gap>{GAP}?)\d\d(?:(?P=gap)\d\d){{3}}",
    # German: 030 12345678, (030) 123 45 67, 0171/1234567
    rf"(?:(?<=\()0|(?<=0)(?<!\d[.,/-].))[1-9]\d(?:{GAP}{{0,3}}\d){{5,9}}",
    # Spanish: 612 345 678, 91 234 56 78, 912 34 56 78, 612345678; with further groups it is another number
    r"(?<=[6-9])(?<!\d[ .,/-].)(?:\d{8}|\d\d[ \xa0\u202f-]\d{3}[ \xa0\u202f-]\d{3}|"
    rf"\d{GAP}\d{{3}}(?:{GAP}\d\d){{2}}|\d\d(?:{GAP}\d\d){{3}})(?![ .,-]?\d)",
]
#: What a number has before its national part: country code and the zero that is dialled within the country.
PREFIX = re.compile(r"(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?\D*0?")

PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "phone": rf"[+(\d](?<![\w+].)(?:{'|'.join(PHONES)})(?!\d)",
    "number": r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?![\w-]|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "ipv6": r"(?<![\w:.])(?=[a-fA-F:]*\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\w:])",
    # Keys with a known start: AKIA..., sk_live_..., ghp_..., xoxb-...
    "api key": r"(?<![\w-])(?:AKIA[\dA-Z]{16}|(?:[sp]k|gh[oprsu]|xox[abprs])[_-][\w-]{16,})(?![\w-])",
    "person": rf"\b{TITLE}(?: {TITLE})*(?:{FURTHER}){{1,3}}|{KNOWN}(?:{FURTHER}){{1,2}}",
}
#: A pattern is tried on texts that hold one of its signs.
SIGNS = {"email": ["@"], "ipv6": [":"], "api key": ["AKIA", "k_", "k-", "gh", "xox"], "person": [*TITLES, *itertools.chain(*GIVEN.values())]}
ENTITY = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
NAMES = re.compile(rf"(?<![^\W\d_]){NAME}")


def permute(value: int, size: int, key: bytes) -> int:
    """Another number below ``size``: one step along a keyed cycle through all of them."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def rounds(x: int, order: range) -> int:
        left, right = x >> half, x & mask
        for k in order:
            seed = hashlib.blake2b(right.to_bytes(half // 8 + 1, "big") + bytes([k]) + size.to_bytes(size.bit_length() // 8 + 1, "big"),
                                   key=key, digest_size=64).digest()
            left, right = right, left ^ (int.from_bytes(hashlib.shake_128(seed).digest(half // 8 + 1), "big") & mask)
        return right << half | left  # halves swapped, so that the rounds in reverse order undo it

    def within(x: int, order: range) -> int:
        x = rounds(x, order)
        while x >= size:
            x = rounds(x, order)
        return x

    return within((within(value, range(6)) + 1) % size, range(5, -1, -1))


@functools.cache
def alphabet(char: str) -> str:
    """Characters that may stand in for ``char``: its own kind, in the same script."""
    for letters in (DIGITS, VOWELS, CONSONANTS):
        if char in letters:
            return letters
    start = ord(char) & ~63
    return "".join(c for c in map(chr, range(start, start + 64)) if unicodedata.category(c) == unicodedata.category(char)
                   and c.upper().lower() == c) if char.isalpha() and char.upper().lower() == char else char


def same_format(text: str, key: bytes, choices: Callable[[str], str] = alphabet) -> str:
    """A keyed replacement with each character's kind and case and all other signs in place.

    Texts that differ in case alone get the same letters.
    """
    low = text.lower() if len(text.lower()) == len(text) else text
    kinds = [choices(c) for c in low]
    value, size = 0, 1
    for char, letters in zip(low, kinds):
        value, size = value * len(letters) + letters.index(char), size * len(letters)
    if size < 2:
        return text
    value, out = permute(value, size, key), []
    for char, letters in zip(reversed(text), reversed(kinds)):
        value, at = divmod(value, len(letters))
        out.append(letters[at].upper() if char != char.lower() else letters[at])
    return "".join(reversed(out))


def _digits(text: str, key: bytes, keep: int = 0) -> str:
    """Digits replaced, signs between them kept, so that every spelling of a number gets the same one."""
    digits = re.sub(r"\D", "", text)
    new = iter(digits[:keep] + same_format(digits[keep:], key))
    return re.sub(r"\d", lambda _: next(new), text)


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits`` in a card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(x // 10 + x % 10 for x in doubled) % 10


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one detected entity."""
    key = hashlib.blake2b(kind.encode(), key=key).digest()
    if kind == "email":
        name, dot, top = text.rpartition(".")
        return same_format(name, key) + dot + top
    if kind == "secret":
        new = same_format(text.lower(), key, lambda c: "0123456789abcdef")
        return new.upper() if text != text.lower() else new
    if kind == "ip":
        parts = permute(int.from_bytes(bytes(map(int, text.split("."))), "big"), 2**32, key).to_bytes(4, "big")
        return ".".join(map(str, parts))
    if kind == "phone":
        return _digits(text, key, len(re.sub(r"\D", "", PREFIX.match(text)[0])))
    if kind == "number":
        digits = re.sub(r"\D", "", text)
        new = _digits(text[:-1], key)
        offset = int(digits[-1]) - _luhn(digits[:-1])  # a valid card number stays valid
        return new + str((_luhn(re.sub(r"\D", "", new)) + offset) % 10)
    if kind == "iban":  # the country stays
        return text[:2] + same_format(text[2:], key)
    if kind == "ipv6":
        return same_format(text, key, lambda c: "0123456789abcdef" if c != ":" else c)
    if kind == "api key":
        start = re.match(r"AKIA|\w+?[_-](?:live_|test_)?", text)[0]
        return start + same_format(text[len(start):], key)
    titles, names = _titles_and_names(text)
    return " ".join([*titles, *(_other_name(name, key) for name in names)])


def _other_name(name: str, key: bytes) -> str:
    """Another name: listed given names trade places within their list, all others among themselves."""
    if name in PARTICLES:
        return name
    for given in GIVEN.values():
        if name in given:
            return given[permute(given.index(name), len(given), key)]
    name = same_format(name, key)
    while any(name in given for given in GIVEN.values()):  # taken by the listed names
        name = same_format(name, key)
    return name


def _titles_and_names(text: str) -> tuple[list[str], list[str]]:
    words = text.split(" ")
    n = sum(word in TITLES or word.rstrip(".") in TITLES for word in words)
    return words[:n], words[n:]


def name_parts(people: list[tuple[str, str]]) -> dict[str, str]:
    """What stands for each name, and each part of one, of people given as (title and name, surrogate).

    A word that is one person's surname and another's given name counts as the surname.
    """
    names = [(old, new.split(" ")[-len(old):]) for old, new in ((_titles_and_names(old)[1], new) for old, new in dict.fromkeys(people))]
    parts: dict[str, str] = {}
    for form in (str, str.upper, "{}s".format):  # as written, in capitals, and in the genitive
        for surname in (True, False):
            for old, new in names:
                for i, j in itertools.combinations(range(len(old) + 1), 2):
                    if (j == len(old)) == surname:
                        parts.setdefault(form(" ".join(old[i:j])), form(" ".join(new[i:j])))
    return parts


def mentions(text: str, start: int, end: int, parts: dict[str, str]) -> Iterator[tuple[int, int, str]]:
    """(start, end, surrogate) of each mention of the names in ``parts``, the longest possible ones."""
    words = [m.span() for m in NAMES.finditer(text, start, end)]
    at = 0
    while at < len(words):
        for n in range(min(3, len(words) - at), 0, -1):
            first, last = words[at][0], words[at + n - 1][1]
            if new := parts.get(text[first:last]):
                yield first, last, new
                break
        at += n


def replace_entities(text: str, replace: Callable[[str, str], str]) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with every entity replaced, and (kind, start, length) of each replacement."""
    found: list[tuple[int, int, str]] = []
    for kind, pattern in ENTITY.items():
        if kind not in SIGNS or any(sign in text for sign in SIGNS[kind]):
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text)]
    chosen, at = [], 0
    for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if start >= at:
            chosen.append((start, end, kind, replace(kind, text[start:end])))
            at = end
    if parts := name_parts([(text[start:end], new) for start, end, kind, new in chosen if kind == "person"]):
        gaps = zip([0, *(end for _, end, _, _ in chosen)], [*(start for start, *_ in chosen), len(text)])
        chosen += [(start, end, "person", new) for gap in list(gaps) for start, end, new in mentions(text, *gap, parts)]
    out, spans, at, length = [], [], 0, 0
    for start, end, kind, new in sorted(chosen):
        out += [text[at:start], new]
        spans.append((kind, length + start - at, len(new)))
        length += start - at + len(new)
        at = end
    return "".join([*out, text[at:]]), spans


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced, and ``entities``: kind, start and length of each surrogate.

    Finds e-mail and IP addresses, phone, card, account and identity numbers,
    hexadecimal secrets, keys with a known start, names after a title, and listed
    given names with a surname, with all other mentions of those names in the
    text.  Other names that no title announces stay.  Capitalised words right after a name count as part of it.  Whoever has
    ``key`` can tell which surrogate a value gets, so keep it secret and use one
    key for texts that belong together.  A null text stays null, without entities.  An input column
    named ``entities`` is replaced.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("text string, entities array<struct<kind: string, start: int, length: int>>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        known = functools.lru_cache(100_000)(lambda kind, text: surrogate(kind, text, secret))
        rows = [(None, []) if text is None else replace_entities(text, known) for text in texts]
        return pd.DataFrame({"text": [text for text, _ in rows], "entities": [
            [{"kind": k, "start": s, "length": n} for k, s, n in spans] for _, spans in rows]})

    found = nested(docs).withColumn("_found", replace(F.col(ROW).getField(text_col)))
    return unnested(found, docs.columns, {text_col: F.col("_found.text"), "entities": F.col("_found.entities")})
