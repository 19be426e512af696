"""Personal data replaced by surrogates of the same kind and form.

A surrogate is a keyed permutation of the value within all values of its form:
digits become digits, letters become letters of the same script, case and sound,
and separators stay. One value has the same surrogate in every document, so
texts still refer to the same person or device, and two values never share one.
A result outside the value's kind, or equal to it, collides; the permutation is
then applied again until it doesn't, which keeps it one to one.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tapewatch.llm.work import text_slices

#: Titles before a name, which stay.
TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа", "Κυρία", "Mr", "Herr", "Monsieur", "Señor", "Господин", "Κύριος", "Dr", "Prof")
NAME_PART = r"[^\W\d_a-zà-öø-ÿа-яёα-ω][^\W\d_]+"
#: Phone numbers as written inside a country: North American, in pairs, and with a trunk 0 before the area code.
NATIONAL = (r"(?:1[ .-])?[2-9]\d{2}(?P<a>[ .-])[2-9]\d{2}(?P=a)\d{4}", r"0[1-9](?P<b>[ .-])\d{2}(?:(?P=b)\d{2}){3}",
            r"0[1-9]\d{0,3}(?P<c>[ -])\d{3,4}(?P=c)\d{3,4}", r"0[1-9]\d{1,3}[ /-]\d{5,8}", r"0[1-9]\d{8,9}")
#: Country codes: of one digit, of two, and all others of three.
COUNTRY = re.compile(r"\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")
#: Area code, exchange and line of a North American number.
AMERICAN = re.compile(r"[2-9]\d{2}[2-9]\d{6}")
PATTERNS = {
    "email": r"(?<![\w.+%-])[A-Za-z0-9À-ɏ][\w.+%-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "ipv6": r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:]|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{10,15}(?!\w)|(?:\+1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?![\w]|-\d)|(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?![\w]|-\d))"
             rf"|(?<![\w.+/-])(?<!\d[,:])(?:{'|'.join(NATIONAL)})(?![\w/]|[.,:-]\d)",
    "name": rf"\b(?:{'|'.join(TITLES)})\b\.? {NAME_PART}(?:[ -]{NAME_PART}){{0,2}}",
}
KINDS = tuple(PATTERNS)
#: Cheap signs without which a text has none of a kind's values.
SIGNS = {"email": "@", "ssn": "-", "ip": ".", "ipv6": ":"}
#: Vowels and consonants by script; a letter is replaced by one of its own row.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáãåæèéêëìíîïòóôöõøùúûü", "çñßšžčřðþł", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
ROW = {letter: row for row in ALPHABETS for letter in row}
#: Characters that are permuted together; longer values are permuted piece by piece.
PIECE = 48


def permuted(number: int, size: int, key: bytes, domain: str, allowed: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the `allowed` numbers below `size`.

    All numbers stand in a secret circle, and each is replaced by the next one in
    it that is allowed. So two never share a surrogate, and a number is its own
    only if no other is allowed.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mixed(turn: int, part: int) -> int:
        digest = hashlib.blake2b(b"%d:%d" % (turn, part), key=key, person=domain.encode()[:16], digest_size=max(8, (half + 7) // 8)).digest()
        return int.from_bytes(digest, "big") & mask

    at, walked = number, 0
    while walked < 10_000:
        left, right = at >> half, at & mask
        for turn in range(8):
            left, right = right, left ^ mixed(turn, right)
        place = (left << half | right) + 1 & (1 << 2 * half) - 1
        left, right = place >> half, place & mask
        for turn in reversed(range(8)):
            left, right = right ^ mixed(turn, left), left
        at, walked = left << half | right, walked + 1
        if at < size and allowed(at):
            return at
    raise ValueError(f"no surrogate for a {domain} among {size} values")


def replace_characters(value: str, key: bytes, domain: str, before: str = "") -> str:
    """Letters and digits permuted together, each within its row; all else stays.
    What stands `before` a value decides which permutation it is."""
    if len(value) > PIECE:
        pieces, before = [], ""
        for at in range(0, len(value), PIECE):
            piece = value[at : at + PIECE]
            pieces.append(replace_characters(piece, key, domain, before))
            before = hashlib.blake2b((before + piece).encode(), digest_size=16).hexdigest()
        return "".join(pieces)
    rows = ["0123456789" if c in "0123456789" else ROW.get(c.lower(), "") if len(c.lower()) == 1 else "" for c in value]
    size, number = 1, 0
    for char, row in zip(value, rows, strict=True):
        if row:
            size, number = size * len(row), number * len(row) + row.index(char.lower())
    if size < 2:
        return value

    def spelled(number: int) -> str:
        out = []
        for char, row in zip(reversed(value), reversed(rows), strict=True):
            if row:
                number, at = divmod(number, len(row))
                out.append(row[at].upper() if char.isupper() and len(row[at].upper()) == 1 else row[at])
            else:
                out.append(char)
        return "".join(reversed(out))

    shape = hashlib.blake2b(("|".join(row[:1] for row in rows) + before).encode(), digest_size=5).hexdigest()
    return spelled(permuted(number, size, key, f"{domain[:5]}{shape}"))


def replace_name(name: str, key: bytes) -> str:
    """A name's part with another of its form. Its last letter stays, as that tells
    a woman's name from a man's in many languages, unless no more than two are there."""
    kept = len(name) - 1 if len(name) > 2 and len(replaceable(name[:-1])) else len(name)
    return replace_characters(name[:kept], key, "name", name[kept:]) + name[kept:]


def replaceable(value: str) -> str:
    """The letters that have a row."""
    return "".join(c for c in value if c.lower() in ROW)


def luhn_valid(digits: str) -> bool:
    doubled = [int(x) * (2 if at % 2 else 1) for at, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def iban_rest(account: str) -> int:
    """An account number's remainder by 97; that of a valid one is 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def confirmed(kind: str, value: str) -> str:
    """The part of a match, from its start, that is a value of its kind; empty if
    none is. Capitals behind an account number may look like more of it."""
    if kind == "iban":
        while len(value) > 14 and iban_rest(value.replace(" ", "")) != 1:
            value = value.rpartition(" ")[0]
        return value if len(value) > 14 else ""
    if kind == "ipv6":
        try:
            groups = address_groups(value)
        except ValueError:  # a time of day, for one
            return ""
        return value if any(groups[:7]) and any(groups[1:]) and re.search(r"\d", value) else ""
    return value


def address_groups(value: str) -> list[int]:
    """The eight numbers of an IPv6 address."""
    return [int(x, 16) for x in ipaddress.IPv6Address(value).exploded.split(":")]


def replace_address(value: str, key: bytes) -> str:
    """An IPv6 address of the same kind of network, with zeros in the same places."""
    groups = address_groups(value)
    places = [at for at in range(1, 8) if groups[at]]
    number = 0
    for at in places:
        number = number * 65535 + groups[at] - 1
    number = permuted(number, 65535 ** len(places), key, f"v6{groups[0]:x}.{sum(1 << at for at in places):x}")
    for at in reversed(places):
        number, rest = divmod(number, 65535)
        groups[at] = rest + 1
    new = ":".join(f"{x:x}" for x in groups)
    new = str(ipaddress.IPv6Address(new)) if "::" in value else new
    return new.upper() if value != value.lower() else new


def replace_account(value: str, key: bytes) -> str:
    """A valid account number of the same country and form."""
    account = value.replace(" ", "")
    own = replace_characters(account[4:], key, "iban")
    some = iter(f"{account[:2]}{98 - iban_rest(account[:2] + '00' + own):02}{own}")
    return "".join(c if c == " " else next(some) for c in value)


def same_digits_form(value: str, digits: str) -> str:
    """`value` with its digits replaced in order."""
    some = iter(digits)
    return "".join(next(some) if c.isdecimal() else c for c in value)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of a detected value."""
    if kind == "email":
        user, _, host = value.rpartition("@")
        labels = host.split(".")
        # Names reserved for examples lead to nobody; others are replaced but for the top-level domain.
        reserved = labels[-2] == "example" or labels[-1].lower() in ("example", "test", "invalid")
        return replace_characters(user, key, "email") + "@" + (host if reserved else ".".join([replace_characters(x, key, "host") for x in labels[:-1]] + labels[-1:]))
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        # Private and local networks stay in their own range, public addresses outside these.
        ranges = ((10,), (127,), (192, 168), (169, 254))
        fixed = next((len(x) for x in ranges if tuple(octets[: len(x)]) == x), 0)
        number = int.from_bytes(bytes(octets[fixed:]), "big")
        public = lambda n: not fixed and 0 < n >> 24 and not any(tuple(n.to_bytes(4, "big")[: len(x)]) == x for x in ranges) or fixed
        new = permuted(number, 256 ** (4 - fixed), key, f"ip{'.'.join(map(str, octets[:fixed]))}", lambda n: bool(public(n)))
        return ".".join(map(str, [*octets[:fixed], *new.to_bytes(4 - fixed, "big")]))
    if kind == "ipv6":
        return replace_address(value, key)
    if kind == "iban":
        return replace_account(value, key)
    if kind == "name":
        title, _, name = value.partition(" ")
        return f"{title} {''.join(x if x in ' -' else replace_name(x, key) for x in re.split('([ -])', name))}"
    digits = re.sub(r"\D", "", value)
    lead = 0
    if kind == "phone":  # the country code stays, or the prefix of calls within a country
        lead = len(COUNTRY.match(value)[1]) + ("(0)" in value) if value[0] == "+" else int(value[0] == "1" or digits[0] == "0")
    own = digits[lead:]
    valid = luhn_valid(digits)
    first = own[:1] == "0"
    american = kind == "phone" and AMERICAN.fullmatch(own) is not None
    allowed = lambda n: (f"{n:0{len(own)}}"[0] == "0") == first and (kind != "phone" or (AMERICAN.fullmatch(f"{n:0{len(own)}}") is not None) == american) and (kind != "card" or luhn_valid(f"{n:0{len(own)}}") == valid)
    return same_digits_form(value, digits[:lead] + f"{permuted(int(own), 10 ** len(own), key, f'{kind}{len(own)}0{valid and kind == 'card'}', allowed):0{len(own)}}")


def name_parts(value: str) -> list[str]:
    """The parts of a name behind its title."""
    return re.split("[ -]", value.partition(" ")[2])


class Replacer:
    """Finds and replaces personal data with one key."""

    def __init__(self, key: bytes):
        self.patterns = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
        self.surrogate = lru_cache(100_000)(lambda kind, value: surrogate(kind, value, key))

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of all values; of overlapping ones the first, then the longest."""
        found = []
        digits = re.search(r"\d[\d .()-]{5}", text) is not None
        for kind, pattern in self.patterns.items():
            if kind in ("card", "ssn", "phone", "ip", "iban") and not digits or SIGNS.get(kind, "") not in text:
                continue
            found += [(m.start(), m.start() + len(value), kind) for m in pattern.finditer(text) if (value := confirmed(kind, m[0]))]
        out, reached = [], 0
        for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1], KINDS.index(x[2]))):
            if start >= reached:
                out.append((start, end, kind))
                reached = end
        return out

    def mentions(self, text: str, found: list[tuple[int, int, str]]) -> tuple[list[tuple[int, int, str]], dict[str, str]]:
        """`found` and where its names, or parts of them, are without a title; and the
        surrogates of these parts."""
        parts: dict[str, str] = {}
        for start, end, kind in found:
            if kind == "name":
                value = text[start:end]
                for part, new in zip(name_parts(value), name_parts(self.surrogate(kind, value)), strict=True):
                    parts.setdefault(part, new)
        if not parts:
            return found, parts
        one = f"(?:{'|'.join(sorted(map(re.escape, parts), key=len, reverse=True))})"
        mention = re.compile(rf"\b{one}(?:[ -]{one})*\b")
        gaps = zip([0, *(x[1] for x in found)], [*(x[0] for x in found), len(text)], strict=True)
        more = [(*m.span(), "name") for start, end in gaps for m in mention.finditer(text, start, end)]
        return sorted([*found, *more]), parts

    def replace(self, text: str | None) -> tuple[str | None, list[tuple[int, int, str]]]:
        """The new text, and where in it the surrogates are."""
        if not text or not (found := self.find(text)):
            return text, []
        titled = set(found)
        found, names = self.mentions(text, found)
        parts, spans, at, size = [], [], 0, 0
        for start, end, kind in found:
            value = text[start:end]
            new = self.surrogate(kind, value) if (start, end, kind) in titled else "".join(names.get(x, x) for x in re.split("([ -])", value))
            parts += [text[at:start], new]
            size += start - at
            spans.append((size, size + len(new), kind))
            size, at = size + len(new), end
        return "".join([*parts, text[at:]]), spans


def replaced(key: bytes, text_col: str = "text") -> Column:
    """Struct of the `text` with surrogates and `entities`: their places and kinds."""
    shape = "struct<text:string,entities:array<struct<start:int,end:int,kind:string>>>"

    @arrow_udf(shape)
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replacer = Replacer(key)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for texts in batches:
            new, spans = [], []
            for part in text_slices(texts):
                for text in part:
                    text, found = replacer.replace(text)
                    new.append(text)
                    spans.append([{"start": a, "end": b, "kind": c} for a, b, c in found])
            yield pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(spans, kind)], names=["text", "entities"])

    return replace.asNondeterministic()(text_col)


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the `text` with surrogates, `n_entities`, and
    `entities`: where in the new text they are, and of which kind.

    Null stays null, and a text without personal data stays as it is. `key` must
    be kept secret and be the same for all tables that refer to the same people.
    """
    found = docs.select(id_col, replaced(key, text_col).alias("found"))
    return found.select(id_col, F.col("found.text").alias("text"), F.size("found.entities").alias("n_entities"), "found.entities")


def with_surrogates(docs: DataFrame, key: bytes, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The documents in all their columns, with surrogates in the text;
    `length_col`, if there, has the text's new length."""
    found = docs.select("*", replaced(key, text_col).alias("__surrogates"))
    text = F.col("__surrogates.text")
    new = {text_col: text} | ({length_col: F.length(text).cast(docs.schema[length_col].dataType)} if length_col in docs.columns else {})
    return found.select(*(new[name].alias(name) if name in new else F.col(f"`{name}`") for name in docs.columns))
