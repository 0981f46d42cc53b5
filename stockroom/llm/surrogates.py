"""Replacing personal data by consistent surrogates.

Mail addresses, telephone numbers, network addresses, payment cards, bank accounts,
social security numbers, access keys and names are found in the texts and replaced by invented ones of the same type and
format.  A name is known by a title before it, and then replaced wherever else the
text has it.  A keyed hash picks the surrogate, so an entity has the same one
in every text, however it is written; names keep their gender and script.  All
distinct entities are checked for surrogates that meet another's or a real value,
and these are picked anew until every entity has its own.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from ipaddress import AddressValueError, IPv6Address
from unicodedata import category

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import Scratch
from .text import text_chunks, with_bytes

#: What follows the @ of a mail address.
HOST = re.compile(r"\w[\w-]*(?:\.[\w-]+)*\.[^\W\d_]{2,}")
#: Numbers begin with a digit, a plus sign or a bracket that no word precedes.
NUMBER = re.compile(r"(?<![\w.@])(?:\+|\()?\d")
ADDRESS = re.compile(r"(?<![\w.@])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)")
#: Cards are written whole or in groups of four digits or more, of which the last may have three.
CARD = re.compile(r"\d{4,19}(?!\d)(?:[ -]\d{3,15}(?!\d)){0,4}")
#: An area code, which may stand in brackets, and two more groups.
LOCAL_PHONE = re.compile(r"(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)")
PHONE = re.compile(r"\+\d{1,15}(?!\d)(?:(?:[ .-]?\(\d{1,5}\)[ .-]?|[ .-]|/(?=\d{5}))\d{1,12}(?!\d)){0,14}")
#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")
#: The least and most digits after the country code, where they are narrower than in ``OTHER_LENGTHS``.
LENGTHS = {"1": (10, 10), "7": (10, 10), "30": (10, 10), "31": (9, 9), "32": (8, 9), "33": (9, 9), "34": (9, 9), "39": (8, 11),
           "40": (9, 9), "41": (9, 9), "44": (9, 10), "45": (8, 8), "46": (7, 10), "47": (8, 8), "48": (9, 9), "49": (7, 12),
           "52": (10, 10), "55": (10, 11), "61": (9, 9), "81": (9, 10), "86": (10, 11), "90": (10, 10), "91": (10, 10),
           "351": (9, 9), "353": (7, 9), "420": (9, 9)}
OTHER_LENGTHS = (6, 12)
KEY = re.compile(r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)"
                 r"|(?<=[=:\"' ])(?<!\w)(?=\w*\d)(?=\w*[a-f])[0-9a-f]{16,}(?!\w)")
LONG_ADDRESS = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
SOCIAL = re.compile(r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30}")
#: Characters of an international account number by country; elsewhere the check sum tells where it ends.
ACCOUNT_LENGTHS = {"AT": 20, "BE": 16, "CH": 21, "CZ": 24, "DE": 22, "DK": 18, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27,
                   "HU": 28, "IE": 22, "IT": 27, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24}
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "Госпожа", "Κυρία"),
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "Господин", "Κύριος"),
}
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
NAME = re.compile(rf"(?<!\w)({'|'.join(GENDER)})(\.? )((?:(?!(?:{'|'.join(GENDER)})(?!\w))[^\W\d_]+(?:[-' ])?){{1,3}})")
WORD = re.compile(r"[^\W\d_]+")
WHOLE_WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
#: Beginnings, syllables, and endings by gender of invented names, for each script.
NAMES = {
    "latin": (("Bel", "Cor", "Dal", "Fen", "Gar", "Hol", "Jor", "Kal", "Lor", "Mar", "Nor", "Pel", "Ros", "Sal", "Tor", "Vel"),
              ("a", "e", "i", "o", "an", "el", "in", "or", "ad", "ev", "im", "ol", "ar", "en", "is", "un"),
              {"f": ("ana", "ella", "ina", "ora"), "m": ("an", "el", "is", "o"), "": ("berg", "man", "ton", "well")}),
    "cyrillic": (("Бел", "Вол", "Гор", "Дан", "Зор", "Кал", "Лад", "Мир", "Ник", "Пав", "Рад", "Сав", "Тим", "Фед", "Яр", "Ост"),
                 ("а", "е", "и", "о", "ан", "ел", "ин", "ор", "ад", "ев", "им", "ол", "ар", "ен", "ис", "ун"),
                 {"f": ("ина", "ова"), "m": ("ин", "ов"), "": ("енко", "ич")}),
    "greek": (("Αλ", "Βασ", "Γερ", "Δημ", "Ζην", "Θαλ", "Καλ", "Λεω", "Μαν", "Νικ", "Παν", "Ροδ", "Σωτ", "Τιμ", "Φιλ", "Χαρ"),
              ("α", "ε", "ι", "ο", "αν", "ελ", "ιν", "ορ", "αδ", "εν", "ιμ", "ολ", "αρ", "ερ", "ισ", "ουν"),
              {"f": ("ία", "ού"), "m": ("ος", "ης"), "": ("ίδη", "άκη")}),
}
#: Replaced by keyed characters of the same kind.
KINDS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

#: Surrogates get longer each time that so many have met another entity's; a run that needs ``ATTEMPTS`` ends with an error.
LONGER, ATTEMPTS = 4, 60

Mention = tuple[int, int, str, str]


def _luhn(digits: str) -> int:
    """What the last digit must be raised by to make the check sum of a card number right."""
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(text: str, start: int, stop: int) -> tuple[int, str] | None:
    """End and digits of the card number at ``start``: as many whole groups as make the check sum right."""
    if not (run := CARD.match(text, start, stop)):
        return None
    ends = [g.end() + start for g in re.finditer(r"\d+", run[0])]
    if re.match(r"[56]\d{3}[ -]", run[0]):  # such cards may have 19 digits; after others, three more are a security code
        ends.reverse()
    for end in ends:
        digits = re.sub(r"\D", "", text[start:end])
        if 13 <= len(digits) <= 19 and not re.match(r"\w", text[end:end + 1]) and not _luhn(digits):
            return end, digits
    return None


def _phone(text: str, start: int, stop: int) -> tuple[int, str] | None:
    """End and international digits of the telephone number at ``start``: as many whole groups as its country has."""
    if local := LOCAL_PHONE.match(text, start, stop):
        return local.end(), "+1" + re.sub(r"\D", "", local[0])
    if not (run := PHONE.match(text, start, stop)):
        return None
    found = []
    for group in re.finditer(r"\d+", run[0]):
        end = start + group.end()
        if text[end:end + 1] == ")" or re.match(r"\w", text[end:end + 1]):
            continue
        digits = "+" + re.sub(r"\D", "", text[start:end].replace("(0)", ""))
        found.append((end, digits))
        if len(group[0]) > 5 and text[end:end + 1] != "-":  # only an extension follows so long a group
            break
    for whole in (True, False):  # a number of unusual length is hidden all the same
        for end, digits in reversed(found):
            code = COUNTRY.match(digits)[1]
            least, most = LENGTHS.get(code, OTHER_LENGTHS) if whole else (8 - len(code), 15 - len(code))
            if least <= len(digits) - 1 - len(code) <= most:
                return end, digits
    return None


def _emails(text: str) -> Iterator[Mention]:
    """Mail addresses, each read outwards from its @, so that no character is read for more than two of them."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        host = HOST.match(text, at + 1) if start < at and (text[at - 1].isalnum() or text[at - 1] == "_") else None
        last = host.end() if host else at + 1
        if host:
            yield start, last, "email", text[start:last].lower()
        at = text.find("@", last)


def _numbers(text: str) -> Iterator[Mention]:
    """Network addresses, and the telephone and card numbers between them."""
    addresses = [m for m in ADDRESS.finditer(text) if max(map(int, m[0].split("."))) < 256]
    yield from ((m.start(), m.end(), "ip", m[0]) for m in addresses)
    for start, stop in zip([0, *[m.end() for m in addresses]], [*[m.start() for m in addresses], len(text)]):
        at = start
        while first := NUMBER.search(text, at, stop):
            at = first.end()
            for kind, find in (("phone", _phone), ("card", _card)):
                if found := find(text, first.start(), stop):
                    at = found[0]
                    yield first.start(), at, kind, found[1]
                    break


def _account_check(account: str) -> int:
    """The remainder of an international account number; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _registered(text: str) -> Iterator[Mention]:
    """Long network addresses, social security numbers and international account numbers."""
    for m in LONG_ADDRESS.finditer(text) if "::" in text or text.count(":") > 6 else ():
        if sum(c != ":" for c in m[0]) >= 6:  # shorter ones name no single machine
            try:
                yield m.start(), m.end(), "ipv6", IPv6Address(m[0]).compressed
            except AddressValueError:
                continue
    yield from ((m.start(), m.end(), "social", m[0]) for m in SOCIAL.finditer(text))
    for m in ACCOUNT.finditer(text):
        places = [i for i, c in enumerate(m[0], 1) if c != " "]
        whole = m[0].replace(" ", "")
        length = ACCOUNT_LENGTHS.get(whole[:2])
        for size in [length] if length else range(len(whole), 14, -1):
            if size <= len(whole) and _account_check(whole[:size]) == 1:
                end = m.start() + places[size - 1]
                if not re.match(r"\w", text[end:end + 1]):
                    yield m.start(), end, "account", whole[:size]
                    break


def find_entities(text: str) -> list[Mention]:
    """Start, end, type and canonical value of the entities in ``text``, in order and apart."""
    found: list[Mention] = []
    if "@" in text:
        found += _emails(text)
    numbers = any(map(text.__contains__, KINDS[0]))  # far faster than the pattern, and false for most texts
    if numbers:
        found += [*_numbers(text), *_registered(text)]
    if numbers or "AKIA" in text:
        found += [(m.start(), m.end(), "key", m[0]) for m in KEY.finditer(text)]
    names: dict[str, tuple[str, str]] = {}
    for m in NAME.finditer(text) if any(map(text.__contains__, GENDER)) else ():
        words = [w for w in WORD.finditer(m[3])]
        count = next((i for i, w in enumerate(words) if not w[0].istitle()), len(words))
        for i, w in enumerate(words[:count]):  # the last is the family name
            kind = f"name-{GENDER[m[1]]}" if i < count - 1 else "name-"
            found.append((m.start(3) + w.start(), m.start(3) + w.end(), kind, w[0]))
            if len(w[0]) > 1:  # an initial alone may be any word
                names.setdefault(w[0], (kind, w[0]))
                names.setdefault(w[0].upper(), (kind, w[0]))
    titled = {m[0] for m in found if m[2].startswith("name-")}
    for w in WHOLE_WORD.finditer(text) if names else ():
        if w[0] in names and w.start() not in titled:
            found.append((w.start(), w.end(), *names[w[0]]))
    found.sort(key=lambda m: (m[0], -m[1]))
    apart: list[Mention] = []
    for mention in found:
        if not apart or mention[0] >= apart[-1][1]:
            apart.append(mention)
    return apart


@cache
def _alike(c: str) -> str:
    """What may stand for a character: the same kind in its script, or only itself if it's no letter or digit."""
    if c.isascii():
        return next((k for k in KINDS if c in k), c)
    kind = category(c)
    if kind[0] not in "LN":
        return c
    block = ord(c) & ~63
    return "".join(x for x in map(chr, range(block, block + 64)) if category(x) == kind)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a canonical value; another one for each ``attempt``."""
    def number(part: str, below: int) -> int:
        seed = f"{kind}|{attempt}|{part}".encode()
        return int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=8).digest()) % below

    def alike(text: str, tag: str = "") -> str:
        seed, out = f"{tag}|{text}", []
        for i, c in enumerate(text):
            chars = _alike(c)
            if kind == "key" and c in "0123456789abcdef" and not any(x in text for x in KINDS[2]):
                chars = "0123456789abcdef"
            out.append(chars[number(f"{i}|{seed}", len(chars))])
        return "".join(out)

    more = "".join(KINDS[0][number(f"more|{i}|{value}", 10)] for i in range(attempt // LONGER))
    if kind == "email":
        user, _, domain = value.rpartition("@")
        labels = domain.split(".")
        hosts = [alike(label, "domain") for label in labels[:-1]]
        return f"{alike(user, domain)}{more}@{'.'.join(hosts)}.{labels[-1]}"
    if kind == "ip":
        return ".".join(str(low + number(f"{i}|{value}", high - low)) for i, (low, high) in enumerate([(1, 224), (0, 256), (0, 256), (1, 255)]))
    if kind == "ipv6":
        return "".join(c if c == ":" else "123456789abcdef"[number(f"{i}|{value}", 15)] for i, c in enumerate(value))
    if kind == "social":
        area, group, serial = [1 + number(f"{part}|{value}", below) for part, below in (("area", 665), ("group", 99), ("serial", 9999))]
        return f"{area:03}-{group:02}-{serial:04}{more}"
    if kind == "account":
        rest = alike(value[4:])
        return f"{value[:2]}{98 - _account_check(value[:2] + '00' + rest):02}{rest}"
    if kind == "card":
        digits = value[0] + alike(value)[1:-1] + "0"
        return digits[:-1] + str(_luhn(digits))
    if kind == "phone":
        country = COUNTRY.match(value).end()
        return value[:country] + str(2 + number(value, 8)) + alike(value)[country + 1:] + more
    if kind == "key":
        return value[:4] + alike(value)[4:] + more if value.startswith("AKIA") else alike(value) + more
    script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "greek" if "Ͱ" <= value[0] <= "Ͽ" else "latin"
    starts, middles, ends = NAMES[script]
    parts = [starts[number(f"start|{value}", len(starts))]]
    parts += [middles[number(f"{i}|{value}", len(middles))] for i in range(2 + attempt)]
    last = ends[kind.removeprefix("name-")]
    return "".join(parts) + last[number(f"end|{value}", len(last))]


def _rendered(new: str, mention: str, kind: str, value: str) -> str:
    """The surrogate in the format in which the entity is written; the digits of a longer one follow."""
    if kind in ("phone", "card"):
        if len(new) > len(value):
            return _rendered(new[:len(value)], mention, kind, value) + new[len(value):]
        parts = mention.split("(0)")  # dialled only within the country
        digits = iter(new[-sum(c.isdigit() for part in parts for c in part):])
        return "(0)".join("".join(next(digits) if c.isdigit() else c for c in part) for part in parts)
    if kind == "account":
        letters = iter(new)
        return "".join(c if c == " " else next(letters) for c in mention)
    return new.upper() if (kind in ("email", "ipv6") or kind.startswith("name-") and len(mention) > 1) and mention.isupper() else new


def replace_entities(text: str, key: bytes, attempts: Callable[[str, str], int] = lambda kind, value: 0) -> str:
    """``text`` with all entities replaced."""
    out, at = [], 0
    for start, end, kind, value in find_entities(text):
        out += [text[at:start], _rendered(surrogate(key, kind, value, attempts(kind, value)), text[start:end], kind, value)]
        at = end
    return "".join(out) + text[at:]


def mentioned_entities(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``kind`` and ``value`` of each entity that a document mentions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = [sorted({m[2:] for m in find_entities((t or b"").decode())}) for t in batch.column("_text").to_pylist()]
            rows = [i for i, entities in enumerate(found) for _ in entities]
            kinds, values = [[e[k] for entities in found for e in entities] for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(kinds, pa.string()),
                                              pa.array(values, pa.string())], names=["id", "kind", "value"])

    kind = docs.schema[id_col].dataType.simpleString()
    return with_bytes(docs, text_col, F.col(id_col)).mapInArrow(run, f"id {kind}, kind string, value string")


def distinct_surrogates(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """``kind``, ``value``, ``attempt`` and ``new`` for distinct entities; no surrogate is shared or a real value."""
    @F.pandas_udf("string")
    def renew(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, value, attempt)], dtype=object)

    def family(column: str) -> Column:
        return F.split_part(column, F.lit("-"), F.lit(1))

    named = scratch.store(entities.withColumn("attempt", F.lit(0)).withColumn("new", renew("kind", "value", "attempt")))
    real = entities.select(family("kind").alias("family"), F.col("value").alias("new"), F.lit(True).alias("real")).distinct()
    for _ in range(ATTEMPTS):
        nth = F.row_number().over(Window.partitionBy("family", "new").orderBy("attempt", "value", "kind"))
        judged = (named.withColumn("family", family("kind")).join(real, ["family", "new"], "left")
                       .withColumn("clash", (nth > 1) | F.coalesce("real", F.lit(False))))
        judged = scratch.store(judged.select("kind", "value", "attempt", "new", "clash"))
        if judged.filter("clash").isEmpty():
            return named
        settled, again = judged.filter("not clash"), judged.filter("clash").withColumn("attempt", F.col("attempt") + 1)
        named = scratch.store(settled.drop("clash").union(
            again.select("kind", "value", "attempt", renew("kind", "value", "attempt").alias("new"))))
    raise RuntimeError(f"entities still share surrogates after {ATTEMPTS} attempts")


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the entities in ``text_col`` replaced by their surrogates.

    All columns and rows stay; null texts stay null, and texts without entities
    are unchanged.  The same key gives the same surrogates for the same documents.
    """
    scratch = Scratch(docs.sparkSession, "replace_personal_data")
    mentions = scratch.store(mentioned_entities(docs, id_col, text_col))
    named = distinct_surrogates(mentions.select("kind", "value").distinct(), key, scratch)
    # Only entities that were picked anew have to be told to the texts that mention them.
    moved = scratch.store(mentions.join(named.filter("attempt > 0"), ["kind", "value"]).groupBy(F.col("id").alias("_id")).agg(
        F.to_json(F.collect_set(F.array("kind", "value", F.col("attempt").cast("string")))).alias("_moved")))

    @F.pandas_udf("string")
    def renew(text: pd.Series, moved: pd.Series) -> pd.Series:
        def one(value: str | None, told: str | None) -> str | None:
            attempts = {(k, v): int(n) for k, v, n in json.loads(told)} if told else {}
            return None if value is None else replace_entities(value, key, lambda k, v: attempts.get((k, v), 0))

        return pd.Series(list(map(one, text, moved)), dtype=object)

    out = docs.join(moved, docs[id_col].eqNullSafe(moved["_id"]), "left")
    return out.select(*[renew(docs[c], moved["_moved"]).alias(c) if c == text_col else docs[c] for c in docs.columns])
