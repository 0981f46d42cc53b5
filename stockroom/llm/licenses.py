"""License detection by ordered signature rules.

A text is reduced to its words, so that case, punctuation and line breaks don't
matter.  Each rule is a regular expression over the words, tried only if its
keyword occurs.  Rules come in order of priority; a detection that lies within
one of higher priority is dropped, so "GNU Lesser General Public License" is not
reported as the General Public License as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import text_chunks, with_bytes

#: Phrases that always give their label, wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, a keyword that begins a word of every match, and the license's name as it is written, most specific first.
LICENSES = r"""
agpl-3 | affero | (?:gnu )?affero general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?3
agpl-3 | agpl | agpl ?(?:version |v ?)?3
agpl | affero | (?:gnu )?affero general public licen[cs]e
lgpl-3 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3
lgpl-3 | lgpl | lgpl ?(?:version |v ?)?3
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2 1
lgpl-2.1 | lgpl | lgpl ?(?:version |v ?)?2 1
lgpl-2 | library | (?:gnu )?library general public licen[cs]e(?: (?:version |v ?)?2)?
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
gpl-3 | general | (?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?3
gpl-3 | gpl | (?:gnu )?gpl ?(?:version |v ?)?3
gpl-2 | general | (?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?2
gpl-2 | gpl | (?:gnu )?gpl ?(?:version |v ?)?2
gpl-1 | general | (?:gnu )?general public licen[cs]e (?:version |v ?)?1
gpl | general | gnu general public licen[cs]e
gfdl-1.3 | documentation | (?:gnu )?free documentation licen[cs]e (?:version |v ?)?1 3
gfdl | documentation | (?:gnu )?free documentation licen[cs]e
apache-2 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
apache-2 | apache | apache ?2(?: 0)?
apache-1.1 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1 1
apache-1 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1(?: 0)?
mit | mit | mit(?: x11)?
mit | expat | expat
mit-0 | attribution | mit no attribution
x11 | x11 | x11
bsd-3-clause | bsd | (?:3|three) clause bsd|bsd (?:3|three) clause|new bsd|modified bsd
bsd-2-clause | bsd | (?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd
bsd-2-clause | freebsd | freebsd
bsd-4-clause | bsd | (?:4|four) clause bsd|bsd (?:4|four) clause|original bsd
0bsd | 0bsd | 0bsd
0bsd | bsd | zero clause bsd|bsd zero clause
isc | isc | isc
mpl-2 | mozilla | mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
mpl-2 | mpl | mpl ?(?:version |v ?)?2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-1.1 | mpl | mpl ?(?:version |v ?)?1 1
epl-2 | eclipse | eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?
epl-1 | eclipse | eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?
eupl-1.2 | union | european union public licen[cs]e (?:version |v ?)?1 2
eupl | eupl | eupl(?: (?:version |v ?)?1 [12])?
cddl-1.1 | distribution | common development and distribution licen[cs]e (?:version |v ?)?1 1
cddl-1 | distribution | common development and distribution licen[cs]e(?: (?:version |v ?)?1 0)?
cpl-1 | common | common public licen[cs]e (?:version |v ?)?1(?: 0)?
artistic-2 | artistic | artistic licen[cs]e (?:version |v ?)?2(?: 0)?
artistic-1 | artistic | artistic licen[cs]e (?:version |v ?)?1(?: 0)?
bsl-1 | bsl | bsl 1 0
bsl-1 | boost | boost software licen[cs]e(?: (?:version |v ?)?1 0)?
busl-1.1 | business | business source licen[cs]e(?: (?:version |v ?)?1 1)?
sspl-1 | server | server side public licen[cs]e(?: (?:version |v ?)?1)?
elastic-2 | elastic | elastic licen[cs]e(?: (?:version |v ?)?2(?: 0)?)?
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl(?: version 2)?
zlib | zlib | zlib(?: libpng)?
libpng-2 | libpng | libpng licen[cs]e (?:version |v ?)?2
libpng-2 | png | png reference library licen[cs]e (?:version |v ?)?2
ofl-1.1 | sil | sil open font licen[cs]e(?: (?:version |v ?)?1 1)?
ofl-1.1 | ofl | ofl ?1 1
openssl | openssl | openssl
python-2 | python | python (?:software foundation )?licen[cs]e (?:version |v ?)?2(?: 0)?
php-3.01 | php | php licen[cs]e (?:version |v ?)?3 01
postgresql | postgresql | postgresql
ruby | ruby | ruby
w3c | w3c | w3c(?: software)?(?: and)?(?: document)?(?: notice(?: and)?)?
ncsa | illinois | university of illinois(?: ncsa)?(?: open source)?
ms-pl | microsoft | microsoft public
ms-rl | microsoft | microsoft reciprocal
unicode | unicode | unicode(?: inc)?
vim | vim | vim
odbl-1 | database | open (?:data commons open )?database licen[cs]e(?: (?:version |v ?)?1 0)?
odc-by-1 | commons | open data commons attribution licen[cs]e(?: (?:version |v ?)?1 0)?
pddl-1 | dedication | public domain dedication and licen[cs]e
cdla-permissive-2 | community | community data licen[cs]e agreement permissive(?: (?:version |v ?)?2(?: 0)?)?
openrail-m | open | (?:creativeml |bigscience )?(?:open ?rail)(?: m)?
llama | llama | llama [23](?: [0-9])? community
cc0-1 | cc0 | cc0(?: 1 0)?
cc0-1 | dedication | (?:cc0 )?1 0 universal public domain dedication
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nc | commons | creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by-sa | commons | creative commons attribution share ?alike(?: [1-4] [05])?
cc-by | cc | cc by [1-4] [05]
cc-by | commons | creative commons attribution(?: [1-4] [05])?
"""

#: Label, keyword and a sentence that only the license's own text or notice has, which often doesn't name it.
SENTENCES = r"""
mit | granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
bsl-1 | granted | permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | contributors may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc | permission | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
apache-2 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except)
gpl-3 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2 | licenses | the licenses for most software are designed to take away your freedom to share and change it
zlib | origin | the origin of this software must not be misrepresented
unlicense | unencumbered | free and unencumbered software released into the public domain
"""

#: How a license is referred to, with the confidence of such a rule, in order of priority; NAME is its name.
FORMS = (
    (1.0, r"spdx licen[cs]e identifier (?:NAME)"),
    (0.95, r"(?:(?:licen[cs]ed|released|distributed|published|available|provided|covered|governed|redistributed) under|(?:covered|governed) by) "
           r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:an? )?(?:NAME)(?: licen[cs]e)?"),
    (0.85, r"licen[cs]e (?:NAME)"),
    (0.8, r"(?:NAME) licen[cs]e(?:d)?"),
)
#: Names that say enough by themselves.
PLAIN = re.compile(r"gpl \?|public licen|documentation licen|software licen|database licen|creative commons|^cc|^\(\?:cc0|apache \(")
NOT_WORD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


@cache
def rules() -> tuple[Rule, ...]:
    """All rules in order of priority: whole sentences, then stronger forms first, and more specific licenses first within a form."""
    names, sentences = ([[part.strip() for part in line.split(" | ", 2)] for line in table.strip().splitlines()] for table in (LICENSES, SENTENCES))
    made = [(label, key, sentence, 0.95) for label, key, sentence in sentences]
    made += [(label, key, form.replace("NAME", name), sure) for sure, form in FORMS for label, key, name in names]
    made += [(label, key, f"(?:{name})", 0.7) for label, key, name in names if PLAIN.search(name)]
    return tuple(Rule(label, b" " + key.encode(), re.compile(b" (?:" + pattern.encode() + b")(?= )"), sure)
                 for label, key, pattern, sure in made)


def detect(words: bytes) -> list[tuple[int, int, str, float]]:
    """Start, end, label and confidence of the detections in words that are set off by single spaces."""
    found: list[tuple[int, int, str, float]] = []
    held: dict[bytes, bool] = {}
    # Detections that lie within no other, in order: their ends ascend like their starts.
    starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rule in rules():
        if rule.keyword not in held:
            held[rule.keyword] = rule.keyword in words
        if not held[rule.keyword] or not (spans := [m.span() for m in rule.pattern.finditer(words)]):
            continue
        start, end = np.array(spans, np.int64).T
        before = np.searchsorted(starts, start, side="right") - 1
        new = (before < 0) | (ends[before] < end) if len(starts) else np.ones(len(start), bool)
        found += [(i, j, rule.label, rule.confidence) for i, j in zip(start[new].tolist(), end[new].tolist())]
        starts, ends = np.append(starts, start[new]), np.append(ends, end[new])
        order = np.lexsort((-ends, starts))
        starts, ends = starts[order], ends[order]
        widest = ends > np.append(-1, np.maximum.accumulate(ends)[:-1])
        starts, ends = starts[widest], ends[widest]
    return found


def scan(text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float, list[dict]]:
    """The result of one text, in the order of ``scan_licenses``."""
    split = (text or b"").translate(NOT_WORD).lower().split(b" ")
    split = [w for w in split if w]
    words = b" " + b" ".join(split) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = words.find(sought := f" {phrase} ".encode())
        while at >= 0:
            places.append(at)
            base.add(label)
            at = words.find(sought, at + 1)
    found = detect(words)
    labels = base | {label for _, _, label, _ in found}
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) if found or places else np.zeros(0, np.int64)
    places = np.searchsorted(spaces, places).tolist()  # a word's number is that of the spaces before the one in front of it
    found.sort()
    firsts, lasts = (np.searchsorted(spaces, [m[i] for m in found]).tolist() for i in (0, 1))
    spans = [{"label": m[2], "first_word": first, "last_word": last - 1} for m, first, last in zip(found, firsts, lasts)]
    score = max([sure for _, _, _, sure in found] + [1.0] * bool(base), default=0.0)
    return (len(split), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score, spans)


COLUMNS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
           "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
           "spans": pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64()}))}


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses named in each document.

    Returns ``id_col``; ``n_words``; ``n_base``, the places of the fixed phrases,
    and the first and last word at which one starts (null without any);
    ``base_labels``, the labels of those phrases; ``labels``, with those of the
    rules; ``score``, the confidence of the best detection (0 without any); and
    ``spans``, the rules' detections by word numbers.  Words are runs of letters,
    digits and non-ASCII characters.  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            columns = zip(*map(scan, batch.column("_text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, COLUMNS.values())]], names=[id_col, *COLUMNS])

    kind = docs.schema[id_col].dataType.simpleString()
    return with_bytes(docs, text_col, F.col(id_col)).mapInArrow(
        run, f"{id_col} {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double, spans array<struct<label:string,first_word:long,last_word:long>>")
