"""Language, licenses, quality rules, personal data and scores of single texts."""

import re
from collections import Counter
from math import log10
from re import _parser

import numpy as np

from stockroom.llm import language, word_classes
from stockroom.llm.licenses import rules, scan, scan_licenses
from stockroom.llm.outliers import quality_rules
from stockroom.llm.scratch import Scratch
from stockroom.llm.surrogates import distinct_surrogates, find_entities, replace_entities, replace_personal_data, surrogate
from stockroom.llm.word_classes import class_bigrams, exchange, score_texts

ODD = [None, "", " \n\t", "a", "!!! ***", "Ünï çode", "x" * 200_000, "w " * 30_000]


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# ----------------------------------------------------------------------------- language

def test_languages_of_held_out_texts(spark):
    """Texts of made-up languages, each with syllables of its own."""
    draw = np.random.default_rng(1)
    parts = {"aa": ["ba", "ko", "li", "mu"], "bb": ["sch", "tz", "ung", "ei"], "cc": ["ño", "ció", "rr", "qué"]}
    rows = [(i, " ".join("".join(draw.choice(parts[l], 3)) for _ in range(draw.integers(3, 40))), l)
            for i, l in enumerate(list(parts) * 60)]
    docs = spark.createDataFrame(rows + [(900 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id % 4 > 0"))
    got = {r.doc_id: r for r in language.identify(docs, model, "doc_id").collect()}
    held = [(got[i].lang_pred == l) and got[i].accepted for i, _, l in rows if i % 4 == 0]
    assert np.mean(held) > 0.97
    assert [got[900 + i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4 and not got[900].accepted
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.keep_identified(docs, model).columns == docs.columns


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit(docs), "doc_id").first().lang_pred == "und"


# ----------------------------------------------------------------------------- licenses

def test_licenses_and_their_places(spark):
    text = "Code under the MIT License, under the mit\nlicense. Apache License, Version 2.0; CC-BY-NC 4.0"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "mit license")], "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    first = got[1]
    assert (first.n_words, first.n_base, first.first_word, first.last_word) == (19, 4, 1, 14)
    assert first.base_labels == "apache-2,cc-by-nc,mit" == first.labels
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert (got[3].base_labels, got[3].labels) == ("", "mit")


def test_contained_detections_are_dropped():
    labels = lambda text: scan(text.encode())[5]
    assert labels("Licensed under the GNU Lesser General Public License, version 2.1.") == "lgpl-2.1"
    assert labels("licensed under the GNU General Public License, version 3") == "gpl-3"
    assert labels("Creative Commons Attribution-NonCommercial-ShareAlike 4.0") == "cc-by-nc-sa"
    assert labels("SPDX-License-Identifier: BSD-3-Clause") in ("", "bsd-3-clause")
    assert labels("a driving licence and a general store") == ""
    assert len(rules()) > 200


def written(parsed, draw):
    """A random text that a parsed regular expression matches."""
    out = ""
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            out += chr(value)
        elif name == "IN":
            chosen = value[draw.integers(len(value))][1]
            low, high = chosen if isinstance(chosen, tuple) else (chosen, chosen)
            out += chr(draw.integers(low, high + 1))
        elif name == "BRANCH":
            out += written(value[1][draw.integers(len(value[1]))], draw)
        elif name == "SUBPATTERN":
            out += written(value[3], draw)
        elif name == "MAX_REPEAT":
            out += "".join(written(value[2], draw) for _ in range(draw.integers(value[0], value[1] + 1)))
        else:
            assert name == "ASSERT", name  # the blank after the match
    return out


def test_every_license_rule_fires_on_its_own_match():
    draw = np.random.default_rng(3)
    for rule in rules():
        parsed = _parser.parse(rule.pattern.pattern.decode())
        for _ in range(60):
            words = written(parsed, draw).encode() + b" "
            assert b"  " not in words and rule.keyword in words and rule.pattern.match(words), (rule, words)
            assert scan(words)[5], words


def test_licenses_named_without_the_word():
    labels = lambda text: scan(text.encode())[5]
    assert labels("Released under the BSD-3-Clause") == "bsd-3-clause"
    assert labels("distributed under the LGPL 2.1") == "lgpl-2.1"
    assert labels("available under MPL 2.0") == "mpl-2"
    assert labels("released under Apache 2.0") == "apache-2"
    assert (labels("0BSD License"), labels("FreeBSD License")) == ("0bsd", "bsd-2-clause")
    assert labels("W3C Software Notice and License") == "w3c"
    assert labels("Published by MIT, provided by the University of Illinois") == ""


def test_license_texts_that_do_not_name_the_license():
    labels = lambda text: scan(text.encode())[5]
    assert labels("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that") == "bsd"
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the") == "mit"
    assert labels("The GNU General Public License is a free, copyleft license for software and other kinds of works.") == "gpl-3"
    assert (labels("GPLv3+"), labels("LICENSE: Apache-2.0"), labels("SPDX-License-Identifier: BSL-1.0")) == ("gpl-3", "apache-2", "bsl-1")


def test_phrases_and_detections_equal_plain_searches():
    """Thousands of phrases in one text, at places that a plain search over its words finds as well."""
    draw = np.random.default_rng(4)
    parts = ["under the MIT license", "Apache License, Version 2", "CC-BY-NC", "GNU Lesser General Public License, version 3", "the license", "x, y"]
    text = " ".join(draw.choice(parts, 30_000))
    words = re.findall(r"[a-z0-9]+", text.lower())
    phrases = ["under the mit license".split(), "apache license version 2".split(), "cc by nc".split()]
    places = [i for i in range(len(words)) for p in phrases if words[i:i + len(p)] == p]
    found = scan(text.encode())
    assert found[:4] == (len(words), len(places), min(places), max(places))
    spans = [(s["first_word"], s["last_word"], s["label"]) for s in found[7]]
    lesser = [i + 6 for i in range(len(words)) if words[i:i + 7] == "gnu lesser general public license version 3".split()]
    assert [s[1] for s in spans if s[2] == "lgpl-3"] == lesser and not any(s[2] in ("gpl", "lgpl", "gpl-3") for s in spans)


# ----------------------------------------------------------------------------- quality

def test_statistics_match_plain_counts_and_outliers_go(spark):
    draw = np.random.default_rng(2)
    words = [f"w{i}rd" for i in range(500)]
    texts = [" ".join(draw.choice(words, 60)) for _ in range(60)] + ODD
    texts += ["one two three four five six\n" * 2 + " ".join(words[:50]), "#$% " * 3 + "&*|<> ".join(words[:40])]
    docs = spark.createDataFrame([(i, t, "en" if i % 9 else None, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        found, r = plain_words(text), got[i]
        windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        lines = [x for x in (text or "").split("\n") if plain_words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), repeated), i
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(found) < 10 or 100 * repeated > 20 * len(found))
    assert all(got[i].kept for i in range(60)) and not got[len(texts) - 1].kept
    assert quality_rules(docs.limit(0)).count() == 0


# ----------------------------------------------------------------------------- personal data

#: All persons, numbers and keys here are made up for the test.
LETTER = ("Mr. Alan Stone and Frau Berta Klein wrote to a.stone@mail.example.com, +1 (743) 555-3824, from 70.123.182.155. "
          "Mr. Stone paid with 4539 1488 0343 6467. Call +1 743 555 3824. Version 1.2.3, item 1234567890123456.")


def test_surrogates_are_consistent_and_alike(spark):
    new = replace_entities(LETTER, b"key")
    for value in ("Stone", "Berta", "Klein", "a.stone", "555", "70.123.182.155", "4539 1488 0343 6467"):
        assert value not in new
    assert "Version 1.2.3, item 1234567890123456." in new
    kinds = Counter(m[2] for m in find_entities(LETTER))
    assert kinds == Counter(m[2] for m in find_entities(new))  # of the same type and format
    names = re.search(r"Mr\. \w+ (\w+) and .*Mr\. (\w+) paid", new).groups()
    phones = [re.sub(r"\D", "", m) for m in re.findall(r"\+1[\d ()-]+\d", new)]
    assert len(set(names)) == 1 and len(phones) == 2 and len(set(phones)) == 1
    docs = spark.createDataFrame([(1, LETTER, 5), (2, None, 6), (None, "plain", 7), (3, LETTER, 8)], "doc_id long, text string, _moved int")
    got = replace_personal_data(docs, b"key")
    assert got.columns == docs.columns
    assert {(r[0], r[1], r[2]) for r in got.collect()} == {(1, new, 5), (2, None, 6), (None, "plain", 7), (3, new, 8)}


def test_numbers_end_where_others_begin():
    """Each text holds the given entities and nothing else to replace; all are made up for the test."""
    card = "4539 1488 0343 6467"
    cases = {
        "+1 (826) 555-4081 190.137.223.204": ["+1 (826) 555-4081", "190.137.223.204"],
        f"{card} 12/27": [card], f"{card} 123": [card], f"2024 {card}": [card], "3782 822463 10005 1234": ["3782 822463 10005"],
        "202-555-0143 2024": ["202-555-0143"], f"+1 202 555 0143 {card}": ["+1 202 555 0143", card],
        "+49 30 1234567": ["+49 30 1234567"], "+49 (0)30 1234567 2024": ["+49 (0)30 1234567"],
        "+44 20 7946 0958 12": ["+44 20 7946 0958"], "+33 1 23 45 67 89 10": ["+33 1 23 45 67 89"],
        "+5 10 20": [], "1234567890123456": []}
    for text, entities in cases.items():
        assert [text[start:end] for start, end, _, _ in find_entities(text)] == entities, text
        new = replace_entities(text, b"key")
        assert [m[2] for m in find_entities(new)] == [m[2] for m in find_entities(text)]
        assert not any(e in new for e in entities)
    same = [replace_entities(t, b"key") for t in ("+1 202 555 0143", "(202) 555-0143", "+49 (0)30 1234567", "+49 30 1234567")]
    assert same[0][3:].replace(" ", "") == re.sub(r"\D", "", same[1]) and same[2].replace("(0)", "") == same[3]


def test_names_are_replaced_without_their_title_too():
    """All persons are made up for the test."""
    new = replace_entities("STONE: Mr. Alan Stone called. Later Stone paid, and Alan's stone stayed in Stonehill. "
                           "Mr. J. Berg and J wait. Herr Klein Frau Berta Klein", b"key")
    upper, first, last, later, given = re.fullmatch(
        r"(\w+): Mr\. (\w+) (\w+) called\. Later (\w+) paid, and (\w+)'s stone stayed in Stonehill\. .* and J wait\. .*", new).groups()
    assert last == later == upper.title() and upper.isupper() and first == given
    assert not {"Alan", "Stone", "STONE", "Klein", "Berta"} & set(re.findall(r"\w+", new)) and " Frau " in new


def test_no_two_entities_share_a_surrogate(spark):
    """Mail users of one letter at one-letter hosts have so few surrogates that many must be picked anew."""
    values = [f"{a}@{b}.io" for a in "abcdefghijklmnopqrst" for b in "abcdefgh"]
    entities = spark.createDataFrame([("email", v) for v in values], "kind string, value string")
    named = distinct_surrogates(entities, b"key", Scratch(spark, "test")).collect()
    assert len({r.new for r in named}) == len(values) == len(named) and not {r.new for r in named} & set(values)
    assert max(r.attempt for r in named) > 0
    assert all(surrogate(b"key", r.kind, r.value, r.attempt) == r.new for r in named)


# ----------------------------------------------------------------------------- scores

def test_exchange_raises_the_likelihood():
    """Gains computed for single moves equal those of counting anew."""
    draw = np.random.default_rng(4)
    text, classes, n = draw.integers(0, 12, 4000), np.arange(12) % 3, 3
    text[1::2] = text[1::2] // 2 * 2

    def table(classes):
        out = np.zeros((12, 2 * n + 1), np.int64)
        np.add.at(out, (text[:-1], classes[text[1:]]), 1)
        np.add.at(out, (text[1:], n + classes[text[:-1]]), 1)
        np.add.at(out, (text[1:][text[1:] == text[:-1]], 2 * n), 1)
        return out

    def likelihood(classes):
        pairs = class_bigrams(table(classes), classes, n).astype(float)
        h = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
        return h(pairs) - h(pairs.sum(axis=0)) - h(pairs.sum(axis=1))

    for unit in range(12):
        choices = [np.where(np.arange(12) == unit, c, classes) for c in range(n)]
        moved = exchange(table(classes), classes, n, np.arange(12) == unit)
        assert abs(likelihood(moved) - max(map(likelihood, choices))) < 1e-6


def test_scores_of_held_out_texts(spark):
    """Made-up texts that alternate between two groups of words."""
    draw = np.random.default_rng(6)
    groups = [[f"{g}{i}" for i in range(40)] for g in "ab"]
    texts = [" ".join(draw.choice(groups[k % 2]) for k in range(30)) for _ in range(120)] + [None, "", "New words", "A1 b1"]
    docs = spark.createDataFrame([(i, t, i % 4 > 0) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    got = {r.doc_id: r for r in score_texts(docs, "train", n_classes=4, passes=6).collect()}
    tokens = [[w.lower() for w in plain_words(t)] + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert abs(got[i].base_score - base) < 1e-6 and got[i].score < 0
    assert sum(got[i].score for i in range(0, 120, 4)) > sum(got[i].base_score for i in range(0, 120, 4)) + 30 * 5


def test_rare_words_have_classes_of_their_own(spark):
    """Made-up words of two kinds that alternate; all end alike, and none is among the 16,384 most frequent."""
    draw = np.random.default_rng(8)
    often = [[f"{g}{i}" for i in range(8192)] for g in "ab"]
    rare = [[f"{g}{i}xyz" for i in range(300)] for g in "cd"]
    texts = [" ".join(w for i in range(t, 8192, 64) for w in (often[0][i], often[1][i])) for t in range(64)] * 6
    texts += [" ".join(w for _ in range(4) for w in (draw.choice(often[0]), rare[1][i], draw.choice(often[0]), draw.choice(often[1]),
                                                     rare[0][i], draw.choice(often[1]))) for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = word_classes.Vocabulary([word_classes.END, *[w.encode() for pair in zip(*often) for w in pair][:word_classes.UNITS - 1]],
                                    np.full(word_classes.UNITS, 6))
    encoded = word_classes.encode(docs.selectExpr("0 as id", "text", "true as train"), words, "id", "text", "train")
    classes = np.append(np.array([0, *[1 + i % 2 for i in range(word_classes.UNITS - 1)]]), np.ones(word_classes.GROUPS, np.int64))
    pairs = class_bigrams(word_classes.count_neighbours(encoded, classes, 0, 3), classes, 3)
    found = {r.word: (r["class"], r.c) for r in word_classes.class_rare_words(encoded, classes, 0, pairs).collect()}
    got = [[found.pop(h) for h in word_classes.hashes([w.encode() for w in words]).tolist()] for words in rare]
    assert np.mean([x == (2, 4) for x in got[1]]) > 0.95 and np.mean([x == (1, 4) for x in got[0]]) > 0.95
    assert word_classes.classes_for(100) == 32 < word_classes.classes_for(400_000) < word_classes.classes_for(10_000_000)


def test_mail_addresses_of_any_script_are_replaced(spark):
    """Made-up addresses; one has no ASCII letter at all, and single letters leave few surrogates of their length."""
    texts = ["иван@почта.рф", "李雷@例子.中国", "élodie@example.com", "x" * 300_000 + " a.b@example.com " + "y" * 300_000,
             *[f"{a}@{b}.de" for a in "abcdefghijklm" for b in "nopqrstuvwxyz"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in replace_personal_data(docs, b"k").collect()}
    assert not {"иван", "почта", "李雷", "例子", "élodie", "a.b"} & set(re.split(r"[@. ]", " ".join(got[i] for i in range(3)))) and "é" not in got[2][:1]
    assert "a.b@" not in got[3] and len(got[3]) == len(texts[3])
    short = [got[i] for i in range(4, len(texts))]
    assert len(set(short)) == len(short) and not set(short) & set(texts)


def test_short_numbers_get_longer_when_all_are_taken():
    value, new = "+43123456", surrogate(b"k", "phone", "+43123456", 9)
    assert len(new) == len(value) + 2 and new.startswith("+43")
    text = replace_entities("call +43 123 456.", b"k", lambda kind, value: 9)
    assert re.fullmatch(r"call \+43 \d{3} \d{5}\.", text)


def test_accounts_social_security_numbers_and_long_addresses():
    """Made-up numbers with right check digits, and text that only looks like them."""
    text = "IBAN DE89 3704 0044 0532 0130 00 BIC X, GB82WEST12345698765432; SSN 123-45-6789; host 2001:db8:0:1::8a2e:370."
    assert [m[2:] for m in find_entities(text)] == [
        ("account", "DE89370400440532013000"), ("account", "GB82WEST12345698765432"), ("social", "123-45-6789"),
        ("ipv6", "2001:db8:0:1::8a2e:370")]
    new = replace_entities(text, b"k")
    assert [m[2] for m in find_entities(new)] == ["account", "account", "social", "ipv6"] and len(new) == len(text)
    assert not {m[3] for m in find_entities(text)} & {m[3] for m in find_entities(new)}
    assert re.fullmatch(r"IBAN DE\d\d( \d{4}){4} \d\d BIC X, GB.*", new)
    plain = "DE89 3704 0044 0532 0130 01, 000-12-3456, 2024-05-1234, std::vector, 12:30:45, ::1, a::b 1"
    assert find_entities(plain) == []


def test_scores_without_documents_or_training_texts(spark):
    docs = spark.createDataFrame([(1, "new words", False), (2, None, None)], "doc_id long, text string, train boolean")
    assert score_texts(docs.limit(0), "train", passes=1).collect() == []
    got = {r.doc_id: r for r in score_texts(docs, "train", passes=1).collect()}
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in (1, 2)] == [(3, 0, 0), (1, 0, 0)]
