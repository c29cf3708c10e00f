"""Finding software and content licences by their rarest words."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A passage of a licence; without its key phrase there is no match."""

    label: str
    text: str
    key: str


#: Phrases whose every place is counted.
PHRASES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)
#: Opening or notice passages of common licences, in words.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "licensed under the apache license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by", "licensed under cc by 4 0", "licensed under cc by 4"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "licensed under cc by sa"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "licensed under cc by nc"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
)


def _words(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(str.maketrans(_UPPER, _LOWER)))


@dataclass(frozen=True)
class Entry:
    """A template in the index: its words, and where its key phrase and rarest words stand."""

    label: str
    words: list[str]
    key: range
    anchors: tuple[int, int]


def index_templates(templates: tuple[Template, ...]) -> list[Entry]:
    """Choose the two rarest words of every template's key phrase.

    Rarity is the inverse document frequency over all templates. A key phrase
    of one word has it twice.
    """
    split = [_words(t.text) for t in templates]
    found_in = Counter(w for words in split for w in set(words))
    idf = {w: math.log(len(templates) / n) for w, n in found_in.items()}
    entries = []
    for template, words in zip(templates, split):
        key = _words(template.key)
        start = next((i for i in range(len(words)) if key and words[i : i + len(key)] == key), None)
        if start is None:
            raise ValueError(f"the key phrase of a template must be part of it: {template.key!r}")
        places = range(start, start + len(key))
        ranked = sorted(places, key=lambda i: (-idf[words[i]], i))
        entries.append(Entry(template.label, words, places, (ranked[0], ranked[min(1, len(key) - 1)])))
    return entries


def _list(values, kind: str = "string") -> Column:
    """A constant array, planned as one value however long it is."""
    return F.split(F.lit("\n".join(map(str, values))), "\n").cast(f"array<{kind}>")


#: A proposed start is one number: the template times 2^33, plus 2^32, plus the start, which may be negative.
_TEMPLATE, _ZERO = 1 << 33, 1 << 32


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES, text: str = "text") -> DataFrame:
    """Add what licences every text names or quotes.

    ``n_words``; ``n_base, first_word, last_word``: number of places of the
    phrases, and the smallest and largest start in words from 0, else null;
    ``base_labels`` and ``labels``: distinct, sorted and comma-joined, of the
    phrases and of phrases and notices; ``score``: the largest share of a
    matched template's words that stand in their places. A null text counts as
    an empty one: no words, no labels, score 0. Columns of these names are
    replaced.

    One index holds the two rarest words of every template's key phrase, each
    with its templates and places. Every text's words are looked up there once.
    A start that both words of a template propose is then verified by the key
    phrase. The plan has the same steps for any number of templates.
    """
    entries = index_templates((*phrases, *notices))
    listed = sorted({e.words[i] for e in entries for i in e.anchors})
    postings = [{w: [] for w in listed} for _ in range(2)]
    for number, entry in enumerate(entries):
        for found, place in zip(postings, entry.anchors):
            found[entry.words[place]].append(number * _TEMPLATE + _ZERO - place)

    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    split = docs.withColumn("_words", F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0)))
    rare = ", ".join(f"'{w}'" for w in listed) or "''"
    split = split.withColumn("_rare", F.expr(f"filter(sequence(0, greatest(size(_words) - 1, 0)), i -> get(_words, i) IN ({rare}))"))

    def proposed(found: dict[str, list[int]]) -> Column:
        """Starts that the rare words of a text propose through one of the two posting lists."""
        lists = _list(" ".join(map(str, found[w])) for w in listed)
        of_word = lambda at: F.get(lists, F.array_position(_list(listed), F.get("_words", at)).cast("int") - 1)
        codes = lambda at: F.regexp_extract_all(of_word(at), F.lit("[0-9]+"), F.lit(0)).cast("array<bigint>")
        return F.flatten(F.transform("_rare", lambda at: F.transform(codes(at), lambda code: code + at)))

    texts, labels = _list(" ".join(e.words) for e in entries), _list(e.label for e in entries)
    keys, offsets = _list(" ".join(e.words[i] for i in e.key) for e in entries), _list((e.key.start for e in entries), "int")
    number = lambda code: F.shiftright(code, 33).cast("int")
    start = lambda code: (code.bitwiseAND(F.lit(_TEMPLATE - 1)) - _ZERO).cast("int")

    def same(expected: Column, first: Column) -> Column:
        """For each expected word, whether the text has it in its place."""
        return F.transform(F.split(expected, " "), lambda word, i: F.coalesce(F.get("_words", first + i) == word, F.lit(False)))

    verified = F.filter(
        F.array_intersect(proposed(postings[0]), proposed(postings[1])),
        lambda c: F.forall(same(F.get(keys, number(c)), start(c) + F.get(offsets, number(c))), lambda x: x),
    )
    share = lambda c: F.aggregate(same(F.get(texts, number(c)), start(c)), F.lit(0), lambda n, x: n + x.cast("int")) / F.size(F.split(F.get(texts, number(c)), " "))
    found = split.withColumn("_starts", verified).withColumn("_base", F.filter("_starts", lambda c: number(c) < len(phrases)))
    places = F.transform("_base", lambda c: start(c).cast("long"))
    named = lambda codes: F.array_join(F.array_sort(F.array_distinct(F.transform(codes, lambda c: F.get(labels, number(c))))), ",")
    return found.withColumns({
        "n_words": F.size("_words").cast("long"), "n_base": F.size("_base").cast("long"),
        "first_word": F.array_min(places), "last_word": F.array_max(places),
        "base_labels": named("_base"), "labels": named("_starts"),
        "score": F.coalesce(F.array_max(F.transform("_starts", share)), F.lit(0.0)).cast("double"),
    }).drop("_words", "_rare", "_starts", "_base")
