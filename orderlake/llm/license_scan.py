r"""Licence texts and notices in texts, found by a positional index of their rarest words.

Templates are whole licences (the files in ``licenses``) and the notices by which files
refer to one.  A template matches where at least ``LEAST_SHARE`` of its words stand in
order and its key phrase, such as its name with the version, stands among them.

Most words of a match could be words that every text has, so a template's rarest words are indexed, with
their positions: twice as many as a match can miss, and one more.  How rare a word is
comes from counting it over all documents.  Looking up a text's words gives the places
where a template could start.  Only where enough of them agree, but for the words that
may have been put in or left out, is the template compared in full.  A match within that of a
longer template is a part of it and doesn't count.

Three phrases are also counted wherever their words stand together.  Words are
runs of letters and digits in lower case (A-Z only); a NULL text has none.  Long texts
are searched whole, repeated rows give repeated results, and columns other than
``doc_id`` and ``text`` are ignored.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import per_document, text_function
from orderlake.llm.word_order import Part, in_order, places

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, notice, and the key phrase without which the notice doesn't count.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files", "free of charge"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met", "source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted", "with or without fee"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3",
     "gnu general public license version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation",
     "gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public"),
    ("agpl", "under the terms of the GNU Affero General Public License", "affero general public"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0", "mozilla public license"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License",
     "creative commons attribution 4 0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     "public domain"),
]
#: The phrase that each whole licence must hold, by its label, which also names its file.
LICENSE_KEYS = {
    "apache-2.0": "apache license version 2 0",
    "artistic-1.0": "the artistic license",
    "bsd-3-clause": "redistribution and use in source and binary forms",
    "cc0-1.0": "cc0 1 0 universal",
    "gfdl-1.2": "free documentation license version 1 2",
    "gfdl-1.3": "free documentation license version 1 3",
    "gpl-1.0": "gnu general public license version 1",
    "gpl-2.0": "gnu general public license version 2 june 1991",
    "gpl-3.0": "gnu general public license version 3",
    "lgpl-2.0": "gnu library general public license version 2",
    "lgpl-2.1": "gnu lesser general public license version 2 1",
    "lgpl-3.0": "gnu lesser general public license version 3",
    "mpl-1.1": "mozilla public license version 1 1",
    "mpl-2.0": "mozilla public license version 2 0",
}
LEAST_SHARE = 0.8

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isdigit() and b < 128
                    or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def templates() -> list[tuple[str, str, str]]:
    """Label, text and key phrase of every notice and whole licence."""
    folder = resources.files("orderlake.llm") / "licenses"
    return NOTICES + [(label, (folder / f"{label}.txt").read_text(), key) for label, key in LICENSE_KEYS.items()]


def template_word_counts(docs: DataFrame, notices: list[tuple[str, str, str]]) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs; every task sums its own first."""
    vocabulary = frozenset(w for _, notice, _ in notices for w in words(notice))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(vocabulary.intersection(words(text)))
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    counts = (docs.select("text").mapInPandas(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")))
    return {bytes(row.word): row.n for row in counts.collect()}


def missable(length: int, least: float) -> int:
    """How many of its words a match can lack."""
    return length - math.ceil(least * length - 1e-9)


def build_index(counts: dict[bytes, int], notices: list[tuple[str, str, str]],
                least: float = LEAST_SHARE) -> dict[bytes, list[tuple[int, int]]]:
    """Rare word -> (template number, the word's position in it)."""
    index = defaultdict(list)
    for number, (_, notice, _) in enumerate(notices):
        body = words(notice)
        # A word that the template repeats fits many places.
        times = Counter(body)
        rarest = sorted(range(len(body)), key=lambda i: ((counts.get(body[i], 0) + 1) * times[body[i]], i))
        for i in rarest[:2 * missable(len(body), least) + 1]:
            index[body[i]].append((number, i))
    return dict(index)


def _agreeing(starts: list[int], reach: int, needed: int, width: int) -> list[int]:
    """Where a template of ``width`` words could start: where most of the ``starts``, at least ``needed``, agree.

    Starts agree if they are at most ``reach`` words apart.  Of places closer than half
    the template, the one with the most stands.
    """
    starts, found, end = sorted(starts), [], 0
    for at, first in enumerate(starts):
        while end < len(starts) and starts[end] <= first + reach:
            end += 1
        if end - at < needed:
            continue
        if not found or first > found[-1][0] + width // 2:
            found.append((first, end - at))
        elif end - at > found[-1][1]:
            found[-1] = (first, end - at)
    return [first for first, _ in found]


def _scanner(index: dict, notices: list[tuple[str, str, str]], least: float):
    bodies = [(label, Part.of(words(notice)), words(key)) for label, notice, key in notices]
    phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]
    wanted = frozenset(index)

    def matches(body: list[bytes], number: int, starts: list[int]) -> Iterator[tuple[int, int, float, str]]:
        """End, start, share and label of a template's matches."""
        label, notice, key = bodies[number]
        # Room for a match with a quarter more words, or without its first ones.
        reach = 1 + notice.width // 4
        needed = min(notice.width, 2 * missable(notice.width, least) + 1) - missable(notice.width, least)
        for first in _agreeing(starts, reach, needed, notice.width):
            there = body[max(0, first - reach):first + notice.width + 2 * reach]
            share = in_order(notice, there) / notice.width
            if share >= least - 1e-9 and places(there, key):
                start, _ = Counter(s for s in starts if first <= s <= first + reach).most_common(1)[0]
                yield start, start + notice.width, share, label

    def scan(text: str | None) -> tuple:
        body = words(text)
        present = set(body)
        base = [(at, label) for phrase, label in phrases if present.issuperset(phrase)
                for at in places(body, phrase)]
        starts = defaultdict(list)
        for word in wanted & present:
            for at in places(body, [word]):
                for number, offset in index[word]:
                    starts[number].append(at - offset)
        found = [match for number in starts for match in matches(body, number, starts[number])]
        whole: list[tuple[int, int, float, str]] = []
        for start, end, share, label in sorted(found, key=lambda match: (match[0] - match[1], -match[2], match)):
            # Long texts may have grown or shrunk on the way to the shorter one in them.
            if not any(a - (b - a) // 8 <= start and end <= b + (b - a) // 4 for a, b, *_ in whole):
                whole.append((start, end, share, label))
        return (len(body), [{"label": label, "start": at} for at, label in sorted(base)],
                [{"label": label, "start": start, "share": share} for start, _, share, label in sorted(whole)])

    return lambda texts: [scan(text) for text in texts]


def find_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] | None = None,
                  least: float = LEAST_SHARE) -> DataFrame:
    """``doc_id``, ``n_words``, the ``phrases`` (label, start) and ``notices`` (label, start, share).

    ``notices`` are templates as (label, text, key phrase), by default all of
    ``templates``.  Positions count words from 0; a notice's start can lie before the
    text when its first words are missing.
    """
    notices = templates() if notices is None else notices
    index = build_index(template_word_counts(docs, notices), notices, least)
    return per_document(docs, text_function(
        _scanner, "n_words long, phrases array<struct<label:string,start:int>>, "
                  "notices array<struct<label:string,start:int,share:double>>",
        index, notices, least))
