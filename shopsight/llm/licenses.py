"""Licence scan: finds licence phrases and stretches of licence texts in documents.

All templates form one suffix automaton over words.  Reading a document word
by word, the automaton gives at each place the longest stretch that ends there
and stands in some template.  Long stretches of one template that follow each
other in both texts are chained, and a chain that covers enough of a template
names its licence, if it holds the words that tell this licence from its
relatives.  Where such spans overlap, the best covered one counts.  Short fixed phrases count wherever their words stand
consecutively, which the same automaton reports.

Defined cases: a null text is empty; a text without a match has null places,
empty labels and score 0; repeated rows each get their own result.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.common import struct_array, text_slices
from shopsight.session import ship_package
from shopsight.sources.tables import read_table

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Usual notices of common licences: label, words that tell the licence from its relatives, notice.
TEMPLATES = [
    ("mit", ("permission is hereby granted",), "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("apache-2", ("apache license version 2",), "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("apache-2", ("apache license version 2",), "Licensed under the Apache License, Version 2.0"),
    ("bsd", ("source and binary forms",), "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", ("mozilla public license v 2",), "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
] + [
    (f"{short}-{version}", (f"gnu {name}general public license", f"version {version.replace('.', ' ')}"), notice.format(name=name, version=version))
    for short, name, versions in [("gpl", "", "2 3"), ("lgpl", "lesser ", "2.1 3"), ("agpl", "affero ", "3")]
    for version in versions.split()
    for notice in [
        "This work is licensed under the GNU {name}General Public License, version {version}",
        "under the terms of the GNU {name}General Public License as published by the Free Software Foundation, either version {version} of the License",
    ]
] + [
    (f"cc-by{short}", (f"creative commons attribution {name}4",), f"licensed under a Creative Commons Attribution {name}4.0 International License")
    for short, name in [("", ""), ("-nc", "noncommercial "), ("-sa", "sharealike "), ("-nd", "noderivatives "), ("-nc-sa", "noncommercial sharealike "), ("-nc-nd", "noncommercial noderivatives ")]
]
#: Words that a stretch needs to enter a chain, words that may lie between two stretches, and the share of a template that a chain must cover.
LONG_MATCH, MAX_GAP, MIN_COVER = 4, 8, 0.7
RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, first_span_word long, last_span_word long"
SPAN = "label string, first_word long, last_word long, score double"

_words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
_LOWER = {i: i + 32 for i in range(65, 91)}


def license_words(text: str) -> list[str]:
    """Words of a text: runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z."""
    return _words(text.translate(_LOWER) if not text.isascii() else text.lower())


class Automaton:
    """Suffix automaton of several word sequences, with the places where each state's stretches end."""

    def __init__(self, sequences: list[str]):
        self.next, self.link, self.length = [{}], [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, token in enumerate(sequence):
                last = self._extend(last, token)
                self.ends[last].append((number, place + 1))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]].extend(self.ends[state])
        self.ends[0] = []

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.link) - 1

    def _split(self, before: int, token: str) -> int:
        """The state for the stretch ``before`` + ``token``, divided off if its state also stands for longer ones."""
        reached = self.next[before][token]
        if self.length[reached] == self.length[before] + 1:
            return reached
        own = self._state(self.length[before] + 1, dict(self.next[reached]), self.link[reached])
        self.link[reached] = own
        while before >= 0 and self.next[before].get(token) == reached:
            self.next[before][token] = own
            before = self.link[before]
        return own

    def _extend(self, last: int, token: str) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token)
        return new

    def stretches(self, tokens: str) -> Iterator[tuple[int, int, int]]:
        """For each place: its end, the length of the longest known stretch that ends there, and the state."""
        state = length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            yield end, length, state


class LicenseScanner:
    """Scans texts for phrases and templates; every known word is one character to the automaton."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, tuple[str, ...], str]]):
        entries = [(label, license_words(text)) for text, label in phrases.items()]
        self.phrases = len(entries)
        entries += [(label, license_words(text)) for label, _, text in templates]
        self.telling = [()] * self.phrases + [telling for _, telling, _ in templates]
        self.labels, self.sizes = [e[0] for e in entries], [len(e[1]) for e in entries]
        known = dict.fromkeys(w for _, words in entries for w in words)
        self.code = {w: chr(i) for i, w in enumerate(known, 1)}
        self.automaton = Automaton(["".join(self.code[w] for w in words) for _, words in entries])
        a = self.automaton
        self.whole: list[list[tuple[int, str]]] = [[] for _ in a.link]
        for state in sorted(range(1, len(a.link)), key=a.length.__getitem__):  # phrases that end where a stretch ends, shorter ones included
            own = [(n, self.labels[e]) for e, n in a.ends[state] if e < self.phrases and n == self.sizes[e] and a.length[a.link[state]] < n <= a.length[state]]
            self.whole[state] = own + self.whole[a.link[state]]
        self.runs = re.compile("[^\0]{%d,}" % min([LONG_MATCH, *self.sizes[: self.phrases]])).finditer

    def scan(self, text: str) -> tuple:
        """The values of ``RESULT`` for one text, then a list of its spans with the values of ``SPAN``."""
        words = license_words(text)
        code, found, long = self.code, [], []
        for run in self.runs("".join([code.get(w, "\0") for w in words])):
            before = None
            for end, length, state in self.automaton.stretches(run[0]):
                if before and length <= before[1]:
                    long.append(before)
                before = (run.start() + end, length, state) if length >= LONG_MATCH else None
                found += [(run.start() + end - size, label) for size, label in self.whole[state] if size <= length]
            if before:
                long.append(before)
        spans = self._spans(words, long)
        base = {label for _, label in found}
        return (
            len(words),
            len(found),
            min(found)[0] if found else None,
            max(found)[0] if found else None,
            ",".join(sorted(base)),
            ",".join(sorted(base | {s[0] for s in spans})),
            1.0 if found else max([s[3] for s in spans], default=0.0),
            min([s[1] for s in spans], default=None),
            max([s[2] for s in spans], default=None),
            spans,
        )

    def _spans(self, words: list[str], long: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Label, first and last word and covered share of the licence texts found, in the order of the text."""
        kept = []
        for share, entry, first, last in sorted(self._chains(long), key=lambda c: (-c[0], c[2] - c[3], c[1])):
            inside = f" {' '.join(words[first : last + 1])} "
            if all(f" {t} " in inside for t in self.telling[entry]) and all(last < k[1] or k[2] < first for k in kept):
                kept.append((self.labels[entry], first, last, share))
        return sorted(kept, key=lambda k: k[1])

    def _chains(self, long: list[tuple[int, int, int]]) -> list[tuple[float, int, int, int]]:
        """Covered share, template, first and last word of each chain that covers enough of its template."""
        chains, open_chains = {}, {}
        for end, length, state in long:
            for entry, place in self.automaton.ends[state]:
                if entry < self.phrases:
                    continue
                first, upto, reached, covered = open_chains.get(entry, (end - length, end - length, 0, 0))
                new = min(length, place - reached, end - upto)
                if end - length - upto > MAX_GAP or new <= 0:
                    first, covered, new = end - length, 0, length
                open_chains[entry] = (first, end, place, covered + new)
                if (share := (covered + new) / self.sizes[entry]) >= MIN_COVER:
                    chains[entry, first] = (min(share, 1.0), entry, first, end - 1)  # replaces its own shorter form
        return list(chains.values())


@functools.lru_cache(maxsize=4)
def _scanner(phrases: tuple, templates: tuple) -> LicenseScanner:
    return LicenseScanner(dict(phrases), list(templates))


def license_column(text: Column, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, tuple[str, ...], str]] = TEMPLATES) -> Column:
    """A struct of the scan's results for each text."""
    given = tuple(phrases.items()), tuple(templates)

    def scan(texts: pa.Array) -> pa.Array:
        scanner = _scanner(*given)
        rows = [scanner.scan(t) for part in text_slices(texts) for t in part]
        plain = struct_array((r[:-1] for r in rows), RESULT)
        flat = struct_array((s for r in rows for s in r[-1]), SPAN)
        starts = pa.array(itertools.accumulate((len(r[-1]) for r in rows), initial=0), pa.int32())
        spans = pa.ListArray.from_arrays(starts, flat)
        return pa.StructArray.from_arrays([*plain.flatten(), spans], names=[*(f.name for f in plain.type), "spans"])

    return F.arrow_udf(scan, f"struct<{_fields(RESULT)},spans:array<struct<{_fields(SPAN)}>>>")(text)


def _fields(schema: str) -> str:
    return schema.replace(" ", ":").replace(",:", ",")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id and the scan's results for every document."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", license_column(F.col("text")).alias("found")).select("doc_id", "found.*")


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels and places in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
