"""Find licence notices in texts, whole or with small changes.

Templates are cut into phrases of a few words; of neighbouring phrases of a long
one, that with the smallest hash is kept (winnowing), and an inverted index lists
where it stands. A text that holds an indexed phrase is a candidate there. A
banded alignment of the template's words with the text's then tells how much of
the notice is there, and where it begins and ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.tables import documents
from tidewater.llm.words import PUNCTUATION, Texts, sequence_hashes, slices

#: Notices by which texts and source files state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 terms": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "MIT": "Released under the MIT License",
    "MIT terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD terms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met",
    "ISC terms": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MPL-2.0 terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "GPL terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                 "License as published by the Free Software Foundation",
}
#: Words that a notice must hold, as they tell it from others, and words that make it another licence.
TELLING = {
    "Apache-2.0": ("apache 2", ""),
    "MIT": ("mit", ""),
    "MPL-2.0 terms": ("mozilla 2", ""),
    "GPL terms": ("general", "lesser library affero"),
}
for _kind, _prefix in (("", ""), ("Lesser ", "L"), ("Affero ", "A")):
    for _version in "23":
        _name = f"{_prefix}GPL-{_version}.0"
        NOTICES[_name] = f"Licensed under the GNU {_kind}General Public License, version {_version}"
        TELLING[_name] = (f"gnu {_kind}general {_version}".lower(), " ".join({"lesser", "library", "affero"} - {_kind.strip().lower()}))
for _terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    for _version in "34":
        _name = f"CC-{_terms}-{_version}.0"
        NOTICES[_name] = f"Licensed under CC {_terms} {_version}.0"
        TELLING[_name] = (f"cc {_terms} {_version}".lower(), " ".join({"sa", "nd", "nc"} - set(_terms.lower().split("-"))))
for _id in ("Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
    NOTICES[f"{_id} identifier"] = f"SPDX-License-Identifier: {_id}"
    TELLING[f"{_id} identifier"] = (f"spdx {_id}".lower(), "")
#: Words of a phrase; notices of up to SHORT words are looked up by two of them, one of which tells it from others.
_PHRASE, _SHORT = 3, 5
#: Words from which on a notice is winnowed. With a fifth of its words changed, some four in a row are left,
#: and every four words of it hold an indexed phrase.
_LONG, _WINDOW = 25, 2


def _aligned(template: list[int], words: list[int], at: int, band: int) -> tuple[int, int, int, int]:
    """Most words that a template and a text have in common, in order, when word
    0 stands near ``at``; with the first and the last of those in the text, and the
    template's words that they are, as bits."""
    width = 2 * band + 1
    above = [(0, -1, -1, 0)] * (width + 1)
    for i, word in enumerate(template):
        row: list[tuple[int, int, int, int]] = []
        for k in range(width):
            j = at + i - band + k
            if 0 <= j < len(words) and words[j] == word:
                n, first, _, which = above[k]
                row.append((n + 1, first if n else j, j, which | 1 << i))
            else:
                row.append(max(above[k], above[k + 1], row[-1] if row else above[k], key=lambda cell: cell[0]))
        above = [*row, (0, -1, -1, 0)]
    return max(above, key=lambda cell: cell[0])


def _index(words_of: list[np.ndarray], needed: list[int]) -> dict[int, tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """For phrases of two and of three words: their hashes in order, and for each hash, template and place."""
    index: dict[int, list[tuple[int, int, int]]] = {2: [], _PHRASE: []}
    for number, words in enumerate(words_of):
        size = 2 if len(words) <= _SHORT else _PHRASE
        at = np.arange(max(0, len(words) - size + 1))
        phrases = sequence_hashes(words, at, at + size)
        window = _WINDOW if len(words) >= _LONG else 1
        kept = {i + int(phrases[i:i + window].argmin()) for i in range(len(phrases) - window + 1)}
        index[size] += [(int(phrases[i]), number, i) for i in kept if size > 2 or not needed[number] or needed[number] >> i & 3]
    return {size: (np.array([x[0] for x in sorted(entries)], np.uint64), sorted(entries)) for size, entries in index.items() if entries}


def _scanner(notices: Mapping[str, str], telling: Mapping[str, tuple[str, str]], coverage: float, band: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = lambda texts: (found := Texts(pa.array(texts, pa.string()), lower=True, spaces=PUNCTUATION), found.hashes())
        split = lambda texts: [all_words[a:b] for found, all_words in [hashed(texts)] for a, b in zip(found.first, found.first[1:])]
        names = list(notices)
        words_of = split(notices.values())
        needs, bars = (split([telling.get(n, ("", ""))[side] for n in names]) for side in (0, 1))
        needed = [sum(1 << i for i, word in enumerate(words.tolist()) if word in set(need.tolist())) for words, need in zip(words_of, needs)]
        barred = [set(bar.tolist()) for bar in bars]
        index = _index(words_of, needed)
        for batch in batches:
            found = []
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"), lower=True, spaces=PUNCTUATION)
                words, places = texts.hashes(), set()
                for size, (keys, entries) in index.items():
                    at = np.flatnonzero(texts.room(size))
                    phrases = sequence_hashes(words, at, at + size)
                    low = np.searchsorted(keys, phrases)
                    for h in np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == phrases):
                        row = int(np.searchsorted(texts.first, at[h], "right")) - 1
                        for i in range(low[h], np.searchsorted(keys, phrases[h], "right")):
                            places.add((row, entries[i][1], int(at[h] - texts.first[row]) - entries[i][2]))
                done = (-1, -1, -1)  # text, template and the last word of the match before
                for row, number, start in sorted(places):
                    own, first = words_of[number].tolist(), int(texts.first[row])
                    near = words[max(first, first + start - band):min(int(texts.first[row + 1]), first + start + len(own) + band + 1)]
                    skipped = max(0, start - band)
                    near = near.tolist()
                    n, a, b, which = _aligned(own, near, start - skipped, band)
                    if n < coverage * len(own) or needed[number] & ~which or barred[number] & set(near[a:b + 1]) or done[:2] == (row, number) and a + skipped <= done[2]:
                        continue
                    done = (row, number, b + skipped)
                    text = int(texts.offsets[row])
                    begin, end = texts.starts[first + skipped + a], texts.ends[first + skipped + b]
                    chars = [len(bytes(texts.data[text:x]).decode()) for x in (begin, end)]
                    found.append((part.column("doc_id")[row].as_py(), names[number], n / len(own), n, *chars))
            columns = list(zip(*found)) or [()] * 6
            yield pa.record_batch({"doc_id": pa.array(columns[0], batch.schema.field("doc_id").type), "notice": pa.array(columns[1], pa.string()),
                                   "coverage": pa.array(columns[2], pa.float64()),
                                   **{c: pa.array(v, pa.int64()) for c, v in zip(("matched_words", "start", "end"), columns[3:])}})
    return run


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, telling: Mapping[str, tuple[str, str]] = TELLING,
                 coverage: float = 0.8, band: int = 4) -> DataFrame:
    """Find where a text holds at least ``coverage`` of a notice's words, among them
    all that ``telling`` names first for it, and between them none that it names second.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Case and
    punctuation don't matter; up to ``band`` words may be added or missing, as long as
    an indexed phrase of two or three words is left in one piece. The same notice is reported again only after the end of its match before. Null
    and empty texts hold none, repeated rows are searched each, and notices
    of one word are never found.

    Returns ``doc_id, notice, coverage, matched_words, start, end`` (characters,
    end exclusive).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanner(dict(notices), dict(telling), coverage, band),
        f"doc_id {id_type}, notice string, coverage double, matched_words long, start long, end long")


def document_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, with their places."""
    return find_notices(documents(spark, tables_dir))
