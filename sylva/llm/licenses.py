"""Licences named in texts, recognised sentence by sentence.

Licence notices are made of stock sentences.  Each sentence of a text is
normalised and looked up among the known ones, which gives a sequence of
sentence identifiers; rules say which sequences stand for which licence.  The
longest rule that fits wins, so a notice of several sentences is found whole.
``SPDX-License-Identifier`` lines name their licence themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Known licence sentences by identifier, as their licences word them.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-named": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-basis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "apache-see": "See the License for the specific language governing permissions and limitations under the License.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version.",
    "gpl3-version": "either version 3 of the License, or (at your option) any later version.",
    "library-free": "This library is free software:",
    "library-later": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation;",
    "lgpl-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
    "lgpl21-version": "either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation;",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "bsd-redistribute": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Licence of each sequence of sentences.
RULES = {
    ("apache-named", "apache-use", "apache-copy", "apache-basis", "apache-see"): "Apache-2.0",
    ("apache-named", "apache-use"): "Apache-2.0",
    ("apache-named",): "Apache-2.0",
    ("apache-short",): "Apache-2.0",
    ("mit-grant", "mit-notice"): "MIT",
    ("mit-grant",): "MIT",
    ("mit-short",): "MIT",
    ("mit-licensed",): "MIT",
    ("gpl3-short",): "GPL-3.0-only",
    ("bsd-redistribute", "bsd-source", "bsd-binary", "bsd-endorse"): "BSD-3-Clause",
    ("bsd-redistribute", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("isc-grant",): "ISC",
    ("mpl2-form",): "MPL-2.0",
    ("cc-by-nc",): "CC-BY-NC-4.0",
    ("cc-by",): "CC-BY-4.0",
    ("cc-by-sa",): "CC-BY-SA-4.0",
    ("cc-by-long",): "CC-BY-4.0",
    ("unlicense",): "Unlicense",
} | {
    (free, *terms): licence
    for free in ("gpl-free", "library-free")
    for terms, licence in {
        ("gpl3-later",): "GPL-3.0-or-later",
        ("gpl2-later", "gpl3-version"): "GPL-3.0-or-later",
        ("gpl2-later", "gpl2-version"): "GPL-2.0-or-later",
        ("library-later", "gpl2-version"): "LGPL-2.0-or-later",
        ("lgpl-later", "lgpl21-version"): "LGPL-2.1-or-later",
        ("lgpl-later", "gpl3-version"): "LGPL-3.0-or-later",
        ("lgpl3-later",): "LGPL-3.0-or-later",
        ("agpl-later", "gpl3-version"): "AGPL-3.0-or-later",
        ("agpl3-later",): "AGPL-3.0-or-later",
    }.items()
}

#: Every known sentence has one of these words; other texts are passed over.
HINTS = ("licen", "permi", "redistribut", "software", "copyright", "cc by")

_END = re.compile(r"[.:;!?][\"')]*(?=\s|$)|\n[ \t\r#*;%>/-]*(?=\n)")
_DECORATION = re.compile(r"^[ \t]*(?:(?:[#*;%>-]+|//+|/\*+|\(?\d[.)](?!\S)|\(?[a-z]\))[ \t]*)*", re.MULTILINE)
_HOLDER = re.compile(r"^neither the names? of .{1,200}? nor the names of (?:(?:its|their|any|the|other) )?contributors\b")
#: A holder's name may have a full stop inside.
_HOLDER_BEGINS = re.compile(r"neither the names? of(?: [a-z0-9]+){1,12}")
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)")


def normalised(sentence: str) -> str:
    """Lower-case words and numbers only; comment marks, list marks, punctuation and the holder's name don't count."""
    words = " ".join(re.findall(r"[a-z0-9]+", _DECORATION.sub("", sentence).lower()))
    return _HOLDER.sub("neither the name of the copyright holder nor the names of its contributors", words)


KNOWN = {normalised(sentence): name for name, sentence in SENTENCES.items()}
_BEGINNINGS = {known[:at] for known in KNOWN for at, character in enumerate(known) if character == " "}
_MOST_LINES = 12


def known_sentences(text: str) -> Iterator[tuple[str | None, int, int]]:
    """Identifier (None if unknown), start and end of each sentence of the text.

    A line above may run into a notice without a full stop, so a sentence is
    also tried from each of its last lines on.
    """
    start = 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        if not text[start:end].strip():
            continue
        begins = [start, *(m.end() for m in re.finditer("\n", text[start:end]))]
        begins = [start, *(start + b for b in begins[1:])][-_MOST_LINES:]
        keys = [normalised(text[b:end]) for b in begins]
        hit = next(((KNOWN[key], b) for key, b in zip(keys, begins, strict=True) if key in KNOWN), None)
        if hit:
            yield hit[0], hit[1], end
        elif not keys[0] and len(begins) < _MOST_LINES:
            continue  # only marks, such as the number of a condition
        elif any(key in _BEGINNINGS or _HOLDER_BEGINS.fullmatch(key) for key in keys):
            continue  # the beginning of a known sentence with a stop inside
        else:
            yield None, start, end
        start = end


def licences(text: str) -> list[tuple[str, list[str], int, int]]:
    """Licence, sentence identifiers, start and end of every notice in the text."""
    lower = text.lower()
    if not any(hint in lower for hint in HINTS):
        return []
    sentences = list(known_sentences(text))
    found, at = [(m[1], ["spdx"], m.start(), m.end()) for m in _SPDX.finditer(text)], 0
    while at < len(sentences):
        if sentences[at][0]:
            for length in range(min(max(map(len, RULES)), len(sentences) - at), 0, -1):
                names = tuple(name for name, _, _ in sentences[at : at + length])
                if names in RULES:
                    found.append((RULES[names], list(names), sentences[at][1], sentences[at + length - 1][2]))
                    at += length - 1
                    break
        at += 1
    return sorted(found, key=lambda notice: notice[2])


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``licence``, ``sentences``, ``start`` and ``end`` (in characters).

    Texts without a notice, empty texts and null give no row.  A notice that
    occurs several times in a text gives a row for each place.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch["text"]):
                notices = licences(text.as_py() or "")
                rows += [row] * len(notices)
                found += notices
            licence, sentences, start, end = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(rows, pa.int64())),
                    pa.array(licence, pa.string()),
                    pa.array(sentences, pa.list_(pa.string())),
                    pa.array(start, pa.int32()),
                    pa.array(end, pa.int32()),
                ],
                ["doc_id", "licence", "sentences", "start", "end"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {ids}, licence string, sentences array<string>, start int, end int"
    )
