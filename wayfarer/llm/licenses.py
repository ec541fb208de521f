"""License notices in documents, confirmed word for word and ranked by conditional compression.

A notice may be a short statement or the full standard text, on one line or
wrapped over many, with other text before and after it. So each known wording
is looked for around the words that name its license, over line breaks, and is
confirmed by the share of it that a passage holds: further text beside the
passage does not count against it. Where several wordings claim the same name,
the one wins that, as a raw dictionary, saves zstandard the most bytes.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import sliced

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: License, a usual wording of its notice, and the words that tell it from other licenses, the rarest first.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", "apache 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted.", "redistribution binary"),
    ("BSD-3-Clause", "Distributed under the BSD 3-Clause License.", "3-clause bsd"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
     "from this software without specific prior written permission.", "endorse contributors neither"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "attribution 4.0 international"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.", "eclipse 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "fee granted purpose"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", "gnu general 2"),
    ("GPL-2.0", _GNU.format("General Public", "2"), "gnu general 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu general 3"),
    ("GPL-3.0", _GNU.format("General Public", "3"), "gnu general 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.", "gnu lesser 3"),
    ("LGPL-3.0", _GNU.format("Lesser General Public", "3"), "gnu lesser 3"),
    ("LGPL-2.1", _GNU.format("Lesser General Public", "2.1"), "gnu lesser 2.1"),
    ("AGPL-3.0", _GNU.format("Affero General Public", "3"), "gnu affero 3"),
    ("MIT", "Released under the MIT License.", "MIT license"),
    ("MIT", "Released under the mit license.", "mit license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.", "permission granted copy"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
     "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
     "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
     "following conditions:", "permission granted copy"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0.", "mozilla 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0.", "cc0"),
    ("proprietary", "All rights reserved.", "reserved rights all"),
]
#: License, a name that short statements give it, and the words that tell the name from others.
NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0", "apache 2.0"), ("Apache-2.0", "Apache 2.0", "apache 2.0"), ("Apache-2.0", "Apache-2.0", "apache-2.0"),
    ("BSD-3-Clause", "BSD 3-Clause", "bsd 3-clause"), ("BSD-3-Clause", "BSD-3-Clause", "bsd-3-clause"), ("BSD-3-Clause", "BSD", "bsd"),
    ("BSD-2-Clause", "BSD 2-Clause", "bsd 2-clause"), ("BSD-2-Clause", "BSD-2-Clause", "bsd-2-clause"), ("BSD-2-Clause", "Simplified BSD", "simplified bsd"),
    ("EPL-2.0", "Eclipse Public License 2.0", "eclipse 2.0"), ("EPL-2.0", "EPL 2.0", "epl 2.0"), ("EPL-2.0", "EPL-2.0", "epl-2.0"),
    ("ISC", "ISC", "ISC"), ("Unlicense", "the Unlicense", "unlicense"), ("Unlicense", "Unlicense", "unlicense"),
    ("CC-BY-4.0", "CC BY 4.0", "cc by 4.0"), ("CC-BY-4.0", "CC-BY 4.0", "cc-by 4.0"), ("CC-BY-4.0", "CC-BY-4.0", "cc-by-4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0", "attribution 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "by-nc 4.0"), ("CC-BY-NC-4.0", "CC-BY-NC-4.0", "cc-by-nc-4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0", "attribution-noncommercial 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "by-sa 4.0"), ("CC-BY-SA-4.0", "CC-BY-SA-4.0", "cc-by-sa-4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0", "attribution-sharealike 4.0"),
    ("CC0-1.0", "CC0 1.0", "cc0"), ("CC0-1.0", "CC0-1.0", "cc0-1.0"),
    ("MIT", "MIT", "MIT"), ("MPL-2.0", "Mozilla Public License 2.0", "mozilla 2.0"), ("MPL-2.0", "MPL 2.0", "mpl 2.0"), ("MPL-2.0", "MPL-2.0", "mpl-2.0"),
]
#: Short name, middle of the full name and version of the GNU licenses.
GNU_NAMES = [("GPL", "general", "2"), ("GPL", "general", "3"), ("LGPL", "lesser", "3"), ("LGPL", "lesser", "2.1"), ("AGPL", "affero", "3")]
#: Short statements, all words of which must be there.
STATEMENTS = ["Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "Under the terms of {}", "License: {}", "{} license",
              "{} licensed", "SPDX-License-Identifier: {}"]
CUE = (
    r"(?i:licen[cs]|all\s+rights\s+reserved|permission\s+is\s+hereby|redistribution\s+and\s+use|public\s+domain|\bcc0\b|\bcc[ -]by\b|creative\s+commons"
    r"|\b[al]?gpl|\bapache\b|\bbsd\b|\bmozilla\b|\bmpl\b|\beclipse\b|\bepl\b|unencumbered|permission\s+to\s+use)"
    r"|\bMIT\b|\bISC\b"
)
#: Share of the words of a wording that a passage must hold, and share of the passage that they must make up.
AGREEMENT = 0.6

_SENTENCE_END = re.compile(r"\n+|(?<=[.!?])\s+(?=[^\W\d_])")
_WORD = re.compile(r"[\w.+-]*\w")
#: Right before a notice, these turn it into its opposite.
_DENIALS = {"not", "never", "isn", "no", "longer"}


def _word(word: str) -> str:
    """A word as it is compared: in lower case, but for short names such as MIT, which is a common German word in lower case."""
    return word if word in ("MIT", "ISC") else word.lower().replace("licenc", "licens")


def words_of(text: str) -> list[str]:
    return [_word(w) for w in _WORD.findall(text)]


@dataclass
class Wording:
    license: str
    text: str
    words: list[str]
    telling: list[str]
    needed: set[str]


def _gnu_names() -> list[tuple[str, str, str]]:
    """The entries of the GNU licenses, in the form of ``NAMES``."""
    names = []
    for short, middle, version in GNU_NAMES:
        own = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        full = "GNU General Public License" if middle == "general" else f"GNU {middle} General Public License"
        brief = [f"{short}v{version}", f"{short} v{version}", f"{short} {version}", f"{short}-{version}", own, f"{own}-only", f"{own}-or-later"]
        names += [(own, name, name) for name in brief]
        names += [(own, f"{full} {v}", f"gnu {middle} {v}") for v in (f"version {version}", f"v{version}")]
        names.append((own, f"version {version} of the {full}", f"gnu {middle} {version}"))
    return names


def _wordings() -> list[Wording]:
    known = [Wording(name, text, words_of(text), telling.split(), set(telling.split())) for name, text, telling in WORDINGS]
    for license_name, name, telling in NAMES + _gnu_names():
        gnu = ["{} or later"] if "GPL" in license_name else []
        for statement in STATEMENTS + gnu:
            text, own = statement.format(name), words_of(telling)
            known.append(Wording(license_name, text, words_of(text), own, {*own, *words_of(statement.format(""))}))
    return known


KNOWN = _wordings()


@lru_cache(1 << 10)
def _compressor(wording: str) -> zstandard.ZstdCompressor:
    options = {"level": 19, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not wording:
        return zstandard.ZstdCompressor(**options)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **options)


@lru_cache(1 << 14)
def _compressed(passage: str, wording: str) -> int:
    return len(_compressor(wording).compress(passage.encode()))


def _passage(wording: Wording, found: list[str]) -> tuple[int, int] | None:
    """Where the words hold the wording, from its first to after its last word."""
    blocks = SequenceMatcher(None, wording.words, found, autojunk=False).get_matching_blocks()[:-1]
    best, most = None, AGREEMENT * len(wording.words)
    for i, first in enumerate(blocks):
        agreed = 0
        for last in blocks[i:]:
            agreed += last.size
            low, high = first.b, last.b + last.size
            if agreed >= most and agreed >= AGREEMENT * (high - low) and wording.needed <= set(found[low:high]):
                best, most = (low, high), agreed + 1
    return best


def notices(text: str) -> list[tuple[int, str, str, float, str]]:
    """The notices of a text: (sentence, notice, license, saving, differences)."""
    spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    found = [_word(text[a:b]) for a, b in spans]
    places: dict[str, list[int]] = {}
    for i, word in enumerate(found):
        places.setdefault(word, []).append(i)
    claims = {}
    for wording in KNOWN:
        if not wording.needed <= places.keys():
            continue
        reach = 2 * len(wording.words)
        for at in places[wording.telling[0]]:
            low = max(at - reach, 0)
            if (passage := _passage(wording, found[low : at + reach])) is not None:
                a, b = low + passage[0], low + passage[1]
                if _DENIALS.intersection(found[max(a - 2, 0) : a]):
                    continue
                raw = text[spans[a][0] : spans[b - 1][1]]
                alone = _compressed(raw, "")
                saved = alone - _compressed(raw, wording.text)
                if saved > 0:
                    claims[a, b, wording.text] = (saved, saved / alone, wording)
    breaks = [m.span() for m in _SENTENCE_END.finditer(text)] if claims else []
    starts, ends = [0, *(b for _, b in breaks)], [*(a for a, _ in breaks), len(text)]
    taken, rows = set(), []
    for (a, b, _), (_, saving, wording) in sorted(claims.items(), key=lambda c: (-c[1][0], c[0])):
        named = {i for i in range(a, b) if found[i] in wording.telling and found[i] != "license"}
        if named & taken:
            continue
        taken |= named
        first, last = bisect_right(starts, spans[a][0]) - 1, bisect_right(starts, spans[b - 1][0]) - 1
        notice = text[starts[first] : ends[last]].strip()
        held, changes = words_of(notice), []
        for kind, i, j, k, n in SequenceMatcher(None, wording.words, held, autojunk=False).get_opcodes():
            if kind != "equal":
                changes += [f"-{w}" for w in wording.words[i:j]] + [f"+{w}" for w in held[k:n]]
        rows.append((first, notice, wording.license, saving, " ".join(changes)))
    return sorted(rows)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        cued = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column("text"), CUE), False))
        rows = []
        for row, text in enumerate(cued.column("text").to_pylist()):
            rows += [(row, *found) for found in notices(text)]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.float64(), pa.string())
        row, *found = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
        names = ["doc_id", "sentence", "notice", "license", "saving", "differences"]
        yield pa.RecordBatch.from_arrays([cued.column("doc_id").take(row), *found], names)



def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every license notice: (doc_id, sentence, notice, license, saving, differences).

    ``notice`` holds the whole sentences or lines over which the notice runs, and
    ``sentence`` is the number of the first, counted from 0 in the document. A
    sentence that names several licenses has a row for each. ``differences``
    lists the words that the notice lacks (-) or adds (+) to the usual wording,
    empty if it is exact. Documents without a notice, and null or
    empty texts, have no row; repeated rows repeat theirs; ids may be null.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, "doc_id long, sentence int, notice string, license string, saving double, differences string"
    )
