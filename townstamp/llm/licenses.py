"""Finding licence notices in documents by conditional compression.

A block around each licence word is compressed alone and with each template as
raw dictionary; the better a template explains the block, the more the size
falls.  The templates are then held against the block word by word, those that
save most first, and the first that differs little enough is the finding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A licence notice; ``marks`` are the words that tell it from others of like wording, ``foreign`` those that only others have."""

    license: str
    text: str
    marks: tuple[str, ...]
    foreign: tuple[str, ...] = ()


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
GNU_FILE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Identifiers that files name in an SPDX line.
IDENTIFIERS = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
    "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]
#: Customary notices, by SPDX identifier where there is one.  "BSD" is the sentence that all its versions begin with.
TEMPLATES = [
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ("apache", "2.0")),
    Template("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', ("apache", "2.0")),
    Template("MIT", "Released under the MIT License.", ("mit",)),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ("granted", "charge")),
    Template("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ("granted", "fee")),
    Template("BSD", BSD.splitlines()[0], ("redistribution", "permitted")),
    Template("BSD-2-Clause", BSD, ("retain", "reproduce"), ("endorse",)),
    Template("BSD-3-Clause", BSD + ENDORSEMENT, ("retain", "reproduce", "endorse")),
    Template("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", ("gnu", "general", "2"), ("affero", "lesser", "library")),
    Template("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", ("gnu", "general", "3"), ("affero", "lesser", "library")),
    Template("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", ("gnu", "affero", "3")),
    Template("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3.", ("gnu", "lesser", "3")),
    Template("GPL-2.0-or-later", "This program " + GNU_FILE.format("General Public License", 2), ("gnu", "general", "2", "later"), ("affero", "lesser", "library")),
    Template("GPL-3.0-or-later", "This program " + GNU_FILE.format("General Public License", 3), ("gnu", "general", "3", "later"), ("affero", "lesser", "library")),
    Template("AGPL-3.0-or-later", "This program " + GNU_FILE.format("Affero General Public License", 3), ("gnu", "affero", "3", "later")),
    Template("LGPL-2.1-or-later", "This library " + GNU_FILE.format("Lesser General Public License", 2.1), ("gnu", "lesser", "2.1", "later")),
    Template("LGPL-3.0-or-later", "This library " + GNU_FILE.format("Lesser General Public License", 3), ("gnu", "lesser", "3", "later")),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("mozilla", "2.0")),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0.", ("by", "4.0")),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", ("by-sa", "4.0")),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", ("by-nc", "4.0")),
    Template("all-rights-reserved", "All rights reserved.", ("rights", "reserved")),
    *[Template(name, f"SPDX-License-Identifier: {name}", ("spdx-license-identifier", name.lower())) for name in IDENTIFIERS],
]
#: Licence words: each may stand in a notice.
OPENING = r"(?i)licen[cs]e|copyright|rights\W+reserved|permission\W+(?:is|to\W+use)|redistribution\W+and\W+use"
WORDS = re.compile(r"\w+(?:[.-]\w+)*")
NOTICES = "array<struct<line: int, license: string, reduction: double, missing: array<string>, added: array<string>, text: string>>"


class Scanner:
    """Templates ready to compress with and to compare."""

    def __init__(self, templates: Sequence[Template], max_difference: float):
        self.max_difference = max_difference
        self.alone = zstandard.ZstdCompressor(write_content_size=False)
        self.opening = re.compile(OPENING)
        self.templates = []
        for t in templates:
            known = zstandard.ZstdCompressionDict(t.text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)
            leads = [m.start() for m in self.opening.finditer(t.text)] or [0, len(t.text)]
            self.templates.append((t, WORDS.findall(t.text.lower()), leads, packer))

    def _difference(self, template: Template, words: list[str], block: str, opening: int) -> tuple[list[str], list[str], int, int] | None:
        """Template words that the block lacks, words that it puts between others, and where the notice begins and ends.

        None if the notice is not around the licence word at ``opening``.
        """
        found = list(WORDS.finditer(block.lower()))
        same = [m for m in SequenceMatcher(None, words, [w[0] for w in found], autojunk=False).get_matching_blocks() if m.size]
        stray = lambda m, gap: gap > m.size and not set(template.marks) & set(words[m.a : m.a + m.size])
        while len(same) > 1 and stray(same[0], same[1].b - same[0].b - same[0].size):
            del same[0]
        while len(same) > 1 and stray(same[-1], same[-1].b - same[-2].b - same[-2].size):
            del same[-1]
        if not same:
            return None
        missing, added, a, b = [], [], 0, same[0].b
        for m in same:
            missing += words[a : m.a]
            added += [w[0] for w in found[b : m.b]]
            a, b = m.a + m.size, m.b + m.size
        first, last = max(0, same[0].b - same[0].a), min(len(found), b + len(words) - a) - 1  # with words changed at its ends
        if not found[first].start() <= opening < found[last].end():
            return None
        return missing + words[a:], added, found[same[0].b].start(), found[b - 1].end()

    def scan(self, text: str) -> Iterator[tuple]:
        """(line, license, reduction, missing, added, text) of each notice, in order."""
        done = 0
        for opening in self.opening.finditer(text):
            at = opening.start()
            if at < done:
                continue
            ranked = []
            for n, (t, words, leads, packer) in enumerate(self.templates):
                low = max(done, at - leads[-1] * 3 // 2)
                block = text[low : at + (len(t.text) - leads[0]) * 3 // 2]
                lowered = block.lower()
                if not all(mark in lowered for mark in t.marks):
                    continue  # no notice lacks one
                saved = []  # bytes, so that a whole notice goes before its first sentence
                for lead in leads:  # the licence word may be any of the template's
                    data = text[max(low, at - lead) : max(low, at - lead) + len(t.text)].lower().encode("utf-8", "replace")[: len(t.text)]
                    before = len(self.alone.compress(data))
                    less = before - len(packer.compress(data))
                    saved.append((less, less / before))
                less, share = max(saved)
                ranked.append((-less, n, share, low, block))
            for _, n, share, low, block in sorted(ranked):
                t, words, *_ = self.templates[n]
                found = self._difference(t, words, block, at - low)
                if found is None:
                    continue
                missing, added, begin, end = found
                if len(missing) + len(added) <= self.max_difference * len(words) and not set(t.marks) & set(missing) and not set(t.foreign) & set(added):
                    done = low + end
                    yield text.count("\n", 0, low + begin) + 1, t.license, share, missing, added, block[begin:end]
                    break


def find_notices(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, max_difference: float = 0.2) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text, ...), one row each.

    Returns doc_id, line (from 1), license, reduction (the share of the
    compressed size that the template saves), missing and added (the words in
    which the notice differs from the template; at most ``max_difference`` of
    its words), text.  Null and empty texts have no notice.
    """
    templates, ready = [tuple(t) for t in templates], []

    @F.pandas_udf(NOTICES)
    def scan(texts: pd.Series) -> pd.Series:
        if not ready:
            ready.append(Scanner([Template(*t) for t in templates], max_difference))
        return pd.Series([list(ready[0].scan(t)) for t in texts], dtype=object)

    return docs.where(F.col("text").rlike(OPENING)).select("doc_id", F.explode(scan("text")).alias("notice")).select("doc_id", "notice.*")
