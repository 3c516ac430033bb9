"""Licence texts and notices in documents, recognised sentence by sentence.

Each sentence is normalised and looked up among known licence sentences; the identifiers that a
document's sentences give, in order, are then matched against ordered rules. A rule earlier in the
list wins over a later one that starts at the same sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Sentences of common licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-licensed": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "cc0-title": "CC0 1.0 Universal",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
# Licences by the identifiers that follow each other, full texts before shorter ones.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-licensed", "apache-copy"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-title"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense"]),
]
# Licences by the names that short notices give them.
TITLES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal License"],
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]


def _notices() -> Iterator[tuple[str, str]]:
    """Licences with notices of one sentence that differ only in names and versions."""
    for licence, titles in TITLES.items():
        yield from ((licence, f"Licensed under the {title}.") for title in titles)
    for short, title in CREATIVE_COMMONS.items():
        yield from ((f"CC-{short}-4.0", f"Licensed under {name}.") for name in (f"CC {short} 4.0", f"a Creative Commons {title} 4.0 International License"))
    for licence, title, version in GNU:
        terms, by = f"the GNU {title} Public License", "as published by the Free Software Foundation"
        free = f"This program is free software: you can redistribute it and/or modify it under the terms of {terms}"
        yield f"{licence}-or-later", f"{free} {by}, either version {version} of the License, or (at your option) any later version."
        yield f"{licence}-only", f"{free} {by}, version {version} of the License."
        yield f"{licence}-only", f"{free} version {version} {by}."
        yield f"{licence}-only", f"Licensed under {terms}, version {version}."


def _tags(match: re.Match) -> str:
    """An SPDX tag as one sentence for each licence that its expression names."""
    names = re.findall(r"[A-Za-z][\w.+-]*\w\+?", match[1])
    return "\n\n" + "".join(f"Licensed under SPDX {name.replace('+', '-or-later')}.\n\n" for name in names)


def _tagged() -> Iterator[tuple[str, str]]:
    """What SPDX tags name, older names of GNU licences included, and titles that stand alone."""
    for licence in sorted({licence for licence, _ in RULES}):
        yield licence, f"Licensed under SPDX {licence}."
        if licence.endswith("-only"):
            yield licence, f"Licensed under SPDX {licence.removesuffix('-only')}."
    for licence, titles in TITLES.items():
        yield from ((licence, f"{title.removeprefix('the ')}") for title in titles if "License" in title)


for _source in (_notices, _tagged):
    for _licence, _notice in list(_source()):
        SENTENCES[_notice] = _notice
        RULES.append((_licence, [_notice]))

# Names of owners and works, which may hold full stops, and addresses after a licence's name.
FILLED = [(re.compile(pattern, re.IGNORECASE | re.DOTALL), filled) for pattern, filled in [
    (r"\bneither\s+the\s+names?\s.{1,300}?\snor\s+the\s+names\s+of\s+\w+\s+contributors\b", "Neither the name of the copyright holder nor the names of its contributors"),
    (r"\bto\s+the\s+extent\s+possible\s+under\s+law,\s.{1,300}?\sha(?:s|ve)\s+(?:waived|dedicated)\s+all\s+copyright\s+and\s+related\s+(?:or|and)\s+"
     r"neighboring\s+rights\s+to\s.{1,300}?\.(?=\s|\Z)", SENTENCES["cc0-waiver"]),
    (r"\bSPDX-License-Identifier:[ \t]*([^\n]{1,200})", _tags),
    (r"(\blicensed\s+under\s+the\s[^.\n]{1,80}?\slicense)(?:\s+-+|,|;)\s+(?=see\s)", r"\1.\n\n"),
    (r"\beclipse\s+public\s+license,?\s+(?:version\s+|v\.?\s*)?([12])\.0(?:\s+which\s|(?=\W))", r"Eclipse Public License \1.0.\n\n"),
]]
# Openings of notices that say the same, in normalised sentences.
OPENINGS = [
    (re.compile(r"^(?:this .{1,60}? (?:is|are) )?(?:licensed|released|distributed|made available) under (?:the terms of )?(?:the |an? )?"), "licensed under "),
    (re.compile(r"^.{1,80}? is free software (?=you can redistribute it)"), "this program is free software "),
]
# Neither "v. 2.0" nor "free software: you can" ends a sentence, so that known sentences are never cut.
SENTENCE_END = re.compile(r"(?<=[.:])(?<!\bv\.)(?<!\bsoftware:)\s+|\n\s*\n", re.IGNORECASE)
# Comment marks and indentation; an underscore is no word here.
LINE_START = re.compile(r"^(?:(?:dnl|rem)\b)?(?:[^\w\n]|_)+", re.IGNORECASE | re.MULTILINE)
NOT_WORD = re.compile(r"[\W_]+")


def normalised(sentence: str) -> str:
    """Lower-case words and numbers, one space apart; list numbers and comment marks at the start go, openings are alike."""
    words = re.sub(r"^(\d{1,2} )+", "", NOT_WORD.sub(" ", sentence).strip().lower())
    for opening, alike in OPENINGS:
        words = opening.sub(alike, words)
    return words


KNOWN = {normalised(sentence): name for name, sentence in SENTENCES.items()}
# No known sentence has more characters, with a list number and its own opening.
LONGEST = max(map(len, KNOWN)) + 100
# A text must hold one of these words to have any known sentence: most texts are left at a glance.
HINTS = ("license", "licence", "permission", "redistribut", "unencumbered", "neighboring", "cc0")


def known_sentences(text: str) -> Iterator[str]:
    """Identifiers of the known sentences of a text, in order.

    A known sentence may start at any line of what the text has as a sentence, as titles and
    copyright lines often lack a full stop; it ends with that sentence or with its first line.
    """
    text = LINE_START.sub("", text)
    for pattern, filled in FILLED:
        text = pattern.sub(filled, text)
    for sentence in SENTENCE_END.split(text):
        lines = [NOT_WORD.sub(" ", line).strip() for line in sentence.split("\n")]
        left = sum(map(len, lines)) + len(lines) - 1
        for i, line in enumerate(lines):
            name = KNOWN.get(normalised(" ".join(lines[i:]))) if left <= LONGEST else None
            if name:
                yield name
                break
            if len(line) <= LONGEST and (name := KNOWN.get(normalised(line))):
                yield name
            left -= len(line) + 1


def licences_in(text: str | None) -> list[str]:
    """Licences of one text in order of their first sentence, each once."""
    low = (text or "").lower()
    if not any(hint in low for hint in HINTS):
        return []
    found, names = [], list(known_sentences(text))
    while names:
        rule = next(((licence, ids) for licence, ids in RULES if names[:len(ids)] == ids), None)
        if rule and rule[0] not in found:
            found.append(rule[0])
        names = names[len(rule[1]) if rule else 1:]
    return found


def licences(text: Column) -> Column:
    """Names of the licences that a text holds or refers to; an empty array for null texts and those without any.

    Sentences end at a full stop or colon before white space, at a line that is empty but for
    comment marks, or, for notices of one line, at the line's end.
    """
    @pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([licences_in(t) for t in batch], dtype=object)

    return F.coalesce(find(text), F.array().cast("array<string>"))
