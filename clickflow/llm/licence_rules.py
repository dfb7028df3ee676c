"""Recognise licences by their sentences.

Wherever a sentence may begin in a text, its words are compared with those of known licence
sentences, whatever case, marks and line breaks are between them. What is left of a text is a short
sequence of sentence identifiers, and a licence rule is an ordered list of identifiers that has to
occur in it, with other sentences between or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Known sentences by identifier; ``<name>`` stands for any words, such as those of an organisation.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither <name> may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of <name> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-authors": "The names of <name> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-plain": "Licensed under the Apache License 2.0.",
    "apache-named": "Licensed under the Apache 2.0 License.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "all-rights": "All rights reserved.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-short": "Licensed under the Mozilla Public License, version 2.0.",
    "mpl2-work": "This work is licensed under the Mozilla Public License, version 2.0.",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "boost-short": "Distributed under the Boost Software License, Version 1.0.",
    "cc0-waiver": "To the extent possible under law, <name> waived all copyright and related or neighboring rights to <name>.",
}

#: Licences by rule, in the order in which results list them.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-authors"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-plain"]),
    ("Apache-2.0", ["apache-named"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("all-rights-reserved", ["all-rights"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-short"]),
    ("MPL-2.0", ["mpl2-work"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost-short"]),
    ("CC0-1.0", ["cc0-waiver"]),
]

#: GNU licences by the start of their identifiers: name, title and version.
GNU = {
    "gpl2": ("GPL-2.0", "GNU General Public License", "2"),
    "gpl3": ("GPL-3.0", "GNU General Public License", "3"),
    "lgpl2": ("LGPL-2.0", "GNU Library General Public License", "2"),
    "lgpl21": ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    "lgpl3": ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    "agpl3": ("AGPL-3.0", "GNU Affero General Public License", "3"),
}
for _id, (_name, _title, _version) in GNU.items():
    _terms = f"you can redistribute it and/or modify it under the terms of the {_title}"
    _publisher = "as published by the Free Software Foundation"
    SENTENCES |= {
        f"{_id}-short": f"This work is licensed under the {_title}, version {_version}.",
        f"{_id}-licensed": f"Licensed under the {_title}, version {_version}.",
        f"{_id}-only": f"{_terms} {_publisher}, version {_version} of the License.",
        f"{_id}-only-short": f"{_terms} {_publisher}, version {_version}.",
        f"{_id}-only-before": f"{_terms} version {_version} {_publisher}.",
        f"{_id}-later": f"{_terms} {_publisher}, either version {_version} of the License, or (at your option) any later version.",
    }
    RULES += [(f"{_name}-only", [f"{_id}-{_end}"]) for _end in ("short", "licensed", "only", "only-short", "only-before")]
    RULES.append((f"{_name}-or-later", [f"{_id}-later"]))

#: What says that no licence is given; licences often have this sentence beside them.
RESERVED = "all-rights-reserved"
# Tags name licences by the same names; those of GNU also have older forms.
RULES += [(_name, [f"spdx-{_name}"]) for _name in dict.fromkeys(name for name, _ in RULES) if _name != RESERVED]
RULES += [(f"{_name}-{_end}", [f"spdx-{_name}{_mark}"]) for _name, _, _ in GNU.values() for _end, _mark in (("only", ""), ("or-later", "+"))]

#: Rules that a match of the first leaves out, as their sentences are part of it.
CONTAINS = {"BSD-3-Clause": {"BSD-2-Clause"}}

#: A sentence may end at a mark before white space, an empty line, or a line before a new capital.
#: Wrapped lines can begin with a capital too, so known sentences go on over such places.
#: "Licensed under" also begins a sentence where a subject comes first.
SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+|\n\s*\n|\n[^\w\n]*(?=[A-Z][a-z])|\bis\s+(?=(?:licensed|released|distributed)\s+under\b)")
#: A dash or bracket may end one too, unless it goes on with "or later" or "at your option".
REMARK = r"\s+[-\u2013\u2014(]+\s*(?!or\b|at\b)"
#: A tag with an expression of licence names.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)")
TAG_NAME = re.compile(r"(?!(?:AND|OR|WITH)\b)[A-Za-z0-9][A-Za-z0-9.+-]*")
WORD = re.compile("[A-Za-z0-9]+")
#: What may stand for ``<name>``, at most so many characters.
NAME = r"[^a-z0-9]+(?s:.{1,300}?)[^a-z0-9]+"


def _known(sentences: dict[str, str]) -> dict[str, list[tuple[str, re.Pattern]]]:
    """Identifiers and patterns of the sentences by their first word, the longest first."""
    known: dict[str, list[tuple[str, re.Pattern]]] = {}
    for name, text in sorted(sentences.items(), key=lambda s: -len(s[1])):
        parts = [WORD.findall(part) for part in text.lower().split("<name>")]
        words = NAME.join("[^a-z0-9]+".join(part) for part in parts)
        pattern = re.compile(f"(?i:{words})(?=[^A-Za-z0-9]*?(?:{SENTENCE_END.pattern}|\\Z)|{REMARK})")
        known.setdefault(parts[0][0], []).append((name, pattern))
    return known


def sentence_ids(text: str | None, known: dict[str, list[tuple[str, re.Pattern]]]) -> list[str]:
    """Identifiers of the known sentences of a text, in order."""
    text, start, until = text or "", 0, 0
    found = [(tag.start(), f"spdx-{name}") for tag in TAG.finditer(text) for name in TAG_NAME.findall(tag[1])]
    ends = [(m.start(), m.end()) for m in SENTENCE_END.finditer(text)]
    for end, following in [*ends, (len(text), 0)]:
        word = WORD.search(text, start, end)
        if word and word.start() >= until:
            for name, pattern in known.get(word[0].lower(), ()):
                sentence = pattern.match(text, word.start())
                if sentence:
                    found.append((word.start(), name))
                    until = sentence.end()
                    break
        start = following
    return [name for _, name in sorted(found, key=lambda f: f[0])]


def matches(ids: list[str], rule: list[str]) -> bool:
    """Whether the identifiers of the rule occur in this order."""
    rest = iter(ids)
    return all(name in rest for name in rule)


def licences_of(ids: list[str], rules: list[tuple[str, list[str]]]) -> list[str]:
    found = list(dict.fromkeys(name for name, rule in rules if matches(ids, rule))) if ids else []
    if len(found) > 1 and RESERVED in found:
        found.remove(RESERVED)
    return [name for name in found if not any(name in CONTAINS.get(other, ()) for other in found)]


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the known ``sentences`` in order and the
    ``licences`` that they make up. Both are empty for null texts and texts without any."""
    known = _known(sentences)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [sentence_ids(text, known) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "sentences": ids, "licences": [licences_of(i, rules) for i in ids]})

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {doc_type}, sentences array<string>, licences array<string>")
