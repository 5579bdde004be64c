"""Licence recognition by sentences and rules.

Sentences of known licence texts and notices have identifiers. They are found by
their words, whatever case, signs and line breaks stand between, from the start of a
sentence or line to the end of one; some leave a gap for the name of a holder. Titles,
notices such as "released under the ..." and SPDX lines name a licence, and have an
identifier for each. The identifiers found, in order, are then matched against rules
that spell each licence as a sequence of sentences. Longer rules come first, so a full
licence isn't reported as its title or notice.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.tasks import extended

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentences of licence texts and notices, by identifier. <name> stands for up to 12 words.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                 "this software and associated documentation files (the \"Software\"), to deal in "
                 "the Software without restriction, including without limitation the rights to "
                 "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                 "the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                 "with or without fee is hereby granted, provided that the above copyright notice "
                 "and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose "
                  "with or without fee is hereby granted.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, "
                 "are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this "
                  "list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this "
                  "list of conditions and the following disclaimer in the documentation and/or "
                  "other materials provided with the distribution.",
    "bsd-advert": "All advertising materials mentioning features or use of this software must "
                  "display the following acknowledgement:",
    "bsd-names": "Neither the name of <name> nor the names of its contributors may "
                 "be used to endorse or promote products derived from this software without "
                 "specific prior written permission.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including "
                  "commercial applications, and to alter it and redistribute it freely, subject to "
                  "the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization "
                   "obtaining a copy of the software and accompanying documentation covered by "
                   "this license (the \"Software\") to use, reproduce, display, distribute, execute, "
                   "and transmit the Software, and to prepare derivative works of the Software, and "
                   "to permit third-parties to whom the Software is furnished to do so, all subject "
                   "to the following:",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gnu-free": "This <name> is free software:",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, "
                   "v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0": "To the extent possible under law, <name> has waived all copyright and related or "
           "neighboring rights to this work.",
}

# Licences of one family share a sentence: its name in that sentence, and the version.
GNU = {"GPL-2.0": ("GNU General Public License", "2"),
       "GPL-3.0": ("GNU General Public License", "3"),
       "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
       "LGPL-3.0": ("GNU Lesser General Public License", "3"),
       "AGPL-3.0": ("GNU Affero General Public License", "3")}
GNU_GRANT = ("you can redistribute it and/or modify it under the terms of the {name} as published "
             "by the Free Software Foundation, ")
for gnu, (full_name, version) in GNU.items():
    start = GNU_GRANT.format(name=full_name)
    SENTENCES[f"{gnu}-or-later"] = (f"{start}either version {version} of the License, or (at your "
                                    "option) any later version.")
    SENTENCES[f"{gnu}-only"] = f"{start}version {version} of the License."

# What titles and notices call each licence; @ may be read as "version" or "v".
CALLED = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "Apache-2.0": ["Apache License @2.0", "Apache Software License @2.0", "Apache @2.0 License",
                   "Apache @2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License",
                     "BSD 2-Clause \"Simplified\" License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "BSD 3-Clause \"New\" or \"Revised\" License",
                     "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License @2.0", "MPL @2.0"],
    "EPL-1.0": ["Eclipse Public License @1.0", "EPL @1.0"],
    "EPL-2.0": ["Eclipse Public License @2.0", "EPL @2.0"],
    "BSL-1.0": ["Boost Software License @1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 @1.0 Universal", "CC0 @1.0", "CC0"],
}
for gnu, (full_name, version) in GNU.items():
    short = gnu.split("-")[0]
    names = [f"{full_name} @{version}", f"{full_name} @{version}.0", f"GNU {short} @{version}",
             f"{short} @{version}", f"{short} @{version}.0", f"{short}v{version}",
             f"GNU {short}v{version}"]
    CALLED[f"{gnu}-or-later"] = [name + later for name in names
                                 for later in (" or later", " or any later version",
                                               " or (at your option) any later version")]
    CALLED[f"{gnu}-only"] = names + [f"{name} only" for name in names]
for terms, full_name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
                         "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                         "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                         "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for version in ("3.0", "4.0"):
        long = f"Creative Commons {full_name} {version}"
        CALLED[f"CC-{terms}-{version}"] = [
            f"{name}{end}" for name in (f"CC {terms} {version}", long, f"{long} International",
                                        f"{long} Unported")
            for end in ("", " License")]

# Licences as ordered sentences of their texts; the first rule that fits at a place counts.
TEXT_RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-header", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache-header",)), ("ISC", ("isc-grant",)), ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)), ("BSL-1.0", ("boost-grant",)), ("MPL-2.0", ("mpl-subject",)),
    ("Unlicense", ("unlicense",)), ("CC0-1.0", ("cc0",)),
    *[(f"{gnu}-{scope}", (*opening, f"{gnu}-{scope}"))
      for gnu in GNU for scope in ("or-later", "only") for opening in (("gnu-free",), ())],
]

WORDS = re.compile(r"[^\W_]+")
BETWEEN = r"[\W_]++"
NAMED = "named "  # starts the identifier of a sentence that names a licence


def _words(sentence: str) -> str:
    """A pattern for the words of a sentence with anything but words between them."""
    out = ""
    for part in re.findall(r"<name>|@|[^\W_]+", sentence):
        if part == "<name>":
            out += rf"(?:[^\W_]++{BETWEEN}){{0,12}}?"
        elif part == "@":
            out += r"(?:v(?:ersion)?[\W_]*+)?"
        else:
            out += re.sub("(?i)licen[sc]e", "licen[sc]e", part) + BETWEEN
    return out.removesuffix(BETWEEN)


# A known sentence ends with a stop or its line; the name of a licence also before a comma,
# a dash or a bracket.
STOP = r"(?![^\W_])(?:[^\w\n]|_)*?(?:[.!?:;](?=\s|\Z)|(?=\n|\Z))"
NAME_STOP = rf"(?:{STOP}|(?=,|\s[-–—(]))"

# Where a known sentence can start: a sentence, a line or a list item ...
START = re.compile(r"[\n.!?:;)](?:(?<=\n)|(?=\s))[\W_]*+(?=[^\W_])")
# ... or a clause that puts something under a licence, looked for before each "under".
PUT = r"(?:licen[sc]ed|released|distributed|published|provided|available)\s{1,20}"
PUT_BEFORE = re.compile(rf"(?<![^\W_])(?<!not\s)(?<!longer\s)(?<!not\sbe\s){PUT}\Z", re.I)
UNDER = re.compile(r"[uU](?i:nder)\s")

# Known sentences by their first word, longer ones first, as some begin with a shorter one.
BY_FIRST_WORD: dict[str, list[tuple[str, re.Pattern]]] = {}
for known in sorted(SENTENCES, key=lambda key: -len(WORDS.findall(SENTENCES[key]))):
    BY_FIRST_WORD.setdefault(WORDS.search(SENTENCES[known])[0].lower(), []).append(
        (known, re.compile(_words(SENTENCES[known]) + STOP, re.I)))

LICENCES = list(CALLED)


def _naming(lead: str, called: dict[str, list[str]]) -> re.Pattern:
    """A pattern with one group for each licence, found by any of its names."""
    return re.compile(lead + r"(?:the\s+)?(?:" + "|".join(
        "(" + "|".join(map(_words, called[name])) + ")" + NAME_STOP for name in LICENCES) + ")",
        re.I)


# A title has to say that it is one, or give a version: "MIT" alone may be anything.
TITLES = {name: [c for c in called if re.search("licen[sc]e|[0-9]", c, re.I)] or called[:1]
          for name, called in CALLED.items()}
TITLE = _naming("", TITLES)
NOTICE = _naming(rf"(?:{PUT}under\s+(?:(?:the\s+)?terms\s+of\s+)?|licen[sc]e\s*:\s*)", CALLED)
NOTICE_WORDS = {"licensed", "licenced", "released", "distributed", "published", "provided",
                "available", "license", "licence"}
TITLE_WORDS = {WORDS.search(c)[0].lower() for called in TITLES.values() for c in called}
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+"
                  r"[\w.+()-]+)*)")

# Full texts may carry their title.
RULES = [(licence, (NAMED + licence, *rule)) for licence, rule in TEXT_RULES] + TEXT_RULES


def _known_at(text: str, at: int) -> tuple[str, int] | None:
    """The known sentence that starts at ``at``: its identifier and end."""
    word = WORDS.match(text, at)[0].lower()
    for name, pattern in BY_FIRST_WORD.get(word, ()):
        if match := pattern.match(text, at):
            return name, match.end()
    if word == "spdx" and (match := SPDX.match(text, at)):
        return NAMED + match[1], match.end()
    if word == "the" and (after := WORDS.search(text, at + len(word))):
        word = after[0].lower()
    for words, pattern in ((NOTICE_WORDS, NOTICE), (TITLE_WORDS, TITLE)):
        if word in words and (match := pattern.match(text, at)):
            return NAMED + LICENCES[match.lastindex - 1], match.end()
    return None


def _starts(text: str) -> list[int]:
    """Where known sentences can start, in order."""
    first = WORDS.search(text)
    clauses = (PUT_BEFORE.search(text, max(0, under.start() - 40), under.start())
               for under in UNDER.finditer(text))
    return sorted({*([first.start()] if first else ()), *(m.end() for m in START.finditer(text)),
                   *(clause.start() for clause in clauses if clause)})


def sentence_ids(text: str) -> list[tuple[str, int, int]]:
    """The known sentences of a text: identifier, start and end. A sentence may follow
    a heading without a stop, and end with its line instead of a stop."""
    out, done = [], 0
    for at in _starts(text):
        if at >= done and (found := _known_at(text, at)):
            out.append((found[0], at, found[1]))
            done = found[1]
    return out


def licences(text: str | None) -> list[tuple[str, int, int]]:
    """The licences that a text states: name, start and end in code points."""
    found = sentence_ids(text or "")
    names = [name for name, _, _ in found]
    out, at = [], 0
    while at < len(found):
        for licence, rule in RULES:
            if tuple(names[at:at + len(rule)]) == rule:
                out.append((licence, found[at][1], found[at + len(rule) - 1][2]))
                at += len(rule)
                break
        else:
            if names[at].startswith(NAMED):
                out.append((names[at].removeprefix(NAMED), *found[at][1:]))
            at += 1
    return out


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``licences``: the licences that each text states, as name,
    start and end (code points, end exclusive), in text order.

    Null and empty texts, and texts that state none, get an empty list. Repeated
    rows get the same list each; a column named ``licences`` is replaced.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()),
                               ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("licence", "start", "end"), own)) for own in licences(t.as_py())]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names}
                                             | {"licences": pa.array(found, kind)})

    docs = docs.drop("licences")
    return docs.mapInArrow(run, extended(
        docs.schema, "licences array<struct<licence:string,start:int,end:int>>"))


def document_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licence, licences`` of every row of ``docs``; ``licence`` is the
    first that the text states, null if none."""
    return scan(docs.select("doc_id", "text")).select(
        "doc_id", F.get("licences.licence", F.lit(0)).alias("licence"), "licences")
