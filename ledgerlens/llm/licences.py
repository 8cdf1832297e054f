"""Recognise licence notices by their sentences.

Sentences are normalised and looked up among known licence sentences.  A text
thus becomes a short sequence of sentence names, which ordered rules turn into
licences: a rule that needs more sentences, or tells a variant apart, comes
before the rule for its part.  All of it is one projection of Spark functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of common licence texts and notices, by the name that the rules use.
#: Each is one sentence; a notice of several is a sequence in RULES.
SENTENCES = {
    "mit-notice": [
        "Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License",
        "This software is released under the MIT License", "SPDX-License-Identifier: MIT", "The MIT License (MIT)", "MIT License",
    ],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "apache-notice": [
        "Licensed under the Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")",
        "This project is licensed under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0",
    ],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution",
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    ],
    "mpl-notice": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc0": ["Licensed under CC0 1.0", "This work is dedicated to the public domain under CC0 1.0"],
    "rights": ["All rights reserved"],
}

#: Licences with the sentences that state them, in the order in which they are tried.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice", "apache-comply"]),
    ("Apache-2.0", ["apache-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-ND-4.0", ["cc-by-nd"]),
    ("CC0-1.0", ["cc0"]),
    ("all-rights-reserved", ["rights"]),
]

#: The GNU licences with their names and versions.
GNU_LICENCES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

for _licence, (_name, _version) in GNU_LICENCES.items():
    _terms = "you can redistribute it and/or modify it under the terms of"
    _publisher = "as published by the Free Software Foundation"
    _later = f"either version {_version} of the License, or (at your option) any later version"
    _grant = f"grant-{_name.replace(' ', '-')}"
    SENTENCES |= {
        f"{_licence}-only": [
            f"Licensed under the GNU {_name}, version {_version}", f"{_terms} the GNU {_name} version {_version} {_publisher}",
            f"{_terms} version {_version} of the GNU {_name} {_publisher}", f"SPDX-License-Identifier: {_licence}-only",
        ],
        f"{_licence}-or-later": [f"{_terms} the GNU {_name} {_publisher}, {_later}", f"SPDX-License-Identifier: {_licence}-or-later"],
        _grant: [f"{_terms} the GNU {_name} {_publisher}"],
        f"later-than-{_version}": [_later],
    }
    RULES += [(f"{_licence}-or-later", [_grant, f"later-than-{_version}"]), (f"{_licence}-or-later", [f"{_licence}-or-later"]),
              (f"{_licence}-only", [f"{_licence}-only"])]

#: Every known sentence has one of these; sentences without need no lookup.
TELLING = r"(?i)licen[sc]e|permi(ssion|tted)|redistribution|copyright holder|free software|rights reserved|public domain"

#: A sentence ends at one of these before white space or the end, but not inside
#: an SPDX tag or "v. 2.0".
SENTENCE_END = r"(?<!(?i:SPDX-License-Identifier))(?<!\b[vV])[.:;!?]+(?=\s|$)"

#: So does one before a line without letters and digits, which may hold a comment mark.
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*(?=\n)"

#: BSD licences name the holder here, maybe with full stops as in "Example Inc."
HOLDER = r"(?is)\b(neither\W+the\W+name\W+of)\W.{1,300}?\W(nor\W+the\W+names\W+of)\b"

#: Ways to open a notice, which all count as "under".
OPENING = ("^((this|the) (code|file|library|package|program|project|software|work) is )?"
           "(available|distributed|licensed|released) under (the terms of )?(the )?")


def plain(sentence: str) -> str:
    """A sentence as it is looked up: lower-case letters and digits with single
    spaces between, and one opening for all notices."""
    return re.sub(OPENING, "under ", " ".join(re.findall("[a-z0-9]+", sentence.lower())))


def sentence_names(text: Column, breaks: str) -> Column:
    """The names of a text's known licence sentences, in order."""
    names = {plain(known): name for name, texts in SENTENCES.items() for known in texts}
    lookup = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    telling = F.filter(F.split(text, breaks), lambda s: s.rlike(TELLING))
    normal = F.transform(telling, lambda s: F.regexp_replace(
        F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")), OPENING, "under "))
    return F.filter(F.transform(normal, lambda s: lookup[s]), lambda name: name.isNotNull())


def match_rules(names: Column) -> Column:
    """Licences stated by a sequence of sentence names.  A matched run is used up."""
    sequence = F.concat(F.lit(" "), F.array_join(F.transform(names, lambda n: F.concat(n, F.lit(" "))), " "))
    for licence, wanted in RULES:
        sequence = F.replace(sequence, F.lit("".join(f" {n} " for n in wanted)), F.lit(f" ={licence} "))
    found = F.filter(F.split(sequence, " +"), lambda x: x.startswith("="))
    return F.array_distinct(F.transform(found, lambda x: F.substring(x, 2, 100)))


def scan_licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (SPDX names where there are any) and ``sentences``.

    Sentences may run over line ends up to a blank line, as in wrapped files, or
    end with the line, as in notices without a full stop; both readings count.  Null and empty
    texts, and those without a known notice, have empty lists.
    """
    text = F.coalesce("text", F.lit(""))
    unnamed = F.regexp_replace(text, HOLDER, "$1 the copyright holder $2")
    told = documents.select("doc_id", F.when(text.rlike(TELLING), unnamed).otherwise("").alias("text"))
    read = told.select("doc_id", sentence_names(F.col("text"), f"{BLANK_LINE}|{SENTENCE_END}").alias("wrapped"),
                       sentence_names(F.col("text"), rf"\n|{SENTENCE_END}").alias("lines"))
    return read.select("doc_id", F.array_distinct(F.concat(match_rules(F.col("wrapped")), match_rules(F.col("lines")))).alias("licences"),
                       F.array_union("wrapped", "lines").alias("sentences"))
