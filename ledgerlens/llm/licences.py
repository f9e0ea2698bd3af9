"""Licence scans by sentence rules.

A text is reduced to its words, so that comment marks, wrapped lines and punctuation
don't matter, and known licence sentences are looked for in them. What remains of a text is
a short sequence of sentence identifiers, and ordered rules turn such sequences into
licences: a rule that needs more sentences comes before one that its first sentence alone
would satisfy.
(German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files", ASE 2010.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import bind

#: Openings of a grant by name, as in "Released under the MIT License.", unless denied.
GRANT = (r"(?<!(?: not| never| longer| nor|n t) (?:be |been )?)"
         r"(?:(?:licensed|released|distributed|redistributed|available|published|provided|covered|shared|used"
         r"|modify it|modify this document) under|governed by|subject to|spdx license identifier"
         r"|license visit https? (?:www )?creativecommons org licenses|(?<= )license(?= (?:mit|apache|bsd|isc|zlib|mpl|[al]?gpl|cc) ))"
         r" (?:the )?(?:same )?(?:terms (?:and conditions )?of )?(?:either |both )?(?:the |an? )?")
#: What stands between two names of one grant, as in "the MIT and GPL licenses".
LINK = r"(?: licenses?)?(?: and| or){1,2}(?: under)?(?: the| an?)? "
#: One spelling for what notices write in several ways, applied in order: first to the text
#: in lower case, then to its words.
MARKS = [
    (r"</?[a-z][a-z0-9]*+(?:\s++[a-z:-]++=[^<>]{0,400}+)?\s*+/?>", " "),  # tags
    (r"(?m:^)[ \t]*+(?:dnl|rem)(?=\s)", " "),  # comment words
    (r"(?<=\d)\+", " or later "),
    (r"[,/](?=\s?(?:mit|bsd|apache|mpl|[al]?gpl)\b)", " or "),
]
SPELLINGS = [
    (r"licence", "license"),
    (r" (?:version |v ?)(?=\d)|(?<=gpl)v?(?=\d)", " "),
    (r" as published by the free software foundation(?: either)?(?= \d)", ""),
    (r"(?<=\d)(?: of the license)? or (?:newer|any later version|at your option any later version)(?= )", " or later"),
]
#: Names of the GNU licences, and their versions.
GNU = {
    "GPL": (["gnu general public license", "general public license", "gnu public license", "gnu gpl", "gpl"],
            ["1.0", "2.0", "3.0"]),
    "LGPL": (["gnu lesser general public license", "gnu library general public license",
              "lesser general public license", "gnu lgpl", "lgpl"], ["2.0", "2.1", "3.0"]),
    "AGPL": (["gnu affero general public license", "affero general public license", "gnu agpl", "agpl"], ["3.0"]),
    "GFDL": (["gnu free documentation license", "gnu fdl", "gfdl"], ["1.1", "1.2", "1.3"]),
}
#: Terms of the Creative Commons licences as they are written out.
CREATIVE_COMMONS = {
    "by": ["attribution"],
    "by-sa": ["attribution sharealike", "attribution share alike"],
    "by-nd": ["attribution noderivs", "attribution noderivatives", "attribution no derivative works"],
    "by-nc": ["attribution noncommercial", "attribution non commercial"],
    "by-nc-sa": ["attribution noncommercial sharealike", "attribution non commercial share alike",
                 "attribution noncommercial share alike"],
    "by-nc-nd": ["attribution noncommercial noderivs", "attribution noncommercial noderivatives",
                 "attribution noncommercial no derivative works", "attribution non commercial no derivatives"],
}
#: Other names in a grant, by identifier; versions stand without "version" or "v".
NAMES = {
    "MIT-name": ["mit", "expat license"],
    "Apache2-name": [f"{name} {version}" for version in ("2 0", "2") for name in (
        "apache license", "apache software license", "apache public license", "apache", "asl")],
    "Apache-name": ["apache license", "apache software license"],
    "MPL2-name": ["mozilla public license 2 0", "mpl 2 0"],
    "MPL1.1-name": ["mozilla public license 1 1", "mpl 1 1"],
    "EPL1-name": ["eclipse public license 1 0", "epl 1 0"],
    "EPL2-name": ["eclipse public license 2 0", "epl 2 0"],
    "BSL-name": ["boost software license 1 0", "bsl 1 0"],
    "ISC-name": ["isc license", "isc"],
    "Zlib-name": ["zlib license", "zlib libpng license", "zlib"],
    "Artistic2-name": ["artistic license 2 0", "artistic 2 0"],
    "OFL-name": ["sil open font license 1 1", "open font license 1 1", "ofl 1 1"],
    "CC0-name": ["cc0", "creative commons zero", "creative commons cc0"],
    "BSD2-name": ["bsd 2 clause", "2 clause bsd", "two clause bsd", "simplified bsd", "freebsd license"],
    "BSD3-name": ["bsd 3 clause", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "BSD-name": ["bsd license", "bsd licenses", "bsd style license", "bsd"],
}
HOPE = "is distributed in the hope that it will be useful but without any warranty"
#: Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "Apache2-use": ["you may not use this file except in compliance with the license"],
    "Apache2-copy": [f"you may obtain a copy of the license at {http} www apache org licenses license 2 0"
                     for http in ("http", "https")],
    "Apache2-text": ["apache license 2 0 january 2004"],
    "MIT-conditions": ["the above copyright notice and this permission notice shall be included in all copies "
                       "or substantial portions of the software"],
    "ISC-grant": [f"permission to use copy modify {both} distribute this software for any purpose with or without fee "
                  "is hereby granted provided that the above copyright notice and this permission notice appear in "
                  "all copies" for both in ("and", "and or")],
    "BSD-grant": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "BSD-source": ["redistributions of source code must retain the above copyright notice this list of conditions "
                   "and the following disclaimer"],
    "BSD-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "BSD-advertising": [f"all advertising materials mentioning features or use of this software must display the "
                        f"following {word}" for word in ("acknowledgement", "acknowledgment")],
    "BSD-names": [f"{may} be used to endorse or promote products derived from this software"
                  for may in ("may", "may not")],
    "Zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial "
                   "applications and to alter it and redistribute it freely"],
    "Zlib-origin": ["the origin of this software must not be misrepresented"],
    "Artistic2-text": ["the artistic license 2 0 copyright"],
    "OFL-text": ["sil open font license 1 1 26 february 2007"],
    "MIT-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction"],
    "MPL2-text": ["mozilla public license 2 0 1 definitions"],
    "EPL2-text": ["eclipse public license 2 0 the accompanying program is provided under the terms of this"],
    "BSL-text": ["boost software license 1 0 august 17th 2003"],
    "GPL1-text": ["gnu general public license 1 february 1989"],
    "GPL2-text": ["gnu general public license 2 june 1991"],
    "GPL3-text": ["gnu general public license 3 29 june 2007"],
    "LGPL2.1-text": ["gnu lesser general public license 2 1 february 1999"],
    "LGPL3-text": ["gnu lesser general public license 3 29 june 2007"],
    "AGPL3-text": ["gnu affero general public license 3 19 november 2007"],
    "GPL-warranty": [HOPE],
} | {f"{family}-warranty": [f"{HOPE} without even the implied warranty of merchantability or fitness for a particular "
                            f"purpose see the {name} for more details" for name in GNU[family][0]]
     for family in ("LGPL", "AGPL")} | {
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
    "reserved": ["all rights reserved"],
}


def _gnu_names() -> dict[str, list[str]]:
    """Ways to name a GNU licence, with its version before or after the name, by identifier."""
    found = {}
    for family, (names, versions) in GNU.items():
        found[f"{family}-name"] = names
        for version in versions:
            key = family + version.removesuffix(".0")
            spoken = [version.replace(".", " ")] + [version[0]] * version.endswith(".0")
            for kind, later in (("name", ""), ("later", " or later")):
                found[f"{key}-{kind}"] = [way for v in spoken for name in names
                                          for way in (f"{name} {v}{later}", f"{v}{later} of the {name}")]
    return found


def _creative_commons_names() -> dict[str, list[str]]:
    """Short and written-out names of the Creative Commons licences, by identifier."""
    found = {}
    for terms, written in CREATIVE_COMMONS.items():
        short = terms.replace("-", " ")
        names = [f"cc {short}", *(f"creative commons {w}" for w in written)]
        found[f"CC-{terms.upper()}"] = names + [f"{name} license" for name in names]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            v = version.replace(".", " ")
            found[f"CC-{terms.upper()}-{version}"] = [f"{name} {v}" for name in [*names, short]]
    return found


GNU_NAMES, CC_NAMES = _gnu_names(), _creative_commons_names()
#: Licences of the GNU names, by identifier.
GNU_LICENCES = {f"{family}{version.removesuffix('.0')}-{kind}": f"{family}-{version}{ending}"
                for family, (_, versions) in GNU.items() for version in versions
                for kind, ending in (("later", "-or-later"), ("name", ""))} | {f"{family}-name": family for family in GNU}
#: Ordered rules: the sentences that must follow one another, and the licence they show.
RULES = [
    (["Apache2-name", "Apache2-use", "Apache2-copy"], "Apache-2.0"),
    (["Apache2-name", "Apache2-use"], "Apache-2.0"),
    (["Apache2-name"], "Apache-2.0"),
    (["Apache2-copy"], "Apache-2.0"),
    (["Apache2-text"], "Apache-2.0"),
    (["Apache-name"], "Apache"),
    (["MIT-name", "MIT-conditions"], "MIT"),
    (["MIT-name"], "MIT"),
    (["MIT-grant", "MIT-conditions"], "MIT"),
    (["MIT-conditions"], "MIT"),
    (["MIT-grant"], "MIT"),
    (["BSD-grant", "BSD-source", "BSD-binary", "BSD-advertising"], "BSD-4-Clause"),
    (["BSD-grant", "BSD-source", "BSD-binary", "BSD-names"], "BSD-3-Clause"),
    (["BSD-grant", "BSD-source", "BSD-binary"], "BSD-2-Clause"),
    (["BSD-grant", "BSD-source"], "BSD-1-Clause"),
    (["BSD2-name"], "BSD-2-Clause"),
    (["BSD3-name"], "BSD-3-Clause"),
    (["BSD-name"], "BSD"),
] + [([name, f"{family}-warranty"], licence) for name, licence in GNU_LICENCES.items()
     for family in ("GPL", "LGPL", "AGPL")] + [([name], licence) for name, licence in GNU_LICENCES.items()] + [
    ([f"{family}-warranty"], family) for family in ("GPL", "LGPL", "AGPL")] + [
    (["MPL2-name"], "MPL-2.0"),
    (["MPL1.1-name"], "MPL-1.1"),
    (["EPL1-name"], "EPL-1.0"),
    (["EPL2-name"], "EPL-2.0"),
    (["BSL-name"], "BSL-1.0"),
    (["ISC-name"], "ISC"),
    (["ISC-grant"], "ISC"),
    (["Zlib-name"], "Zlib"),
    (["Zlib-grant", "Zlib-origin"], "Zlib"),
    (["Zlib-grant"], "Zlib"),
    (["Artistic2-name"], "Artistic-2.0"),
    (["Artistic2-text"], "Artistic-2.0"),
    (["OFL-name", "OFL-text"], "OFL-1.1"),
    (["OFL-name"], "OFL-1.1"),
    (["OFL-text"], "OFL-1.1"),
    (["MPL2-text"], "MPL-2.0"),
    (["EPL2-text"], "EPL-2.0"),
    (["BSL-text"], "BSL-1.0"),
    (["GPL1-text"], "GPL-1.0"),
    (["GPL2-text"], "GPL-2.0"),
    (["GPL3-text"], "GPL-3.0"),
    (["LGPL2.1-text"], "LGPL-2.1"),
    (["LGPL3-text"], "LGPL-3.0"),
    (["AGPL3-text"], "AGPL-3.0"),
    (["CC0-name"], "CC0-1.0"),
    (["Unlicense"], "Unlicense"),
    (["reserved"], "all-rights-reserved"),
] + [([name], name) for name in CC_NAMES]
#: Every known sentence holds one of these words, so other texts need no lookup.
CUES = "(?i)licen[sc]|permission is|misrepresented|redistribut|copyright|warranty|reserved|endorse|public domain|unencumbered"


def _by_words(*tables: dict[str, list[str]]) -> dict[str, str]:
    return {words: key for table in tables for key, ways in table.items() for words in ways}


def _any(ways: dict[str, str]) -> str:
    """A pattern for the longest of some sentences that stands at a place."""
    return "(?:" + "|".join(sorted(ways, key=len, reverse=True)) + ")(?= )"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case and one spelling, each between single spaces."""
    marked = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    for pattern, one in [*MARKS, (r"[^\p{L}\p{N}]+", " "), *SPELLINGS]:
        marked = F.regexp_replace(marked, pattern, one)
    return marked


def identifiers(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    names, sentences = _by_words(GNU_NAMES, CC_NAMES, NAMES), _by_words(SENTENCES)
    # A name counts after a grant, or after another name that does (\G is where that one ended).
    known = rf"(?:(?:(?<= ){GRANT}|(?!^)\G{LINK})(?={_any(names)})|(?<= )(?={_any(sentences)}))({_any(names | sentences)})"
    pairs = F.create_map(*(F.lit(x) for pair in (names | sentences).items() for x in pair))
    found = F.transform(F.regexp_extract_all(plain_words(text), F.lit(known), F.lit(1)),
                        lambda s: F.try_element_at(pairs, s))
    return F.when(text.rlike(CUES), found).otherwise(F.array().cast("array<string>"))


def licences_of(sequence: Column) -> Column:
    """Licences shown by a sequence of identifiers, by the ordered rules.

    Sentences that a rule has used count for no later rule; the rest make no licence.
    """
    rules = F.array(*(F.struct(F.lit("".join(f"<{x}>" for x in need)).alias("need"), F.lit(name).alias("name"))
                      for need, name in RULES))
    text = F.array_join(F.transform(sequence, lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")
    start = F.struct(text.alias("left"), F.array().cast("array<string>").alias("found"))
    step = lambda at, rule: F.when(F.contains(at["left"], rule["need"]), F.struct(
        F.replace(at["left"], rule["need"], F.lit("|")).alias("left"),
        F.concat(at["found"], F.array(rule["name"])).alias("found"))).otherwise(at)
    return F.when(F.size(sequence) > 0, F.array_distinct(F.aggregate(rules, start, step, lambda at: at["found"]))).otherwise(
        F.array().cast("array<string>"))


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``licences`` and ``licence_sentences`` (their identifiers in order).

    One row per row of ``docs``. Both lists are empty for NULL, empty and unlicensed texts.
    """
    found = bind(identifiers(F.coalesce(F.col(text), F.lit(""))), lambda ids: F.struct(
        licences_of(ids).alias("licences"), ids.alias("licence_sentences")))
    return docs.select(F.col(doc_id).alias("doc_id"), found.alias("f")).select("doc_id", "f.*")
