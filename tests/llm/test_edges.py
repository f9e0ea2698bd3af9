"""Odd rows, empty tables and clashing column names; small worked examples."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (curve_packing, kd_shards, language, licences, mixing, personal_data, quality, simhash,
                            top_products, url_lists)

CLASHING = ["size", "shard", "slot", "lang_pred", "fp", "component_id", "target", "repeats", "part", "blocked", "quality"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)


def docs(spark, rows):
    return spark.createDataFrame([(*r, *["x"] * len(CLASHING)) for r in rows], SCHEMA)


@pytest.fixture(params=["odd", "empty"])
def odd(spark, request):
    # Made-up rows: missing values, no letters, one very long text, exact repeats.
    prose = "The quick brown fox jumps over the lazy dog near the old river bank. " * 3
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, " \n\t ", "en", "a"), (4, "12345 !!", None, "b"),
            (5, prose, "en", "a"), (5, prose, "en", "a"), (6, prose, None, None), (None, prose + "x", "en", "b"),
            (7, "é" * 70_000 + " word" * 30_000, "fr", "b"), (8, "9" * 50_000 + "@" + "." * 50_000, "en", "a")]
    return docs(spark, rows if request.param == "odd" else [])


OPERATORS = {
    "language": lambda d: language.identify(d, language.learn(d, F.col("text"), F.col("lang"), F.col("doc_id"))),
    "simhash": simhash.near_duplicate_groups,
    "mixing": lambda d: mixing.mix(d, [3, 1, 2]),
    "shards": lambda d: kd_shards.shard(d, F.coalesce(F.octet_length("text"), F.lit(0)) + 8, {
        "source": kd_shards.category(F.col("source")), "bytes": kd_shards.magnitude(F.length("text"))}, 4),
    "licences": licences.scan_licences,
    "quality": quality.judge,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(odd, name):
    found = OPERATORS[name](odd)
    assert len(set(found.columns)) == len(found.columns)
    assert len(found.collect()) == odd.count()


def test_personal_data_and_packing_take_odd_rows(odd):
    spans = odd.select(personal_data.candidates(F.col("text")).alias("candidates"))
    model = personal_data.train(spans)
    assert spans.where(F.exists("candidates", model.accepts)).count() == 0
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = curve_packing.pack(odd, file)
    assert packed.where("start = 0").count() == odd.count()


@pytest.mark.parametrize("doc_id", [7, None])
def test_a_mix_cuts_one_document_of_a_source_at_most(spark, doc_id):
    texts = [f"  first{i}\n\n\tsecond  third\r\nfourth fifth\n" for i in range(41)]
    rows = docs(spark, [(doc_id, t, None, s) for t in texts for s in ("a", None)])
    mixed = mixing.mix(rows, [1.0], share=0.5)
    for source in ("a", None):
        got = [r.text for r in mixing.repeated(mixed).collect() if r.source == source]
        cut = [t for t in got if t not in texts]
        assert len(cut) <= 1 and all(any(t.startswith(c) for t in texts) for c in cut)
        assert abs(sum(len(t.split()) for t in got) - 0.5 * 5 * len(texts)) <= 0.5
        assert len(set(got)) == len(got)


def test_near_duplicates_keep_one_of_each_group(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join([*words[:-1], "other"]), " ".join(reversed(words)), None, ""]
    kept = simhash.drop_near_duplicates(docs(spark, [(i, t, None, None) for i, t in enumerate(texts, 10)]))
    assert sorted(r.doc_id for r in kept.collect()) == [10, 13, 14]


def test_repeated_rows_and_ids_leave_one_row_of_each_group(spark):
    one, other = " ".join(f"w{i}" for i in range(300)), " ".join(f"v{i}" for i in range(300))
    rows = [(5, one), (5, one), (5, other), (3, other), (None, "alone here"), (None, "alone here"), (9, None), (8, "")]
    kept = simhash.drop_near_duplicates(docs(spark, [(*r, None, None) for r in rows])).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in kept)) == [(0, "alone here"), (3, other), (5, one), (8, "")]


def test_texts_full_of_short_numbers_take_linear_time(spark):
    # A made-up address after very many numbers that are no personal data.
    text = "12 345 x " * 100_000 + "a@b.org"
    spans = docs(spark, [(1, text, None, None)]).select(personal_data.candidates(F.col("text")).alias("c")).first().c
    assert [(s.start, s.end) for s in spans] == [(900_000, 900_007)]


def test_large_groups_are_linked_across_blocks(monkeypatch, spark):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    base, rng = 0x0123456789ABCDEF, np.random.default_rng(1)
    prints = {base} | {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 60, (80, 2))}
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = simhash.linked_fingerprints(frame).collect()
    reached, todo = {base}, [base]
    while todo:
        at = todo.pop()
        new = ({x.dst for x in links if x.src == at} | {x.src for x in links if x.dst == at}) - reached
        reached, todo = reached | new, todo + list(new)
    assert reached == prints and len(links) < len(prints) ** 2 / 2


def test_hilbert_neighbours_touch():
    axis = np.arange(8)
    points = np.stack(np.meshgrid(axis, axis, axis), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_keys(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_url_entries_count_only_while_they_are_listed(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    changes = spark.createDataFrame(
        [("spam", True, "bad.com", day(2), True), ("spam", True, "bad.com", day(5), False),
         ("spam", True, "bad.com", day(8), True), ("good", False, "ok.bad.com", day(3), True),
         ("spam", True, "site.org/x", day(1), True), (None, True, "z.com", day(1), True)],
        "list string, blocks boolean, pattern string, changed_at timestamp, listed boolean")
    asked = [("http://www.bad.com/a", 1, False), ("http://www.bad.com/a", 2, True), ("http://bad.com", 5, False),
             ("http://BAD.com:80/?q", 9, True), ("https://ok.bad.com/", 4, False), ("https://notbad.com/", 4, False),
             ("http://site.org/x/?a=1", 4, True), ("http://site.org/xy", 4, False), (None, 4, False), ("rubbish", 4, False)]
    captures = spark.createDataFrame([(i, u, day(n), "x") for i, (u, n, _) in enumerate(asked)],
                                     "page_id int, url string, fetched_at timestamp, blocked string")
    got = {r.page_id: r.blocked for r in url_lists.evaluate_captures(captures, changes).collect()}
    assert got == {i: b for i, (_, _, b) in enumerate(asked)}
    assert url_lists.evaluate_captures(captures, changes.limit(0)).where("blocked").count() == 0


def test_licences_by_sentence_rules(spark):
    texts = {
        "Released under the MIT License.\nMore text here.": ["MIT"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except\n'
        "in compliance with the License.": ["Apache-2.0"],
        "Intro. Licensed under CC BY-NC 4.0. This work is licensed under the GNU General Public License, version 3.":
            ["GPL-3.0", "CC-BY-NC-4.0"],
        "He was licensed under the stars.": [],
    }
    found = licences.scan_licences(docs(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.licences for r in found} == dict(enumerate(texts.values()))


GNU_NOTICE = """\
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
LESSER_NOTICE = """\
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * Lesser General Public License for more details.
"""
APACHE_NOTICE = """\
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
MIT_CONDITIONS = """\
 * The above copyright notice and this permission notice shall be included in
 * all copies or substantial portions of the
 * Software.
"""
BSD_TEXT = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


@pytest.mark.parametrize("mark", ["", "// ", ";; ", "dnl "])
def test_standard_licence_notices(spark, mark):
    texts = {
        GNU_NOTICE: ["GPL-3.0-or-later"],
        GNU_NOTICE[GNU_NOTICE.index("    This program is distributed"):]: ["GPL"],
        GNU_NOTICE.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2"):
            ["GPL-2.0-or-later"],
        LESSER_NOTICE: ["LGPL-2.1-or-later"],
        APACHE_NOTICE: ["Apache-2.0"],
        MIT_CONDITIONS: ["MIT"],
        BSD_TEXT: ["BSD-2-Clause"],
        BSD_TEXT + BSD_THIRD: ["BSD-3-Clause"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        'This work is licensed under a <a rel="license" href="http://creativecommons.org/licenses/by-nc-sa/3.0/">Creative\n'
        "Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License</a>.": ["CC-BY-NC-SA-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
        "Dual licensed under the MIT and GPL licenses.": ["MIT", "GPL"],
        "Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file.": ["BSD"],
        "It is no longer licensed under the MIT License, and isn't released under the GPL.": [],
    }
    marked = ["".join(mark + line for line in text.splitlines(keepends=True)) for text in texts]
    found = licences.scan_licences(docs(spark, [(i, t, None, None) for i, t in enumerate(marked)])).collect()
    assert {r.doc_id: sorted(r.licences) for r in found} == {i: sorted(want) for i, want in enumerate(texts.values())}


def test_masking_replaces_spans(spark):
    # Made-up contact details.
    text = "Mail é.jo@example.com or +1 (212) 555-0100; card 4111 1111 1111 1111, host 10.0.0.1."
    row = docs(spark, [(1, text, None, None)]).select(
        personal_data.masked(F.col("text"), personal_data.candidates(F.col("text"))).alias("t")).first()
    assert row.t == "Mail é<email> or <phone>; card <card>, host <ip>."


def test_vectors_that_cannot_take_part_are_left_out(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, None]), (2, None), (3, [float("nan"), 1.0]), (4, [0.5, 0.5]), (5, [0.5, 0.1])]
    frame = spark.createDataFrame(rows, "id long, v array<float>").select("id", top_products.quantised(F.col("v")).alias("value"))
    got = top_products.top_products(frame, frame.where("id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 4, 32768), (0, 2, 5, 32768)]
    assert top_products.top_products(frame.limit(0), frame.limit(0)).count() == 0


def test_long_vectors_make_smaller_blocks_with_equal_results(monkeypatch, spark):
    rng = np.random.default_rng(5)
    values = rng.integers(-9, 9, (400, 6))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id long, value array<long>")
    asked = frame.where("id % 40 = 0")
    whole = sorted(map(tuple, top_products.top_products(frame, asked).collect()))
    monkeypatch.setattr(top_products, "BLOCK_BYTES", 64 * 8 * 6)
    assert sorted(map(tuple, top_products.top_products(frame, asked).collect())) == whole


def test_published_licence_texts_and_near_misses(spark):
    texts = {
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to "
        "alter it and redistribute it\nfreely, subject to the following restrictions:\n\n1. The origin of this software must "
        "not be misrepresented; you must not\n   claim that you wrote the original software.": ["Zlib"],
        "The Artistic License 2.0\n\nCopyright (c) 2000-2006, The Perl Foundation.": ["Artistic-2.0"],
        "This is free software, licensed under:\n\n  The Artistic License 2.0": ["Artistic-2.0"],
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
        "SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007": ["OFL-1.1"],
        "License: MIT": ["MIT"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["GPL-3.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991": ["GPL-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999": ["LGPL-2.1"],
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": ["AGPL-3.0"],
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": ["MPL-2.0"],
        "Boost Software License - Version 1.0 - August 17th, 2003": ["BSL-1.0"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        "documentation files (the \"Software\"), to deal\nin the Software without restriction, including": ["MIT"],
        "Permission is granted to anyone to use this car park.": [],
        "Her driving license: mitigating facts were heard.": [],
        "The artistic license of the poet knew no bounds in June 1991.": [],
        "The origin of this software must not be misrepresented.": [],
    }
    found = licences.scan_licences(docs(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.licences for r in found} == dict(enumerate(texts.values()))


def test_search_sends_no_queries_whole_to_every_machine(spark, capsys):
    frame = spark.range(400).select("id", F.array("id", F.lit(1).cast("long")).alias("value"))
    top_products.top_products(frame, frame.where("id % 50 = 0")).explain()
    assert "Broadcast" not in capsys.readouterr().out
