"""Licence notices with gaps, repeats and look-alikes."""

from cardrecon.llm.license_texts import TEXTS
from cardrecon.llm.licenses import align, find_licenses


def test_alignment_recovers_gaps():
    notice = [1, 2, 3, 4, 2, 5, 6]
    assert align([9, 1, 2, 8, 3, 4, 2, 6, 9], notice) == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 4), (7, 6)]
    assert align([], notice) == [] and align([7, 8], notice) == []
    assert align([6, 5, 4], [4, 5, 6]) in ([(0, 2)], [(1, 1)], [(2, 0)])


def test_notices(spark):
    filler = "some other words " * 3000
    texts = ["Licensed under CC BY-NC 4.0.", f"{filler}Licensed under the Apache License,\nVersion 2.0. {filler} released UNDER the mit license!", None, "",
             "The Apache helicopter has a license.", "Licensed under CC BY 4.0 " * 3, "Released under our MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.first_word, r.license) for r in find_licenses(docs.repartition(2)).collect())
    assert got == [(0, 0, "CC-BY-NC-4.0"), (1, 9000, "Apache-2.0"), (1, 18008, "MIT"), (5, 0, "CC-BY-4.0"), (5, 6, "CC-BY-4.0"), (5, 12, "CC-BY-4.0"), (6, 0, "MIT")]
    assert find_licenses(docs.where("false")).count() == 0


def test_other_names_versions_and_conditions(spark):
    texts = ["Released under the BSD License", "This work is licensed under the GNU General Public License, version 2", "Licensed under CC BY-SA 4.0",
             "Licensed under CC BY-NC-ND 4.0", "Licensed under the Apache License, Version 1.0", "This work is licensed under the GNU Lesser General Public License, version 3",
             "This work is licensed under the GNU General Public License, version 3", "CC BY-SA 4.0 text. Licensed under CC BY 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(docs).collect()) == [
        (1, "GPL-2.0"), (2, "CC-BY-SA-4.0"), (3, "CC-BY-NC-ND-4.0"), (5, "LGPL-3.0"), (6, "GPL-3.0"), (7, "CC-BY-4.0")]


def test_relatives_are_told_apart_by_their_whole_texts(spark):
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD", "Unlicense"]
    numbered = lambda text: text.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in").replace("Neither the", "3. Neither the")
    rows = [f"Copyright (c) 2019, Some Made Up Authors. {numbered(TEXTS[name][-1]).replace('COPYRIGHT HOLDER', 'REGENTS')} Then the code follows." for name in names]
    rows.append(TEXTS["BSD"][0])
    got = find_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate([*names, "BSD"]))
    assert all(r.coverage > 0.95 for r in got)


def test_program_headers_and_titles(spark):
    header = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
              "Foundation{} either version {} of the License, or (at your option) any later version.")
    rows = {"GPL-2.0": header.format("program", ";", "General Public License", ";", "2"), "GPL-3.0": header.format("program", ":", "General Public License", ",", "3"),
            "LGPL-2.1": header.format("library", ";", "Lesser General Public License", ";", "2.1"), "AGPL-3.0": header.format("program", ":", "Affero General Public License", ",", "3"),
            "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n Copyright (C) 2007 Free Software Foundation, Inc."}
    docs = spark.createDataFrame(list(enumerate(rows.values())), "doc_id long, text string")
    assert [r.license for r in find_licenses(docs).orderBy("doc_id").collect()] == list(rows)
