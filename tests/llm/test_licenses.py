"""Licence scan: copies that differ in form match, other texts do not."""

import re
from pathlib import Path

from pyspark.sql import functions as F

from framecount.llm import license_texts, licenses


def test_copies_match_whatever_their_form(spark):
    mit = license_texts.TEXTS["MIT"]
    texts = {
        1: "Copyright (c) 2021 A. Person\nAll rights reserved.\n\n" + mit.upper(),
        2: "© 2019 Someone\n" + " ".join(mit.replace("sublicense", "sub-licence").split()),
        3: "Some prose.\nreleased under the mit licence\nMore prose.",
        4: "Licensed under the Apache License, Version 2.0.",
        5: "We talk about the MIT License here, and do not grant it.",
        6: None,
        7: "",
        8: mit.replace("free of charge", "for a fee"),
    }
    rows = [(k, t, "x") for k, t in texts.items()] + [(4, texts[4], "y"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = sorted((r.doc_id or 0, r.line, r.license) for r in licenses.scan(docs).collect())
    assert got == [(0, 0, "Apache-2.0"), (1, 0, "MIT"), (2, 0, "MIT"), (2, 2, "MIT"), (3, 2, "MIT"), (4, 0, "Apache-2.0"), (4, 0, "Apache-2.0")]
    assert licenses.scan(docs.limit(0)).count() == 0


def test_plan_runs_in_the_jvm(spark, sf001):
    plan = licenses.document_licenses(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "ExistingRDD" not in plan


def test_known_digests_are_distinct(spark):
    known = licenses.known_licenses(spark).collect()
    assert {r.license for r in known} >= set(license_texts.TEXTS) | set(license_texts.NAMES)


def test_long_texts_headers_and_headings(spark):
    folder = Path(license_texts.__file__).parent / "license_files"
    whole = {p.stem: p.read_text(encoding="utf-8") for p in folder.glob("*.txt")}
    mit = " ".join(license_texts.TEXTS["MIT"].split())
    gnu = """/* tool.c
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU Affero General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * More text. */"""
    texts = [(i, 0, t) for i, t in whole.items()] + [
        ("Apache-2.0", 1, 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not'),
        ("CC-BY-4.0", 0, "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("MIT", 0, "The MIT License (MIT)\n\nCopyright (c) 2020 X\n\n" + license_texts.TEXTS["MIT"]),
        ("MIT", 0, "Copyright (c) 2020 X. " + mit),
        ("MIT", 0, "MIT License Copyright (c) 2020 X, Inc. All rights reserved. " + mit),
        ("AGPL-3.0", 0, gnu),
        ("AGPL-3.0", 0, "  GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007\n\nOther text."),
    ]
    docs = spark.createDataFrame([(k, t) for k, (_, _, t) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.line, r.license) for r in licenses.scan(docs).collect()}
    assert not {(k, line, i) for k, (i, line, _) in enumerate(texts)} - found


def test_only_texts_with_a_sign_are_searched_for_copyright_statements(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = licenses.scan(docs)._jdf.queryExecution().optimizedPlan().toString()
    searches = re.findall(r"(\w*) ?regexp_replace\(\w+#\d+, " + re.escape(licenses.COPYRIGHT), plan)
    assert searches and set(searches) == {"THEN"}


def test_signs_miss_no_copyright_statement(spark):
    # Statements made up for this test.
    texts = [
        "COPYRIGHT (C) 2020 X\nText",
        "copyright\n2020 X\nText",
        "* CopyRight <year> X. Permission is granted",
        "(C) 1999 X\rText",
        "\u0130 text\n© X\n\u212a text",
        "All Rights\nReserved\nALL RIGHTS RESERVED. Released under terms",
        "The MIT License (MIT) Copyright [year] X this software",
        "Text without a statement",
        "",
        None,
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    searched = F.regexp_replace("text", licenses.COPYRIGHT, "")
    rows = docs.select("text", licenses.without_statements(F.col("text")).alias("got"), searched.alias("wanted")).collect()
    assert [r.got for r in rows] == [r.wanted for r in rows]
    assert sum(r.got != r.text for r in rows) == 7
