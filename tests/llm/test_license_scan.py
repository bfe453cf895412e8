"""Tests for license notice detection in synthetic files."""

from pyspark.sql import functions as F

from tests.helpers import plan_of, collect_sorted_rows
from tests.llm.odd_corpus import create_docs_df
from tickbars.llm.license_scan import scan_licenses
from tickbars.llm.queries import document_licenses

MIT = """# Copyright (c) 2020 Nobody
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in
# all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""

BSD = """/* Copyright 1999 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT_CLAUSE = (
    " * 3. Neither the name of Nobody may be used to endorse or promote products."
)

GPL = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU {}General Public License as published by the Free Software Foundation; either version {}
of the License, or (at your option) any later version."""

MPL = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."

NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
}

CASES = {
    **NOTICES,
    MIT: ["MIT"],
    BSD: ["BSD-2-Clause"],
    BSD + NO_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    NO_ENDORSEMENT_CLAUSE + "\n" + BSD: ["BSD-2-Clause"],
    BSD + "\n" + MIT + MIT: ["BSD-2-Clause", "MIT"],
    GPL.format("", 2): ["GPL-2.0-or-later"],
    GPL.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
    MPL: ["MPL-2.0"],
    "no full stop\nLICENCED? no\nReleased under the MIT Licence": ["MIT"],
    "Published under a Creative Commons Attribution-ShareAlike 4.0 licence!": [
        "CC-BY-SA-4.0"
    ],
    "This file is not licensed under the MIT License.": [],
    "They lost their driving licence at MIT.": [],
    "filler words. " * 50_000 + "Released under the MIT License.": ["MIT"],
    "license " * 50_000: [],
    "": [],
    None: [],
}


def test_detects_licenses_from_sentence_sequences(spark):
    rows = collect_sorted_rows(
        scan_licenses(create_docs_df(spark, CASES)).select(
            "doc_id", "licenses", "license"
        )
    )
    assert [row[1] for row in rows] == list(CASES.values())
    assert [row[2] for row in rows] == [
        next(iter(licenses), None) for licenses in CASES.values()
    ]


def test_unknown_clause_breaks_sequence_match(spark):
    modified_bsd = BSD.replace(" * 2.", " * Permission ends on Mondays.\n * 2.")
    row = scan_licenses(create_docs_df(spark, [modified_bsd])).first()
    assert row.license_sentences[2:] == [
        "bsd_permission",
        "bsd_source",
        "unknown",
        "bsd_binary",
    ]
    assert row.licenses == ["LicenseRef-All-Rights-Reserved"]


def test_scans_edge_case_corpus_without_python_udfs_or_shuffle(
    spark, corpus_dir, corpus
):
    result_df = document_licenses(spark, corpus_dir)
    expected = [
        (row["doc_id"], licenses[0])
        for row in corpus
        for notice, licenses in NOTICES.items()
        if notice in (row["text"] or "").split("\n")
    ]
    assert (
        collect_sorted_rows(result_df.select("doc_id", F.explode("licenses")))
        == sorted(expected)
        != []
    )
    assert result_df.count() == len(corpus)
    assert not any(
        operator in plan_of(result_df) for operator in ("Python", "Arrow", "Exchange")
    )
