import re

import pytest

from claimgraph.llm import queries
from claimgraph.llm.licence_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from claimgraph.llm.licences import scan_licences
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
)

# The notices use the standard public licence texts; the copyright holders are fictitious.
BSD_2 = """/*
 * Copyright (c) 2020, Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation.
"""
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Org nor the names of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL_2_OR_LATER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

LICENCE_NOTICE_CASES = [
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (ENDORSEMENT_CLAUSE + "\n" + BSD_2, ["BSD-2-Clause"], "permissive"),
    (MIT, ["MIT"], "permissive"),
    ("\n\n".join(reversed(MIT.split("\n\n"))), [], "unknown"),
    (GPL_2_OR_LATER, ["GPL-2.0-or-later"], "copyleft"),
    ("Released under the GPLv3+.", ["GPL-3.0-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1-only"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "LICENCED UNDER A CREATIVE COMMONS ATTRIBUTION-SHAREALIKE 3.0 LICENCE",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Available under CC BY-NC-SA 4.0. Released under the MIT License.",
        ["CC-BY-NC-SA-4.0", "MIT"],
        "restricted",
    ),
    (
        "Copyright 2021 Example Org. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        f"All rights reserved. {make_text(1, 9)}. Released under the MIT License.",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    (
        "This work is dedicated to the public domain.",
        ["Public-Domain"],
        "public-domain",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("She studied at MIT and met an Apache elder.", [], "none"),
    (
        make_text(1, 60_000) + "\nReleased under the MIT License. " * 300,
        ["MIT"],
        "permissive",
    ),
]


def test_classifies_licence_notices(spark):
    actual = scan_licences(
        documents(spark, enumerate(text for text, *_ in LICENCE_NOTICE_CASES))
    ).collect()
    assert [(row.licences, row.category) for row in actual] == [
        notice[1:] for notice in LICENCE_NOTICE_CASES
    ]
    assert actual[0].sentence_ids == [
        "Copyright",
        "AllRights",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]


def test_sample_corpus(spark, large_dir):
    licence_by_notice = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    actual = {
        row.doc_id: set(row.licences)
        for row in queries.document_licences(spark, large_dir).collect()
    }
    for doc_id, text in read_stored_rows(large_dir):
        assert actual[doc_id] >= {
            licence for notice, licence in licence_by_notice.items() if notice in text
        }
        assert not actual[doc_id] or re.search(
            "licen|rights|released", text, re.IGNORECASE
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_notices(spark, rows):
    assert scan_licences(documents(spark, rows)).collect() == [
        (doc_id, [], [], "none", 0) for doc_id, _ in rows
    ]


def test_rules_reference_known_sentences_and_categories():
    assert {
        name for rule in RULES for name in re.findall(r"\w+", rule.sentences)
    } <= set(SENTENCE_PATTERNS)
    assert {rule.category for rule in RULES} == set(CATEGORIES)
