import pytest

from searchlake.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan

# Synthetic notices based on the public license texts.
BSD = """/* Copyright (c) 2001 Example Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 * {}
 * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY WARRANTIES ARE DISCLAIMED. */"""
BSD_ENDORSEMENT_CLAUSE = """3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software, to use it."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all\ncopies of the Software."
GNU = """# This program is free software: you can redistribute it and/or modify it under the
# terms of the GNU {} Public License as published by the Free Software Foundation, either
# version {} of the License, or (at your option) any later version."""
CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("LICENCED  UNDER THE\nAPACHE LICENCE, VERSION 2.0", ["Apache-2.0"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under GPLv2+.", ["GPL-2.0-or-later"], "copyleft"),
    ("Released under the GPL.", ["GPL-1.0-or-later"], "copyleft"),
    (GNU.format("General", 3), ["GPL-3.0-or-later"], "copyleft"),
    (GNU.format("Lesser General", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    ("menu | home\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "See https://creativecommons.org/licenses/by-nd/2.0/ too",
        ["CC-BY-ND-2.0"],
        "no_derivatives",
    ),
    (
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: Apache-2.0\nint main()",
        ["Apache-2.0"],
        "permissive",
    ),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], "copyleft"),
    ("Name: thing\nLicense: BSD 3-Clause", ["BSD-3-Clause"], "permissive"),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (BSD.format(""), ["BSD-2-Clause"], "permissive"),
    (BSD.format(BSD_ENDORSEMENT_CLAUSE), ["BSD-3-Clause"], "permissive"),
    (
        BSD.format("3. Selling it needs our permission."),
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (f"{MIT_GRANT}\n\n{MIT_NOTICE}", ["MIT"], "permissive"),
    (f"{MIT_NOTICE}\n\n{MIT_GRANT}", [], "unknown"),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("They studied at MIT and lost a driving licence.", [], "unknown"),
    (
        "Released under the MIT License. Licensed under CC BY-NC 4.0. " * 2,
        ["MIT", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    (
        f"{generate_text(0, 50_000)}\nReleased under the ISC license",
        ["ISC"],
        "permissive",
    ),
    ("Eggplant keeps well if it is preserved in a reliable way.", [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return sorted(
        scan_licenses(
            documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
        ).collect()
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_category(scanned, case):
    assert (scanned[case].licenses, scanned[case].category) == CASES[case][1:]


def test_inserted_clause_is_reported_as_unknown_sentence(scanned):
    modified_bsd_row = next(row for row in scanned if "Selling" in CASES[row.doc_id][0])
    assert (
        modified_bsd_row.sentence_ids
        == "COPYRIGHT RESERVED BSD_GRANT BSD_SOURCE BSD_BINARY UNKNOWN AS_IS".split()
    )
    assert modified_bsd_row.n_unknown == 1


def test_supports_custom_sentence_patterns_and_rules(spark):
    docs_df = documents(spark, [(1, "House rules 7 apply. No house pets!")])
    sentence_patterns = {"RULES": r"house rules (\d) apply", "PETS": "no house pets"}
    assert scan_licenses(
        docs_df, sentence_patterns, [("House-*", "RULES:* PETS")], ["house"]
    ).first().licenses == ["House-7"]


def test_handles_edge_case_documents_and_empty_input(spark):
    expected = [(doc_id, [], "none", [], 0) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(scan_licenses(documents(spark, make_edge_case_rows())), expected)
    assert not scan_licenses(documents(spark, [])).collect()


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
