"""Tests for license detection. The notices and tags here are synthetic and grant no license."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanetrust.llm.license_terms import Terms, evaluate
from lanetrust.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpus import (
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import records, collect_sorted

SPDX_TAG = (
    "SPDX-License-" + "Identifier:"
)  # Split so that other license scanners skip this file.
KNOWN_LICENSES = {"mit": 4, "mpl-2": 3, "gpl-3": 2, "licenseref-x": 1, "cc-by-nc-4": 0}


def reference_scan(text: str | None) -> dict:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (i, label)
        for phrase, label in BASE_PHRASES.items()
        for i, token in enumerate(tokens)
        if phrase.startswith(token)
        and tokens[i : i + len(phrase.split())] == phrase.split()
    ]
    return {
        "n_words": len(tokens),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_base_phrases_match_reference_scan(spark, sample):
    rng = random.Random(1)
    fragments = [
        *BASE_PHRASES,
        "CC",
        "by",
        "NC",
        "MIT",
        "é",
        "\u212a",
        "20",
        *"  \n-_.\xa0",
    ]
    texts = [
        None,
        "",
        f"{make_text(200_000, 1)} CC-BY-NC",
        *(row["text"] for row in read_sample_rows(sample, "documents")),
    ]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    for row in records(scan_licenses(documents(spark, texts))):
        assert reference_scan(row["text"]).items() <= row.items()
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )


def test_combines_tags_and_notices_into_one_expression(spark):
    cases = {
        f"/* {SPDX_TAG} GPL-2.0-only OR (MIT AND Apache-2.0) */\nOR more": (
            "apache-2,gpl-2,mit",
            "gpl-2 OR (mit AND apache-2)",
            "permissive",
            1,
        ),
        f"({SPDX_TAG} GPL-2.0+ WITH Classpath-exception-2.0). Thanks": (
            "gpl-2",
            "gpl-2 WITH classpath-exception-2",
            "weak_copyleft",
            1,
        ),
        f"é {SPDX_TAG} MIT or ISC {SPDX_TAG} CC-BY-NC-4.0": (
            "cc-by-nc,cc-by-nc-4,isc,mit",
            "cc-by-nc-4 AND (mit OR isc)",
            "restricted",
            1,
        ),
        f"{SPDX_TAG} MIT OR CC-BY-NC-4.0": (
            "cc-by-nc,cc-by-nc-4,mit",
            "mit OR cc-by-nc-4",
            "permissive",
            1,
        ),
        "Under the MIT License or, if you like, the GNU General Public License.": (
            "gpl,mit",
            "gpl OR mit",
            "permissive",
            0.8,
        ),
        "MIT license. Tous droits réservés.": (
            "all-rights-reserved,mit",
            "all-rights-reserved AND mit",
            "restricted",
            0.8,
        ),
        f"{SPDX_TAG} (MIT AND\nISC)": (
            "unreadable-tag",
            "unreadable-tag",
            "unknown",
            0.4,
        ),
        "An SPDX license identifier names a permit license.": ("", None, "unknown", 0),
    }
    result = scan_licenses(documents(spark, cases))
    assert [
        row[1:]
        for row in collect_sorted(
            result, "doc_id", "labels", "expression", "terms", "score"
        )
    ] == [*cases.values()]


def test_dual_licensing_needs_connecting_or_and_copyright_headers_do_not_restrict(
    spark,
):
    copyright_header = (
        "Copyright (c) 2020 A. Made-Up.\n * All rights reserved.\n *\n * "
    )
    cases = {
        "GNU General Public License version 2 or later. MIT License applies to docs.": "copyleft",
        "GNU General Public License v2 or (at your option) any later, MIT License": "copyleft",
        "GNU General Public License for code or data, MIT License for docs": "copyleft",
        "GNU General Public License. Or the MIT License? No.": "copyleft",
        "GNU General Public License v. 2.0 or later, or the MIT License": "permissive",
        "All rights reserved. Do not copy or share. BSD license for the logo.": "restricted",
        "All rights reserved or MIT license": "restricted",
        f"{copyright_header}The logo is licensed under the MIT license": "restricted",
        f"{copyright_header}Redistribution and use in source and binary forms, with or": "permissive",
        f"{copyright_header}Licensed under the Apache License, Version 2.0": "permissive",
        f"{copyright_header}This source code is licensed under the MIT license": "permissive",
    }
    result = scan_licenses(
        documents(spark, [*cases, "MIT license or Apache License 2.0"])
    )
    *case_rows, dual_license_row = collect_sorted(
        result, "doc_id", "terms", "expression"
    )
    assert [row[1] for row in case_rows] == [*cases.values()] and dual_license_row[
        2
    ] == "apache-2 OR mit"


def combined(operands: st.SearchStrategy) -> st.SearchStrategy:
    """Build a strategy of (text, expected value) pairs for parenthesized OR-of-AND expressions."""

    def build_expression(clauses: list[list[tuple]]) -> tuple[str, int]:
        text = " or ".join(
            " and ".join(operand for operand, _ in clause) for clause in clauses
        )
        return f"({text})", max(min(value for _, value in clause) for clause in clauses)

    return st.lists(
        st.lists(operands, min_size=1, max_size=3), min_size=1, max_size=3
    ).map(build_expression)


@given(
    st.recursive(st.sampled_from(list(KNOWN_LICENSES.items())), combined, max_leaves=12)
)
def test_precedence_is_parentheses_then_and_then_or(expression):
    text, expected = expression
    assert evaluate(text).terms == expected


@pytest.mark.parametrize(
    "text",
    [
        "",
        "and",
        "mit or",
        "(mit",
        "()",
        "mit and or isc",
        "(mit or isc) with x",
        "a with b with c",
        "*",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate(text)


def test_with_has_highest_precedence_and_nesting_depth_is_unlimited():
    assert evaluate("gpl-3 and gpl-2 with gcc-exception-3.1").terms == Terms.COPYLEFT
    assert evaluate("gpl-2 with other-exception").terms == Terms.COPYLEFT
    assert evaluate("(" * 50_000 + "mit" + ")" * 50_000).labels == {"mit"}


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    duplicate_docs = with_conflicting_columns(
        documents(spark, ["cc by nc"] * 2), "labels", "SCORE"
    )
    assert (
        collect_sorted(scan_licenses(duplicate_docs), "labels", "score", "Fields")
        == [("cc-by-nc", 0.8, "mine")] * 2
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
