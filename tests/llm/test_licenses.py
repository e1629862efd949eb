"""Test that the scanner detects reworded licence notices and ignores incidental mentions."""

import pytest

from gangway.llm import plans
from gangway.llm.license_templates import TEMPLATES
from gangway.llm.licenses import LicenseScanner, get_confirmed_families
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    make_documents,
    generate_text,
    with_clashing_columns,
)

# The projects and copyright holders in these notices are fictional.
REWORDED_NOTICES = {
    "Tinkerkit is released under the MIT license, see LICENSE.txt": "MIT",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");': "Apache",
    "This code is licensed under the GNU General Public License, version 2.": "GPL",
    (
        " * Tinkerkit is free software; you can redistribute it and/or\n"
        " * modify it under the terms of the GNU Lesser General Public\n"
        " * License as published by the Free Software Foundation."
    ): "LGPL",
    "Photos licensed under CC BY-SA 3.0": "CC-BY-SA",
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0!!": "CC-BY-NC",
    "Copyright 2031 Quux & Daughters. All Rights Reserved": "proprietary",
}
TEXTS_WITHOUT_NOTICES = [
    "She lost her license and sold the Apache.",
    "Human rights are reserved for all.",
    "The general public may work under any version.",
    "Licensed under the Quux Community License.",
    "Permission was granted to copy the key.",
]


@pytest.fixture(scope="module")
def scanner(spark):
    texts = [
        f"{generate_text(seed, 60)}\n{generate_text(-seed, 20)}" for seed in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, *["All rights reserved."] * 30]
    return LicenseScanner.fit(with_clashing_columns(make_documents(spark, texts)))


def families(spark, scanner, texts):
    return evaluate_column(spark, get_confirmed_families(scanner.scan("text")), texts)


def test_detects_all_notices_in_documents(spark, medium_dir):
    keywords = {
        "apache": "Apache",
        "by-nc": "CC-BY-NC",
        "gnu general": "GPL",
        "mit license": "MIT",
    }
    keywords["rights reserved"] = "proprietary"
    expected = {
        row["doc_id"]: [
            family
            for keyword, family in keywords.items()
            if keyword in row["text"].lower()
        ]
        for row in read_table_rows(medium_dir, "documents")
    }
    rows = plans.scan_licenses(spark, medium_dir).collect()
    assert any(expected.values())
    assert {row.doc_id: row.families for row in rows} == expected
    assert all(row.license in (row.families or ["unknown"]) for row in rows)


def test_detects_every_template_embedded_in_prose(spark, many_partitions, scanner):
    notices = [
        (text, family) for family, templates in TEMPLATES.items() for text in templates
    ]
    texts = [
        f"{generate_text(text, 300)} {text} {generate_text(family, 30)}"
        for text, family in notices
    ]
    assert families(spark, scanner, texts) == [[family] for _, family in notices]


def test_detects_reworded_notices_without_false_positives(spark, scanner):
    actual = families(spark, scanner, [*REWORDED_NOTICES, *TEXTS_WITHOUT_NOTICES])
    assert actual == [[family] for family in REWORDED_NOTICES.values()] + [[]] * len(
        TEXTS_WITHOUT_NOTICES
    )


def test_findings_include_source_paragraph(spark, scanner):
    text = f"{generate_text(0, 30_000)}\nAll rights reserved.\r\nwrapped\nline\n\nLicensed under CC BY 4.0."
    ((first, second),) = evaluate_column(spark, scanner.scan("text"), [text])
    assert (first.paragraph_no, first.paragraph.strip()) == (1, "All rights reserved.")
    assert (second.paragraph_no, second.family, second.template_share) == (
        3,
        "CC-BY",
        1,
    )
    assert min(first.probability, second.probability) > 0.9


def test_handles_edge_case_texts_custom_templates_and_empty_corpus(spark, scanner):
    assert evaluate_column(spark, scanner.scan("text"), EDGE_CASE_TEXTS) == [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert families(spark, scanner, []) == []
    custom_scanner = LicenseScanner.fit(
        make_documents(spark, []), {"Quux": [TEXTS_WITHOUT_NOTICES[3]]}
    )
    assert families(
        spark, custom_scanner, [TEXTS_WITHOUT_NOTICES[3], "All rights reserved.", None]
    ) == [["Quux"], [], []]
