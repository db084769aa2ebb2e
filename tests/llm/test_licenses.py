"""Tests for licence detection, using synthetic text and notices partly reworded for the tests."""

import textwrap

import pytest

from roadstead.llm import queries
from roadstead.llm.license_templates import TEMPLATES
from roadstead.llm.licenses import MIN_SIMILARITY, LicenseScanner

LICENSE_TEXTS = {
    template.license: template.wording
    for template in TEMPLATES
    if template.form == "text"
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, MIN_SIMILARITY)


def test_matching_compression_dictionary_saves_most_bytes(scanner):
    words = tuple(LICENSE_TEXTS["ISC"].lower().replace(",", "").split())
    (best_savings, best_index), (runner_up_savings, _), *_ = scanner.ranking(words)
    assert TEMPLATES[best_index].license == "ISC"
    assert best_savings > 1.5 * runner_up_savings


@pytest.mark.parametrize(
    ("old", "new", "verdict", "difference"),
    [
        ("AUTHORS", "HARBOUR BOARD", "reworded", ("authors", "harbour board")),
        ("is hereby granted", "is not hereby granted", "altered", ("", "not")),
        ("and/or sell ", "", "reworded", ("and or sell", "")),
    ],
)
def test_reports_wording_differences(scanner, old, new, verdict, difference):
    (notice,) = scanner.scan(LICENSE_TEXTS["MIT"].replace(old, new))
    assert (notice.license, notice.verdict, notice.differences) == (
        "MIT",
        verdict,
        [difference],
    )


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Harbour License, Version 2.0.",
        "under the GNU General Public License, version 9",
        LICENSE_TEXTS["MIT"][:400],
        "The pilot holds a license and all rights of way.",
    ],
)
def test_near_misses_are_not_reported(scanner, text):
    assert scanner.scan(text) == []


def test_offsets_are_in_code_points(scanner):
    text = "🚢 Écluse — released under the MIT Licence. All rights reserved!"
    actual = [text[notice.start : notice.end] for notice in scanner.scan(text)]
    assert actual == ["under the MIT Licence", "All rights reserved"]


def test_finds_all_concatenated_notices(scanner):
    names = ["BSD-3-Clause", "MIT", "BSD-2-Clause", "ISC", "BSD-3-Clause"] * 6
    notices = scanner.scan("".join(LICENSE_TEXTS[name] for name in names))
    assert [(notice.license, notice.verdict) for notice in notices] == [
        (n, "exact") for n in names
    ]
