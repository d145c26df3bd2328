"""Licence detection tests. Files and copyright holders are fictional; only `license_texts` contains real licences."""

import math
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from flagfall.llm.license_templates import TEMPLATES
from flagfall.llm.licenses import UNRECOGNISED, scan_licenses
from tests.builders import make_df, sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
)

FULL_TEXTS = dict(reversed(TEMPLATES))


def make_files_df(spark, rows):
    return make_df(spark, rows, "path string, text string")


def read_license_text(spdx: str) -> str:
    return (Path(__file__).parent / "license_texts" / f"{spdx}.txt").read_text()


def make_source_with_header(spdx: str) -> str:
    notice = textwrap.indent(
        textwrap.fill(" ".join(FULL_TEXTS[spdx].split()), 76), " * "
    )
    return f"/* Copyright 2020 Ada Example. All rights reserved.\n *\n{notice}\n */\nint main() {{ return 0; }}"


def test_detects_headers_and_notices_anywhere_in_text(spark):
    expected = {make_source_with_header(spdx): spdx for spdx in FULL_TEXTS} | {
        f"{generate_prose(1, 30_000)}\nThis project is released under the MIT license.\n{generate_prose(2)}": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "She studied at MIT and lost her driving license there.": None,
        "Ohne Zucker? Mit.": None,
        "MIT License": "MIT",
        "The Apache helicopter flew under the bridge.": None,
        **dict.fromkeys([*EDGE_CASE_TEXTS, generate_prose(3)]),
    }
    scanned = scan_licenses(
        make_files_df(spark, [(f"{n:03d}", text) for n, text in enumerate(expected)])
    )
    assert [spdx for _, spdx in collect_rows(scanned, "path", "own_license")] == list(
        expected.values()
    )
    assert not uses_python_udf(scanned)


def test_license_in_full_copying_file_is_detected_and_inherited(spark):
    scanned = scan_licenses(
        make_files_df(
            spark, [("COPYING", read_license_text("GPL-2.0")), ("src/a.c", "int x;")]
        )
    )
    expected = [("COPYING", "GPL-2.0", 1), ("src/a.c", "GPL-2.0", None)]
    assert collect_rows(scanned, "path", "license", "similarity") == expected


def test_detects_every_template_mid_sentence(spark):
    prefix, suffix = (
        " ".join(re.findall(r"\w+", generate_prose(seed, 40))) for seed in (1, 2)
    )
    sentences = [
        f"{prefix} {' '.join(text.split()).rstrip('.')} {suffix}"
        for _, text in TEMPLATES
    ]
    texts = [*sentences, *(textwrap.fill(sentence, 50) for sentence in sentences)]
    scanned = scan_licenses(
        make_files_df(spark, [(f"{n:03d}", text) for n, text in enumerate(texts)])
    )
    _, detected, similarities = zip(
        *collect_rows(scanned, "path", "own_license", "similarity")
    )
    assert list(detected) == [spdx for spdx, _ in TEMPLATES] * 2
    assert set(similarities[: len(sentences)]) == {1}


def test_multiple_licenses_are_listed_and_inherited_without_matching_similar_licenses(
    spark,
):
    grant = "This work is licensed under the GNU General Public License, version 3."
    dual_licenses = ["GPL-3.0", "MIT"]
    tree = [
        (
            "dual/LICENSE",
            f"All rights reserved.\n{FULL_TEXTS['MIT']}\n{grant}",
            dual_licenses,
            dual_licenses,
        ),
        ("dual/a.c", "int x;", [], dual_licenses),
        (
            "dual/b.c",
            "Licensed under the ISC License or released under CC0 1.0",
            *[["CC0-1.0", "ISC"]] * 2,
        ),
        ("gnu/COPYING", read_license_text("GPL-2.0"), ["GPL-2.0"], ["GPL-2.0"]),
        ("closed/LICENSE", "Ask our lawyers.", [UNRECOGNISED], [UNRECOGNISED]),
        ("top.c", None, [], []),
        *(
            (f"{spdx}.c", make_source_with_header(spdx), [spdx], [spdx])
            for spdx in FULL_TEXTS
        ),
    ]
    scanned = scan_licenses(make_files_df(spark, [row[:2] for row in tree])).collect()
    assert {row.path: (row.own_licenses, row.licenses) for row in scanned} == {
        row[0]: row[2:] for row in tree
    }


def test_similarity_matches_reference_cosine_similarity(spark):
    templates = [
        ("A", "red green green blue"),
        ("B", "red black"),
        ("B", "black white"),
    ]
    texts = [
        "green blue blue",
        "red red black",
        "white black pink",
        "blue black",
        "red",
    ]

    def compute_tfidf(text):
        licenses_by_term = {
            term: {spdx for spdx, template in templates if term in template}
            for term in text.split()
        }
        counts = Counter(re.findall(r"\w+", text))
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log(3 / (1 + len(licenses_by_term[term]))))
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def expected_similarity(text):
        products = (
            [
                x * compute_tfidf(template)[t]
                for t, x in compute_tfidf(text).items()
                if t in template
            ]
            for _, template in templates
        )
        cosine = max(
            sum(term_products) * (len(term_products) > 1) for term_products in products
        )
        return pytest.approx(cosine, abs=1e-6) if cosine >= 0.6 else None

    scanned = scan_licenses(
        make_files_df(spark, zip(texts, texts)), templates, min_similarity=0.6
    )
    assert dict(collect_rows(scanned, "path", "similarity")) == {
        text: expected_similarity(text) for text in texts
    }


def test_files_inherit_from_nearest_license_file(spark, nothing_is_small):
    tree = [
        (
            "app/LICENSE",
            "MIT License\n\nCopyright (c) 2020 Ada Example\n\n" + FULL_TEXTS["MIT"],
            "MIT",
            "app/LICENSE",
        ),
        *[("app/src/deep/main.c", "int x;", "MIT", "app/")] * 2,
        ("app/src/license.py", None, "MIT", "app/"),
        (
            "app/src/own.c",
            make_source_with_header("MPL-2.0"),
            "MPL-2.0",
            "app/src/own.c",
        ),
        ("app/vendor/COPYING", FULL_TEXTS["GPL-2.0"], "GPL-2.0", "app/vendor/COPYING"),
        ("app/vendor/LICENSE-isc", FULL_TEXTS["ISC"], "ISC", "app/vendor/LICENSE-isc"),
        ("app/vendor/lib/a.c", "", "GPL-2.0 AND ISC", "app/vendor/"),
        ("app/vendored/b.c", "", "MIT", "app/"),
        (
            "app/closed/Licence.txt",
            "Ask our lawyers.",
            UNRECOGNISED,
            "app/closed/Licence.txt",
        ),
        ("app/closed/c.c", "", UNRECOGNISED, "app/closed/"),
        ("application/d.c", "", None, None),
        ("top.c", "", None, None),
        (None, "", None, None),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(make_files_df(spark, [row[:2] for row in tree]))
    )
    expected = sort_rows(
        (path, spdx, license_path, "theirs") for path, _, spdx, license_path in tree
    )
    assert (
        collect_rows(scanned, "path", "license", "license_path", "weight") == expected
    )


def test_root_license_applies_to_all_paths_and_empty_input_returns_no_rows(spark):
    scanned = scan_licenses(
        make_files_df(
            spark, [("LICENSE", FULL_TEXTS["ISC"]), ("a/b", ""), ("c", ""), (None, "")]
        )
    )
    assert collect_rows(scanned, "path", "license") == [
        ("LICENSE", "ISC"),
        ("a/b", "ISC"),
        ("c", "ISC"),
        (None, None),
    ]
    assert scan_licenses(make_files_df(spark, [])).collect() == []
