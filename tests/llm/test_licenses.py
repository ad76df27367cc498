"""Tests for license detection and resolution. All projects and copyright holders are fictional."""

import random
import textwrap

import pytest
from pyspark.sql.functions import col

from tailrace.llm.license_templates import ALL_RIGHTS_RESERVED, build_standard_templates
from tailrace.llm.licenses import LicenseMatcher, detect_licenses, resolve_licenses
from tailrace.llm.queries import read_table
from tests.compare import bag
from tests.llm.corpus import LONG_TEXT, ids, prose, table

MATCHER = LicenseMatcher()
FULL_LICENSE_TEXTS = dict(
    sorted(build_standard_templates(), key=lambda template: len(template[1]))
)
MIT = "Released under the MIT License."
GPL = "SPDX-License-Identifier: GPL-3.0"


def files(spark, rows):
    rows = [(i, *row) for i, row in enumerate(rows)]
    return table(spark, rows, "doc_id bigint, path string, text string")


@pytest.mark.parametrize(
    "name",
    [
        "MIT",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "LGPL-3.0",
        "MPL-2.0",
    ],
)
@pytest.mark.parametrize("mark", ["# ", " * ", ""])
def test_detects_rewrapped_license_headers(name, mark):
    notice_lines = textwrap.wrap(" ".join(FULL_LICENSE_TEXTS[name].split()), 55)
    header = "\n".join(
        mark + line for line in ["Copyright 2024 Example Works", "", *notice_lines]
    )
    assert MATCHER.match(f"{header}\n\n{prose(2_000, 0)}")[0] == name


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This project is licensed under the MIT licence.", "MIT"),
        ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        (f"All rights reserved.\n{MIT}", "MIT"),
        ("Copyright (c) 2021 Example Works. All Rights Reserved.", ALL_RIGHTS_RESERVED),
        (f"{LONG_TEXT}\nLicensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("She lost her driving licence under the bridge near MIT.", None),
        ("License", None),
        ("Released under the Acme License.", None),
    ],
    ids=lambda value: str(value)[-30:],
)
def test_matches_notices_and_ignores_incidental_mentions(text, expected):
    assert MATCHER.match(text)[0] == expected


def test_score_is_max_cosine_similarity_across_templates():
    line = (
        "source files are licensed to you under the apache license version 2.0 or later"
    )
    vector = MATCHER.vector(line)
    similarities = [
        sum(
            weight * vector.get(term, 0)
            for term, weight in MATCHER.vector(text).items()
        )
        for _, text in build_standard_templates()
    ]
    assert MATCHER.match(line)[1] == pytest.approx(max(similarities))


def test_uses_custom_templates_and_breaks_ties_by_name(spark):
    matcher = LicenseMatcher([("Z-1", "House licence"), ("A-1", "House licence")])
    resolved_df = resolve_licenses(
        files(spark, [("a", "house LICENSE"), ("b", MIT)]), matcher
    )
    assert bag(resolved_df, "path", "license") == {("a", "A-1"): 1, ("b", None): 1}


def test_detects_notices_in_sample_corpus(spark, corpus_dir):
    license_by_notice = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    rows = detect_licenses(read_table(spark, corpus_dir, "documents")).collect()
    assert {row.declared_license for row in rows} == {None, *license_by_notice.values()}
    for row in rows:
        licenses_in_text = [
            name for notice, name in license_by_notice.items() if notice in row.text
        ]
        assert row.declared_license in (licenses_in_text or [None])


def test_inherits_from_nearest_license_file(spark):
    cases = [
        ("p/LICENSE.md", MIT, "MIT", None),
        ("p/a/b/deep.py", "", "MIT", "/p/"),
        ("/p//./a/odd.py", None, "MIT", "/p/"),
        ("p/own.py", GPL, "GPL-3.0", None),
        ("p/a/license.py", "", "MIT", "/p/"),
        ("p/vendor/COPYING", GPL, "GPL-3.0", None),
        ("p/vendor/LICENSE-MIT", MIT, "MIT", None),
        ("p/vendor/x/lib.c", "", "GPL-3.0 AND MIT", "/p/vendor/"),
        ("p/vendor/x/lib.c", "", "GPL-3.0 AND MIT", "/p/vendor/"),
        ("p/private/Licence", "Ask us first.", "NOASSERTION", None),
        ("p/private/plan.txt", "", "NOASSERTION", "/p/private/"),
        ("pp/neighbour.py", "", None, None),
        (None, MIT, "MIT", None),
        ("", "", None, None),
    ]
    resolved_df = resolve_licenses(files(spark, [case[:2] for case in cases])).orderBy(
        "doc_id"
    )
    assert [(r.license, r.inherited_from) for r in resolved_df.collect()] == [
        c[2:] for c in cases
    ]


def test_inheritance_matches_brute_force_on_random_directory_tree(spark):
    rng = random.Random(0)
    folders = [tuple(rng.choices("abc", k=rng.randrange(9))) for _ in range(5_000)]
    license_by_folder = {
        folder: rng.choice(["MIT", "GPL-3.0"]) for folder in [(), *folders[:60]]
    }
    rows = [("/".join([*folder, "file"]), "") for folder in folders]
    rows += [
        ("/".join([*folder, "LICENSE"]), FULL_LICENSE_TEXTS[n])
        for folder, n in license_by_folder.items()
    ]
    resolved_rows = (
        resolve_licenses(files(spark, [*rows, (None, "")])).orderBy("doc_id").collect()
    )
    for folder, row in zip(folders, resolved_rows):
        nearest_ancestor = next(
            folder[:n] for n in range(9, -1, -1) if folder[:n] in license_by_folder
        )
        assert row.license == license_by_folder[nearest_ancestor]
    assert len(resolved_rows) == len(rows) + 1 and resolved_rows[-1].license is None


def test_handles_edge_case_rows_and_empty_table(spark, odd_docs):
    resolved_df = resolve_licenses(odd_docs.withColumn("path", col("source")))
    assert ids(resolved_df) == ids(odd_docs) and set(bag(resolved_df, "license")) == {
        (None,)
    }
    assert resolve_licenses(files(spark, [])).collect() == []
