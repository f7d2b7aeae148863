"""Test license detection on synthetic repositories."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import PurePosixPath

import pytest
from pyspark.sql import DataFrameWriter

from cartferry.llm.license_texts import (
    GNU_HEADER,
    NOTICES,
    PROPRIETARY,
    SPDX_TAG,
    TEMPLATES,
)
from cartferry.llm.licenses import KEYWORD_PATTERN, UNRECOGNISED, scan_licenses
from tests.llm.support import make_prose
from tests.support import get_physical_plan, collect_sorted_rows

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"


def make_license_header(spdx: str) -> str:
    """Return source code with a header comment holding a dummy copyright and the license notice."""
    notice = textwrap.fill(" ".join(NOTICES[spdx].split()), 70)
    comment = f"Copyright 2020 Example Ltd.\nAll rights reserved.\n\n{notice}"
    return textwrap.indent(comment, "# ", lambda _: True) + "\n\nimport os\n"


def test_files_inherit_nearest_license_file_in_same_repo(table, as_if_large):
    expected_by_file = {
        ("a", "LICENSE", NOTICES["MIT"]): ("MIT", "license_file", "LICENSE"),
        ("a", "src/deep/x.py", "pass"): ("MIT", "inherited", "LICENSE"),
        ("a", "src/own.py", make_license_header("Apache-2.0")): (
            "Apache-2.0",
            "header",
            "src/own.py",
        ),
        ("a", "lib/COPYING.md", NOTICES["GPL-2.0"]): (
            "GPL-2.0",
            "license_file",
            "lib/COPYING.md",
        ),
        ("a", "./lib//sub/y.c", None): ("GPL-2.0", "inherited", "lib/COPYING.md"),
        ("a", "lib2/license.py", "check the license plate"): (
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("a", "odd/Licence.md", "Ask us first."): (
            UNRECOGNISED,
            "license_file",
            "odd/Licence.md",
        ),
        ("a", "odd/z.c", ""): (UNRECOGNISED, "inherited", "odd/Licence.md"),
        ("a", None, "no path"): ("MIT", "inherited", "LICENSE"),
        ("b", "src/x.py", "pass"): (None, "none", None),
        ("b", "t", f"{make_prose(1, 50_000)}\nAll rights reserved."): (
            PROPRIETARY,
            "header",
            "t",
        ),
        (None, "LICENSE-B", NOTICES["ISC"]): ("ISC", "license_file", "LICENSE-B"),
        (None, "LICENSE-A", NOTICES["ISC"]): ("ISC", "license_file", "LICENSE-A"),
        (None, None, None): ("ISC", "inherited", "LICENSE-A"),
    }
    rows = [(doc_id, *file) for doc_id, file in enumerate(expected_by_file)]
    scanned_df = scan_licenses(
        table(FILES_SCHEMA, [*[(None, "b", "twice", "")] * 2, *rows])
    )
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "license", "origin", "license_path"
    )
    assert [row[1:] for row in actual] == [
        *[(None, "none", None)] * 2,
        *expected_by_file.values(),
    ]


def test_detects_all_notices_and_one_line_declarations(table):
    cases = [*((spdx, make_license_header(spdx)) for spdx in NOTICES), *TEMPLATES]
    cases += [
        ("MIT", "// This project is licenced under the MIT licence."),
        (
            "Apache-2.0",
            "x = 1\n/* Licensed under the Apache License, Version 2.0 */\ny = 2",
        ),
    ]
    rows = [(doc_id, "r", "f", text) for doc_id, (_, text) in enumerate(cases)]
    actual = collect_sorted_rows(
        scan_licenses(table(FILES_SCHEMA, rows)), "doc_id", "license"
    )
    assert [spdx for _, spdx in actual] == [spdx for spdx, _ in cases]
    assert all(re.search(KEYWORD_PATTERN, text) for _, text in TEMPLATES)


def test_similarity_is_tf_idf_cosine(table):
    templates = [("A", "red license"), ("B", "blue license")]
    (row,) = scan_licenses(
        table(FILES_SCHEMA, [(1, "r", "f", "red red license")]), templates
    ).collect()
    rare_idf = 1 + math.log(3 / 2)
    # The terms are "red", "license", "red license" and "red red".
    passage_vec = [(1 + math.log(2)) * rare_idf, 1, rare_idf, 1]
    template_vec = [rare_idf, 1, rare_idf, 0]
    dot_product = sum(a * b for a, b in zip(passage_vec, template_vec, strict=True))
    cosine = dot_product / math.hypot(*passage_vec) / math.hypot(*template_vec)
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_applies_notice_precedence_and_marks_near_matches_unrecognised(
    table, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    copyright_notice = "// Copyright 2020 Example Ltd.\n// All rights reserved.\n"
    bsd_reference = f"{copyright_notice}// Use of this code is governed by a BSD-style license, found above."
    apache_notice = f"Apache License, Version 2.0\n{NOTICES['Apache-2.0']}"
    expected_by_file = {
        (
            "bsd",
            "LICENSE",
            f"{copyright_notice}\n{NOTICES['BSD-3-Clause']}",
        ): "BSD-3-Clause",
        ("bsd", "a.go", bsd_reference): "BSD-3-Clause",
        ("bsd", "b.go", copyright_notice): "BSD-3-Clause",
        ("bsd", "c.go", f"{copyright_notice}// GPLv2"): "GPL-2.0",
        ("closed", "LICENSE", copyright_notice): PROPRIETARY,
        (
            "r",
            "f",
            re.sub("(Unless|You may obtain)", r"\n\n\1", apache_notice),
        ): "Apache-2.0",
        ("r", "f", bsd_reference): UNRECOGNISED,
        ("r", "f", f"<!-- {SPDX_TAG} CC-BY-NC-ND-4.0 -->"): "CC-BY-NC-ND-4.0",
        ("r", "f", f"{SPDX_TAG} CC-BY-NC-2.5"): UNRECOGNISED,
        ("r", "f", f"# {SPDX_TAG} LGPL-2.0-or-later\n\n{NOTICES['MIT']}"): "LGPL-2.0",
        ("r", "f", f"/* {SPDX_TAG} MIT OR Apache-2.0 */"): "MIT OR Apache-2.0",
        ("r", "f", f"{SPDX_TAG} (GPL-2.0+ WITH x-note or MIT) AND MIT-0"): (
            f"(GPL-2.0 OR MIT) AND {UNRECOGNISED}"
        ),
        ("r", "f", GNU_HEADER.format("General", "4")): UNRECOGNISED,
        ("r", "f", GNU_HEADER.format("Affero General", "2")): UNRECOGNISED,
        ("r", "f", "Licensed under the GNU General Public License"): UNRECOGNISED,
        ("r", "f", f"{NOTICES['MIT'].strip()} For non-commercial use."): UNRECOGNISED,
    }
    scanned_df = scan_licenses(
        table(
            FILES_SCHEMA,
            [(doc_id, *file) for doc_id, file in enumerate(expected_by_file)],
        )
    )
    assert [
        spdx for _, spdx in collect_sorted_rows(scanned_df, "doc_id", "license")
    ] == list(expected_by_file.values())
    assert plans and not re.search("Python|Arrow|Pandas|RDD", " ".join(plans))


def reference_scan(files: list[tuple], templates: list[tuple]) -> list[tuple]:
    """Return the expected ``(doc_id, license, similarity)`` for each single-line file."""

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text: str) -> dict:
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = sum(term in count_terms(template) for _, template in templates)
            idf = 1 + math.log((1 + len(templates)) / (1 + doc_freq)) if doc_freq else 1
            weights[term] = (1 + math.log(count)) * idf
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def detect_license(path: str, text: str) -> tuple | None:
        vector = vectorize(text)
        scores = [
            (sum(vector.get(t, 0) * w for t, w in vectorize(x).items()), n)
            for n, x in templates
        ]
        (second_score, _), (best_score, name) = sorted(scores)[-2:]
        if best_score >= 0.7 and "license" in text:
            return (
                name if best_score - second_score >= 0.01 else UNRECOGNISED
            ), pytest.approx(best_score, abs=1e-6)
        return (UNRECOGNISED, None) if path.endswith("LICENSE") else None

    license_by_path = {path: detect_license(path, text) for _, _, path, text in files}
    results = []
    for doc_id, _, path, _ in files:
        search_paths = [
            path,
            *(str(parent / "LICENSE") for parent in PurePosixPath(path).parents),
        ]
        results.append(
            (
                doc_id,
                *next(
                    filter(None, map(license_by_path.get, search_paths)), (None, None)
                ),
            )
        )
    return results


def test_scan_matches_reference_on_random_tree_with_tied_licenses(table):
    rng = random.Random(0)
    templates = [
        (name, f"{make_prose(n, 8).lower()[:-1]} license")
        for n, name in enumerate("ABC")
    ]
    templates.append(("twin of C", templates[-1][1]))
    texts = {"top": "nothing"}
    for i in range(150):
        dirs = rng.choices("abc", k=rng.randint(1, 4))
        words = [
            word for word in rng.choice(templates)[1].split() if rng.random() < 0.7
        ]
        texts["/".join([*dirs, str(i) if i % 9 else "LICENSE"])] = " ".join(words)
    files = [(doc_id, "r", *file) for doc_id, file in enumerate(texts.items())]
    scanned_df = scan_licenses(table(FILES_SCHEMA, files), templates)
    actual = collect_sorted_rows(scanned_df, "doc_id", "license", "similarity")
    assert actual == reference_scan(files, templates)
    assert {row[1] for row in actual} == {"A", "B", UNRECOGNISED, None}


def test_empty_input_returns_no_rows(table):
    assert scan_licenses(table(FILES_SCHEMA, [])).collect() == []
