import random
import textwrap
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from flowline.llm.license_templates import TEMPLATES, Template
from flowline.llm.licenses import normalised_words, scan_licenses
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
    words,
)


def dice(left, right):
    a, b = (set(pairwise(normalised_words(text))) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_every_template_when_rewrapped_inside_other_text(spark):
    def format_as_comment(template):
        return textwrap.indent(
            textwrap.fill(" ".join(template.text.split()).upper(), 45), "# "
        )

    rows = [
        (n, f"{prose(50, n)}\n{format_as_comment(t)}\n{prose(9, n)}")
        for n, t in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        template, [match] = TEMPLATES[row.doc_id], row.license_matches
        assert (row.licenses, row.usage, match.dice) == (
            [template.license],
            template.usage,
            1.0,
        )
        passage = row.text[match.start : match.end]
        assert format_as_comment(template).startswith(passage)
        assert normalised_words(passage) == normalised_words(template.text)


def test_tolerates_rewording_and_reports_most_restrictive_usage(spark):
    cases = {
        "Hi. This project is distributed under the terms of the MIT licence. Bye.": [
            "MIT"
        ],
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "All rights reserved.\n" * 3: ["All-Rights-Reserved"] * 3,
        "She studied at MIT and lost her driving license. All rights matter.": [],
    }
    rows = sorted(scan_licenses(documents(spark, enumerate(cases))).collect())
    assert {
        row.text: [match.license for match in row.license_matches] for row in rows
    } == cases
    assert [row.usage for row in rows] == [
        "permissive",
        "non-commercial",
        "proprietary",
        None,
    ]


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(4)
    template_words = words(24, "template")
    template = Template("Test", "permissive", " ".join(template_words))

    def generate_noisy_text(n):
        noisy_words = [
            word if rng.random() > 0.07 else rng.choice(["", "x y"])
            for word in template_words
        ]
        return "".join(
            word + rng.choice("   \n")
            for word in words(5, n) + noisy_words + words(5, -n)
        )

    docs = documents(spark, [(n, generate_noisy_text(n)) for n in range(1, 200)])
    rows = scan_licenses(docs, [template]).collect()
    for row in rows:
        lines = row.text.split("\n")
        spans = (
            " ".join(lines[a:b]) for a, b in combinations(range(len(lines) + 1), 2)
        )
        assert bool(row.licenses) == any(
            dice(span, template.text) >= 0.8 for span in spans
        )
        for match in row.license_matches:
            passage = row.text[match.start : match.end]
            assert match.dice == pytest.approx(dice(passage, template.text))
    assert 50 < sum(bool(row.licenses) for row in rows) < 190


def test_edge_case_rows_and_empty_input_have_no_licenses(spark):
    docs = documents(spark, generate_edge_case_rows()).withColumn(
        "usage", lit("replaced")
    )
    rows = scan_licenses(docs).collect()
    assert [(r.licenses, r.usage, r.license_matches) for r in rows] == [
        ([], None, [])
    ] * 11
    assert_conflicting_columns_preserved(rows)
    assert scan_licenses(documents(spark, [])).count() == 0
