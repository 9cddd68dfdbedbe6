"""Test that license notices are detected at any position and near misses are not confirmed."""

import pytest

from reelrank.llm import queries
from reelrank.llm.license_templates import GRANTS, TEMPLATES, Template
from reelrank.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

# These notices are synthetic test data.
LICENSE_BY_STATEMENT = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
MISLEADING_STATEMENTS = [
    "This is not licensed under the MIT License.",
    "Licensed under the Apache License, Version 1.1",
    "Licensed under the Frobnicator License.",
    "She lost her driving license under the bridge.",
    GRANTS["MIT"].replace("hereby granted", "hereby not granted"),
]


def scan(spark, texts, *options):
    return sorted(
        scan_licenses(create_documents_df(spark, enumerate(texts)), *options).collect()
    )


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(1, 900)}\n{tmpl.text.upper()}\n{generate_text(2, 90)}"
        for tmpl in TEMPLATES
    ]
    for row, template in zip(scan(spark, texts), TEMPLATES, strict=True):
        (notice,) = row.notices
        assert (row.licenses, notice.missing, notice.added) == (
            [template.license],
            [],
            [],
        )
        assert row.text[notice.start : notice.end] == template.text.upper().rstrip(".")


@pytest.mark.parametrize("gap", [0, 7, 300])
def test_detects_all_notices_in_document(spark, gap):
    (row,) = scan(
        spark, [f" {generate_text(1, gap)} ".join(list(LICENSE_BY_STATEMENT) * 30)]
    )
    assert [notice.license for notice in row.notices if notice.confirmed] == list(
        LICENSE_BY_STATEMENT.values()
    ) * 30


def test_reports_missing_and_added_words(spark):
    (row,) = scan(spark, [GRANTS["MIT"].replace("any person", "any  human being")])
    (notice,) = row.notices
    assert notice.confirmed and (notice.missing, notice.added) == (
        ["person"],
        ["human", "being"],
    )


def test_misleading_statements_are_not_confirmed(spark):
    rows = scan(spark, MISLEADING_STATEMENTS)
    assert [row.licenses for row in rows] == [[]] * len(MISLEADING_STATEMENTS)
    assert rows[0].notices[0].added == rows[-1].notices[0].added == ["not"]


def test_custom_templates(spark):
    custom_templates = [Template("House", "for use within the lighthouse only")]
    (row,) = scan(
        spark, ["For use within the lighthouse only!"], custom_templates, "house"
    )
    assert row.licenses == ["House"]


def test_detects_licenses_in_sample_tables(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    rows = (
        queries.document_licenses(spark, sample_tables)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count() and any(row.licenses for row in rows)
    for row in rows:
        assert row.licenses == sorted(
            license_id
            for statement, license_id in LICENSE_BY_STATEMENT.items()
            if statement in row.text
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_notices(spark, rows):
    actual = scan_licenses(
        add_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert [(row.licenses, row.notices) for row in actual] == [([], [])] * len(rows)
    assert_conflicting_columns_preserved(actual)
