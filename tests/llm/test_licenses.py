import pytest

from bookmill.llm.license_templates import NOTICE_TEMPLATES, Template
from bookmill.llm.licenses import scan_licenses
from bookmill.llm.queries import license_labels
from tests.llm.support import assert_matches_sql, make_documents_df, generate_text
from tests.support import get_executed_plan

LICENSE_TEXT_BY_LABEL = {
    template.label: template.text for template in NOTICE_TEMPLATES if not template.exact
}
TEXTS = {
    "verbatim": f"{generate_text(1, 30)}\n * {LICENSE_TEXT_BY_LABEL['bsd'].upper()}",
    "edited": LICENSE_TEXT_BY_LABEL["mit"]
    .replace("any person", "any natural or legal person")
    .replace(" associated", ""),
    "fragment": LICENSE_TEXT_BY_LABEL["mit"][:70],
    "scattered": LICENSE_TEXT_BY_LABEL["bsd"].replace("forms,", generate_text(2, 40)),
    "lesser": LICENSE_TEXT_BY_LABEL["lgpl"],
    "back to back": f"{LICENSE_TEXT_BY_LABEL['isc']} {LICENSE_TEXT_BY_LABEL['isc']}",
    "after a stutter": "redistribution and use " * 40 + LICENSE_TEXT_BY_LABEL["bsd"],
    "names": "CC BY cc-by, the MIT\nLicense; gnu general public; mit licensed; émit license",
    "long": f"{generate_text(3, 40_000)} Apache License",
    "one word": "cc",
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [*enumerate(TEXTS.values()), (0, TEXTS["verbatim"]), (None, "mit license")]
    results = scan_licenses(make_documents_df(spark, rows)).collect()
    assert len(results) == len(TEXTS) + 1
    return {
        row.doc_id if row.doc_id is None else list(TEXTS)[row.doc_id]: row
        for row in results
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("verbatim", [("bsd", 30, 50)]),
        ("edited", [("mit", 0, 30)]),
        ("fragment", []),
        ("scattered", []),
        ("lesser", [("lgpl", 0, 29)]),
        ("back to back", [("isc", 0, 19), ("isc", 20, 39)]),
        ("after a stutter", [("bsd", 120, 140)]),
        ("names", [("cc-by", 0, 1), ("cc-by", 2, 3), ("mit", 5, 6)]),
        ("long", [("apache", 40_000, 40_001)]),
        ("one word", []),
        ("empty", []),
        ("null", []),
        (None, [("mit", 0, 1)]),
    ],
)
def test_detects_notices_at_expected_word_offsets(scanned, name, expected):
    assert [
        (notice.label, notice.first_word, notice.last_word)
        for notice in scanned[name].notices
    ] == expected


def test_scores_and_word_counts(scanned):
    assert scanned["verbatim"].notices[0].score == 1
    assert scanned["edited"].notices[0].score == 28 / 31
    assert [
        scanned[name].n_words for name in ("long", "one word", "empty", "null")
    ] == [40_002, 1, 0, 0]


def test_empty_inputs(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Template("none", "...")])


def test_license_names_match_reference_sql_in_single_scan_without_python_udfs(
    spark, sample_dir
):
    labels = license_labels(spark, sample_dir)
    assert_matches_sql(labels, sample_dir, "license_names")
    plan = get_executed_plan(labels)
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Arrow" not in plan
