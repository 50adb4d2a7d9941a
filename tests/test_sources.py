"""Tests for parsing HTML pages, CSV files, workbooks and archives. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from random import Random

import pytest

from indexmill.functions.names import file_category, normalized_name
from indexmill.settings import INDEX_FILES, Field, FileLayout
from indexmill.sources.folders import list_folder, read_listed_files
from indexmill.sources.pages import extract_anchors
from indexmill.sources.tabular import validate_files, select_data_rows, read_records
from tests import brute_force
from tests.support import (
    HEADER,
    assert_rows,
    csv_bytes,
    write_test_files,
    workbook_bytes,
    zip_bytes,
)

TWO_STRING_LAYOUT = FileLayout([Field("a", "a"), Field("b", "b")])

FILE_NAME_CASES = {
    "Upload-ItemIndices_2023-Q4.xlsx": ("2023q4", "quarterly"),
    "prices202301_2022q2.csv": ("2022q2", "quarterly"),
    "itemindices202312v2.csv": ("202312", "monthly"),
    "itemindices202313.zip": ("2023", "yearly"),
    "itemindices2100.zip": ("2100", "yearly"),
    "itemindices2101.zip": ("itemindices2101", "unknown"),
    "1899q1-2020q1.csv": ("1899q12020q1", "quarterly"),
    "x1899q1y202005.csv": ("202005", "monthly"),
    "189901.csv": ("189901", "monthly"),
    "Read Mé.tar.gz": ("readmétar", "unknown"),
    ".hidden": ("hidden", "unknown"),
    "--.csv": ("", "unknown"),
}

ANCHOR_CASES = {
    "<A HREF = 'x'>one <B>two</B>\n</A >": [("x", "one two\n")],
    '<a title="href=no > yes" data-href=no href=/a?b=1&amp;c=2>&lt;&#65;&#x42;&eacute;</a>': [
        ("/a?b=1&c=2", "<ABé")
    ],
    '<a href="?a=1&copy=2" href="second">x</a>': [("?a=1&copy=2", "x")],
    '<a name="top"></a><a href="">e</a><a href>f</a>': [
        (None, ""),
        ("", "e"),
        ("", "f"),
    ],
    "<!-- <a href=1>x</a> --><style><a href=2></style><SCRIPT>'<a href=3>'</script><abbr>y</abbr>": [],
    '<img alt="<a href=no>"><a href=x>1 < 2<!-- hidden --></a>': [("x", "1 < 2")],
    "<a href=1>not closed<a href=2>z</a>": [("1", "not closed"), ("2", "z")],
    f"<!--{'x' * 500_000}--><a href=long>{'y ' * 250_000}</a>": [
        ("long", "y " * 250_000)
    ],
}


def parse_data_rows(spark, files, layout=TWO_STRING_LAYOUT):
    return select_data_rows(
        read_records(
            spark.createDataFrame(list(files.items()), "path string, content binary"),
            layout,
        )
    )


def test_file_names_normalize_to_period_and_category(spark):
    names_df = spark.createDataFrame(
        [(name,) for name in FILE_NAME_CASES], "name string"
    )
    names_df = names_df.withColumn("period", normalized_name("name"))
    assert_rows(
        names_df.select("*", file_category("period")),
        [(name, *expected) for name, expected in FILE_NAME_CASES.items()],
    )


def test_extracts_anchors_from_edge_case_html(spark):
    pages_df = spark.createDataFrame(
        [*enumerate(ANCHOR_CASES), (-1, None)], "url int, html string"
    )
    expected = [
        (url, position, *a)
        for url, anchors in enumerate(ANCHOR_CASES.values())
        for position, a in enumerate(anchors, start=1)
    ]
    assert_rows(extract_anchors(pages_df), expected)


def test_stripping_tags_does_not_create_anchors_or_entities(spark):
    html = 'x <<b>a href="/ghost">y</b> <a href="/&#105;tems?a&amp;b">Q&<b>not</b>es</a><a href=/other>&amp;</a>'
    pages_df = spark.createDataFrame([(1, html)], "url int, html string")
    assert_rows(
        extract_anchors(pages_df),
        [(1, 1, "/items?a&b", "Q&notes"), (1, 2, "/other", "&")],
    )
    assert_rows(
        extract_anchors(pages_df, ["/items"]).filter("href LIKE '/items%'"),
        [(1, 1, "/items?a&b", "Q&notes")],
    )


def test_anchors_match_standard_parser_on_random_pages(spark):
    rng = Random(1)
    attributes = [
        "href=/a/b",
        'HREF="it\'s > x"',
        "href='\"&amp;'",
        "hreflang=en",
        "x-href=1",
        "download",
        "id = 'a'",
    ]
    fragments = [
        "text",
        " ",
        "\n",
        "&gt;",
        "<br/>",
        "<i title='>'>é</i>",
        "<!-- <a> -->",
        "<script>a<b</script>",
        " < ",
    ]
    fragments += [
        '<<b>a href="/ghost">y</b>',
        "Q&<b>not</b>es",
        "&<!-- -->amp;",
        "&amp;<i>lt;</i>",
        "<<i>/a></i>",
    ]

    def make_anchor_html():
        prefix, inner_html = (
            "".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(2)
        )
        tag = rng.choice(" \n\t").join(
            [rng.choice("aA"), *rng.sample(attributes, rng.randrange(4))]
        )
        return f"{prefix}<{tag}>{inner_html}</a>"

    pages = [(url, "".join(make_anchor_html() for _ in range(5))) for url in range(300)]
    expected = [
        (url, *anchor) for url, html in pages for anchor in brute_force.anchors(html)
    ]
    assert_rows(
        extract_anchors(spark.createDataFrame(pages, "url int, html string")), expected
    )


def test_csv_round_trip_preserves_random_cells(spark):
    rng, files, expected = Random(2), {}, []
    for n in range(200):
        rows = [
            ["".join(rng.choices('ab ,"\n\r\\é\0', k=rng.randrange(5))) for _ in "ab"]
            for _ in range(5)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(["ab", *rows])
        files[f"{n}.csv"] = buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))
        expected += [
            (f"{n}.csv", row_number, a or None, b or None)
            for row_number, (a, b) in enumerate(rows, start=1)
        ]
    assert_rows(parse_data_rows(spark, files), expected)


def test_large_cells_and_files_are_not_truncated(spark):
    long_text = 'say "hi",\n' * 100_000
    content = csv_bytes(
        '"{}",x'.format(long_text.replace('"', '""')), *["1,2"] * 50_000, header="a,b"
    )
    result_df = parse_data_rows(spark, {"long.csv": content})
    assert_rows(
        result_df.groupBy("a", "b").count(), [(long_text, "x", 1), ("1", "2", 50_000)]
    )


def test_numeric_fields_are_parsed_strictly(spark):
    cases = {
        "+12": (12, 12.0),
        "-007": (-7, -7.0),
        "9" * 18: (10**18 - 1, 1e18),
        "9" * 19: (None, 1e19),
        "1.": (None, 1.0),
        "-.5E+1": (None, -5.0),
        "NaN": (None, float("nan")),
        "inf": (None, float("inf")),
        **dict.fromkeys(
            [" 1", "1 ", "1d", "1f", "0x1", "1_0", ".", "1e", '"1,5"', '"1\n"', "١"],
            (None, None),
        ),
    }
    layout = FileLayout(
        [Field("a", "whole", "bigint"), Field("a", "decimal", "double")]
    )
    result_df = parse_data_rows(
        spark, {"n.csv": csv_bytes(*cases, header="a")}, layout
    ).drop("source_file")
    assert_rows(
        result_df,
        [
            (row_number, *values)
            for row_number, values in enumerate(cases.values(), start=1)
        ],
    )


def test_workbook_cells_are_mapped_by_reference_and_read_as_text(spark):
    rows = [
        '<c r="A1" s="1"/>',
        '<c r="B2" t="s"><v>0</v></c><c r="AB2" t="inlineStr"><is><t>B</t></is></c>',
        '<c r="B3"><v>202301.0</v></c><c r="AB3"><v>1.5E-7</v></c>',
        '<c r="AB4" t="s"><v>1</v></c>',
        '<c><v>1</v></c><c t="str"><f>A5</f><v>007</v></c><c r="AB5" t="e"><v>#N/A</v></c>',
    ]
    shared_strings = '<si><t>A</t></si><si><r><t> rich,</t></r><r><t>\n"text"</t></r><rPh><t>hint</t></rPh></si>'
    workbook = workbook_bytes(
        "".join(f"<row>{row}</row>" for row in rows), shared_strings
    )
    expected = [
        (1, "202301", "0.00000015"),
        (2, None, ' rich,\n"text"'),
        (3, "007", None),
    ]
    assert_rows(
        parse_data_rows(spark, {"book.XLSX": workbook}).drop("source_file"), expected
    )


def test_validation_reports_problem_for_each_unusable_file(spark):
    cases = {
        "null.csv": (None, "unreadable"),
        "blank.csv": (b"\xef\xbb\xbf\r\n\n", "unreadable"),
        "latin.csv": (
            csv_bytes("202401,1,Tea,1") + b"202401,2,Caf\xe9,1",
            "unreadable",
        ),
        "text.xlsx": (csv_bytes(), "unreadable"),
        "no sheet.xlsx": (zip_bytes([("readme", "")]), "unreadable"),
        "no rows.xlsx": (workbook_bytes(""), "unreadable"),
        "semicolons.csv": (HEADER.replace(",", ";").encode(), "missing_columns"),
        "padded.csv": (f"{HEADER} ".encode(), "missing_columns"),
        "header only.csv": (HEADER.lower().encode(), None),
    }
    files_df = spark.createDataFrame(
        [(path, data) for path, (data, _) in cases.items()],
        "path string, content binary",
    )
    result_df = validate_files(files_df, INDEX_FILES).select("path", "problem")
    assert_rows(result_df, [(path, problem) for path, (_, problem) in cases.items()])


def test_missing_file_has_null_content_and_missing_folder_raises(spark, tmp_path):
    listing_df = spark.createDataFrame([("here.csv",), ("gone.csv",)], "path string")
    assert_rows(
        read_listed_files(listing_df, write_test_files(tmp_path, {"here.csv": b"x"})),
        [("here.csv", b"x"), ("gone.csv", None)],
    )
    with pytest.raises(FileNotFoundError):
        list_folder(spark, str(tmp_path / "absent"))
