"""Small input tables that are dense with collisions and dirt. All of it is made up for the tests."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan
from random import Random

from tests.support import HEADER, sheet_bytes, zip_bytes

_IDS = [
    "1",
    "01",
    "1 ",
    "",
    "2",
    "3",
    "4",
    "5",
    "é",
    "\U0001f34e",
    "Ａ",
    "999999",
    "999999",
    "12\n",
    None,
]
_DESCRIPTIONS = [
    "Tea",
    "TEA",
    " Tea",
    'Pie, 9"',
    "S\\M",
    "two\nlines",
    "Crème\u00a0",
    "\u001c",
    "\t\u00a0",
    "",
    None,
]
_MONTHS = [202111, 202112, 202201, 202202, 202203] * 4 + [
    100001,
    999912,
    202213,
    202200,
    20221,
    -202201,
    0,
    None,
]
_VALUES = [100.0, 100.0005, 100.0012, 101.5, 60000.123] * 3 + [
    1000.0,
    0.0,
    -1.0,
    nan,
    inf,
    -inf,
    None,
]
_TIMESTAMPS = [
    start + timedelta(minutes=minutes)
    for start in (
        datetime(2021, 3, 28, 1, 30),
        datetime(2021, 12, 31, 23, 59),
        datetime(2022, 6, 30, 23, 59),
    )
    for minutes in (0, 1, 2, 30, 75, 3000)
]
_PERIODS = [
    "2022",
    "2023",
    "202201",
    "202202",
    "2022-02",
    "202303",
    "2022q1",
    "2022_Q1",
    "2023q2",
    "1850",
    "-old",
]
_NAMES = [
    f"{prefix}{period}"
    for prefix in ("itemindices", "upload-itemindices")
    for period in _PERIODS
]
_NAMES += ["2022quotes", "itemindices2022v2", "ItemIndices_2022", "_x y"]


def generate_edge_case_tables(seed: int, feed_count: int = 8) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        **_generate_feed_tables(rng, feed_count),
        "index_rows": _generate_index_rows(rng),
        "stored_items": [
            (item_id, rng.choice(_DESCRIPTIONS))
            for item_id in ("1", "", "2", "3", "999999", "7", "8")
        ],
        "stored_indices": _generate_stored_indices(rng),
        "shop_prices": _generate_shop_prices(rng),
        "restored_items": _generate_rows_with_ids(rng, 30, _IDS[2:], _DESCRIPTIONS),
        "restored_indices": _generate_rows_with_ids(
            rng, 300, [date(2022, 1, 1), date(2022, 1, 15), None], _IDS, _VALUES
        ),
    }


def _generate_rows_with_ids(
    rng: Random, count: int, *column_choices: list
) -> list[tuple]:
    return [
        (row_id, *map(rng.choice, column_choices))
        for row_id in rng.sample(range(-50, 5000), count)
    ]


def generate_data_file(rng: Random, name: str) -> bytes:
    """Generate a CSV or XLSX file, based on the extension, with shuffled columns and malformed values."""
    cell_generators = {
        "INDEX_DATE": lambda: rng.choice(
            [*_MONTHS, "202201", "+202202", " 202201", 202203.0, "1" * 19]
        ),
        "ITEM_ID": lambda: rng.choice([*_IDS, 7, 7.0, 7.5, *range(100, 130)]),
        "ITEM_DESC": lambda: rng.choice(_DESCRIPTIONS),
        "ALL_GM_INDEX": lambda: rng.choice(
            [*_VALUES[:18], "..", "1d", "101,5", "NaN", "inf", "1e2", ".5", None]
        ),
    }
    columns = rng.sample(list(cell_generators), 4) + rng.sample(
        list(cell_generators), rng.choice([0, 0, 1])
    )
    header = [
        rng.choice([column, column, column.lower(), column.title()])
        for column in columns
    ]
    if rng.random() < 0.15:
        header[0] = rng.choice([f" {header[0]}", "OTHER", ""])
    elif rng.random() < 0.1:
        columns, header = [*HEADER.split(","), "ALL_GM_INDEX"], [
            "PERIOD",
            "code",
            "Label",
            "INDEX_VALUE",
            "WEIGHT",
        ]
    rows = [header]
    for _ in range(rng.choice([0, 3, 8, 8])):
        rows.append(
            [*(cell_generators[column]() for column in columns), "surplus"][
                : rng.choice([0, 2, 5, 5, 5, 6])
            ]
        )
    if rng.random() < 0.08:
        return rng.choice(
            [b"", b"\n\r\n", b"\xef\xbb\xbf", b"caf\xe9,\n", b"PK\x03\x04"]
        )
    if name.lower().endswith(".xlsx"):
        return sheet_bytes([[]] * rng.choice([0, 1]) + rows)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(rows)
    return (
        rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n"]) + buffer.getvalue()
    ).encode()


def _generate_file_name(rng: Random) -> str:
    stem = rng.choice(_NAMES)
    is_yearly = stem.endswith(("2022", "2023", "v2"))
    return stem + rng.choice(
        [".zip"] * (12 if is_yearly else 2) + [".csv", ".csv", ".xlsx", ".CSV"]
    )


def _generate_archive(rng: Random) -> bytes:
    names = [
        rng.choice(["", "a/", "b/"]) + _generate_file_name(rng)
        for _ in range(rng.choice([0, 2, 5, 9]))
    ]
    members = {
        name: generate_data_file(rng, name)
        for name in [*names, *rng.sample(["a/", "notes.txt", ".csv"], 1)]
    }
    content = zip_bytes(members.items())
    return (
        content
        if rng.random() < 0.85
        else rng.choice([b"", content[:-9], b"<html>Busy</html>"])
    )


def _generate_page(rng: Random, file_hrefs: list[str], page_hrefs: list[str]) -> str:
    link_templates = [
        '<a href="{}">{}</a>',
        "<A class='x' HREF='{}'><b>{}</b></A>",
        "<a data-href=no href={} >{}</a >",
    ]
    non_link_templates = [
        '<!-- <a href="{}">{}</a> -->',
        '<script>x = "<a href={}>{}</a>"</script>',
        '<a name="{}">{}</a>',
    ]
    links = [
        (href, "Download &amp; go")
        for href in rng.choices(file_hrefs, k=rng.choice([0, 8, 16, 16]))
    ]
    links += [
        (href, rng.choice(["Previous versions", "PREVIOUS&#32;VERSIONS", "Older"]))
        for href in page_hrefs
    ]
    links += [
        ("/guides/how-to.pdf", "Guide"),
        ("/guides/How_To.csv", "Guide"),
        ("", "Top"),
    ]
    rng.shuffle(links)
    anchors = [
        rng.choice(link_templates * 4 + non_link_templates).format(
            href.replace("&", "&amp;"), text
        )
        for href, text in links
    ]
    return "<p>1 < 2</p>".join(anchors)


def _generate_feed_tables(rng: Random, feed_count: int) -> dict[str, list[tuple]]:
    feeds = []
    pages = []
    files = []
    ledger = [(99, "stray.zip")]
    landed_files = {}
    for feed_id in range(feed_count):
        base_url = f"https://site{feed_id % 2}.example"
        folder = f"feeds/f{feed_id}"
        hrefs = sorted(
            {
                f"/get?a=1&b=/itemindices/f{feed_id}/v{n % 3}/{_generate_file_name(rng)}"
                for n in range(36)
            }
        )
        version_hrefs = [f"/f{feed_id}/itemindices/previous/{n}" for n in range(9)]
        feeds.append(
            (feed_id, base_url, f"{base_url}/f{0 if feed_id == 2 else feed_id}", folder)
        )
        if feed_id != 1:
            pages.append(
                (
                    f"{base_url}/f{feed_id}",
                    _generate_page(rng, hrefs, rng.choices(version_hrefs, k=6)),
                )
            )
        for href in version_hrefs[1:]:
            pages.append(
                (
                    base_url + href,
                    (
                        _generate_page(rng, hrefs, rng.sample(version_hrefs, 2))
                        if href[-1] != "1"
                        else None
                    ),
                )
            )
        for href in hrefs[2:]:
            content = (
                _generate_archive(rng)
                if href.endswith(".zip")
                else generate_data_file(rng, href)
            )
            files.append(
                (base_url + href, feed_id, 200, content)
                if rng.random() < 0.9
                else (base_url + href, feed_id, 503, None)
            )
        ledger += [
            (
                feed_id,
                rng.choice(
                    [_generate_file_name(rng)] * 3 + [None, "", "x.zip ", "Ü.zip"]
                ),
            )
            for _ in range(5)
        ]
        for name in [
            *(_generate_file_name(rng) for _ in range(12)),
            "_late.csv",
            ".hidden.csv",
            ".csv",
            "~lock.XLSX",
        ]:
            path = f"{folder}/{rng.choice(['', 'extracted_files/', 'by hand/'])}{name}"
            landed_files[path] = (
                path,
                rng.choice(_TIMESTAMPS),
                generate_data_file(rng, name) if rng.random() < 0.95 else None,
            )
    files.append(("https://site0.example/other/itemindices210012/", 0, 200, b""))
    files.append(("https://site0.example/.zip", 9, 200, b""))
    return {
        "feeds": feeds,
        "site_pages": pages,
        "site_files": files,
        "processed_zips": ledger,
        "landed_files": [
            *landed_files.values(),
            ("top.csv", _TIMESTAMPS[0], generate_data_file(rng, "top.csv")),
        ],
    }


def _generate_index_rows(rng: Random) -> list[tuple]:
    rows = []
    for row_id in rng.sample(range(-50, 5000), 1200):
        item_id = rng.choice(_IDS)
        description = rng.choice(_DESCRIPTIONS)
        if rng.random() < 0.1:
            item_id = f"r{rng.randrange(90)}"
            description = f"{rng.choice(['', ' '])}Kind {rng.randrange(90)}"
        source_metadata = (
            rng.randrange(3),
            f"file{rng.randrange(40)}.csv",
            rng.choice(_TIMESTAMPS),
        )
        rows.append(
            (
                row_id,
                *source_metadata,
                rng.choice(_MONTHS),
                item_id,
                description,
                rng.choice(_VALUES),
            )
        )
    return rows


def _generate_stored_indices(rng: Random) -> list[tuple]:
    rows = [(date(2022, 1, 15), "1", 55.0), (date(2013, 5, 20), "7", 1.0)]
    for item_id, year in product(
        ("1", "", "2", "3", "999999"), (2017, 2018, 2019, 2021, 2022)
    ):
        if rng.random() < 0.85:
            values = [*_VALUES, 50.0, 200.0, 1005.0, *[100.0 + n for n in range(20)]]
            rows += [
                (date(year, month, 1), item_id, rng.choice(values))
                for month in rng.sample(range(1, 13), 10)
            ]
    return rows


def _generate_shop_prices(rng: Random) -> list[tuple]:
    date_strings = [
        "2023-12-31",
        "2024-01-05",
        "2024-01-06",
        "2024-02-29",
        "2024-04-01",
    ] * 5 + ["0001-01-01", "9999-12-31"]
    date_strings += [
        "1582-10-10",
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        "2024-01-05 ",
        "2024-01-05\n",
        "05/01/2024",
    ]
    column_choices = (
        [1, 2, 2, 5, 7],
        ["A", "a", "B", "C", "D", "", None],
        [*date_strings, "", None],
        ["Tea", "tea", "", None],
        ["Drinks", "Drinks", "Drinks", "Food", "", None],
        [1.5, 1.5004, 2.25, 70000.01] * 4 + [0.0, -2.0, nan, inf, 1e39, -1e39, None],
        [1, 2, 30] * 5 + [0, -4, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, None],
    )
    rows = [
        (row_id, *map(rng.choice, column_choices))
        for row_id in rng.sample(range(5000), 500)
    ]
    return rows + rng.choices(rows, k=80)
