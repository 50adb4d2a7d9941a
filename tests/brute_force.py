"""Row-by-row reference implementations of the page and file jobs, in plain Python."""

from __future__ import annotations

import csv
import hashlib
import io
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import cached_property
from html.parser import HTMLParser
from types import SimpleNamespace
from xml.etree import ElementTree

import numpy as np

from tests.support import HEADER, read_rows

HEADERS = HEADER.split(",")
OLDER_HEADERS = ["PERIOD", "CODE", "LABEL", "INDEX_VALUE", "WEIGHT"]


def group_rows(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def path_basename(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def suffix(path: str) -> str:
    stem, dot, extension = path_basename(path).rpartition(".")
    return (dot + extension).lower() if stem else ""


def period(path: str) -> str:
    name = path_basename(path)
    normalized_stem = re.sub(
        r"[\W_]", "", name[: len(name) - len(suffix(name))]
    ).lower()
    candidates = [
        re.findall(pattern, normalized_stem)[:1]
        for pattern in (r"\d{4}q[1-4]", r"\d{4}(?:0[1-9]|1[012])")
    ]
    candidates.append(re.findall(r"itemindices(\d{4})", normalized_stem)[:1])
    return next(
        (match for match in sum(candidates, []) if "1900" <= match[:4] <= "2100"),
        normalized_stem,
    )


def kind_of_file(name: str) -> str:
    patterns = {
        "yearly": r"\d{4}",
        "quarterly": r"\d{4}.*q.*",
        "monthly": r"\d{6}",
        "unknown": ".*",
    }
    return next(
        kind for kind, pattern in patterns.items() if re.fullmatch(pattern, name)
    )


def kind_of_member(name: str) -> str:
    patterns = {"quarterly": ".*q.*", "monthly": r"\d{6}", "other": ".*"}
    return next(
        kind for kind, pattern in patterns.items() if re.fullmatch(pattern, name)
    )


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.anchors, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            hrefs = [value or "" for name, value in attrs if name == "href"]
            self.anchors.append(
                [len(self.anchors) + 1, hrefs[0] if hrefs else None, ""]
            )
            self.inside = True

    def handle_endtag(self, tag):
        self.inside &= tag != "a"

    def handle_data(self, data):
        is_script_or_style = self.cdata_elem is not None
        if self.inside and not is_script_or_style:
            self.anchors[-1][2] += data


def anchors(html: str | None) -> list[list]:
    """Return the 1-based position, href and text of each anchor."""
    parser = _AnchorParser()
    parser.feed(html or "")
    parser.close()
    return parser.anchors


def read_archive_members(content: bytes | None) -> list[tuple[str, bytes]] | None:
    """Return the path and content of each file in a ZIP archive, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (entry.filename, archive.read(entry))
            for entry in archive.infolist()
            if not entry.is_dir()
        ]
    except Exception:
        return None


def _read_sheet_records(content: bytes) -> list[list[str]]:
    parts = {
        name: ElementTree.fromstring(data)
        for name, data in read_archive_members(content)
        if name.startswith("xl/")
    }
    (sheet_id,) = [
        v
        for k, v in parts["xl/workbook.xml"].find(".//{*}sheet").items()
        if k.endswith("}id")
    ]
    target = (
        parts["xl/_rels/workbook.xml.rels"].find(f"*[@Id='{sheet_id}']").get("Target")
    )
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    records = []
    for row in parts["xl/" + target.removeprefix("/xl/")].iterfind(".//{*}row"):
        record = [""] * 26
        for cell in row:
            text = "".join(cell.itertext())
            if cell.get("t") == "s":
                text = shared_strings[int(text)]
            elif text and cell.get("t", "n") == "n" and float(text).is_integer():
                text = str(int(float(text)))
            record[ord(cell.get("r")[0]) - ord("A")] = text
        records += [record] * any(record)
    return records


def read_file_records(path: str, content: bytes | None) -> list[list[str]]:
    """Return a file's records, including the header, or an empty list if it is unreadable."""
    try:
        if suffix(path) == ".xlsx":
            return _read_sheet_records(content)
        return [
            record
            for record in csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
            if record
        ]
    except Exception:
        return []


def find_missing_headers(
    header: list[str], required_headers: list[str] = HEADERS
) -> list[str]:
    return [
        name for name in required_headers if name.lower() not in map(str.lower, header)
    ]


def parse_file_rows(
    path: str, content: bytes | None, required_headers: list[str] = HEADERS
) -> list[tuple] | None:
    """Return each data row's number and typed values, or None if the file is unreadable or lacks required headers."""
    records = read_file_records(path, content)
    if not records or find_missing_headers(records[0], required_headers):
        return None
    rows = []
    for row_no, record in enumerate(records[1:], start=1):
        cells = dict(zip(map(str.lower, records[0]), record + [""] * len(records[0])))
        month, item_id, description, *numbers = [
            cells[name.lower()] for name in required_headers
        ]
        month = int(month) if re.fullmatch(r"[+-]?[0-9]{1,18}", month) else None
        is_number = re.compile(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|inf"
        ).fullmatch
        numbers = [float(number) if is_number(number) else None for number in numbers]
        rows.append((row_no, month, item_id or None, description or None, *numbers))
    return rows


def get_rejection_reason(
    month: int | None, item_id: str | None, description: str | None, value: float | None
) -> str | None:
    checks = {
        "Missing date": month is None,
        "Invalid date format": not 100000 <= (month or 0) <= 999999,
        "Invalid month": not 1 <= (month or 0) % 100 <= 12,
        "Missing item ID": item_id is None,
        "Missing or Empty description": description is None,
        "Empty description after trimming": not re.search(
            r"[\S\x1c-\x1f]", description or ""
        ),
        "Invalid index value": value is None or value <= 0,
    }
    return next((reason for reason, failed in checks.items() if failed), None)


def clean_file_rows(files: Iterable[tuple]) -> tuple[dict[tuple, tuple], Counter]:
    """Return the first valid row per (date, item ID), in the given file order, and the processing counts."""
    valid_rows, counts = {}, Counter()
    for path, _, content in files:
        rows = parse_file_rows(path, content)
        counts.update(
            ["total_files", "failed_files" if rows is None else "successful_files"]
        )
        for _, month, item_id, description, value in rows or []:
            outcome = get_rejection_reason(month, item_id, description, value)
            if not outcome:
                key = (date(month // 100, month % 100, 1), item_id)
                outcome = "Duplicate entries" if key in valid_rows else "rows_retained"
                valid_rows.setdefault(key, (description, value, path))
            counts.update(["total_rows", outcome])
    return valid_rows, counts


class Expected:
    """Expected output rows for the tables in ``tables_dir``, with one method per job. Error messages are omitted."""

    def __init__(self, tables_dir: str):
        self.tables_dir = tables_dir
        self.feeds = read_rows(tables_dir, "feeds")
        self.pages = dict(read_rows(tables_dir, "site_pages"))
        self.site_files = sorted(read_rows(tables_dir, "site_files"))
        self.contents = {url: content for url, _, _, content in self.site_files}
        self.landed = sorted(read_rows(tables_dir, "landed_files"))
        self.landed_paths = {path for path, _, _ in self.landed}
        self.data_files = [
            file for file in self.landed if suffix(file[0]) in (".csv", ".xlsx")
        ]
        self.ledger = {
            row for row in read_rows(tables_dir, "processed_zips") if row[1] is not None
        }
        zip_files = [
            (url, feed_id, read_archive_members(content))
            for url, feed_id, _, content in self.site_files
            if url.endswith(".zip")
        ]
        self.archives = [archive for archive in zip_files if archive[2] is not None]

    def _on_topic(self, page_url: str) -> list[list]:
        return [
            a
            for a in anchors(self.pages.get(page_url))
            if re.search("(upload-|/)itemindices", a[1] or "")
        ]

    def _data_hrefs(self, page_url: str) -> list[str]:
        hrefs = [
            href
            for _, href, _ in self._on_topic(page_url)
            if href.endswith((".csv", ".xlsx", ".zip"))
        ]
        return [period_hrefs[0] for period_hrefs in group_rows(hrefs, period).values()]

    def _older_pages(self, base_url: str, page_url: str) -> list[tuple[int, str]]:
        return [
            (anchor_no, base_url + href)
            for anchor_no, href, text in self._on_topic(page_url)
            if "previous versions" in text.lower()
        ]

    def _names_at_start(self, feed_id: int, folder: str) -> set[str]:
        landed_names = {
            path_basename(path)
            for path in self.landed_paths
            if path == f"{folder}/{path_basename(path)}"
        }
        return landed_names | {
            name for ledger_feed_id, name in self.ledger if ledger_feed_id == feed_id
        }

    @cached_property
    def links(self) -> dict[int, list[tuple[int, str, str]]]:
        links = {}
        for feed_id, base_url, start_url, _ in self.feeds:
            source_pages = [("main", start_url)] + [
                ("previous", page_url)
                for _, page_url in self._older_pages(base_url, start_url)
            ]
            feed_links = [
                (origin, base_url + href)
                for origin, page_url in source_pages
                for href in self._data_hrefs(page_url)
            ]
            links[feed_id] = [
                (link_no, *link) for link_no, link in enumerate(feed_links, start=1)
            ]
        return links

    @cached_property
    def landing(self) -> SimpleNamespace:
        run = SimpleNamespace(outcomes=[], files={}, names={}, unpacked={})
        for feed_id, _, _, folder in self.feeds:
            known_names = run.names[feed_id] = self._names_at_start(feed_id, folder)
            unpacked = run.unpacked[feed_id] = {}
            for link_no, _, url in self.links[feed_id]:
                name, content, initial_file_count = (
                    path_basename(url),
                    self.contents.get(url),
                    len(run.files),
                )
                in_yearly_archive = kind_of_member(period(url)) != "other" and period(
                    url
                ) in unpacked.get(period(url)[:4], ())
                cases = {
                    "known": name in known_names,
                    "covered": in_yearly_archive
                    and kind_of_file(period(url)[:4]) == "yearly",
                    "failed": content is None
                    or name.endswith(".zip")
                    and read_archive_members(content) is None,
                    "unpacked": name.endswith(".zip"),
                    "downloaded": True,
                }
                outcome = next(case for case, applies in cases.items() if applies)
                if outcome == "unpacked":
                    unpacked[period(url)] = {
                        period(path) for path, _ in read_archive_members(content)
                    }
                    for path, data in read_archive_members(content):
                        target_path = f"{folder}/extracted_files/{path_basename(path)}"
                        if (
                            path_basename(path) not in known_names
                            and target_path not in self.landed_paths
                        ):
                            run.files[target_path] = data
                            known_names.add(path_basename(path))
                    known_names.add(name)
                elif outcome == "downloaded":
                    run.files[f"{folder}/{name}"] = content
                    known_names.add(name)
                run.outcomes.append(
                    (
                        feed_id,
                        link_no,
                        url,
                        name,
                        outcome,
                        len(run.files) - initial_file_count,
                    )
                )
        return run

    def extract_page_anchors(self):
        return [
            (url, *anchor)
            for url, html in self.pages.items()
            for anchor in anchors(html)
        ]

    def search_page_links(self):
        matches = [
            a
            for a in self.extract_page_anchors()
            if re.search("pricequotes|/guides/", a[2] or "")
        ]
        groups = group_rows(
            (a for a in matches if a[2].endswith((".csv", ".pdf"))),
            lambda a: (a[0], period(a[2])),
        )
        return [(*key, *group[0][1:3], len(group)) for key, group in groups.items()]

    def collect_data_links(self):
        return [
            (feed_id, *link, period(link[2]))
            for feed_id, links in self.links.items()
            for link in links
        ]

    def previous_version_pages(self):
        for feed_id, base_url, start_url, _ in self.feeds:
            for anchor_no, page_url in self._older_pages(base_url, start_url):
                yield feed_id, anchor_no, page_url, self.pages.get(
                    page_url
                ) is not None, len(self._data_hrefs(page_url))

    def link_origin_counts(self):
        for feed_id, links in self.links.items():
            main, previous = (
                [url for _, origin, url in links if origin == page_type]
                for page_type in ("main", "previous")
            )
            yield feed_id, *map(
                len,
                (
                    main,
                    previous,
                    set(previous),
                    set(main) & set(previous),
                    set(main + previous),
                ),
            )

    def broken_data_links(self):
        statuses = {url: status for url, _, status, _ in self.site_files}
        for feed_id, links in self.links.items():
            working_urls = [
                url for _, _, url in links if self.contents.get(url) is not None
            ]
            for url, link_count in Counter(
                url for _, _, url in links if url not in working_urls
            ).items():
                fallback_url = next(
                    (
                        candidate
                        for candidate in working_urls
                        if period(candidate) == period(url)
                    ),
                    None,
                )
                yield feed_id, url, period(url), statuses.get(
                    url
                ), link_count, fallback_url

    def crawl_version_history(self):
        for feed_id, base_url, start_url, _ in self.feeds:
            queue, depths = [start_url], {start_url: 0}
            for page_url in queue:
                for _, previous_url in self._older_pages(base_url, page_url):
                    if previous_url not in depths:
                        depths[previous_url] = depths[page_url] + 1
                        queue.append(previous_url)
                yield feed_id, page_url, depths[page_url], self.pages.get(
                    page_url
                ) is not None

    def pending_downloads(self):
        for feed_id, _, _, folder in self.feeds:
            known_names = self._names_at_start(feed_id, folder)
            for name, links in group_rows(
                self.links[feed_id], lambda link: path_basename(link[2])
            ).items():
                if name not in known_names:
                    yield feed_id, name, *links[0], len(links) - 1, name.endswith(
                        ".zip"
                    )

    def land_published_files(self):
        return self.landing.outcomes

    def update_zip_ledger(self):
        for feed_id, names in self.landing.names.items():
            for line_no, name in enumerate(
                sorted(name for name in names if name.endswith(".zip")), start=1
            ):
                yield feed_id, name, line_no, (feed_id, name) not in self.ledger

    def landing_summary(self):
        for feed_id, unpacked in self.landing.unpacked.items():
            periods_by_kind, counts = group_rows(sorted(unpacked), kind_of_file), []
            for kind in ("yearly", "quarterly", "monthly", "unknown"):
                counts += [
                    len(periods_by_kind[kind]),
                    sum(len(unpacked[name]) for name in periods_by_kind[kind]),
                ]
            outcomes = group_rows(
                (row for row in self.landing.outcomes if row[0] == feed_id),
                lambda row: row[4],
            )
            skipped_names = {row[3] for row in outcomes["known"] + outcomes["covered"]}
            counts += [
                len(outcomes["downloaded"]),
                len(skipped_names),
                len(self.landing.names[feed_id]),
            ]
            yield feed_id, *counts, periods_by_kind["unknown"]

    def list_archive_members(self):
        for url, _, members in self.archives:
            for member_no, (path, data) in enumerate(members, start=1):
                yield url, member_no, path, path_basename(path), period(
                    path
                ), kind_of_member(period(path)), len(data)

    def archive_catalogue(self):
        for url, feed_id, members in self.archives:
            periods_by_kind = group_rows(
                sorted({period(path) for path, _ in members}), kind_of_member
            )
            period_lists = (
                periods_by_kind["quarterly"],
                periods_by_kind["monthly"],
                periods_by_kind["other"],
            )
            yield url, feed_id, period(url), kind_of_file(period(url)), *period_lists

    def unreadable_archives(self):
        for url, feed_id, _, content in self.site_files:
            if url.endswith(".zip") and read_archive_members(content) is None:
                reason_and_size = (
                    ("not_downloaded", None)
                    if content is None
                    else ("unreadable", len(content))
                )
                yield url, feed_id, path_basename(url), *reason_and_size

    def extract_archive_members(self):
        for feed_id, _, _, folder in self.feeds:
            known_names = self._names_at_start(feed_id, folder)
            for url, _, members in (
                archive for archive in self.archives if archive[1] == feed_id
            ):
                for path, data in members:
                    target_path = f"{folder}/extracted_files/{path_basename(path)}"
                    if (
                        path_basename(path) not in known_names
                        and target_path not in self.landed_paths
                    ):
                        known_names.add(path_basename(path))
                        yield feed_id, target_path, url, path, len(
                            data
                        ), hashlib.sha256(data).hexdigest()

    def yearly_archive_coverage(self):
        archive_urls = {}
        for url, feed_id, members in self.archives:
            for path, _ in members:
                archive_urls.setdefault((feed_id, period(url), period(path)), url)
        for url, feed_id, _, _ in self.site_files:
            if kind_of_file(period(url)) in ("monthly", "quarterly"):
                archive_url = archive_urls.get((feed_id, period(url)[:4], period(url)))
                yield url, feed_id, period(url), archive_url is not None, archive_url

    def archive_member_conflicts(self):
        entries = [
            (feed_id, path_basename(path), url, data)
            for url, feed_id, members in self.archives
            for path, data in members
        ]
        for key, copies in group_rows(entries, lambda entry: entry[:2]).items():
            urls = {copy[2] for copy in copies}
            versions = {copy[3] for copy in copies}
            if len(versions) > 1:
                yield *key, len(copies), len(urls), len(versions), min(urls)

    def read_archived_rows(self):
        for url, _, members in self.archives:
            for member_no, (path, data) in enumerate(members, start=1):
                if suffix(path) in (".csv", ".xlsx"):
                    yield from (
                        (url, member_no, path, *row)
                        for row in parse_file_rows(path, data) or []
                    )

    def _read(self, extension: str, required_headers: list[str]) -> list[tuple]:
        files = [file for file in self.landed if suffix(file[0]) == extension]
        return [
            (path, *row)
            for path, _, content in files
            for row in parse_file_rows(path, content, required_headers) or []
        ]

    def read_csv_files(self):
        return self._read(".csv", HEADERS)

    def read_spreadsheet_files(self):
        return self._read(".xlsx", HEADERS)

    def read_custom_mapping(self):
        return self._read(".csv", OLDER_HEADERS)

    def report_file_errors(self):
        for path, _, content in self.data_files:
            records = read_file_records(path, content)
            if not records:
                yield path, "unreadable", []
            elif find_missing_headers(records[0]):
                yield path, "missing_columns", find_missing_headers(records[0])

    def header_layouts(self):
        files = [
            (path, timestamp, read_file_records(path, content))
            for path, timestamp, content in self.landed
            if suffix(path) == ".csv"
        ]
        headers = [
            (path, timestamp, tuple(records[0]))
            for path, timestamp, records in files
            if records
        ]
        for columns, group in group_rows(
            headers, lambda file: tuple(map(str.lower, file[2]))
        ).items():
            paths, timestamps, raw_headers = zip(*group)
            layout = "|".join(
                column.replace("\\", r"\\").replace("|", r"\|") for column in columns
            )
            yield layout, len(group), len(set(raw_headers)), not find_missing_headers(
                raw_headers[0]
            ), min(timestamps), max(timestamps), min(paths)

    def processing_summary(self):
        required_metrics = (
            "total_files",
            "successful_files",
            "failed_files",
            "total_rows",
            "rows_retained",
        )
        return {
            **dict.fromkeys(required_metrics, 0),
            **clean_file_rows(self.data_files)[1],
        }.items()

    def clean_directory(self):
        return [
            (day.isoformat(), item_id, *row)
            for (day, item_id), row in clean_file_rows(self.data_files)[0].items()
        ]

    def _loaded(self, files: list[tuple]) -> list[tuple]:
        descriptions = dict(read_rows(self.tables_dir, "stored_items"))
        values = {
            (day, item_id): value
            for day, item_id, value in read_rows(self.tables_dir, "stored_indices")
        }
        for (day, item_id), (description, value, _) in sorted(
            clean_file_rows(files)[0].items()
        ):
            descriptions[item_id], values[day, item_id] = description, float(
                np.float32(value)
            )
        return [
            (day, item_id, descriptions.get(item_id), value)
            for (day, item_id), value in values.items()
        ]

    def load_directory(self):
        return self._loaded(self.data_files)

    def refresh_warehouse(self):
        new_files = [
            (path, None, data)
            for path, data in self.landing.files.items()
            if suffix(path) in (".csv", ".xlsx")
        ]
        return self._loaded(sorted(self.data_files + new_files))

    def stream_file_load(self):
        return self._loaded(
            sorted(self.data_files, key=lambda file: file[1], reverse=True)
        )

    def load_new_files(self):
        stored_keys, pending_files = {
            row[:2] for row in read_rows(self.tables_dir, "stored_indices")
        }, self.data_files
        for run_no, cutoff in enumerate(
            [datetime(2022, 1, 1), datetime.max, datetime.max], start=1
        ):
            valid_rows, counts = clean_file_rows(
                file for file in pending_files if file[1] < cutoff
            )
            pending_files = [
                file
                for file in pending_files
                if file[1] >= cutoff or parse_file_rows(file[0], file[2]) is None
            ]
            inserted_count = len(set(valid_rows) - stored_keys)
            stored_keys = stored_keys | set(valid_rows)
            yield run_no, counts["successful_files"], counts["failed_files"], len(
                valid_rows
            ), inserted_count, len(stored_keys)
