"""Tests for approximate and model-based jobs, validated against exact results or holdout data."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest

from indexmill.operators.price_indices import time_product_dummy
from indexmill.plans import cleaning, models, quality, series, shop
from indexmill.plans.series import read_index_values
from tests.brute_force import get_rejection_reason, group_rows
from tests.support import assert_rows, read_rows, collect_rows, write_tables


def month(offset):
    """Return the first day of the month `offset` months after January 2015."""
    return date(2015 + offset // 12, offset % 12 + 1, 1)


def read_valid_values(tables_dir):
    rows = read_rows(tables_dir, "stored_indices")
    return {
        (item, day): value
        for day, item, value in rows
        if day.day == 1 and 0 < (value or 0) < math.inf
    }


def read_rows_with_valid_dates(tables_dir):
    return [
        row
        for row in read_rows(tables_dir, "index_rows")
        if not get_rejection_reason(row[4], "id", "text", 1)
    ]


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    "job",
    [
        *models.JOBS,
        shop.classify_new_items,
        quality.sample_quarantine,
        quality.approx_distinct_items,
        quality.approx_index_quantiles,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []


def test_approx_distinct_counts_are_within_five_percent(spark, tables_dir):
    rows = [
        (str(row[4]), row[5])
        for row in read_rows_with_valid_dates(tables_dir)
        if row[5] is not None
    ]
    rows_by_period = (
        group_rows(rows, lambda row: row[0])
        | group_rows(rows, lambda row: row[0][:4])
        | {"all": rows}
    )
    result = collect_rows(quality.approx_distinct_items(spark, tables_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (period, len(group)) for period, group in rows_by_period.items()
    )
    for period, _, estimate in result:
        assert estimate == pytest.approx(
            len({item for _, item in rows_by_period[period]}), rel=0.05
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, tables_dir):
    rows_by_month = group_rows(
        (
            row
            for row in read_rows_with_valid_dates(tables_dir)
            if 0 < (row[7] or 0) < math.inf
        ),
        lambda row: row[4],
    )
    result = collect_rows(quality.approx_index_quantiles(spark, tables_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (key, len(group)) for key, group in rows_by_month.items()
    )
    for key, n, *estimates in result:
        values = np.array([row[7] for row in rows_by_month[key]])
        for probability, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.005) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.005) * n - 1


def test_quarantine_sample_is_unbiased_and_independent_of_row_order(
    spark, tables_dir, tmp_path
):
    rejected_by_reason = group_rows(
        sorted(collect_rows(cleaning.quarantine_rows(spark, tables_dir))),
        lambda row: row[-1],
    )
    sample = sorted(collect_rows(quality.sample_quarantine(spark, tables_dir)))
    for reason, rows in rejected_by_reason.items():
        sampled_rows = [row for row in sample if row[0] == reason]
        ranks = [[row[:2] for row in rows].index(row[2:4]) + 1 for row in sampled_rows]
        assert [(row[1], row[4]) for row in sampled_rows] == [
            (n + 1, len(rows)) for n in range(min(len(rows), 100))
        ]
        assert ranks == sorted(set(ranks))
        assert len(rows) < 100 or 0.35 < statistics.mean(ranks) / len(rows) < 0.65
    reversed_dir = write_tables(
        tmp_path, index_rows=read_rows(tables_dir, "index_rows")[::-1]
    )
    assert_rows(quality.sample_quarantine(spark, reversed_dir), sample)


def test_price_levels_match_least_squares_fit(spark, tables_dir):
    values = read_valid_values(tables_dir)
    months = sorted({day for _, day in values})
    design, target = [], []
    for keys in group_rows(values, lambda key: key[0]).values():
        dummies = np.eye(len(months))[[months.index(day) for _, day in keys]]
        design.append(dummies - dummies.mean(axis=0))
        target += [math.log(values[key]) for key in keys]
    effects = [0, *np.linalg.lstsq(np.vstack(design)[:, 1:], target)[0]]
    item_counts = Counter(day for _, day in values)
    expected = [
        (day, item_counts[day], 100 * math.exp(effect))
        for day, effect in zip(months, effects)
    ]
    assert_rows(models.time_product_index(spark, tables_dir), expected)


@pytest.mark.parametrize("dense_months", [0, 100])
def test_months_disconnected_from_base_month_have_null_level(
    spark, tmp_path, dense_months
):
    item_series = {
        "a": {0: 10, 2: 20},
        "b": {2: 3, 3: 6},
        "apart": {1: 5, 4: 7},
        "alone": {5: 1},
    }
    rows = [
        (month(n), item, float(value))
        for item, points in item_series.items()
        for n, value in points.items()
    ]
    levels_df = time_product_dummy(
        read_index_values(spark, write_tables(tmp_path, stored_indices=rows)),
        dense_months,
    )
    expected = [(1, 100.0), (1, None), (2, 200.0), (1, 400.0), (1, None), (1, None)]
    assert_rows(levels_df, [(month(n), *row) for n, row in enumerate(expected)])


def test_forecasts_outperform_naive_baseline(spark, sample_dir):
    values = read_valid_values(sample_dir)
    latest_month = max(day for _, day in values)
    origin = latest_month.replace(year=latest_month.year - 1)
    history_lengths = Counter(item for item, day in values if day <= origin)
    result = collect_rows(models.forecast_indices(spark, sample_dir))
    eligible_items = [
        item
        for item, month_count in history_lengths.items()
        if month_count >= 24 and (item, origin) in values
    ]
    assert Counter(item for _, item, _, _ in result) == dict.fromkeys(
        eligible_items, 12
    )
    assert all(
        0 < forecast < math.inf and actual == values.get((item, day))
        for day, item, forecast, actual in result
    )
    errors = np.abs(
        np.log(
            [
                (f / actual, values[item, origin] / actual)
                for _, item, f, actual in result
                if actual
            ]
        )
    )
    model_error, naive_error = np.median(errors, axis=0)
    assert model_error < 0.7 * naive_error


def test_forecasts_ignore_holdout_year_and_decimal_point_outlier(spark, tmp_path):
    def true_level(n):
        return 100 * 1.01**n * (1.2 if n % 12 == 6 else 1)

    rows = [
        (month(n), "a", true_level(n) * (10 if n == 20 else 1) if n < 48 else 1.0)
        for n in range(60)
    ]
    result_df = models.forecast_indices(
        spark, write_tables(tmp_path, stored_indices=rows)
    )
    assert_rows(
        result_df,
        [(month(n), "a", true_level(n), 1.0) for n in range(48, 60)],
        tolerance=1e-5,
    )


def test_seasonal_clusters_have_low_within_cluster_variance(spark, sample_dir):
    values = {
        (item, day.year * 12 + day.month): value
        for (item, day), value in read_valid_values(sample_dir).items()
    }
    keys_by_season = group_rows(
        (key for key in values if (key[0], key[1] - 1) in values),
        lambda key: (key[0], key[1] % 12),
    )
    medians = {
        item: [
            np.median(
                [math.log(values[item, n] / values[item, n - 1]) for _, n in season]
            )
            for season in seasons
        ]
        for item in {item for item, _ in values}
        if min(map(len, seasons := [keys_by_season[item, n] for n in range(12)])) >= 3
    }
    items, amplitudes, labels = zip(
        *collect_rows(models.cluster_seasonal_patterns(spark, sample_dir))
    )
    assert sorted(items) == sorted(medians) and set(labels) == set(range(5))
    profiles = np.array([medians[item] - np.mean(medians[item]) for item in items])
    assert amplitudes == pytest.approx(np.ptp(profiles, axis=1))
    centroids = np.array(
        [profiles[np.array(labels) == label].mean(axis=0) for label in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(items)), labels].sum()
        < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert (distances.argmin(axis=1) == labels).all()


def test_clustering_handles_fewer_items_than_clusters(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, stored_indices=[(month(n), "flat", 5.0) for n in range(37)]
    )
    assert_rows(models.cluster_seasonal_patterns(spark, tables_dir), [("flat", 0.0, 0)])


def test_new_item_classification_meets_accuracy_threshold(spark, sample_dir):
    labeled_rows = [
        row
        for row in collect_rows(shop.classify_new_items(spark, sample_dir))
        if row[2] is not None
    ]
    assert len(labeled_rows) > 20
    assert (
        statistics.mean(label == predicted for _, _, label, predicted in labeled_rows)
        >= 0.7
    )


def test_classification_ignores_case_and_provided_category(spark, tmp_path):
    items = [
        (1, "old1", "Green Tea", "Drinks"),
        (1, "old2", "Rye Bread", "Bakery"),
        (1, "old3", "Seed Roll", "Bakery"),
        (2, "old3", "Tea", "Drinks"),
        (2, "new1", None, "Drinks"),
        (2, "new1", "MINT TEA", "Bakery"),
        (2, "new2", "?", None),
        (2, "nameless", None, "Drinks"),
        (3, None, "Tea", "Drinks"),
    ]
    rows = [
        (n, batch, item, None, name, category, 1.0, 1)
        for n, (batch, item, name, category) in enumerate(items)
    ]
    result_df = shop.classify_new_items(
        spark, write_tables(tmp_path / "all", shop_prices=rows)
    )
    assert_rows(
        result_df,
        [("new1", "MINT TEA", "Bakery", "Drinks"), ("new2", "?", None, "Bakery")],
    )
    untrained_result_df = shop.classify_new_items(
        spark, write_tables(tmp_path / "one", shop_prices=rows[:1])
    )
    assert_rows(untrained_result_df, [("old1", "Green Tea", "Drinks", None)])


def test_matching_finds_synthetic_replacement_items(spark, tmp_path):
    rng, items, expected = (
        Random(5),
        {"blank": (None, 0, 5), "lone": ("Unlike anything", 0, 9)},
        [],
    )
    for n in range(40):
        product = f"Brand{n} {rng.choice(['local', 'own label'])} {rng.choice(['tea', 'rye bread', 'soap'])}"
        old_size, new_size = rng.sample(["400G", "1KG", "pack of 4", "each"], 2)
        exit_month = rng.choice([11, 23])
        items[f"old{n}"] = (f"{product}, {old_size}", 0, exit_month)
        items[f"new{n}"] = (
            f"{product} {new_size}".upper(),
            exit_month + rng.choice([1, 1, 3]),
            47,
        )
        items[f"late{n}"] = (f"{product}, {old_size}", 46, 47)
        expected.append((f"old{n}", f"new{n}"))
    long_text = " ".join(f"word{n}" for n in range(20_000))
    items |= {
        "old note": (f"{long_text} before", 0, 11),
        "new note": (f"{long_text} after", 12, 47),
    }
    expected.append(("old note", "new note"))
    tables_dir = write_tables(
        tmp_path,
        stored_items=[
            (item, description) for item, (description, _, _) in items.items()
        ],
        stored_indices=[
            (month(n), item, 100.0) for item, (_, *span) in items.items() for n in span
        ],
    )
    result_df = models.match_replacement_items(spark, tables_dir).select(
        "item_id", "replacement_id"
    )
    assert_rows(result_df, [*expected, ("blank", None), ("lone", None)])


def test_replacements_match_brute_force_on_randomly_edited_descriptions(
    spark, tmp_path
):
    rng, items = Random(6), {}
    vocabulary = [f"w{n}" for n in range(150)]
    for n in range(60):
        words = rng.choices(
            vocabulary,
            [1 / (rank + 3) for rank in range(150)],
            k=rng.choice([2, 10, 30]),
        )
        exit_month = rng.randrange(10, 30)
        items[f"old{n}"] = items[f"twin{n}"] = (words, rng.choice([0, 9]), exit_month)
        for name, edit_rate in (("near", 0.1), ("far", 0.35)):
            edited = [
                word if rng.random() > edit_rate else rng.choice(vocabulary)
                for word in words
            ]
            added = rng.sample(vocabulary, len(words) // 5)
            items[f"{name}{n}"] = (
                edited[::-1] + added,
                exit_month + rng.randrange(-3, 16),
                47,
            )
    doc_freq = Counter(word for words, _, _ in items.values() for word in set(words))

    def idf_weight(words):
        return sum(
            math.ceil(math.log1p(len(items) / doc_freq[word]) ** 2 * 1000)
            for word in set(words)
        )

    def find_best_replacement(words, entry_month, exit_month):
        candidates = [(0, None, None, None)]
        for other_id, (other_words, other_entry_month, _) in items.items():
            gap = other_entry_month - exit_month - 1
            similarity = (
                2
                * idf_weight(set(words) & set(other_words))
                / (idf_weight(words) + idf_weight(other_words))
            )
            if (
                other_entry_month > entry_month
                and abs(gap) <= 12
                and similarity >= 0.55
            ):
                candidates.append(
                    (-similarity * 0.95 ** abs(gap), other_id, gap, similarity)
                )
        return min(candidates)[1:]

    tables_dir = write_tables(
        tmp_path,
        stored_items=[(item, " ".join(words)) for item, (words, _, _) in items.items()],
        stored_indices=[
            (month(n), item, 100.0) for item, (_, *span) in items.items() for n in span
        ],
    )
    expected = [
        (item, *find_best_replacement(*attributes))
        for item, attributes in items.items()
        if attributes[2] < 47
    ]
    assert 60 < sum(row[1] is not None for row in expected) < 120
    result_df = models.match_replacement_items(spark, tables_dir)
    assert_rows(
        result_df.select("item_id", "replacement_id", "gap_months", "similarity"),
        expected,
    )


def test_seasonal_adjustment_flattens_purely_seasonal_series(spark, tmp_path):
    rows = [(month(n), "1", [50.0, 150.0, 100.0][n % 3]) for n in range(48)]
    rows += [(month(n), "short", 100.0) for n in range(47)]
    result_df = series.seasonally_adjust_indices(
        spark, write_tables(tmp_path, stored_indices=rows)
    )
    expected = [
        (month(n), "1", 100.0 if 6 <= n < 42 else None, [0.5, 1.5, 1.0][n % 3], 100.0)
        for n in range(48)
    ]
    assert_rows(
        result_df,
        expected
        + [
            (month(n), "short", 100.0 if 6 <= n < 41 else None, None, None)
            for n in range(47)
        ],
    )
