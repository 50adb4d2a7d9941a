"""Classify new items and find replacements for dropped items using their descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    split,
    unhex,
    upper,
)

from indexmill.functions.dates import month_number
from indexmill.operators.groups import first_row_per_key, salted_left_join
from indexmill.runtime import stage

# A candidate's score drops by this fraction for each month between the item's exit and the candidate's entry.
_MONTHLY_DISCOUNT = 0.05
# A term is a word prefixed with its weight, zero-padded to this width so that terms sort by weight.
_WEIGHT_DIGITS = 7
# Bounds are relaxed by this factor so that rounding never prunes a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9


def tokenize_words(text_col: str) -> Column:
    """Split a text column into case-folded alphanumeric tokens."""
    return regexp_extract_all(lower(upper(text_col)), lit(r"[\p{L}\p{N}]+"), 0)


def predict_categories(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Return ``item_id`` and ``predicted_category`` for ``unlabelled(item_id, name)`` using naive Bayes.

    The model is a DataFrame of words and categories, trained on ``labelled(name, category)`` and
    smoothed towards the category priors. A category that shares no word with a name can't
    outscore the majority category, so that is the only extra one scored. Scores are summed as
    decimals, which makes the result independent of summation order.
    """
    name_words = explode(array_distinct(tokenize_words("name"))).alias("word")
    prior = col("count") / labelled.agg(count("*")).scalar()
    priors = stage(
        labelled.groupBy("category").count().select("category", prior.alias("share"))
    )
    counts = labelled.select("category", name_words).groupBy("word", "category").count()
    model = salted_left_join(counts, priors, ["category"], spread_by="word")
    model = stage(
        model.selectExpr(
            "word",
            "category",
            "CAST(ln(1 + count / share) AS DECIMAL(8, 5)) AS evidence",
        )
    )

    matches = salted_left_join(
        unlabelled.select("item_id", name_words), model, ["word"], spread_by="item_id"
    )
    majority = priors.selectExpr("min_by(category, struct(-share, category))").scalar()
    evidence = matches.select("item_id", "category", "evidence").union(
        unlabelled.select("item_id", majority, lit(0))
    )
    totals = (
        evidence.filter("category IS NOT NULL")
        .groupBy("item_id", "category")
        .agg(expr("sum(evidence) AS evidence"))
    )
    scores = salted_left_join(totals, priors, ["category"], spread_by="item_id")
    prediction = "min_by(category, struct(-evidence - CAST(ln(share) AS DECIMAL(8, 5)), category)) AS predicted_category"
    return scores.groupBy("item_id").agg(expr(prediction))


def find_replacements(
    items: DataFrame, indices: DataFrame, min_similarity: float, max_gap_months: int
) -> DataFrame:
    """Match each item whose series ends early to the later item most likely to have replaced it.

    ``similarity`` is the weighted Dice coefficient of two descriptions' word sets, with rare words
    weighted highest. Every new item that reaches ``min_similarity`` is a candidate. Candidates are
    ranked by similarity, discounted for each month between exit and entry, then by lowest id.
    ``gap_months`` is negative if the two series overlap.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    spans = indices.groupBy("item_id").agg(
        expr("min(date) AS first_date"), expr("max(date) AS last_date")
    )
    is_dropped = (
        month_number("last_date") < indices.agg(F.max(month_number("date"))).scalar()
    )
    normalized = array_join(
        array_sort(array_distinct(tokenize_words("item_desc"))), " "
    )
    spans = (
        spans.withColumn("is_dropped", is_dropped)
        .join(items, "item_id", "left")
        .withColumn("wording", normalized)
    )
    # A replacement is expected in the month after the exit, and must start later than the dropped item.
    expected = month_number("last_date") + 1
    earliest = greatest(expected - max_gap_months, month_number("first_date") + 1)
    spans = stage(
        spans.withColumns(
            {"text_id": unhex(md5("wording")), "due": expected, "earliest": earliest}
        )
    )

    # Items with the same words and months have the same candidates, so deduplicate them before matching.
    query_key = ["text_id", "due", "earliest"]
    with_text = spans.filter("wording != ''")
    candidates = with_text.groupBy(
        col("text_id").alias("new_text_id"), month_number("first_date").alias("entry")
    )
    candidates = candidates.agg(F.min("item_id").alias("replacement_id"))
    queries = with_text.filter("is_dropped").select(*query_key).distinct()
    pairs = _find_similar_pairs(
        queries, candidates, _weighted_terms(with_text), min_similarity, max_gap_months
    )
    order_by = [
        expr(f"-similarity * pow({1 - _MONTHLY_DISCOUNT}D, abs(gap_months))"),
        "replacement_id",
    ]
    best_matches = stage(first_row_per_key(pairs, query_key, order_by))

    replacements = spans.selectExpr(
        "item_id AS replacement_id",
        "item_desc AS replacement_desc",
        "first_date AS replacement_first_date",
    )
    matched = salted_left_join(
        spans.filter("is_dropped"), best_matches, query_key, spread_by="item_id"
    )
    matched = salted_left_join(
        matched, replacements, ["replacement_id"], spread_by="item_id"
    )
    return matched.select(
        "item_id",
        "item_desc",
        "last_date",
        *replacements.columns,
        "gap_months",
        "similarity",
    )


def _weighted_terms(items: DataFrame) -> DataFrame:
    """Return a ``term`` per ``text_id`` and word, weighted by squared IDF, with its text's ``total`` weight.

    Terms are ordered from rare to common, and ``rest`` is the combined weight of a term and all later terms.
    """
    texts = items.groupBy("text_id", "wording").count()
    tokens = texts.select(
        "text_id", "count", explode(split("wording", " ")).alias("word")
    )
    idf = log1p(items.agg(count("*")).scalar() / col("items"))
    weights = tokens.groupBy("word").agg(F.sum("count").alias("items"))
    weights = weights.select("word", ceil(idf * idf * 1000).alias("weight"))
    return stage(
        salted_left_join(tokens, weights, ["word"], spread_by="text_id").selectExpr(
            "text_id",
            f"lpad(weight, {_WEIGHT_DIGITS}, '0') || word AS term",
            "sum(weight) OVER (PARTITION BY text_id ORDER BY weight, word) AS rest",
            "sum(weight) OVER (PARTITION BY text_id) AS total",
        )
    )


def _find_similar_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    terms: DataFrame,
    min_similarity: float,
    max_gap_months: int,
) -> DataFrame:
    """Pair each query with every candidate in its month range that reaches ``min_similarity``.

    Uses prefix filtering: two texts' overlap is bounded by the weight remaining in either from their
    rarest shared term on. Pairs are joined on entry month and a term with enough remaining weight in both.
    """
    threshold = min_similarity * _TOLERANCE_FACTOR
    prefixes = terms.filter(col("rest") * (2 - threshold) >= col("total") * threshold)
    months = explode(sequence("earliest", col("due") + max_gap_months))
    query_terms = queries.join(prefixes, "text_id").withColumn("entry", months)
    candidate_terms = candidates.join(
        prefixes.toDF("new_text_id", "term", "new_rest", "new_total"), "new_text_id"
    )
    pairs = (
        salted_left_join(
            query_terms, candidate_terms, ["term", "entry"], spread_by="text_id"
        )
        .filter(
            expr("2 * least(rest, new_rest)") >= expr("total + new_total") * threshold
        )
        .select(
            *queries.columns, *candidates.columns, expr("total + new_total AS totals")
        )
        .distinct()
    )
    texts = stage(terms.groupBy("text_id").agg(collect_list("term").alias("terms")))
    pairs = salted_left_join(
        stage(pairs), texts, ["text_id"], spread_by="replacement_id"
    )
    pairs = salted_left_join(
        pairs,
        texts.toDF("new_text_id", "new_terms"),
        ["new_text_id"],
        spread_by="text_id",
    )
    overlap = f"aggregate(array_intersect(terms, new_terms), 0L, (sum, term) -> sum + int(left(term, {_WEIGHT_DIGITS})))"
    return pairs.selectExpr(
        *queries.columns,
        "replacement_id",
        "entry - due AS gap_months",
        f"2 * {overlap} / totals AS similarity",
    ).filter(col("similarity") >= min_similarity)
