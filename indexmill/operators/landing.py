"""Plan which files to land for each link of a feed.

The result matches processing a feed's links sequentially: skip a file name the feed already has,
skip a period covered by the last unpacked archive for its year, otherwise download or unpack.
To avoid processing a whole feed in one task, every link and archive member produces a *claim*
on its file name, and an aggregation by feed and file name selects the earliest claim.

One case requires iteration: an archive may contain a nested archive with the same name as a
later link. That link is then not unpacked, so its own claims must be dropped. Claims are
recomputed until the set of such names converges. If there are none, one pass is enough.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    isnull,
    transform,
    when,
)

from indexmill.functions.names import (
    base_name,
    file_category,
    is_zip,
    normalized_name,
    url_file_name,
)
from indexmill.operators.coverage import with_covered
from indexmill.operators.groups import (
    MAX_BROADCAST_KEYS,
    first_row_per_key,
    salted_left_join,
    filter_by_key_hash,
    number_rows,
)
from indexmill.runtime import stage, write_and_count
from indexmill.sources.archives import extract_members, inspect_archives

log = logging.getLogger(__name__)

MEMBER_FOLDER = "extracted_files"
ARCHIVE_CATEGORIES = ("yearly", "quarterly", "monthly", "unknown")
FEED_FILE_KEY = ["feed_id", "file_name"]

# An archive member has claimed a file name that a later link provides as an archive.
_PREEMPTS_ARCHIVE = "member_no IS NOT NULL AND last_archive_link > link_no"


@dataclass(frozen=True)
class LandingPlan:
    """The planned result of a landing run.

    ``held`` lists the feeds' existing file names, ``outcomes`` has every link with its ``outcome``
    and ``files_landed``, and ``claims`` has the earliest claim for each of the ``n_claims`` file
    names that the run adds.
    """

    feeds: DataFrame
    held: DataFrame
    outcomes: DataFrame
    claims: DataFrame
    n_claims: int

    def files(self, site_files: DataFrame) -> DataFrame:
        """Return the ``path`` and ``content`` of the downloads and archive members to land.

        This is the only step that may shuffle file contents. Small runs shuffle only the files being landed.
        """
        downloads = self.claims.filter("kind = 'download'").select("url", "path")
        if self.n_claims <= MAX_BROADCAST_KEYS:
            site_files = filter_by_key_hash(site_files, self.claims.select("url"))
        downloads = (
            site_files.filter(~_is_archive_url())
            .join(downloads, "url")
            .select("path", "content")
        )
        members = self.claims.filter("kind = 'member'")
        return downloads.union(
            extract_members(site_files.filter(_is_archive_url()), members)
        )

    def without(self, failures: DataFrame) -> LandingPlan:
        """Return the plan adjusted for failed writes, given their ``path`` and ``error``.

        Links to a failed file, or to its archive, are marked as failed. Neither name is recorded
        as known, so the next run retries them.
        """
        link_key = ["feed_id", "link_no"]
        failed_claims = self.claims.join(failures, "path")
        failed_claims = failed_claims.selectExpr(
            *link_key,
            "file_name",
            "'Could not store ' || path || '. ' || error AS fault",
        )
        link_failures = failed_claims.groupBy(*link_key).agg(
            expr("int(count(*)) AS n_lost"), expr("min(fault) AS fault")
        )
        failed_links = self.outcomes.join(link_failures, link_key).select(
            *failed_claims.columns
        )
        file_errors = (
            failed_claims.union(failed_links)
            .groupBy(*FEED_FILE_KEY)
            .agg(expr("min(fault) AS fault"))
        )
        links = self.outcomes.join(link_failures.drop("fault"), link_key, "left")
        outcomes = salted_left_join(
            links, file_errors, FEED_FILE_KEY, spread_by="link_no"
        ).withColumns(
            {
                "outcome": expr(
                    "IF(fault IS NULL OR outcome = 'covered', outcome, 'failed')"
                ),
                "files_landed": expr("files_landed - coalesce(n_lost, 0)"),
                "error": coalesce("error", "fault"),
            }
        )
        claims = self.claims.join(file_errors, FEED_FILE_KEY, "left_anti")
        return replace(
            self,
            outcomes=stage(outcomes.select(*self.outcomes.columns)),
            claims=stage(claims),
        )

    def settled_links(self) -> DataFrame:
        """Return the link outcomes to persist for later runs. See ``plan_landing``."""
        is_yearly = (col("outcome") == "unpacked") & (
            file_category("normalized_name") == "yearly"
        )
        candidates = self.outcomes.filter("was_covered IS NOT TRUE")
        per_url = candidates.groupBy("feed_id", "url").agg(
            F.max(when(is_yearly, col("member_periods"))).alias("member_periods"),
            # A URL that is also linked from an uncovered position must remain eligible there.
            expr("bool_and(outcome = 'covered') AS always_covered"),
        )
        return per_url.filter("always_covered OR member_periods IS NOT NULL").drop(
            "always_covered"
        )

    def known_names(self) -> DataFrame:
        """Return each feed's known file names after the run; ``is_new`` flags those not yet in its ledger."""
        existing_names = self.held.filter("known").selectExpr(
            *FEED_FILE_KEY, "NOT in_ledger AS is_new"
        )
        return existing_names.union(
            self.claims.selectExpr(*FEED_FILE_KEY, "true AS is_new")
        )

    def archive_names(self) -> DataFrame:
        """Return the known ZIP file names, which belong in the ledger."""
        return self.known_names().filter(is_zip("file_name"))

    def ledger(self) -> DataFrame:
        """Return ``archive_names``, numbered per feed in sorted order."""
        numbered = number_rows(
            self.archive_names(), ["feed_id"], ["file_name"], "line_no"
        )
        return numbered.selectExpr(*FEED_FILE_KEY, "CAST(line_no AS INT)", "is_new")

    def summary(self) -> DataFrame:
        """Count each feed's archives and their contents by category, plus individual and skipped files."""
        links = self.outcomes
        unpacked = links.filter("outcome = 'unpacked'").groupBy(
            "feed_id", "normalized_name"
        )
        archives = unpacked.agg(
            expr("max_by(array_size(member_periods), link_no) AS files")
        )
        file_outcomes = links.selectExpr(
            *FEED_FILE_KEY,
            "IF(outcome IN ('known', 'covered'), 'skipped', outcome) AS kind",
        ).distinct()
        combined = self.feeds.select("feed_id")
        for df in (
            archives.withColumn("kind", file_category("normalized_name")),
            file_outcomes,
            self.known_names().selectExpr("feed_id", "'known' AS kind"),
        ):
            combined = combined.unionByName(df, allowMissingColumns=True)
        agg_exprs = []
        for category in ARCHIVE_CATEGORIES:
            agg_exprs.append(f"count_if(kind = '{category}') AS {category}_archives")
            agg_exprs.append(
                f"sum(IF(kind = '{category}', files, 0)) AS {category}_files"
            )
        agg_exprs += [
            "count_if(kind = 'downloaded') AS individual_files",
            "count_if(kind = 'skipped') AS skipped_files",
            "count_if(kind = 'known') AS known_names",
            "sort_array(collect_list(IF(kind = 'unknown', normalized_name, NULL))) AS unknown_names",
        ]
        return combined.groupBy("feed_id").agg(*map(expr, agg_exprs))


def list_existing_names(
    feeds: DataFrame,
    ledger: DataFrame,
    landed_files: DataFrame,
    previous_names: DataFrame | None = None,
) -> DataFrame:
    """Return one row per feed and file name found in its ledger, data folder or member folder.

    A name is ``known``, so links to it are skipped, if it is in the ledger, the data folder or
    ``previous_names`` from an earlier run. A file in the member folder only prevents archive
    members with the same name from landing.
    """
    folders = feeds.selectExpr(
        "feed_id",
        f"stack(2, data_dir || '/', true, data_dir || '/{MEMBER_FOLDER}/', false) AS (folder, known)",
    )
    files = landed_files.withColumn("file_name", base_name("path"))
    files = files.selectExpr(
        "file_name", "left(path, length(path) - length(file_name)) AS folder"
    )
    recorded = ledger.filter("file_name IS NOT NULL").selectExpr(
        *FEED_FILE_KEY, "true AS in_ledger", "true AS known"
    )
    if previous_names is not None:
        recorded = recorded.union(
            previous_names.selectExpr(
                *FEED_FILE_KEY, "false AS in_ledger", "true AS known"
            )
        )
    feed_files = salted_left_join(
        files, folders, ["folder"], spread_by="file_name"
    ).filter("feed_id IS NOT NULL")
    recorded = salted_left_join(
        recorded,
        feeds.select("feed_id", "data_dir"),
        ["feed_id"],
        spread_by="file_name",
    )
    names = recorded.filter("data_dir IS NOT NULL").drop("data_dir")
    names = names.union(
        feed_files.selectExpr(*FEED_FILE_KEY, "false AS in_ledger", "known")
    )
    return names.groupBy(*FEED_FILE_KEY).agg(
        expr("bool_or(in_ledger) AS in_ledger"), expr("bool_or(known) AS known")
    )


def pending_links(links: DataFrame, existing_names: DataFrame) -> DataFrame:
    """Return the first link per feed and unknown file name, with the number of other links to that name."""
    named_links = links.select(
        "feed_id", url_file_name("url").alias("file_name"), "link_no", "origin", "url"
    )
    first_links = first_row_per_key(
        named_links, FEED_FILE_KEY, ["link_no"], other_links="count(*) - 1"
    )
    pending = first_links.join(
        existing_names.filter("known"), FEED_FILE_KEY, "left_anti"
    )
    return pending.withColumn("is_archive", is_zip("file_name"))


def plan_landing(
    feeds: DataFrame,
    links: DataFrame,
    site_files: DataFrame,
    existing_names: DataFrame,
    previous_outcomes: DataFrame | None = None,
) -> LandingPlan:
    """Build the landing plan for ``links`` without landing any files.

    Stage ``existing_names`` first, as it is read several times.
    ``previous_outcomes(feed_id, url, member_periods)`` holds the results of earlier runs. A row
    with periods is an unpacked yearly archive, which still covers subsequent links without being
    reopened. The other rows are links that were covered and remain so.
    """
    fetched = _with_previous_outcomes(
        _fetch(links, existing_names, site_files), previous_outcomes
    )
    preempted = None
    while True:
        attempts = stage(_flag_attempts(fetched, preempted))
        claims, counts = write_and_count(
            _get_earliest_claims(attempts, existing_names),
            {"all": "true", "forestalling": _PREEMPTS_ARCHIVE},
        )
        next_preempted = claims.filter(_PREEMPTS_ARCHIVE).selectExpr(
            *FEED_FILE_KEY, "link_no AS forestalled_at"
        )
        converged = (
            counts["forestalling"] == 0
            if preempted is None
            else _same_rows(next_preempted, preempted)
        )
        if converged:
            return LandingPlan(
                feeds,
                existing_names,
                stage(_resolve_outcomes(attempts, claims)),
                claims,
                counts["all"],
            )
        preempted = next_preempted


def _fetch(
    links: DataFrame, existing_names: DataFrame, site_files: DataFrame
) -> DataFrame:
    """Join each link to its URL's response: an ``error`` or, for an archive, its member names.

    Archives are inspected during the scan, and only their listings are joined. If few links are
    not ``known``, as in most incremental runs, only their archives are opened.
    """
    links = links.withColumn("file_name", url_file_name("url"))
    links = links.withColumns(
        {
            "is_archive": is_zip("file_name"),
            "normalized_name": normalized_name("file_name"),
        }
    )
    links = links.join(
        existing_names.filter("known").drop("in_ledger"), FEED_FILE_KEY, "left"
    ).fillna({"known": False})
    origin_filters = {origin: f"origin = '{origin}'" for origin in ("main", "previous")}
    links, counts = write_and_count(links, {**origin_filters, "wanted": "NOT known"})
    log.info(
        "Found %d links on start pages and %d on previous-version pages; %d are not known",
        *counts.values(),
    )

    archive_bytes = when(_is_archive_url(), col("content")).alias("content")
    responses = site_files.filter("content IS NOT NULL").select(
        "url", expr("true AS responded"), archive_bytes
    )
    if counts["wanted"] <= MAX_BROADCAST_KEYS:
        responses = filter_by_key_hash(
            responses, links.filter("NOT known").select("url")
        )
    responses = stage(
        inspect_archives(responses)
        .withColumn("member_names", transform("members.member_path", base_name))
        .withColumn(
            "member_periods", array_distinct(transform("member_names", normalized_name))
        )
        .drop("content", "members")
    )
    fetched = salted_left_join(links, responses, ["url"], spread_by="link_no")
    return fetched.withColumn(
        "error", expr("IF(responded, error, 'The download failed')")
    )


def _is_archive_url() -> Column:
    return is_zip(url_file_name("url"))


def _with_previous_outcomes(
    links: DataFrame, previous_outcomes: DataFrame | None
) -> DataFrame:
    """Add ``was_covered`` and, for previously unpacked archives, ``periods_held`` from earlier runs."""
    if previous_outcomes is None:
        return links.selectExpr(
            "*", "false AS was_covered", "CAST(NULL AS ARRAY<STRING>) AS periods_held"
        )
    per_url = previous_outcomes.groupBy("feed_id", "url").agg(
        expr("bool_or(member_periods IS NULL) AS was_covered"),
        expr("max(member_periods) AS periods_held"),
    )
    return salted_left_join(links, per_url, ["feed_id", "url"], spread_by="link_no")


def _flag_attempts(fetched: DataFrame, preempted: DataFrame | None) -> DataFrame:
    """Add the ``works``, ``open`` and ``covered`` flags to each link.

    ``works`` means the link is not known and has no error. ``open`` additionally requires that
    no earlier archive member has claimed its file name.
    """
    links = fetched.selectExpr(
        "*", "NOT known AND error IS NULL AS works", "works AS open"
    )
    if preempted is not None:
        links = salted_left_join(links, preempted, FEED_FILE_KEY, spread_by="link_no")
        links = links.withColumn(
            "open", expr("works AND link_no <= coalesce(forestalled_at, link_no)")
        )
    archives = links.filter("is_archive AND (open OR periods_held IS NOT NULL)")
    links = with_covered(
        links,
        archives.withColumn(
            "member_periods", coalesce("periods_held", "member_periods")
        ),
    )
    return links.withColumn("covered", expr("covered OR was_covered IS TRUE"))


def _get_earliest_claims(attempts: DataFrame, existing_names: DataFrame) -> DataFrame:
    """Return the earliest claim per feed and file name. Members sort before their own archive."""
    eligible = attempts.filter("works AND NOT covered")
    link_claims = eligible.selectExpr(
        *FEED_FILE_KEY,
        "link_no",
        "url",
        "CAST(NULL AS INT) AS member_no",
        "IF(is_archive, NULL, data_dir || '/' || file_name) AS path",
        "IF(is_archive, 'archive', 'download') AS kind",
    )
    archives = eligible.filter("open AND is_archive").select(
        *FEED_FILE_KEY, "link_no", "url", "data_dir", "member_names"
    )
    members = first_row_per_key(archives, FEED_FILE_KEY, ["link_no"]).selectExpr(
        "feed_id",
        "link_no",
        "url",
        "data_dir",
        "posexplode(member_names) AS (place, file_name)",
    )
    member_claims = members.join(existing_names, FEED_FILE_KEY, "left_anti").selectExpr(
        *FEED_FILE_KEY,
        "link_no",
        "url",
        "place + 1",
        f"data_dir || '/{MEMBER_FOLDER}/' || file_name",
        "'member'",
    )
    order_by = ["link_no", isnull("member_no"), "member_no"]
    claims = link_claims.union(member_claims)
    return first_row_per_key(
        claims,
        FEED_FILE_KEY,
        order_by,
        last_archive_link="max(IF(path IS NULL, link_no, NULL))",
    )


def _resolve_outcomes(attempts: DataFrame, claims: DataFrame) -> DataFrame:
    """Derive each link's outcome from the final set of earliest claims."""
    claiming_links = claims.selectExpr(*FEED_FILE_KEY, "link_no AS claimed_at")
    member_counts = (
        claims.filter("member_no IS NOT NULL").groupBy("feed_id", "link_no").count()
    )
    links = salted_left_join(
        attempts, claiming_links, FEED_FILE_KEY, spread_by="link_no"
    ).join(member_counts, ["feed_id", "link_no"], "left")
    return links.selectExpr(
        "feed_id",
        "link_no",
        "url",
        "file_name",
        "normalized_name",
        """CASE WHEN known OR claimed_at < link_no THEN 'known'
                WHEN covered THEN 'covered'
                WHEN error IS NOT NULL THEN 'failed'
                WHEN is_archive THEN 'unpacked'
                ELSE 'downloaded' END AS outcome""",
        "CAST(IF(outcome = 'downloaded', 1, coalesce(count, 0)) AS INT) AS files_landed",
        "member_periods",
        "was_covered",
        "error",
    )


def _same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows. Neither may contain duplicates."""
    return (
        left.union(right).groupBy(*left.columns).count().filter("count = 1").isEmpty()
    )
