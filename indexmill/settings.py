"""Configuration for link discovery, file layout, cleaning, the warehouse and streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column

DEFAULT_TOLERANCE = 0.001


@dataclass(frozen=True)
class LinkSettings:
    """Settings for matching links on a publisher's pages.

    A data link's URL contains one of ``search_terms`` and ends in one of ``file_types``.
    A link to previous editions has a search term in its URL and one of ``previous_terms``
    (case-insensitive) in its text.
    """

    search_terms: Sequence[str] = ("upload-itemindices", "/itemindices")
    file_types: Sequence[str] = (".csv", ".xlsx", ".zip")
    previous_terms: Sequence[str] = ("previous versions",)


@dataclass(frozen=True)
class Field:
    """Mapping from a required source header to a target column name and SQL type."""

    header: str
    name: str
    type: str = "string"


@dataclass(frozen=True)
class FileLayout:
    """Accepted data file extensions and the columns to read from those files."""

    fields: Sequence[Field] = (
        Field("INDEX_DATE", "index_date", "bigint"),
        Field("ITEM_ID", "item_id"),
        Field("ITEM_DESC", "item_desc"),
        Field("ALL_GM_INDEX", "item_index", "double"),
    )
    extensions: Sequence[str] = (".csv", ".xlsx")


@dataclass(frozen=True)
class Rule:
    """A validation condition (SQL string or Column) and the rejection reason for rows that fail it.

    A condition that evaluates to null counts as a failure, so nulls cannot bypass validation.
    """

    reason: str
    condition: str | Column


# Standard validation rules for index rows, in evaluation order.
DATE_RULES = (
    Rule("Missing date", "index_date IS NOT NULL"),
    Rule("Invalid date format", "index_date BETWEEN 100000 AND 999999"),
    Rule("Invalid month", "index_date % 100 BETWEEN 1 AND 12"),
)
ID_RULES = (Rule("Missing item ID", "item_id IS NOT NULL"),)
DESCRIPTION_RULES = (
    Rule("Missing or Empty description", "item_desc IS NOT NULL"),
    # The range check short-circuits the regex in the common case of a visible ASCII first character.
    Rule(
        "Empty description after trimming",
        r"item_desc BETWEEN '!' AND '~' OR item_desc RLIKE r'\P{IsWhite_Space}'",
    ),
)
VALUE_RULES = (Rule("Invalid index value", "item_index > 0"),)
STANDARD_RULES = DATE_RULES + ID_RULES + DESCRIPTION_RULES + VALUE_RULES
DUPLICATE_REASON = "Duplicate entries"


@dataclass(frozen=True)
class CleanSettings:
    """Settings for row validation and deduplication.

    Rows that pass ``rules`` are deduplicated on ``duplicate_key``; an empty key disables
    deduplication. ``month_column`` holds YYYYMM values and is converted to the string column
    ``date``; set it to None for layouts without such a column.
    """

    rules: Sequence[Rule] = STANDARD_RULES
    duplicate_key: Sequence[str] = ("item_id", "index_date")
    month_column: str | None = "index_date"


@dataclass(frozen=True)
class StarLayout:
    """Star schema with an entity table keyed by ID and a measurement table keyed by date and ID.

    Column names map to SQL types. A ``float`` value counts as changed when it differs by more
    than ``tolerance``; other types are compared exactly.

    A load rewrites only the affected partitions. Entities are hash-bucketed by ID. Measurements
    are partitioned by ``"month"`` or ``"year"`` and bucketed within each period. Choose bucket
    counts that keep each partition under a few hundred megabytes.
    """

    id_column: str = "item_id"
    date_column: str = "date"
    entity_columns: Mapping[str, str] = field(
        default_factory=lambda: {"item_desc": "string"}
    )
    measurement_columns: Mapping[str, str] = field(
        default_factory=lambda: {"item_index": "float"}
    )
    entity_table: str = "items"
    measurement_table: str = "indices"
    tolerance: float = DEFAULT_TOLERANCE
    stored_by: str = "month"
    entity_buckets: int = 8
    measurement_buckets: int = 1

    def __post_init__(self) -> None:
        # Databases accept VARCHAR without a length, but Spark does not, so map it to string.
        for attr_name in ("entity_columns", "measurement_columns"):
            columns = getattr(self, attr_name).items()
            spark_types = {
                column: "string" if dtype.lower() == "varchar" else dtype
                for column, dtype in columns
            }
            object.__setattr__(self, attr_name, spark_types)


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size, trigger and retention settings for a stream.

    Each micro-batch reads about ``batch_bytes`` of input. With a trigger ``interval``, such as
    "5 minutes", the stream runs until stopped; without one it ends after processing all available
    data. Directories written by the running stream are deleted once they have been unused for
    ``keep_versions`` batches, so readers must finish within that retention window.
    """

    batch_bytes: int = 1 << 40
    interval: str | None = None
    keep_versions: int = 100


AVAILABLE_NOW = StreamSettings()
INDEX_LINKS = LinkSettings()
INDEX_FILES = FileLayout()
INDEX_CLEANING = CleanSettings()
INDEX_STAR = StarLayout()
