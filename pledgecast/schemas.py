"""Schemas of the campaign tables and column groups shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are stored as UTC without a zone. Reading them as NTZ keeps results independent of the session time zone.
UTC_TIME = TimestampNTZType()

KEY = "project_id"
LABEL = "final_status"

TEXT_COLUMNS = ("name", "description", "keywords")
TIME_COLUMNS = ("created_at", "launched_at", "deadline")
MEASURE_COLUMNS = (
    "goal",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
)
NUMERIC_COLUMNS = (*MEASURE_COLUMNS, LABEL)
SUMMARY_COLUMNS = ("goal", "backers_count", LABEL)
UNINFORMATIVE_COLUMNS = ("disable_communication",)
LEAKAGE_COLUMNS = ("backers_count", "state_changed_at")

# A campaign's latest message has the highest values in these columns. Nulls sort as oldest.
MESSAGE_ORDER_COLUMNS = ("changed_at", "feed_id")

NUMERIC_FEATURES = ("days_campaign", "days_prep", "goal")
CATEGORICAL_FEATURES = ("country", "currency")

MISSING_NUMBER = -1
MISSING_CATEGORY = "unknown"


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by nullable `columns`."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RAW_CAMPAIGNS = build_schema(
    project_id=STRING,
    name=STRING,
    description=STRING,
    goal=STRING,
    keywords=STRING,
    disable_communication=STRING,
    country=STRING,
    currency=STRING,
    deadline=STRING,
    state_changed_at=STRING,
    created_at=STRING,
    launched_at=STRING,
    backers_count=STRING,
    final_status=STRING,
)
PREPARED_CAMPAIGNS = build_schema(
    project_id=STRING,
    final_status=INT,
    text=STRING,
    days_campaign=INT,
    days_prep=INT,
    goal=INT,
    country=STRING,
    currency=STRING,
)
CAMPAIGN_FEED = build_schema(
    *build_schema(feed_id=BIGINT, changed_at=UTC_TIME, received_at=UTC_TIME),
    *RAW_CAMPAIGNS,
)
# Cleaned messages: multiple versions per campaign, with the ordering columns that identify the latest.
PREPARED_MESSAGES = build_schema(
    CAMPAIGN_FEED["feed_id"], *PREPARED_CAMPAIGNS, CAMPAIGN_FEED["changed_at"]
)
CAMPAIGN_CSV = build_schema(line_id=BIGINT, file_name=STRING, line=STRING)
STORY_LINES = build_schema(line_id=BIGINT, project_id=STRING, value=STRING)
SCORE_LOG = build_schema(
    score_id=BIGINT,
    project_id=STRING,
    model_name=STRING,
    scored_at=UTC_TIME,
    probability=DOUBLE,
    final_status=INT,
)
MODEL_WEIGHTS = build_schema(feature=STRING, weight=DOUBLE, idf=DOUBLE)
STOP_WORDS = build_schema(word=STRING)
TERM_LIST = build_schema(term=STRING, slot=INT)

RAW_COLUMNS = tuple(RAW_CAMPAIGNS.names)
PREPARED_COLUMNS = tuple(PREPARED_CAMPAIGNS.names)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing all missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"missing columns: {', '.join(missing)}; found: {', '.join(df.columns)}"
        )
    return df


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Validate that `df` has the columns and types of `schema`. Zoned timestamps are accepted as `UTC_TIME`."""
    require_columns(df, schema.names)
    actual_types = {
        field.name: UTC_TIME if field.dataType == TimestampType() else field.dataType
        for field in df.schema
    }
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType
    ]
    if mismatches:
        raise SchemaError(f"wrong column types: {'; '.join(mismatches)}")
