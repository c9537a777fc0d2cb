"""DuckDB SQL fragments for logic shared across queries."""

from __future__ import annotations

from collections.abc import Sequence


def as_int(expr: str) -> str:
    """Build a lenient cast to a 32-bit integer that truncates fractions and yields null on failure."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN try_cast(split_part({expr}, '.', 1) AS INTEGER) END"
    )


def as_time(expr: str) -> str:
    """Build an expression that converts raw epoch seconds to a UTC timestamp."""
    return f"make_timestamp(({as_int(expr)})::BIGINT * 1000000)"


def days_between(start: str, end: str) -> str:
    """Build an expression for the calendar days between two raw epoch timestamps."""
    return f"({as_time(end)}::DATE - {as_time(start)}::DATE)::INTEGER"


def lower(expr: str) -> str:
    """Build a full Unicode lowercase expression. DuckDB's built-in mishandles dotted capital I and final sigma."""
    return rf"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def tokens(expr: str) -> str:
    """Build an expression that splits text into a list of lowercase tokens."""
    return f"regexp_extract_all(coalesce({lower(expr)}, ''), '[a-z0-9_]+')"


def terms(source: str, text_column: str = "text") -> str:
    """Build a subquery that explodes `text_column` into one row per `term` occurrence, excluding stop words."""
    return f"""(
    SELECT * FROM (SELECT * EXCLUDE ({text_column}), unnest({tokens(text_column)}) AS term FROM {source})
    WHERE term NOT IN (SELECT lower(word) FROM stop_words))"""


def cells(source: str, columns: Sequence[str], keep: str = "") -> str:
    """Build a subquery that unpivots `columns` into `column_name` and `value`, preceded by the `keep` columns."""
    selects = (
        f"SELECT {keep} '{name}' AS column_name, {name} AS value FROM {source}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def auc(source: str, group_columns: str, score_column: str) -> str:
    """Build a subquery for `n_success`, `n_failure` and `auc` per group, using the rank-sum formula."""
    return f"""(
    SELECT {group_columns}, count(*) FILTER (final_status = 1) AS n_success, count(*) FILTER (final_status = 0) AS n_failure,
           (sum(mid_rank * final_status) - n_success * (n_success + 1) / 2) / nullif(n_success * n_failure, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_columns} ORDER BY {score_column})
                    + (count(*) OVER (PARTITION BY {group_columns}, {score_column}) - 1) / 2 AS mid_rank
          FROM {source})
    GROUP BY {group_columns})"""


DAYS_CAMPAIGN = days_between("launched_at", "deadline")
DAYS_PREP = days_between("created_at", "launched_at")
REPAIRED_COUNTRY = "CASE WHEN country = 'False' THEN currency ELSE country END"
VALID_CURRENCY = "CASE WHEN length(currency) = 3 THEN currency END"
JOINED_TEXT = (
    f"{lower('name')} || ' ' || {lower('description')} || ' ' || {lower('keywords')}"
)

CLEANED_COLUMNS = f"""
    project_id, {as_int("final_status")} AS final_status, {JOINED_TEXT} AS text,
    coalesce({DAYS_CAMPAIGN}, -1) AS days_campaign, coalesce({DAYS_PREP}, -1) AS days_prep,
    coalesce({as_int("goal")}, -1) AS goal,
    coalesce({REPAIRED_COUNTRY}, 'unknown') AS country, coalesce({VALID_CURRENCY}, 'unknown') AS currency"""

BUCKET = "(('0x' || left(md5('42:' || project_id), 8))::BIGINT % 100)::INTEGER"
SPLIT_NAME = f"CASE WHEN {BUCKET} < 80 THEN 'train' ELSE 'test' END"
LABELLED = "(SELECT * FROM prepared_campaigns WHERE final_status IN (0, 1))"
TRAINING_ROWS = f"(SELECT * FROM {LABELLED} WHERE {BUCKET} < 80)"
TEST_ROWS = f"(SELECT * FROM {LABELLED} WHERE {BUCKET} >= 80)"

# DuckDB relies on Parquet statistics, which ignore NaN, so a range filter alone does not exclude NaN.
HAS_PROBABILITY = "(probability BETWEEN 0 AND 1 AND NOT isnan(probability))"
LABELLED_SCORES = f"""(
    SELECT *, (probability > 0.3::DOUBLE)::INTEGER AS prediction FROM score_log
    WHERE final_status IN (0, 1) AND {HAS_PROBABILITY})"""

DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM campaign_feed)"
IS_LATEST_MESSAGE = "row_number() OVER (PARTITION BY project_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1"


def raw_feature_values(source: str, key: str = "project_id") -> str:
    """Build a subquery for each prepared row's unweighted features: `key`, `feature`, `amount`."""
    return f"""(
    SELECT {key}, 'term:' || term AS feature, count(*)::DOUBLE AS amount FROM {terms(source)} GROUP BY ALL
    UNION ALL SELECT {key}, 'days_campaign', coalesce(days_campaign, -1) FROM {source}
    UNION ALL SELECT {key}, 'days_prep', coalesce(days_prep, -1) FROM {source}
    UNION ALL SELECT {key}, 'goal', coalesce(goal, -1) FROM {source}
    UNION ALL SELECT {key}, 'country:' || coalesce(country, 'unknown'), 1 FROM {source}
    UNION ALL SELECT {key}, 'currency:' || coalesce(currency, 'unknown'), 1 FROM {source})"""


def contributions(source: str, key: str = "project_id") -> str:
    """Build a subquery for each feature's contribution to a prepared row's margin, using `saved_model`."""
    return f"""(
    SELECT {key}, feature, amount * if(feature LIKE 'term:%', coalesce(idf, 1), 1) * weight AS contribution
    FROM {raw_feature_values(source, key)} LEFT JOIN saved_model USING (feature))"""


def scores(source: str, key: str = "project_id") -> str:
    """Build a query that returns `key`, `margin`, `probability` and `prediction`, using `saved_model`."""
    return f"""
SELECT *, 1 / (1 + exp(-margin)) AS probability, (probability > 0.3::DOUBLE)::INTEGER AS prediction
FROM (SELECT {key}, coalesce(sum(contribution), 0)
                    + coalesce((SELECT weight FROM saved_model WHERE feature = 'intercept'), 0) AS margin
      FROM {contributions(source, key)} GROUP BY {key})"""
