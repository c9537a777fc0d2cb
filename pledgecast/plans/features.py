"""Feature engineering for prepared campaigns: splitting, tokenization, vocabulary fitting and vectorization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from pledgecast.functions.text import Tokenizer
from pledgecast.operators import features, sketches, terms
from pledgecast.operators.categories import CategoryIndex
from pledgecast.operators.splitting import TEST_SPLIT, labelled, with_random_split
from pledgecast.plans import sql
from pledgecast.schemas import CATEGORICAL_FEATURES, KEY, LABEL
from pledgecast.sources.tables import load, load_tokenizer


def _load_campaigns_and_tokenizer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Tokenizer]:
    return load(spark, data_dir, "prepared_campaigns"), load_tokenizer(spark, data_dir)


def _load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "prepared_campaigns").select(
        KEY, *CATEGORICAL_FEATURES
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each campaign to the training or test set using a deterministic 80/20 split."""
    campaigns_df = load(spark, data_dir, "prepared_campaigns")
    return campaigns_df.select(
        KEY,
        LABEL,
        TEST_SPLIT.bucket().alias("bucket"),
        TEST_SPLIT.side().alias("split_name"),
    )


TRAIN_TEST_SPLIT_SQL = f"""
SELECT project_id, final_status, {sql.BUCKET} AS bucket, {sql.SPLIT_NAME} AS split_name FROM prepared_campaigns"""


def random_split_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a random 80/20 split to the raw table, which has no unique key to hash."""
    return with_random_split(
        load(spark, data_dir, "raw_campaigns").select(KEY, "name", LABEL)
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's tokens and the terms remaining after stop word removal."""
    return terms.with_tokens(*_load_campaigns_and_tokenizer(spark, data_dir)).select(
        KEY,
        array_join("tokens", " ").alias("tokens"),
        array_join("terms", " ").alias("terms"),
        F.size("tokens").alias("n_tokens"),
        F.size("terms").alias("n_terms"),
    )


TOKENIZE_TEXT_SQL = f"""
SELECT project_id, coalesce(array_to_string(every, ' '), '') AS tokens,
       coalesce(array_to_string(kept, ' '), '') AS terms, len(every)::INTEGER AS n_tokens, len(kept)::INTEGER AS n_terms
FROM (SELECT *, list_filter(every, lambda token: NOT list_contains(stop_list, token)) AS kept
      FROM (SELECT project_id, {sql.tokens("text")} AS every,
                   (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
            FROM prepared_campaigns))"""


def regex_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase tokens from `tokenize_text`, including stop words."""
    return tokenize_text(spark, data_dir).select(KEY, "tokens", "n_tokens")


REGEX_TOKENIZE_SQL = f"SELECT project_id, tokens, n_tokens FROM ({TOKENIZE_TEXT_SQL})"


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered terms from `tokenize_text` and the number of stop words removed."""
    return tokenize_text(spark, data_dir).selectExpr(
        KEY, "terms", "n_tokens - n_terms AS n_removed"
    )


REMOVE_STOP_WORDS_SQL = f"SELECT project_id, terms, n_tokens - n_terms AS n_removed FROM ({TOKENIZE_TEXT_SQL})"


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary on the campaign texts, with each term's vector index and inverse document frequency."""
    return terms.fit_vocabulary(*_load_campaigns_and_tokenizer(spark, data_dir))


def _vocabulary_sql(source: str, size: int = 262_144, min_df: int = 1) -> str:
    return f"""
SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INTEGER AS slot, count(*) AS n_uses,
       count(DISTINCT project_id) AS n_campaigns, ln(((SELECT count(*) FROM {source}) + 1) / (n_campaigns + 1)) AS idf
FROM {sql.terms(source)}
GROUP BY term HAVING n_campaigns >= {min_df} QUALIFY slot < {size}"""


def _counts_sql(vocabulary_query: str) -> str:
    return f"""
SELECT project_id, term, slot, count(*) AS n_uses
FROM {sql.terms("prepared_campaigns")} JOIN ({vocabulary_query}) USING (term)
GROUP BY ALL"""


VOCABULARY_FIT_SQL = _vocabulary_sql("prepared_campaigns")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary coverage at each minimum document frequency, to help choose `min_df` before training."""
    return terms.vocabulary_coverage(*_load_campaigns_and_tokenizer(spark, data_dir))


VOCABULARY_COVERAGE_SQL = f"""
WITH uses AS (
    SELECT project_id, term, count(DISTINCT project_id) OVER (PARTITION BY term) AS df
    FROM {sql.terms("prepared_campaigns")}),
widest AS (SELECT max(df) AS df FROM uses GROUP BY project_id)
SELECT df AS min_df, (sum(count(DISTINCT term)) OVER (ORDER BY df DESC))::BIGINT AS n_terms,
       sum(count(*)) OVER (ORDER BY df DESC) / sum(count(*)) OVER () AS use_share,
       (SELECT count(*) FROM widest WHERE widest.df >= uses.df) AS n_campaigns
FROM uses
GROUP BY df"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per country and overall, to size a model before fitting it."""
    return sketches.estimate_vocabulary_sizes(
        *_load_campaigns_and_tokenizer(spark, data_dir)
    )


def term_counts(
    spark: SparkSession,
    data_dir: str,
    size: int = terms.VOCABULARY_SIZE,
    min_df: int = 1,
) -> DataFrame:
    """Count each campaign's terms using a vocabulary fitted on the same texts."""
    campaigns_df, tokenizer = _load_campaigns_and_tokenizer(spark, data_dir)
    vocabulary_df = terms.fit_vocabulary(campaigns_df, tokenizer, size, min_df).select(
        "term", "slot"
    )
    return terms.count_vocabulary_terms(campaigns_df, [KEY], tokenizer, vocabulary_df)


TERM_COUNTS_SQL = _counts_sql(VOCABULARY_FIT_SQL)


def term_counts_pruned(
    spark: SparkSession, data_dir: str, size: int = 3, min_df: int = 2
) -> DataFrame:
    """Run `term_counts` with the `size` most frequent terms that appear in at least `min_df` campaigns."""
    return term_counts(spark, data_dir, size, min_df)


TERM_COUNTS_PRUNED_SQL = _counts_sql(
    _vocabulary_sql("prepared_campaigns", size=3, min_df=2)
)


def term_counts_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's terms using the supplied `term_list` instead of fitting a vocabulary."""
    campaigns_df, tokenizer = _load_campaigns_and_tokenizer(spark, data_dir)
    return terms.count_vocabulary_terms(
        campaigns_df, [KEY], tokenizer, load(spark, data_dir, "term_list")
    )


TERM_COUNTS_FIXED_SQL = _counts_sql("SELECT * FROM term_list")


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and TF-IDF weights for each campaign."""
    campaigns_df, tokenizer = _load_campaigns_and_tokenizer(spark, data_dir)
    return terms.tf_idf(
        campaigns_df, [KEY], tokenizer, terms.fit_vocabulary(campaigns_df, tokenizer)
    )


TF_IDF_SQL = f"""
SELECT project_id, term, count(*) AS n_uses, count(*) * idf AS weight
FROM {sql.terms("prepared_campaigns")} JOIN ({VOCABULARY_FIT_SQL}) USING (term)
GROUP BY project_id, term, idf"""


def index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency-ordered index and campaign count for each country and currency."""
    return CategoryIndex.fit(_load_categories(spark, data_dir)).table


INDEX_AUDIT_SQL = f"""
SELECT column_name, coalesce(value, 'unknown') AS category,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index,
       count(*) AS n_rows
FROM {sql.cells("prepared_campaigns", CATEGORICAL_FEATURES)}
GROUP BY column_name, category"""


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each campaign's country and currency as category indices."""
    categories_df = _load_categories(spark, data_dir)
    return (
        CategoryIndex.fit(categories_df)
        .number(categories_df)
        .drop(*CATEGORICAL_FEATURES)
    )


INDEX_CATEGORIES_SQL = f"""
WITH numbers AS ({INDEX_AUDIT_SQL})
SELECT project_id, a.category_index AS country_index, b.category_index AS currency_index
FROM prepared_campaigns
JOIN numbers a ON a.column_name = 'country' AND a.category = coalesce(country, 'unknown')
JOIN numbers b ON b.column_name = 'currency' AND b.category = coalesce(currency, 'unknown')"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each campaign's country and currency, dropping the least frequent category."""
    categories_df = _load_categories(spark, data_dir)
    return (
        CategoryIndex.fit(categories_df)
        .one_hot(categories_df)
        .drop(*CATEGORICAL_FEATURES)
    )


ONE_HOT_SQL = f"""
SELECT project_id, nullif(country_index, country_size) AS country_slot, country_size,
       nullif(currency_index, currency_size) AS currency_slot, currency_size
FROM (SELECT *, max(country_index) OVER () AS country_size, max(currency_index) OVER () AS currency_size
      FROM ({INDEX_CATEGORIES_SQL}))"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble training and test feature vectors, fitting the feature space on the training set only."""
    campaigns_df, tokenizer = _load_campaigns_and_tokenizer(spark, data_dir)
    labelled_df = labelled(campaigns_df).withColumn("split_name", TEST_SPLIT.side())
    feature_space = features.fit_feature_space(
        labelled_df.filter(TEST_SPLIT.is_training()), tokenizer
    )
    return features.assemble(labelled_df, [KEY, "split_name"], tokenizer, feature_space)


FEATURE_SPACE = f"""(
SELECT feature, idf, (row_number() OVER (ORDER BY block, n DESC, feature) - 1)::INTEGER AS slot
FROM (SELECT 0 AS block, 'term:' || term AS feature, n_uses AS n, idf FROM ({_vocabulary_sql(sql.TRAINING_ROWS)})
      UNION ALL VALUES (1, 'days_campaign', 0, 1), (2, 'days_prep', 0, 1), (3, 'goal', 0, 1)
      UNION ALL SELECT 4, 'country:' || coalesce(country, 'unknown'), count(*), 1 FROM {sql.TRAINING_ROWS} GROUP BY 2
      UNION ALL SELECT 5, 'currency:' || coalesce(currency, 'unknown'), count(*), 1 FROM {sql.TRAINING_ROWS} GROUP BY 2)
)"""
ASSEMBLE_FEATURES_SQL = f"""
SELECT project_id, {sql.SPLIT_NAME} AS split_name, slot, feature, amount * idf AS feature_value
FROM {sql.raw_feature_values(sql.LABELLED)} JOIN {FEATURE_SPACE} USING (feature)
WHERE feature_value != 0"""


def feature_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and range on the training set for standardization."""
    campaigns_df, tokenizer = _load_campaigns_and_tokenizer(spark, data_dir)
    train_df, _ = TEST_SPLIT.apply(labelled(campaigns_df))
    return features.scale_statistics(
        train_df, tokenizer, features.fit_feature_space(train_df, tokenizer)
    )


FEATURE_SCALE_STATS_SQL = f"""
SELECT feature, count(x) AS n_nonzero, coalesce(sum(x), 0) / n AS mean_value,
       sqrt(greatest(coalesce(sum(x * x), 0) - n * mean_value ** 2, 0) / greatest(n - 1, 1)) AS std_dev,
       least(min(x), if(count(x) < n, 0, NULL)) AS min_value, greatest(max(x), if(count(x) < n, 0, NULL)) AS max_value
FROM (SELECT feature, (SELECT count(*) FROM {sql.TRAINING_ROWS}) AS n FROM {FEATURE_SPACE})
LEFT JOIN (SELECT feature, feature_value AS x FROM ({ASSEMBLE_FEATURES_SQL}) WHERE split_name = 'train') USING (feature)
WHERE n > 0
GROUP BY feature, n"""


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report terms, countries and currencies that appear in the test set but not in the training set."""
    campaigns_df, tokenizer = _load_campaigns_and_tokenizer(spark, data_dir)
    return features.find_unseen_values(
        labelled(campaigns_df), TEST_SPLIT.is_training(), tokenizer
    )


def _values_sql(source: str) -> str:
    return f"""(
    SELECT project_id, 'term' AS kind, term AS unseen_value FROM {sql.terms(source)}
    UNION SELECT project_id, column_name, coalesce(value, 'unknown')
          FROM {sql.cells(source, CATEGORICAL_FEATURES, keep="project_id,")})"""


UNSEEN_VALUE_REPORT_SQL = f"""
SELECT kind, unseen_value, count(*) AS n_campaigns
FROM {_values_sql(sql.TEST_ROWS)} ANTI JOIN {_values_sql(sql.TRAINING_ROWS)} USING (kind, unseen_value)
GROUP BY ALL"""
