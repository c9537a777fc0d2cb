"""Check text and categorical features against hand-computed examples and MLlib's feature transformers."""

from __future__ import annotations

import logging
import math
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover

from pledgecast.functions.text import Tokenizer
from pledgecast.jobs.word_report import build_word_report
from pledgecast.operators import features, terms, words
from pledgecast.operators.categories import CategoryIndex
from pledgecast.plans.features import random_split_unkeyed
from pledgecast.schemas import KEY, PREPARED_CAMPAIGNS, STRING, build_schema
from pledgecast.sources.tables import load, create_small_dataframe
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_records,
    collect_sorted_rows,
)

CAMPAIGNS = [
    ("t1", 1, "The red lamp, red!", 30, 10, 100, "US", "USD"),
    ("t2", 1, "A red lamp", 20, 5, 200, "US", "USD"),
    ("t3", 0, "Red jazz lamp", 30, 2, 900, "US", "USD"),
    ("t4", 0, "red jazz and vinyl", 60, 1, 800, "GB", "GBP"),
    ("t5", 1, "Red", 15, 7, 300, "GB", "GBP"),
    ("t6", 0, "the RED red", 45, 0, 700, "CA", "CAD"),
]


@pytest.fixture
def campaigns(spark):
    return create_small_dataframe(spark, CAMPAIGNS, PREPARED_CAMPAIGNS)


def create_string_dataframe(spark, *values, column="value"):
    return create_small_dataframe(
        spark, [(value,) for value in values], build_schema(**{column: STRING})
    )


def test_case_sensitive_and_case_insensitive_word_counts(spark):
    counts_df = words.word_counts(
        create_string_dataframe(
            spark, "Spark spark  data ", "", " data Spark", "  ", None
        )
    )
    assert collect_sorted_rows(counts_df) == [
        ("", 7, 3),
        ("Spark", 2, 2),
        ("data", 2, 2),
        ("spark", 1, 1),
    ]
    merged_df = words.merge_case_variants(counts_df)
    assert collect_sorted_rows(merged_df) == [
        ("", 7, 3, 1, ""),
        ("data", 2, 2, 1, "data"),
        ("spark", 3, 3, 2, "Spark"),
    ]


def test_word_report_returns_full_top_n_after_dropping_empty_word(
    spark, tmp_path, caplog
):
    (tmp_path / "story.txt").write_text("".join(f"w{i:02} \n" for i in range(30)))
    with caplog.at_level(logging.INFO, logger="pledgecast"):
        report = {
            (name, rank): word
            for name, rank, word, _ in collect_sorted_rows(
                build_word_report(spark, tmp_path)
            )
        }
    assert len(report) == 50
    assert (report["plain", 1], report["trimmed", 1], report["trimmed", 20]) == (
        "",
        "w00",
        "w19",
    )
    assert sum("preview" in message for message in caplog.messages) == 10


def test_default_tokenizer(spark):
    tokenizer = Tokenizer()
    assert len(tokenizer.stop_words) == 181
    text_df = create_string_dataframe(
        spark, "Café déjà-vu, I'll pay_2 $5", "", "!!", None, column="text"
    )
    first, *rest = collect_records(terms.with_tokens(text_df, tokenizer))
    assert first["tokens"] == ["caf", "d", "j", "vu", "i", "ll", "pay_2", "5"]
    assert first["terms"] == ["caf", "d", "j", "vu", "ll", "pay_2", "5"]
    assert all(row["tokens"] == row["terms"] == [] for row in rest)


def test_counts_terms_with_custom_token_pattern(spark):
    tokenizer = Tokenizer(("NO, THANKS",), pattern="[^;]+")
    text_df = create_string_dataframe(
        spark, "Déjà X;déjà x;déjà;no, thanks;(.*", column="text"
    )
    vocabulary_df = terms.fit_vocabulary(text_df, tokenizer).select("term", "slot")
    counts_df = terms.count_vocabulary_terms(text_df, [], tokenizer, vocabulary_df)
    assert collect_sorted_rows(counts_df) == [
        ("(.*", 1, 1),
        ("déjà x", 0, 2),
        ("déjà", 2, 1),
    ]


def test_vocabulary_respects_min_df_and_size(campaigns):
    expected = [
        ("red", 0, 8, 6),
        ("lamp", 1, 3, 3),
        ("jazz", 2, 2, 2),
        ("vinyl", 3, 1, 1),
    ]
    expected = [(*entry, math.log(7 / (entry[-1] + 1))) for entry in expected]
    assert_same_rows(
        collect_sorted_rows(terms.fit_vocabulary(campaigns, Tokenizer())), expected
    )
    assert_same_rows(
        collect_sorted_rows(terms.fit_vocabulary(campaigns, Tokenizer(), min_df=2)),
        expected[:3],
    )
    assert_same_rows(
        collect_sorted_rows(terms.fit_vocabulary(campaigns, Tokenizer(), size=2)),
        expected[:2],
    )


def test_vocabulary_truncation_breaks_ties_by_code_point(spark):
    text_df = create_string_dataframe(
        spark, *(f"w{i}" for i in range(3000)), "w999", column="text"
    ).repartition(5)
    vocabulary_df = terms.fit_vocabulary(text_df, Tokenizer(()), size=1500).orderBy(
        "slot"
    )
    assert [row.term for row in vocabulary_df.collect()] == [
        "w999",
        *sorted(f"w{i}" for i in range(3000))[:1499],
    ]


def test_tf_idf_matches_mllib(spark, small_dir):
    df = load(spark, small_dir, "prepared_campaigns")
    stages = [
        RegexTokenizer(pattern=r"\W+", inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        CountVectorizer(inputCol="terms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(df.fillna(""))
    vocabulary = pipeline_model.stages[2].vocabulary
    expected = [
        (row[KEY], vocabulary[index], float(weight))
        for row in pipeline_model.transform(df.fillna(""))
        .select(KEY, "weights")
        .collect()
        for index, weight in zip(row.weights.indices, row.weights.values)
    ]
    tf_idf_df = terms.tf_idf(
        df, [KEY], Tokenizer(), terms.fit_vocabulary(df, Tokenizer())
    )
    assert_same_rows(collect_sorted_rows(tf_idf_df.drop("n_uses")), expected)


def test_assembles_feature_vector(campaigns):
    feature_space = features.fit_feature_space(campaigns, Tokenizer())
    vector_df = features.assemble(
        campaigns.filter("project_id = 't4'"), [], Tokenizer(), feature_space
    )
    assert_same_rows(
        collect_sorted_rows(vector_df),
        [
            (2, "term:jazz", math.log(7 / 3)),
            (3, "term:vinyl", math.log(7 / 2)),
            (4, "days_campaign", 60.0),
            (5, "days_prep", 1.0),
            (6, "goal", 800.0),
            (8, "country:GB", 1.0),
            (11, "currency:GBP", 1.0),
        ],
    )


def test_one_hot_with_and_without_drop_last(spark, campaigns):
    index = CategoryIndex.fit(campaigns, ["country"])
    df = create_string_dataframe(spark, "CA", "GB", "US", "ZZ", column="country")
    assert collect_sorted_rows(index.one_hot(df, on_unseen="ignore")) == [
        ("CA", None, 2),
        ("GB", 1, 2),
        ("US", 0, 2),
        ("ZZ", None, 2),
    ]
    assert collect_sorted_rows(
        index.one_hot(df, drop_last=False, on_unseen="ignore")
    ) == [
        ("CA", 2, 3),
        ("GB", 1, 3),
        ("US", 0, 3),
        ("ZZ", None, 3),
    ]


def test_unseen_category_raises_by_default(spark, campaigns):
    unseen_df = create_dataframe(
        spark, [{"country": "ZZ", "currency": "USD"}], PREPARED_CAMPAIGNS
    )
    with pytest.raises(SparkRuntimeException, match="unseen country: ZZ"):
        CategoryIndex.fit(campaigns).number(unseen_df).collect()


def test_random_split_preserves_rows_and_approximates_train_ratio(spark, medium_dir):
    split_df = random_split_unkeyed(spark, medium_dir)
    raw_df = load(spark, medium_dir, "raw_campaigns").select(*split_df.columns[:-1])
    assert collect_sorted_rows(split_df.drop("split_name")) == collect_sorted_rows(
        raw_df
    )
    split_counts = Counter(row.split_name for row in split_df.collect())
    assert set(split_counts) == {"train", "test"}
    assert abs(split_counts["train"] - 0.8 * split_counts.total()) <= 2 * math.sqrt(
        split_counts.total()
    )
