"""Word and term frequency queries over campaign stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, posexplode, size

from pledgecast.functions import text
from pledgecast.jobs import word_report as word_report_job
from pledgecast.operators import profiling, sketches, stories, words
from pledgecast.plans import sql
from pledgecast.plans.exports import story_folder
from pledgecast.sources.tables import load, load_tokenizer

TOP_WORDS = 10


def _load_story_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "story_lines")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten story lines, both in full and truncated."""
    return profiling.preview(
        _load_story_lines(spark, data_dir).select("line_id", "value"), ["line_id"]
    )


PREVIEW_ROWS_SQL = """
SELECT line_id, value, if(length(value) > 20, left(value, 17) || '...', value) AS short_value
FROM story_lines ORDER BY line_id LIMIT 10"""


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on single spaces and return its total and trailing empty word counts, first and last word."""
    split_df = _load_story_lines(spark, data_dir).withColumn(
        "words", text.words("value")
    )
    return split_df.select(
        "line_id",
        size("words").alias("n_words"),
        text.count_trailing_empty_words("value").alias("n_trailing"),
        element_at("words", 1).alias("first_word"),
        element_at("words", -1).alias("last_word"),
    )


_TRIMMED_WORDS = "CASE WHEN regexp_full_match(value, ' +') THEN [] ELSE string_split(rtrim(value, ' '), ' ') END"
SPLIT_WORDS_SQL = f"""
SELECT line_id, len(words)::INTEGER AS n_words, (len(words) - len({_TRIMMED_WORDS}))::INTEGER AS n_trailing,
       words[1] AS first_word, words[-1] AS last_word
FROM (SELECT *, string_split(value, ' ') AS words FROM story_lines)"""


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per word, with its zero-based position."""
    return _load_story_lines(spark, data_dir).select(
        "line_id", posexplode(text.words("value")).alias("place", "word")
    )


EXPLODE_WORDS_SQL = """
SELECT line_id, (generate_subscripts(words, 1) - 1)::INTEGER AS place, unnest(words) AS word
FROM (SELECT line_id, string_split(value, ' ') AS words FROM story_lines)"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-sensitive counts of all words, with and without each line's trailing empty words."""
    return words.word_counts(_load_story_lines(spark, data_dir))


_OCCURRENCES = "(SELECT unnest(string_split(value, ' ')) AS word FROM story_lines)"
_TRIMMED_OCCURRENCES = f"(SELECT unnest({_TRIMMED_WORDS}) AS word FROM story_lines)"
WORD_COUNT_SQL = f"""
SELECT word, count(*) FILTER (is_plain) AS n_uses, count(*) FILTER (NOT is_plain) AS n_trimmed
FROM (SELECT word, true AS is_plain FROM {_OCCURRENCES} UNION ALL SELECT word, false FROM {_TRIMMED_OCCURRENCES})
GROUP BY word"""


def word_count_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts using Java's split semantics, which drop trailing empty strings."""
    return (
        word_count(spark, data_dir)
        .filter("n_trimmed > 0")
        .selectExpr("word", "n_trimmed AS n_uses")
    )


WORD_COUNT_TRIMMED_SQL = (
    f"SELECT word, count(*) AS n_uses FROM {_TRIMMED_OCCURRENCES} GROUP BY word"
)


def word_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-insensitive word counts with each word's most frequent case variant."""
    return words.merge_case_variants(word_count(spark, data_dir)).drop("n_trimmed")


WORD_COUNT_FOLDED_SQL = f"""
SELECT {sql.lower("spelling")} AS word, sum(n)::BIGINT AS n_uses, count(*) AS n_spellings,
       first(spelling ORDER BY n DESC, spelling) AS top_spelling
FROM (SELECT word AS spelling, count(*) AS n FROM {_OCCURRENCES} GROUP BY word)
GROUP BY 1"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words, counted case-sensitively."""
    return words.top_words(word_count(spark, data_dir), TOP_WORDS)


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS place, word, count(*) AS n_uses
FROM {_OCCURRENCES} GROUP BY word QUALIFY place <= {TOP_WORDS}"""


def word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on the story files: top words in original case and lowercase, for both split modes."""
    return word_report_job.build_word_report(spark, story_folder(spark, data_dir))


WORD_REPORT_SQL = f"""
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, word)::INTEGER AS place,
       word, count(*) AS n_uses
FROM (SELECT 'plain' AS list_name, word FROM {_OCCURRENCES}
      UNION ALL SELECT 'trimmed', word FROM {_TRIMMED_OCCURRENCES}
      UNION ALL SELECT 'plain_folded', {sql.lower("word")} FROM {_OCCURRENCES}
      UNION ALL SELECT 'trimmed_folded', {sql.lower("word")} FROM {_TRIMMED_OCCURRENCES})
GROUP BY list_name, word
QUALIFY place <= if(list_name = 'trimmed', 20, 10)"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which lowercased words make up at least 0.1% of the text, without counting rare words."""
    return sketches.estimate_frequent_words(
        words.explode_lowercase_words(_load_story_lines(spark, data_dir))
    )


def story_words_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare story term frequencies between funded and failed campaigns."""
    campaigns_df = load(spark, data_dir, "prepared_campaigns")
    return stories.terms_by_outcome(
        _load_story_lines(spark, data_dir),
        campaigns_df,
        load_tokenizer(spark, data_dir),
    )


STORY_WORDS_BY_OUTCOME_SQL = f"""
SELECT final_status, term, count(*) AS n_uses, count(DISTINCT project_id) AS n_campaigns,
       count(*) / sum(count(*)) OVER (PARTITION BY final_status) AS use_share
FROM {sql.terms("story_lines", "value")} JOIN {sql.LABELLED} USING (project_id)
GROUP BY final_status, term"""


def story_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms of each story by TF-IDF."""
    return stories.top_terms(
        _load_story_lines(spark, data_dir), load_tokenizer(spark, data_dir)
    )


STORY_TOP_TERMS_SQL = f"""
SELECT project_id, row_number() OVER (PARTITION BY project_id ORDER BY weight DESC, term)::INTEGER AS place,
       term, n_uses, weight
FROM (SELECT project_id, term, count(*) AS n_uses,
             count(*) * ln(((SELECT count(DISTINCT project_id) FROM story_lines) + 1)
                           / (count(*) OVER (PARTITION BY term) + 1)) AS weight
      FROM {sql.terms("story_lines", "value")}
      GROUP BY project_id, term)
QUALIFY place <= 5"""
