"""Split text into words (for frequency tables) and into tokens and terms (for the model)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    substring,
    substring_index,
    when,
)

# ASCII letters, digits and underscore; accents and apostrophes separate tokens.
TOKEN_PATTERN = r"\w+"
# Tokens are lowercase regardless of the pattern, so an uppercase letter is a safe delimiter.
_TOKEN_END = "X"


def concat_text(first: Column | str, *others: Column | str) -> Column:
    """Concatenate the columns with single spaces. The result is null if any input is null."""
    return concat(first, *(part for col in others for part in (lit(" "), col)))


def words(line: Column | str) -> Column:
    """Split the line on single spaces, preserving empty words and other whitespace."""
    return split(line, " ")


def count_trailing_empty_words(line: Column | str) -> Column:
    """Count the trailing empty words that trimming would drop. An empty line keeps its one empty word."""
    length = octet_length(line)
    trimmed_length = octet_length(rtrim(line))
    return when((trimmed_length == 0) & (length > 0), length + 1).otherwise(
        length - trimmed_length
    )


def truncate_text(text: Column | str, width: int) -> Column:
    """Truncate text longer than `width` characters to that width, including a trailing '...'."""
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return coalesce(when(F.length(text) > width, truncated), text)


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's 181 default English stop words. Requires an active session."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


@dataclass(frozen=True)
class Tokenizer:
    """Regex tokenizer. Tokens are matches of `pattern` in lowercased text; terms are tokens that are not stop words."""

    stop_words: tuple[str, ...] = field(default_factory=english_stop_words)
    pattern: str = TOKEN_PATTERN

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "stop_words",
            tuple(sorted({word.lower() for word in self.stop_words})),
        )

    def tokens(self, text: Column | str) -> Column:
        """Return all tokens in order, including duplicates. Null text yields an empty array."""
        return regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.pattern), 0)

    def token_runs(self, text: Column | str) -> Column:
        """Return one entry per distinct token; `run_token` and `run_length` extract the token and its count.

        Sorting makes equal tokens adjacent and a regex extracts each run. Unlike higher-order array functions
        this supports codegen, and unlike `groupBy` it needs no shuffle.
        """
        joined_tokens = concat(
            array_join(sort_array(self.tokens(text)), _TOKEN_END), lit(_TOKEN_END)
        )
        return regexp_extract_all(
            joined_tokens, lit(rf"([^{_TOKEN_END}]++{_TOKEN_END})\1*+"), 0
        )

    def is_term(self, token_expr: str) -> Column:
        """Return whether the token in `token_expr`, a column name or SQL expression, is not a stop word."""
        return expr(self._is_term_sql(token_expr))

    def terms(self, tokens_col: str) -> Column:
        """Remove stop words from the array column `tokens_col`, preserving order and duplicates."""
        return expr(f"filter({tokens_col}, token -> {self._is_term_sql('token')})")

    def _is_term_sql(self, token_expr: str) -> str:
        # Column.isin calls the JVM several times per word. Hexadecimal literals need no escaping.
        literals = ", ".join(
            f"string(X'{word.encode().hex()}')" for word in self.stop_words
        )
        return f"{token_expr} NOT IN ({literals})" if literals else "true"


def run_token(run: Column | str) -> Column:
    """Extract the token from a `Tokenizer.token_runs` entry."""
    return substring_index(run, _TOKEN_END, 1)


def run_length(run: Column | str) -> Column:
    """Return the token count of a `Tokenizer.token_runs` entry."""
    return (octet_length(run) / (octet_length(run_token(run)) + 1)).cast("bigint")
