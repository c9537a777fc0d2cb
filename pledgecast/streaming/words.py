"""Streaming word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgecast.operators.words import lowercase_word_counts
from pledgecast.schemas import BIGINT, STRING, build_schema
from pledgecast.streaming.job import StreamJob
from pledgecast.streaming.state import MAX_PARTS, CountTable


class WordFrequencies(StreamJob):
    """Maintains lowercase word counts. Each micro-batch writes only its own counts, without rereading earlier text."""

    COUNTS = build_schema(word=STRING, n_uses=BIGINT)

    def __init__(
        self, spark: SparkSession, folder: str, max_parts: int = MAX_PARTS
    ) -> None:
        super().__init__(spark, folder)
        self._counts = CountTable(
            spark, self.path("counts"), self.COUNTS, ["word"], max_parts
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("value")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.add(batch_id, lowercase_word_counts(batch_df))

    def result(self) -> DataFrame:
        return self._counts.read()
