"""``pyspark.ml`` Transformer wrappers, for users who compose the job as a Pipeline.

Each transformer only calls the DataFrame functions of this library; the work stays in
Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from threadlens import POST_KEY
from threadlens.plans.keywords import keyword_extraction, keyword_sentiment
from threadlens.plans.report import positive_only, project_report


class KeywordExtractor(Transformer):
    """Adds ``keywords`` and ``keywords_string`` to posts keyed by ``key`` with a text column."""

    def __init__(self, stop: list[str], k: int = 7, sep: str = ", ", key: list[str] | None = None):
        super().__init__()
        self.stop, self.k, self.sep, self.key = stop, k, sep, key or POST_KEY

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return keyword_extraction(dataset, self.stop, self.k, self.sep, self.key)


class KeywordSentimentScorer(Transformer):
    """Adds ``result_score_double``, the lexicon score of ``keywords_string``."""

    def __init__(self, lemmas: DataFrame, lexicon: DataFrame, key: list[str] | None = None):
        super().__init__()
        self.lemmas, self.lexicon, self.key = lemmas, lexicon, key or POST_KEY

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return keyword_sentiment(dataset, self.lemmas, self.lexicon, self.key)


class PositiveReport(Transformer):
    """Keeps strictly positive scores and projects the report columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return project_report(positive_only(dataset))
