"""Document quality scoring, trained on a set of trusted documents and the unlabelled corpus."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.pu_learning import LinearClassifier, train_pu_classifier
from tastemesh.llm.staging import materialize_to_parquet
from tastemesh.llm.text_features import text_features

THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A positive-unlabelled classifier on ``text_features``, with its training corpus's features.

    Scores depend only on the text, so duplicate rows get the same score. Null text is treated as
    empty. Long texts are not truncated, and scoring cost is linear in text length.
    """

    classifier: LinearClassifier
    corpus: DataFrame

    @classmethod
    def fit(
        cls, documents_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
    ) -> "QualityModel":
        """Train a model to distinguish trusted documents from the full corpus, without sampling.

        Every row is an unlabelled example, and rows with a trusted id are also positives. Null,
        unknown and duplicate trusted ids are ignored. If no row is trusted, every text scores 0.

        Args:
            trusted_df: the ``doc_id`` values of an unbiased sample of high-quality documents.
            prior: the fraction of high-quality documents in the corpus; estimated by default.
        """
        features = text_features(F.col("text")).alias("features")
        corpus_df = materialize_to_parquet(
            documents_df.select("doc_id", features), "text-features"
        )
        positives_df = materialize_to_parquet(
            corpus_df.join(trusted_df.select("doc_id"), "doc_id", "semi"), "trusted"
        )
        return cls(train_pu_classifier(positives_df, corpus_df, prior), corpus_df)

    def corpus_scores(self) -> DataFrame:
        """Return (doc_id, score) for every training row, without re-reading its text."""
        score = self.classifier.chance(F.col("features"))
        return self.corpus.select("doc_id", score.alias("score"))

    def score(self, text: Column) -> Column:
        """Return the probability that a text belongs to the trusted class."""
        return self.classifier.chance(text_features(text))

    def without_poor(
        self, documents_df: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``, keeping all columns."""
        return documents_df.filter(self.score(F.col("text")) >= threshold)
