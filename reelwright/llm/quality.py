"""Document quality classification using a few interpretable rules over text statistics.

The statistics and the rules are native column expressions, so scoring is a single pass with no shuffle or Python UDF.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import make_struct, with_stored
from reelwright.llm.labelled import sample_labelled_docs
from reelwright.llm.rule_ensemble import RuleEnsemble, fit_rules


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each row on its full text only, so null and duplicate ids have no effect and equal texts score the same.

    Null text is treated as empty, with all statistics 0. Empty input produces empty output.
    """

    rules: RuleEnsemble

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of good quality, replacing any existing column of that name."""
        return (
            self._scored(docs)
            .select(F.col("row").withField("score", F.col("score")).alias("row"))
            .select("row.*")
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return self._scored(docs).filter(F.col("score") >= threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        return compute_text_statistics(docs).select(
            "row", self.rules.column(F.col("statistics")).alias("score")
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    lasso: float = 1.0,
) -> QualityClassifier:
    """Fit a classifier to ``labels`` (``doc_id``, ``label``; 1 is good), sampling at most ``max_rows`` documents.

    Only the sample's statistics are collected to the driver. Null labels are skipped. If either class is missing, the
    classifier has no rules and always predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    stats_df = compute_text_statistics(sample_labelled_docs(docs, labels, max_rows))
    sample = (
        stats_df.select("row.doc_id", "row.label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_names = sample.column_names[2:]
    features = np.column_stack([sample[name].to_numpy() for name in feature_names])
    return QualityClassifier(
        fit_rules(
            features, feature_names, sample["label"].to_numpy(), trees, depth, lasso
        )
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return two struct columns: the original ``row`` and its text ``statistics``."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text")
    ).select(
        "row",
        F.char_length(text).alias("chars"),
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        # Prose is mostly lowercase letters and whitespace. Strip those so each character class count scans less text.
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_chars(char_class: str) -> Column:
        return F.char_length(F.regexp_replace("marks", f"[^{char_class}]+", ""))

    def duplicate_ratio(items: Column) -> Column:
        return ratio(F.size(items) - F.size(F.array_distinct(items)), F.size(items))

    consecutive_repeats = F.filter(words, lambda word, i: word == F.get(words, i + 1))
    statistics = make_struct(
        words=F.size(words).cast("double"),
        chars_per_word=ratio(F.col("chars"), F.size(words)),
        words_per_line=ratio(F.size(words), F.size(lines)),
        stops_per_word=ratio(count_chars(".?。"), F.size(words)),
        commas_per_word=ratio(count_chars(",;:"), F.size(words)),
        exclamations_per_word=ratio(count_chars("!"), F.size(words)),
        capital_share=ratio(count_chars(r"\p{Lu}"), F.col("chars")),
        digit_share=ratio(count_chars(r"\p{N}"), F.col("chars")),
        symbol_share=ratio(count_chars(r"\p{S}#%&*@\\_{}\[\]"), F.col("chars")),
        stutter_share=ratio(F.size(consecutive_repeats), F.size(words)),
        repeated_word_share=duplicate_ratio(words),
        repeated_line_share=duplicate_ratio(lines),
    )
    return with_stored(tokenized, "statistics", statistics).select("row", "statistics")
