"""Detect and mask PII using weak supervision. Text is processed with built-in functions only and is never shuffled.

Regex, gazetteer and context labelers vote on candidate spans. The first pass counts vote patterns across the corpus.
Expectation-maximisation uses these counts to estimate each labeler's accuracy for each PII kind, and the resulting
labels train a logistic regression span classifier. The second pass applies the classifier as a column expression.
"""

import json
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.expressions import let, text_or_empty
from tastemill.llm.label_model import LabelModel, fit_logistic
from tastemill.llm.pii_labelers import FEATURES, KINDS, LABELERS, PiiKind, features
from tastemill.llm.spans import mask_spans, matches

MIN_PROBABILITY = 0.6


@dataclass(frozen=True)
class SpanClassifier:
    """Span classifier with estimated labeler accuracies and weights (votes, features, intercept) per PII kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, docs: DataFrame) -> "SpanClassifier":
        """Fit on all candidate spans in the ``text`` column of ``docs``. Kinds with no candidates keep their priors.

        Only distinct input counts are collected to the driver: at most 3 x 2^10 rows per kind, for any corpus size.
        """
        patterns = sorted(
            docs.select(F.inline(_extract_candidates()))
            .groupBy("kind", "inputs")
            .count()
            .collect()
        )
        reliabilities, weights = {}, {}
        for kind in KINDS:
            rows = [row for row in patterns if row["kind"] == kind.name]
            inputs = np.array([row["inputs"] for row in rows], float).reshape(
                -1, len(LABELERS) + len(FEATURES) + 1
            )
            counts = np.array([row["count"] for row in rows], float)
            votes = inputs[:, : len(LABELERS)]
            label_model = LabelModel.fit(votes, counts)
            # Label each pattern with its most likely class, weighted by the label model's confidence.
            margin = 2 * label_model.probability(votes) - 1
            prior = np.append(label_model.log_odds, np.zeros(len(FEATURES) + 1))
            reliabilities[kind.name] = dict(
                zip(LABELERS, label_model.accuracy.tolist(), strict=True)
            )
            weights[kind.name] = fit_logistic(
                inputs, margin > 0, counts * np.abs(margin), prior
            ).tolist()
        return cls(reliabilities, weights)

    def spans(self, min_probability: float = MIN_PROBABILITY) -> Column:
        """Return the PII spans in ``text`` as ``kind, start, end, base, probability``, ordered by kind and start."""
        weights = F.from_json(
            F.lit(json.dumps(self.weights)), "map<string,array<double>>"
        )

        def score(span: Column) -> Column:
            terms = F.zip_with(
                span.inputs, weights[span.kind], lambda value, weight: value * weight
            )
            log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            return span.withField("probability", 1 / (1 + F.exp(-log_odds))).dropFields(
                "inputs"
            )

        return F.filter(
            F.transform(_extract_candidates(), score),
            lambda s: s.base | (s.probability >= min_probability),
        )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add a ``pii_spans`` column with the PII in each ``text``, fitting a classifier on ``docs`` if none is given.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are ``base`` spans and are
    always reported. The classifier also detects malformed ones, national phone numbers, social security and bank
    account numbers, dates of birth, street addresses and names. Spans of different kinds may overlap.

    All rows (including duplicates) and other columns are preserved; an existing ``pii_spans`` column is replaced.
    Null or empty text has no spans, and empty input produces empty output.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    return docs.withColumn("pii_spans", classifier.spans(min_probability))


def mask_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Mask the spans ``find_personal_data`` detects with tags like ``[EMAIL]``, preserving nulls and all other data."""
    classifier = classifier or SpanClassifier.fit(docs)
    return docs.withColumn(
        "text", mask_spans(F.col("text"), classifier.spans(min_probability))
    )


@cache
def _extract_candidates() -> Column:
    """Extract the matches in ``text`` that have at least one positive vote, along with their classifier ``inputs``.

    Cached because the expression has thousands of nodes, each of which takes a JVM call to build.
    """
    text = text_or_empty("text")
    prefilters = sorted({kind.sign for kind in KINDS if kind.sign})

    def extract(kind: PiiKind, prefilter_hits: Column) -> Column:
        def build_candidate(match: Column) -> Column:
            return let(
                kind.votes(match),
                lambda votes: F.when(
                    F.array_contains(votes, 1),
                    F.struct(
                        F.lit(kind.name).alias("kind"),
                        match.start.alias("start"),
                        match.end.alias("end"),
                        (
                            F.lit(kind.base) & (votes[LABELERS.index("validator")] == 1)
                        ).alias("base"),
                        F.concat(votes, features(match), F.lit([1])).alias("inputs"),
                    ),
                ),
            )

        spans = F.array_compact(
            F.transform(matches(text, kind.pattern), build_candidate)
        )
        return (
            F.when(prefilter_hits[prefilters.index(kind.sign)], spans).otherwise(
                F.array()
            )
            if kind.sign
            else spans
        )

    return let(
        F.array(*map(text.rlike, prefilters)),
        lambda hits: F.concat(*(extract(kind, hits) for kind in KINDS)),
    )
