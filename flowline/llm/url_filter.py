"""Allow or block URLs using host and path rules, falling back to a model if no rule matches.

The model is a logistic regression on hashed character n-grams of host and path.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from flowline.llm.columns import text_or_empty, unique_column_name
from flowline.llm.labels import consistent_labels, bounded_sample
from flowline.workspace import short_lived_scratch

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, scoped to a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first "://" up to "/", "?" or "#", and lowercase ASCII letters.

    Returns an empty string if the URL is null or has no "://".
    """
    host = regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to "?" or "#", or an empty string if the URL is null or has no "://"."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def fit_url_model(
    labelled_urls: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_examples: int = 100_000,
    n_features: int = 2**17,
    l2: float = 1e-5,
) -> LogisticRegressionModel | None:
    """Train a URL classifier (label 1 means block) on at most `max_examples` distinct URLs.

    Null URLs, null labels and conflicting labels are ignored. Returns None if no examples remain.
    """
    with short_lived_scratch(labelled_urls.sparkSession):
        sample = bounded_sample(
            consistent_labels(labelled_urls, url_col, label_col), max_examples
        )
        if sample.isEmpty():
            return None
        examples = _with_host_and_path(sample, "key").withColumn(
            "label", col("label").cast("double")
        )
        regression = LogisticRegression(regParam=l2, standardization=False, tol=1e-5)
        return regression.fit(_with_features(examples, n_features, "features"))


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the model's `block_score`, the matching `rule` and the `verdict`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, `rule`
    is null and the URL is blocked if it scores at least 0.5. The score is 0 without a model. A URL
    that is null or has no "://" is scored with an empty host and path. URL length is not limited.
    Duplicate rows get the same result, empty input gives empty output, and existing columns with
    the output names are overwritten.
    """
    matched_rule = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(str(rule)), rule.verdict == BLOCK)):
        outcome = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = when(rule.fits(col("host"), col("path")), outcome).otherwise(
            matched_rule
        )
    prediction = when(col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return _with_score(_with_host_and_path(pages, url_col), model).withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], prediction),
        }
    )


def _with_host_and_path(df: DataFrame, url_col: str) -> DataFrame:
    return df.withColumns({"host": url_host(url_col), "path": url_path(url_col)})


def _with_features(df: DataFrame, n_features: int, output_col: str) -> DataFrame:
    """Add an L2-normalized vector of binary n-gram features, hashing host and path separately."""

    def char_ngrams(part: str, n: int) -> Column:
        padded = concat(lit("^"), col(part), lit("$"))
        grams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."), 1)
        return transform(grams, lambda gram: concat(lit(part[0]), gram))

    terms_col = unique_column_name(df, "grams")
    tf_col = unique_column_name(df, "present")
    all_grams = concat(
        *(char_ngrams(part, n) for part in ("host", "path") for n in GRAM_SIZES)
    )
    hashing = HashingTF(
        inputCol=terms_col, outputCol=tf_col, numFeatures=n_features, binary=True
    )
    hashed = hashing.transform(df.withColumn(terms_col, all_grams))
    return (
        Normalizer(inputCol=tf_col, outputCol=output_col)
        .transform(hashed)
        .drop(terms_col, tf_col)
    )


def _with_score(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("block_score", lit(0.0))
    features_col = unique_column_name(df, "features")
    prob_col = unique_column_name(df, "chances")
    params = {
        model.featuresCol: features_col,
        model.probabilityCol: prob_col,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    scored = model.transform(
        _with_features(df, model.numFeatures, features_col), params
    )
    block_score = vector_to_array(col(prob_col))[1]
    return scored.withColumn("block_score", block_score).drop(features_col, prob_col)
