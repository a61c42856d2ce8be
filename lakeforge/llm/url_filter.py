"""Allowing or blocking URLs by rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host
and path.  It is trained on a small labelled table, and its weights score
every URL inside Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import UPPER

GRAM = 4
BUCKETS = 4096


@dataclass
class UrlModel:
    weights: list[float]
    intercept: float


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def gram_buckets(host: Column, path: Column) -> Column:
    """Distinct buckets of the character n-grams of host and path, each hashed with its part."""

    def grams(part: Column, name: str) -> Column:
        def cut(marked: Column) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - GRAM + 1, F.lit(1)))
            return F.transform(starts, lambda i: F.pmod(F.xxhash64(marked.substr(i, F.lit(GRAM)), F.lit(name)), F.lit(BUCKETS)).cast("int"))

        # As the element of a list the marked text is made once, not once per n-gram.
        return F.transform(F.array(F.concat(F.lit("^"), part, F.lit("$"))), cut)[0]

    return F.array_distinct(F.concat(grams(host, "host"), grams(F.regexp_replace(path, "[0-9]+", "0"), "path")))


def fit(labelled: DataFrame, regularisation: float = 0.01) -> UrlModel:
    """Train on a small table (url, blocked 0 or 1); rows without a url or label are left out."""
    rows = labelled.where("url is not null and blocked in (0, 1)")
    found = rows.select(F.col("blocked").cast("double").alias("label"), gram_buckets(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.array_contains("grams", i).cast("double"))
    model = LogisticRegression(regParam=regularisation, standardization=False).fit(found.select("label", array_to_vector(dense).alias("features")))
    return UrlModel([float(w) for w in model.coefficients], float(model.intercept))


def blocked_probability(host: Column, path: Column, model: UrlModel) -> Column:
    weights = F.split(F.lit(",".join(repr(w) for w in model.weights)), ",").cast("array<double>")
    total = F.aggregate(gram_buckets(host, path), F.lit(model.intercept), lambda acc, g: acc + F.get(weights, g))
    return 1 / (1 + F.exp(-total))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path prefix, as in ``example.org/en/``) that fits the host or a parent domain."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def judged_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """page_id, host, path, rule, verdict (``allow`` or ``block``) and the blocking probability of each page's url.

    ``rules`` maps a host and path prefix to a verdict.  A null url, or one
    without ://, has an empty host and path, fits no rule, and is judged by the
    classifier like any other.  Each row is judged by itself.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("blocked", blocked_probability(F.col("host"), F.col("path"), model))
    ruled = F.when(F.col("rule").isin([r for r, v in rules.items() if v == "block"]), "block").when(F.col("rule").isNotNull(), "allow")
    return found.select("page_id", "host", "path", "rule", F.coalesce(ruled, F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")).alias("verdict"), "blocked")
