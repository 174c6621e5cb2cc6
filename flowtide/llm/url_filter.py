"""URL filter: listed hosts and paths first, a classifier on the URL's characters for the rest.

The classifier is a logistic regression on hashed n-grams of host and path, fitted on
a small labelled table. All of it runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_part(url: str, group: int) -> F.Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: str) -> F.Column:
    """What lies between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(url_part(url, 1), UPPER, LOWER)


def path_of(url: str) -> F.Column:
    return url_part(url, 2)


def longest_rule(host: F.Column, path: F.Column, rules: tuple[Rule, ...]) -> F.Column:
    """The longest rule that fits, as struct<rule, verdict>, or null. Of equally long ones the first by text."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path), reverse=True):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def character_ngrams(text: F.Column, sizes: tuple[int, ...] = (3, 4, 5)) -> F.Column:
    """All runs of so many characters; none where the text is shorter."""

    def runs(n: int) -> F.Column:
        every = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(n)))
        return F.filter(every, lambda run: F.length(run) == n)

    return F.concat(*(runs(n) for n in sizes))


def _features(urls: DataFrame) -> DataFrame:
    # one mark before the host and one between host and path
    return urls.withColumn("grams", character_ngrams(F.concat(F.lit("^"), F.col("host"), F.lit(" "), F.col("path"))))


def train(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel | None:
    """Fit on ``labelled`` (host, path, blocked 0 or 1); None unless both labels occur."""
    labels = [r[0] for r in labelled.where("blocked is not null").select("blocked").distinct().collect()]
    if len(labels) < 2:
        return None
    steps = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(_features(labelled.where("blocked is not null")))


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None,
    sample: int = 2000, url_col: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance``.

    A fitting rule decides; the classifier judges the other URLs and blocks from a chance
    of one half. Without ``labelled`` (url, blocked) it learns from what the rules say of
    at most ``sample`` URLs, picked by hash, and so carries the rules over to
    unlisted hosts. If that gives one label only, unlisted URLs are allowed and the
    chance is null. ``rules`` is meant for lists of up to some hundred entries. Null URLs
    have empty host and path and are judged like others. Columns of these names are replaced.
    """
    names = ("host", "path", "rule", "verdict", "block_chance")
    parsed = pages.drop(*names).select(
        F.struct("*").alias("page"), host_of(url_col).alias("host"), path_of(url_col).alias("path")
    ).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        listed = parsed.where("found is not null")
        known = listed.select("host", "path", (F.col("found.verdict") == "block").cast("double").alias("blocked"))
        labelled = known.orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample)
    else:
        labelled = labelled.select(host_of("url").alias("host"), path_of("url").alias("path"), F.col("blocked").cast("double").alias("blocked"))
    model = train(labelled)
    if model:
        judged = model.transform(_features(parsed)).withColumn("chance", vector_to_array("probability")[1])
    else:
        judged = parsed.withColumn("chance", F.lit(None).cast("double"))
    guess = F.when(F.col("chance") >= 0.5, "block").otherwise("allow")
    return judged.select(
        "page.*", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", guess).alias("verdict"), F.col("chance").alias("block_chance"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_chance")
