"""Allow or block URLs: host and path rules first, gradient-boosted trees for the rest.

URLs that a rule decides are the labelled examples.  The trees learn from lexical features of the URL
and from how often other labelled URLs with the same host suffix are blocked.  They see every example a
second time as if its suffix were new, so that they can also judge URLs whose suffix no rule decides.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import checkpoint_root

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block"}
SAMPLE = 5_000       # labelled URLs per verdict, at most, that the trees are trained on
FOLDS = 5            # parts of the labelled URLs; an example's suffix is rated by the parts it is not in
FEATURES = ["url_length", "path_depth", "digit_ratio", "entropy", "parameters", "host_labels", "blocked_share"]
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host, A to Z in lower case; empty for null and for URLs without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and for URLs without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``host/path`` rules that fits the host or a parent domain and starts the path, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character of the distribution of characters."""
    size = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(shares, F.lit(0.0), lambda bits, p: bits - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.length(url)
    return {
        "url_length": size.cast("double"),
        "path_depth": (F.length(path) - F.length(F.translate(path, "/", ""))).cast("double"),
        "digit_ratio": (size - F.length(F.translate(url, "0123456789", ""))) / F.greatest(size, F.lit(1)),
        "entropy": _entropy(url),
        "parameters": (size - F.length(F.translate(url, "=", ""))).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "suffix": F.concat(F.substring_index(host, ".", -2), F.regexp_extract(path, "^(/[^/]*)", 1)),
    }


def _blocked_share(blocked: Column, seen: Column) -> Column:
    """Share of blocked URLs, drawn towards one half; exactly that for a suffix without labelled URLs."""
    return (F.coalesce(blocked, F.lit(0.0)) + 0.5) / (F.coalesce(seen, F.lit(0)) + 1.0)


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, id_col: str = "page_id", url_col: str = "url",
               per_verdict: int = SAMPLE) -> DataFrame:
    """``(id, host, path, rule, verdict, block_score)`` for every row.

    ``rules`` maps ``host/path`` strings to ``allow`` or ``block``; a rule also fits subdomains, and the
    longest that fits decides.  Other URLs, null and malformed ones included, get the verdict of trees
    trained on up to ``per_verdict`` rule-decided URLs of each verdict.  With examples of one verdict
    only, that verdict holds; without any, ``allow``.  Repeated rows are judged alike; other columns are
    ignored.
    """
    checkpoint_root(pages.sparkSession)
    rules = RULES if rules is None else rules
    url = F.coalesce(F.col(url_col), F.lit(""))
    parsed = pages.select(F.col(id_col), url.alias("_url"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    parsed = (parsed.withColumn("decided", decided)
                    .withColumns(_lexical(F.col("_url"), F.col("host"), F.col("path"))))
    blocked = (F.col("decided") == "block").cast("double")
    fold = F.pmod(F.xxhash64("_url"), F.lit(FOLDS)).cast("int")
    inside = [fold == k for k in range(FOLDS)]
    suffixes = parsed.where("decided IS NOT NULL").groupBy("suffix").agg(
        F.sum(blocked).alias("_blocked"), F.count("*").alias("_seen"),
        F.array(*[F.sum(F.when(i, blocked).otherwise(0.0)) for i in inside]).alias("_fold_blocked"),
        F.array(*[F.count_if(i) for i in inside]).alias("_fold_seen"))
    joined = parsed.join(suffixes, "suffix", "left")
    features = joined.withColumn("blocked_share", _blocked_share(F.col("_blocked"), F.col("_seen")))

    others = _blocked_share(F.col("_blocked") - F.col("_fold_blocked")[fold], F.col("_seen") - F.col("_fold_seen")[fold])
    new = _blocked_share(F.lit(None), F.lit(None))
    examples = [joined.where(F.col("decided") == verdict).withColumn("shares", F.array(others, new))
                      .select(blocked.alias("label"), *FEATURES[:-1], "shares", "_url")
                      .orderBy(F.xxhash64("_url"), "_url").limit(per_verdict) for verdict in ("allow", "block")]
    sample = (examples[0].union(examples[1]).withColumn("blocked_share", F.explode("shares")).drop("_url", "shares")
                         .repartition(2).checkpoint())
    seen = {row.label for row in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        score = F.lit(max(seen, default=0.0))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(assembler.transform(sample))
        features = model.transform(assembler.transform(features))
        score = vector_to_array("probability")[1]
    return features.withColumn("block_score", score).select(
        id_col, "host", "path", "rule",
        F.coalesce("decided", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")))
