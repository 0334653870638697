"""URL filtering by host and path rules, and by boosted trees over lexical features elsewhere.

Everything runs as DataFrame expressions and Spark's own tree ensembles.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import boosting
from lapwise.llm.corpus import read, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

# Host words that label a URL as unwanted; all other URLs count as wanted when the trees are fitted.
UNWANTED_HOST_WORDS = (
    "ad", "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "lottery", "pills", "poker",
    "porn", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx",
)
LEXICAL = ["url_length", "host_length", "host_labels", "host_hyphens", "longest_label", "depth", "digit_share",
           "host_entropy", "parameters"]
FEATURES = [*LEXICAL, "suffix_log_count", "suffix_unwanted_share"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule(ALLOW, "com"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits; 0 for an empty text."""
    size = F.length(text).cast("double")
    parts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(
        c != "", (size - F.length(F.replace(text, c, F.lit("")))) / size).otherwise(1.0))
    return F.aggregate(parts, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """The ``LEXICAL`` features of a URL; null counts as empty."""
    url = F.coalesce(url, F.lit(""))
    labels = F.split(host, r"\.")
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    values = [
        F.length(url), F.length(host), F.size(labels), F.length(host) - F.length(F.translate(host, "-", "")),
        F.array_max(F.transform(labels, F.length)), F.length(path) - F.length(F.translate(path, "/", "")),
        digits / F.greatest(F.length(url), F.lit(1)), entropy(host),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")),
    ]
    return [value.cast("double").alias(name) for value, name in zip(values, LEXICAL)]


def suffix_of(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def unwanted_host(host: Column) -> Column:
    """Label 1 for hosts that hold an unwanted word between dots and hyphens, 0 for other hosts, null without a host."""
    words = F.array(*map(F.lit, UNWANTED_HOST_WORDS))
    return F.when(host != "", F.arrays_overlap(F.split(host, "[.-]"), words).cast("int"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES,
               sample_rows: int = boosting.SAMPLE_ROWS) -> DataFrame:
    """Allow or block the url of every row of ``pages``.

    The longest fitting rule decides.  Without one, trees decide that are
    fitted on ``labelled`` (url, label: 1 unwanted, 0 wanted), of which at most
    ``sample_rows`` rows are used; suffix statistics cover all of them.
    Without both labels everything else is allowed.  Returns page_id, host,
    path, rule, verdict and unwanted, the trees' probability.  Null URLs and
    URLs without ``://`` have an empty host and path, fit no rule and are judged
    by their remaining features.
    """
    def described(df: DataFrame, *columns: str) -> DataFrame:
        parts = df.select(*columns, "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        return parts.select(*columns, "host", "path", suffix_of(F.col("host")).alias("suffix"),
                            *lexical_features(F.col("url"), F.col("host"), F.col("path")))

    known = described(labelled.where("label is not null"), "label")
    suffixes = store(known.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_log_count"),
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_unwanted_share")), "url_suffixes")

    def with_suffixes(df: DataFrame) -> DataFrame:
        return df.join(suffixes, "suffix", "left").fillna({"suffix_log_count": 0.0, "suffix_unwanted_share": 0.5})

    model = boosting.fit(with_suffixes(known).select("label", *FEATURES), FEATURES, sample_rows=sample_rows)
    rows = with_suffixes(described(pages, "page_id"))
    if model is None:
        scored = rows.withColumn("unwanted", F.lit(0.0))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        scored = model.transform(vectors).withColumn("unwanted", vector_to_array("probability")[1])
    found = match_rule(F.col("host"), F.col("path"), rules)
    judged = F.coalesce(F.col("found.verdict"), F.when(F.col("unwanted") >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("page_id", "host", "path", "unwanted", found.alias("found")).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), judged.alias("verdict"), "unwanted")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url, with trees fitted on URLs that unwanted host words label."""
    pages = read(spark, data_dir, "pages")
    return judge_urls(pages, pages.select("url", unwanted_host(host_of(F.col("url"))).alias("label")))
