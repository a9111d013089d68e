"""Allow and block rules for URLs, matched by hashed host and path expressions, in Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverpoint.llm.tables import pages
from hoverpoint.session import local_frame

#: Host, start of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Words in a host's name that block it where no rule speaks.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "poker", "spam", "xxx")
#: Hex digits of the short hash on which URLs meet rules.
SHORT = 8
#: Host and path of an URL.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Rules as a table: rule_host, rule_path, rule_verdict."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("rule_host", "rule_path", "rule_verdict")])
    return local_frame(spark, list(rules), schema)


def host_of(url: Column) -> Column:
    """The host: after the first "://" up to a slash, question mark, hash or the end, A-Z folded; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every host suffix joined with every start of the path that is as long as some rule's."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.struct(F.lit(n).alias("n"), F.substring(path, 1, n).alias("p")) for n in lengths]), lambda s: F.char_length(s["p"]) == s["n"])
    return F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda s: F.concat(h, F.lit("\n"), s["p"]))))


def judge_urls(urls: DataFrame, rules: DataFrame, blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """Add host, path, rule and verdict to a table with a column url.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest
    fitting rule decides, at equal length a block. A repeated rule counts once. Without one,
    rule is null and the verdict is block if a word of the host's name (between dots and
    hyphens) is in `blocked_words`, else allow. A null url, or one without "://", has an empty host and path. Every input
    row stays, repeats included; columns of the input named like the added ones are replaced.

    Each distinct URL is expanded into the expressions that a rule for it could have. They meet the
    rules on a short hash prefix, and the full digest confirms. Only the distinct lengths of
    the rules' paths come to the driver; an URL's length bounds them.
    """
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    rules = (rules.where("rule_host is not null and rule_path is not null")
             .withColumn("rule", F.concat("rule_host", "rule_path")).withColumn("full", digest(F.concat("rule_host", F.lit("\n"), "rule_path")))
             .select("rule", "rule_verdict", "full", F.substring("full", 1, SHORT).alias("short"), F.char_length("rule_path").alias("n")).distinct())
    lengths = sorted(r.n for r in rules.select("n").distinct().collect()) or [0]
    known = (urls.select(F.coalesce("url", F.lit("")).alias("address")).distinct()
             .withColumn("host", host_of(F.col("address")))
             .withColumn("path", F.regexp_extract("address", ADDRESS, 2)))
    wanted = (known.select("address", F.explode(_expressions(F.col("host"), F.col("path"), lengths)).alias("expression"))
              .withColumn("wanted", digest(F.col("expression"))).withColumn("short", F.substring("wanted", 1, SHORT)))
    best = F.max(F.struct(F.char_length("rule").alias("length"), (F.col("rule_verdict") == "block").alias("blocks"), "rule", "rule_verdict"))
    ruled = wanted.join(rules, "short").where("wanted = full").groupBy("address").agg(best.alias("best"))
    unruled = F.when(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, blocked_words))), "block").otherwise("allow")
    judged = (known.join(ruled, "address", "left")
              .select("address", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", unruled).alias("verdict")))
    given = urls.select(F.struct("*").alias("given"), F.coalesce("url", F.lit("")).alias("address"))  # so that no name clashes
    kept = [F.col("given").getField(c).alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return given.join(judged, "address").select(*kept, "host", "path", "rule", "verdict")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(pages(spark, data_dir).select("page_id", "url"), rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
