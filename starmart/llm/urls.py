"""URL filter: host and path rules first, gradient-boosted trees for the rest.

The trees learn from URLs that the rules label, by lexical features: length,
depth, digit ratio, entropy, parameters and statistics of the host's suffix.
URLs that no rule lists count as allowed with a small weight, so the trees
block only what looks more like the blocked ones than like the rest of the web.

Rows: a null URL, or one without ``://``, has an empty host and path, fits no
rule and is judged by its features like others; repeated rows get the same
verdict; if the rules block none of the sampled URLs everything else is
allowed; an empty table gives an empty result; other columns, whatever their
names, are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored

# Verdict, host (with its subdomains) and how the path starts.
RULES = [
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
]
# Expected number of URLs that the trees are trained on.
MAX_TRAINING_URLS = 20_000
UNLISTED_WEIGHT = 0.2
FEATURES = [
    "n_chars", "host_chars", "path_chars", "depth", "host_labels", "digit_ratio", "hyphens", "entropy", "parameters",
    "suffix_share", "suffix_blocked",
]


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The lower-case host after the first ``://``, and the path up to ``?`` or ``#``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)
    )
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``url, host, path``) with the lexical features and the host's suffix."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    frequency = F.transform(letters, lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(frequency, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.select(
        "*",
        F.length(url).cast("double").alias("n_chars"),
        F.length("host").cast("double").alias("host_chars"),
        F.length("path").cast("double").alias("path_chars"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        F.regexp_count("host", F.lit(r"[^.]+")).cast("double").alias("host_labels"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digit_ratio"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        entropy.alias("entropy"),
        F.regexp_count(query, F.lit("[^&;]+")).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def train(rows: DataFrame, max_urls: int = MAX_TRAINING_URLS, trees: int = 12, depth: int = 3) -> PipelineModel | None:
    """Fit the trees on hash samples of about ``max_urls / 2`` blocked and as many other rows.

    A sampled row weighs as much as the rows that it stands for, so the trees
    see the true share of blocked URLs however rare they are.  None if no URL
    is blocked.
    """
    blocked = F.coalesce(F.col("found.verdict") == "block", F.lit(False))
    n_blocked, n_all = rows.agg(F.count_if(blocked), F.count("*")).first()
    if not n_blocked:
        return None
    shares = [min(1.0, max_urls / 2 / max(n, 1)) for n in (n_blocked, n_all - n_blocked)]
    share = F.when(blocked, shares[0]).otherwise(shares[1])
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "page_id", "url"), 11) / float(1 << 53)  # from 0 to 1
    sample = rows.where(place < share).select(
        *FEATURES, blocked.cast("double").alias("label"),
        (F.when(F.col("found").isNull(), UNLISTED_WEIGHT).otherwise(1.0) * min(shares) / share).alias("weight"),
    ).repartition(4)  # few rows, and every tree level is a pass over them
    if not sample.where("label = 1").limit(1).count():
        return None  # equal rows share one place, so all may be missed
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, weightCol="weight", seed=7)
    return PipelineModel([assembler, classifier.fit(assembler.transform(sample))])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page's ``url``."""
    host, path = host_and_path()
    rows = stored(
        lexical_features(
            pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", rule_for(rules))
        ),
        "url-features",
    )
    total = rows.count()
    suffixes = rows.groupBy("suffix").agg(
        (F.count("*") / F.lit(max(total, 1))).alias("suffix_share"),
        F.avg(F.coalesce((F.col("found.verdict") == "block").cast("double"), F.lit(0.0))).alias("suffix_blocked"),
    )
    rows = rows.join(suffixes, "suffix")
    model = train(rows)
    judged = rows.withColumn("prediction", F.lit(0.0)) if model is None else model.transform(rows)
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"),
    )


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return judge_urls(read_table(spark, root, "pages"))
