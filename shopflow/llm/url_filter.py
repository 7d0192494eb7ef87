"""URL filters: rules by host and path, and a learnt verdict where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.text_sql import lower_ascii
from shopflow.sources.tables import read_table

GRAM_SIZES = (2, 3, 4)
BUCKETS = 1 << 14
#: Labelled URLs of either verdict that a fit reads at most.
FIT_URLS = 2000
#: Verdict by host and path prefix; a rule also holds for subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a `://`."""
    at = F.instr(F.coalesce(url, F.lit("")), "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host or its parent domains and starts the path, else null."""
    def fits(rule: str) -> Column:
        domain, _, prefix = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)

    longest = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest], F.lit(None).cast("string"))


def _grams(text: Column, mark: str, size: int) -> Column:
    """All character n-grams of `^text$`, marked with the part they come from."""
    text = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))


def _with_grams(urls: DataFrame) -> DataFrame:
    grams = [_grams(F.col(part), part[0], n) for part in ("host", "path") for n in GRAM_SIZES]
    return urls.withColumn("__grams", F.concat(*grams))


def fit(labelled: DataFrame, limit: int = FIT_URLS) -> PipelineModel | None:
    """A model from (host, path, blocked); at most `limit` distinct URLs of either label, by hash.

    None if there is no labelled URL.
    """
    rows = labelled.where("blocked is not null").select("host", "path", "blocked").distinct()
    order = F.xxhash64("host", "path"), F.col("host"), F.col("path")
    sample = reduce(DataFrame.union, [rows.where(F.col("blocked") == flag).orderBy(*order).limit(limit)
                                      for flag in (True, False)])
    if sample.isEmpty():
        return None
    hashing = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=BUCKETS, binary=True)
    table = hashing.transform(_with_grams(sample).withColumn("__label", F.col("blocked").cast("double")))
    model = LogisticRegression(featuresCol="__features", labelCol="__label", maxIter=50, regParam=0.01,
                               probabilityCol="__probability", rawPredictionCol="__raw",
                               predictionCol="__prediction").fit(table.coalesce(1))
    return PipelineModel([hashing, model])


def judge(urls: DataFrame, model: PipelineModel | None, rules: dict[str, str],
          url_col: str = "url") -> DataFrame:
    """The input with host, path, rule, blocked_probability and verdict (allow or block).

    A null URL or one without `://` has an empty host and path, fits no rule and
    gets the model's verdict on an empty URL. Without a model such rows are
    allowed. Columns of these names in the input are replaced.
    """
    host, path = url_parts(F.col(url_col))
    urls = urls.withColumns({"__host": host, "__path": path}).drop("host", "path")
    urls = urls.withColumnsRenamed({"__host": "host", "__path": "path"})
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        urls = urls.withColumn("blocked_probability", F.lit(0.0))
    else:
        urls = model.transform(_with_grams(urls)).withColumn(
            "blocked_probability", vector_to_array("__probability")[1])
        urls = urls.drop("__grams", "__features", "__raw", "__probability", "__prediction")
    ruled = [F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()]
    learnt = F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow")
    return urls.withColumn("verdict", F.coalesce(*ruled, learnt))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL; pages that a rule decides are the labelled URLs."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    known = judge(pages, None, RULES).where("rule is not null")
    model = fit(known.select("host", "path", (F.col("verdict") == "block").alias("blocked")))
    return judge(pages, model, RULES).select("page_id", "host", "path", "rule", "verdict",
                                             "blocked_probability")
