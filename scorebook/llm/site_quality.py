"""Document quality with site evidence, by hierarchical empirical Bayes.

A classifier fitted on labelled documents gives each document its own evidence. Hosts and the paths below them
collect the evidence of all their documents. What little a small site shows is shrunk toward what is above it: a
path toward its host, a host toward the whole collection. How strongly is estimated from how much hosts, and the
paths of a host, differ. A document's odds are its own evidence times the odds of its path.

Sites are grouped sums, so one host with a third of all documents is summed in parts like any other.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.inputs import SPACES, stored


def features(text: Column) -> Column:
    """What the classifier sees of a text: its words, their shapes, its length and how varied its words are."""
    words = F.split(F.lower(text), SPACES)
    distinct = F.array_distinct(words)
    shapes = F.array_distinct(F.split(F.regexp_replace(text, r"[\p{L}\p{M}]+", "a"), SPACES))
    variety = F.floor(10 * F.size(distinct) / F.size(words)).cast("string")
    return F.concat(distinct, shapes, F.array(
        F.concat(F.lit("variety "), variety), F.concat(F.lit("size "), F.floor(F.log2(F.size(words))).cast("string"))))


def fit_classifier(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_words: int = 1 << 16,
                   id_col: str = "doc_id", text_col: str = "text", good_col: str = "good") -> tuple[PipelineModel | None, float]:
    """A linear classifier of documents labelled good or not (``good_col``), and the share of good ones it saw.

    Fitted on at most ``most_rows`` labelled documents, drawn by the hash of their id before any text is read, so texts
    are not shuffled. It may weigh the words found in one of 500 of them, and an L1 penalty leaves it the few hundred
    that matter. There is no classifier when all labels agree or none is given; the share is then 1, 0, or a half.
    """
    known = labels.where(F.col(good_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(good_col).cast("double").alias("label"), F.xxhash64(id_col).alias("draw"))
    # A threshold leaves about as many rows as are wanted, whatever the number of labels; the limit makes it exact.
    share_drawn = 1.1 * most_rows / max(known.count(), 1)
    drawn = known.where(F.pmod("draw", F.lit(1 << 30)) <= share_drawn * (1 << 30)).orderBy("draw").limit(most_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Broadcast: at most ``most_rows`` pairs of an id and a label.
    sample = stored(texts.join(F.broadcast(drawn.select("id", "label")), "id").repartition(16), "labelled-sample")
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return None, 0.5 if share is None else share
    steps = [CountVectorizer(inputCol="words", outputCol="features", minDF=0.002, vocabSize=most_words, binary=True),
             LogisticRegression(maxIter=60, regParam=0.001, elasticNetParam=1.0)]
    return Pipeline(stages=steps).fit(sample.select("label", features(F.col("text")).alias("words"))), share


def log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def strength(groups: DataFrame, above: Column) -> float:
    """How many documents the level above is worth as a prior, by the method of moments.

    ``groups`` has the sums ``n`` and ``good`` of each group. Groups that differ no more than chance would
    have them get a strong prior; groups that differ widely speak for themselves after a few documents.
    """
    p = F.col("good") / F.col("n")
    spread, within, n = groups.where("n > 1").agg(
        F.avg((p - above) ** 2), F.avg(above * (1 - above) / F.col("n")), F.avg(above * (1 - above))).first()
    between = max((spread or 0.0) - (within or 0.0), 1e-6)
    return min(max((n or 0.25) / between - 1, 1.0), 1e4)


def site_quality(docs: DataFrame, classifier: PipelineModel | None, good_share: float, host: Column, path: Column,
                 keep_from: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's evidence, its site's posteriors, and whether its own posterior reaches ``keep_from``.

    ``path`` is looked up within ``host``; NULL counts as a host or path of its own. A NULL text counts as
    empty. One row per input row, repeated ids included. Without a classifier, the share of good documents is
    everyone's evidence.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(host, F.lit("")).alias("host"),
                       F.coalesce(path, F.lit("")).alias("path"),
                       features(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    if classifier:
        rows = classifier.transform(rows).withColumn("p", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("p", F.lit(float(good_share)))
    return with_sites(stored(rows.select("doc_id", "host", "path", "p"), "document-evidence"), good_share, keep_from)


def with_sites(seen: DataFrame, good_share: float, keep_from: float = 0.5) -> DataFrame:
    """The evidence ``doc_id, host, path, p`` of all documents, with that of their sites and both taken together."""
    paths = seen.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good"))
    paths = stored(paths, "site-evidence")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or good_share
    weight = strength(hosts, F.lit(overall))
    hosts = hosts.select("host", ((F.lit(weight * overall) + F.col("good")) / (weight + F.col("n"))).alias("host_posterior"))
    below = paths.join(hosts, "host")
    weight = strength(below, F.col("host_posterior"))
    sites = below.select("host", "path", "host_posterior", F.col("n").alias("site_documents"),
                         ((weight * F.col("host_posterior") + F.col("good")) / (weight + F.col("n"))).alias("path_posterior"))

    odds = log_odds(F.col("p")) - log_odds(F.lit(float(good_share))) + log_odds(F.col("path_posterior"))
    return seen.join(sites, ["host", "path"]).select(
        "doc_id", "host", "path", F.col("p").alias("evidence"), "host_posterior", "path_posterior", "site_documents",
        (1 / (1 + F.exp(-odds))).alias("quality"),
    ).withColumn("kept", F.col("quality") >= keep_from)
