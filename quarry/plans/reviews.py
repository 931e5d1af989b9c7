"""Text jobs over hotel reviews: cleaning, tokens, TF-IDF and word statistics.

Every row of ``reviews`` is one document; an exact repeat of a row is a
second document with the same ``review_id``. Text is cleaned and split as
described in ``quarry.functions.text``. ``*_SQL`` constants state the same
queries for DuckDB over a view named ``reviews``.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import NORMALIZE_SQL, TOKENS_SQL, normalize_text, space_tokens
from quarry.operators import approx, logistic, ranking, splits, tfidf
from quarry.operators import blocks as blk
from quarry.session import fresh_output_dir, materialize
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

VOCABULARY_SIZE = 100
SEARCH_PHRASES = ("Quiet, clean room", "rude staff", "wi-fi and parking")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, Rating and the tokens of the cleaned text, one row per review row."""
    df = _reviews(spark, data_dir)
    return df.select("review_id", "Rating", space_tokens(normalize_text("Review")).alias("tokens"))


_CLEAN = NORMALIZE_SQL.format(c="Review")
_TOKENS = TOKENS_SQL.format(c=_CLEAN)
_DOCS_SQL = f"SELECT review_id, Rating, {_TOKENS} AS tokens FROM reviews"


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review lower-cased with ASCII punctuation deleted."""
    return _reviews(spark, data_dir).select("review_id", normalize_text("Review").alias("clean_text"))


NORMALIZE_REVIEW_TEXT_SQL = f"SELECT review_id, {_CLEAN} AS clean_text FROM reviews"


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each cleaned review and their number."""
    docs = _docs(spark, data_dir)
    return docs.select("review_id", "tokens", F.size("tokens").alias("n_tokens"))


TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM ({_DOCS_SQL})
"""


def review_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf of every token in every review: occurrences over the review's token count."""
    return tfidf.term_frequency(_docs(spark, data_dir), "review_id")


REVIEW_TERM_FREQUENCY_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, review_id, tokens FROM ({_DOCS_SQL})),
     t AS (SELECT doc, review_id, len(tokens) AS n, unnest(tokens) AS word FROM d)
SELECT review_id, word, count(*) / any_value(n) AS tf FROM t GROUP BY doc, review_id, word
"""


def review_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of reviews containing each token, the empty token included."""
    return tfidf.document_frequency(_docs(spark, data_dir))


REVIEW_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*) AS df
FROM (SELECT unnest(list_distinct(tokens)) AS word FROM ({_DOCS_SQL}))
GROUP BY word
"""


def review_vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 tokens in the most reviews, with df and idf = ln(N / df)."""
    return tfidf.vocabulary_idf(_docs(spark, data_dir), VOCABULARY_SIZE)


REVIEW_VOCABULARY_IDF_SQL = f"""
SELECT word, df, ln((SELECT count(*) FROM reviews) / df) AS idf
FROM ({REVIEW_DOCUMENT_FREQUENCY_SQL}) ORDER BY df DESC, word LIMIT 100
"""


def review_tfidf_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """tfidf of each vocabulary token in each review, long form."""
    docs = _docs(spark, data_dir)
    vocab = tfidf.vocabulary_idf(docs, VOCABULARY_SIZE)
    return tfidf.tfidf_long(docs, "review_id", vocab)


REVIEW_TFIDF_LONG_SQL = f"""
WITH v AS ({REVIEW_VOCABULARY_IDF_SQL}),
     tf AS ({REVIEW_TERM_FREQUENCY_SQL})
SELECT review_id, word, tf * idf AS tfidf FROM tf JOIN v USING (word)
"""


def review_top_terms(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per review, its three vocabulary tokens with the highest tfidf."""
    return tfidf.top_terms(review_tfidf_long(spark, data_dir), "review_id", k)


REVIEW_TOP_TERMS_SQL = f"""
SELECT review_id, CAST(rank AS INTEGER) AS rank, word, tfidf FROM (
  SELECT review_id, word, tfidf,
         row_number() OVER (PARTITION BY review_id ORDER BY tfidf DESC, word) AS rank
  FROM (SELECT DISTINCT review_id, word, tfidf FROM ({REVIEW_TFIDF_LONG_SQL})))
WHERE rank <= 3
"""


def top_words_by_rating(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most used non-empty words in the reviews of each rating."""
    docs = _docs(spark, data_dir)
    words = docs.select("Rating", F.explode("tokens").alias("word"))
    words = words.where((F.col("word") != "") & F.col("Rating").isNotNull())
    counts = words.groupBy(F.col("Rating").alias("rating"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = ranking.top_k_per_group(counts, ["rating"], k, ["cnt"], ["word"])
    return ranked.select("rating", F.col("rank").cast("int"), "word", "cnt")


TOP_WORDS_BY_RATING_SQL = f"""
SELECT rating, CAST(rank AS INTEGER) AS rank, word, cnt FROM (
  SELECT rating, word, cnt, row_number() OVER (PARTITION BY rating ORDER BY cnt DESC, word) AS rank
  FROM (SELECT Rating AS rating, word, count(*) AS cnt
        FROM (SELECT Rating, unnest(tokens) AS word FROM ({_DOCS_SQL}))
        WHERE word <> '' AND Rating IS NOT NULL GROUP BY Rating, word))
WHERE rank <= 10
"""


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating (NULL is a group): review count, mean and max token count."""
    docs = _docs(spark, data_dir).withColumn("n_tokens", F.size("tokens"))
    return docs.groupBy(F.col("Rating").alias("rating")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("n_tokens").alias("mean_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


REVIEW_LENGTH_BY_RATING_SQL = f"""
SELECT Rating AS rating, count(*) AS n_reviews, avg(len(tokens)) AS mean_tokens,
       CAST(max(len(tokens)) AS INTEGER) AS max_tokens
FROM ({_DOCS_SQL}) GROUP BY Rating
"""


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, trimmed texts found in two or more rows, with row and id counts.

    Texts are first grouped by their SHA-256, so the shuffle over all rows
    carries 32-byte keys instead of whole texts. Only rows whose hash occurs
    more than once go on to the exact grouping by the text itself, which
    also settles any hash collision.
    """
    df = _reviews(spark, data_dir)
    text = F.regexp_replace(normalize_text("Review"), r"^\s+|\s+$", "")
    rows = df.select("review_id", text.alias("clean_text")).where(
        F.col("clean_text").isNotNull() & (F.col("clean_text") != "")
    ).withColumn("_h", F.sha2(F.col("clean_text"), 256))
    repeated = rows.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).select("_h")
    candidates = rows.join(repeated, "_h", "left_semi")
    per_text = candidates.groupBy("clean_text").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("review_id").alias("n_ids")
    )
    return per_text.where(F.col("n_rows") >= 2)


DUPLICATE_REVIEWS_SQL = f"""
SELECT clean_text, count(*) AS n_rows, count(DISTINCT review_id) AS n_ids
FROM (SELECT review_id, regexp_replace({_CLEAN}, '^\\s+|\\s+$', '', 'g') AS clean_text FROM reviews)
WHERE clean_text IS NOT NULL AND clean_text <> ''
GROUP BY clean_text HAVING count(*) >= 2
"""


def approx_distinct_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-empty tokens."""
    words = _docs(spark, data_dir).select(F.explode("tokens").alias("word")).where(F.col("word") != "")
    return approx.distinct_estimate(words, "word")


def review_tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review id, one zero-filled tfidf column per vocabulary word (prefixed ``w_``).

    Rows sharing a review_id are copies and give one matrix row. The rows are in order of id,
    the columns from the most to the least widespread word.
    """
    docs = _docs(spark, data_dir)
    vocab = tfidf.vocabulary_idf(docs, VOCABULARY_SIZE).orderBy(F.desc("df"), "word").collect()
    return tfidf.tfidf_matrix(docs, "review_id", [r["word"] for r in vocab], [r["idf"] for r in vocab])


def review_search_job(
    spark: SparkSession, data_dir: str, phrases=SEARCH_PHRASES, k: int = 10, output_dir: str | None = None
) -> DataFrame:
    """The k reviews that match each search phrase best, by the summed TF-IDF of its words.

    Word frequencies are stored as one map per review row in ``word-frequencies`` below
    ``output_dir`` (a fresh folder when not given), and the phrases are answered from there.
    """
    stored = f"{output_dir or fresh_output_dir(spark, 'review-search')}/word-frequencies"
    docs = _docs(spark, data_dir)
    tfidf.term_frequency_maps(docs, "review_id").write.parquet(stored)
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    words = F.array_distinct(space_tokens(normalize_text("phrase")))
    terms = asked.select("phrase", F.explode(words).alias("word")).where("word <> ''")
    # the phrases are the caller's own short list, so their words fit in a broadcast
    hits = tfidf.explode_map(spark.read.parquet(stored), "tf", ["review_id"])
    hits = hits.join(F.broadcast(terms.select("word").distinct()), "word")
    idf = hits.groupBy("word").agg(F.log(F.lit(float(docs.count())) / F.count("*")).alias("idf"))
    scored = (
        hits.dropDuplicates(["review_id", "word"])
        .join(F.broadcast(terms.join(idf, "word")), "word")
        .groupBy("phrase", "review_id")
        .agg(F.round(F.sum(F.col("tf") * F.col("idf")), 9).alias("score"))
    )
    ranked = ranking.top_k_per_group(scored.where("score > 0"), ["phrase"], k, ["score"], ["review_id"])
    return ranked.select("phrase", F.col("rank").cast("int"), "review_id", "score")


_PHRASE_TOKENS = TOKENS_SQL.format(c=NORMALIZE_SQL.format(c="phrase"))

REVIEW_SEARCH_JOB_SQL = f"""
WITH p AS (SELECT unnest({list(SEARCH_PHRASES)}) AS phrase),
     q AS (SELECT DISTINCT phrase, unnest({_PHRASE_TOKENS}) AS word FROM p),
     s AS (SELECT phrase, review_id, round(sum(tf * ln((SELECT count(*) FROM reviews) / df)), 9) AS score
           FROM q JOIN (SELECT DISTINCT * FROM ({REVIEW_TERM_FREQUENCY_SQL})) USING (word)
                  JOIN ({REVIEW_DOCUMENT_FREQUENCY_SQL}) USING (word)
           WHERE word <> '' GROUP BY phrase, review_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id) AS rank FROM s WHERE score > 0)
SELECT phrase, CAST(rank AS INTEGER) AS rank, review_id, score FROM r WHERE rank <= 10
"""


def review_sentiment_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Learn good (rating 4 or 5) from poor reviews by their words; score the held-out quarter.

    Vocabulary, IDF and scaling come from the training reviews alone. The model is an
    L2-penalised logistic regression (C = 1). Train and test accuracy are written as JSON to
    ``accuracy`` below ``output_dir``, a fresh folder when not given.
    """
    rated = _reviews(spark, data_dir).where("Rating is not null").dropDuplicates(["review_id"])
    good = F.when(F.col("Rating") >= 4, 1.0).otherwise(0.0)
    docs = rated.select("review_id", good.alias("label"), space_tokens(normalize_text("Review")).alias("tokens"))
    docs = materialize(splits.train_test_split(docs, "review_id", seed, 0.75))
    vocab = tfidf.vocabulary_idf(docs.where("split = 'train'"), VOCABULARY_SIZE).collect()
    keep = ["review_id", "label", "split"]
    rows = tfidf.vocabulary_features(docs, "tokens", [r["word"] for r in vocab], [r["idf"] for r in vocab], keep)
    rows = materialize(rows)
    blocks = blk.to_blocks(rows.where("split = 'train'"))
    try:
        mean, std = blk.block_moments(blocks, len(vocab))
        model = logistic.newton_fit(blocks, len(vocab), [logistic.ModelSpec(None, mean, std)], l2=1.0)[0]
    finally:
        blk.release(blocks)
    scored = rows.select(*keep, model.probability("features").alias("probability"))
    scored = scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    accuracy = scored.groupBy("split").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    path = f"{output_dir or fresh_output_dir(spark, 'review-sentiment')}/accuracy"
    accuracy.write.json(path)
    log.info("accuracy: %s", spark.read.json(path).collect())
    return scored.where("split = 'test'").drop("split")


def review_themes_job(
    spark: SparkSession, data_dir: str, k: int = 8, tries: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Theme of every review by k-means over its TF-IDF weights, with the distance to the theme's centre.

    Weights are divided by their Euclidean length; reviews without a vocabulary word have no
    theme, and rows sharing a review_id count once. The best of ``tries`` seeded runs is kept.
    A theme's centre is the mean of its reviews. The ten heaviest words of each theme are
    written as ``words`` below ``output_dir``, a fresh folder when not given.
    """
    docs = _docs(spark, data_dir)
    vocab = tfidf.vocabulary_idf(docs, VOCABULARY_SIZE).orderBy(F.desc("df"), "word").collect()
    words = [r["word"] for r in vocab]
    if not words:
        return spark.createDataFrame([], f"review_id {docs.schema['review_id'].dataType.simpleString()}, theme int, distance double")
    # texts take far less room in the shuffle than their tokens
    once = _reviews(spark, data_dir).select("review_id", "Review").dropDuplicates(["review_id"])
    once = once.select("review_id", space_tokens(normalize_text("Review")).alias("tokens"))
    weights = tfidf.vocabulary_features(once, "tokens", words, [float(r["idf"]) for r in vocab], ["review_id"], "weights")
    weights = weights.withColumn("length", F.sqrt(F.aggregate("weights", F.lit(0.0), lambda s, w: s + w * w)))
    unit = array_to_vector(F.transform("weights", lambda w: w / F.col("length")))
    vectors = materialize(weights.select("review_id", F.when(F.col("length") > 0, unit).alias("features")))
    vectors = vectors.where("features is not null")
    if vectors.isEmpty():
        return vectors.select("review_id", F.lit(0).alias("theme"), F.lit(0.0).alias("distance"))
    # k-means keeps the vectors in memory itself, unless its input is cached already
    runs = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, predictionCol="theme").fit(vectors) for seed in range(tries)]
    model = min(runs, key=lambda m: m.summary.trainingCost)
    themed = materialize(model.transform(vectors))
    centres = themed.groupBy("theme").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"))
    heavy = F.arrays_zip(F.col("centre").alias("weight"), F.lit(words).alias("word"))
    heavy = F.slice(F.array_sort(F.transform(heavy, lambda x: F.struct((-x["weight"]).alias("minus"), x["word"].alias("word")))), 1, 10)
    top = centres.select("theme", F.posexplode(heavy).alias("rank", "x"))
    top = top.select("theme", (F.col("rank") + 1).alias("rank"), "x.word", (-F.col("x.minus")).alias("weight"))
    top.write.parquet(f"{output_dir or fresh_output_dir(spark, 'review-themes')}/words")
    # one row per theme
    apart = F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b))
    return themed.join(F.broadcast(centres), "theme").select(
        "review_id", "theme", F.sqrt(F.aggregate(apart, F.lit(0.0), lambda s, x: s + x)).alias("distance")
    )
