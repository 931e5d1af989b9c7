"""Naive Bayes over sets of items, such as the tags of an artist.

A class's weight for a row is its share of the labelled rows, multiplied by
``(m_t + 1) / (m + V)`` for each known item of the row: ``m_t`` of the class's
rows carry the item, ``m`` is the sum of all ``m_t`` and ``V`` the number of
known items. Items never seen with a class all have the same factor, so the
weights of classes that share no item with a row depend on the row's number of
known items alone. They come from one small table, and only pairs of rows and
classes with an item in common are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def classify_by_items(labelled: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``(key, label, probability)`` of the likeliest class for each row with a known item.

    ``labelled`` has ``label`` and ``items``, ``rows`` has ``key`` and ``items``, both arrays
    without repeats. ``key`` is unique. Equal weights go to the label first by code point.
    """
    pairs = labelled.select("label", F.explode("items").alias("item")).groupBy("item", "label")
    pairs = materialize(pairs.agg(F.count("*").alias("n")))
    n_items = pairs.select("item").distinct().count()
    known = labelled.where(F.size("items") > 0)
    classes = known.groupBy("label").agg(
        F.log(F.count("*") / F.lit(float(max(known.count(), 1)))).alias("share"),
        F.log(F.sum(F.size("items")) + F.lit(float(n_items))).alias("each"),
    )
    classes = materialize(classes)
    unseen = F.col("share") - F.col("n_known") * F.col("each")

    # weights of all classes for a row without a common item, by its number of known items
    longest = rows.agg(F.greatest(F.max(F.size("items")), F.lit(1))).scalar()
    weights = classes.withColumn("n_known", F.explode(F.sequence(F.lit(1), longest))).withColumn("w", unseen)
    best = F.min(F.struct((-F.round("w", 9)).alias("minus"), "label")).alias("first")
    others = weights.groupBy("n_known").agg(best, F.collect_list("w").alias("all"))

    by_item = pairs.groupBy("item").agg(F.collect_list(F.struct("label", F.log(F.col("n") + 1.0).alias("gain"))).alias("seen"))
    found = rows.select(key, F.explode("items").alias("item")).join(by_item, "item")
    found = found.groupBy(key).agg(F.count("*").alias("n_known"), F.flatten(F.collect_list("seen")).alias("seen"))
    shared = found.select(key, "n_known", F.inline("seen")).groupBy(key, "n_known", "label").agg(F.sum("gain").alias("gain"))
    shared = shared.join(classes, "label").select(key, "n_known", "label", unseen.alias("unseen"), (unseen + F.col("gain")).alias("w"))
    per_row = shared.groupBy(key, "n_known").agg(best.alias("own"), F.collect_list(F.struct("unseen", "w")).alias("shared"))

    chosen = per_row.join(others, "n_known").withColumn("best", F.least("own", "first"))
    part = lambda w: F.exp(w + F.col("best.minus"))
    total = F.aggregate("all", F.lit(0.0), lambda s, w: s + part(w))
    total = F.aggregate("shared", total, lambda s, x: s + part(x["w"]) - part(x["unseen"]))
    return chosen.select(key, F.col("best.label").alias("label"), (1.0 / total).alias("probability"))
