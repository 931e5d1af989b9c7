"""Popularity queries over the music-artist catalogue.

Tags live in ``tags_lastfm`` as one ``;``-separated string per artist. Counts
are occurrence counts of exact, non-empty items (see ``quarry.operators.tags``).
Every top-k breaks ties by its text key, ascending by code point, so the
results are repeatable. Each ``*_SQL`` constant states the same query in
plain SQL over a view named ``artists``; the tests run it in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import approx, ranking, tags
from quarry.operators.bayes import classify_by_items
from quarry.sources.tables import read_table


def _artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artists")


def artist_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty tag of each artist, with its 1-based position."""
    df = _artists(spark, data_dir)
    return tags.explode_items(df, "tags_lastfm", ["mbid"], "tag", pos_col="pos")


ARTIST_TAG_ROWS_SQL = """
SELECT mbid, CAST(pos AS INTEGER) AS pos, tag
FROM (SELECT mbid, generate_subscripts(l, 1) AS pos, unnest(l) AS tag
      FROM (SELECT mbid, string_split(tags_lastfm, ';') AS l FROM artists
            WHERE tags_lastfm IS NOT NULL))
WHERE tag <> ''
"""


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence count of every non-empty tag over all artists."""
    return tags.item_counts(_artists(spark, data_dir), "tags_lastfm")


TAG_COUNTS_SQL = """
SELECT tag, count(*) AS cnt
FROM (SELECT unnest(string_split(tags_lastfm, ';')) AS tag FROM artists)
WHERE tag <> ''
GROUP BY tag
"""


def top_ten_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent non-empty tags, ties by tag."""
    return ranking.ranked_top_k(tag_counts(spark, data_dir), 10, ["cnt"], ["tag"])


TOP_TEN_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, tag) AS INTEGER) AS rank, tag, cnt
FROM ({TAG_COUNTS_SQL}) ORDER BY cnt DESC, tag LIMIT 10
"""


def top_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most frequent non-empty tag with its count."""
    return ranking.top_k(tag_counts(spark, data_dir), 1, ["cnt"], ["tag"]).withColumnRenamed("tag", "top_tag")


TOP_TAG_SQL = f"""
SELECT tag AS top_tag, cnt FROM ({TAG_COUNTS_SQL}) ORDER BY cnt DESC, tag LIMIT 1
"""


def top_tags_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tags after trimming white space and folding case."""
    counts = tags.item_counts(_artists(spark, data_dir), "tags_lastfm", trim=True, fold_case=True)
    return ranking.ranked_top_k(counts, 10, ["cnt"], ["tag"])


TOP_TAGS_NORMALISED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS cnt
FROM (SELECT lower(regexp_replace(unnest(string_split(tags_lastfm, ';')), '^\\s+|\\s+$', '', 'g')) AS tag FROM artists)
WHERE tag <> ''
GROUP BY tag ORDER BY cnt DESC, tag LIMIT 10
"""


def max_scrobbles_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: the highest play count among artists carrying it, and how many carry it."""
    own = F.array_distinct(tags.split_items("tags_lastfm"))
    rows = _artists(spark, data_dir).select("scrobbles_lastfm", F.explode(own).alias("tag")).where("tag <> ''")
    return rows.groupBy("tag").agg(F.max("scrobbles_lastfm").alias("max_scrobbles"), F.count("*").alias("n_artists"))


MAX_SCROBBLES_PER_TAG_SQL = """
SELECT tag, max(scrobbles_lastfm) AS max_scrobbles, count(*) AS n_artists
FROM (SELECT scrobbles_lastfm, unnest(list_distinct(string_split(tags_lastfm, ';'))) AS tag
      FROM artists)
WHERE tag <> ''
GROUP BY tag
"""


def artists_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist count and total plays per catalogue country, exactly as written."""
    return _artists(spark, data_dir).groupBy("country_mb").agg(
        F.count(F.lit(1)).alias("n_artists"),
        F.sum("scrobbles_lastfm").alias("total_scrobbles"),
    )


ARTISTS_PER_COUNTRY_SQL = """
SELECT country_mb, count(*) AS n_artists, CAST(sum(scrobbles_lastfm) AS BIGINT) AS total_scrobbles
FROM artists GROUP BY country_mb
"""


def top_tags_by_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent tags among the artists of each catalogue country."""
    known = _artists(spark, data_dir).where(F.col("country_mb").isNotNull())
    rows = tags.explode_items(known, "tags_lastfm", ["country_mb"], "tag")
    counts = rows.groupBy("country_mb", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = ranking.top_k_per_group(counts, ["country_mb"], k, ["cnt"], ["tag"])
    return ranked.select("country_mb", F.col("rank").cast("int"), "tag", "cnt")


TOP_TAGS_BY_COUNTRY_SQL = """
SELECT country_mb, CAST(rank AS INTEGER) AS rank, tag, cnt FROM (
  SELECT country_mb, tag, cnt,
         row_number() OVER (PARTITION BY country_mb ORDER BY cnt DESC, tag) AS rank
  FROM (SELECT country_mb, tag, count(*) AS cnt
        FROM (SELECT country_mb, unnest(string_split(tags_lastfm, ';')) AS tag FROM artists
              WHERE country_mb IS NOT NULL)
        WHERE tag <> '' GROUP BY country_mb, tag))
WHERE rank <= 3
"""


def _top_tag_rows(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Tag rows of the artists restricted to the ten most frequent tags.

    The top-ten table has at most ten rows, so broadcasting it is safe at
    any scale; the join never shuffles the large side.
    """
    top = top_ten_tags(spark, data_dir).select("tag")
    rows = tags.explode_items(_artists(spark, data_dir), "tags_lastfm", keep, "tag")
    return rows.join(F.broadcast(top), "tag")


def top_artists_of_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among artists carrying any of the ten top tags, the ten names with the most plays.

    One global list, not one per tag. Namesakes merge: a name's play count is
    the highest among the artists carrying it. Artists without a name form one
    group; names without a play count rank last.
    """
    rows = _top_tag_rows(spark, data_dir, ["artist_lastfm", "scrobbles_lastfm"])
    per_name = rows.groupBy("artist_lastfm").agg(F.max("scrobbles_lastfm").alias("scrobbles"))
    return ranking.ranked_top_k(per_name, 10, ["scrobbles"], ["artist_lastfm"])


TOP_ARTISTS_OF_TOP_TAGS_SQL = f"""
WITH top_tags AS (SELECT tag FROM ({TAG_COUNTS_SQL}) ORDER BY cnt DESC, tag LIMIT 10),
     rows AS (SELECT artist_lastfm, scrobbles_lastfm,
                     unnest(string_split(tags_lastfm, ';')) AS tag FROM artists)
SELECT CAST(row_number() OVER (ORDER BY scrobbles DESC NULLS LAST, artist_lastfm NULLS LAST) AS INTEGER) AS rank,
       artist_lastfm, scrobbles
FROM (SELECT artist_lastfm, max(scrobbles_lastfm) AS scrobbles
      FROM rows JOIN top_tags USING (tag) GROUP BY artist_lastfm)
ORDER BY rank LIMIT 10
"""


def top_artists_per_top_tag(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each of the ten top tags, the k artist names with the most plays."""
    rows = _top_tag_rows(spark, data_dir, ["artist_lastfm", "scrobbles_lastfm"])
    per_name = (
        rows.where(F.col("artist_lastfm").isNotNull() & F.col("scrobbles_lastfm").isNotNull())
        .groupBy("tag", "artist_lastfm")
        .agg(F.max("scrobbles_lastfm").alias("scrobbles"))
    )
    ranked = ranking.top_k_per_group(per_name, ["tag"], k, ["scrobbles"], ["artist_lastfm"])
    return ranked.select("tag", F.col("rank").cast("int"), "artist_lastfm", "scrobbles")


TOP_ARTISTS_PER_TOP_TAG_SQL = f"""
WITH top_tags AS (SELECT tag FROM ({TAG_COUNTS_SQL}) ORDER BY cnt DESC, tag LIMIT 10),
     rows AS (SELECT artist_lastfm, scrobbles_lastfm,
                     unnest(string_split(tags_lastfm, ';')) AS tag FROM artists),
     per_name AS (SELECT tag, artist_lastfm, max(scrobbles_lastfm) AS scrobbles
                  FROM rows JOIN top_tags USING (tag)
                  WHERE artist_lastfm IS NOT NULL AND scrobbles_lastfm IS NOT NULL
                  GROUP BY tag, artist_lastfm)
SELECT tag, CAST(rank AS INTEGER) AS rank, artist_lastfm, scrobbles FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY scrobbles DESC, artist_lastfm) AS rank
  FROM per_name)
WHERE rank <= 3
"""


def top_scrobbled_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist whose play count equals the catalogue maximum; ties kept."""
    df = _artists(spark, data_dir).select("mbid", "artist_lastfm", "scrobbles_lastfm")
    return ranking.argmax_rows(df, "scrobbles_lastfm").drop("scrobbles_lastfm")


TOP_SCROBBLED_ARTISTS_SQL = """
SELECT mbid, artist_lastfm FROM artists
WHERE scrobbles_lastfm IN (SELECT max(scrobbles_lastfm) FROM artists)
"""


def artist_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by two or more catalogue entries, with entry count and total plays."""
    df = _artists(spark, data_dir).where(F.col("artist_lastfm").isNotNull())
    per_name = df.groupBy("artist_lastfm").agg(
        F.count_distinct("mbid").alias("n_artists"),
        F.sum("scrobbles_lastfm").alias("total_scrobbles"),
    )
    return per_name.where(F.col("n_artists") >= 2)


ARTIST_NAMESAKES_SQL = """
SELECT artist_lastfm, count(DISTINCT mbid) AS n_artists,
       CAST(sum(scrobbles_lastfm) AS BIGINT) AS total_scrobbles
FROM artists WHERE artist_lastfm IS NOT NULL
GROUP BY artist_lastfm HAVING count(DISTINCT mbid) >= 2
"""


def top_name_words_by_country(
    spark: SparkSession, data_dir: str, country: str = "Russia", k: int = 10
) -> DataFrame:
    """The k most frequent lower-cased words in artist names of one country.

    Words are split on single spaces and punctuation is kept, so ``&`` is a
    word; empty words from double spaces are dropped.
    """
    df = _artists(spark, data_dir).where(F.col("country_mb") == country)
    words = df.select(F.explode(F.split(F.lower("artist_lastfm"), " ", -1)).alias("word"))
    counts = words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return ranking.ranked_top_k(counts, k, ["cnt"], ["word"]).withColumnRenamed("word", "top_word")


TOP_NAME_WORDS_BY_COUNTRY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word AS top_word, count(*) AS cnt
FROM (SELECT unnest(string_split(lower(artist_lastfm), ' ')) AS word
      FROM artists WHERE country_mb = 'Russia')
WHERE word <> ''
GROUP BY word ORDER BY cnt DESC, word LIMIT 10
"""


def tag_pair_cooccurrence(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k pairs of distinct tags carried together by the most artists.

    A pair is counted once per artist however often its tags repeat. A pair
    can occur on at most as many artists as its rarer tag, so pairs are only
    formed among tags whose artist count can still reach the k-th best pair.
    """
    lists = _artists(spark, data_dir).select(tags.split_items("tags_lastfm").alias("items"))
    pairs = tags.top_cooccurring_pairs(lists, "items", k, item_name="tag", count_name="n_artists")
    return ranking.ranked_top_k(pairs, k, ["n_artists"], ["tag_a", "tag_b"])


TAG_PAIR_COOCCURRENCE_SQL = """
WITH t AS (SELECT DISTINCT mbid, tag
           FROM (SELECT mbid, unnest(string_split(tags_lastfm, ';')) AS tag FROM artists)
           WHERE tag <> '')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, a.tag, b.tag) AS INTEGER) AS rank, 
       a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_artists
FROM t a JOIN t b ON a.mbid = b.mbid AND a.tag < b.tag
GROUP BY a.tag, b.tag ORDER BY n_artists DESC, tag_a, tag_b LIMIT 100
"""


def similar_artists(spark: SparkSession, data_dir: str, name: str = "The Lanterns", k: int = 10) -> DataFrame:
    """The k other artists whose tag sets are most like those of ``name`` (Jaccard similarity).

    Namesakes of ``name`` pool their tags. Ties go to the higher play count, then by mbid.
    """
    own = F.array_distinct(F.filter(tags.split_items("tags_lastfm"), lambda t: t != ""))
    rows = _artists(spark, data_dir).select("mbid", "artist_lastfm", "scrobbles_lastfm", own.alias("tags"))
    named = F.col("artist_lastfm").eqNullSafe(F.lit(name))
    wanted = rows.where(named).select(F.explode("tags").alias("tag")).distinct()
    n_wanted = wanted.agg(F.count("*")).scalar()
    others = rows.where(~named).withColumn("n_tags", F.size("tags")).withColumn("tag", F.explode("tags"))
    shared = others.join(wanted, "tag").groupBy("mbid", "artist_lastfm", "scrobbles_lastfm", "n_tags").agg(F.count("*").alias("both"))
    scored = shared.withColumn("similarity", F.col("both") / (F.col("n_tags") + n_wanted - F.col("both")))
    best = ranking.ranked_top_k(scored, k, ["similarity", "scrobbles_lastfm"], ["mbid"])
    return best.select("rank", "mbid", "artist_lastfm", "similarity")


SIMILAR_ARTISTS_SQL = """
WITH a AS (SELECT mbid, artist_lastfm, scrobbles_lastfm,
                  list_distinct(list_filter(string_split(tags_lastfm, ';'), lambda t: t <> '')) AS tags FROM artists),
     s AS (SELECT list(DISTINCT tag) AS wanted
           FROM (SELECT unnest(tags) AS tag FROM a WHERE artist_lastfm = 'The Lanterns')),
     c AS (SELECT mbid, artist_lastfm, scrobbles_lastfm, len(list_intersect(tags, wanted)) AS n_shared,
                  len(tags) AS n_tags, len(wanted) AS n_wanted
           FROM a, s WHERE artist_lastfm IS DISTINCT FROM 'The Lanterns'),
     j AS (SELECT *, n_shared / (n_tags + n_wanted - n_shared) AS similarity FROM c WHERE n_shared > 0)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, scrobbles_lastfm DESC NULLS LAST, mbid) AS INTEGER) AS rank,
       mbid, artist_lastfm, similarity
FROM j ORDER BY rank LIMIT 10
"""


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-empty tags."""
    rows = tags.explode_items(_artists(spark, data_dir), "tags_lastfm", [], "tag")
    return approx.distinct_estimate(rows, "tag")


def approx_top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tags from mergeable frequent-item summaries."""
    rows = tags.explode_items(_artists(spark, data_dir), "tags_lastfm", [], "tag")
    return approx.heavy_hitters(rows, "tag", k, max_error=0.001)


def artist_country_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A country for every artist without one in the catalogue, with its source.

    The listening service's country comes first; otherwise the artist's tags decide, by how
    often artists of each country carry them. Country names are trimmed, blank ones missing;
    spellings that differ only in case are one country, named as it is most often written.
    """
    country = lambda c: F.nullif(tags.clean_item(F.col(c), trim=True), F.lit("")).alias(c)
    items = F.array_distinct(F.filter(tags.split_items(F.coalesce("tags_lastfm", F.lit(""))), lambda t: t != ""))
    rows = _artists(spark, data_dir).select("mbid", country("country_mb"), country("country_lastfm"), items.alias("items"))
    known = rows.where("country_mb is not null").withColumn("folded", F.lower("country_mb"))
    spellings = known.groupBy("folded", "country_mb").agg((-F.count("*")).alias("rank"))
    spellings = spellings.groupBy("folded").agg(F.min(F.struct("rank", "country_mb"))["country_mb"].alias("label"))
    labelled = known.where(F.size("items") > 0).select("folded", "items").join(spellings, "folded")
    open_rows = rows.where("country_mb is null")
    by_tags = open_rows.where("country_lastfm is null")
    found = classify_by_items(labelled.select("label", "items"), by_tags.select("mbid", "items"), "mbid")
    found = found.select("mbid", F.col("label").alias("country"), F.lit("tags").alias("source"), "probability")
    filled = by_tags.select("mbid").join(found, "mbid", "left")
    given = open_rows.where("country_lastfm is not null").select(
        "mbid", F.col("country_lastfm").alias("country"), F.lit("lastfm").alias("source"), F.lit(None).cast("double").alias("probability")
    )
    return given.unionByName(filled)


ARTIST_COUNTRY_FILL_JOB_SQL = r"""
WITH a AS (SELECT mbid, nullif(regexp_replace(country_mb, '^\s+|\s+$', '', 'g'), '') AS mb,
                  nullif(regexp_replace(country_lastfm, '^\s+|\s+$', '', 'g'), '') AS lastfm,
                  list_distinct(list_filter(string_split(coalesce(tags_lastfm, ''), ';'), lambda x: x <> '')) AS tags
           FROM artists),
     spelling AS (SELECT lower(mb) AS folded, mb AS country,
                         row_number() OVER (PARTITION BY lower(mb) ORDER BY count(*) DESC, mb) AS r
                  FROM a WHERE mb IS NOT NULL GROUP BY mb),
     learn AS (SELECT country, tags FROM a JOIN spelling ON lower(mb) = folded AND r = 1 WHERE len(tags) > 0),
     pairs AS (SELECT country, tag, count(*) AS m_t FROM (SELECT country, unnest(tags) AS tag FROM learn) GROUP BY country, tag),
     totals AS (SELECT (SELECT count(*) FROM learn) AS n_all, (SELECT count(DISTINCT tag) FROM pairs) AS v),
     c AS (SELECT country, count(*) AS n, sum(len(tags)) AS m FROM learn GROUP BY country),
     asked AS (SELECT mbid, tag FROM (SELECT mbid, unnest(tags) AS tag FROM a WHERE mb IS NULL AND lastfm IS NULL)
               WHERE tag IN (SELECT tag FROM pairs)),
     w AS (SELECT mbid, c.country, ln(any_value(n / n_all)) + sum(ln((coalesce(m_t, 0) + 1) / (m + v))) AS w
           FROM asked CROSS JOIN c CROSS JOIN totals LEFT JOIN pairs ON pairs.country = c.country AND pairs.tag = asked.tag
           GROUP BY mbid, c.country),
     top AS (SELECT mbid, max(w) AS top FROM w GROUP BY mbid),
     best AS (SELECT mbid, country, exp(w - top) / sum(exp(w - top)) OVER (PARTITION BY mbid) AS probability,
                     row_number() OVER (PARTITION BY mbid ORDER BY round(w, 9) DESC, country) AS r
              FROM w JOIN top USING (mbid))
SELECT a.mbid, coalesce(lastfm, country) AS country,
       CASE WHEN lastfm IS NOT NULL THEN 'lastfm' WHEN country IS NOT NULL THEN 'tags' END AS source, probability
FROM a LEFT JOIN best ON best.mbid = a.mbid AND r = 1 WHERE mb IS NULL
"""
