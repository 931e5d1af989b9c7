"""Jobs over the rental listings table: price moments, profiles, rankings.

``listings`` may hold exact repeats of a row (same id, same values). Price
statistics count every row as stored; queries about listings as entities
(hosts, previews) count each id once. Each ``*_SQL`` constant states the
query in plain SQL over a view named ``listings`` for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import approx, moments, profile, ranking, rowids
from quarry.operators.quantiles import exact_quantiles
from quarry.session import fresh_output_dir, materialize
from quarry.sources.files import read_csv, write_csv
from quarry.sources.tables import read_table

NUMERIC_COLUMNS = [
    "id",
    "host_id",
    "latitude",
    "longitude",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "availability_365",
]

# The four standard room types, each with the column name it gets in the pivot.
ROOM_TYPES = {
    "Entire home/apt": "entire_home_apt",
    "Private room": "private_room",
    "Shared room": "shared_room",
    "Hotel room": "hotel_room",
}


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def listing_price_mean_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of all non-NULL listing prices."""
    return moments.moments(_listings(spark, data_dir), "price")


LISTING_PRICE_MEAN_VARIANCE_SQL = """
SELECT count(price) AS n, avg(price) AS mean, var_pop(price) AS variance FROM listings
"""


def price_moments_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial price summaries (n, mean, population variance) per district."""
    return moments.partial_moments(_listings(spark, data_dir), "price", ["neighbourhood_group"])


PRICE_MOMENTS_BY_DISTRICT_SQL = """
SELECT neighbourhood_group, count(price) AS n, avg(price) AS mean, var_pop(price) AS variance
FROM listings GROUP BY neighbourhood_group
"""


def merge_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall price moments merged from the per-district summaries alone."""
    return moments.merge_moments(materialize(price_moments_by_district(spark, data_dir)))


MERGE_PRICE_MOMENTS_SQL = LISTING_PRICE_MEAN_VARIANCE_SQL


def listings_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count (repeats included) and column count of listings."""
    return profile.table_shape(_listings(spark, data_dir))


LISTINGS_TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(15 AS INTEGER) AS n_columns FROM listings
"""


def describe_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column."""
    return profile.describe(_listings(spark, data_dir), NUMERIC_COLUMNS)


def _describe_sql(table: str, cols: list[str], floats: set[str]) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in floats else c
        parts.append(
            f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, "
            f"stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, "
            f"quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max "
            f"FROM (SELECT CAST({v} AS DOUBLE) AS x FROM {table})"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_LISTING_NUMBERS_SQL = _describe_sql(
    "listings", NUMERIC_COLUMNS, {"latitude", "longitude", "price", "reviews_per_month"}
)


def listing_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-missing values in each listings column, text compared exactly."""
    return profile.distinct_counts(_listings(spark, data_dir))


LISTING_COLUMNS = [
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
    "latitude", "longitude", "room_type", "price", "minimum_nights",
    "number_of_reviews", "last_review", "reviews_per_month", "availability_365",
]
_FLOATS = {"latitude", "longitude", "price", "reviews_per_month"}

LISTING_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT "
    + (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _FLOATS else c)
    + ") AS n_distinct FROM listings"
    for c in LISTING_COLUMNS
)


def listing_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) in each listings column."""
    return profile.null_counts(_listings(spark, data_dir))


LISTING_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _FLOATS else "")
    + ") AS n_missing FROM listings"
    for c in LISTING_COLUMNS
)


def _listings_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return _listings(spark, data_dir).groupBy("host_id").agg(
        F.count_distinct("id").alias("n_listings")
    )


def host_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with two or more distinct listings, and how many."""
    return _listings_per_host(spark, data_dir).where(F.col("n_listings") >= 2)


HOST_LISTING_COUNTS_SQL = """
SELECT host_id, count(DISTINCT id) AS n_listings FROM listings
GROUP BY host_id HAVING count(DISTINCT id) >= 2
"""


def top_hosts_by_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hosts with the most distinct listings, ties by host id."""
    return ranking.ranked_top_k(_listings_per_host(spark, data_dir), k, ["n_listings"], ["host_id"])


TOP_HOSTS_BY_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT id) DESC, host_id) AS INTEGER) AS rank, 
       host_id, count(DISTINCT id) AS n_listings FROM listings
GROUP BY host_id ORDER BY n_listings DESC, host_id LIMIT 10
"""


def top_listings_by_price(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most expensive listings (each listing once), ties by id."""
    rows = _listings(spark, data_dir).select("id", "price").where(F.col("price").isNotNull())
    return ranking.ranked_top_k(ranking.top_k_distinct(rows, k, "price", "id"), k, ["price"], ["id"])


TOP_LISTINGS_BY_PRICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, id) AS INTEGER) AS rank, id, price
FROM (SELECT DISTINCT id, price FROM listings WHERE price IS NOT NULL)
ORDER BY rank LIMIT 10
"""


def listings_first_last(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n listings with the smallest ids ('head') and the n with the largest ('tail')."""
    rows = _listings(spark, data_dir).select("id", "name", "price")
    head = ranking.head_distinct(rows, "id", n, descending=False).withColumn("end", F.lit("head"))
    tail = ranking.head_distinct(rows, "id", n, descending=True).withColumn("end", F.lit("tail"))
    return head.unionByName(tail).select("end", "id", "name", "price")


LISTINGS_FIRST_LAST_SQL = """
SELECT 'head' AS "end", * FROM (SELECT DISTINCT id, name, price FROM listings ORDER BY id LIMIT 10)
UNION ALL
SELECT 'tail' AS "end", * FROM (SELECT DISTINCT id, name, price FROM listings ORDER BY id DESC LIMIT 10)
"""


def listings_sorted_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listings row in ascending id order (a range-partitioned global sort)."""
    return _listings(spark, data_dir).select("id", "host_id", "price").orderBy("id", "host_id", "price")


LISTINGS_SORTED_BY_ID_SQL = "SELECT id, host_id, price FROM listings ORDER BY id"


def listing_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique 64-bit row id for every row, repeats included.

    The id encodes the row's file and its index in that file, so every read
    of the table gives the same ids without materialising anything.
    """
    return rowids.file_row_ids(_listings(spark, data_dir)).select("row_id", "id")


def price_pivot_district_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total price per district (rows) and standard room type (columns), zero-filled.

    The room types are fixed, so the pivot is one conditional aggregate with
    no extra job to discover column values.
    """
    df = _listings(spark, data_dir)
    sums = [
        F.coalesce(
            F.sum(F.when(F.col("room_type") == rt, F.col("price"))), F.lit(0.0)
        ).alias(name)
        for rt, name in ROOM_TYPES.items()
    ]
    return df.groupBy("neighbourhood_group").agg(*sums)


PRICE_PIVOT_DISTRICT_ROOM_SQL = "SELECT neighbourhood_group, " + ", ".join(
    f"coalesce(sum(price) FILTER (WHERE room_type = '{rt}'), 0.0) AS {name}"
    for rt, name in ROOM_TYPES.items()
) + " FROM listings GROUP BY neighbourhood_group"


def price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room type as written: n, mean, population variance and exact median price."""
    df = _listings(spark, data_dir)
    found = exact_quantiles(df, "price", {"median": 0.5}, ["room_type"], moments.moment_columns("price"))
    return found.select("room_type", "n", "mean", "variance", "median")


PRICE_BY_ROOM_TYPE_SQL = """
SELECT room_type, count(price) AS n, avg(price) AS mean, var_pop(price) AS variance,
       quantile_cont(price, 0.5) AS median
FROM listings GROUP BY room_type
"""


def listing_price_outliers(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Listings priced more than ``limit`` standard deviations from the mean of their district and room type.

    ``deviation`` is negative for cheap listings. Groups with one single price have no outliers.
    """
    group = ["neighbourhood_group", "room_type"]
    priced = _listings(spark, data_dir).select("id", *group, "price").where("price is not null and not isnan(price)")
    priced = priced.dropDuplicates(["id"])
    usual = priced.groupBy(*group).agg(F.avg("price").alias("mean"), F.stddev_pop("price").alias("std"))
    deviation = (F.col("price") - F.col("mean")) / F.col("std")
    far = priced.join(usual.where("std > 0"), group).withColumn("deviation", deviation)
    return far.where(F.abs("deviation") > limit).select("id", *group, "price", "deviation")


LISTING_PRICE_OUTLIERS_SQL = """
WITH l AS (SELECT DISTINCT id, neighbourhood_group, room_type, price FROM listings
           WHERE price IS NOT NULL AND NOT isnan(price)),
     g AS (SELECT neighbourhood_group, room_type, avg(price) AS mean, stddev_pop(price) AS std
           FROM l GROUP BY ALL HAVING stddev_pop(price) > 0)
SELECT id, neighbourhood_group, room_type, price, (price - mean) / std AS deviation
FROM l JOIN g USING (neighbourhood_group, room_type) WHERE abs((price - mean) / std) > 3
"""


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles; each is an input price within 1/10000 of n in rank."""
    return approx.quantiles_estimate(_listings(spark, data_dir), "price", {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def listings_csv_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export listings as RFC 4180 CSV with a header and read them back with the fixed schema.

    Names with commas, quotes, Cyrillic or edge blanks come back unchanged;
    the export goes to a fresh folder unless one is given.
    """
    df = _listings(spark, data_dir)
    target = folder or fresh_output_dir(spark, "listings-csv")
    write_csv(df, target)
    return read_csv(spark, target, df.schema, multi_line=True)


LISTINGS_CSV_ROUND_TRIP_SQL = "SELECT * FROM listings"


def price_quartiles_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles per district (interpolated at p * (n - 1)).

    Districts whose prices are all NULL get NULL quartiles.
    """
    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    found = exact_quantiles(_listings(spark, data_dir), "price", quartiles, ["neighbourhood_group"], [F.count("price").alias("n")])
    return found.select("neighbourhood_group", *quartiles)


PRICE_QUARTILES_BY_DISTRICT_SQL = """
SELECT neighbourhood_group, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
       quantile_cont(price, 0.75) AS q75
FROM listings GROUP BY neighbourhood_group
"""
