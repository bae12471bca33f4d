"""Generated clients, quotes and assets. A seed fixes every row, however the work is divided."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.functions.draws import draw, random_int, random_choice
from worthbook.functions.fields import format_four_decimals
from worthbook.model import ASSET_CLASSES, STOCKS
from worthbook.plans.joins import join_skewed
from worthbook.plans.ordered import SlicedWindowGroups
from worthbook.plans.workspace import checkpoint

# The default vocabularies of first names, surnames and news labels.
NAMES = tuple(
    "Amara Bertil Chiyo Dilan Esme Farid Gudrun Hana Ilario Junia Kwame Leocadia".split()
)
SURNAMES = tuple(
    "Achebe Brandt Castel Dvorak Eskola Fujino Galvao Haddad Ionescu Joshi".split()
)
NEWS = ("Excellent", "Good", "Bad", "Awful")

# Inclusive ranges for generated values.
NEWEST_PRICE = 50_000
PRICE_SPREAD_PER_DAY = (-1_000, 1_000)
INTEREST_BASIS_POINTS = (-50, 450)
RECORDED_VALUES = (100, 100_000)

ROWS_PER_TASK = 5_000_000


def generate_clients(
    names: DataFrame, surnames: DataFrame, count: int, seed: int
) -> DataFrame:
    """Generate clients 1 to ``count`` with unique full names from two single-column vocabularies.

    Both vocabularies are randomly ordered, then paired along the diagonals of their Cartesian
    product. This visits each pair once without a cross join and uses all words evenly.
    """
    words = _shuffle_vocabulary(names, surnames, seed)
    sizes = Counter(dict(words.groupBy("kind").count().head(2)))
    name_count = sizes["name"]
    surname_count = sizes["surname"]
    if count > name_count * surname_count:
        raise ValueError(
            f"{name_count} names and {surname_count} surnames cannot tell {count} clients apart"
        )
    row_index = F.col("id")
    diagonal_length = max(min(math.lcm(name_count, surname_count), count), 1)
    diagonal = F.call_function("div", row_index, F.lit(diagonal_length))
    clients = _id_range(names.sparkSession, 0, count).select(
        (row_index + 1).alias("client_id"),
        (row_index % name_count).alias("name_place"),
        ((row_index + diagonal) % surname_count).alias("surname_place"),
    )
    for kind in ("name", "surname"):
        lookup = (
            words.filter(F.col("kind") == kind)
            .select("word", "place")
            .toDF(kind, f"{kind}_place")
        )
        clients = join_skewed(clients, lookup, f"{kind}_place")
    return clients.select("client_id", "name", "surname")


def generate_quotes(
    spark: SparkSession, days: int, as_of: date, seed: int, news: Sequence[str] = NEWS
) -> DataFrame:
    """Generate one quote per day for the ``days`` ending on ``as_of``.

    Prices are sampled per day and their spread grows with age, so older prices may be negative.
    """
    _validate_date_range(as_of, days - 1)
    age = F.col("id")
    spread = random_int(seed, "price", age, *PRICE_SPREAD_PER_DAY)
    interest = random_int(seed, "interest", age, *INTEREST_BASIS_POINTS) / 10_000
    return _id_range(spark, 0, days).select(
        F.date_sub(F.lit(as_of), age.cast("int")).alias("quote_date"),
        (NEWEST_PRICE + age * spread).alias("stock_price"),
        random_choice(seed, "news", age, news).alias("news"),
        format_four_decimals(interest).alias("interest_rate"),
    )


def generate_assets(
    investors: DataFrame,
    stocks: DataFrame,
    count: int,
    as_of: date,
    seed: int,
    classes: Sequence[str] = ASSET_CLASSES,
) -> DataFrame:
    """Assets 1 to ``count``, spread over as many owners and days as there are clients and quotes.

    The dates start the day before ``as_of``, so the oldest lies one day beyond generated quotes.
    Stock holdings have no recorded value.
    """
    client_count = investors.count()
    quote_count = stocks.count()
    if not client_count or not quote_count:
        raise ValueError("assets need clients and quotes: generate those first")
    _validate_date_range(as_of, quote_count)
    asset_id = F.col("id")
    asset = random_choice(seed, "class", asset_id, classes)
    value = random_int(seed, "value", asset_id, *RECORDED_VALUES)
    age = random_int(seed, "age", asset_id, 1, quote_count)
    return _id_range(investors.sparkSession, 1, count).select(
        asset_id.alias("asset_id"),
        random_int(seed, "owner", asset_id, 1, client_count).alias("client_id"),
        asset.alias("asset"),
        F.when(asset != STOCKS, value.cast("double")).alias("market_value"),
        F.date_sub(F.lit(as_of), age.cast("int")).alias("date_market_value"),
    )


def _id_range(spark: SparkSession, first: int, count: int) -> DataFrame:
    if count < 0:
        raise ValueError(f"cannot generate {count} rows")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_TASK)
    )
    return spark.range(first, first + count, numPartitions=num_partitions)


def _validate_date_range(as_of: date, days_back: int) -> None:
    if days_back >= as_of.toordinal():
        raise ValueError(
            f"the calendar does not reach {days_back} days back from {as_of}"
        )


def _shuffle_vocabulary(names: DataFrame, surnames: DataFrame, seed: int) -> DataFrame:
    """Assign each distinct, non-empty ``word`` a seeded, zero-based ``place`` within its ``kind``."""
    combined = names.select(F.lit("name"), "*").union(
        surnames.select(F.lit("surname"), "*")
    )
    words = combined.toDF("kind", "word").filter(F.col("word") != "").distinct()
    window = SlicedWindowGroups(
        ["kind"], [draw(seed, "order", F.struct("kind", "word")), "word"]
    )
    ranked = window.with_sums(words, words=F.lit(1))
    return checkpoint(
        ranked.select("kind", "word", (F.col("running_words") - 1).alias("place"))
    )
