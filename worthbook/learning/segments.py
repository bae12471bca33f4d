"""Cluster clients into segments by asset allocation."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.functions.money import in_range, to_double
from worthbook.model import ASSET_CLASSES, Book, Terms
from worthbook.operators.exposures import class_basis_sums, class_column_name
from worthbook.operators.weights import (
    distinct_client_ids,
    positive_basis,
    build_weighted_assets,
)
from worthbook.sources.storage import read_text, write_text

SHARES = tuple(class_column_name(name, "share") for name in ASSET_CLASSES)


def class_shares(book: Book, terms: Terms) -> DataFrame:
    """Return each client's positive basis per asset class, normalised to sum to 1.

    A duplicate client listing doubles every basis, so it does not affect the shares.
    """
    classified = book.assets.filter(F.col("asset").isin(*ASSET_CLASSES))
    weighted = build_weighted_assets(
        classified, book.stocks, terms.as_of, positive_basis
    )
    bases = [F.col(class_column_name(name, "basis")) for name in ASSET_CLASSES]
    shares = [to_double(basis) / to_double(sum(bases)) for basis in bases]
    return (
        weighted.groupBy("client_id")
        .agg(*class_basis_sums())
        .join(distinct_client_ids(book.investors), "client_id")
        .transform(in_range)
        .select("client_id", *shares)
        .toDF("client_id", *SHARES)
    )


@dataclass(frozen=True)
class Segments:
    """K-means model with one centroid per segment, whose coordinates follow ``SHARES`` order."""

    centres: list[list[float]]

    @classmethod
    def fit(cls, shares: DataFrame) -> Segments:
        """Run Lloyd's k-means from one-hot centroids, scanning ``shares`` once per iteration.

        The first iteration groups clients by their largest class and each later one improves on it,
        so the result needs no seed and is never worse than that grouping. It converges when no
        client is reassigned, at which point each centroid is the mean of its segment.
        """
        previous = cls([[float(name == axis) for name in SHARES] for axis in SHARES])
        current, _ = previous._step(shares, previous)
        while True:
            updated, n_reassigned = current._step(shares, previous)
            if not n_reassigned:
                return current
            previous, current = current, updated

    def _step(self, shares: DataFrame, previous: Segments) -> tuple[Segments, int]:
        """Return the updated centroids and the number of clients reassigned since ``previous``."""
        segment_stats = (
            self.assign(shares)
            .groupBy("segment")
            .agg(
                F.array(*map(F.avg, SHARES)).alias("mean"),
                F.count_if(F.col("segment") != previous.nearest()).alias("moved"),
            )
            .collect()
        )
        centroids = list(self.centres)
        for row in segment_stats:
            centroids[row.segment] = row.mean
        return Segments(centroids), sum(row.moved for row in segment_stats)

    def nearest(self) -> Column:
        """Return the zero-based index of the centroid nearest to a row's shares."""
        distances = ", ".join(
            " + ".join(
                f"pow({name} - {coord!r}D, 2)" for name, coord in zip(SHARES, centroid)
            )
            for centroid in self.centres
        )
        return F.expr(
            f"int(array_position(array({distances}), least({distances})) - 1)"
        )

    def assign(self, shares: DataFrame) -> DataFrame:
        """Add ``segment``. The clients need not be in the training data."""
        return shares.withColumn("segment", self.nearest())

    def save(self, spark: SparkSession, path: str) -> None:
        records = [dict(zip(SHARES, centroid)) for centroid in self.centres]
        write_text(spark, path, json.dumps(records, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segments:
        records = json.loads(read_text(spark, path))
        return cls([[centroid[name] for name in SHARES] for centroid in records])
