"""Entity resolution for client ids: related parties and duplicate client records.

Clients that share a key are each linked only to the minimum client id for that key, so the edge
count is linear rather than quadratic in the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import sum_money
from worthbook.functions.money import or_zero
from worthbook.model import Book, Terms
from worthbook.operators.exposures import client_exposures, value_and_change_columns
from worthbook.plans.components import connected_components
from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.workspace import checkpoint

_MAX_UNHASHED_PATTERN_LENGTH = 64


def transfer_groups(assets: DataFrame, updates: DataFrame) -> DataFrame:
    """Group owners into connected components, linking clients that have held the same asset."""
    columns = ["asset_id", "client_id"]
    ownership_df = assets.select(*columns).union(updates.select(*columns)).dropna()
    owner_ranges = checkpoint(_client_range(ownership_df, "asset_id"))
    roots = connected_components(
        _edges_to_min_client(ownership_df, owner_ranges, "asset_id")
    ).toDF("client_id", "root")

    # All owners of an asset are in the same group, so count it once, under the minimum client id.
    asset_counts = owner_ranges.groupBy(F.col("lowest").alias("client_id")).agg(
        F.count("*").alias("assets")
    )
    members = checkpoint(
        ownership_df.select("client_id")
        .distinct()
        .join(asset_counts, "client_id", "left")
        .join(roots, "client_id", "left")
        .select(
            "client_id", F.coalesce("root", "client_id").alias("group_id"), "assets"
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), or_zero(F.sum("assets")).alias("group_assets")
    )
    return join_skewed(members.drop("assets"), groups, "group_id")


def duplicate_client_groups(investors: DataFrame) -> DataFrame:
    """Group client ids that have the same name and surnames within an edit distance of one.

    Case and surrounding spaces are ignored. Clients without a likely duplicate are omitted.
    """
    name, surname = (
        F.lower(F.trim(column)).alias(column) for column in ("name", "surname")
    )
    names_df = investors.select("client_id", name, surname).filter(
        F.isnotnull("client_id") & (F.col("name") != "") & (F.col("surname") != "")
    )
    patterns = _wildcard_patterns(checkpoint(_filter_fuzzy_match_candidates(names_df)))
    roots = connected_components(
        _edges_to_min_client(patterns, _client_range(patterns, "pattern"), "pattern")
    )
    group_sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    root_members = group_sizes.select(F.col("root").alias("node"), "root", "group_size")
    members = join_skewed(roots, group_sizes, "root").unionByName(root_members)
    return members.selectExpr("node AS client_id", "root AS group_id", "group_size")


def consolidated_fluctuation(book: Book, groups: DataFrame, terms: Terms) -> DataFrame:
    """Aggregate totals per transfer or duplicate group. Each ungrouped client is its own group."""
    totals = (
        client_exposures(book, terms)
        .join(groups.select("client_id", "group_id"), "client_id", "left")
        .groupBy(F.coalesce("group_id", "client_id").alias("group_id"))
        .agg(
            F.count("*").alias("portfolios"),
            F.sum("holdings").alias("holdings"),
            *[sum_money(name).alias(name) for name in ("basis", "current")],
        )
    )
    return totals.select(
        "group_id", "portfolios", "holdings", *value_and_change_columns()
    )


def _filter_fuzzy_match_candidates(names_df: DataFrame) -> DataFrame:
    """Prefilter with cheap blocking keys, allowing false positives but no false negatives.

    A single edit leaves the first or last half of the shorter surname unchanged, so a record that
    shares neither half with another client cannot have a duplicate.
    """
    blocking_keys = []
    for shorter_len in (F.length("surname"), F.length("surname") - 1):
        half_len = F.shiftright(shorter_len, 1)
        blocking_keys += [
            F.xxhash64("name", shorter_len, substr_fn("surname", half_len))
            for substr_fn in (F.left, F.right)
        ]
    keyed_df = names_df.withColumn("half", F.explode(F.array(*blocking_keys)))
    shared_keys = _client_range(keyed_df, "half").filter(
        F.col("lowest") != F.col("highest")
    )
    return (
        join_skewed(keyed_df, shared_keys.select("half"), "half", how="semi")
        .drop("half")
        .distinct()
    )


def _wildcard_patterns(names_df: DataFrame) -> DataFrame:
    """Generate match patterns by inserting or substituting a wildcard at each surname position.

    Two surnames share a pattern if and only if their edit distance is at most one. Long patterns
    are hashed with SHA-256 to keep the shuffle size linear in the surname length.
    """
    variants = F.explode(F.sequence(F.lit(0), 2 * F.length("surname")))
    prefix_len = F.shiftright("variant", 1)
    replaced_len = F.col("variant").bitwiseAND(1)
    literal_chars = F.concat(
        F.left("surname", prefix_len),
        F.substr("surname", prefix_len + replaced_len + 1),
    )
    text = F.col("text")
    return (
        names_df.withColumn("variant", variants)
        .withColumn(
            "text",
            F.concat_ws(":", F.length("name"), prefix_len, "name", literal_chars),
        )
        .select(
            "client_id",
            F.when(
                F.octet_length(text) > _MAX_UNHASHED_PATTERN_LENGTH, F.sha2(text, 256)
            )
            .otherwise(text)
            .alias("pattern"),
        )
    )


def _client_range(df: DataFrame, group_key: str) -> DataFrame:
    client_id = F.col("client_id")
    return df.groupBy(group_key).agg(
        F.min(client_id).alias("lowest"), F.max(client_id).alias("highest")
    )


def _edges_to_min_client(
    df: DataFrame, client_range: DataFrame, join_key: str
) -> DataFrame:
    """Build edges from each client to the minimum client id with the same ``join_key`` value."""
    shared_keys = client_range.filter(F.col("lowest") != F.col("highest")).drop(
        "highest"
    )
    return join_skewed(df, broadcast_if_small(shared_keys), join_key).select(
        "client_id", "lowest"
    )
