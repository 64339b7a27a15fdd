"""Resolve the product names in reviews to catalogue entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.text import SPACE
from earshot.operators.joins import join_lookup
from earshot.sources.scratch import written


def resolve_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Match each review to a catalogue product, reporting the match type and any category mismatch.

    ``match_kind`` is 'exact', 'spelling' (only case and whitespace differ), 'extended' (a catalogue name followed by
    more words) or 'unmatched'. The longest catalogue name is preferred, with ties broken lexicographically. Each
    distinct name is resolved once with an equi-join on its word prefixes, which avoids pairwise comparisons.
    """
    reviews = written(reviews.select("id", "product_name", "product_category"))
    product_struct = F.expr(
        "struct(product_name AS catalogue_name, brand, product_category AS catalogue_category)"
    )
    catalogue_df = products.select("product_name", product_struct.alias("exact"))
    normalized_df = written(
        catalogue_df.groupBy(_normalized_product_name()).agg(
            F.min("exact").alias("similar")
        )
    )
    max_words = normalized_df.selectExpr(
        "coalesce(max(size(split(plain, ' '))), 1)"
    ).first()[0]

    names_df = written(
        reviews.select("product_name")
        .distinct()
        .join(catalogue_df, "product_name", "left")
    )
    prefixes_df = (
        names_df.filter("exact IS NULL")
        .select("product_name", _normalized_product_name().alias("whole"))
        .withColumn(
            "words",
            F.expr(
                f"explode(sequence(1, least(size(split(whole, ' ')), {max_words})))"
            ),
        )
        .withColumn("plain", F.expr("substring_index(whole, ' ', words)"))
    )
    prefix_matches_df = (
        join_lookup(prefixes_df, normalized_df, ["plain"], ["product_name"], "inner")
        .groupBy("product_name")
        .agg(
            F.max_by("similar", "words").alias("product"),
            F.expr("bool_or(plain = whole) AS same"),
        )
        .selectExpr(
            "product_name", "product", "if(same, 'spelling', 'extended') AS match_kind"
        )
    )
    matches_df = written(
        prefix_matches_df.union(
            names_df.filter("exact IS NOT NULL").selectExpr(
                "product_name", "exact", "'exact'"
            )
        )
    )
    return join_lookup(
        reviews, matches_df, ["product_name"], spread_by=["id"]
    ).selectExpr(
        "id",
        "product_name",
        "coalesce(match_kind, 'unmatched') AS match_kind",
        "product.*",
        "product_category != product.catalogue_category AS category_differs",
    )


def _normalized_product_name() -> Column:
    return F.trim(F.regexp_replace(F.lower("product_name"), f"{SPACE}+", " ")).alias(
        "plain"
    )
