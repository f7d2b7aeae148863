"""Product jobs: staging, intermediate staging results and document generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartferry.operators import attributes, documents, products
from cartferry.operators.keyed import with_child_counts
from cartferry.plans import staging
from cartferry.plans.migration import Migration
from cartferry.settings import DEFAULT_SETTINGS, Settings
from cartferry.sources.extracts import Shop


def prime_products(
    spark: SparkSession,
    source_dir: str,
    workspace: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage products with their variants, images and metafields; return them with child counts."""
    staged = Migration(Shop(spark, source_dir), workspace, settings).stage("product")
    child_dfs = {
        "variant_count": staged["variants"],
        "image_count": staged["images"],
        "metafield_count": staged["metafields"],
    }
    products_with_counts = with_child_counts(staged["products"], "handle", **child_dfs)
    return products_with_counts.select(*staged["products"].columns, *child_dfs)


def product_documents(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the JSON document that a delivery would send for each product that can be staged."""
    tables = staging.build_product_tables(Shop(spark, source_dir), settings)
    return documents.product_documents(tables).selectExpr(
        "handle",
        "get(variants, 0).price AS price",
        "get(images, 0).src AS first_image_src",
        "bigint(size(images)) AS image_count",
        "array_join(metafields.key, ',') AS metafield_keys",
        "body",
    )


def pivot_product_attributes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot attributes into one typed row per product, listing any missing required attributes.

    Products with no attributes are omitted.
    """
    names = ("handle", "title", "status", "visibility", "tax_class", "price", "weight")
    df = attributes.filter_store_values(
        Shop(spark, source_dir).attributes, attributes.PRODUCT, settings
    )
    return attributes.pivot_attributes(
        df, names, settings, products.REQUIRED_ATTRIBUTES
    ).selectExpr(
        "entity_id AS product_id",
        *names,
        "array_join(CAST(missing AS array<string>), ',') AS missing_required",
    )


def product_variants(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one variant per priced product, with its price, weight, SKU and tax flag."""
    shop = Shop(spark, source_dir)
    return products.product_variants(shop.catalog, shop.attributes, settings)


def product_images(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's enabled gallery images, with their position and full URL."""
    return products.product_images(Shop(spark, source_dir).catalog, settings)


def product_metafields(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's additional text attributes as namespaced metafields."""
    shop = Shop(spark, source_dir)
    return products.product_metafields(shop.catalog, shop.attributes, settings).drop(
        "attribute_id"
    )
