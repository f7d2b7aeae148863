"""Convert the entity-attribute-value catalog to products, variants, images and metafields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.functions.lookups import translate
from cartferry.functions.numbers import to_flag, to_money
from cartferry.functions.text import fold, null_to_empty
from cartferry.operators.attributes import PRODUCT, read_attributes, filter_store_values
from cartferry.operators.keyed import with_key_problem
from cartferry.operators.skew import salted_join
from cartferry.settings import Settings

REQUIRED_ATTRIBUTES = ("handle", "title", "body_html", "status", "visibility")
OPTIONAL_ATTRIBUTES = ("search_title", "search_description", "tags")

# Source codes for status, visibility and tax class.
ENABLED = 1
VISIBLE_EVERYWHERE = 4
TAXABLE_GOODS = 2


def product_candidates(
    catalog: DataFrame, attributes: DataFrame, settings: Settings
) -> DataFrame:
    """Map products that have all required attributes to the target schema.

    Rows with a missing or duplicate handle are flagged in ``problem`` and cannot be staged.
    """
    names = REQUIRED_ATTRIBUTES + OPTIONAL_ATTRIBUTES
    product_attributes = read_attributes(
        attributes, PRODUCT, names, settings, REQUIRED_ATTRIBUTES
    )
    is_published = (F.col("status") == ENABLED) & (
        F.col("visibility") == VISIBLE_EVERYWHERE
    )
    product_type = translate(
        F.col("attribute_set_id"), settings.product_types, F.lit("Other")
    )
    candidates = catalog.join(product_attributes, "entity_id").select(
        F.col("entity_id").alias("source_id"),
        "handle",
        F.trim("title").alias("title"),
        "body_html",
        null_to_empty("search_title").alias("metafields_global_title_tag"),
        null_to_empty("search_description").alias("metafields_global_description_tag"),
        F.lit(settings.vendor).alias("vendor"),
        product_type.alias("product_type"),
        to_flag(is_published).alias("published"),
        F.col("created_at").alias("published_at"),
        F.lit("web").alias("published_scope"),
        F.lit(0).alias("tax_exempt"),
        F.trim("tags").alias("tags"),
    )
    return with_key_problem(candidates, fold("handle"), "source_id")


def product_variants(
    catalog: DataFrame, attributes: DataFrame, settings: Settings
) -> DataFrame:
    """Build a single variant for each product that has a price row."""
    names = ("price", "weight", "tax_class")
    variant_attributes = read_attributes(
        attributes, PRODUCT, names, settings, required=["price"]
    )
    return catalog.join(variant_attributes, "entity_id").select(
        F.col("entity_id").alias("product_id"),
        F.trim("sku").alias("sku"),
        to_money("price").alias("price"),
        F.col("weight").try_cast("decimal(6,3)").alias("weight"),
        F.lit("lb").alias("weight_unit"),
        to_flag(F.col("tax_class") == TAXABLE_GOODS).alias("taxable"),
        F.lit(1).alias("requires_shipping"),
        F.lit("manual").alias("fulfillment_service"),
        F.lit(settings.inventory_management).alias("inventory_management"),
    )


def product_images(catalog: DataFrame, settings: Settings) -> DataFrame:
    """Return each product's enabled images, deduplicated within the row to avoid a shuffle."""
    enabled_images = F.filter(
        "gallery",
        lambda image: (image.store_id == settings.store_id) & (image.disabled == 0),
    )
    images_with_urls = F.transform(
        enabled_images,
        lambda image: F.struct(
            image.image_position.alias("position"),
            F.concat(F.lit(settings.image_base_url), image.file_path).alias("src"),
        ),
    )
    return catalog.select(
        F.col("entity_id").alias("product_id"),
        F.inline(F.array_distinct(images_with_urls)),
    )


def product_metafields(
    catalog: DataFrame, attributes: DataFrame, settings: Settings
) -> DataFrame:
    """Return distinct, non-blank product metafields, replacing double quotes with single quotes."""
    keys = {field.attribute_id: field.key for field in settings.product_metafields}
    namespaces = {
        field.attribute_id: field.namespace for field in settings.product_metafields
    }
    attribute_id = F.col("attribute_id")
    text_values = (
        filter_store_values(attributes, PRODUCT, settings)
        .filter(attribute_id.isin(*keys) & F.col("value_table").isin("varchar", "text"))
        .filter(F.trim("text_value") != "")
        .select(
            "entity_id",
            "attribute_id",
            "value_table",
            F.replace("text_value", F.lit('"'), F.lit("'")).alias("value"),
        )
    )
    matched = salted_join(
        text_values.distinct(),
        catalog.select("entity_id"),
        "entity_id",
        keys_like=text_values,
    )
    return matched.select(
        F.col("entity_id").alias("product_id"),
        "attribute_id",
        "value_table",
        translate(attribute_id, keys).alias("key"),
        translate(attribute_id, namespaces).alias("namespace"),
        "value",
        F.lit("string").alias("value_type"),
    )


def current_labels(
    catalog: DataFrame, attributes: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(product_id, in_catalog, current_sku, current_title)`` for each product.

    Uses a full outer join because a deleted product may still have an orphaned title attribute.
    """
    skus = catalog.select("entity_id", "sku", F.lit(True).alias("in_catalog"))
    titles = read_attributes(attributes, PRODUCT, ["title"], settings)
    return skus.join(titles, "entity_id", "full").withColumnsRenamed(
        {"entity_id": "product_id", "sku": "current_sku", "title": "current_title"}
    )
