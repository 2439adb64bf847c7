"""Extract attributes and statistics from catalog text, and aggregate prices by them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from shelfprice.functions import attributes, measurements, text, wording
from shelfprice.functions import text_statistics as statistics
from shelfprice.functions.columns import finite_or_null, alias_columns
from shelfprice.functions.prices import is_valid_price
from shelfprice.operators import catalog_features, keywords
from shelfprice.operators.quantiles import compute_group_medians
from shelfprice.session import materialize
from shelfprice.sources.tables import CATALOG_KEY, read_catalogs, read_table


def catalog_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main job's features for both catalogs: cleaned text, statistics, pack and brand."""
    return catalog_features.build_basic_features(
        read_catalogs(spark, data_dir, spread=True), CATALOG_KEY
    )


def catalog_attribute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the voting ensemble's attributes for both catalogs, with defaults where missing."""
    catalogs = read_catalogs(spark, data_dir, spread=True)
    return catalog_features.build_attribute_features(
        catalogs, CATALOG_KEY, _read_keywords(spark, data_dir)
    )


def catalog_measure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stacked ensemble's numeric features for both catalogs, with a fixed schema."""
    catalogs = read_catalogs(spark, data_dir, spread=True)
    return catalog_features.build_measurement_features(catalogs, CATALOG_KEY)


def extract_title_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's text into a title and a description."""
    return _select_product_features(
        spark,
        data_dir,
        title=text.title(_content_column()),
        description=text.extract_description(_content_column()),
    )


def clean_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cleaned text variants used for training."""
    return _select_product_features(
        spark,
        data_dir,
        normalized=text.normalize(_content_column()),
        cleaned=text.clean(_content_column()),
        price_cleaned=text.clean_for_prices(_content_column()),
    )


def extract_pack_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the number of units per pack for each product."""
    return _select_product_features(
        spark, data_dir, pack_quantity=attributes.pack_quantity(_content_column())
    )


def extract_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's brand using the main job's rules."""
    return _select_product_features(
        spark, data_dir, brand=attributes.brand(_content_column())
    )


def extract_brand_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's brand using the voting ensemble's extended rules."""
    return _select_product_features(
        spark, data_dir, brand=attributes.extended_brand(_content_column())
    )


def extract_value_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the value and unit from the labelled lines of each product's text."""
    return _select_product_features(
        spark,
        data_dir,
        stated_value=attributes.extract_value(_content_column()),
        stated_unit=attributes.extract_unit(_content_column()),
    )


def extract_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's length, width, height and volume."""
    dimensions_df = _select_product_features(
        spark, data_dir, box=attributes.dimensions(_content_column())
    )
    return dimensions_df.select("sample_id", "box.*")


def extract_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's material."""
    return _select_product_features(
        spark, data_dir, material=attributes.material(_content_column())
    )


def extract_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's weight in kilograms."""
    return _select_product_features(
        spark, data_dir, weight_kg=attributes.weight_kg(_content_column())
    )


def extract_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 17 weight, volume, size and count measurements from each product's text."""
    measurements_df = _select_product_features(
        spark, data_dir, measured=measurements.measurements(_content_column())
    )
    return measurements_df.select("sample_id", "measured.*")


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total millilitres, grams and units, and the price per each (0 if not measured)."""
    price = col("price")

    def price_per(total_col: str) -> Column:
        return when(col(total_col) != 0, price / col(total_col)).when(
            price.isNotNull(), 0.0
        )

    measurements_df = _select_product_features(
        spark,
        data_dir,
        measured=measurements.measurements(_content_column()),
        price=finite_or_null(price),
    )
    totals = measurements.unit_totals(col("measured"))
    return measurements_df.withColumns(totals).select(
        "sample_id",
        *totals,
        price_per("total_volume").alias("price_per_volume"),
        price_per("total_weight").alias("price_per_weight"),
        price_per("pack_multiplier").alias("price_per_pack"),
    )


def premium_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the premium phrases in each product's text."""
    return _select_product_features(
        spark, data_dir, premium_score=wording.premium_score(_content_column())
    )


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag product types, luxury and budget keywords and brand mentions in each product's text."""
    flags_df = _select_product_features(
        spark, data_dir, flags=wording.keyword_flags(_content_column())
    )
    return flags_df.select("sample_id", "flags.*")


def section_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size statistics for each product's text and its labelled sections."""
    return _select_product_features(
        spark, data_dir, **statistics.section_statistics(_content_column())
    )


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, sentence and character class statistics for each product's raw text."""
    return _select_product_features(
        spark, data_dir, **statistics.character_statistics(_content_column())
    )


def number_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbers in each text, with their count, min, max, mean and standard deviation."""
    return (
        _select_product_features(
            spark, data_dir, numbers=statistics.numbers(_content_column())
        )
        .withColumn("summary", statistics.number_summary(col("numbers")))
        .select("sample_id", "numbers", "summary.*")
    )


def assign_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product the category with the most keyword matches in its text."""
    products = _read_products(spark, data_dir)
    return keywords.with_category(
        products, ["sample_id"], _read_keywords(spark, data_dir)
    )


def keyword_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of matching products and their mean price for each category keyword."""
    category_keywords = _read_keywords(spark, data_dir)
    key_cols = ["category", "keyword"]
    products = _read_products(spark, data_dir).withColumn(
        "price", _valid_price_or_null()
    )
    keyword_stats = (
        keywords.find_keyword_matches(
            products, ["sample_id"], category_keywords, carry=["price"]
        )
        .groupBy(*key_cols)
        .agg(*_price_aggregates())
    )
    all_keywords = category_keywords.select(*key_cols)
    return all_keywords.join(keyword_stats, key_cols, "left").fillna(
        0, ["n_products", "n_priced"]
    )


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, median price and median unit price for each extracted brand."""
    products = materialize(
        _read_products(spark, data_dir).select(
            attributes.brand(_content_column()).alias("brand"),
            _valid_price_or_null().alias("price"),
            (
                _valid_price_or_null() / attributes.pack_quantity(_content_column())
            ).alias("unit_price"),
        )
    )
    medians = compute_group_medians(products, "brand", ["price", "unit_price"]).toDF(
        "brand", "median_price", "median_unit_price"
    )
    return (
        products.groupBy("brand")
        .agg(*_price_aggregates())
        .join(medians, "brand", "left")
    )


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_train", spread=True)


def _read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.get_category_keywords(read_table(spark, data_dir, "word_lists"))


def _select_product_features(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return _read_products(spark, data_dir).select("sample_id", *alias_columns(columns))


def _content_column() -> Column:
    return col("catalog_content")


def _valid_price_or_null() -> Column:
    return when(is_valid_price(col("price")), col("price"))


def _price_aggregates() -> list[Column]:
    return alias_columns(
        {
            "n_products": count("*"),
            "n_priced": count("price"),
            "mean_price": avg("price"),
        }
    )
