"""Training price profiling, outlier removal, regression targets and validation splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    get,
    lit,
    log,
    log1p,
    percentile_approx,
    posexplode,
    sqrt,
    when,
)

from shelfprice.functions.columns import constant_array, finite_or_null
from shelfprice.functions.prices import HISTOGRAM_BANDS, is_valid_price
from shelfprice.operators import folds, summaries, targets
from shelfprice.sources.tables import read_table

DECILES = 10

# Quantile levels, in permille, needed for binning, outlier bounds and target capping.
CUT_POINTS = (10, 100, 200, 250, 300, 400, 500, 600, 700, 750, 800, 900, 990, 999)

# Keeps the rank error of an approximate quantile well below 0.01% of the row count.
SKETCH_ACCURACY = 25_000


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price moments and quartiles on four scales, to help choose a target transform."""
    price = col("price")
    valid_price = when(is_valid_price(price), price)
    scales = {
        "raw": finite_or_null(price),
        "log_plus_one": log1p(valid_price),
        "root": sqrt(valid_price),
        "log": log(valid_price),
    }
    return summaries.compute_summary_statistics(
        _read_prices(spark, data_dir), scales, "price_scale"
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quantiles at ``CUT_POINTS`` in a single pass, using a mergeable sketch."""
    price = finite_or_null(col("price"))
    probabilities = [permille / 1000 for permille in CUT_POINTS]
    quantiles_df = _read_prices(spark, data_dir).agg(
        count(price).alias("n"),
        percentile_approx(price, probabilities, SKETCH_ACCURACY).alias("prices"),
    )
    cut_points = posexplode(constant_array(CUT_POINTS, "int")).alias(
        "place", "permille"
    )
    return quantiles_df.select("*", cut_points).select(
        "permille", "n", get("prices", "place").alias("price")
    )


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of products in each of six price bands."""
    return summaries.compute_band_histogram(
        _read_prices(spark, data_dir), HISTOGRAM_BANDS
    )


def remove_outliers_iqr(
    spark: SparkSession, data_dir: str, multiplier: float = 1.5
) -> DataFrame:
    """Drop products priced more than ``multiplier`` interquartile ranges outside the quartiles."""
    prices = _read_prices(spark, data_dir)
    return _filter_within_bounds(prices, targets.iqr_bounds(prices, multiplier))


def remove_outliers_percentile(
    spark: SparkSession, data_dir: str, lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Drop products priced outside a percentile range, by default the 1st to the 99th."""
    prices = _read_prices(spark, data_dir)
    return _filter_within_bounds(
        prices, targets.percentile_bounds(prices, lower, upper)
    )


def transform_price_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regression targets: sqrt price, log price, and log price capped at p99.9."""
    prices = targets.filter_valid_prices(_read_prices(spark, data_dir))
    log_price = log1p("price")
    capped_log_price = targets.cap_at_quantile(prices, log_price)
    return prices.select(
        "sample_id",
        sqrt("price").alias("root_price"),
        log_price.alias("log_price"),
        capped_log_price.alias("capped_log_price"),
        expm1(capped_log_price).alias("capped_price"),
    )


def price_quantile_bins(
    spark: SparkSession, data_dir: str, bins: int = DECILES
) -> DataFrame:
    """Assign each valid price to a quantile bin (deciles by default), keeping ties in one bin."""
    prices = targets.filter_valid_prices(_read_prices(spark, data_dir))
    edges = folds.compute_quantile_edges(prices, col("price"), bins)
    bin_index = col("price_bin")
    return prices.withColumn("price_bin", folds.assign_bin(col("price"), edges)).select(
        "sample_id",
        bin_index,
        get(constant_array(edges), bin_index).alias("bin_low"),
        get(constant_array(edges[1:] or edges), bin_index).alias("bin_high"),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five reproducible cross-validation folds, stratified by price decile."""
    return folds.with_folds(
        _read_price_deciles(spark, data_dir), "sample_id", stratum="price_bin"
    )


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unstratified, shuffled folds of equal size: five, or fewer for a small catalog."""
    ids = targets.filter_valid_prices(_read_prices(spark, data_dir)).select("sample_id")
    n_folds = folds.choose_num_folds(ids.count())
    return folds.with_folds(
        ids.withColumn("n_folds", lit(n_folds)), "sample_id", n_folds
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible 20% validation holdout, stratified by price decile."""
    return folds.with_holdout(
        _read_price_deciles(spark, data_dir), "sample_id", stratum="price_bin"
    )


def shuffled_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible, unstratified 20% holdout of the products with a valid price."""
    ids = targets.filter_valid_prices(_read_prices(spark, data_dir)).select("sample_id")
    return folds.with_holdout(ids, "sample_id")


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_train").select("sample_id", "price")


def _read_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.with_price_bins(
        targets.filter_valid_prices(_read_prices(spark, data_dir)), DECILES
    ).drop("price")


def _filter_within_bounds(prices: DataFrame, bounds: targets.PriceBounds) -> DataFrame:
    lower, upper = (lit(bound).cast("double") for bound in bounds)
    filtered_df = targets.remove_outliers(prices, bounds)
    return filtered_df.withColumns({"lower_bound": lower, "upper_bound": upper})
