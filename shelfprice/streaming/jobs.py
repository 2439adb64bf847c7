"""Structured Streaming job definitions.

Each job processes the available data, returns its current result, and resumes from the checkpoint
in ``output_dir`` when rerun; with an ``interval`` it keeps running instead. Late data is always
accepted, so there are no watermarks: jobs that deduplicate messages keep every message id in state.
For a long-running feed, use the RocksDB state store, as ``build_session`` does.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from shelfprice.functions import attributes, metrics, text
from shelfprice.functions.columns import finite_or_null
from shelfprice.functions.prices import HISTOGRAM_BANDS, is_valid_price, price_band
from shelfprice.operators.changes import is_valid_change, get_latest_changes
from shelfprice.operators.joins import skew_aware_join
from shelfprice.plans.scoring import saved_or_text_model
from shelfprice.sources.location import resolve_job_folder
from shelfprice.sources.tables import read_table
from shelfprice.streaming.latest_table import MergeOnReadTable
from shelfprice.streaming.running import (
    publish_streaming_aggregate,
    read_backlog,
    read_stream,
    run_stream,
)

UNPRICED_BAND = "unpriced"


def score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score catalog updates with a saved text model, appending one row each to ``predictions``.

    Without ``model_dir``, the first run trains a model and saves it to ``<output_dir>/model``.
    """
    folder = resolve_job_folder(spark, output_dir)
    model = saved_or_text_model(spark, data_dir, model_dir, folder / "model")
    if model.embedding_width is not None:
        raise ValueError(
            "the feed has no vectors or pictures; use a model of the text alone"
        )
    # Deduplicate after scoring so that only the prices are shuffled, not the text.
    updates = read_stream(spark, data_dir, "catalog_updates")
    predictions = model.predict(updates, ["update_id", "sample_id"]).dropDuplicates(
        ["update_id"]
    )
    output_path = (folder / "predictions").path
    run_stream(
        predictions.writeStream.format("parquet").option("path", output_path),
        folder,
        interval,
    )
    return spark.read.schema(predictions.schema).parquet(output_path)


def stream_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each product's latest title, brand and pack quantity into a feature table."""
    folder = resolve_job_folder(spark, output_dir)
    updates = read_stream(spark, data_dir, "catalog_updates").filter(is_valid_change())
    updates = updates.select("sample_id", "update_id", "changed_at", "catalog_content")
    content = col("catalog_content")
    features = {
        "title": text.title(content),
        "brand": attributes.brand(content),
        "pack_quantity": attributes.pack_quantity(content),
    }
    table = MergeOnReadTable(folder, updates.withColumns(features).drop(content).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(get_latest_changes(batch_df).withColumns(features).drop(content))

    run_stream(updates.writeStream.foreachBatch(upsert_batch), folder, interval)
    return table.read().drop("changed_at")


def stream_running_smape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each run's SMAPE and MAE as its predictions arrive."""
    price = finite_or_null(col("price"))
    true_prices = read_table(spark, data_dir, "true_prices").select(
        "sample_id", price.alias("actual")
    )
    predictions = read_stream(spark, data_dir, "run_predictions")
    backlog = read_backlog(spark, data_dir, "run_predictions")
    joined = skew_aware_join(predictions, true_prices, "sample_id", backlog=backlog)
    actual = col("actual")
    run_metrics = joined.groupBy("run_name").agg(
        count("*").alias("n_rows"),
        metrics.pair_count(price, actual).alias("n_samples"),
        metrics.smape_masked(price, actual).alias("smape"),
        metrics.mae(price, actual).alias("mae"),
    )
    return publish_streaming_aggregate(
        run_metrics, resolve_job_folder(spark, output_dir), interval
    )


def stream_daily_price_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count catalog updates by day and price band; late updates count toward their event date."""
    price = col("price")
    daily_stats = (
        read_stream(spark, data_dir, "catalog_updates")
        .select("update_id", col("changed_at").cast("date").alias("change_date"), price)
        .dropna(subset="change_date")
        .dropDuplicates(["update_id"])
        .withColumn(
            "band", coalesce(price_band(price, HISTOGRAM_BANDS), lit(UNPRICED_BAND))
        )
        .groupBy("change_date", "band")
        .agg(
            count("*").alias("n_updates"),
            avg(when(is_valid_price(price), price)).alias("mean_price"),
        )
    )
    return publish_streaming_aggregate(
        daily_stats, resolve_job_folder(spark, output_dir), interval
    )
