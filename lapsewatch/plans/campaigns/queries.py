"""Campaign queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.plans.campaigns.draws import (
    AUDIENCE_SCHEMA,
    compare_arms,
    sample_per_segment,
    write_audiences,
)
from lapsewatch.plans.campaigns.offers import (
    get_top_products_by_segment,
    get_lapsed_vips,
)
from lapsewatch.plans.cleaning.lines import get_dated_purchases
from lapsewatch.schemas import to_ddl
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.feed import deduplicate_feed
from lapsewatch.sources.folders import glob_paths
from lapsewatch.sources.tables import read_table, read_stored_segments, table_path


def campaign_control_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each campaign's audience into a target group and a random 10% holdout for measuring uplift."""
    audiences = write_audiences(
        read_stored_segments(spark, data_dir),
        OutputFolder.for_one_run(spark, "campaigns"),
    )
    return audiences.drop("sent_at")


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each campaign's uplift over its control group, using feed purchases since the send time.

    Audiences are read from the ``campaign_audiences`` table. If it is missing, the split is generated from the
    stored scores with the feed's start as the send time. This acts as an A/A test, showing uplift due to chance.
    """
    feed = read_table(spark, data_dir, "invoice_feed")
    if glob_paths(spark, str(data_dir), "campaign_audiences.parquet"):
        audiences = spark.read.schema(to_ddl(AUDIENCE_SCHEMA)).parquet(
            table_path(data_dir, "campaign_audiences")
        )
    else:
        output = OutputFolder.for_one_run(spark, "campaigns")
        feed_start = feed.agg(F.min("posted_at")).first()[0]
        audiences = write_audiences(
            read_stored_segments(spark, data_dir), output, sent_at=feed_start
        )
    return compare_arms(
        audiences,
        deduplicate_feed(
            get_dated_purchases(feed), "customer_id", "invoice_date", "total_price"
        ),
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample for plotting, stratified so that small segments stay visible."""
    return sample_per_segment(read_stored_segments(spark, data_dir))


def vip_win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapsed VIP customers. The view never assigns them the win-back action because a broader rule matches first."""
    return get_lapsed_vips(read_table(spark, data_dir, "invoice_lines"))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue to feature in each segment's campaign."""
    return get_top_products_by_segment(read_table(spark, data_dir, "invoice_lines"))
