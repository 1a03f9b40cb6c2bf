"""Jobs that draw reproducible samples and validate them against the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from wattscreen.operators import sampling
from wattscreen.operators.sampling import FIVE_PERCENT, ONE_PERCENT, in_sample
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import materialise
from wattscreen.schema import FEATURE_KEY, SCORING_YEAR
from wattscreen.sources.warehouse import Warehouse

ROWS_PER_DECILE = 1000
_SAMPLE_VALUE_COLUMNS = ("target_total_kwh", "baseline_prediction_kwh")


def postcode_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all feature rows for 5% and 1% samples of postcodes, for quick model experiments."""
    warehouse = Warehouse(spark, output_dir)
    features = Views(spark, data_dir).features()
    sample = warehouse.table("features_five_percent").publish(
        features.filter(in_sample(FIVE_PERCENT))
    )
    warehouse.table("features_one_percent").publish(
        sample.filter(in_sample(ONE_PERCENT))
    )
    return sample.select(
        *FEATURE_KEY,
        "rgncd",
        "ladcd",
        "imd_decile",
        *_SAMPLE_VALUE_COLUMNS,
        in_sample(ONE_PERCENT).alias("in_one_percent")
    )


def capped_plot_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two panel samples for plotting, with row counts capped regardless of panel size."""
    return sampling.plot_samples(Views(spark, data_dir).panel)


def balanced_decile_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a stratified sample of 1,000 postcodes per decile for the latest year, and report deciles with fewer."""
    warehouse = Warehouse(spark, output_dir)
    features = Views(spark, data_dir).features([SCORING_YEAR])
    eligible = materialise(
        features.filter("imd_decile IS NOT NULL").select(
            "postcode", "imd_decile", *_SAMPLE_VALUE_COLUMNS
        )
    )
    sample = sampling.balanced_sample(eligible, "imd_decile", ROWS_PER_DECILE)
    published = warehouse.table("balanced_sample").publish(
        sample.select(
            "postcode",
            "imd_decile",
            "draw",
            *_SAMPLE_VALUE_COLUMNS,
            "available_rows",
            "is_short"
        )
    )
    warehouse.report("short_deciles").publish(
        published.filter("is_short AND draw = 1").select("imd_decile", "available_rows")
    )
    return published


def sample_year_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the 5% sample's coverage and target bias for each year."""
    targets = materialise(
        Views(spark, data_dir).features().select(*FEATURE_KEY, "target_total_kwh")
    )
    return sampling.target_bias(targets, in_sample(FIVE_PERCENT))


def sample_decile_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deprivation decile distributions of the 5% sample and the full feature table."""
    return sampling.category_mix(
        Views(spark, data_dir).features(), in_sample(FIVE_PERCENT), "imd_decile"
    )
