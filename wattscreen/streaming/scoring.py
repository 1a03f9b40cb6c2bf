"""Streaming scoring of one year's consumption rows against stored history and frozen rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from wattscreen.operators.cleaning import clean_consumption
from wattscreen.operators.features import next_year_baselines
from wattscreen.operators.joins import salted_join
from wattscreen.operators.risk import (
    FROZEN_RULES,
    SCORE_RESULT_COLUMNS,
    ScoringRules,
    score_forecasts,
)
from wattscreen.runtime.scratch import materialised
from wattscreen.runtime.session import get_shuffle_partitions
from wattscreen.schema import SCORING_YEAR
from wattscreen.sources.change_log import ChangeLog
from wattscreen.sources.raw import ELECTRICITY
from wattscreen.sources.warehouse import StoredTable, Warehouse
from wattscreen.streaming.landing import Landing

SCORING_HISTORY = "scoring_history"
STREAMED_SCORES = "streamed_scores"


def publish_history(
    warehouse: Warehouse, postcode_years: DataFrame, year: int = SCORING_YEAR
) -> None:
    """Publish the baselines the stream needs before it can score ``year``, hash-bucketed by postcode."""
    num_buckets = get_shuffle_partitions(warehouse.spark)
    df = (
        next_year_baselines(postcode_years, year)
        .withColumn("bucket", _bucket_id(num_buckets))
        .repartition("bucket")
    )
    warehouse.table(SCORING_HISTORY).publish(
        df, "bucket", notes={"year": year, "buckets": num_buckets}
    )


def join_history(batch_df: DataFrame, history: StoredTable) -> DataFrame:
    """Join a materialised batch to its history on postcode, reading only the matching buckets."""
    manifest = history.required_manifest()
    bucket_ids = [
        bucket
        for (bucket,) in batch_df.select(_bucket_id(manifest.notes["buckets"]))
        .distinct()
        .collect()
    ]
    history_df = history.read_version(manifest).filter(col("bucket").isin(bucket_ids))
    return salted_join(batch_df, history_df.drop("bucket"), ["postcode"])


def start_scoring(
    warehouse: Warehouse, landing: Landing, rules: ScoringRules = FROZEN_RULES
) -> StreamingQuery:
    """Append a score for each incoming row in the history's target year with a positive total and matching history."""
    history = warehouse.table(SCORING_HISTORY)
    score_log = ChangeLog(warehouse.table(STREAMED_SCORES))
    year = history.required_manifest().notes["year"]
    stream_df = clean_consumption(landing.read(warehouse, ELECTRICITY)).filter(
        f"year = {year} AND total_kwh > 0"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialised(
            batch_df.selectExpr("postcode", "total_kwh AS actual_kwh")
        ) as actuals_df:
            scored_df = score_forecasts(join_history(actuals_df, history), rules)
            score_log.append(
                scored_df.select("postcode", *SCORE_RESULT_COLUMNS), batch_id
            )

    return landing.start(
        warehouse, STREAMED_SCORES, stream_df.writeStream.foreachBatch(score_batch)
    )


def read_streamed_scores(warehouse: Warehouse) -> DataFrame:
    """Read the scores written so far by ``start_scoring``."""
    return ChangeLog(warehouse.table(STREAMED_SCORES)).read()


def _bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64("postcode"), lit(num_buckets)).cast("int")
