"""End-to-end event pipeline: silver table, gold index, forecast and alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from newsgauge.operators.alerts import observed_alerts, predicted_alerts
from newsgauge.plans.events.forecast import publish_forecast
from newsgauge.plans.events.index import build_gold_index, read_index_export
from newsgauge.plans.events.silver import build_event_silver
from newsgauge.settings import AS_OF, EVENTS_AFTER, HORIZON_DAYS
from newsgauge.sources.lake import input_path, read_table, replace_table
from newsgauge.sources.storage import new_work_folder
from newsgauge.stages import StageTracker

_COUNTS = {
    "silver": "silver_rows",
    "index": "index_rows",
    "prediction": "prediction_rows",
    "past": "past_alert_days",
    "future": "future_alert_days",
}


def raise_alerts(
    spark: SparkSession, predictions_path: str, alerts_path: str, as_of: date = AS_OF
) -> DataFrame:
    """Overwrite the alert table with the 'past' and 'future' alerts from a published forecast."""
    predictions = read_table(spark, predictions_path)
    past = observed_alerts(predictions, "series_date", as_of).withColumn(
        "kind", lit("past")
    )
    future = predicted_alerts(predictions, "series_date", as_of).withColumn(
        "kind", lit("future")
    )
    return replace_table(past.unionByName(future), alerts_path)


def run_event_branch(
    spark: SparkSession,
    events_path: str,
    watched_path: str,
    run_folder: str,
    after: date = EVENTS_AFTER,
    as_of: date = AS_OF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Run or resume the event pipeline in ``run_folder`` and return row counts per country.

    Each folder holds a single run, so use a new folder for new input.
    """
    silver, slim, index, predictions, report, alerts = (
        f"{run_folder}/{name}"
        for name in ("silver", "slim", "index", "predictions", "report", "alerts")
    )
    stages = StageTracker(spark, run_folder)
    stages.run(
        build_event_silver,
        {"silver_path": silver},
        events_path=events_path,
        watched_path=watched_path,
        after=after,
    )
    stages.run(
        build_gold_index, {"slim_path": slim, "export_path": index}, silver_path=silver
    )
    stages.run(
        publish_forecast,
        {"predictions_path": predictions, "report_path": report},
        export_path=index,
        horizon=horizon,
    )
    stages.run(
        raise_alerts, {"alerts_path": alerts}, predictions_path=predictions, as_of=as_of
    )

    output_rows = (
        read_table(spark, alerts)
        .select("country", "kind")
        .union(read_table(spark, silver).select("actiongeo_countrycode", lit("silver")))
        .union(read_index_export(spark, index).select("country", lit("index")))
        .union(read_table(spark, predictions).select("country", lit("prediction")))
    )
    count_exprs = [
        count_if(col("kind") == kind).alias(name) for kind, name in _COUNTS.items()
    ]
    return output_rows.groupBy("country").agg(*count_exprs)


def events_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event pipeline from raw events to alerts and return each stage's row count per country."""
    events_path = input_path(data_dir, "news_events")
    watched_path = input_path(data_dir, "watched_countries")
    return run_event_branch(
        spark, events_path, watched_path, new_work_folder(spark, "event-branch")
    )
