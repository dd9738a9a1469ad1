"""Multi-stage pipelines that turn the ledger into scored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.models.bundles import load_bundle
from ledgerwatch.models.fitting import DEFAULT_SETTINGS, ModelSettings
from ledgerwatch.models.selection import select_best_model, train_and_select
from ledgerwatch.plans.profiling import write_profile
from ledgerwatch.plans.scoring import write_scored
from ledgerwatch.sources.csv_dataset import read_dataset, write_dataset
from ledgerwatch.sources.storage import output_folder, write_table
from ledgerwatch.sources.tables import read_ledger
from ledgerwatch.sources.topics import DEFAULT_TOPIC, FolderTopic, publish
from ledgerwatch.streaming.runner import StreamJob
from ledgerwatch.streaming.scoring import (
    make_message_scorer,
    scored_table,
    start_scorer,
)


def run_all_stages(
    transactions: DataFrame, folder: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run export, profiling, training and scoring on a transaction table, stopping at the first failed stage."""
    write_dataset(transactions, f"{folder}/dataset")
    return run_on_dataset(transactions.sparkSession, folder, settings)


def run_on_dataset(
    spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run profiling, training and scoring on ``<folder>/dataset``, and write a one-row ``summary`` table."""
    # Convert to Parquet so the CSV is parsed only once; later stages run several scans of a few columns each.
    dataset = write_table(
        read_dataset(spark, f"{folder}/dataset"), f"{folder}/typed_dataset"
    )
    profile = write_profile(dataset, f"{folder}/profile")
    training = train_and_select(dataset, f"{folder}/training", settings)
    bundle = load_bundle(spark, training.winner_path)
    scored_df = write_scored(dataset, bundle, f"{folder}/scored")

    best_row = training.comparison.filter("is_best = 1").first()
    metrics = {
        (row.segment, row.metric): row.figure for row in profile["figures"].collect()
    }
    summary_df = scored_df.agg(
        F.lit(metrics["all", "rows"]).cast("bigint").alias("n_rows"),
        F.lit(metrics["legit", "rows"] + metrics["fraud", "rows"])
        .cast("bigint")
        .alias("n_labelled"),
        F.lit(metrics["all", "fraud_rate"]).alias("fraud_rate"),
        F.lit(len(bundle.features)).alias("n_features"),
        F.lit(best_row.n_train).cast("bigint").alias("n_train"),
        F.lit(best_row.n_test).cast("bigint").alias("n_test"),
        F.lit(best_row.model).alias("best_model"),
        F.lit(best_row.auc).alias("best_auc"),
        F.count("*").alias("n_scored"),
        F.expr("count_if(is_fraud = 1) AS n_flagged"),
    )
    return write_table(summary_df, f"{folder}/summary")


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run every batch stage on the ledger and return a one-row summary."""
    return run_all_stages(
        read_ledger(spark, data_dir), output_folder(spark, output_dir, "run"), settings
    )


def live_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a model, publish the ledger, and score the published stream with the saved model.

    If the topic in ``output_dir`` already has messages, a rerun delivers the remaining ones and resumes the scorer.
    """
    folder = output_folder(spark, output_dir, "live-run")
    topic = FolderTopic(f"{folder}/{DEFAULT_TOPIC}")
    if topic.resume(spark).n_sends == 0:
        ledger = read_ledger(spark, data_dir)
        select_best_model(ledger, f"{folder}/training", settings)
        publish(ledger, topic)
    job = StreamJob(f"{folder}/scorer")
    scorer = make_message_scorer(load_bundle(spark, f"{folder}/training/bundle"))
    start_scorer(topic.subscribe(spark), scorer, job).awaitTermination()
    scored_df = scored_table(spark, job).read()
    return scored_df.select(
        "transaction_id",
        "customer_id",
        "amount",
        "merchant",
        "model_name",
        "fraud_prob",
        "is_fraud",
        "alert",
    )
