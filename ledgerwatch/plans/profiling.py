"""Jobs that profile the ledger. Each returns the source data for a chart."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import amounts, correlation, merchants, profiling
from ledgerwatch.operators.condensing import pre_aggregate
from ledgerwatch.session import map_concurrently
from ledgerwatch.sources.storage import checkpoint, output_folder, write_tables
from ledgerwatch.sources.tables import MERCHANT_RATINGS, read_ledger, read_table

log = logging.getLogger(__name__)


def write_profile(ledger: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Profile a transaction table and write one table per chart, overwriting any previous report.

    The ledger is pre-aggregated once by segment and once by amount. All outputs except the table shape and the
    correlation matrix are derived from those aggregates.
    """
    log.info("Profiling the columns %s", ", ".join(ledger.columns))
    spark = ledger.sparkSession
    n_columns = len(ledger.columns)
    by_segment, by_amount = map_concurrently(
        spark,
        lambda group_cols: checkpoint(pre_aggregate(ledger, "is_fraud", *group_cols)),
        [("hour_of_day", "merchant_type", "is_foreign"), ("amount",)],
    )
    report_builders = {
        "figures": lambda: profiling.profile_metrics(
            by_segment, amounts.summarize_amounts(by_amount), n_columns
        ),
        "table_shape": lambda: profiling.table_shape(ledger),
        "class_counts": lambda: profiling.class_counts(by_segment),
        "amount_histogram": lambda: amounts.compute_histogram(by_amount),
        "fraud_rate_by_hour": lambda: profiling.fraud_rate_by_hour(by_segment),
        "fraud_rate_by_merchant": lambda: profiling.fraud_rate_by_merchant(by_segment),
        "amount_box_stats": lambda: amounts.compute_box_plot_stats(by_amount),
        "foreign_crosstab": lambda: profiling.foreign_crosstab(by_segment),
        "correlation_matrix": lambda: correlation.correlation_matrix(ledger),
    }
    return write_tables(spark, report_builders, folder)


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger's full profile and return its summary metrics."""
    return write_profile(
        read_ledger(spark, data_dir), output_folder(spark, output_dir, "profile")
    )["figures"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's row count, column count and column names."""
    return profiling.table_shape(read_ledger(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate and fraud rows, to show how unbalanced the classes are."""
    return profiling.class_counts(read_ledger(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud vs. legitimate spending, night vs. day and foreign vs. all transactions in one scan."""
    return profiling.key_findings(read_ledger(spark, data_dir))


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each class's amounts with exact quartiles."""
    return amounts.summarize_amounts(read_ledger(spark, data_dir))


def approx_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each class's amounts in a single pass, with approximate quartiles."""
    return amounts.approx_amount_summary(read_ledger(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of amounts for each class."""
    return amounts.compute_histogram(read_ledger(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics for amounts below 5,000."""
    return amounts.compute_box_plot_stats(read_ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions that the box plots show as outliers."""
    return amounts.find_outliers(read_ledger(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by hour of day."""
    return profiling.fraud_rate_by_hour(read_ledger(spark, data_dir))


def fraud_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by merchant type."""
    return profiling.fraud_rate_by_merchant(read_ledger(spark, data_dir))


def foreign_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the foreign transaction flag against the fraud label."""
    return profiling.foreign_crosstab(read_ledger(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the ledger's numeric columns, including the label."""
    return correlation.correlation_matrix(read_ledger(spark, data_dir))


def monthly_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts, the review backlog and mean amounts by month."""
    return profiling.monthly_class_balance(read_ledger(spark, data_dir))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify high-risk segments by merchant type, night flag and foreign flag."""
    return profiling.risk_segments(read_ledger(spark, data_dir))


def approx_defrauded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and defrauded customers per month and merchant type."""
    return profiling.approx_defrauded_customers(read_ledger(spark, data_dir))


def merchant_rating_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk team's merchant ratings with observed fraud rates."""
    return merchants.compare_ratings_to_fraud_rates(
        read_ledger(spark, data_dir), read_table(spark, data_dir, MERCHANT_RATINGS)
    )
