"""Profile class balance and fraud rates by segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import to_flag, percent
from ledgerwatch.functions.signals import LAST_NIGHT_HOUR, is_night
from ledgerwatch.functions.temporal import truncate_to_month
from ledgerwatch.operators.condensing import row_weight, count_where
from ledgerwatch.operators.ledger import IS_LABELLED, filter_labelled
from ledgerwatch.operators.ordering import with_row_number
from ledgerwatch.sources.storage import checkpoint

HIGH_RISK_PERCENT = 5.0

# SQL predicates for the profiled ledger segments. Night and day use the stored hour_of_day column.
SEGMENTS = {
    "all": "true",
    "legit": "is_fraud = 0",
    "fraud": "is_fraud = 1",
    "night": f"hour_of_day <= {LAST_NIGHT_HOUR}",
    "day": f"hour_of_day > {LAST_NIGHT_HOUR}",
    "foreign": "is_foreign = 1",
}

# Maps profile metric names to amount summary columns.
_AMOUNT_METRICS = {
    "mean": "mean_amount",
    "std": "std_amount",
    "min": "min_amount",
    "q1": "q1",
    "median": "median",
    "q3": "q3",
    "max": "max_amount",
}

# A Theta sketch with 2^14 entries is exact up to that many customers, with about 0.8% relative error beyond that.
_SKETCH_SIZE_BITS = 14


def segment(ledger: DataFrame, name: str) -> DataFrame:
    """Filter the ledger to one of the ``SEGMENTS``. Rows with a null in the predicate's column are excluded."""
    return ledger.filter(SEGMENTS[name])


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and ordered column names."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(",".join(df.columns)).alias("column_names"),
    )


def class_counts(ledger: DataFrame) -> DataFrame:
    """Count rows per label, largest class first."""
    return (
        filter_labelled(ledger)
        .groupBy("is_fraud")
        .agg(count_where(ledger).alias("n"))
        .orderBy(F.desc("n"), "is_fraud")
    )


def fraud_rates(ledger: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the labelled row count, fraud count and fraud percentage for each group."""
    counts = (
        filter_labelled(ledger)
        .groupBy(*group_cols)
        .agg(count_where(ledger).alias("n_labelled"), _segment_count(ledger, "fraud"))
    )
    return counts.withColumn("fraud_rate", percent("n_fraud", "n_labelled"))


def fraud_rate_by_hour(ledger: DataFrame) -> DataFrame:
    """Compute the fraud rate per stored ``hour_of_day`` and flag night hours."""
    rates = fraud_rates(ledger.filter("hour_of_day IS NOT NULL"), "hour_of_day")
    return rates.withColumn("is_night", is_night(F.col("hour_of_day")))


def fraud_rate_by_merchant(
    ledger: DataFrame, high_risk_percent: float = HIGH_RISK_PERCENT
) -> DataFrame:
    """Rank merchant types by ascending fraud rate and flag those strictly above ``high_risk_percent``."""
    rates = fraud_rates(ledger.filter("merchant_type IS NOT NULL"), "merchant_type")
    flagged = rates.withColumn(
        "high_risk", to_flag(F.col("fraud_rate") > high_risk_percent)
    )
    ranked = with_row_number(
        flagged.orderBy("fraud_rate", "merchant_type"), "rate_rank"
    )
    return ranked.withColumn("rate_rank", F.col("rate_rank").cast("int"))


def risk_segments(ledger: DataFrame) -> DataFrame:
    """Compute the fraud rate and its ``lift`` over the overall rate by merchant type, night flag and foreign flag."""
    valid_df = ledger.filter(
        "merchant_type IS NOT NULL AND hour_of_day IS NOT NULL AND is_foreign IS NOT NULL"
    )
    night_flag = is_night(F.col("hour_of_day")).alias("is_night")
    rates = checkpoint(fraud_rates(valid_df, "merchant_type", night_flag, "is_foreign"))
    overall_rate = rates.select(percent(F.sum("n_fraud"), F.sum("n_labelled"))).scalar()
    return rates.withColumn("lift", F.try_divide("fraud_rate", overall_rate))


def foreign_crosstab(ledger: DataFrame) -> DataFrame:
    """Count legitimate and fraud rows for domestic and foreign transactions."""
    valid_df = filter_labelled(ledger).filter("is_foreign IS NOT NULL")
    return valid_df.groupBy("is_foreign").agg(
        _segment_count(valid_df, "legit"), _segment_count(valid_df, "fraud")
    )


def monthly_class_balance(ledger: DataFrame) -> DataFrame:
    """Compute class counts, the unlabelled count, the fraud rate and each class's mean amount per calendar month."""
    return ledger.groupBy(
        truncate_to_month(F.col("transaction_dt")).alias("month_start")
    ).agg(
        _segment_count(ledger, "legit"),
        _segment_count(ledger, "fraud"),
        (count_where(ledger) - count_where(ledger, IS_LABELLED)).alias("n_unlabelled"),
        _fraud_rate(ledger, "all").alias("fraud_rate"),
        _mean_amount(ledger, "legit"),
        _mean_amount(ledger, "fraud"),
    )


def approx_defrauded_customers(ledger: DataFrame) -> DataFrame:
    """Estimate distinct active and defrauded customers per month and merchant type using fixed-size Theta sketches."""

    def estimate_distinct(customer_id: Column) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(customer_id, _SKETCH_SIZE_BITS)
        )

    return (
        ledger.filter("merchant_type IS NOT NULL")
        .groupBy(
            truncate_to_month(F.col("transaction_dt")).alias("month_start"),
            "merchant_type",
        )
        .agg(
            count_where(ledger).alias("n_rows"),
            estimate_distinct(F.col("customer_id")).alias("customers"),
            estimate_distinct(
                F.when(F.col("is_fraud") == 1, F.col("customer_id"))
            ).alias("defrauded_customers"),
        )
    )


def key_findings(ledger: DataFrame) -> DataFrame:
    """Return one row with each class's mean amount and the overall, night, day and foreign fraud rates."""
    return ledger.agg(
        _mean_amount(ledger, "fraud"),
        _mean_amount(ledger, "legit"),
        _fraud_rate(ledger, "all").alias("fraud_rate"),
        *(
            _fraud_rate(ledger, name).alias(f"{name}_fraud_rate")
            for name in ("night", "day", "foreign")
        ),
    )


def profile_metrics(
    ledger: DataFrame, amount_summary: DataFrame, n_columns: int
) -> DataFrame:
    """Return the ledger's summary metrics as a fixed set of 24 rows of ``segment``, ``metric`` and ``figure``."""
    ledger_aggs = {
        ("all", "columns"): F.lit(n_columns),
        ("all", "rows"): count_where(ledger),
    }
    ledger_aggs |= {
        (name, "fraud_rate"): _fraud_rate(ledger, name)
        for name in ("all", "night", "day", "foreign")
    }
    summary_aggs = {}
    for name in ("legit", "fraud"):
        in_class = F.expr(SEGMENTS[name])
        ledger_aggs[name, "rows"] = count_where(ledger, SEGMENTS[name])
        summary_aggs[name, "count"] = F.coalesce(
            F.max(F.when(in_class, F.col("n"))), F.lit(0)
        )
        for metric, column in _AMOUNT_METRICS.items():
            summary_aggs[name, metric] = F.max(F.when(in_class, F.col(column)))
    return _unpivot_metrics(ledger, ledger_aggs).unionByName(
        _unpivot_metrics(amount_summary, summary_aggs)
    )


def _segment_count(df: DataFrame, segment_name: str) -> Column:
    return count_where(df, SEGMENTS[segment_name]).alias(f"n_{segment_name}")


def _mean_amount(df: DataFrame, segment_name: str) -> Column:
    condition = f"{SEGMENTS[segment_name]} AND amount IS NOT NULL"
    total = F.sum(F.when(F.expr(condition), F.col("amount") * row_weight(df)))
    return F.try_divide(total, count_where(df, condition)).alias(
        f"mean_{segment_name}_amount"
    )


def _fraud_rate(df: DataFrame, segment_name: str) -> Column:
    condition = SEGMENTS[segment_name]
    return percent(
        count_where(df, f"{condition} AND is_fraud = 1"),
        count_where(df, f"{condition} AND {IS_LABELLED}"),
    )


def _unpivot_metrics(
    df: DataFrame, aggregates: dict[tuple[str, str], Column]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per aggregate."""
    metric_structs = (
        F.struct(
            F.lit(name).alias("segment"),
            F.lit(metric).alias("metric"),
            aggregate.cast("double").alias("figure"),
        )
        for (name, metric), aggregate in aggregates.items()
    )
    return df.agg(F.array(*metric_structs).alias("figures")).select(F.inline("figures"))
