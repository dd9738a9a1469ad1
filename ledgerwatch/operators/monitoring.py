"""Topic and alert monitoring: running totals, review queues, delivery reconciliation, lag and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import to_flag, sum_amount, percent
from ledgerwatch.functions.temporal import seconds_between, time_literal
from ledgerwatch.operators.amounts import amount_at, count_by_amount, rank_amounts
from ledgerwatch.operators.ordering import (
    AggregateFunction,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.session import create_small_table
from ledgerwatch.sources.storage import cached


def with_running_totals(scored_df: DataFrame) -> DataFrame:
    """Add cumulative ``processed`` and ``flagged`` counts in arrival order, including the current message."""
    aggs = {
        "processed": RunningAggregate(AggregateFunction.SUM, F.lit(1)),
        "flagged": RunningAggregate(AggregateFunction.SUM, F.col("is_fraud")),
    }
    return with_running_aggregates(scored_df, aggs, order=["received_at", "message_id"])


def totals_every_n_messages(scored_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the running totals at every ``n``-th scored message in arrival order."""
    with cached(
        scored_df.select("received_at", "message_id", "is_fraud")
    ) as predictions_df:
        totals_df = with_running_totals(predictions_df)
    return totals_df.filter(F.col("processed") % n == 0).select(
        "processed",
        "message_id",
        "flagged",
        percent("flagged", "processed").alias("flagged_pct"),
    )


def build_review_queue(scored_df: DataFrame, queue_size: int = 5) -> DataFrame:
    """Return the top ``queue_size`` customers per arrival date by maximum fraud probability, with their alert totals.

    Spark also applies the rank filter before the shuffle, so each date's window only gets each task's top customers.
    """
    customer_alerts_df = (
        scored_df.filter("is_fraud = 1 AND customer_id IS NOT NULL")
        .groupBy(F.to_date("received_at").alias("review_date"), "customer_id")
        .agg(
            F.count("*").alias("n_alerts"),
            F.max("fraud_prob").alias("max_prob"),
            sum_amount(F.col("amount")).alias("alert_amount"),
        )
    )
    rank_sql = "row_number() OVER (PARTITION BY review_date ORDER BY max_prob DESC, n_alerts DESC, customer_id)"
    queue_df = customer_alerts_df.selectExpr(
        "review_date",
        "customer_id",
        f"{rank_sql} AS queue_pos",
        "n_alerts",
        "max_prob",
        "alert_amount",
    )
    return queue_df.filter(F.col("queue_pos") <= queue_size)


def reconcile_deliveries(
    ledger_df: DataFrame, messages_df: DataFrame, publish_start: str
) -> DataFrame:
    """Reconcile the ledger with the topic, marking each transaction 'lost', 'unbooked', 'repeated' or 'delivered'.

    Transactions from before ``publish_start`` are not expected on the topic, but are still matched if they appear.
    """
    delivered_df = (
        messages_df.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("received_at").alias("first_received"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
        )
    )
    is_expected = F.col("transaction_dt") >= time_literal(publish_start)
    transactions_df = ledger_df.select(
        "transaction_id", "amount", is_expected.alias("expected")
    )
    return (
        transactions_df.join(delivered_df, "transaction_id", "full")
        .filter("expected OR n_messages > 0")
        .selectExpr(
            "transaction_id",
            "coalesce(n_messages, 0) AS n_messages",
            "first_received",
            """CASE WHEN n_messages IS NULL THEN 'lost'
                    WHEN expected IS NULL THEN 'unbooked'
                    WHEN n_messages > 1 THEN 'repeated'
                    ELSE 'delivered' END AS status""",
            "if(amount != lowest OR amount != highest, 1, 0) AS amount_differs",
        )
    )


def amount_drift(
    ledger_df: DataFrame, messages_df: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Bin ledger and topic amounts by exact ledger quantiles; ``drift_term`` sums to the population stability index."""
    ledger_counts_df = count_by_amount(ledger_df)
    ranks = (
        F.expr(f"div({k} * n_total + {n_bins - 1}, {n_bins}) - 1")
        for k in range(1, n_bins)
    )
    edges = rank_amounts(ledger_counts_df).agg(*map(amount_at, ranks)).first()
    bin_number = sum(to_flag(F.col("amount") > F.lit(edge)) for edge in edges).alias(
        "bin"
    )
    topic_bins_df = messages_df.filter("amount IS NOT NULL").select(
        bin_number, F.lit(1).alias("n_topic")
    )
    all_bins_df = create_small_table(
        ledger_df.sparkSession, [[i] for i in range(n_bins)], {"bin": "int"}
    )
    counts_df = (
        ledger_counts_df.select(bin_number, F.col("n").alias("n_ledger"))
        .unionByName(topic_bins_df, allowMissingColumns=True)
        .unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("bin")
        .agg(F.sum("n_ledger").alias("n_ledger"), F.sum("n_topic").alias("n_topic"))
        .fillna(0)
    )
    proportions_df = counts_df.selectExpr(
        "*",
        "try_divide(n_ledger, sum(n_ledger) OVER ()) AS old",
        "try_divide(n_topic, sum(n_topic) OVER ()) AS new",
    )
    return proportions_df.selectExpr(
        "bin",
        "n_ledger",
        "n_topic",
        "(new - old) * ln(try_divide(new, old)) AS drift_term",
    )


def delivery_lag(messages_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Summarize daily event-to-arrival lag in seconds; percentiles have a rank error of at most ``1 / accuracy``."""
    return (
        messages_df.filter("event_time IS NOT NULL")
        .withColumn("lag", seconds_between(F.col("event_time"), F.col("received_at")))
        .groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("lags"),
            F.max("lag").alias("max_lag"),
        )
        .selectExpr(
            "received_date",
            "n",
            "lags[0] AS p50_lag",
            "lags[1] AS p95_lag",
            "lags[2] AS p99_lag",
            "max_lag",
        )
    )
