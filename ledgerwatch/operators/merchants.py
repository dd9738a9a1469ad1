"""Merchant type risk ratings supplied by the risk team, and encoding with a vocabulary fitted on the data.

These joins have no broadcast hint. Spark broadcasts a stored table if its size on disk is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits the skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import percent
from ledgerwatch.functions.signals import DEFAULT_MERCHANT_RISK, MERCHANT_PREFIX
from ledgerwatch.operators.ordering import with_row_number


def with_rating(
    transactions_df: DataFrame,
    ratings_df: DataFrame,
    default: float = DEFAULT_MERCHANT_RISK,
) -> DataFrame:
    """Add ``merchant_risk_score``; ``is_default`` flags rows whose merchant type is null, unmatched or unrated."""
    score = F.col("merchant_risk_score")
    return transactions_df.join(ratings_df, "merchant_type", "left").select(
        *transactions_df.columns,
        F.coalesce(score, F.lit(default)).alias("merchant_risk_score"),
        score.isNull().cast("int").alias("is_default"),
    )


def compare_ratings_to_fraud_rates(
    ledger_df: DataFrame, ratings_df: DataFrame
) -> DataFrame:
    """Return each merchant type's rating and observed fraud rate; ``status`` is 'unused', 'unrated' or 'rated'."""
    count_exprs = {
        "n_rows": "count(*)",
        "n_labelled": "count_if(is_fraud IN (0, 1))",
        "n_fraud": "count_if(is_fraud = 1)",
    }
    counts_df = ledger_df.groupBy("merchant_type").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    status_sql = "CASE WHEN n_rows = 0 THEN 'unused' WHEN merchant_risk_score IS NULL THEN 'unrated' ELSE 'rated' END"
    return (
        ratings_df.join(counts_df, "merchant_type", "full")
        .filter("merchant_type IS NOT NULL")
        .fillna(0, list(count_exprs))
        .withColumns(
            {
                "fraud_rate": percent("n_fraud", "n_labelled"),
                "status": F.expr(status_sql),
            }
        )
    )


def fit_vocabulary(ledger_df: DataFrame) -> DataFrame:
    """Return each distinct non-null merchant type with its feature name and ``merchant_index`` in code point order."""
    types_df = (
        ledger_df.select("merchant_type").filter("merchant_type IS NOT NULL").distinct()
    )
    return with_row_number(types_df.orderBy("merchant_type"), "position").selectExpr(
        "merchant_type",
        "int(position - 1) AS merchant_index",
        f"'{MERCHANT_PREFIX}' || merchant_type AS feature_name",
    )


def collect_vocabulary(vocabulary_df: DataFrame) -> list[str]:
    """Collect a fitted vocabulary to a list, for models with one input per entry. Not needed for ``one_hot``."""
    return [
        row.merchant_type for row in vocabulary_df.orderBy("merchant_index").collect()
    ]


def one_hot(transactions_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add the merchant type's index, feature name and ``one_hot`` array; out-of-vocabulary types encode as zeros."""
    vocab_size = vocabulary_df.count()
    one_hot_sql = f"""coalesce(
        concat(array_repeat(0, merchant_index), array(1), array_repeat(0, {vocab_size} - merchant_index - 1)),
        array_repeat(0, {vocab_size}))"""
    return transactions_df.join(vocabulary_df, "merchant_type", "left").withColumn(
        "one_hot", F.expr(one_hot_sql)
    )
