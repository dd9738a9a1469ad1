"""Per-transaction fraud signals based on time of day, merchant and amount."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import to_flag, is_whole_cents, round_half_even
from ledgerwatch.functions.temporal import seconds_between

# Built-in risk scores by merchant type, with a default for unknown types.
MERCHANT_RISK = {
    "ATM_Withdrawal": 0.75,
    "Clothing": 0.2,
    "Electronics": 0.7,
    "Online_Shopping": 0.8,
    "Petrol_Station": 0.1,
    "Pharmacy": 0.05,
    "Restaurant": 0.1,
    "Supermarket": 0.05,
    "Travel_Booking": 0.65,
    "Utility_Bill": 0.05,
}
DEFAULT_MERCHANT_RISK = 0.3
MERCHANT_TYPES = tuple(MERCHANT_RISK)
ONLINE_MERCHANT_TYPES = ("Online_Shopping", "Travel_Booking")
MERCHANT_PREFIX = "merch_"

# Hour bounds are inclusive, and weekdays are numbered from Monday = 0.
LAST_NIGHT_HOUR = 4
BUSINESS_HOURS = (9, 17)
FIRST_WEEKEND_DAY = 5

HIGH_AMOUNT_MULTIPLE = 3
DEFAULT_GAP_HOURS = 24.0

# Default spending baseline for customers without usable history.
NEW_CUSTOMER_MEAN = 500.0
NEW_CUSTOMER_STD = 400.0

# Upper bound on the relative floating-point error from computing a mean in cents and multiplying it by three.
_ROUNDING_TOLERANCE = 1e-15


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, else 0."""
    return to_flag(day_of_week >= FIRST_WEEKEND_DAY)


def is_night(hour_of_day: Column) -> Column:
    """Return 1 from 00:00 to 04:59, else 0."""
    return to_flag(hour_of_day.between(0, LAST_NIGHT_HOUR))


def is_business_hour(hour_of_day: Column) -> Column:
    """Return 1 from 09:00 to 17:59 on any day of the week, else 0."""
    return to_flag(hour_of_day.between(*BUSINESS_HOURS))


def is_online_merchant(merchant_type: Column) -> Column:
    """Return 1 for online merchant types, else 0."""
    return to_flag(merchant_type.isin(*ONLINE_MERCHANT_TYPES))


def merchant_risk(merchant_type: Column) -> Column:
    """Look up the risk score by exact match on merchant type, using the default for unknown types."""
    scores = F.map_from_arrays(
        F.lit(list(MERCHANT_RISK)), F.lit(list(MERCHANT_RISK.values()))
    )
    return F.coalesce(
        F.try_element_at(scores, merchant_type), F.lit(DEFAULT_MERCHANT_RISK)
    )


def one_hot_encode_merchant(
    merchant_type: Column, vocabulary: Sequence[str] = MERCHANT_TYPES
) -> dict[str, Column]:
    """Return one 0/1 column per vocabulary entry. Out-of-vocabulary types are encoded as all zeros."""
    return {
        MERCHANT_PREFIX + name: to_flag(merchant_type == name) for name in vocabulary
    }


def amount_zscore(amount: Column, mean: Column, std: Column) -> Column:
    """Return the z-score against the customer's baseline, rounded to 4 decimals, or null if ``std`` is 0."""
    return round_half_even(F.try_divide(amount - mean, std), 4)


def is_high_amount(amount: Column, mean: Column) -> Column:
    """Flag amounts strictly above three times the mean, allowing for floating-point error at the threshold."""
    tolerance = F.when(
        is_whole_cents(amount), F.abs(amount) * _ROUNDING_TOLERANCE
    ).otherwise(0.0)
    return to_flag(amount - mean * HIGH_AMOUNT_MULTIPLE > tolerance)


def hours_since(previous: Column, current: Column) -> Column:
    """Return the hours between two transactions, rounded to 2 decimals, or 24 if there is no previous one."""
    return round_half_even(
        F.coalesce(seconds_between(previous, current) / 3600, F.lit(DEFAULT_GAP_HOURS)),
        2,
    )
