"""Exact price arithmetic. Uses decimal HALF_UP rounding (ties round away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.schemas import PRICE_TYPE, PRICE_TOTAL_TYPE

# Exclusive upper bound on the absolute value of a price, in cents.
_CENTS_LIMIT = 10**12


def mean_price(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` rounded to the cent, or null if there are no prices to average."""
    return F.try_divide(total, count).cast(PRICE_TYPE)


def deal_value(avg_price: Column, price: Column) -> Column:
    """Return the discount as a fraction of ``avg_price``, to two decimal places, or null if the average is zero."""
    return F.try_divide(avg_price - price, avg_price).try_cast(PRICE_TYPE)


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents. This is exact because twelve digits fit well within double precision."""
    return F.rint(price.cast("double") * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return cents * F.lit(Decimal("0.01"))


def sum_prices(price: Column) -> Column:
    """Return an aggregate expression for the exact sum of prices.

    A decimal sum allocates a big integer for every row. Summing the high and low bits of the cents
    as two bigints is several times cheaper and handles eight trillion prices of any size without overflow.
    """
    cents = to_cents(price)
    high_sum = F.sum(F.shiftright(cents, 20))
    low_sum = F.sum(cents.bitwiseAND(2**20 - 1))
    return from_cents(high_sum.cast("decimal(19,0)") * 2**20 + low_sum).cast(
        PRICE_TOTAL_TYPE
    )


def recency_key(day: Column, price: Column) -> Column:
    """Pack a date and price into an integer key that is largest for the latest date, then the lowest price.

    ``max`` on an integer runs as a hash aggregate, whereas ``max_by`` on a struct makes Spark sort its
    entire input. Decode the key with :func:`day_from_recency_key` and :func:`price_from_recency_key`.
    """
    return F.unix_date(day) * F.lit(2 * _CENTS_LIMIT) + (_CENTS_LIMIT - to_cents(price))


def day_from_recency_key(key: Column) -> Column:
    """Extract the date from a :func:`recency_key`."""
    day_stride = F.lit(2 * _CENTS_LIMIT)
    return F.date_from_unix_date(
        F.call_function("div", key - F.pmod(key, day_stride), day_stride).cast("int")
    )


def price_from_recency_key(key: Column) -> Column:
    """Extract the price from a :func:`recency_key`."""
    return from_cents(_CENTS_LIMIT - F.pmod(key, F.lit(2 * _CENTS_LIMIT))).cast(
        PRICE_TYPE
    )
