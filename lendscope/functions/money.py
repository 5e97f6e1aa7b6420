"""Sums and means of monetary amounts that are independent of row order."""

from __future__ import annotations

from operator import mul
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this amount a double loses cent precision.
_MAX_AMOUNT_FOR_CENTS = 1e13

# The scales are powers of two so that decomposing a value is exact.
_TERM_SCALES = {"huge": 2.0**52, "large": 2.0**20, "units": 1.0}


def money_sum(amount: Column) -> Column:
    """Aggregate: return the sum of the amounts, or null if there are none."""
    return sum_terms(split_amount(amount))


def total_amount(where: Column | None = None) -> Column:
    """Aggregate: return the sum of ``loan_amount``, optionally filtered by ``where``, or 0 if there are no amounts."""
    amount = F.col("loan_amount")
    return F.coalesce(
        money_sum(amount if where is None else F.when(where, amount)), F.lit(0.0)
    )


class AmountTerms(NamedTuple):
    """An amount decomposed into terms that can be summed in any order and across partial aggregations.

    Integer-valued doubles add exactly, so whole cents are stored separately from the remainder. This makes totals
    exact up to 90 trillion at a fraction of the cost of a decimal sum, without rounding fractional cents or
    overflowing on extreme amounts. For means, the amount is rounded to 4 decimals and split into two integer terms.
    """

    n_amounts: Column
    cents: Column
    beyond_cents: Column
    units: Column
    ten_thousandths: Column

    @classmethod
    def stored(cls) -> AmountTerms:
        """Return terms that reference existing columns named after the fields."""
        return cls(*map(F.col, cls._fields))


def split_amount(amount: Column) -> AmountTerms:
    """Decompose an amount into its terms."""
    cents = F.when(F.abs(amount) >= _MAX_AMOUNT_FOR_CENTS, 0.0).otherwise(
        F.rint(amount * 100.0)
    )
    # ``round`` converts through a decimal string, so only call it for amounts that need rounding.
    rounded = F.when(F.rint(amount * 1e4) / 1e4 == amount, amount).otherwise(
        F.round(amount, 4)
    )
    units = F.rint(amount)
    ten_thousandths = F.rint((rounded - units) * 1e4)
    return AmountTerms(
        F.isnotnull(amount).cast("int"),
        cents,
        amount - cents / 100.0,
        units,
        ten_thousandths,
    )


def sum_terms(terms: AmountTerms) -> Column:
    """Aggregate: return the sum of the decomposed amounts, or null if there are none."""
    return F.sum(terms.cents) / 100.0 + F.sum(terms.beyond_cents)


def rounded_mean(terms: AmountTerms) -> Column:
    """Aggregate: return the exact mean of the amounts, rounded half-even to 2 decimals.

    Only the remainder after dividing the units is rounded, so floating-point error cannot create or break a tie.
    """
    units = F.sum(terms.units)
    count = F.nullif(F.sum(terms.n_amounts), F.lit(0))
    remainder = F.pmod(units, count)
    quotient = (units - remainder) / count
    cents = F.rint((remainder * 1e4 + F.sum(terms.ten_thousandths)) / (count * 100.0))
    return F.when(
        F.abs(quotient) < _MAX_AMOUNT_FOR_CENTS, (quotient * 100.0 + cents) / 100.0
    ).otherwise(quotient + cents / 100.0)


class RetractableSum(NamedTuple):
    """A multi-column sum that supports retracting previously added values.

    Subtracting doubles leaves rounding error that can exceed the remaining sum, and decimals are slow. Each value
    is therefore encoded as integer multiples of a few fixed scales down to 1e-10, which doubles add exactly.
    The columns can be summed in any order, including over windows and across stored batches.
    """

    name: str

    @property
    def columns(self) -> list[str]:
        """The names of the term columns, all of type double."""
        return [f"{self.name}_{term}" for term in (*_TERM_SCALES, "fraction")]

    def entries(self, value: Column) -> dict[str, Column]:
        """Encode a value as term columns, treating null as 0."""
        remainder = value = F.coalesce(value, F.lit(0.0))
        terms = []
        for scale in _TERM_SCALES.values():
            terms.append(F.rint(remainder * (1 / scale)))
            remainder = value - F.rint(value * (1 / scale)) * scale
        return dict(zip(self.columns, [*terms, F.rint(remainder * 1e10)], strict=True))

    def balance(self) -> Column:
        """Reconstruct the total from the term columns."""
        *terms, fraction = map(F.col, self.columns)
        return sum(map(mul, terms, _TERM_SCALES.values())) + fraction / 1e10
