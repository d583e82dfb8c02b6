"""Money: each amount is rounded to cents once, and cents are then added exactly.

Exact sums keep tests such as "is this book worth more than zero" independent of the order in which
partitions happen to be added.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    reverse,
    shiftright,
    struct,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from tickfolio.functions.columns import as_column
from tickfolio.functions.numbers import finite_or_null

# From this size on, neighbouring doubles are more than a cent apart and rounding changes nothing.
_CENT_PRECISION_LIMIT = 2.0**46
# Splits a double into two halves whose products with 100 are exact (Dekker, 1971).
_SPLITTER = 2.0**27 + 1
_LOW_BITS = 26
_LIMB_BITS = 62
_LIMB_TYPE = "decimal(38,0)"
#: The type of an exact total; see `Ledger`.
TOTAL_TYPE = f"array<{_LIMB_TYPE}>"


def to_cents(amount: str) -> Column:
    """A column or SQL expression in whole cents, as a double; NULL unless it is finite.

    The exact binary value is rounded half-even. `round` and `bround` work on the decimal text of a double and
    so turn 2.675, which is stored as 2.67499..., into 2.68. Multiplying by 100 only misleads when the product
    lands on a half; the sign of that multiplication's own error then tells on which side the true product lies.
    """
    x = f"double({amount})"
    scaled = f"({x} * 100)"
    high = f"({x} * {_SPLITTER}d - ({x} * {_SPLITTER}d - {x}))"
    error = f"({high} * 100 - {scaled}) + ({x} - {high}) * 100"
    return expr(
        f"""CASE WHEN abs({scaled} - rint({scaled})) < 0.5d THEN rint({scaled})
                 WHEN abs({scaled}) < double('inf') THEN rint({scaled} + signum({error}) / 2) END"""
    )


def from_cents(cents: Column | str) -> Column:
    """Whole cents as a double amount. Adding zero turns a negative zero into a plain one."""
    return as_column(cents).cast("double") / 100.0 + 0.0


def market_value(price: str, quantity: str) -> Column:
    """Price times quantity, rounded to cents; NULL if a factor is missing or the product is not finite."""
    amount = f"double({price}) * {quantity}"
    size = F.abs(expr(amount))
    return when(size < _CENT_PRECISION_LIMIT, from_cents(to_cents(amount))).when(
        size < math.inf, expr(amount)
    )


def subtract_amounts(amount: str, base: str) -> Column:
    """`amount - base` for two amounts that are whole cents, without the residue of a floating-point subtraction."""
    fine = greatest(F.abs(amount), F.abs(base)) < _CENT_PRECISION_LIMIT
    return when(fine, from_cents(to_cents(amount) - to_cents(base))).otherwise(
        col(amount) - col(base)
    )


def max_abs_amount(rows: DataFrame, *amounts: str) -> float:
    """The largest finite size that any of these columns or SQL expressions reaches. This runs one aggregation."""
    sizes = (F.max(F.abs(finite_or_null(expr(amount)))) for amount in amounts)
    return rows.select(greatest(*sizes, lit(0.0))).collect()[0][0]


class ExactSumAggregator:
    """Exact sums of amounts up to a size `bound`, by default of all finite doubles.

    A *total* is an array of whole numbers, its limbs. The first counts the cents of each amount's part below
    2**46, and each further one counts the next 62 bits. Limbs are added one by one, in any order, and turned into
    a double only at the end. Ordinary amounts need the first limb alone, so a tight bound saves work, but every
    sufficient bound gives the same results.
    """

    def __init__(self, bound: float = math.inf):
        bits = math.frexp(min(bound, sys.float_info.max) / _CENT_PRECISION_LIMIT)[1]
        self._units = [
            _CENT_PRECISION_LIMIT * 2.0**bit for bit in range(0, bits, _LIMB_BITS)
        ]
        self.limbs = 1 + len(self._units)

    def zero(self) -> Column:
        """The total of nothing."""
        return expr(f"array_repeat(cast(0 AS {_LIMB_TYPE}), {self.limbs})")

    def sum(self, amount: str, strict: bool = False) -> Column:
        """Aggregate: the total of a column or SQL expression, each value rounded as by `to_cents`.

        Missing and non-finite values count as 0, or make the total NULL if it is `strict`. The high and low bits
        of the cents are added apart as longs, which is several times quicker than adding decimals.
        """
        cents = to_cents(self._fine_part(amount)).try_cast("long")
        high = F.sum(shiftright(cents, _LOW_BITS))
        low = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
        total = _total_from_limbs(
            high.cast("decimal(20,0)") * 2**_LOW_BITS + low, *self._coarse_sums(amount)
        )
        return when(count(cents) == count("*"), total) if strict else total

    def add(
        self, total: Column | str, strict: bool = False, over: WindowSpec | None = None
    ) -> Column:
        """Aggregate, or function `over` a window: the sum of totals. NULL counts as 0, unless it is `strict`."""

        def framed(aggregate: Column) -> Column:
            return aggregate if over is None else aggregate.over(over)

        added = _total_from_limbs(
            *(framed(F.sum(as_column(total)[limb])) for limb in range(self.limbs))
        )
        return (
            when(framed(count(total)) == framed(count("*")), added) if strict else added
        )

    def minus(self, total: Column | str, other: Column | str) -> Column:
        """The difference of two totals. NULL counts as 0."""
        ours, theirs = (coalesce(side, self.zero()) for side in (total, other))
        return _total_from_limbs(
            *(ours[limb] - theirs[limb] for limb in range(self.limbs))
        )

    def amount(self, total: Column | str) -> Column:
        """A total as a double."""
        total = as_column(total)
        fine = total[0] * Decimal("0.01")
        return (
            _limbs_to_double(fine, F.slice(total, 2, self.limbs))
            if self._units
            else fine.cast("double")
        )

    def steady_sum(self, value: str, decimals: int) -> Column:
        """Aggregate: a sum of finite doubles that are not money, each taken to twelve places, as a double.

        It is rounded to `decimals` places and does not depend on the order of the rows.
        """
        fine = F.round(
            F.sum(expr(self._fine_part(value)).try_cast("decimal(28,12)")), decimals
        )
        return (
            _limbs_to_double(fine, _total_from_limbs(*self._coarse_sums(value)))
            if self._units
            else fine.cast("double")
        )

    def _fine_part(self, amount: str) -> str:
        return (
            f"(double({amount}) % {_CENT_PRECISION_LIMIT}d)" if self._units else amount
        )

    def _coarse_sums(self, amount: str) -> list[Column]:
        """Each limb skips the amounts that are too small to reach it, because even adding a decimal 0 is slow."""

        def limb_sum(unit: float) -> Column:
            digit = (
                f"try_cast(double({amount}) / {unit!r}d % {2.0**_LIMB_BITS!r}d AS long)"
            )
            return expr(
                f"sum(cast({digit} AS {_LIMB_TYPE})) FILTER (WHERE abs(double({amount})) >= {unit!r}d)"
            )

        return [*map(limb_sum, self._units)]


def add_totals(total: Column | str, other: Column | str) -> Column:
    """The sum of two totals, which may come from ledgers with different bounds."""
    return zip_with(
        total,
        other,
        lambda a, b: (coalesce(a, lit(0)) + coalesce(b, lit(0))).cast(_LIMB_TYPE),
    )


def _total_from_limbs(*limbs: Column) -> Column:
    return array(*(coalesce(limb, lit(0)).cast(_LIMB_TYPE) for limb in limbs))


def _limbs_to_double(fine: Column, coarse_limbs: Column) -> Column:
    """Fold limbs from the top, exactly for as long as a decimal holds them. Beyond that nothing can cancel."""

    def shifted_in(above: Column, radix: int, limb: Column) -> Column:
        exact = try_add(try_multiply(above["exact"], lit(radix)), limb)
        rounded = coalesce(
            exact.cast("double"), above["rounded"] * float(radix) + limb.cast("double")
        )
        return struct(exact.alias("exact"), rounded.alias("rounded"))

    def finished(above: Column) -> Column:
        combined = shifted_in(above, int(_CENT_PRECISION_LIMIT), fine)["rounded"]
        return when(above["exact"] == 0, fine.cast("double")).otherwise(combined)

    nothing = expr(f"struct(cast(0 AS {_LIMB_TYPE}) AS exact, 0d AS rounded)")
    top_down = reverse(coarse_limbs)
    return F.aggregate(
        top_down,
        nothing,
        lambda above, limb: shifted_in(above, 2**_LIMB_BITS, limb),
        finished,
    )
