"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` so it stays inside the JVM and
whole-stage code generation; nothing in this module runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five raw sales columns that the typed, non-null sales contract requires.
CONTRACT_COLUMNS = ("customer_id", "sale_date", "amount", "quantity", "country")

# Columns of one stored sales row, in their declared order (without run_id).
SALES_COLUMNS = ("order_id", "customer_id", "sale_date", "amount", "quantity", "country")

# Run states written to the run log, and check / action states.
RUNNING, SUCCESS, FAILED = "running", "success", "failed"
TERMINAL_STATES = (SUCCESS, FAILED)
PASS, FAIL = "pass", "fail"
SKIPPED = "skipped"
HANDLED_ACTION_STATES = (SUCCESS, SKIPPED)

POS_INF = float("inf")
NEG_INF = float("-inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column = "amount") -> Column:
    """True for a non-null, non-NaN double (infinities included)."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_finite(c: str | Column = "amount") -> Column:
    """True for a finite double; null, NaN and infinities give false."""
    c = col(c)
    return F.coalesce(~F.isnan(c) & (c < F.lit(POS_INF)) & (c > F.lit(NEG_INF)), F.lit(False))


def positive_amount(c: str | Column = "amount") -> Column:
    """A finite amount above zero: the row filter applied after the dedup."""
    return is_finite(c) & (col(c) > 0)


def breaks_contract() -> Column:
    """True when a raw sales row breaks the typed non-null contract."""
    cond = ~is_finite("amount")
    for name in CONTRACT_COLUMNS:
        cond = cond | F.col(name).isNull()
    return cond


def violation_reasons() -> Column:
    """Names of the contract rules a row breaks, in a fixed order, as an array."""
    rules = [
        ("customer_id_null", F.col("customer_id").isNull()),
        ("sale_date_null", F.col("sale_date").isNull()),
        ("amount_null", F.col("amount").isNull()),
        ("amount_not_finite", F.col("amount").isNotNull() & ~is_finite("amount")),
        ("quantity_null", F.col("quantity").isNull()),
        ("country_null", F.col("country").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def survivor_rank() -> Column:
    """Ascending sort key that puts the surviving row of an order first.

    Highest amount wins; null and NaN amounts rank below every number. Ties go to
    the earliest received_at, then the smallest sale_date, customer_id, quantity
    and country, nulls last. Struct ordering puts null fields first, so every key
    carries an explicit is-null flag in front of it.
    """
    amount_missing = ~is_number("amount")
    return F.struct(
        amount_missing.alias("k0"),
        F.when(~amount_missing, -F.col("amount")).alias("k1"),
        *[
            part.alias(f"k{i + 2}")
            for i, part in enumerate(
                _nulls_last(F.col("received_at"))
                + _nulls_last(F.col("sale_date"))
                + _nulls_last(F.col("customer_id"))
                + _nulls_last(F.col("quantity"))
                + _nulls_last(F.col("country"))
            )
        ],
    )


def survivor_order() -> list[Column]:
    """The same preference as ``survivor_rank``, as window ordering columns."""
    amount_missing = ~is_number("amount")
    return [
        amount_missing.asc(),
        F.when(~amount_missing, -F.col("amount")).asc(),
        F.col("received_at").asc_nulls_last(),
        F.col("sale_date").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("quantity").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    ]


def cents(c: str | Column = "amount") -> Column:
    """Amount in whole cents, rounded half up on its shortest decimal form.

    Casting a double to a decimal rounds half up on the value's shortest decimal
    representation (12.345 gives 12.35), which is the rounding money needs here.
    """
    return (col(c).cast("decimal(18,2)") * 100).cast("long")


def money_from_cents(c: str | Column) -> Column:
    """Whole cents back to decimal(18,2), exactly."""
    return (col(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def half_up_mean_cents(total_cents: str, n: str) -> Column:
    """Mean of positive whole cents rounded half up to a cent, in exact integer arithmetic.

    Takes column names; ``div`` is integral division, so no double rounding occurs.
    """
    return F.expr(f"(`{total_cents}` * 2 + `{n}`) div (`{n}` * 2)")


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed difference of two timestamps in seconds, with microseconds."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (null counts as false), as a long."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
