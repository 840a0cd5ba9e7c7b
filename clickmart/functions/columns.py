"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types the marts count; everything else is kept but not counted.
VIEW = "view"
ADD_TO_CART = "addtocart"
TRANSACTION = "transaction"
KNOWN_EVENT_TYPES = (VIEW, ADD_TO_CART, TRANSACTION)

# Property whose value is an item's category id.
CATEGORY_PROPERTY = "categoryid"

# Label of items without a parent category.
UNCATEGORIZED = "UNCATEGORIZED"

# Selector value meaning "every option" for type and parent filters.
ALL = "all"

# Optionally signed run of ASCII digits; range is checked by the cast.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def epoch_ms_to_utc(ms: str | Column) -> Column:
    """UTC wall clock of epoch milliseconds, truncated to whole seconds.

    Built on the NTZ epoch so the result never depends on the session
    time zone; NULL stays NULL.
    """
    seconds = ((col(ms) - col(ms) % 1000) / 1000).cast("long")
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def txn_key(txn: str | Column = "transactionid") -> Column:
    """Transaction id as used in the dedup key: NULL and '' are the same."""
    return F.coalesce(col(txn), F.lit(""))


def event_id(
    ts: str | Column = "timestamp",
    visitor: str | Column = "visitorid",
    item: str | Column = "itemid",
    txn: str | Column = "transactionid",
) -> Column:
    """Stable event id: MD5 of the dedup key joined by '::', NULL parts skipped."""
    return F.md5(
        F.concat_ws(
            "::",
            col(ts).cast("string"),
            col(visitor),
            col(item).cast("string"),
            txn_key(txn),
        )
    )


def is_integer_text(value: str | Column) -> Column:
    """True when the text is an optionally signed decimal integer fitting 64 bits."""
    v = col(value)
    return v.rlike(_INTEGER_TEXT) & v.try_cast("long").isNotNull()


def category_value_to_id(value: str | Column, context: str | Column) -> Column:
    """Category id of a property value: NULL for NULL or '', an error if not an integer."""
    v = col(value)
    return (
        F.when(v.isNull() | (v == ""), F.lit(None).cast("long"))
        .when(is_integer_text(v), v.try_cast("long"))
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit("non-numeric categoryid value '"),
                    v,
                    F.lit("' for item "),
                    F.coalesce(col(context).cast("string"), F.lit("NULL")),
                )
            ).cast("long")
        )
    )


def parent_label(parent: str | Column = "parent_category_id") -> Column:
    """Dashboard label of a parent category: its id in decimal, or UNCATEGORIZED."""
    return F.coalesce(col(parent).cast("string"), F.lit(UNCATEGORIZED))


def contains_any(value: str | Column, needles: str | Iterable[str] | None) -> Column:
    """Case-sensitive substring match against any of the needles.

    ``ALL`` (or None) matches every row, NULLs included; an empty list
    matches nothing.
    """
    if needles is None or needles == ALL:
        return F.lit(True)
    if isinstance(needles, str):
        needles = [needles]
    v = col(value)
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.coalesce(v.contains(F.lit(needle)), F.lit(False))
    return cond


def equals_any(value: str | Column, options: str | Iterable[str] | None) -> Column:
    """Exact match against any option; ``ALL`` matches every row."""
    if options is None or options == ALL:
        return F.lit(True)
    if isinstance(options, str):
        options = [options]
    return F.coalesce(col(value).isin(list(options)), F.lit(False))


def label_filter(label: str | Column, parents, exact: bool = False) -> Column:
    return equals_any(label, parents) if exact else contains_any(label, parents)


def midnight(date: str | Column) -> Column:
    """A date as a TIMESTAMP_NTZ at midnight."""
    return col(date).cast("timestamp_ntz")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(col(den) == 0, F.lit(0.0)).otherwise(ratio(num, den))


def fail_when(condition: Column, message: Column | str, value: Column) -> Column:
    """Pass ``value`` through, raising ``message`` on rows where condition holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)


def passes(condition: Column, message: Column | str) -> Column:
    """A filter that keeps every row and raises ``message`` where condition
    holds. Unlike a check inside a column, it also runs when a query reads
    other columns only."""
    return fail_when(condition, message, F.lit("")).isNotNull()


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    return ~col(a).eqNullSafe(col(b))
