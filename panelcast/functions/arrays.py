"""Arithmetic on time series stored as arrays, oldest value first.

These helpers take and return Spark SQL expression strings. Higher-order functions are more
readable in SQL, and a nested expression reaches the JVM in one call instead of hundreds.
"""

from panelcast.defaults import GUARD_DECIMALS

Sql = str


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so an inlined expression is
    recomputed for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def case_when(condition: Sql, value: Sql) -> Sql:
    return f"CASE WHEN {condition} THEN {value} END"


def drop_first(values: Sql, count: Sql | int) -> Sql:
    return f"slice({values}, {count} + 1, array_size({values}))"


def drop_last(values: Sql, count: Sql | int) -> Sql:
    return f"slice({values}, 1, greatest(array_size({values}) - ({count}), 0))"


def tail(values: Sql, count: Sql | int) -> Sql:
    """Return the last ``count`` values. ``count`` must be between 1 and the array length."""
    return f"slice({values}, -({count}), {count})"


def last_element(values: Sql) -> Sql:
    return f"try_element_at({values}, -1)"


def last_change(values: Sql) -> Sql:
    return f"({last_element(values)} - try_element_at({values}, -2))"


def total(values: Sql, term: Sql = "value") -> Sql:
    """Sum ``term`` over the array, with each element bound to ``value``. Nulls propagate."""
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + {term})"


def mean(values: Sql, term: Sql = "value") -> Sql:
    return f"try_divide({total(values, term)}, array_size({values}))"


def dot(left: Sql, right: Sql) -> Sql:
    return total(f"zip_with({left}, {right}, (a, b) -> a * b)")


def subtract(left: Sql, right: Sql) -> Sql:
    return f"zip_with({left}, {right}, (a, b) -> a - b)"


def difference(values: Sql, order: int = 1) -> Sql:
    """Difference the series ``order`` times. Each pass shortens it by one element."""
    if order > 1:
        return let("changes", difference(values), difference("changes", order - 1))
    return subtract(drop_first(values, 1), drop_last(values, 1)) if order else values


def cumulative_sum(diffs: Sql, start: Sql) -> Sql:
    """Return the running sum of ``diffs``, offset by ``start``."""
    merge = f"(sums, term) -> array_append(sums, {last_element('sums')} + term)"
    finish = f"sums -> {drop_first('sums', 1)}"
    return f"aggregate({diffs}, array(double({start})), {merge}, {finish})"


def undifference(diffs: Sql, history: Sql, order: Sql) -> Sql:
    """Convert differences of order 1 or 2 back to levels that continue ``history``."""
    first_diffs = (
        f"if({order} = 2, {cumulative_sum(diffs, last_change(history))}, {diffs})"
    )
    return cumulative_sum(first_diffs, last_element(history))


def round_half_even(value: Sql) -> Sql:
    """Round to ``GUARD_DECIMALS`` decimals, then half to even to a whole number, as a double."""
    return f"rint(rint({value} * 1E{GUARD_DECIMALS}D) / 1E{GUARD_DECIMALS}D)"


def to_count(level: Sql) -> Sql:
    """Apply ``round_half_even`` and cast to bigint, returning null on overflow."""
    return f"try_cast({round_half_even(level)} AS bigint)"


def to_counts(levels: Sql) -> Sql:
    return f"transform({levels}, value -> {to_count('value')})"
