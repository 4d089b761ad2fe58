"""Building blocks for other column expressions."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str
SubstringRules = Sequence[tuple[str, Sequence[str]]]


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal. Spark constant-folds it once at planning time, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_string_literals(texts: Iterable[str]) -> str:
    """Return comma-separated SQL string literals. ``$`` is escaped to prevent Spark variable substitution."""
    escapes = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})
    return ", ".join(f"'{text.translate(escapes)}'" for text in texts)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside array lambdas, so an expensive expression
    referenced in a lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs in priority order. Callers can chain ``.otherwise``."""
    (condition, value), *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(condition, value))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(substring) for substring in substrings))


def label_by_substring(text: Column, rules: SubstringRules) -> Column:
    """Return the label of the first (label, substrings) rule that matches ``text``, or null if none does."""
    return case_when(
        (contains_any(text, substrings), label) for label, substrings in rules
    )


def _run_starts(items: Column, field: str) -> Column:
    """Return the 0-based start index of each run of equal ``field`` values in an array of structs."""
    starts = F.transform(
        items,
        lambda item, i: F.when(~item[field].eqNullSafe(F.get(items, i - 1)[field]), i),
    )
    return F.array_compact(starts)


def deduplicate_by_field(items: Column, field: str) -> Column:
    """Sort an array of structs and keep the first per value of ``field``, which must be the leading field."""
    return let(
        F.sort_array(items),
        lambda sorted_items: F.transform(
            _run_starts(sorted_items, field), lambda i: sorted_items[i]
        ),
    )


def keyed_amount(key: Column, amount: Column) -> Column:
    return F.struct(key.alias("key"), amount.alias("amount"))


def sum_by_key(items: Column) -> Column:
    """Sum an array of ``keyed_amount`` structs by key, returning one struct per key in key order."""

    def sum_groups(sorted_items: Column, starts: Column) -> Column:
        def sum_group(start: Column, group_index: Column) -> Column:
            end = F.coalesce(F.get(starts, group_index + 1), F.size(sorted_items))
            group = F.slice(sorted_items, start + 1, end - start)
            amount = F.aggregate(
                group, F.lit(0.0), lambda acc, item: acc + item["amount"]
            )
            return keyed_amount(sorted_items[start]["key"], amount)

        return F.transform(starts, sum_group)

    return let(
        F.sort_array(items),
        lambda sorted_items: let(
            _run_starts(sorted_items, "key"),
            lambda starts: sum_groups(sorted_items, starts),
        ),
    )
