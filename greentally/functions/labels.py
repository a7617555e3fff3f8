"""Column expressions for matching, recoding and formatting text labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_in_ignore_case(text: Column, choices: Iterable[str]) -> Column:
    """Check whether `text` is in `choices`, ignoring case. Whitespace is not trimmed."""
    return F.lower(text).isin([choice.lower() for choice in choices])


def recode(text: Column, values_by_label: Mapping[str, Iterable[str]]) -> Column:
    """Replace each value listed in `values_by_label` with its label, leaving others unchanged."""
    return F.coalesce(
        *(
            F.when(text.isin(*values), label)
            for label, values in values_by_label.items()
        ),
        text
    )


def bucketize(value: Column, lower_bounds: Mapping[str, float], default: str) -> Column:
    """Return the label of the highest lower bound `value` meets; `default` for no match or null."""
    sorted_labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return F.coalesce(
        *(F.when(value >= lower_bounds[label], label) for label in sorted_labels),
        F.lit(default)
    )


def year_in(text: Column) -> Column:
    """Extract the first four-digit number from a name such as `cy_2019_tco2e`; null if none."""
    return F.regexp_substr(text, F.lit("[0-9]{4}")).cast("int")


def format_year_range(first_year: Column, last_year: Column) -> Column:
    """Format a year range as a label such as `2025 - 2030`."""
    return F.format_string("%d - %d", first_year, last_year)
