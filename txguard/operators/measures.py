"""Time window aggregate definitions, shared by all windowing operators.

``value`` is a SQL expression over the input row and ``width`` is in microseconds. As in SQL, null
values are ignored; unlike in SQL, the sum over a window with no values is 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txguard.functions.exact_sums import Limbs, binary_exponent
from txguard.functions.scalars import finite_or_null

# Binary exponents covering magnitudes from about 1e-6 to 1e16.
_REGULAR_EXPONENT_RANGE = range(-20, 54)


@dataclass(frozen=True)
class Measure:
    """A window aggregate, defined by its output column name, window width and input expression."""

    name: str
    width: int
    value: str = "1"

    def __post_init__(self):
        if self.width <= 0:
            raise ValueError(f"the window of {self.name} must have a positive width")


class Sum(Measure):
    """The sum of the finite values."""

    @property
    def number(self) -> str:
        """A SQL expression that casts the value to double, or is null if it is not finite."""
        return finite_or_null(f"double({self.value})")


class Count(Measure):
    """The number of non-null values, or of rows if no value is given."""


class Distinct(Measure):
    """The number of distinct values."""


class FixedPointTerms:
    """Sums and counts encoded as fixed-point ``bigint`` columns, so running totals can add and subtract exactly.

    The constructor scans the summed columns once to determine how many integer limbs each needs. A few very
    large or small outliers would require dozens per row, so a column with at most ``max_outliers`` of them
    excludes them from its terms. ``extremes`` then holds an expression for them, and the caller must add them back.
    """

    def __init__(
        self, df: DataFrame, measures: Sequence[Measure], max_outliers: int = 0
    ):
        value_exprs = list(
            dict.fromkeys(
                measure.number for measure in measures if isinstance(measure, Sum)
            )
        )
        is_outlier = f"{binary_exponent('{0}')} NOT BETWEEN {_REGULAR_EXPONENT_RANGE[0]} AND {_REGULAR_EXPONENT_RANGE[-1]}".format
        aggs = (
            f"struct(collect_set({binary_exponent(expr)}), count_if({is_outlier(expr)}))"
            for expr in value_exprs
        )
        self.n_rows, *profiles = df.selectExpr("count(*)", *aggs).first()

        self.extremes: dict[str, str] = {}
        self._limbs: dict[str, Limbs] = {}
        for expr, (exponents, n_outliers) in zip(value_exprs, profiles):
            if 0 < n_outliers <= max_outliers:
                self.extremes[expr] = f"if({is_outlier(expr)}, {expr}, NULL)"
                exponents = [
                    exponent
                    for exponent in exponents
                    if exponent in _REGULAR_EXPONENT_RANGE
                ]
            self._limbs[expr] = Limbs.covering(exponents, self.n_rows)
        term_exprs = dict.fromkeys(
            term for measure in measures for term in self._expressions(measure)
        )
        self._names = {
            term_expr: f"_term{index}" for index, term_expr in enumerate(term_exprs)
        }

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from each term's column name to its SQL expression over the input row."""
        return {name: expr for expr, name in self._names.items()}

    def of(self, measure: Measure) -> list[str]:
        """Return the column names of a measure's terms; a distinct count has none."""
        return [self._names[expr] for expr in self._expressions(measure)]

    def result(self, measure: Measure, totals: Sequence[str]) -> str:
        """Build a measure's SQL expression from its terms' window totals, which are null for an empty window."""
        totals = [f"coalesce({total}, 0L)" for total in totals]
        return (
            self._limbs[measure.number].combine(totals)
            if isinstance(measure, Sum)
            else totals[0]
        )

    def _expressions(self, measure: Measure) -> list[str]:
        if isinstance(measure, Sum):
            expr = measure.number
            outlier_expr = self.extremes.get(measure.number)
            return self._limbs[expr].split(
                f"coalesce({f'{outlier_expr} * 0, ' if outlier_expr else ''}{expr}, 0D)"
            )
        return (
            [f"if(({measure.value}) IS NULL, 0L, 1L)"]
            if isinstance(measure, Count)
            else []
        )


def distinct_measures(measures: Sequence[Measure]) -> dict[str, Distinct]:
    """Return the distinct count measures, keyed by a generated name for their value column."""
    return {
        f"_value{index}": measure
        for index, measure in enumerate(measures)
        if isinstance(measure, Distinct)
    }


def change_columns(
    measures: Sequence[Measure], terms: FixedPointTerms
) -> dict[Measure, list[str]]:
    """Return each measure's delta column names in a timeline: one per term, or a single one if it has no terms."""
    return {
        measure: [
            f"_change{index}_{term_index}"
            for term_index in range(len(terms.of(measure)) or 1)
        ]
        for index, measure in enumerate(measures)
    }
