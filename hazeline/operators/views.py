"""SQL temp views over the cleaned weather and AQI tables."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.align import shift_time
from hazeline.operators.correlate import FLAG_COMPUTED, correlate_target
from hazeline.operators.pairs import Pairs
from hazeline.schema import CORRELATION_COLUMNS

WEATHER_VIEW = "origin"
AQI_VIEW = "aqi"
DEFAULT_ROW_LIMIT = 1000
NO_ROW_LIMIT = -1

_QUOTED_OR_COMMENT = re.compile(
    r"""(?P<quoted>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`)|--[^\n]*|/\*.*?\*/""",
    re.DOTALL,
)
_INNERMOST_PARENS = re.compile(r"\([^()]*\)")
# Spark allows a column named "limit". A real LIMIT clause follows a complete expression and takes
# an operand; only OFFSET may come after it.
_LIMIT_AS_IDENTIFIER = re.compile(
    r"([.,=<>+*/%-]|\b(and|as|by|else|from|having|join|not|on|or|select|then|when|where))\s*limit\b"
)
_TRAILING_LIMIT = re.compile(
    r"\blimit\s+(?!.*\b(by|except|from|having|intersect|minus|union|where)\b)[\w+-]",
    re.DOTALL,
)


def ends_in_limit(query: str) -> bool:
    """Return whether the query ends with a LIMIT clause, regardless of its expression."""
    stripped_sql = _QUOTED_OR_COMMENT.sub(
        lambda match: " _ " if match["quoted"] else " ", query
    ).lower()
    while _INNERMOST_PARENS.search(stripped_sql):
        stripped_sql = _INNERMOST_PARENS.sub(" _ ", stripped_sql)
    return (
        _TRAILING_LIMIT.search(_LIMIT_AS_IDENTIFIER.sub(r"\1 _", stripped_sql))
        is not None
    )


class ShiftableView:
    """A temp view that can be re-registered with its timestamps shifted.

    ``unshifted`` keeps the original DataFrame, e.g. for training.
    """

    def __init__(self, unshifted: DataFrame, name: str):
        self.unshifted = unshifted
        self.name = name
        self.shift(0)

    def shift(self, hours: int) -> None:
        """Re-register the view shifted by ``hours``. Shifts are not cumulative; 0 resets it."""
        shift_time(self.unshifted, hours).createOrReplaceTempView(self.name)
        self.hours = hours

    def read(self) -> DataFrame:
        """Return the view with its current shift applied."""
        return self.unshifted.sparkSession.table(self.name)


@dataclass(frozen=True)
class Views:
    """The weather and AQI views of a study."""

    weather: ShiftableView
    aqi: ShiftableView

    def pairs(self, keys: Sequence[str] = ()) -> Pairs:
        """Return the unshifted tables, paired on timestamp and ``keys``."""
        return Pairs(self.weather.unshifted, self.aqi.unshifted, keys)

    def run_sql(self, query: str, cap: int = DEFAULT_ROW_LIMIT) -> DataFrame:
        """Run a query, limited to ``cap`` rows unless it has its own LIMIT or ``cap`` is <= 0."""
        result_df = self.weather.unshifted.sparkSession.sql(query)
        return (
            result_df.limit(cap) if cap > 0 and not ends_in_limit(query) else result_df
        )

    def correlate_lags(
        self,
        query: str,
        start: int = 0,
        end: int = 1,
        step: int = 1,
        target: str = "aqi",
        columns: Sequence[str] = CORRELATION_COLUMNS,
    ) -> DataFrame:
        """Correlate a query's columns with ``target`` at each offset of the weather view.

        Offsets run from ``start`` (inclusive) to ``end`` (exclusive); those with no rows are
        omitted. The query may group or filter by time, so it is planned once per offset, but all
        plans run as one job. The weather view's original shift is restored afterwards.
        """
        offsets = range(start, end, step)
        if not offsets:
            raise ValueError(f"no offsets from {start} to {end} in steps of {step}")
        original_shift = self.weather.hours
        results = []
        try:
            for offset in offsets:
                self.weather.shift(offset)
                query_df = self.run_sql(query, NO_ROW_LIMIT)
                results.append(correlate_target(query_df, target, columns, offset))
        finally:
            self.weather.shift(original_shift)
        correlations_df = reduce(lambda left, right: left.union(right), results)
        return correlations_df.filter(
            (F.col("flag") == FLAG_COMPUTED) & (F.col("n") > 0)
        )


def register_views(
    weather_df: DataFrame,
    aqi_df: DataFrame,
    weather_name: str = WEATHER_VIEW,
    aqi_name: str = AQI_VIEW,
) -> Views:
    """Register both tables as temp views. Materialize them first if running several queries."""
    return Views(
        ShiftableView(weather_df, weather_name), ShiftableView(aqi_df, aqi_name)
    )
