"""A deferred join of weather reports and AQI readings, expanded into pairs only when needed."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.align import join_lagged, join_on_time
from hazeline.operators.moments import (
    ColumnPair,
    join_moments,
    aggregate_pair_moments,
    pairwise_pearson,
    pearson,
    aggregate_report_moments,
    aggregate_moments,
)
from hazeline.operators.skew import Dealer, sized_shuffles
from hazeline.workspace import materialize


@dataclass(frozen=True)
class Pairs:
    """The many-to-many join of reports and readings on ``keys`` and ``ts``.

    The number of pairs per join key is the product of the row counts on both sides, so callers
    that only need statistics should use ``sums`` rather than ``rows``.
    """

    weather: DataFrame
    aqi: DataFrame
    keys: Sequence[str] = ("cityname",)
    selected: Sequence[str] = ()

    @property
    def instant(self) -> list[str]:
        """The full join key: ``keys`` followed by ``ts``."""
        return [*self.keys, "ts"]

    @property
    def columns(self) -> list[str]:
        """The columns of ``rows``: those selected, or else join keys, then AQI, then weather."""
        all_cols = dict.fromkeys(
            [*self.instant, *self.aqi.columns, *self.weather.columns]
        )
        return list(self.selected or all_cols)

    def select(self, *columns: str) -> "Pairs":
        """Return a copy projected to the given columns, in the given order."""
        return replace(self, selected=columns)

    def rows(self) -> DataFrame:
        """Return the joined DataFrame, with one row per pair."""
        return self.join_reports(self.aqi).select(*self.columns)

    def lagged_rows(self, offsets: Iterable[int]) -> DataFrame:
        """Return one row per pair at each offset."""
        return join_lagged(self._guarded(self.weather), self.aqi, offsets, self.keys)

    def join_reports(self, aqi_df: DataFrame) -> DataFrame:
        """Join the reports to a DataFrame derived from the readings."""
        return join_on_time(self._guarded(self.weather), aqi_df, self.keys)

    def reports_with(self, *agg_exprs: Column) -> DataFrame:
        """Return each matched report once, with aggregates of its matching readings."""
        aggregated_df = self.aqi.groupBy(*self.instant).agg(*agg_exprs)
        # Adaptive execution splits a skewed join key only if the join shuffles both sides itself.
        return self.join_reports(aggregated_df.hint("rebalance"))

    def sized_shuffles(self) -> AbstractContextManager[bool]:
        """Count both sides and return a context manager that sizes shuffles for the larger one."""
        n_rows = max(self.weather.count(), self.aqi.count())
        return sized_shuffles(self.weather.sparkSession, n_rows)

    def in_small_tasks(self, result_df: DataFrame, label: str) -> DataFrame:
        """Return ``result_df``, materialized if these pairs need more shuffle partitions."""
        with self.sized_shuffles() as resized:
            return materialize(result_df, label) if resized else result_df

    def dealer(self) -> Dealer | None:
        """Return a partitioner that co-locates the rows of each key.

        Returns None if there are no keys or their types differ between the two sides.
        """
        weather, aqi = (side.select(*self.keys) for side in (self.weather, self.aqi))
        return (
            Dealer.of(weather, self.keys)
            if self.keys and weather.dtypes == aqi.dtypes
            else None
        )

    def dealt_reports(self, partitioner: Dealer, columns: Sequence[str]) -> DataFrame:
        """Repartition the reports and select their join keys and ``columns``.

        Salts by ``obs_id`` if present, so even a single timestamp can be split across partitions.
        """
        salt_col = "obs_id" if "obs_id" in self.weather.columns else "ts"
        required_cols = dict.fromkeys([*partitioner.keys, "ts", *columns])
        return partitioner.deal(self.weather, salt_col).select(*required_cols)

    def sums(self, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
        """Aggregate the moments of ``columns`` over the pairs in which none of them is null.

        Groups by the weather columns in ``by``. Sums of products are computed across the two sides.
        """
        weather, aqi = (
            side.dropna(subset=names) if names else side
            for side, names in self._sides(columns)
        )
        return replace(self, weather=weather, aqi=aqi)._sums(columns, by)

    def correlations(
        self,
        column_pairs: Sequence[ColumnPair],
        by: Sequence[str] = (),
        offsets: Iterable[int] | None = None,
    ) -> DataFrame:
        """Return ``x, y, n, cr`` rows, grouped by the weather columns in ``by`` and any offsets.

        A pair with a null is excluded only from that column's correlations. To allow this, moments
        are aggregated per null pattern, which adds negligible overhead when there are no nulls.
        """
        columns = list(dict.fromkeys(name for pair in column_pairs for name in pair))
        group_cols = by if offsets is None else [*by, "offset_hours"]
        sides = self._sides(columns)
        if not any(
            side.schema[name].nullable for side, names in sides for name in names
        ):
            return pearson(
                self._sums(columns, by, offsets, column_pairs), group_cols, column_pairs
            )
        mask_cols = ("_weather_nulls", "_aqi_nulls")
        weather, aqi = (
            side.withColumn(mask_col, _null_bitmask(names))
            for mask_col, (side, names) in zip(mask_cols, sides)
        )
        pairs_with_masks = replace(self, weather=weather, aqi=aqi)
        moments = pairs_with_masks._sums(
            columns, [*by, *mask_cols], offsets, column_pairs
        )
        return pairwise_pearson(moments, group_cols, column_pairs)

    def _sums(
        self,
        columns: Sequence[str],
        by: Sequence[str],
        offsets: Iterable[int] | None = None,
        product_pairs: Sequence[ColumnPair] = (),
    ) -> DataFrame:
        """Aggregate pair moments, pre-aggregating the readings per join key.

        For a time-only join, the reports are pre-aggregated too. A keyed join has few reports per
        timestamp, so they are shuffled unaggregated. They are joined to their readings in one task
        per key, which leaves few partial aggregates per group.
        """

        def filter_product_pairs(names: Sequence[str]) -> list[ColumnPair]:
            return [(x, y) for x, y in product_pairs if x in names and y in names]

        (_, measures), (_, aqi_cols) = self._sides(columns)
        weather_group_cols, aqi_group_cols = (
            list(dict.fromkeys([*self.instant, *names])) for _, names in self._sides(by)
        )
        aqi = aggregate_moments(
            self.aqi, aqi_group_cols, aqi_cols, filter_product_pairs(aqi_cols)
        )
        group_cols = by if offsets is None else [*by, "offset_hours"]
        partitioner = self.dealer()
        if not partitioner:
            weather = aggregate_moments(
                self.weather,
                weather_group_cols,
                measures,
                filter_product_pairs(measures),
            )
            return aggregate_pair_moments(
                self._guarded(weather), aqi, self.keys, group_cols, offsets
            )
        reports = self.dealt_reports(partitioner, [*weather_group_cols, *measures])
        joined_df = join_moments(
            self._guarded(reports), partitioner.copy(aqi), partitioner.keys, offsets
        )
        return aggregate_report_moments(
            joined_df, group_cols, measures, filter_product_pairs(measures)
        )

    def _sides(self, columns: Sequence[str]) -> list[tuple[DataFrame, list[str]]]:
        """Return each side with its subset of ``columns``; shared columns go to the weather."""
        weather_cols = [name for name in columns if name in self.weather.columns]
        aqi_cols = [name for name in columns if name not in weather_cols]
        return [(self.weather, weather_cols), (self.aqi, aqi_cols)]

    def _guarded(self, weather: DataFrame) -> DataFrame:
        # Force a sort-merge join when joining by city: both sides grow with the data, and Spark
        # underestimates a gap-filled table enough to broadcast it. A time-only join covers few
        # cities, so their readings can safely be broadcast.
        return weather.hint("merge") if self.keys else weather


def _null_bitmask(names: Sequence[str]) -> Column:
    """Return a bitmask with one bit set for each null column."""
    return sum(
        (F.isnull(name).cast("long") * 2**bit for bit, name in enumerate(names)),
        F.lit(0),
    )
