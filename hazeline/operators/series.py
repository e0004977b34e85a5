"""Skew-tolerant window operations over ordered series of any length.

A window partitioned by key sends all of the key's rows to one task. Here a skewed series is split
into consecutive slices, the window runs per slice, and each slice is padded with the few lookback
rows it needs from earlier slices. Results match the unsliced window for any slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hazeline.operators.skew import SkewedKeys, find_skewed_keys

SLICE_COLUMN = "_slice"
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Series:
    """Rows that form one ordered series per key, with each row's slice ID in ``SLICE_COLUMN``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    heavy: SkewedKeys

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Series":
        """Split each series in ``df`` into slices; ``order_by`` is ascending with nulls first.

        ``df`` is scanned more than once, so it should be materialized. Rows that tie on
        ``order_by`` stay in one slice, so it should end with an ID column.
        """
        skewed_keys = find_skewed_keys(df, keys)
        slice_id = (
            _assign_slice_id(df, [*keys, *order_by], skewed_keys)
            if skewed_keys
            else F.lit(0)
        )
        return cls(df.withColumn(SLICE_COLUMN, slice_id), keys, order_by, skewed_keys)

    @property
    def within_slice(self) -> WindowSpec:
        """The window over one slice, in series order."""
        # Omit the slice ID when it is constant, so a later groupBy on the keys avoids a shuffle.
        partition_cols = [*self.keys, SLICE_COLUMN] if self.heavy else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def earlier_slices(self) -> WindowSpec:
        """The window over all preceding slices, for a DataFrame with one row per slice."""
        window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def look_back(
        self,
        columns: Sequence[str],
        depth: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to the rows and an ordered window, as if the series were unsliced.

        A row's result may depend on the last ``depth`` non-null values preceding it in each of
        ``columns``, but on nothing older.
        """
        if not self.heavy:
            return transform(self.rows, self.within_slice).drop(SLICE_COLUMN)
        lookback_df = self._rows_lent_to_later_slices(columns, depth).withColumn(
            "_lent", F.lit(True)
        )
        padded_df = self.rows.withColumn("_lent", F.lit(False)).unionByName(lookback_df)
        return (
            transform(padded_df, self.within_slice)
            .filter(~F.col("_lent"))
            .drop(SLICE_COLUMN, "_lent")
        )

    def with_previous(self, column: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the previous non-null value of ``column``."""

        def add_lag(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn(
                output_col, F.expr(f"lag(`{column}`) IGNORE NULLS").over(window)
            )

        return self.look_back([column], 1, add_lag)

    def with_earlier_max(self, column: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the maximum of ``column`` over all preceding rows."""
        preceding_max = F.max(column).over(
            self.within_slice.rowsBetween(Window.unboundedPreceding, -1)
        )
        if not self.heavy:
            return self.rows.withColumn(output_col, preceding_max).drop(SLICE_COLUMN)
        # Pad each slice with one lookback row. Its other columns are null, so it sorts first.
        lookback_df = (
            self.rows.filter(self.heavy.holds_row())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.max(column).alias(column))
            .withColumns(
                {column: F.max(column).over(self.earlier_slices), "_lent": F.lit(True)}
            )
        )
        padded_df = self.rows.unionByName(lookback_df, allowMissingColumns=True)
        return (
            padded_df.withColumn(output_col, preceding_max)
            .filter(F.col("_lent").isNull())
            .drop(SLICE_COLUMN, "_lent")
        )

    def with_running_sum(self, column: str, running: str, total: str) -> DataFrame:
        """Add the running sum of ``column``, including ties, and its total over the series.

        The keys must not be null.
        """
        df = self.rows.withColumn(running, F.sum(column).over(self.within_slice))
        series_total = F.sum(column).over(Window.partitionBy(*self.keys))
        if not self.heavy:
            return df.withColumn(total, series_total).drop(SLICE_COLUMN)
        preceding_sum = F.coalesce(F.sum(column).over(self.earlier_slices), F.lit(0))
        slice_sums_df = (
            self.rows.groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.sum(column).alias(column))
            .select(
                *self.keys,
                SLICE_COLUMN,
                preceding_sum.alias("_earlier"),
                series_total.alias(total),
            )
        )
        return (
            df.join(slice_sums_df, [*self.keys, SLICE_COLUMN])
            .withColumn(running, F.col(running) + F.col("_earlier"))
            .drop(SLICE_COLUMN, "_earlier")
        )

    def tails(self, columns: Sequence[str], depth: int) -> DataFrame:
        """Return the trailing rows of each series that rows appended later can depend on.

        These are the last row and the rows with the last ``depth`` non-null values of each column.
        """
        df = self.rows
        if self.heavy:
            df = self._tails_per(df, [*self.keys, SLICE_COLUMN], columns, depth)
        return self._tails_per(df, self.keys, columns, depth).drop(SLICE_COLUMN)

    def _tails_per(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        columns: Sequence[str],
        depth: int,
    ) -> DataFrame:
        desc_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*[F.desc(name) for name in self.order])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        recency_conditions = [
            F.col(name).isNotNull() & (F.count(name).over(desc_window) <= depth)
            for name in columns
        ]
        in_tail = reduce(or_, recency_conditions, F.row_number().over(desc_window) == 1)
        return df.withColumn("_in_tail", in_tail).filter("_in_tail").drop("_in_tail")

    def _rows_lent_to_later_slices(
        self, columns: Sequence[str], depth: int
    ) -> DataFrame:
        """Replicate each slice's tail into later slices until newer values supersede it."""
        skewed_df = self.rows.filter(self.heavy.holds_row())
        tails_df = self._tails_per(
            skewed_df, [*self.keys, SLICE_COLUMN], columns, depth
        )
        series_window = Window.partitionBy(*self.keys)
        last_slice = F.max(SLICE_COLUMN).over(series_window)

        def get_last_dependent_slice(name: str) -> Column:
            superseding_slice = F.expr(
                f"lead(nvl2(`{name}`, {SLICE_COLUMN}, NULL), {depth}) IGNORE NULLS"
            )
            end_slice = F.coalesce(
                superseding_slice.over(series_window.orderBy(*self.order)), last_slice
            )
            return F.when(F.col(name).isNotNull(), end_slice)

        return (
            tails_df.withColumn(
                "_until",
                F.greatest(
                    F.col(SLICE_COLUMN), *map(get_last_dependent_slice, columns)
                ),
            )
            .filter(F.col("_until") > F.col(SLICE_COLUMN))
            .withColumn(
                SLICE_COLUMN, F.explode(F.sequence(F.col(SLICE_COLUMN) + 1, "_until"))
            )
            .drop("_until")
        )


def _assign_slice_id(
    df: DataFrame, columns: Sequence[str], skewed_keys: SkewedKeys
) -> Column:
    """Assign slice IDs within skewed series by binary search over evenly spaced range boundaries.

    The boundaries come from a sample whose size scales with the slice count, not the row count.
    They are embedded in the plan as a literal, so every scan and task retry assigns the same IDs.
    """
    sort_key = F.struct(*columns)
    fraction = min(1.0, SAMPLES_PER_SLICE / skewed_keys.piece_rows)
    stride = min(SAMPLES_PER_SLICE, skewed_keys.piece_rows)
    sample_df = (
        df.filter(skewed_keys.holds_row()).select(*columns).sample(fraction, seed=0)
    )
    sampled_bounds = F.filter(
        F.sort_array(F.collect_list(sort_key)), lambda _, i: i % stride == 0
    )
    bounds_json, num_bounds = sample_df.agg(
        F.to_json(sampled_bounds), F.size(sampled_bounds)
    ).first()
    bounds = F.from_json(F.lit(bounds_json), ArrayType(sample_df.schema))

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = F.lit([2**bit for bit in range(num_bounds.bit_length(), -1, -1)])
    return F.when(
        skewed_keys.holds_row(), F.aggregate(steps, F.lit(0), advance_index)
    ).otherwise(0)
