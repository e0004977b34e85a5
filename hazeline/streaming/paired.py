"""Streaming jobs that join the two live feeds on city and timestamp, using only on-time rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.weather import is_valid
from hazeline.operators.clean import mask_sentinels
from hazeline.operators.moments import (
    join_moments,
    merge_moments,
    aggregate_pair_moments,
    pearson,
    aggregate_report_moments,
    aggregate_moments,
    aggregate_unpivoted_moments,
)
from hazeline.operators.skew import Dealer
from hazeline.schema import MEASURES
from hazeline.session import run_concurrently
from hazeline.sources.store import Transaction
from hazeline.streaming.arrivals import (
    WATERMARK_DELAY,
    STATE_PARTITION_SECONDS,
    filter_on_time,
    state_partition_id,
)
from hazeline.streaming.job import RESULT, StoringJob
from hazeline.workspace import create_scratch_folder, write_table


class PairingJob(StoringJob):
    """Base class for jobs on the union of both feeds, where weather reports have a null ``aqi``.

    Data that may still match is buffered in the ``WEATHER`` and ``AIR`` state tables. A micro-batch
    reads and rewrites only the partitions that cover its timestamps. A partition is evicted once
    both feeds have advanced so far past it that it can receive no more rows.
    """

    WEATHER: str
    AIR: str
    INSTANT = ("cityname", "ts")

    def _advance(
        self, txn: Transaction, df: DataFrame
    ) -> tuple[dict[str, list[int]], float]:
        """Record feed progress; return each feed's affected partitions and the eviction cutoff."""
        state_table = F.when(F.isnull("aqi"), self.WEATHER).otherwise(self.AIR)
        affected_parts = {self.WEATHER: [], self.AIR: []}
        latest_parts = txn.progress.setdefault("newest_parts", {})
        for table, part in (
            df.select(state_table, state_partition_id(F.col("ts"))).distinct().collect()
        ):
            affected_parts[table].append(part)
            latest_parts[table] = max(part, latest_parts.get(table, part))
        min_latest_part = min(
            latest_parts.get(table, -math.inf) for table in affected_parts
        )
        return (
            affected_parts,
            min_latest_part - WATERMARK_DELAY // STATE_PARTITION_SECONDS,
        )

    def _keep_open(
        self, txn: Transaction, table: str, df: DataFrame, cutoff: float
    ) -> None:
        """Evict state partitions below ``cutoff``, and replace the others present in ``df``."""
        partition_id = state_partition_id(F.col("ts"))
        txn.drop_parts(table, [part for part in txn.parts(table) if part < cutoff])
        txn.replace_parts(table, df.filter(partition_id >= cutoff), partition_id)


class LiveJoin(PairingJob):
    """Join reports to valid readings on city and timestamp, regardless of arrival order.

    Only rows that can still match after their micro-batch are kept as state, so a large backlog
    costs about as much as a batch join. Spark's stream-stream join would hold all of it in memory.
    """

    COLUMNS = (
        "obs_id BIGINT, reading_id BIGINT, cityname STRING, ts BIGINT, aqi INT, "
        "temp INT, dewpt INT, visby INT, windspd INT, cloudhigh INT, winddir INT"
    )
    WEATHER, AIR = "open_reports", "open_readings"
    # A micro-batch has few distinct join keys, so salt a key long before it would fill a task.
    REPORT_COST = 1000

    def transform(self, reports_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        weather_df = filter_on_time(reports_df).select(
            *self.INSTANT, "obs_id", *MEASURES
        )
        aqi_df = filter_on_time(readings_df.filter(is_valid("aqi"))).select(
            *self.INSTANT, "reading_id", "aqi"
        )
        return mask_sentinels(weather_df, MEASURES).unionByName(
            aqi_df, allowMissingColumns=True
        )

    def apply(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        with create_scratch_folder(self.spark, "batch") as scratch:
            staged_df = write_table(batch_df, f"{scratch.path}/rows")
            affected_parts, cutoff = self._advance(txn, staged_df)
            weather_df = staged_df.filter("aqi IS NULL").drop("reading_id", "aqi")
            aqi_df = staged_df.filter("aqi IS NOT NULL").drop("obs_id", *MEASURES)

            # Incremental join: new reports with all readings, plus stored reports with new readings.
            delta_df = self._pairs(
                weather_df,
                txn.stored_and(self.AIR, aqi_df, affected_parts[self.WEATHER]),
            )
            if txn.has(self.WEATHER):
                stored_weather_df = txn.read(self.WEATHER, affected_parts[self.AIR])
                candidate_aqi_df = aqi_df.filter(
                    state_partition_id(F.col("ts")).isin(txn.parts(self.WEATHER))
                )
                delta_df = delta_df.unionByName(
                    self._pairs(stored_weather_df, candidate_aqi_df)
                )

            def update_state(table: str, new_df: DataFrame) -> None:
                state_df = txn.stored_and(table, new_df, affected_parts[table])
                self._keep_open(txn, table, state_df, cutoff)

            run_concurrently(
                self.spark,
                lambda: txn.append(RESULT, delta_df),
                lambda: update_state(self.WEATHER, weather_df),
                lambda: update_state(self.AIR, aqi_df),
            )

    def _pairs(self, weather_df: DataFrame, aqi_df: DataFrame) -> DataFrame:
        salter = Dealer.of(weather_df, self.INSTANT, self.REPORT_COST)
        joined_df = salter.deal(weather_df, "obs_id").join(
            salter.copy(aqi_df).hint("merge"), salter.keys
        )
        return joined_df.select(*weather_df.columns, "reading_id", "aqi")


class RunningCorrelation(PairingJob):
    """Per-city correlation of each measure with AQI, over all pairs since the feeds began.

    A pair with a missing measure is skipped for that measure only. The state holds pair moments per
    city and each feed's moments per timestamp; raw rows are not stored and pairs never materialized.
    """

    COLUMNS = "cityname STRING, measure STRING, n BIGINT, cr DOUBLE"
    WEATHER, AIR, SUMS = "weather_sums", "aqi_sums", "pair_sums"
    GROUPS = ("cityname", "measure")

    def transform(self, reports_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        weather_df = mask_sentinels(filter_on_time(reports_df), MEASURES).select(
            "cityname", "ts", *MEASURES
        )
        aqi_df = filter_on_time(readings_df.filter(is_valid("aqi"))).select(
            "cityname", "ts", "aqi"
        )
        return weather_df.unionByName(aqi_df, allowMissingColumns=True)

    def apply(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        with create_scratch_folder(self.spark, "batch") as scratch:
            staged_df = write_table(batch_df, f"{scratch.path}/rows")
            affected_parts, cutoff = self._advance(txn, staged_df)
            reports_df = staged_df.filter("aqi IS NULL").drop("aqi")
            unexpired_df = reports_df.filter(state_partition_id(F.col("ts")) >= cutoff)
            weather_moments_df = aggregate_unpivoted_moments(
                unexpired_df, self.INSTANT, MEASURES
            )
            aqi_moments_df = aggregate_moments(
                staged_df.filter("aqi IS NOT NULL"), self.INSTANT, ["aqi"]
            )

            # Incremental join: new reports with all readings, plus stored reports with new readings.
            all_aqi_moments_df = txn.stored_and(
                self.AIR, aqi_moments_df, affected_parts[self.WEATHER]
            )
            delta_df = self._report_sums(reports_df, all_aqi_moments_df)
            if txn.has(self.WEATHER):
                stored_weather_df = txn.read(self.WEATHER, affected_parts[self.AIR])
                candidate_aqi_df = aqi_moments_df.filter(
                    state_partition_id(F.col("ts")).isin(txn.parts(self.WEATHER))
                )
                delta_df = delta_df.unionByName(
                    aggregate_pair_moments(
                        stored_weather_df, candidate_aqi_df, ["cityname"], self.GROUPS
                    )
                )

            def update_state(table: str, moments_df: DataFrame, *keys: str) -> None:
                state_df = merge_moments(
                    txn.stored_and(table, moments_df, affected_parts[table]), keys
                )
                self._keep_open(txn, table, state_df, cutoff)

            run_concurrently(
                self.spark,
                lambda: self._add_pairs(txn, delta_df),
                lambda: update_state(
                    self.WEATHER, weather_moments_df, *self.INSTANT, "measure"
                ),
                lambda: update_state(self.AIR, aqi_moments_df, *self.INSTANT),
            )

    def _report_sums(
        self, reports_df: DataFrame, aqi_moments_df: DataFrame
    ) -> DataFrame:
        """Aggregate pair moments from raw reports, unpivoting the measures only after the join."""
        salter = Dealer.of(reports_df, ["cityname"])
        salted_df = salter.deal(reports_df, "ts", *MEASURES).hint("merge")
        measure_map = F.create_map(
            *[item for name in MEASURES for item in (F.lit(name), name)]
        )
        joined_df = join_moments(salted_df, salter.copy(aqi_moments_df), salter.keys)
        unpivoted_df = joined_df.select(
            "*", F.explode(measure_map).alias("measure", "value")
        )
        return aggregate_report_moments(
            unpivoted_df, self.GROUPS, ["value"], counted="value IS NOT NULL"
        )

    def _add_pairs(self, txn: Transaction, delta_df: DataFrame) -> None:
        txn.replace(
            self.SUMS, merge_moments(txn.stored_and(self.SUMS, delta_df), self.GROUPS)
        )
        correlations_df = pearson(txn.read(self.SUMS), self.GROUPS, [("aqi", "value")])
        txn.replace(RESULT, correlations_df.drop("x", "y"))
