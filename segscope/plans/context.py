"""One segmentation run over a data folder: the shared intermediate tables.

A run builds, once and lazily, the tables every report reads: current
profiles, prepared rows, the score table of each axis, assignments and the
probability-quartile summary.  The inputs can be limited to some markets and
quarter ends; the filter is applied to the scans, so Parquet skips the other
row groups and files.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.functions.joins import as_local, persist_fresh
from segscope.operators import features as feat
from segscope.operators import reports as rep
from segscope.operators import scoring as sc
from segscope.operators.ingest import current_profiles
from segscope.session import tune_for_wide_plans
from segscope.sources import tables as tb
from segscope.spec import AXES, CUSTOMER_KEY, DEFAULT_PREP, HISTORY_YEARS, REFRESH_MONTHS, PrepSpec

COHORT = "is_high_streamer"
CENTROID_TABLES = {"genre": tb.GENRE_CENTROIDS, "habit": tb.HABIT_CENTROIDS}


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


class SegmentationRun:
    """Shared tables of one run; each property is computed on first use."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        markets=None,
        period_ends=None,
        link="inverse",
        spec: PrepSpec = DEFAULT_PREP,
        exact_quantiles: bool = True,
        profiles: DataFrame | None = None,
        months: int = REFRESH_MONTHS,
        years: int = HISTORY_YEARS,
        model: str | None = None,
    ):
        tune_for_wide_plans(spark)
        self.spark = spark
        self.root = root
        self.markets = None if markets is None else [int(m) for m in markets]
        self.period_ends = None if period_ends is None else [_as_date(d) for d in period_ends]
        self.link = link
        self.spec = spec
        self.exact = exact_quantiles
        self._profiles = profiles
        self.months = months
        self.years = years
        # Folder with the centroid tables, if not that of the other tables.
        self.model = model

    def with_model(self, folder: str) -> SegmentationRun:
        """A run over the same prepared rows with the centroids stored in ``folder``."""
        run = SegmentationRun(
            self.spark, self.root, self.markets, self.period_ends, self.link, self.spec, self.exact, self._profiles, self.months, self.years, folder
        )
        run.__dict__.update(current=self.current, prepared=self.prepared)
        return run

    def table(self, name: str) -> DataFrame:
        return tb.read_table(self.spark, self.root, name)

    def scoped(self, df: DataFrame, with_period: bool = True) -> DataFrame:
        """Rows of the run's markets and quarter ends only."""
        if self.markets is not None:
            df = df.where(F.col("marketplace_id").isin(self.markets))
        if with_period and self.period_ends is not None and "period_end" in df.columns:
            df = df.where(F.col("period_end").isin(self.period_ends))
        return df

    @cached_property
    def raw_profiles(self) -> DataFrame:
        raw = self._profiles if self._profiles is not None else self.table(tb.PROFILES)
        return self.scoped(raw)

    @cached_property
    def current(self) -> DataFrame:
        """Current profiles, persisted: statistics and rows are both read from them."""
        return persist_fresh(current_profiles(self.raw_profiles))

    @cached_property
    def prepared(self) -> DataFrame:
        return persist_fresh(feat.prepare_features(self.current, self.spec))

    def centroids(self, axis) -> DataFrame:
        """The run's centres; a table with ``period_end`` has centres for each quarter."""
        return self.scoped(tb.read_table(self.spark, self.model or self.root, CENTROID_TABLES[axis.name]))

    @cached_property
    def scores(self) -> dict[str, DataFrame]:
        """Long score table per axis: every prepared row against its market's centroids."""
        return {
            axis.name: sc.score_axis(
                self.prepared, self.centroids(axis), axis, self.link, carry=(COHORT, "country_code")
            )
            for axis in AXES
        }

    @cached_property
    def assigned(self) -> DataFrame:
        """One row per prepared customer: nearest segment and its probability per axis."""
        labels = []
        for axis in AXES:
            labels.append(
                sc.nearest_segment(self.scores[axis.name]).select(
                    *CUSTOMER_KEY,
                    "country_code",
                    COHORT,
                    F.col("segment_id").alias(axis.segment_column),
                    F.col("probability").alias(f"{axis.name}_probability"),
                )
            )
        genre, habit = labels
        joined = genre.join(habit.drop("country_code", COHORT), list(CUSTOMER_KEY), "inner")
        return persist_fresh(joined)

    @cached_property
    def own(self) -> DataFrame:
        return rep.own_probabilities(self.assigned)

    @cached_property
    def summary(self) -> DataFrame:
        """Quartile summary per market, quarter, axis, segment and cohort.

        It has one row per group, so it is inlined once (size-checked) and every
        report that joins it reads the same literal rows.
        """
        summary = rep.five_number_summary(self.own, exact=self.exact)
        return as_local(summary) or summary

    @cached_property
    def snapshot(self) -> DataFrame:
        return rep.label_snapshot(self.assigned, self.summary)

    def release(self) -> None:
        """Unpersist the tables this run persisted."""
        for name in ("current", "prepared", "assigned"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()
