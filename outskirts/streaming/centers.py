"""Incrementally update cluster centers from live traffic, one update per day, without refitting on old data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from outskirts.functions.columns import received_date
from outskirts.model import ClusterModel
from outskirts.operators.blocks import cached_blocks
from outskirts.operators.passes import ClusterTotals, compute_cluster_totals
from outskirts.session import create_small_dataframe
from outskirts.sources.models import find_model, load_model, save_model


@dataclass(frozen=True, eq=False)
class _CurrentDayState:
    """The centers at the start of ``day``, and the running per-cluster totals for that day."""

    day: str
    centers: np.ndarray
    weights: np.ndarray
    updates: np.ndarray
    day_rows: np.ndarray
    day_sums: np.ndarray

    @classmethod
    def begin(
        cls, day: str, centers: np.ndarray, weights: np.ndarray, updates: np.ndarray
    ) -> _CurrentDayState:
        return cls(
            day,
            centers,
            weights,
            updates,
            np.zeros_like(weights),
            np.zeros_like(centers),
        )

    @classmethod
    def from_facts(cls, facts: dict[str, Any]) -> _CurrentDayState:
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in facts.items()
            }
        )

    def facts(self) -> dict[str, Any]:
        return {
            name: value.tolist() if isinstance(value, np.ndarray) else value
            for name, value in vars(self).items()
        }

    def plus(self, totals: ClusterTotals) -> _CurrentDayState:
        return replace(
            self,
            day_rows=self.day_rows + totals.rows,
            day_sums=self.day_sums + totals.vector_sums,
        )

    def applied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return centers, weights and update counts including the day's rows. Centers without rows are unchanged."""
        weights = self.weights + self.day_rows
        has_rows = self.day_rows > 0
        new_centers = (
            self.weights[:, None] * self.centers + self.day_sums
        ) / np.maximum(weights, 1)[:, None]
        return (
            np.where(has_rows[:, None], new_centers, self.centers),
            weights,
            self.updates + has_rows,
        )


@dataclass(frozen=True)
class MovingCenters:
    """Maintains a regular saved model at ``path/model`` whose centers are running means.

    All rows for a day are assigned using the start-of-day centers, even if the day spans several
    batches. Late rows that arrive after a later day has started count towards that later day.
    """

    spark: SparkSession
    path: str

    @property
    def model_path(self) -> str:
        return f"{self.path}/model"

    def start_from(self, model: ClusterModel, weights: Sequence[int]) -> None:
        """Save the initial centers and their row counts, unless a saved model already exists."""
        if find_model(self.spark, self.model_path) is None:
            self._save(
                model,
                _CurrentDayState.begin(
                    "", model.centers, np.array(weights), np.zeros(model.k, dtype=int)
                ),
            )

    def job(self, connections: DataFrame) -> DataStreamWriter:
        return connections.writeStream.foreachBatch(self.update).option(
            "checkpointLocation", f"{self.path}/progress"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch day by day. Progress is saved with the centers, so replays are idempotent."""
        model = load_model(self.spark, self.model_path)
        state = _CurrentDayState.from_facts(model.facts["open_day"])
        with cached_blocks(batch, model.spec, group=received_date()) as blocks:
            for (day,) in sorted(blocks.groups().collect()):
                if [batch_id, day] <= model.facts["applied_through"]:
                    continue
                if day > state.day:
                    state = _CurrentDayState.begin(day, *state.applied())
                state = state.plus(
                    compute_cluster_totals(
                        blocks.only([day]), {day: model.moved_to(state.centers)}
                    )[day]
                )
                self._save(model, state, [batch_id, day])

    def read(self) -> DataFrame:
        """Return each cluster's current ``center``, its ``weight`` and the number of days it received rows."""
        model = load_model(self.spark, self.model_path)
        clusters = zip(
            range(model.k),
            model.centers,
            model.facts["weights"],
            model.facts["updates"],
        )
        return create_small_dataframe(
            self.spark,
            clusters,
            "prediction int, center array<double>, weight long, updates int",
        )

    def _save(
        self,
        model: ClusterModel,
        state: _CurrentDayState,
        applied_through: Sequence[int | str] = (-1, ""),
    ) -> None:
        centers, weights, updates = state.applied()
        updated_model = model.moved_to(centers).with_facts(
            weights=weights.tolist(),
            updates=updates.tolist(),
            open_day=state.facts(),
            applied_through=applied_through,
        )
        save_model(self.spark, updated_model, self.model_path)
