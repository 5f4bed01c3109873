"""Persist fitted models in a shared directory so they can be reused without refitting."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol, Self

from pyspark.sql import SparkSession

from filmlake.storage import list_child_names, create_marker, path_exists

_COMPLETE_MARKER = "_COMPLETE"


class PersistableModel(Protocol):
    """A fitted model that can be saved to a new directory and loaded from it."""

    def write(self, path: str) -> None: ...

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self: ...


@dataclass(frozen=True)
class ModelStore:
    """Versioned model storage with the layout ``<root>/<name>/<version>/``.

    Each save creates a new version and writes its completion marker last. The store is append-only, so
    a failed write leaves the previous version active and never affects files that running jobs are reading.
    """

    spark: SparkSession
    root: str

    def latest_version(self, name: str) -> str | None:
        """Return the latest complete version of a model, or ``None`` if there is none."""
        versions = reversed(list_child_names(self.spark, f"{self.root}/{name}"))
        return next(
            (
                v
                for v in versions
                if path_exists(self.spark, f"{self.root}/{name}/{v}/{_COMPLETE_MARKER}")
            ),
            None,
        )

    def save(self, name: str, model: PersistableModel) -> str:
        """Save a model as a new version and return the version ID."""
        return self.add_version(name, model.write)

    def add_version(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new version's path, mark the version complete and return its ID."""
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.root}/{name}/{version}")
        create_marker(self.spark, f"{self.root}/{name}/{version}/{_COMPLETE_MARKER}")
        return version

    def load[M: PersistableModel](self, name: str, kind: type[M]) -> M:
        """Load the latest complete version of a model."""
        version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"no fitted model {name!r} in {self.root}")
        return kind.read(self.spark, f"{self.root}/{name}/{version}")

    def fit_or_load[M: PersistableModel](
        self, name: str, kind: type[M], fit_fn: Callable[[], M]
    ) -> M:
        """Load a model, or fit and save it if no complete version exists."""
        if self.latest_version(name) is not None:
            return self.load(name, kind)
        model = fit_fn()
        self.save(name, model)
        return model
