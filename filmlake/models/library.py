"""Lazily fit or load the models for a catalogue."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from filmlake import __version__
from filmlake.films.catalogue import Catalogue
from filmlake.films.features import NoFilmsError
from filmlake.models.clustering import Clusterings
from filmlake.models.recommender import Recommender
from filmlake.models.specs import SPECS, ModelSpec, Task
from filmlake.models.store import ModelStore
from filmlake.models.training import LabelledDataset, FittedModel
from filmlake.operators.bounded import create_local_df
from filmlake.serving.titles import TitleIndex
from filmlake.session import OnceCache, as_finished, map_concurrently
from filmlake.sources.tables import FILM_TABLE, hash_file_metadata, read_optional_table
from filmlake.storage import get_shared_dir

TITLES = "titles"
RECOMMENDER = "tfidf"
CLUSTERINGS = "clusterings"
MODEL_NAMES = (TITLES, RECOMMENDER, CLUSTERINGS, *SPECS)

type Model = TitleIndex | Recommender | Clusterings | FittedModel

_MODEL_CLASSES = {
    TITLES: TitleIndex,
    RECOMMENDER: Recommender,
    CLUSTERINGS: Clusterings,
} | dict.fromkeys(SPECS, FittedModel)
_SOURCE_TABLES = (FILM_TABLE, "movie_keywords", "movie_credits", "stop_words")

_log = logging.getLogger(__name__)


class ModelLibrary:
    """Lazy model cache. With a ``store``, existing models are loaded from it and newly fitted ones are saved to it."""

    def __init__(
        self,
        catalogue: Catalogue,
        stop_words: DataFrame | None = None,
        store: ModelStore | None = None,
    ):
        self.catalogue = catalogue
        self._stop_words, self.store = stop_words, store
        self._once = OnceCache()

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> ModelLibrary:
        """Create a library for ``data_dir``, persisting its models to ``model_dir`` if provided."""
        store = ModelStore(spark, model_dir) if model_dir else None
        return cls(
            Catalogue.read(spark, data_dir),
            read_optional_table(spark, data_dir, "stop_words"),
            store,
        )

    @classmethod
    def stored(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> ModelLibrary:
        """Like ``open``, but default to a store in the shared directory so jobs on the same data reuse models.

        The default path is a hash of the package version, model settings and source file metadata,
        so changing any of them creates a new store.
        """
        if model_dir is None:
            settings = [
                (spec.name, spec.settings, spec.seed) for spec in SPECS.values()
            ]
            cache_key = repr(
                (
                    __version__,
                    settings,
                    hash_file_metadata(spark, data_dir, _SOURCE_TABLES),
                )
            )
            model_dir = f"{get_shared_dir(spark)}/models-{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}"
        return cls.open(spark, data_dir, model_dir)

    def get(self, name: str) -> Model:
        """Return a model, fitting or loading it on first use. ``name`` must be in ``MODEL_NAMES``."""
        if name not in MODEL_NAMES:
            raise KeyError(
                f"unknown model {name!r}; choose from {', '.join(MODEL_NAMES)}"
            )
        if self.store is None:
            return self._once(name, lambda: self.fit(name))
        return self._once(
            name,
            lambda: self.store.fit_or_load(
                name, _MODEL_CLASSES[name], lambda: self.fit(name)
            ),
        )

    def available(self, names: Iterable[str]) -> list[Model]:
        """Fit or load the named models concurrently, skipping any that have no training data."""
        models = map_concurrently(
            self.catalogue.records.sparkSession, self._if_available, names
        )
        return [model for model in models if model is not None]

    @contextmanager
    def as_ready(self, names: Iterable[str]) -> Iterator[Iterator[Model]]:
        """Provide the ``available`` models in completion order, so callers can start before the slowest finishes."""
        with as_finished(
            self.catalogue.records.sparkSession, self._if_available, names
        ) as models:
            yield (model for model in models if model is not None)

    def train(
        self, names: Iterable[str] = MODEL_NAMES, refit: bool = False
    ) -> dict[str, Exception]:
        """Fit and save the named models missing from the store, or all of them if ``refit`` is set.

        A failure in one model does not abort the others. Returns the exceptions keyed by model name.
        """
        if self.store is None:
            raise ValueError("training needs a model store to save to")

        def try_fit_and_save(name: str) -> Exception | None:
            try:
                self.store.save(name, self.fit(name))
            except Exception as error:
                _log.exception("fitting %s failed", name)
                return error
            return None

        pending_names = [
            name for name in names if refit or self.store.latest_version(name) is None
        ]
        errors = map_concurrently(self.store.spark, try_fit_and_save, pending_names)
        return {
            name: error
            for name, error in zip(pending_names, errors)
            if error is not None
        }

    def loaded(self, names: Iterable[str]) -> dict[str, Model]:
        """Load the named models from the store, training missing ones first. Skip any that fail to fit or load."""

        def try_load(name: str) -> Model | None:
            try:
                return (
                    None
                    if self.train([name])
                    else self.store.load(name, _MODEL_CLASSES[name])
                )
            except Exception:
                _log.exception("loading %s failed", name)
                return None

        names = list(names)
        models = map_concurrently(self.catalogue.records.sparkSession, try_load, names)
        return {name: model for name, model in zip(names, models) if model is not None}

    def from_store(self, name: str) -> Model:
        """Return a stored model, training it first if it is missing. Training errors are re-raised."""
        if failures := self.train([name]):
            raise failures[name]
        return self.get(name)

    def fit(self, name: str) -> Model:
        """Fit a model from scratch, bypassing the store."""
        if name == TITLES:
            return TitleIndex.build(self.catalogue.records)
        if name == RECOMMENDER:
            return Recommender.fit(self.catalogue, self._stop_words)
        if name == CLUSTERINGS:
            return Clusterings.fit(self._facts())
        return self.fit_spec(SPECS[name])

    def fit_spec(self, spec: ModelSpec) -> FittedModel:
        """Fit a predictive model from the given spec."""
        return FittedModel.fit(spec, self.examples(spec.task))

    def examples(self, task: Task) -> LabelledDataset:
        """Return the labelled, encoded dataset for a task."""
        return self._once(task, lambda: LabelledDataset.prepare(self._facts(), task))

    def _if_available(self, name: str) -> Model | None:
        try:
            return self.get(name)
        except NoFilmsError as error:
            _log.warning("%s is unavailable: %s", name, error)
            return None

    def _facts(self) -> DataFrame:
        return self._once("facts", lambda: self.catalogue.facts)


def list_models(store: ModelStore) -> DataFrame:
    """List every known model with its task, its public ``model_type`` and whether it is in the store."""
    rows = [
        (TITLES, "search", None),
        (RECOMMENDER, "recommendation", None),
        (CLUSTERINGS, "clustering", None),
    ]
    rows += [(spec.name, spec.task.name, spec.model_type) for spec in SPECS.values()]
    rows_with_status = [
        (*row, store.latest_version(row[0]) is not None) for row in rows
    ]
    return create_local_df(
        store.spark,
        rows_with_status,
        "model string, task string, model_type string, available boolean",
    )
