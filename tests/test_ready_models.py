"""Models are yielded as they become ready, so a slow fit does not block results from other models."""

import threading

from filmlake.films.features import NoFilmsError
from filmlake.models.library import ModelLibrary
from tests.films import make_sample_catalogue


def test_fast_model_is_yielded_while_slow_model_is_fitting(spark, monkeypatch):
    library = ModelLibrary(make_sample_catalogue(spark))
    fast_model_received = threading.Event()

    def fake_fit(name):
        if name == "logistic":
            raise NoFilmsError(name)
        assert name == "knn" or fast_model_received.wait(30)
        return name

    monkeypatch.setattr(library, "fit", fake_fit)
    with library.as_ready(["revenue_boosting", "logistic", "knn"]) as models:
        assert next(models) == "knn"
        fast_model_received.set()
        assert list(models) == ["revenue_boosting"]
