"""Look up a job function of the library by its name."""

from __future__ import annotations

from wardstat.plans import cohort, evaluation, features, measurements, reports, screening, streams, text, training

MODULES = (cohort, measurements, text, features, evaluation, training, streams, reports, screening)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
