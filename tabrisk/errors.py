"""Exceptions raised by tabrisk jobs."""

from collections.abc import Mapping, Sequence


class TabriskError(Exception):
    """Base class for input and configuration errors that the caller must resolve."""


class MissingFeatureError(TabriskError):
    """The input is missing features required by the model."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        super().__init__(
            f"missing features: {list(missing)}; available columns: {list(available)}"
        )
        self.missing = list(missing)


class ClassCountError(TabriskError):
    """A class has too few rows for splitting or training."""

    def __init__(self, counts: Mapping[str, int], minimum: int):
        super().__init__(
            f"every level needs at least {minimum} row(s); class counts: {dict(counts)}"
        )
        self.counts = dict(counts)


class BundleNotFoundError(TabriskError):
    """No model bundle is stored under the requested name."""


class UnusableBundleError(TabriskError):
    """A model bundle is missing a component required for scoring."""


class ConvergenceError(TabriskError):
    """Training did not converge within the iteration limit."""

    def __init__(self, n_iterations: int):
        super().__init__(
            f"a model is still short of its optimum after {n_iterations} passes"
        )


class BinCountError(TabriskError):
    """A histogram would have more bins than can be indexed."""
