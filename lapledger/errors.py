"""Exceptions raised by jobs for invalid input and failed model fits."""


class InputError(ValueError):
    """Raised when the input is invalid; the message describes the problem."""


class ConvergenceError(RuntimeError):
    """Raised when a model fit fails to converge. Its weights must not be used."""
