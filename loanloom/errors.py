"""Exceptions for data errors, as opposed to cluster failures."""


class InputError(ValueError):
    """A file, column or value is missing or invalid."""


class SplitError(ValueError):
    """The data cannot be split into the requested train and test sets."""
