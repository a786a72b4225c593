"""Exceptions raised when a job's input is missing or invalid."""


class InputError(Exception):
    """An input is missing or invalid; the message says which and why."""


class MissingInputError(InputError):
    """A table, file or model was not found at the expected location."""


class MissingColumnError(InputError):
    """A table is missing a required column."""


class TooLargeError(InputError):
    """A table that must be small, such as a model or a report table, exceeds its size limit."""


class UnmanagedOutputError(InputError):
    """An output would overwrite a file or folder that this library didn't write."""


class ChangedInputError(InputError):
    """A job would resume from results that were built from different input."""
