"""Exceptions raised when a job's input or output fails validation."""


class InputError(ValueError):
    """An input is missing, empty, unreadable or does not match its declared expectations."""


class AcceptanceError(RuntimeError):
    """A computed result failed a check and must not be used."""
