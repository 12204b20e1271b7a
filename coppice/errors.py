"""Exceptions that jobs raise before they train, score or write anything."""


class CoppiceError(Exception):
    """Base class for errors that a caller can fix by changing a job's input."""


class InputError(CoppiceError, ValueError):
    """An input is missing or does not have the expected schema or format."""


class ModelLoadError(CoppiceError, LookupError):
    """A model URI does not resolve to a loadable model."""


class StoreError(CoppiceError, LookupError):
    """The requested item is not in the run store, or the store's state disallows the update."""
