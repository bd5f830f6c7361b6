"""Exceptions raised when a job receives invalid input."""


class InputError(ValueError):
    """Raised when a source, a persisted stage output or a setting is invalid."""


class ContractError(InputError):
    """Raised when a model contract is invalid or a table violates it."""
