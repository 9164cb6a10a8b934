"""User-facing exceptions."""


class InputError(ValueError):
    """Raised when an input is missing, empty or lacks data that the job requires."""
