"""Exceptions for expected job failures."""


class JobError(Exception):
    """Raised when a job cannot continue; the message gives the reason."""


class InputError(JobError):
    """Raised when an input is missing, is empty or has the wrong columns."""


class GateError(JobError):
    """Raised when a model or release fails its quality gate."""


class VerificationError(JobError):
    """Raised when an output fails post-write verification."""
