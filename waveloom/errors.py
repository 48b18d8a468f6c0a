"""Exceptions that report invalid input with actionable messages."""


class WaveloomError(Exception):
    """Base class for errors raised by this library."""


class RequestError(WaveloomError, ValueError):
    """Raised when a request, year, pattern or setting is invalid or unsupported."""


class ArchiveError(WaveloomError):
    """Raised when a file in the fixed-width archive is missing or invalid."""


class MetadataLimitError(WaveloomError):
    """Raised when a metadata table is too large to collect for planning."""
