"""Exceptions that abort a job."""


class HighwaterError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingOutputError(HighwaterError):
    """A required output of an upstream job is missing."""


class SchemaError(HighwaterError):
    """A table is missing a required column or contains a forbidden one."""


class LeakageError(HighwaterError):
    """A feature leaks the target."""


class IntegrityError(HighwaterError):
    """Stored model files do not match their checksum manifest."""


class PhaseError(HighwaterError):
    """A phase of an end-to-end run failed."""


class SettingsError(HighwaterError):
    """A setting is unknown or has an invalid value."""
