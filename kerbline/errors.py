"""Custom exceptions raised by kerbline jobs."""


class InputError(ValueError):
    """Raised when an input table or file has an invalid schema, header, keys or size."""


class ConfigurationError(RuntimeError):
    """Raised when the Spark session or an output directory is misconfigured for the job."""
