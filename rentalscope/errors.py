"""Exceptions for job failures that require user action."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException

# JVM errors surface in Python as one of these two exception types.
SPARK_EXCEPTIONS = (CapturedException, Py4JJavaError)


class RentalScopeError(Exception):
    """Base class for all rentalscope errors."""


class InputError(RentalScopeError):
    """An input is missing, empty or unreadable."""


class MissingInputError(InputError, FileNotFoundError):
    """A source, dataset, model or report was not found at the expected path."""


class NoRentalsError(InputError, ValueError):
    """The input contains too few rentals for the job."""


class InvalidModelError(RentalScopeError, ValueError):
    """A saved model is incomplete or its components are incompatible."""


@contextmanager
def reading_input() -> Iterator[None]:
    """Convert Spark file read failures to ``InputError`` and propagate all other exceptions.

    Unrelated failures, such as out-of-memory errors, must not trigger a job's bad-input fallback.
    """
    try:
        yield
    except SPARK_EXCEPTIONS as error:
        read_errors = [
            line for line in str(error).splitlines() if "FAILED_READ_FILE" in line
        ]
        if not read_errors:
            raise
        raise InputError(read_errors[0].strip(": ")) from error
