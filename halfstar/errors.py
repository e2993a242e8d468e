"""Exceptions raised when data violates a job's assumptions."""


class DataCheckError(ValueError):
    """An input or result failed a data quality check."""


class StaleOutputError(ValueError):
    """An output folder holds work that was done on other inputs or with other settings."""


def check_count(label: str, actual: int, expected: int) -> None:
    """Raise ``DataCheckError`` if the actual row count differs from the expected one."""
    if actual != expected:
        raise DataCheckError(f"{label}: found {actual} rows, expected {expected}")
