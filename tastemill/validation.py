"""Argument validation that runs before any Spark job starts."""


def require_positive(name: str, value: int) -> None:
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


def require_test_ratio(test_ratio: float) -> None:
    if not 0 < test_ratio < 1:
        raise ValueError(
            f"test_ratio must lie strictly between 0 and 1, not {test_ratio}"
        )
