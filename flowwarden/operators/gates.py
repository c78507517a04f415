"""Data quality checks that fail a job before it processes incomplete data."""


class RowCountError(RuntimeError):
    """Raised when a table or topic does not have the expected row count."""


def validate_row_count(dataset_name: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountError(
            f"{dataset_name} holds {actual} rows where {expected} are expected"
        )
