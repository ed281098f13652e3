"""String length checks. Lengths and limits are measured in code points."""


def longer_than_sql(text_expr: str, limit: int) -> str:
    """Build a SQL predicate for text longer than ``limit``. A cheap byte-length check rules out most values first."""
    return (
        f"(octet_length({text_expr}) > {limit:d} AND length({text_expr}) > {limit:d})"
    )
