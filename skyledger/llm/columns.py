"""Names for helper columns that leave a caller's own columns alone."""

from pyspark.sql import DataFrame


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``frame`` has such a column, in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
