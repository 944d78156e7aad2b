"""Helpers for inspecting Spark query plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffles in the physical plan whose input includes ``column``."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", explain_plan(df, "formatted")
    )
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)
