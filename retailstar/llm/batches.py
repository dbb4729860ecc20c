"""Apply a Python function to every value of a text column in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rows whose results are held at once in a Python worker.
ROWS = 500


def text_function(column: Column, fields: dict[str, str], prepare: Callable[[], Callable[[str | None], tuple[Any, ...]]]) -> Column:
    """A struct column with the values that a function gives for each text.

    ``fields`` names the values and their types. ``prepare`` runs once in every task and returns the function, so models and tables are loaded once.
    Other columns of the table never leave the JVM.
    """
    names, kind = list(fields), "struct<" + ",".join(f"{n}:{t}" for n, t in fields.items()) + ">"

    @F.pandas_udf(kind)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = prepare()
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                yield pd.DataFrame([function(t) for t in texts.iloc[at:at + ROWS]], columns=names)
            if texts.empty:
                yield pd.DataFrame(columns=names)

    return apply(column)
