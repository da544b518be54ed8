"""Drop documents by what an operator finds about them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

READ = ("doc_id", "text", "lang")  # columns that operators look at


def filter_documents(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], keep: Column | str) -> DataFrame:
    """Rows of ``docs`` for which ``keep`` holds after ``mark``, in its own columns.

    Columns have other names meanwhile, so those named like a result of ``mark`` stay too.
    """
    inner = [c if c.lower() in READ else f"_input_{i}" for i, c in enumerate(docs.columns)]
    return mark(docs.toDF(*inner)).where(keep).select(*inner).toDF(*docs.columns)
