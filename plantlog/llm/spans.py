"""Replacing parts of texts in one pass, however long the text and however many its parts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replaced(text: str, starts: np.ndarray, stops: np.ndarray, marks: np.ndarray) -> str:
    """``text`` with a mark in place of each span.  Spans are in order; one that starts within an earlier one gets no mark."""
    out, at = [], 0
    for start, stop, mark in zip(starts.tolist(), stops.tolist(), marks):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, stop)
    return "".join([*out, text[at:]])


@F.pandas_udf(T.StringType())
def _replaced(text: pd.Series, starts: pd.Series, stops: pd.Series, marks: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else replaced(t, *own) for t, *own in zip(text, starts, stops, marks)], dtype=object)


def replace_spans(text: Column, spans: Column, mark: Column | str = "") -> Column:
    """The text with each ``(start, stop)`` of ``spans``, in characters, replaced by ``mark`` of that span.

    ``mark`` is a text, or an array with one for each span.  A text whose ``spans`` are
    null stays as it is, and never leaves the JVM.
    """
    marks = F.transform(spans, lambda s: F.lit(mark)) if isinstance(mark, str) else mark
    touched = F.when(spans.isNotNull(), text)
    return F.when(spans.isNull(), text).otherwise(_replaced(touched, spans["start"], spans["stop"], marks))
