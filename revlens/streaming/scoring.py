"""Score newly landed reviews with the saved classifier as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from ..functions.sentiment import Lexicon
from ..operators import model as model_ops
from .cleaning import clean_stream


def score_stream(landed: DataFrame, model: PipelineModel, lexicon: Lexicon) -> DataFrame:
    """Each distinct cleaned row scored once, when first seen."""
    cleaned = clean_stream(landed)
    data = model_ops.model_input(cleaned, lexicon)
    return model_ops.score(model, data).select("source_file", "row_key", "probability", "prediction")
