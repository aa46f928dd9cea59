"""Document quality scores from a hashed word n-gram logistic regression.

Training reads a bounded sample of labelled documents in one task; scoring is a sparse dot product per document,
spread over the cluster.  Null and empty texts get the score of the intercept.  Rows whose label is null are not
learned from; without any labelled row every score is one half.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.frames import hashed_sample
from fxspark.llm.linear import Model, features, featurise, fit

#: Most labelled documents to learn from.
MAX_TRAINING_ROWS = 12_000


def train_quality(labelled: DataFrame, text: str, label: str, max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id") -> Model:
    """Learn label 1 against label 0 from about ``max_rows`` rows of ``labelled``."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, labels = [], []
        for batch in batches:
            rows += featurise(batch["text"])
            labels += batch["label"].tolist()
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows, labels, l1=3.0))]})

    rows = labelled.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna(subset=["label"])
    sample = hashed_sample(rows, ["id", "text"], max_rows).drop("id").repartition(1).sortWithinPartitions(F.xxhash64("text", "label"))
    found = sample.mapInPandas(learn, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit([], [])


def quality_score(model: Model, text: Column) -> Column:
    """Score of each text, 0 to 1; higher means that label 1 is likelier."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(features(t)) for t in texts], dtype="float64")

    return score(text)
