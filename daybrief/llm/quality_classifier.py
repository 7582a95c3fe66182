"""Score document quality with an additive model over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.llm.additive_model import AdditiveModel, fit_additive_model
from daybrief.llm.arrays import from_rows, to_rows
from daybrief.llm.corpus import hash_sample, select_id_and_text
from daybrief.llm.tasks import Columns, chunks, map_chunks
from daybrief.llm.text_features import FEATURES, feature_matrix
from daybrief.llm.texts import Texts
from daybrief.session import ship_package

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 100_000


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a model to predict ``quality`` (0 or 1) in ``labels`` from document text alone.

    At most ``max_rows`` labels are used, sampled by a hash of ``doc_id``, which bounds the data
    broadcast and collected. Labels that are null, not 0 or 1, or have no matching document are
    ignored. Ids are deduplicated, keeping the lowest label. If no valid labels remain, the model
    accepts every document.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("label"))
    )
    sample = hash_sample(valid_labels, "doc_id", max_rows)

    def extract_features(chunk: pa.Table) -> Columns:
        features = to_rows(feature_matrix(Texts.of(chunk["text"])))
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "features": features,
        }

    labelled = select_id_and_text(documents).join(F.broadcast(sample), "doc_id")
    examples = (
        map_chunks(
            labelled, extract_features, "doc_id long, label int, features array<double>"
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    train_features = from_rows(examples["features"], len(FEATURES))
    return fit_additive_model(train_features, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if >= ``threshold``).

    Null text is scored as empty, and long text is never truncated. Identical texts get identical
    scores. Duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output.
    """
    scored = documents.select("doc_id", _score_column(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with all columns and without a shuffle.

    Null text is scored as empty, so null and empty texts are either both kept or both dropped.
    """
    return documents.filter(_score_column(documents, model) >= threshold)


def _score_column(documents: DataFrame, model: AdditiveModel) -> Column:
    ship_package(documents.sparkSession)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        features = [
            feature_matrix(Texts.of(chunk[0]))
            for chunk in chunks(pa.table({"text": texts}))
        ]
        return pa.array(model.probabilities(np.concatenate(features)))

    return predict_quality(F.col("text").cast("string"))
