"""Default risk of open loans by a stored model.

A stored model is a folder with the fitted classifier and what its features need:
the training data's medians and category levels. Scoring reads that folder only.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import parsing as P
from loanbook.operators import clean as C
from loanbook.operators import features as FX
from loanbook.operators import models as MD
from loanbook.plans import train
from loanbook.session import dataset_dir
from loanbook.sources import store
from loanbook.sources import tables as T


def store_model(prep: MD.Prepared, model: GBTClassificationModel, path: str) -> str:
    """Writes a model fitted on all features to the new folder ``path``."""
    model.save(f"{path}/classifier")
    needs = json.dumps({"levels": prep.levels, "medians": prep.medians})
    prep.matrix.sparkSession.createDataFrame([(needs,)], "needs string").coalesce(1).write.parquet(f"{path}/needs")
    return path


def score_loans(spark: SparkSession, model_path: str, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(loan_id, score, flagged) for every row of ``rows``, which has loan and borrower columns.
    Gaps take the stored medians; an unseen category counts as the left-out base level."""
    needs = json.loads(spark.read.parquet(f"{model_path}/needs").first()["needs"])
    matrix = FX.apply_matrix(FX.model_columns(rows), needs["levels"], needs["medians"])
    scored = GBTClassificationModel.load(f"{model_path}/classifier").transform(
        matrix.select("loan_id", array_to_vector("features").alias("features")))
    return (scored.select("loan_id", vector_to_array("probability")[1].alias("score"))
            .withColumn("flagged", F.col("score") >= threshold))


def stored_model(spark: SparkSession, data_dir: str) -> str:
    """Folder of the boosted model for the present state of the book's tables.

    Models are registered on shared storage by that state, so any later session finds
    the one that was fitted first. A folder counts once its last file is written; if
    two sessions fit at once, both models stay and the first by name is used.
    """
    state = repr([T.table_state(spark, data_dir, name) for name in ("loans", "borrowers")])
    registered = dataset_dir(spark, data_dir, "models", hashlib.sha1(state.encode()).hexdigest())
    complete = [f for f in store.subfolders(spark, registered) if store.table_exists(spark, f"{f}/needs/_SUCCESS")]
    if complete:
        return min(complete)
    return store_model(train.prepared(spark, data_dir), train.fitted(spark, data_dir, MD.BOOSTING, False), f"{registered}/{uuid.uuid4().hex}")


def open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan and borrower columns of the raw file's loans without an outcome."""
    rows = T.loan_file(spark, data_dir).where(P.starts_with_digit("id") & ~C.is_completed("loan_status"))
    return rows.select(*C.book_columns(F.lit(None).cast("string")))


def score_open_loans(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Scores the raw file's loans without an outcome by a model of the completed ones.
    The model is fitted and stored once for a state of the book's tables."""
    return score_loans(spark, stored_model(spark, data_dir), open_loans(spark, data_dir), threshold)


def decline_reasons(spark: SparkSession, data_dir: str, threshold: float = 0.5, most: int = 4) -> DataFrame:
    """For each open loan that the logistic model flags, the features that raise its risk most."""
    model = train.fitted(spark, data_dir, MD.LOGISTIC, False)
    return MD.decline_reasons(train.prepared(spark, data_dir), model, open_loans(spark, data_dir), threshold, most)
