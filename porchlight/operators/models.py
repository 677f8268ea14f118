"""Training and scoring a logistic model with Spark ML, with a deterministic holdout.

Rows are split by a hash of their id into five folds; fold 0 is held out
from training, so the split is stable across runs and cluster sizes.
Categorical columns are indexed and one-hot encoded, numeric columns are
standardised inside the estimator, and fitting runs distributed (L-BFGS
over partitions).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.sources.sink import write_table

HOLDOUT_FOLDS = 5


def holdout_flag(id_col: str, folds: int = HOLDOUT_FOLDS) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(folds)) == F.lit(0)


def fit_and_score(
    rows: DataFrame,
    id_col: str,
    label: str,
    numeric: list[str],
    categorical: list[str],
    out_col: str,
    reg: float = 0.01,
    work_table: str | None = None,
    holdout: Column | None = None,
) -> DataFrame:
    """Fit on labelled rows outside the holdout; score every row with P(label = 1).

    ``holdout`` tells which rows are held out (default: a fifth by hash of the id).
    Returns id, the label (NULL where unknown), the holdout flag and out_col.
    """
    prepared = rows.withColumns(
        {c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in categorical}
        | {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric}
        | {"holdout": holdout_flag(id_col) if holdout is None else holdout, label: F.col(label).cast("double")}
    )
    stages = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical
    ] + [
        OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=100),
    ]
    if work_table:
        # Training passes over the data many times; reading a written feature
        # table keeps a lost executor from recomputing every join upstream.
        write_table(prepared, work_table)
        prepared = prepared.sparkSession.read.parquet(work_table)
    train = prepared.where(~F.col("holdout") & F.col(label).isNotNull())
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(prepared)
    return scored.select(
        id_col, label, "holdout", vector_to_array("probability")[1].alias(out_col), "rawPrediction"
    )


def holdout_auc(scored: DataFrame, label: str) -> float:
    """Area under the ROC curve on the held-out, labelled rows."""
    held = scored.where(F.col("holdout") & F.col(label).isNotNull())
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label).evaluate(held)
