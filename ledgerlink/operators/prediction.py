"""Merchant-category prediction for card-payment postings no pass resolved.

Postings resolved by pass 1 or pass 2 carry a trusted merchant category; they
train a multinomial naive Bayes classifier on posting-side features only: the
words of the normalised title (the merchant's name in its many formats), and
tokens for the account, transaction type and channel. Training is a single
distributed aggregation of hashed term counts, and scoring is a narrow map, so
both scale with the ledger. Unresolved postings get the most likely category and
its posterior probability as confidence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.functions import text as X
from ledgerlink.session import written

NUM_FEATURES = 1 << 16


def posting_tokens() -> Column:
    """Words of the normalised title plus account, type and channel tokens."""
    words = F.filter(F.split(F.regexp_replace(X.normalize_title("title"), r"[^\p{L}\p{N}]+", " "), " "),
                     lambda w: F.length(w) > 1)
    extra = F.array(F.concat(F.lit("acct:"), F.col("acct_key").cast("string")),
                    F.concat(F.lit("trx:"), F.col("trx_cd")), F.concat(F.lit("chnl:"), F.col("chnl_cd")))
    return F.concat(F.coalesce(words, F.array().cast("array<string>")),
                    F.filter(extra, lambda t: t.isNotNull()))


def training_rows(ledger: DataFrame) -> DataFrame:
    return (ledger.where(F.col("outcome").isin("pass1", "pass2") & F.col("title").isNotNull()
                         & F.col("mcc_cd").isNotNull())
            .withColumn("tokens", posting_tokens()))


def fit(training: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    indexer = StringIndexer(inputCol="mcc_cd", outputCol="label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features", labelCol="label"),
    ])
    model = pipeline.fit(training)
    labels = model.stages[0].labels
    # Scoring needs no label column: keep the hashing and the classifier, then map
    # the predicted index back to its category.
    return PipelineModel(stages=model.stages[1:] + [
        IndexToString(inputCol="prediction", outputCol="predicted_mcc_cd", labels=labels)])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_mcc_cd`` and ``confidence`` (the posterior of that category)."""
    scored = model.transform(rows.withColumn("tokens", posting_tokens()))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


FEATURE_COLUMNS = ["crnt_acct_trx_key", "due_dt", "acct_key", "trx_cd", "chnl_cd", "title", "mcc_cd", "outcome"]


def materialized(ledger: DataFrame) -> DataFrame:
    """The card-payment rows of the ledger with the few columns the model reads, written once.

    Fitting reads its input several times; without a cut the whole reconciliation
    would be recomputed for each pass.
    """
    return written(ledger.where(F.col("outcome") != "passthrough").select(*FEATURE_COLUMNS), "predict")


def predict_unresolved(ledger: DataFrame) -> DataFrame:
    """One row per unresolved (posting key, load date) with the predicted category."""
    ledger = materialized(ledger)
    model = fit(training_rows(ledger))
    unresolved = ledger.where(F.col("outcome").isin(*S.UNRESOLVED_OUTCOMES)).drop("mcc_cd")
    scored = score(model, unresolved)
    best = F.max(F.struct("confidence", "predicted_mcc_cd")).alias("_best")
    return (scored.groupBy("crnt_acct_trx_key", "due_dt").agg(best)
            .select("crnt_acct_trx_key", "due_dt", F.col("_best.predicted_mcc_cd").alias("predicted_mcc_cd"),
                    F.col("_best.confidence").alias("confidence")))


def holdout_accuracy(ledger: DataFrame, folds: int = 10) -> DataFrame:
    """One row: rows learned from, rows held out (key divisible by ``folds``), correct ones and their share."""
    rows = training_rows(materialized(ledger))
    held = (F.col("crnt_acct_trx_key") % folds) == 0
    tested = rows.where(held).withColumnRenamed("mcc_cd", "actual_mcc_cd").drop("tokens")
    learned = rows.where(~held)
    n_train = learned.count()
    if n_train:
        scored = score(fit(learned), tested)
    else:
        scored = tested.withColumn("predicted_mcc_cd", F.lit(None).cast("string"))
    right = F.count(F.when(F.col("predicted_mcc_cd") == F.col("actual_mcc_cd"), 1))
    return scored.agg(F.lit(n_train).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_holdout"), right.alias("n_correct"),
                      F.try_divide(right.cast("double"), F.count(F.lit(1))).alias("accuracy"))
