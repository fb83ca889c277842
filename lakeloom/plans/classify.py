"""Learned labels for log rows, trained and scored with Spark ML.

Features are hashed whitespace tokens of the log text plus tagged tokens of
the source fields (app, log type, file, host, tags), so no vocabulary pass is
needed; training is Spark's distributed logistic regression or naive Bayes.
Models are trained only on rows outside the held-out set, and the held-out
quality is returned next to the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.flatten import flatten_envelope
from lakeloom.sources.tables import read_table

# Size of the hashed feature space.
NUM_FEATURES = 1 << 18


@dataclass
class Scored:
    """Scored rows and the held-out quality of the model that scored them."""

    rows: DataFrame
    quality: dict


def _tokens(text: Column, fields: dict[str, Column]) -> Column:
    """Lower-cased whitespace tokens of ``text`` (brackets kept, so ``[error]``
    stays one token) plus ``name=value`` tokens of the source fields."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    words = F.filter(words, lambda w: w != "")
    tagged = [F.concat(F.lit(f"{k}="), F.coalesce(v.cast("string"), F.lit("null")))
              for k, v in fields.items()]
    return F.concat(words, F.array(*tagged))


def held_out(lid: Column) -> Column:
    """Rows whose log id ends in 0 or 1 are kept out of training."""
    return F.substring(lid, -1, 1).isin("0", "1")


def error_features(envelopes: DataFrame) -> DataFrame:
    """``lid, label, held_out, tokens`` of rows with a log id."""
    s = "_source"
    label = F.coalesce(F.lower(F.trim(F.col(f"{s}.level"))) == "error", F.lit(False))
    return envelopes.where(F.col(f"{s}._lid").isNotNull()).select(
        F.col(f"{s}._lid").alias("lid"), label.cast("double").alias("label"),
        held_out(F.col(f"{s}._lid")).alias("held_out"),
        _tokens(F.col(f"{s}._line"), {"app": F.col(f"{s}._app"),
                                      "logtype": F.col(f"{s}._logtype")}).alias("tokens"))


def binary_quality(scored: DataFrame) -> dict:
    """Precision and recall of ``predicted`` against ``label`` (one aggregate)."""
    r = scored.agg(
        F.count_if(F.col("predicted") & (F.col("label") == 1)).alias("tp"),
        F.count_if(F.col("predicted") & (F.col("label") == 0)).alias("fp"),
        F.count_if(~F.col("predicted") & (F.col("label") == 1)).alias("fn")).first()
    tp, fp, fn = r["tp"], r["fp"], r["fn"]
    return {"precision": tp / (tp + fp) if tp + fp else 1.0,
            "recall": tp / (tp + fn) if tp + fn else 1.0, "tp": tp, "fp": fp, "fn": fn}


def error_line_classifier(envelopes: DataFrame, threshold: float = 0.5) -> Scored:
    """Train on rows outside the held-out set; score every row with a log id.

    Returns ``lid, score, predicted`` and the held-out precision and recall.
    """
    feats = error_features(envelopes)
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    lr = LogisticRegression(maxIter=25, regParam=1e-4, labelCol="label")
    model = Pipeline(stages=[hashing, lr]).fit(feats.where(~F.col("held_out")))
    scored = model.transform(feats).select(
        "lid", "label", "held_out",
        vector_to_array("probability")[1].alias("score"))
    scored = scored.withColumn("predicted", F.col("score") >= threshold)
    quality = binary_quality(scored.where("held_out"))
    return Scored(scored.select("lid", "score", "predicted"), quality)


def logtype_fill(envelopes: DataFrame) -> Scored:
    """Fill missing log types with a model of the text and source fields.

    A multinomial naive Bayes model (one aggregation pass over the training
    rows) is trained on rows with a log type outside the held-out set.  On
    the held-out rows it is compared with the majority type of the training
    rows; the better of the two fills the nulls, so the fill is never worse
    than the prior.  Every flat row is
    returned with ``logtype`` filled where it was null, ``logtype_source``
    (``given`` or ``predicted``) and the confidence of filled values; the
    quality holds both held-out accuracies and which one was used.
    """
    s = "_source"
    tokens = _tokens(F.col(f"{s}._line"), {
        "app": F.col(f"{s}._app"), "file": F.col(f"{s}._file"), "host": F.col(f"{s}._host"),
        "tags": F.array_join(F.coalesce(F.col(f"{s}._tag"), F.array()), "|")})
    base = envelopes.select(
        F.col(f"{s}._logtype").alias("given"),
        F.coalesce(held_out(F.col(f"{s}._lid")), F.lit(False)).alias("held_out"),
        tokens.alias("tokens"), "*")
    labelled = base.where(F.col("given").isNotNull())
    train = labelled.where(~F.col("held_out"))
    indexer = StringIndexer(inputCol="given", outputCol="label")
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[indexer, hashing, nb]).fit(train)
    labels = model.stages[0].labels
    # StringIndexer orders labels by frequency: the first is the majority type.
    majority = labels[0]
    prior = train.agg(F.avg((F.col("given") == majority).cast("double"))).first()[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_logtype", labels=labels)
    scored = to_label.transform(model.transform(
        base.withColumn("given", F.coalesce(F.col("given"), F.lit(majority)))))
    truth = F.col("_source._logtype")
    check = scored.where(F.col("held_out") & truth.isNotNull()).agg(
        F.avg((F.col("predicted_logtype") == truth).cast("double")).alias("model"),
        F.avg((truth == F.lit(majority)).cast("double")).alias("baseline")).first()
    use_model = (check["model"] or 0.0) > (check["baseline"] or 0.0)
    if use_model:
        fill = F.col("predicted_logtype")
        confidence = F.array_max(vector_to_array("probability"))
    else:
        fill, confidence = F.lit(majority), F.lit(prior)
    filled = scored.select(
        "source_file", "_source", F.coalesce(truth, fill).alias("filled"),
        F.when(truth.isNull(), confidence).alias("confidence"))
    out = flatten_envelope(filled, with_date=True, keep=("filled", "confidence")) \
        .withColumn("logtype_source", F.when(F.col("logtype").isNull(), F.lit("predicted"))
                    .otherwise(F.lit("given"))) \
        .withColumn("logtype", F.col("filled")).drop("filled")
    quality = {"model_accuracy": check["model"], "baseline_accuracy": check["baseline"],
               "used": "model" if use_model else "majority"}
    return Scored(out, quality)


def run_error_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_line_classifier(read_table(spark, data_dir, "log_records")).rows


def run_logtype_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return logtype_fill(read_table(spark, data_dir, "log_records")).rows
