"""Training, comparing and persisting the three churn classifiers with Spark ML.

Rows come from the feature table. By default classes are balanced first and
then split 80/20 by label, the historical order of this pipeline, which keeps
metrics comparable with earlier model runs. The training frame is
checkpointed once and shared by every fit. The logistic model standardizes
inside its pipeline (StandardScaler with mean, then a constant factor that
turns the sample deviation into the population one), so the saved pipeline
carries its scaler. The boosted pipeline is the scoring model and is saved
with its feature order and fitted preprocessing statistics.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import ElementwiseProduct, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import NUMERIC_TEXT
from churnlens.functions.payload import FEATURE_NAMES
from churnlens.operators.features import FeatureSpec
from churnlens.operators.changes import UPDATABLE
from churnlens.operators.ranking import balance_classes, stratified_folds, stratified_split
from churnlens.session import ensure_checkpoint_dir
from churnlens.sources.tables import VALUE_DOMAINS

MODEL_NAMES = {"logistic": "Logistic Regression", "forest": "Random Forest", "boosted": "Gradient Boosting"}
ROW_KEYS = ["customer_id", "_draw"]
ROWS_AT_ONCE = 5_000_000  # folds are fitted side by side up to so many rows in all
ROWS_A_TASK = 250_000  # of training rows
KEPT_NODES = 1_000_000_000  # rows x trees, of four bytes each
STATE = [c for c in UPDATABLE if c != "churn"]


def training_rows(features: DataFrame, test: float = 0.2, seed: int = 42,
                  balance_before_split: bool = True) -> DataFrame:
    """Feature rows with ``split`` (train/test); a minority customer drawn twice appears twice.

    With ``balance_before_split`` (the default, historical order) draws are made over
    all customers and then split; otherwise the split is made first and only
    the training part is balanced, which keeps test customers unseen.

    Balancing and splitting read the labels several times. They are kept, so that the
    features are worked out once for them and once for the rows.

    A customer's draws in the same part are kept as one row and told apart on reading. The
    first of them has their number as its ``weight`` and the others have 0.
    """
    ensure_checkpoint_dir(features.sparkSession)
    labels = features.select("customer_id", "label").checkpoint()
    if balance_before_split:
        bal = balance_classes(labels, seed=seed)
        drawn = bal.withColumn("_draw", F.coalesce("draw_id", F.lit(-1))).drop("draw_id")
        rows = stratified_split(drawn, "label", ROW_KEYS, test, seed)
    else:
        split = stratified_split(labels, "label", ["customer_id"], test, seed)
        train_ids = split.where("split = 'train'").select("customer_id", "label")
        bal = balance_classes(train_ids, seed=seed).withColumn("_draw", F.coalesce("draw_id", F.lit(-1))).drop("draw_id")
        test_ids = split.where("split = 'test'").select("customer_id", "label", F.lit(-1).cast("long").alias("_draw"))
        rows = bal.withColumn("split", F.lit("train")).unionByName(test_ids.withColumn("split", F.lit("test")))
    drawn_once = (rows.repartition("customer_id").groupBy("customer_id", "label", "split")
                  .agg(F.array_sort(F.collect_list("_draw")).alias("_draws")).join(features.drop("label"), "customer_id"))
    kept = _dealt_evenly(drawn_once, 2 * labels.count()).checkpoint(eager=True)
    weight = F.when(F.col("_place") == 0, F.size("_draws")).otherwise(0).cast("double")
    return (kept.select("*", F.posexplode("_draws").alias("_place", "_draw")).withColumn("weight", weight)
            .drop("_draws", "_place"))


def _dealt_evenly(rows: DataFrame, at_most: int) -> DataFrame:
    """Rows in as many equal parts as keep every core busy with no task above ``ROWS_A_TASK``.

    Fits read their rows hundreds of times, and the shuffles before leave fewer and larger
    parts than that. What fits into one part per core stays as it is.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(at_most / (cores * ROWS_A_TASK))
    return rows.repartition(cores * waves, "customer_id") if waves > 1 else rows


def _assembler(names: list[str] = FEATURE_NAMES) -> VectorAssembler:
    return VectorAssembler(inputCols=names, outputCol="features", handleInvalid="error")


def logistic_pipeline(n_train: int, max_iter: int = 1000, c: float = 1.0) -> Pipeline:
    """L2 logistic regression of inverse strength ``c`` on standardized features.

    The penalty C * sum(loss) + |w|^2 / 2 equals Spark's mean loss + regParam |w|^2 / 2
    with regParam = 1 / (C n).
    """
    factor = math.sqrt(n_train / (n_train - 1)) if n_train > 1 else 1.0
    return Pipeline(stages=[
        _assembler(),
        StandardScaler(inputCol="features", outputCol="_std", withMean=True, withStd=True),
        ElementwiseProduct(inputCol="_std", outputCol="scaled", scalingVec=Vectors.dense([factor] * len(FEATURE_NAMES))),
        LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=max_iter, regParam=1.0 / (c * max(n_train, 1)),
                           elasticNetParam=0.0, standardization=False, fitIntercept=True)])


def forest_pipeline(num_trees: int = 150, max_depth: int = 10, seed: int = 42, n_train: int | None = None) -> Pipeline:
    """Assembler then a Gini random forest on unscaled features.

    Each row's node in every tree is kept from level to level, rather than found again
    from the root, if ``n_train`` rows are few enough for that. The forest is the same.
    """
    return Pipeline(stages=[_assembler(), RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth, impurity="gini",
        featureSubsetStrategy="sqrt", bootstrap=True, seed=seed,
        cacheNodeIds=n_train is not None and n_train * num_trees <= KEPT_NODES)])


def boosted_pipeline(max_iter: int = 100, max_depth: int = 4, step: float = 0.1, seed: int = 42,
                     names: list[str] = FEATURE_NAMES) -> Pipeline:
    """Assembler then log-loss gradient-boosted trees on unscaled features."""
    return Pipeline(stages=[_assembler(names), GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, stepSize=step,
        lossType="logistic", seed=seed)])


def pipeline_for(kind: str, n_train: int) -> Pipeline:
    """The pipeline of a model kind: logistic, forest or boosted."""
    return {"logistic": lambda: logistic_pipeline(n_train), "forest": lambda: forest_pipeline(n_train=n_train),
            "boosted": boosted_pipeline}[kind]()


def predict(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Probability of churn and the 0.5-threshold class for each row."""
    out = model.transform(df)
    prob = vector_to_array("probability")[1]
    cols = [c for c in (keep if keep is not None else ["customer_id", "label"]) if c in out.columns]
    return out.select(*cols, prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))


@dataclass
class Fitted:
    kind: str
    model: PipelineModel
    predictions: DataFrame
    train_rows: int
    test_rows: int


def fit_and_predict(rows: DataFrame, kind: str) -> Fitted:
    """Fit on the train part and predict the test part.

    Boosting reads every row for every tree, so it gets a customer's draws as one row that
    weighs as many. A forest draws its own samples of the rows and needs each by itself.
    """
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()
    pipeline = pipeline_for(kind, n_train)
    if kind == "boosted":
        pipeline.getStages()[-1].setWeightCol("weight")
        train = train.where("weight > 0")
    model = pipeline.fit(train)
    return Fitted(kind, model, predict(model, test), n_train, n_test)


def state_pipeline(trees: int = 100) -> Pipeline:
    """Boosted trees on the six columns of a customer's dated state, with their encoding as a stage of its own.

    A missing number is below all others, so that a split can set it apart. Rows to fit on have a ``weight``.
    """
    total = "trim(total_charges)"
    encoded = {"tenure_months": "coalesce(tenure, -1)", "monthly_charge": "coalesce(monthly_charges, -1)",
               "total_charge": f"coalesce(CASE WHEN {total} RLIKE r'{NUMERIC_TEXT}' THEN CAST({total} AS DOUBLE) END, -1)"}
    for c in ("contract", "internet_service", "payment_method"):
        encoded |= {f"{c}_{i}": f"{c} <=> '{level}'" for i, level in enumerate(VALUE_DOMAINS[c])}
    parts = ", ".join(f"CAST({e} AS DOUBLE) AS {name}" for name, e in encoded.items())
    *assemble, boosted = boosted_pipeline(trees, names=list(encoded)).getStages()
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {parts} FROM __THIS__"), *assemble, boosted.setWeightCol("weight")])


def weighted_states(examples: DataFrame) -> DataFrame:
    """One row per state and outcome, with the number of such examples as its ``weight``."""
    return examples.groupBy(*STATE, "label").agg(F.count("*").cast("double").alias("weight"))


def fit_on_states(examples: DataFrame, test_from: Column, horizon: dt.timedelta, path: str, trees: int = 100) -> DataFrame:
    """Fit ``state_pipeline`` on examples whose outcome was known by ``test_from``, save it, and predict those from then on.

    A customer's state stays the same from month to month until it changes, so equal examples
    are fitted as one row that weighs as many. Without examples of both outcomes there is no
    model, and predictions are null.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    rows = examples.withColumn("example", F.struct("observed_at", "customer_id")).checkpoint()
    past, test = rows.where(F.col("observed_at") + F.lit(horizon) <= test_from), rows.where(F.col("observed_at") >= test_from)
    keep = ["observed_at", "customer_id", "label"]
    if past.select("label").distinct().count() < 2:
        return test.select(*keep, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
    model = state_pipeline(trees).fit(weighted_states(balance_classes(past, key="example")).checkpoint())
    model.write().save(path)
    return predict(model, test, keep)


def cross_validate(train: DataFrame, kind: str = "boosted", k: int = 5, seed: int = 42,
                   make_pipeline=None) -> DataFrame:
    """F1 per stratified fold; each fold is scored by a model fitted on the other folds.

    ``make_pipeline(n_rows)`` overrides the estimator built for ``kind``. Boosting runs many
    short jobs one after another, which leave most cores idle on small tables, so folds are
    fitted side by side. Large tables fill the cores, and their folds take turns.
    """
    from churnlens.operators.evaluation import binary_metrics
    spark = train.sparkSession
    folded = stratified_folds(train.drop("split"), "label", ROW_KEYS, k, seed).checkpoint(eager=True)

    def fold_result(f: int) -> tuple[int, int, float]:
        fit_part = folded.where(F.col("fold") != f)
        hold = folded.where(F.col("fold") == f)
        n_fit = fit_part.count()
        model = (make_pipeline(n_fit) if make_pipeline else pipeline_for(kind, n_fit)).fit(fit_part)
        m = binary_metrics(predict(model, hold)).first()
        return f, hold.count(), float(m["f1"])

    at_once = max(1, min(k, ROWS_AT_ONCE // max(folded.count(), 1)))
    with ThreadPool(at_once) as pool:
        results = pool.map(inheritable_thread_target(spark)(fold_result), range(k), chunksize=1)
    mean = sum(r[2] for r in results) / k
    std = math.sqrt(sum((r[2] - mean) ** 2 for r in results) / k)
    return spark.createDataFrame([(f, n, v, mean, std) for f, n, v in results],
                                 "fold int, rows bigint, f1 double, mean_f1 double, std_f1 double")


def feature_importance(model: PipelineModel, names: list[str] = FEATURE_NAMES, k: int = 15) -> DataFrame:
    """The k largest impurity importances, listed ascending, with rank 1 the largest."""
    spark = SparkSession.getActiveSession()
    imp = model.stages[-1].featureImportances.toArray().tolist()
    top = sorted(range(len(names)), key=lambda i: (-imp[i], i))[:k]
    rows = [(names[i], float(imp[i]), r + 1) for r, i in enumerate(top)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int").orderBy(
        F.col("importance").asc(), F.col("rank").desc())


def save_scoring_model(spark: SparkSession, model: PipelineModel, spec: FeatureSpec, path: str) -> None:
    """Persist the pipeline (assembler fixes the feature order) and the fitted preprocessing."""
    model.write().save(f"{path}/pipeline")
    spec.save(spark, f"{path}/spec")


def load_scoring_model(spark: SparkSession, path: str) -> tuple[PipelineModel, FeatureSpec]:
    """The saved pipeline and its fitted preprocessing statistics."""
    return PipelineModel.load(f"{path}/pipeline"), FeatureSpec.load(spark, f"{path}/spec")


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete scoring model is saved at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/spec/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
