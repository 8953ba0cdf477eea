"""Training jobs over the labelled incident table and the shared wide tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import presets
from tideline.functions.encoding import decode
from tideline.operators import kmeans, linear
from tideline.operators import naive_bayes as nbm
from tideline.operators.features import with_shard, with_split
from tideline.operators.linear import LinearModel
from tideline.operators.naive_bayes import NaiveBayesModel
from tideline.plans import common
from tideline.plans.incremental import ALL_MODELS, TrainingState, batch_accuracy, learn
from tideline.session import run_dir
from tideline.sources.tables import read_table
from tideline.sources import model_store as ms


def _train_rows(spark: SparkSession, folder: str, voc=None) -> DataFrame:
    return common.training_rows(spark, folder, voc).select("row_id", "label", "features", "h")


def nb_update(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class naive Bayes state of the incidents training rows, with prior and eps."""
    state = nbm.summarise(_train_rows(spark, folder), common.DIMS)
    model = NaiveBayesModel.from_state(state)
    return nbm.state_with_priors(spark.createDataFrame(
        list(zip(model.slots, model.counts, model.means, model.m2)), nbm.STATE_SCHEMA), model)


def nb_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored naive Bayes state of version 5 merged with the incidents training rows."""
    table = common.model_table(spark, folder)
    old = ms.version_rows(table, 5).where(F.col("model") == "nb").select("slot", "n", "vec", "m2")
    batch = nbm.summarise(_train_rows(spark, folder), common.DIMS)
    return nbm.merge(old, batch)


def _linear(spark: SparkSession, folder: str, shards: int) -> dict[str, LinearModel]:
    rows = with_shard(_train_rows(spark, folder), shards)
    start = {m: LinearModel.zeros(common.CLASSES, common.DIMS) for m in ("sgd", "pac")}
    return linear.fit(rows, start, common.DIMS, shards, "row_id")


def _linear_frame(spark: SparkSession, model: LinearModel, name: str | None) -> DataFrame:
    rows = model.rows(name or "x")
    if name is None:
        return spark.createDataFrame([r[1:] for r in rows], "slot INT, n BIGINT, vec ARRAY<DOUBLE>, bias DOUBLE")
    return spark.createDataFrame(rows, "model STRING, slot INT, n BIGINT, vec ARRAY<DOUBLE>, bias DOUBLE")


def sgd_update(spark: SparkSession, folder: str) -> DataFrame:
    """One online hinge-loss SGD pass, mixed over 16 shards."""
    return _linear_frame(spark, _linear(spark, folder, presets.Hyper.shards)["sgd"], None)


def pa_update(spark: SparkSession, folder: str) -> DataFrame:
    """One online passive-aggressive pass, mixed over 16 shards."""
    return _linear_frame(spark, _linear(spark, folder, presets.Hyper.shards)["pac"], None)


def linear_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Both linear passes over one shard: the plain sequential algorithm."""
    fitted = _linear(spark, folder, 1)
    return _linear_frame(spark, fitted["sgd"], "sgd").unionByName(_linear_frame(spark, fitted["pac"], "pac"))


def kmeans_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The 39 seeded k-means++ centres chosen from the incidents training rows."""
    pts = _train_rows(spark, folder).select("row_id", "features").persist()
    try:
        centres, keys = kmeans.seed(pts, presets.Hyper.clusters, "row_id")
    finally:
        pts.unpersist()
    rows = [(s, int(k), v) for s, k, v in zip(centres.slots, keys, centres.vecs)]
    return spark.createDataFrame(rows, "slot INT, row_id BIGINT, vec ARRAY<DOUBLE>")


def _centres_frame(spark: SparkSession, centres: kmeans.Centres) -> DataFrame:
    return spark.createDataFrame(centres.rows(), "slot INT, n BIGINT, vec ARRAY<DOUBLE>")


def kmeans_update(spark: SparkSession, folder: str) -> DataFrame:
    """Stored centres of version 5 moved by one mini-batch step over the training rows."""
    table = common.model_table(spark, folder)
    old = kmeans.Centres.from_rows(ms.version_rows(table, 5).where(F.col("model") == "mbk").collect())
    return _centres_frame(spark, kmeans.update(old, _train_rows(spark, folder), common.DIMS))


def train_incidents(spark: SparkSession, folder: str, voc=None) -> TrainingState:
    """All four models trained on the whole incidents training split as one batch."""
    rows = _train_rows(spark, folder, voc).persist()
    try:
        return learn(TrainingState.empty(common.DIMS, common.CLASSES), rows, "row_id")
    finally:
        rows.unpersist()


def batch_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all incidents as one batch and commit the state as a model version; returns the version's rows."""
    voc = common.vocab(spark, folder)
    store = ms.ModelStore(spark, run_dir(spark, "batch-train"))
    store.save(train_incidents(spark, folder, voc).frame(spark), 1, ms.default_meta(voc))
    return store.rows(1).drop("version")


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Commit batch_train's state as the next version on top of the stored versions."""
    voc = common.vocab(spark, folder)
    store = ms.ModelStore(spark, run_dir(spark, "model-save"), base=common.model_table(spark, folder))
    version = store.next_version()
    store.save(train_incidents(spark, folder, voc).frame(spark), version, ms.default_meta(voc))
    return store.rows(version)


def model_holdout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of the four models trained on the incidents training split."""
    voc = common.vocab(spark, folder)
    state = train_incidents(spark, folder, voc)
    hold = common.holdout_rows(spark, folder, voc)
    acc = batch_accuracy(state.models(), hold)
    rows = [(m, int(acc["rows"]), acc["correct"][m], acc["accuracy"][m]) for m in ALL_MODELS]
    return spark.createDataFrame(rows, "model STRING, holdout_rows BIGINT, correct BIGINT, accuracy DOUBLE")


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of always predicting the most frequent training category."""
    voc = common.vocab(spark, folder)
    df = common.labelled(spark, folder, voc).where("valid")
    counts = df.groupBy("label").agg(
        F.count(F.when(~F.col("held_out"), 1)).alias("train_rows"),
        F.count(F.when(F.col("held_out"), 1)).alias("hold"))
    best = F.when(F.col("train_rows") > 0, F.struct(
        (-F.col("train_rows")).alias("neg"), F.col("label").alias("label"), F.col("hold").alias("hold")))
    one = counts.agg(F.min(best).alias("m"), F.sum("hold").alias("holdout_rows"))
    return one.select(
        F.col("m.label").cast("int").alias("label"), decode("m.label", voc["category"]).alias("name"),
        (-F.col("m.neg")).cast("bigint").alias("train_rows"),
        F.coalesce("holdout_rows", F.lit(0)).cast("bigint").alias("holdout_rows"),
        F.coalesce("m.hold", F.lit(0)).cast("bigint").alias("correct"),
        F.try_divide(F.col("m.hold").cast("double"), F.col("holdout_rows")).alias("accuracy"))


def separable_learning_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each classifier trained on a label the features determine (the district code)."""
    voc = common.vocab(spark, folder)
    df = common.labelled(spark, folder, voc).where("valid") \
        .withColumn("label", F.col("features")[1].cast("int"))
    classes = len(voc["district"])
    train = df.where(~F.col("held_out")).select("row_id", "label", "features", "h").persist()
    try:
        state = learn(TrainingState.empty(common.DIMS, classes), train, "row_id", models=("nb", "sgd", "pac"))
        top = train.groupBy("label").count().agg(
            F.min(F.struct((-F.col("count")).alias("neg"), F.col("label").alias("label"))).alias("m")).first()["m"]
    finally:
        train.unpersist()
    hold = df.where("held_out")
    acc = batch_accuracy(state.models(), hold, ("nb", "sgd", "pac"))
    base_label = None if top is None else top["label"]
    base = hold.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.when(F.col("label") == F.lit(base_label), 1).otherwise(0)).alias("hit")).first()
    baseline = (base["hit"] / base["n"]) if base["n"] else None
    rows = [(m, int(acc["rows"]), baseline, acc["accuracy"][m]) for m in ("nb", "sgd", "pac")]
    return spark.createDataFrame(rows, "model STRING, holdout_rows BIGINT, baseline DOUBLE, accuracy DOUBLE")


def wide_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """vec_id, label, features, valid, h, held_out of the embeddings table, and its width.

    Fails if vectors without nulls differ in length, since no one width fits them all.
    """
    emb = read_table(spark, folder, "embeddings")
    feats = F.col("embedding").cast("array<double>")
    size = F.when(F.forall("embedding", lambda v: v.isNotNull()) & (F.size("embedding") > 0), F.size("embedding"))
    widths = emb.agg(F.min(size).alias("least"), F.max(size).alias("most")).first()
    if widths["least"] != widths["most"]:
        raise ValueError(f"embeddings have {widths['least']} to {widths['most']} components")
    dims = widths["most"] or 0
    df = emb.select("vec_id", F.col("label").cast("int").alias("label"), feats.alias("features"))
    ok = (F.col("label").isNotNull() & F.col("features").isNotNull() & (F.size("features") == dims)
          & F.forall("features", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))))
    df = df.withColumn("valid", ok)
    return with_split(df, "vec_id"), dims


def embeddings_nb_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes holdout predictions on the embeddings table."""
    df, dims = wide_rows(spark, folder)
    df = df.where("valid")
    return naive_bayes_holdout(df, dims, "vec_id")


def embeddings_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Ten seeded centres on all embedding vectors, then one update step."""
    df, dims = wide_rows(spark, folder)
    pts = df.where(F.col("features").isNotNull() & (F.size("features") == dims) & F.forall(
        "features", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))) \
        .select("vec_id", "features").persist()
    try:
        centres, _ = kmeans.seed(pts, 10, "vec_id")
        centres = kmeans.update(centres, pts, dims)
    finally:
        pts.unpersist()
    return _centres_frame(spark, centres)


def naive_bayes_holdout(rows: DataFrame, dims: int, key: str) -> DataFrame:
    """Fit naive Bayes on the training rows of any labelled numeric table and predict its held-out rows.

    `rows` needs key, label, features (ARRAY<DOUBLE> of length dims) and h or
    held_out; rows must already be valid. Returns key, label, pred.
    """
    if "held_out" not in rows.columns:
        rows = with_split(rows, key)
    model = NaiveBayesModel.from_state(nbm.summarise(rows.where(~F.col("held_out")), dims))
    hold = rows.where("held_out").select(key, F.col("label").cast("int").alias("label"), "features")
    return ms.Models(model, None, None, None).score(hold, ["nb"], valid=None).select(
        key, "label", F.col("nb").alias("pred"))


def linear_shard_sweep(spark: SparkSession, folder: str, shards=(4, 16, 64, 256)) -> DataFrame:
    """Holdout accuracy of SGD and passive-aggressive trained with different shard counts.

    Parameter mixing trades accuracy for parallelism: more shards run side by
    side, and each learns from fewer rows before they are averaged. A few shards
    keep few tasks busy, so all the trainings run at the same time.
    """
    voc = common.vocab(spark, folder)
    rows = _train_rows(spark, folder, voc).persist()
    hold = common.holdout_rows(spark, folder, voc).select("label", "features").persist()

    def trained(count: int) -> list[tuple]:
        start = {m: LinearModel.zeros(common.CLASSES, common.DIMS) for m in ("sgd", "pac")}
        fitted = linear.fit(with_shard(rows, count), start, common.DIMS, count, "row_id")
        acc = batch_accuracy(ms.Models(None, fitted["sgd"], fitted["pac"], None), hold, ("sgd", "pac"))
        return [(count, m, int(acc["rows"]), acc["correct"][m], acc["accuracy"][m]) for m in ("sgd", "pac")]

    try:
        with ThreadPoolExecutor(max_workers=len(shards)) as pool:
            out = [row for figures in pool.map(trained, shards) for row in figures]
    finally:
        rows.unpersist()
        hold.unpersist()
    return spark.createDataFrame(out, "shards INT, model STRING, holdout_rows BIGINT, correct BIGINT, "
                                      "accuracy DOUBLE")
