"""Jobs over the two feeds of JSON envelope lines and batch replays of the incident file.

Every feed job starts from the deduplicated lines (one per line_id, at its
earliest delivery), a partial aggregation by line_id. Envelopes are parsed
once per line by the task that reads it; records are then spread over the
cluster by the later shuffles.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import presets
from tideline.functions.encoding import encode
from tideline.functions.timestamps import parse_occurred
from tideline.functions.vectors import finite
from tideline.operators import metrics
from tideline.operators.features import incident_features, with_features, with_split
from tideline.operators.ranking import with_rank
from tideline.plans import batches as bt
from tideline.plans import common
from tideline.plans.incremental import ALL_MODELS, TrainingState, batch_accuracy
from tideline.operators import naive_bayes as nbm
from tideline.operators.naive_bayes import NaiveBayesModel
from tideline.session import run_dir
from tideline.sources import feeds as fd
from tideline.sources import model_store as ms
from tideline.sources.tables import read_table

LABELLED_COLUMNS = [name for _, name, _ in presets.LABELLED_FIELDS]
UNLABELLED_COLUMNS = [name for _, name, _ in presets.UNLABELLED_FIELDS]


def feed_lines(spark: SparkSession, folder: str, feed: str = "train_feed") -> DataFrame:
    """Deduplicated lines of a feed: line_id, received_at, value, deliveries."""
    return fd.dedup_lines(read_table(spark, folder, feed).select("line_id", "received_at", "value"))


def redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line_id of train_feed with its earliest delivery and delivery count."""
    return feed_lines(spark, folder).select("line_id", "received_at", "value",
                                            F.col("deliveries").cast("bigint"))


def feed_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status and record count of every distinct line of both feeds."""
    train = fd.line_audit(feed_lines(spark, folder, "train_feed"), presets.LABELLED_RECORD)
    score = fd.line_audit(feed_lines(spark, folder, "score_feed"), presets.UNLABELLED_RECORD)
    cols = ["line_id", F.col("deliveries").cast("bigint"), "first_received_at", "status", "records"]
    return train.select(F.lit("train").alias("feed"), *cols).unionByName(
        score.select(F.lit("score").alias("feed"), *cols))


def envelope_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every parsable train_feed line, in document order."""
    return fd.explode_records(feed_lines(spark, folder), presets.LABELLED_RECORD).select(
        "line_id", F.col("pos").cast("int"), "record_key")


def labelled_records(spark: SparkSession, folder: str) -> DataFrame:
    """train_feed records bound by field name to the nine-field training schema."""
    return fd.labelled_records(feed_lines(spark, folder)).select(
        "line_id", F.col("pos").cast("int"), *LABELLED_COLUMNS)


def unlabelled_records(spark: SparkSession, folder: str) -> DataFrame:
    """score_feed records bound by field name to the seven-field scoring schema."""
    return fd.unlabelled_records(feed_lines(spark, folder, "score_feed")).select(
        "line_id", F.col("pos").cast("int"), *UNLABELLED_COLUMNS)


def feed_training_rows(lines: DataFrame, voc: dict, keep: list[str] = ()) -> DataFrame:
    """Labelled feed records with label, features, valid, key, h and held_out."""
    # Hashed once per line: the text is as long as all of its records and must not be copied to each of them.
    recs = fd.labelled_records(lines.withColumn("digest", F.md5("value")), keep=["digest", *keep])
    recs = recs.withColumn("key", fd.record_key("digest", "pos")).drop("digest")
    return with_split(with_features(recs, voc, labelled=True), "key")


def label_and_id(spark: SparkSession, folder: str) -> DataFrame:
    """Label, features, validity and split key of every labelled feed record."""
    voc = common.vocab(spark, folder)
    rows = feed_training_rows(feed_lines(spark, folder), voc)
    return rows.select("line_id", F.col("pos").cast("int"), "label", "features", "valid", "key")


def quarantine_reasons(recs: DataFrame, voc: dict) -> DataFrame:
    """line_id, pos and the first failing check of every invalid labelled record."""
    reason = (F.when(encode("category", voc["category"]).isNull(), F.lit("label"))
              .when(parse_occurred("occurred_at").isNull(), F.lit("timestamp"))
              .when(encode("weekday", voc["weekday"]).isNull(), F.lit("weekday"))
              .when(encode("district", voc["district"]).isNull(), F.lit("district"))
              .when(~finite("x"), F.lit("x"))
              .when(~finite("y"), F.lit("y")))
    return recs.select("line_id", F.col("pos").cast("int"), reason.alias("reason")).where(
        F.col("reason").isNotNull())


def record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled feed records that cannot train, with their first failing check."""
    voc = common.vocab(spark, folder)
    bad = quarantine_reasons(fd.labelled_records(feed_lines(spark, folder)), voc)
    path = f"{run_dir(spark, 'quarantine')}/records"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_records_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land train_feed's typed records as a table partitioned by arrival batch."""
    recs = fd.labelled_records(feed_lines(spark, folder), keep=["received_at"])
    recs = recs.withColumn("batch_id", fd.batch_of("received_at"))
    path = f"{run_dir(spark, 'feed-ingest')}/records"
    staged = bt.stage_batches(recs.select("batch_id", "line_id", "received_at", F.col("pos").cast("int"),
                                          *LABELLED_COLUMNS), path)
    return staged.select("batch_id", "line_id", "received_at", "pos", *LABELLED_COLUMNS)


def staged_rows(spark: SparkSession, folder: str, voc: dict) -> DataFrame:
    """Training rows of train_feed with their arrival batch."""
    rows = feed_training_rows(feed_lines(spark, folder), voc, keep=["received_at"])
    return rows.withColumn("batch_id", fd.batch_of("received_at")).select(
        "batch_id", "line_id", "pos", "key", "label", "features", "valid", "h", "held_out")


def staged_feed(spark: SparkSession, folder: str, voc: dict, job: str) -> DataFrame:
    """Training rows of train_feed written once, sorted by arrival batch."""
    return bt.stage_sorted(staged_rows(spark, folder, voc), f"{run_dir(spark, job)}/rows")


def nb_multi_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes merged batch by batch over train_feed's training rows."""
    voc = common.vocab(spark, folder)
    rows = feed_training_rows(feed_lines(spark, folder), voc, keep=["received_at"]) \
        .where(F.col("valid") & ~F.col("held_out")).withColumn("batch_id", fd.batch_of("received_at"))
    # The merge reads the batches' states twice. There is one small row for each class and batch.
    per_batch = nbm.summarise(rows, common.DIMS, by=["batch_id"]).persist()
    try:
        state = NaiveBayesModel.from_state(nbm.merge_all(per_batch, common.DIMS))
    finally:
        per_batch.unpersist()
    eps = state.eps()
    return spark.createDataFrame(
        [(s, n, mu, m2, eps) for s, n, mu, m2 in zip(state.slots, state.counts, state.means, state.m2)],
        "slot INT, n BIGINT, vec ARRAY<DOUBLE>, m2 ARRAY<DOUBLE>, eps DOUBLE")


def _train_feed_batches(spark: SparkSession, folder: str, job: str, models) -> tuple[TrainingState, list]:
    voc = common.vocab(spark, folder)
    staged = staged_feed(spark, folder, voc, job)
    return bt.run_batches(staged, bt.batch_ids(staged), bt.empty_state(), "key", models, evaluate=False)


def linear_multi_batch(spark: SparkSession, folder: str) -> DataFrame:
    """SGD and passive-aggressive models carried batch by batch over train_feed."""
    state, _ = _train_feed_batches(spark, folder, "linear-multi", ("sgd", "pac"))
    rows = state.sgd.rows("sgd") + state.pac.rows("pac")
    return spark.createDataFrame(rows, "model STRING, slot INT, n BIGINT, vec ARRAY<DOUBLE>, bias DOUBLE")


def kmeans_multi_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Centres seeded on the first train_feed batch and moved by every batch."""
    state, _ = _train_feed_batches(spark, folder, "kmeans-multi", ("mbk",))
    return spark.createDataFrame(state.mbk.rows(), "slot INT, n BIGINT, vec ARRAY<DOUBLE>")


def batch_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch class report of naive Bayes while it trains on train_feed."""
    voc = common.vocab(spark, folder)
    root = run_dir(spark, "batch-report")
    staged = bt.stage_sorted(staged_rows(spark, folder, voc), f"{root}/rows")
    counts = f"{root}/confusion"

    def report(logs: list[bt.BatchLog], learned: DataFrame) -> None:
        (learned.where("label IS NOT NULL").select("batch_id", "model", "label", "pred", "rows")
         .write.mode("overwrite").parquet(f"{counts}/first={logs[0].batch_id}"))

    bt.run_batches(staged, bt.batch_ids(staged), bt.empty_state(), "key", ("nb",), on_run=report)
    try:
        conf = spark.read.parquet(counts).select("batch_id", "model", "label", "pred", "rows")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Unable to infer schema" not in str(exc):
            raise
        conf = spark.createDataFrame([], "batch_id BIGINT, model STRING, label INT, pred INT, rows BIGINT")
    rep = metrics.class_report(spark, conf, common.CLASSES, ["nb"], by=["batch_id"])
    return rep.select("batch_id", "label", "precision", "recall", "f1", "support")


REPLAY_SCHEMA = ("batch_id BIGINT, rows BIGINT, invalid BIGINT, train_rows BIGINT, holdout_rows BIGINT, "
                 "nb DOUBLE, sgd DOUBLE, pac DOUBLE, mbk DOUBLE")


def ranked_incidents(spark: SparkSession, folder: str, voc: dict) -> tuple[DataFrame, DataFrame]:
    """Incident training rows with their 1-based rank by row_id."""
    rows = incident_features(common.incidents(spark, folder), voc)
    return with_rank(rows, "row_id")


def replay_incidents(spark: SparkSession, ranked: DataFrame, batch_size: int, job: str,
                     store: ms.ModelStore | None = None) -> tuple[TrainingState, list]:
    """Train on the incidents in batches of `batch_size` ranks, committing a version per batch."""
    rows = ranked.withColumn("batch_id", F.floor((F.col("rank") - 1) / batch_size).cast("bigint"))
    staged = bt.stage_sorted(rows.select("batch_id", "row_id", "label", "features", "valid", "h", "held_out"),
                             f"{run_dir(spark, job)}/rows")

    def commit(logs: list[bt.BatchLog], learned: DataFrame) -> None:
        states = learned.where("slot IS NOT NULL").withColumn("version", F.col("batch_id") + 1)
        store.write_many(states, len(logs))
        store.commit_many({log.batch_id + 1: ms.default_meta() for log in logs})

    return bt.run_batches(staged, bt.batch_ids(staged), bt.empty_state(), "row_id", on_run=commit if store else None,
                          evaluate=store is not None)


def incidents_replay_train(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the incident file in 50,000-row batches, logging holdout accuracy per batch."""
    voc = common.vocab(spark, folder)
    ranked, cached = ranked_incidents(spark, folder, voc)
    root = run_dir(spark, "incidents-replay")
    try:
        _, logs = replay_incidents(spark, ranked, 50_000, "incidents-replay-rows",
                                   ms.ModelStore(spark, f"{root}/models"))
    finally:
        cached.unpersist()
    rows = [(lg.batch_id, lg.records, lg.invalid, lg.train_rows, lg.holdout_rows,
             *[lg.accuracy.get(m) for m in ALL_MODELS]) for lg in logs]
    log = spark.createDataFrame(rows, REPLAY_SCHEMA)
    log.write.mode("overwrite").parquet(f"{root}/log")
    return spark.read.parquet(f"{root}/log")


def batch_size_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Final holdout accuracy of the four models after replays with different batch sizes.

    A replay keeps only as many tasks busy as there are models, so all of them run side by side.
    """
    voc = common.vocab(spark, folder)
    ranked, cached = ranked_incidents(spark, folder, voc)
    hold = ranked.where(F.col("valid") & F.col("held_out"))

    def replayed(size: int) -> list[tuple]:
        state, _ = replay_incidents(spark, ranked, size, f"replay-{size}")
        acc = batch_accuracy(state.models(), hold)
        return [(size, m, int(acc["rows"]), acc["correct"][m], acc["accuracy"][m]) for m in ALL_MODELS]

    sizes = (10_000, 50_000, 100_000)
    try:
        with ThreadPoolExecutor(max_workers=len(sizes)) as pool:
            out = [row for rows in pool.map(replayed, sizes) for row in rows]
    finally:
        cached.unpersist()
    return spark.createDataFrame(out, "batch_size BIGINT, model STRING, holdout_rows BIGINT, correct BIGINT, "
                                      "accuracy DOUBLE")
