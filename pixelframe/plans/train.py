"""Training jobs: the classifier trained data-parallel on pixel examples and photos."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import images, layers, pipeline, sampling, training
from ..operators.features import index_categories
from ..session import scratch_path
from ..sources.tables import read_table
from . import ingest, labels, scoring

PIXEL_SCALE = 250.0
BYTE_SCALE = 255.0
EPOCHS = 50


def classifier_config(**kw) -> training.TrainConfig:
    """Three workers, window 5, batches of 100 and Adam, unless ``kw`` says otherwise."""
    base = dict(num_workers=3, window=5, batch_size=100, epochs=EPOCHS, learning_rate=0.001,
                beta1=0.9, beta2=0.999, epsilon=1e-8, scale=PIXEL_SCALE)
    base.update(kw)
    return training.TrainConfig(**base)


def record_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """An ``id`` from the MD5 of a record's values, so repeated records share one id."""
    return df.withColumn("id", F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols])))


def grid_examples(spark, base_dir) -> DataFrame:
    """The wide table's valid rows, written apart from the quarantined ones."""
    ex = ingest.ingest_grid(spark, base_dir)[0]
    return record_key(ex, ["label", "features"])


def _accuracy(net, df, scale) -> float | None:
    return training.evaluate(df, net, "features", "label", scale)[1]


def _report(spark, cols: dict) -> DataFrame:
    schema = ", ".join(f"{k} {t}" for k, (t, _) in cols.items())
    return spark.createDataFrame([tuple(v for _, v in cols.values())], schema)


def _train_and_test(rows: DataFrame, spec, cfg, id_col: str, workers: bool = False) -> dict:
    """Train on split 'train' of ``rows``, evaluate on 'test'; the columns of a report."""
    test_rows = rows.where(F.col("split") == "test").select("features", "label")
    result = training.train(rows.where(F.col("split") == "train"), spec, cfg, id_col=id_col)
    return {
        **({"workers": ("int", cfg.num_workers)} if workers else {}),
        "train_rows": ("bigint", result.train_rows),
        "test_rows": ("bigint", test_rows.count()),
        "accuracy": ("double", _accuracy(result.network, test_rows, cfg.scale)),
        "updates": ("bigint", result.updates),
        "training_seconds": ("double", result.training_seconds),
    }


def csv_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the wide table's training files (3 workers, window 5); held-out accuracy."""
    spec = scoring.stored_network(spark, base_dir, scoring.PIXEL_MODEL)
    return _report(spark, _train_and_test(grid_examples(spark, base_dir), spec, classifier_config(), "id"))


def compare_worker_counts(spark: SparkSession, base_dir: str,
                          counts: tuple[int, ...] = (1, 3, 20)) -> DataFrame:
    """The same training with few and many workers: accuracy, updates and time of each run."""
    rows = grid_examples(spark, base_dir)
    spec = scoring.stored_network(spark, base_dir, scoring.PIXEL_MODEL)
    reports = [_report(spark, _train_and_test(rows, spec, classifier_config(num_workers=n), "id", workers=True))
               for n in counts]
    return reduce(DataFrame.unionByName, reports)


def photo_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the labelled landed photos (3 workers, window 5); held-out accuracy."""
    spec = scoring.stored_network(spark, base_dir, scoring.PHOTO_MODEL)
    return _report(spark, _train_and_test(labelled_photo_features(spark, base_dir, 16), spec,
                                          classifier_config(scale=BYTE_SCALE), "path"))


def classify_all_photos(spark: SparkSession, base_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Every decodable photo with the class that a network trained on the labelled ones gives it.

    Photos of batches without a valid sheet have a null label and split.
    """
    photos = images.flatten_images(ingest.ingest_photos(spark, base_dir)[0], 16, 16, "RGB")
    lab = labels.photo_labels(spark, base_dir).where("label is not null").select("path", "label")
    split = sampling.split_train_test(lab, "path", labels.TEST_SIZE, labels.SEED)
    rows = photos.join(split, "path", "left")
    result = training.train(
        rows.where(F.col("split") == "train"),
        scoring.stored_network(spark, base_dir, scoring.PHOTO_MODEL),
        classifier_config(scale=BYTE_SCALE, epochs=epochs), id_col="path")
    target = scratch_path(spark, "photo-classes")
    layers.predict(rows, result.network, "features", scale=BYTE_SCALE, keep=[
        "path", "batch_id", "label", "split"]).drop("scores").write.parquet(target)
    return spark.read.parquet(target)


def lines_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw pixel lines: index categories, train on one worker, held-out accuracy."""
    ex = ingest.ingest_lines(spark, base_dir)[0]
    train_rows = ex.where(F.col("split") == "train")
    test_rows = ex.where(F.col("split") == "test").select("features", "label")
    categories = index_categories(train_rows.select("category")).count()
    spec = scoring.stored_network(spark, base_dir, scoring.PIXEL_MODEL)
    result = training.train(train_rows, spec, classifier_config(num_workers=1), id_col="example_key")
    return _report(spark, {
        "train_rows": ("bigint", result.train_rows),
        "test_rows": ("bigint", test_rows.count()),
        "categories": ("bigint", categories),
        "accuracy": ("double", _accuracy(result.network, test_rows, PIXEL_SCALE)),
        "updates": ("bigint", result.updates),
        "training_seconds": ("double", result.training_seconds),
    })


def _history_frame(spark, history) -> DataFrame:
    rows = [(int(h["epoch"]), h.get("loss"), h.get("accuracy"), h.get("val_loss"),
             h.get("val_accuracy")) for h in history]
    return spark.createDataFrame(
        rows, "epoch int, loss double, accuracy double, val_loss double, val_accuracy double")


def labelled_photo_features(spark, base_dir, size: int) -> DataFrame:
    """Labelled decodable photos made RGB, stretched to size x size and flattened (0-255).

    Images are flattened before the join with their labels, so the shuffle carries the
    fixed-size feature vectors, not the raw photos.
    """
    flat = images.flatten_images(ingest.ingest_photos(spark, base_dir)[0], size, size, "RGB",
                                 keep=("path",))
    lab = labels.photo_labels(spark, base_dir).where(F.col("label").isNotNull()) \
        .select("path", "label")
    return sampling.split_train_test(flat.join(lab, on="path", how="inner"), "path",
                                     labels.TEST_SIZE, labels.SEED)


def folder_train_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Photos decoded, labelled, made 16x16 RGB, split 80/20; trained with per-epoch validation."""
    data = labelled_photo_features(spark, base_dir, 16)
    spec = scoring.stored_network(spark, base_dir, scoring.PHOTO_MODEL)
    train_rows = data.where(F.col("split") == "train")
    val_rows = data.where(F.col("split") == "test").select("features", "label")
    result = training.train(train_rows, spec, classifier_config(window=1, scale=BYTE_SCALE),
                            id_col="path", validation=val_rows)
    return _history_frame(spark, result.history)


def train_with_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide-table training with loss and accuracy on both sides after every epoch."""
    ex = grid_examples(spark, base_dir)
    spec = scoring.stored_network(spark, base_dir, scoring.PIXEL_MODEL)
    train_rows = ex.where(F.col("split") == "train")
    result = training.train(
        train_rows, spec, classifier_config(), id_col="id",
        validation=ex.where(F.col("split") == "test").select("features", "label"),
        train_eval=train_rows.select("features", "label"))
    return _history_frame(spark, result.history)


def fit_chain(spark: SparkSession, base_dir: str, rows: DataFrame, epochs: int = EPOCHS):
    """Indexer, standardiser and classifier fitted as one pipeline on ``rows``."""
    spec = scoring.stored_network(spark, base_dir, scoring.PIXEL_MODEL)
    return Pipeline(stages=[
        pipeline.CategoryIndexer("category", "index_category"),
        pipeline.FeatureStandardizer("features", "scaled"),
        pipeline.ConvClassifier(spec, classifier_config(scale=1.0, epochs=epochs), id_col="id",
                                features_col="scaled"),
    ]).fit(rows)


def staged_fit(spark: SparkSession, base_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """The chain fitted on the wide table's training rows and applied to its test rows."""
    ex = grid_examples(spark, base_dir)
    model = fit_chain(spark, base_dir, ex.where(F.col("split") == "train"), epochs)
    out = model.transform(ex.where(F.col("split") == "test"))
    return out.select("source", "label", "index_category", "prediction_index")


def classify_with_chain(examples: DataFrame, path: str) -> DataFrame:
    """Examples classified by a chain that was saved in ``path``; nothing is fitted."""
    return PipelineModel.load(path).transform(examples).select(
        "source", "example_key", "label", "index_category", "prediction_index")


def classify_with_saved_chain(spark: SparkSession, base_dir: str, path: str | None = None,
                              epochs: int = EPOCHS) -> DataFrame:
    """The text-line examples, classified by a chain fitted on the wide table and saved.

    ``path`` is a new folder for the chain, by default one in the scratch folder.
    """
    path = path or scratch_path(spark, "chain")
    rows = grid_examples(spark, base_dir).where(F.col("split") == "train")
    fit_chain(spark, base_dir, rows, epochs).save(path)
    return classify_with_chain(ingest.line_examples(spark, base_dir), path)


def _new_model_id(spark, base_dir) -> int:
    stored = read_table(spark, base_dir, "model_layers").agg(F.max("model_id")).collect()[0][0]
    return int(stored or 0) + 1


def _train_lines(spark, base_dir, cfg, state_dir=None, stop_after=None):
    ex = ingest.line_examples(spark, base_dir).where(F.col("split") == "train")
    spec = scoring.stored_network(spark, base_dir, scoring.PIXEL_MODEL)
    return training.train(ex, spec, cfg, id_col="example_key", state_dir=state_dir,
                          stop_after_rounds=stop_after)


def _written_model(spark, base_dir, network, model_dir: str | None) -> DataFrame:
    """Write a network in the layout of stored models and read it back."""
    rows = network.to_rows(_new_model_id(spark, base_dir), spark)
    path = model_dir or scratch_path(spark, "model")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def train_classifier(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                     epochs: int = EPOCHS) -> DataFrame:
    """Train on the training line examples (3 workers, window 5) and write the model.

    ``model_dir`` is a new folder for it, by default one in the scratch folder.
    """
    result = _train_lines(spark, base_dir, classifier_config(epochs=epochs))
    return _written_model(spark, base_dir, result.network, model_dir)


def train_single_worker(spark: SparkSession, base_dir: str,
                        model_dir: str | None = None) -> DataFrame:
    """Plain sequential mini-batch training, one worker and window 1; writes the model."""
    result = _train_lines(spark, base_dir, classifier_config(num_workers=1, window=1))
    return _written_model(spark, base_dir, result.network, model_dir)


def training_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged updates and wall time of the 3-worker training run on line examples."""
    result = _train_lines(spark, base_dir, classifier_config())
    return _report(spark, {"updates": ("bigint", result.updates),
                           "training_seconds": ("double", result.training_seconds)})


def resume_training(spark: SparkSession, base_dir: str, stop_after_rounds: int = 7) -> DataFrame:
    """A run stopped after ``stop_after_rounds`` rounds and resumed from its saved state.

    Returns the round log of the whole run: every (epoch, round) exactly once.
    """
    state_dir = scratch_path(spark, "train-state")
    cfg = classifier_config(checkpoint_every=1)
    try:
        _train_lines(spark, base_dir, cfg, state_dir=state_dir, stop_after=stop_after_rounds)
    except training.StopTraining:
        pass
    result = _train_lines(spark, base_dir, cfg, state_dir=state_dir)
    rows = [(int(r["epoch"]), int(r["round"]), int(r["shards"]), int(r["rows"]))
            for r in result.round_log]
    return spark.createDataFrame(rows, "epoch int, round bigint, shards int, rows bigint")


def train_preset_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full six-block network on labelled photos stretched to 64x64 RGB, data-parallel."""
    data = labelled_photo_features(spark, base_dir, 64)
    spec = layers.preset_network((64, 64, 3), 9)
    train_rows = data.where(F.col("split") == "train")
    test_rows = data.where(F.col("split") == "test").select("features", "label")
    result = training.train(train_rows, spec, classifier_config(scale=BYTE_SCALE), id_col="path")
    return _report(spark, {
        "parameters": ("bigint", spec.parameters),
        "train_rows": ("bigint", result.train_rows),
        "test_rows": ("bigint", test_rows.count()),
        "accuracy": ("double", _accuracy(result.network, test_rows, BYTE_SCALE)),
        "updates": ("bigint", result.updates),
        "training_seconds": ("double", result.training_seconds),
    })
