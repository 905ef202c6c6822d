"""Scoring and evaluation jobs with the stored networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import images, layers, metrics, sampling
from ..session import scratch_path
from ..sources import photos
from ..sources.tables import read_table
from . import ingest, labels

PIXEL_MODEL = 11
PHOTO_MODEL = 12
PIXEL_SCALE = 250.0
BYTE_SCALE = 255.0
NUM_CLASSES = 9


def stored_network(spark: SparkSession, base_dir: str, model_id: int) -> layers.Network:
    return layers.load_network(read_table(spark, base_dir, "model_layers"), model_id)


def _grid_valid(spark, base_dir):
    return ingest.grid_examples(spark, base_dir).select("source", "split", "label", "features")


def _grid_layer(spark, base_dir, output_col, upto, pre_activation=False, training=False):
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    ex = _grid_valid(spark, base_dir).select("source", "label", "features")
    return layers.apply_layers(ex, net, "features", output_col, keep=["source", "label"],
                               upto=upto, pre_activation=pre_activation, scale=PIXEL_SCALE,
                               training=training)


def _layer_index(net: layers.Network, kind: str, nth: int = 0) -> int:
    found = [i for i, l in enumerate(net.layers) if l.kind == kind]
    return found[nth]


def apply_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's whole layer stack over every valid wide-table row: the class scores."""
    return _grid_layer(spark, base_dir, "scores", None)


def apply_layers_conv2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's first convolution, before its activation."""
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    return _grid_layer(spark, base_dir, "conv", _layer_index(net, "conv2d"), pre_activation=True)


def apply_layers_relu(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rectified output of model 11's first convolution."""
    conv = apply_layers_conv2d(spark, base_dir)
    return conv.select("source", "label",
                       F.transform("conv", lambda x: F.greatest(x, F.lit(0.0).cast("float")))
                       .alias("activated"))


def _pooled_flat(spark, base_dir):
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    return _grid_layer(spark, base_dir, "pooled", _layer_index(net, "max_pool2d")), net


def apply_layers_maxpool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's 2x2 max pooling of the activated convolution, as a 4x4x4 tensor."""
    flat, net = _pooled_flat(spark, base_dir)
    h, w, c = net.layers[_layer_index(net, "max_pool2d")].out_shape
    from ..functions.arrays import reshape
    return flat.select("source", "label", reshape("pooled", (h, w, c)).alias("pooled"))


def apply_layers_gaussian_dropout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's gaussian dropout (rate 0.3) in training mode over the flattened pooling."""
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    pool_idx = _layer_index(net, "max_pool2d")
    drop_idx = _layer_index(net, "gaussian_dropout")
    pooled = _grid_layer(spark, base_dir, "pooled", pool_idx)
    drop_net = layers.Network([net.layers[drop_idx]], net.layers[pool_idx].out_shape)
    return layers.apply_layers(pooled.withColumn("__p", F.col("pooled")), drop_net, "__p",
                               "dropped", keep=["source", "label", "pooled"], training=True,
                               seed=7)


def apply_layers_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's pooled tensor flattened row-major to 64 values."""
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    return _grid_layer(spark, base_dir, "flat", _layer_index(net, "flatten"))


def apply_layers_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's final dense layer before softmax: 9 logits."""
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    return _grid_layer(spark, base_dir, "logits", _layer_index(net, "dense", -1),
                       pre_activation=True)


def apply_layers_softmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's logits turned into class scores summing to one."""
    logits = apply_layers_dense(spark, base_dir)
    from ..functions.arrays import softmax
    return logits.select("source", "label",
                         F.transform(softmax("logits"), lambda x: x.cast("float")).alias("scores"))


def _line_test_examples(spark, base_dir):
    return ingest.line_examples(spark, base_dir).where(F.col("split") == "test").select(
        "example_key", "label", "features")


def predict_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's class scores and predicted class for every valid line example."""
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    ex = ingest.line_examples(spark, base_dir).select("source", "split", "example_key", "label",
                                                       "features")
    return layers.predict(ex, net, "features", scale=PIXEL_SCALE,
                          keep=["source", "split", "example_key", "label"])


def evaluate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of model 11 on the test line examples."""
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    return metrics.accuracy(layers.predict(
        _line_test_examples(spark, base_dir), net, "features", scale=PIXEL_SCALE, keep=["label"]))


def _grid_test_scored(spark, base_dir):
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    test = _grid_valid(spark, base_dir).where(F.col("split") == "test")
    return layers.predict(test, net, "features", scale=PIXEL_SCALE, keep=["source", "label"])


def accuracy_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model 11's accuracy per test file of the wide table."""
    return metrics.accuracy(_grid_test_scored(spark, base_dir), by=["source"])


def precision_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support, predictions, correct, precision and recall of model 11 per class."""
    return metrics.precision_by_class(_grid_test_scored(spark, base_dir), NUM_CLASSES)


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows of the wide table by true and predicted class."""
    return metrics.confusion_counts(_grid_test_scored(spark, base_dir))


def cross_entropy_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean categorical cross-entropy of model 11 on the wide table's test rows."""
    return metrics.cross_entropy(_grid_test_scored(spark, base_dir))


def preview_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 test line examples by example_key, beside model 11's prediction."""
    net = stored_network(spark, base_dir, PIXEL_MODEL)
    first = sampling.preview(_line_test_examples(spark, base_dir), ["example_key"], 100)
    return layers.predict(first, net, "features", scale=PIXEL_SCALE,
                          keep=["rank", "example_key", "label"]).select(
        "rank", "example_key", "label", "prediction_index")


def score_photo_files(files: DataFrame, net: layers.Network) -> DataFrame:
    """Decode, resize and score photo files in one pass, so that no pixel returns to Spark."""
    height, width, _ = net.input_shape
    return photos.map_photos(
        files, photos.only_images, images.flatten_step(height, width, "RGB"),
        layers.score_step(net, "features", "scores", None, False, BYTE_SCALE, False, 0,
                          ["path", "batch_id"], "prediction_index"),
        schema="path string, batch_id bigint, scores array<float>, prediction_index int")


def score_photos(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model 12's class scores for every decodable photo, written as a table keyed by path."""
    net = stored_network(spark, base_dir, PHOTO_MODEL)
    scored = score_photo_files(ingest.photo_contents(spark, base_dir), net)
    target = out_dir or scratch_path(spark, "photo-scores")
    scored.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def evaluate_photo_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: how often model 12 predicts the class the current sheet gives."""
    net = stored_network(spark, base_dir, PHOTO_MODEL)
    scored = score_photo_files(ingest.photo_contents(spark, base_dir), net) \
        .select("path", "prediction_index")
    lab = labels.photo_labels(spark, base_dir).where(F.col("label").isNotNull()) \
        .select("path", "batch_id", "label")
    joined = lab.join(scored, on="path", how="inner")
    return metrics.accuracy(joined, by=["batch_id"]).withColumnRenamed("examples", "photos") \
        .select("batch_id", "photos", "correct", "accuracy")
