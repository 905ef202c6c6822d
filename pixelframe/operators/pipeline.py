"""``pyspark.ml`` stages for the chained model: category indexer, standardiser, classifier.

The stages are ordinary Estimators and Models with Params, so ``pyspark.ml.Pipeline`` fits them in
order on training rows and applies the fitted chain to any other rows. The fitted chain is saved
with ``PipelineModel.save`` and loaded with ``PipelineModel.load``, without its training data.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import features
from .layers import Network, load_network, predict
from .training import TrainConfig, TrainResult, train


class _Writer(MLWriter):
    def __init__(self, stage: "FittedStage"):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.fitted_table(self.sparkSession).write.parquet(f"{path}/data")


class _Reader(MLReader):
    def __init__(self, kind: type["FittedStage"]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> "FittedStage":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind.from_table(self.sparkSession.read.parquet(f"{path}/data"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class FittedStage(Model, MLWritable, MLReadable):
    """A fitted stage that is saved as its Params and one table."""

    def fitted_table(self, spark: SparkSession) -> DataFrame:
        """What was learnt, as a table."""
        raise NotImplementedError

    @classmethod
    def from_table(cls, table: DataFrame) -> "FittedStage":
        """The stage that ``table`` was saved from, without its Params."""
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class CategoryIndexer(Estimator, HasInputCol, HasOutputCol):
    """Frequency ranks of a string column; unseen values map to null."""

    def __init__(self, input_col: str = "category", output_col: str = "index_category"):
        super().__init__()
        self._set(inputCol=input_col, outputCol=output_col)

    def _fit(self, dataset: DataFrame) -> "CategoryIndexModel":
        column = self.getInputCol()
        table = features.index_categories(dataset.select(column), column)
        return self._copyValues(CategoryIndexModel(features.CategoryIndex(table, column)))


class CategoryIndexModel(FittedStage, HasInputCol, HasOutputCol):
    def __init__(self, index: features.CategoryIndex):
        super().__init__()
        self.index = index

    def fitted_table(self, spark: SparkSession) -> DataFrame:
        return self.index.table

    @classmethod
    def from_table(cls, table: DataFrame) -> "CategoryIndexModel":
        return cls(features.CategoryIndex(table))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.index.col = self.getInputCol()
        return self.index.transform(dataset, self.getOutputCol())


class FeatureStandardizer(Estimator, HasInputCol, HasOutputCol):
    """Per-position z-scores fitted on the training rows (sample deviation; zero gives 0)."""

    def __init__(self, input_col: str = "features", output_col: str = "scaled"):
        super().__init__()
        self._set(inputCol=input_col, outputCol=output_col)

    def _fit(self, dataset: DataFrame) -> "FeatureStandardizerModel":
        return self._copyValues(FeatureStandardizerModel(
            features.Standardizer.fit(dataset, self.getInputCol())))


class FeatureStandardizerModel(FittedStage, HasInputCol, HasOutputCol):
    def __init__(self, scaler: features.Standardizer):
        super().__init__()
        self.scaler = scaler

    def fitted_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.scaler.means, self.scaler.stds)],
                                     "means array<double>, stds array<double>")

    @classmethod
    def from_table(cls, table: DataFrame) -> "FeatureStandardizerModel":
        return cls(features.Standardizer(*table.select("means", "stds").first()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scaler.transform(dataset, self.getInputCol(), self.getOutputCol())


class _HasScale(Params):
    scale = Param(Params._dummy(), "scale", "what features are divided by", TypeConverters.toFloat)


class ConvClassifier(Estimator, HasFeaturesCol, _HasScale):
    """Data-parallel training of a layer spec; the fitted model appends scores and the class."""

    def __init__(self, spec: Network, config: TrainConfig, id_col: str, features_col: str = "features",
                 label_col: str = "label"):
        super().__init__()
        self.spec, self.config, self.id_col, self.label_col = spec, config, id_col, label_col
        self._set(featuresCol=features_col, scale=config.scale)

    def _fit(self, dataset: DataFrame) -> "ConvClassifierModel":
        result = train(dataset, self.spec, self.config, id_col=self.id_col,
                       features_col=self.getFeaturesCol(), label_col=self.label_col)
        return self._copyValues(ConvClassifierModel(result.network, result))


class ConvClassifierModel(FittedStage, HasFeaturesCol, _HasScale):
    def __init__(self, network: Network, result: TrainResult | None = None):
        """``result`` tells about the training; a loaded model has none."""
        super().__init__()
        self.network, self.result = network, result

    def fitted_table(self, spark: SparkSession) -> DataFrame:
        return self.network.to_rows(1, spark)

    @classmethod
    def from_table(cls, table: DataFrame) -> "ConvClassifierModel":
        return cls(load_network(table.withColumn("model_name", F.lit("")), 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column = self.getFeaturesCol()
        return predict(dataset.withColumn("__f", F.col(column)), self.network, "__f",
                       scale=self.getOrDefault("scale"), keep=dataset.columns)
