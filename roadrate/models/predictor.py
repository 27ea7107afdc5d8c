"""Bundle a fitted model with its preprocessing so they are applied, saved and loaded together."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from roadrate.models.encoding import Encoder
from roadrate.models.learners import feature_importances
from roadrate.models.pipelines import estimate
from roadrate.sources import files


@dataclass(frozen=True)
class Predictor:
    encoder: Encoder
    learner: PipelineModel
    calibration: PipelineModel | None = None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as `output_col`. The model uses only the encoder's columns, never IDs or outcomes."""
        predictions = estimate(self.learner, df.select("*", self.encoder.vector()), "p")
        if self.calibration:
            predictions = estimate(self.calibration, predictions, "p")
        return predictions.drop("features").withColumnRenamed("p", output_col)

    def importances(self, spark: SparkSession) -> list[tuple[str, float]]:
        return feature_importances(spark, self.learner, self.encoder)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_json(spark, f"{model_dir}/features.json", self.encoder.to_json())
        self.learner.save(f"{model_dir}/learner")
        if self.calibration:
            self.calibration.save(f"{model_dir}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Predictor":
        has_calibration = files.exists(spark, f"{model_dir}/calibration")
        return cls(
            Encoder.from_json(files.read_json(spark, f"{model_dir}/features.json")),
            PipelineModel.load(f"{model_dir}/learner"),
            PipelineModel.load(f"{model_dir}/calibration") if has_calibration else None,
        )
