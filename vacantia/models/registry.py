"""Model registry. Each training run is saved as a separate version with its parameters and metrics."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from vacantia.errors import MissingInputError
from vacantia.sources.filesystem import Location
from vacantia.sources.stored import VersionedOutput

_PIPELINE_DIR = "pipeline"
_METRICS_FILE = "metrics.json"


class SavedModel:
    """A named, versioned model in a model directory. Scoring uses the latest completed run."""

    def __init__(self, spark: SparkSession, model_dir: str, name: str):
        self._versions = VersionedOutput(spark, f"{model_dir}/{name}")

    def save(
        self,
        model: PipelineModel,
        parameters: dict,
        evaluate: Callable[[PipelineModel], dict] | None = None,
    ) -> dict:
        """Save the model with its run metadata, and return that metadata.

        ``evaluate`` receives the model reloaded from storage, so a model that cannot be loaded or applied never
        replaces the previous version.
        """
        metadata = {"parameters": parameters}

        def write_version(version_dir: Location) -> None:
            model.save((version_dir / _PIPELINE_DIR).path)
            if evaluate:
                metadata.update(
                    evaluate(PipelineModel.load((version_dir / _PIPELINE_DIR).path))
                )
            (version_dir / _METRICS_FILE).write_json(metadata)

        self._versions.publish(write_version)
        return metadata

    def retire(self, reason: str) -> None:
        """Record a run that produced no model, so that earlier versions are no longer used for scoring."""
        self._versions.publish(
            lambda version_dir: (version_dir / _METRICS_FILE).write_json(
                {"retired": reason}
            )
        )

    def is_ready(self) -> bool:
        """Return whether the latest completed run saved a model for scoring."""
        version_dir = self._versions.current()
        return version_dir is not None and (version_dir / _PIPELINE_DIR).exists()

    def load(self) -> PipelineModel:
        """Load the current model. Raises MissingInputError if none was saved, or if it was retired."""
        if not self.is_ready():
            raise MissingInputError(
                f"no saved model at {self._versions.root.path}; train the models first"
            )
        return PipelineModel.load((self._versions.current() / _PIPELINE_DIR).path)

    def metrics(self) -> dict:
        """Return the current model's test metrics, or an empty dict if none were saved."""
        version_dir = self._versions.current()
        has_metrics_file = (
            version_dir is not None and (version_dir / _METRICS_FILE).exists()
        )
        return (
            (version_dir / _METRICS_FILE).read_json().get("metrics", {})
            if has_metrics_file
            else {}
        )

    def runs(self) -> list[dict]:
        """Return the metadata of all training runs, oldest first."""
        metrics_files = (
            self._versions.root / name / _METRICS_FILE
            for name in self._versions.names()
        )
        return [
            metrics_file.read_json()
            for metrics_file in metrics_files
            if metrics_file.exists()
        ]
