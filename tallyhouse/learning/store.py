"""Persistence of fitted models and their evaluation reports in the warehouse."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Any, TypeVar

from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Model = TypeVar("Model")


@dataclass(frozen=True)
class ModelStore:
    """Versioned store with one numbered JSON file per fit or evaluation under `models/<name>`."""

    warehouse: Warehouse
    name: str

    def save(self, model: Any) -> None:
        """Save a model, which must be a dataclass of JSON-serializable values."""
        self._add("fits", asdict(model))

    def load(self, model_class: Callable[..., Model]) -> Model:
        """Load the most recently saved model."""
        return model_class(**self._latest("fits"))

    def report(self, metrics: Mapping[str, Any]) -> None:
        """Log and save the model's evaluation metrics on held-out data."""
        log.info("%s on held-out data: %s", self.name, metrics)
        self._add("quality", metrics)

    def latest_report(self) -> dict[str, Any]:
        """Load the most recently saved evaluation report."""
        return self._latest("quality")

    def _add(self, artifact_type: str, content: Mapping[str, Any]) -> None:
        spark = self.warehouse.spark
        folder = self.warehouse.path("models", self.name, artifact_type)
        files.create_json(
            spark, files.get_next_numbered_path(spark, folder, ".json"), content
        )

    def _latest(self, artifact_type: str) -> dict[str, Any]:
        spark = self.warehouse.spark
        folder = self.warehouse.path("models", self.name, artifact_type)
        if not (names := files.list_names(spark, folder)):
            raise FileNotFoundError(f"nothing is stored in {folder} yet")
        return files.read_json(spark, files.join_path(folder, names[-1]))
