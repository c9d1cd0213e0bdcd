"""Persistence for trained models. Models have few parameters, so each version is stored as one JSON document."""

from dataclasses import asdict
from typing import TypeVar

from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.warehouse import Warehouse

Learned = TypeVar("Learned")


class ModelRegistry:
    """Stores the versions of one model under ``<warehouse>/learned/<name>``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.folder = f"{warehouse.root}/learned/{name}"
        self._files = HadoopFileSystem(warehouse.spark, self.folder)

    def save(self, model, evaluation: dict | None = None) -> None:
        """Save a new version. ``model`` must be a dataclass of JSON-serialisable values."""
        document = {"model": asdict(model), "evaluation": evaluation}
        self._files.publish_json(
            f"{self.folder}/{len(self._trainings()) + 1:06d}.json", document
        )

    def load(self, model_class: type[Learned]) -> Learned:
        """Load the latest model version."""
        return model_class(**self._newest()["model"])

    def evaluation(self) -> dict | None:
        """Return the evaluation metrics of the latest model version, if any."""
        return self._newest()["evaluation"]

    def _trainings(self) -> list[str]:
        return [
            name for name in self._files.names_in(self.folder) if name.endswith(".json")
        ]

    def _newest(self) -> dict:
        version_files = self._trainings()
        if not version_files:
            raise FileNotFoundError(f"no model in {self.folder}")
        return self._files.read_json(f"{self.folder}/{version_files[-1]}")
