"""A model registry for trained classifiers. Versions are immutable.

Layout under the root::

    VERSION/model/       the MLlib model
    VERSION/card.json    config, threshold, training counts and data version; written last as the commit marker
    _releases/N.json     records the version of the N-th release
"""

import datetime as dt
import itertools
import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from cardsieve.models.classifier import CLASSIFIER_TYPES, FraudClassifier, ModelConfig
from cardsieve.models.features import FEATURES
from cardsieve.sources.cleaned_store import DataVersion
from cardsieve.sources.filesystem import Folder


class ModelRegistry:
    """Saves, loads and releases the classifiers under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = Folder(spark, root)
        self._releases = self.root.child("_releases")

    def save(
        self,
        classifier: FraudClassifier,
        model_name: str,
        data_version: DataVersion | None = None,
    ) -> str:
        """Save a classifier and its training data version as the next free ``<model_name>-vN``; return that name."""
        candidates = (f"{model_name}-v{number}" for number in itertools.count(1))
        version = next(name for name in candidates if not self.root.exists(name))
        if classifier.model is not None:
            classifier.model.write().session(self.root.spark).save(
                self.root.path_of(f"{version}/model")
            )
        card = {
            "saved_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "kind": classifier.recipe.kind,
            "settings": dict(classifier.recipe.settings),
            "features": FEATURES,
            "has_model": classifier.model is not None,
            "threshold": classifier.threshold,
            "n_training": classifier.n_training,
            "fraud_share": classifier.fraud_share,
            "data": asdict(data_version) if data_version else None,
        }
        self.root.write_note(f"{version}/card.json", json.dumps(card, indent=2))
        return version

    def load(self, version: str) -> FraudClassifier:
        """Load a classifier version, which must have been trained on the library's current features."""
        card = json.loads(self.root.read_note(f"{version}/card.json"))
        if tuple(card["features"]) != FEATURES:
            raise ValueError(
                f"{version} was trained on other features: {card['features']}"
            )
        reader = CLASSIFIER_TYPES[card["kind"]][1].read().session(self.root.spark)
        model = (
            reader.load(self.root.path_of(f"{version}/model"))
            if card["has_model"]
            else None
        )
        config = ModelConfig(card["kind"], card["settings"])
        return FraudClassifier(
            config, model, card["threshold"], card["n_training"], card["fraud_share"]
        )

    def data_of(self, version: str) -> DataVersion | None:
        """Return the cleaned store version that a model was trained on, or None if not recorded."""
        data_version = json.loads(self.root.read_note(f"{version}/card.json")).get(
            "data"
        )
        return DataVersion(**data_version) if data_version else None

    def versions(self) -> list[str]:
        """List the complete versions, sorted by name."""
        return [
            e.name
            for e in self.root.entries()
            if e.is_folder and self.root.exists(f"{e.name}/card.json")
        ]

    def release(self, version: str) -> None:
        """Promote a version to the scoring service. Release an older version to roll back."""
        if version not in self.versions():
            raise LookupError(f"no complete version {version} in {self.root.path}")
        self._releases.write_note(
            f"{self._releases.last_numbered_note() + 1}.json",
            json.dumps({"version": version}),
        )

    def released_version(self) -> str | None:
        """Return the most recently released version, or None if there are no releases."""
        number = self._releases.last_numbered_note()
        return (
            json.loads(self._releases.read_note(f"{number}.json"))["version"]
            if number
            else None
        )
