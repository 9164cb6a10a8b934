"""Versioned model storage, with pointers to the latest and best versions."""

import json
from dataclasses import replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from pricesift.errors import InputError
from pricesift.models.base import METADATA_FILE, FEATURE_SETS, Model
from pricesift.models.interactions import ShopInteractions
from pricesift.models.neighbour_vote import NeighbourVote
from pricesift.models.network import Network
from pricesift.models.packaged import PackagedClassifier
from pricesift.models.trees import BoostedClassifier, BoostedRegressor, ForestClassifier
from pricesift.sources.files import Folder
from pricesift.sources.ledger import Ledger, new_version_name

LATEST = "latest"
BEST = "best"
# Subdirectory of a version that holds the shop encoding, for models that use one.
SHOP_ENCODING = "shop_encoding"
# Spark error substrings that indicate missing or corrupt files, as opposed to transient storage failures.
_CORRUPTION_MARKERS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "is not a Parquet file",
    "ChecksumException",
    "JsonParse",
)
_TREE_MODEL_CLASSES = (
    BoostedClassifier,
    BoostedRegressor,
    ForestClassifier,
    PackagedClassifier,
)
_MODEL_CLASSES_BY_KIND = {
    model_cls.kind: model_cls
    for model_cls in (*_TREE_MODEL_CLASSES, NeighbourVote, Network, ShopInteractions)
}


class ModelStore:
    """Model store rooted at ``location``. Versions are immutable, and pointers only reference fully written versions."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._ledger = Ledger(spark, location)

    def folder(self, version: str) -> str:
        """Return the directory path of ``version``."""
        return f"{self._location}/{version}"

    def save(self, model: Model, **metadata: Any) -> str:
        """Save ``model`` as a new timestamped version and return its name, without updating any pointers."""
        version = new_version_name()
        model.save(self._spark, self.folder(version), **metadata)
        return version

    def point(self, version: str, *pointers: str) -> None:
        """Atomically update all ``pointers`` to reference ``version``."""
        self._ledger.commit(**dict.fromkeys(pointers, version))

    def publish(self, model: Model, **metadata: Any) -> str:
        """Save ``model``, mark it as the latest version, and return its path."""
        version = self.save(model, **metadata)
        self.point(version, LATEST)
        return self.folder(version)

    def resolve(self, pointer: str) -> str | None:
        """Return the path that ``pointer`` references, or None if it is unset."""
        version = self._ledger.state.get(pointer)
        return version and self.folder(version)


def find_model(spark: SparkSession, location: str) -> str:
    """Return the path of the store's best version, falling back to its latest and then to ``location`` itself."""
    store = ModelStore(spark, location)
    path = store.resolve(BEST) or store.resolve(LATEST) or location
    if not Folder(spark, path).exists(METADATA_FILE):
        raise InputError(f"There is no saved model at {path}; train one first.")
    return path


def describe_model(spark: SparkSession, location: str) -> dict[str, Any]:
    """Return a saved model's metadata: its kind, features, parameters and notes."""
    return json.loads(
        Folder(spark, find_model(spark, location)).read_text(METADATA_FILE)
    )


def load_model(spark: SparkSession, location: str) -> Model:
    """Load the model resolved by ``find_model``, using the feature columns it was saved with.

    Raises ``InputError`` if the model is missing or corrupt. Other errors propagate unchanged.
    """
    path = find_model(spark, location)
    try:
        metadata = describe_model(spark, path)
        features = replace(
            FEATURE_SETS[metadata["feature_set"]], columns=tuple(metadata["features"])
        )
        return _MODEL_CLASSES_BY_KIND[metadata["kind"]].load_state(
            spark, f"{path}/state", features, metadata["params"]
        )
    except (json.JSONDecodeError, UnicodeDecodeError, KeyError) as exc:
        raise InputError(
            f"The description of the model at {path} is damaged: {exc!r}"
        ) from exc
    except (PySparkException, Py4JJavaError) as exc:
        if any(marker in str(exc) for marker in _CORRUPTION_MARKERS):
            raise InputError(
                f"The files of the model at {path} are missing or damaged."
            ) from exc
        raise
