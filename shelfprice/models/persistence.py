"""Saving and loading fitted objects, without pickle.

``model.json`` holds all plain state. Spark ML's ensembles are stored beside it in their format,
and matrices and tables as Parquet. Loading can only build the classes listed here.
"""

import hashlib
import json
import logging
from dataclasses import is_dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from shelfprice.functions.matrices import to_list_array, to_matrix
from shelfprice.models import blocks, preparations
from shelfprice.models.blending import Blend
from shelfprice.models.fitting import Predictor
from shelfprice.models.linear import LinearModel
from shelfprice.models.packaged import PriceModel
from shelfprice.models.sparse_boosting import SparseBoostedModel
from shelfprice.models.stacking import Combiner, Stack
from shelfprice.models.trees import BoostedModel, ForestModel, Splittable
from shelfprice.operators.scaling import Imputer, Scaler
from shelfprice.operators.svd import TextProjection, fit_projection
from shelfprice.operators.tfidf import TermRules, Vocabulary
from shelfprice.session import run_concurrently
from shelfprice.sources.location import Location
from shelfprice.sources.outputs import get_current_version, is_published, publish

log = logging.getLogger(__name__)

_SERIALIZABLE_CLASSES = {
    kind.__name__: kind
    for kind in (
        blocks.Compressed,
        blocks.Joined,
        blocks.Levels,
        blocks.MedianFilled,
        blocks.Numbers,
        blocks.Scaled,
        blocks.ScaledSparse,
        blocks.Terms,
        blocks.Vector,
        preparations.Attributes,
        preparations.BasicVector,
        preparations.MeasureVector,
        preparations.Words,
        Blend,
        BoostedModel,
        Combiner,
        ForestModel,
        Imputer,
        LinearModel,
        Predictor,
        PriceModel,
        Scaler,
        SparseBoostedModel,
        Splittable,
        Stack,
        TermRules,
        TextProjection,
        Vocabulary,
    )
}
_ENSEMBLE_CLASSES = {
    kind.__name__: kind for kind in (GBTRegressionModel, RandomForestRegressionModel)
}

Fitted = TypeVar("Fitted")


class CorruptModelError(Exception):
    """A saved model is incomplete, unreadable or of another kind than expected."""


def publish_model(model: Any, folder: Location) -> None:
    """Make ``model`` the current content of ``folder``."""
    with publish(folder) as version:
        save_model(model, version)


def save_model(model: Any, version: Location) -> None:
    """Write a fitted object, or a list of them, into a version that is being published."""
    attachments = []

    def describe(part: Any) -> dict[str, Any]:
        if is_dataclass(part):
            return {"@class": type(part).__name__, **vars(part)}
        attachments.append(part)
        return {"@attachment": len(attachments) - 1}

    def write(number: int) -> dict[str, Any]:
        return _write_artifact(attachments[number], version / f"model-part-{number}")

    state = json.loads(json.dumps(model, default=describe))
    listed = run_concurrently(version.spark, write, range(len(attachments)))
    (version / "model.json").write_text(
        json.dumps({"attachments": listed, "state": state})
    )


def load_model(folder: Location, expected: type[Fitted]) -> Fitted:
    """Read the current model of ``folder``. Any damage is an error, never a default price."""
    version = get_current_version(folder)

    def read(entry: tuple[int, dict[str, Any]]) -> Any:
        number, description = entry
        return _read_artifact(description, version / f"model-part-{number}")

    def build(fields: dict[str, Any]) -> Any:
        if "@attachment" in fields:
            return attachments[fields["@attachment"]]
        return (
            _SERIALIZABLE_CLASSES[fields.pop("@class")](**fields)
            if "@class" in fields
            else fields
        )

    try:
        document = (version / "model.json").read_text()
        listed = json.loads(document)["attachments"]
        attachments = run_concurrently(version.spark, read, enumerate(listed))
        model = json.loads(document, object_hook=build)["state"]
    except (
        OSError,
        ValueError,
        LookupError,
        TypeError,
        Py4JJavaError,
        PySparkException,
    ) as error:
        raise CorruptModelError(f"cannot load the model in {version}") from error
    if not isinstance(model, expected):
        raise CorruptModelError(f"{version} holds no {expected.__name__}")
    return model


def load_or_fit_projection(
    folder: Location,
    rows: DataFrame,
    documents: Column,
    rules: TermRules,
    components: int,
) -> TextProjection:
    """Fit and save a projection, or load the one saved for the same documents and settings."""
    checksum = F.sum(xxhash64(documents).cast("decimal(38)"))
    fingerprint = repr((*rows.agg(count("*"), checksum).first(), rules, components))
    place = folder / hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
    if is_published(place):
        log.info("reusing the vocabulary and components in %s", place)
        return load_model(place, TextProjection)
    projection = fit_projection(rows, documents, rules, components)
    publish_model(projection, place)
    return projection


def _write_artifact(part: Any, place: Location) -> dict[str, Any]:
    if isinstance(part, np.ndarray):
        table = pa.table({"row": np.arange(len(part)), "values": to_list_array(part)})
        place.spark.createDataFrame(table).write.parquet(place.path)
        return {"kind": "matrix", "shape": part.shape}
    if isinstance(part, DataFrame):
        part.write.parquet(place.path)
        return {"kind": "table"}
    part.save(place.path)
    return {"kind": type(part).__name__}


def _read_artifact(description: dict[str, Any], place: Location) -> Any:
    if description["kind"] == "table":
        return place.spark.read.parquet(place.path)
    if description["kind"] != "matrix":
        return _ENSEMBLE_CLASSES[description["kind"]].load(place.path)
    height, width = description["shape"]
    table = place.spark.read.parquet(place.path).toArrow().sort_by("row")
    return to_matrix(table["values"].combine_chunks(), width).reshape(height, width)
