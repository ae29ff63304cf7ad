"""ML persistence for estimators and models defined as dataclasses."""

from __future__ import annotations

import dataclasses
import inspect
import json
import typing
import uuid

from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensity import files

# pyspark.ml reads a saved stage's class name from this file when loading a pipeline.
_METADATA_FILE = "metadata/part-00000"


class Stage(Params, MLWritable, MLReadable):
    """Base class for persistable dataclasses whose fields are JSON values, DataFrames or other stages."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a stage has been saved at ``path``. Incomplete saves do not count."""
    return files.exists(spark, f"{path}/{_METADATA_FILE}")


def _class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = self._describe(self._stage, path)
        files.publish_text(
            self.sparkSession, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def _describe(self, stage: Stage, path: str) -> dict:
        """Write DataFrame fields to Parquet and return metadata with their locations and all other fields."""
        state = {}
        for field in dataclasses.fields(stage):
            value = getattr(stage, field.name)
            if isinstance(value, DataFrame):
                folder = f"{field.name}-{uuid.uuid4().hex}"
                value.write.parquet(f"{path}/{folder}")
                value = {"folder": folder, "schema": value.schema.jsonValue()}
            elif isinstance(value, Stage):
                value = self._describe(value, path)
            state[field.name] = value
        return {"class": _class_name(type(stage)), "uid": stage.uid, "state": state}


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Stage:
        metadata = json.loads(
            files.read_text(self.sparkSession, f"{path}/{_METADATA_FILE}")
        )
        return self._restore(self._kind, metadata, path)

    def _restore(self, kind: type[Stage], metadata: dict, path: str) -> Stage:
        if metadata["class"] != _class_name(kind):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {kind.__name__}"
            )
        state = {}
        field_types = typing.get_type_hints(kind)
        for name, value in metadata["state"].items():
            if field_types[name] is DataFrame:
                reader = self.sparkSession.read.schema(
                    StructType.fromJson(value["schema"])
                )
                value = reader.parquet(f"{path}/{value['folder']}")
            elif inspect.isclass(field_types[name]) and issubclass(
                field_types[name], Stage
            ):
                value = self._restore(field_types[name], value, path)
            state[name] = value
        return kind(**state)._resetUid(metadata["uid"])
