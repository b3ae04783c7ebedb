"""Versioned model folders.

A model folder holds a marker file naming the model kind and one
sub-folder per save (``v-00001``, ``v-00002``, ...).  A save never deletes:
it adds the next version and writes its ``metadata.json`` last, as the
commit mark.  Loading takes the newest committed version.  A non-empty
folder without the marker is not a model and is never written into, so a
training job cannot overwrite the folder that holds its own input data.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from intentional.sources import files

MARKER = "_intentional_model.json"


class NotAModelFolder(RuntimeError):
    pass


def begin_save(spark: SparkSession, path: str, kind: str) -> str:
    """Check the folder and return the path of a new, empty version folder."""
    path = path.rstrip("/")
    names = files.list_names(spark, path)
    if names:
        if MARKER not in names:
            raise NotAModelFolder(f"{path} is not empty and holds no saved model; refusing to write")
        found = json.loads(files.read_text(spark, f"{path}/{MARKER}"))
        if found.get("kind") != kind:
            raise NotAModelFolder(f"{path} holds a {found.get('kind')} model, not {kind}")
    else:
        files.write_text(spark, f"{path}/{MARKER}", json.dumps({"kind": kind}))
    versions = [n for n in files.list_names(spark, path) if n.startswith("v-") and n[2:].isdigit()]
    nxt = 1 + max((int(v[2:]) for v in versions), default=0)
    return f"{path}/v-{nxt:05d}"


def commit_save(spark: SparkSession, version_dir: str, metadata: dict) -> None:
    files.write_text(spark, f"{version_dir}/metadata.json", json.dumps(metadata, sort_keys=True))


def latest_version(spark: SparkSession, path: str, kind: str) -> tuple[str, dict]:
    """The newest committed version folder and its metadata."""
    path = path.rstrip("/")
    names = files.list_names(spark, path)
    if MARKER not in names:
        raise NotAModelFolder(f"{path} holds no saved model")
    found = json.loads(files.read_text(spark, f"{path}/{MARKER}"))
    if found.get("kind") != kind:
        raise NotAModelFolder(f"{path} holds a {found.get('kind')} model, not {kind}")
    versions = (n for n in names if n.startswith("v-") and n[2:].isdigit())
    for v in sorted(versions, key=lambda name: int(name[2:]), reverse=True):
        if "metadata.json" in files.list_names(spark, f"{path}/{v}"):
            return f"{path}/{v}", json.loads(files.read_text(spark, f"{path}/{v}/metadata.json"))
    raise NotAModelFolder(f"{path} has no committed version")
