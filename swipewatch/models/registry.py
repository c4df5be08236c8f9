"""A versioned model registry backed by the ``model_versions`` and ``tree_nodes`` tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from swipewatch.models.classifiers import (
    Classifier,
    LogisticModel,
    Split,
    Tree,
    TreeEnsemble,
)
from swipewatch.sources import storage, tables

STAGES = ("None", "Staging", "Production", "Archived")

# A model becomes part of a query plan, so its size is checked when it is loaded.
MAX_TREE_NODES = 200_000


@dataclass(frozen=True)
class ModelVersion:
    """A model and its registry metadata."""

    name: str
    version: int
    stage: str
    run_id: str
    model: Classifier


class ModelRegistry:
    """An append-only model registry in ``folder``. Assumes one writer per model name at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self) -> DataFrame:
        """Return one row per registered version."""
        return tables.read_table_or_empty(self.spark, self.folder, "model_versions")

    def register(
        self, name: str, model: Classifier, run_id: str, stage: str = "None"
    ) -> ModelVersion:
        """Store ``model``, trained by ``run_id``, as the next version of ``name``."""
        if stage not in STAGES:
            raise ValueError(f"The stage is one of {', '.join(STAGES)}, not {stage}")
        versions_df = self.versions().filter(col("model_name") == name)
        version = (versions_df.agg(F.max("model_version")).first()[0] or 0) + 1
        model_id = _new_id()
        # Write the version row last, so nothing references the nodes until they are all stored.
        if isinstance(model, TreeEnsemble):
            nodes = [(_new_id(), model_id, *node) for node in _node_rows(model)]
            tables.append_rows(self.spark, self.folder, "tree_nodes", nodes)
        weights = model.weights if isinstance(model, LogisticModel) else ()
        row = (
            model_id,
            name,
            version,
            stage,
            run_id,
            model.intercept,
            model.features,
            weights,
        )
        tables.append_rows(self.spark, self.folder, "model_versions", [row])
        return ModelVersion(name, version, stage, run_id, model)

    def promote(
        self, name: str, stage: str, version: int | None = None
    ) -> ModelVersion:
        """Re-register a version (the latest by default) as the newest version in ``stage``.

        To roll back a stage, promote an earlier version.
        """
        source = self.load(name, version=version)
        return self.register(name, source.model, source.run_id, stage)

    def load(
        self, name: str, stage: str | None = None, version: int | None = None
    ) -> ModelVersion:
        """Load the latest version of ``name``, optionally filtered by stage and version number."""
        filters = {"model_name": name, "stage": stage, "model_version": version}
        return self._load(
            {key: value for key, value in filters.items() if value is not None}
        )

    def load_run(self, run_id: str) -> ModelVersion:
        """Load the model registered by a training run."""
        return self._load({"run_id": run_id})

    def archive(self, name: str, ensemble: TreeEnsemble, timestamp: datetime) -> str:
        """Write a timestamped, self-contained JSON copy of a tree model and return its path."""
        path = f"{self.folder}/archive/{name}_{timestamp:%Y%m%dT%H%M%S%f}.json"
        storage.write_json(self.spark, path, asdict(ensemble))
        return path

    def load_archived(self, path: str) -> TreeEnsemble:
        """Load a model from a file written by :meth:`archive`."""

        def parse_tree(node: list | float) -> Tree:
            return (
                Split(*node[:3], *map(parse_tree, node[3:]))
                if isinstance(node, list)
                else node
            )

        document = storage.read_json(self.spark, path)
        trees = tuple(map(parse_tree, document["trees"]))
        return TreeEnsemble(tuple(document["features"]), document["intercept"], trees)

    def _load(self, filters: dict[str, object]) -> ModelVersion:
        versions_df = self.versions()
        for column, value in filters.items():
            versions_df = versions_df.filter(col(column) == value)
        row = versions_df.orderBy(desc("model_version")).first()
        if row is None:
            raise LookupError(f"No model with {filters} is registered in {self.folder}")
        features = tuple(row.feature_names)
        if row.weights:
            model = LogisticModel(features, row.intercept, tuple(row.weights))
        else:
            model = TreeEnsemble(
                features, row.intercept, self._load_trees(row.model_id)
            )
        return ModelVersion(
            row.model_name, row.model_version, row.stage, row.run_id, model
        )

    def _load_trees(self, model_id: int) -> tuple[Tree, ...]:
        nodes_df = tables.read_table(self.spark, self.folder, "tree_nodes")
        rows = nodes_df.filter(col("model_id") == model_id).take(MAX_TREE_NODES + 1)
        if len(rows) > MAX_TREE_NODES:
            raise ValueError(f"Model {model_id} has more than {MAX_TREE_NODES} nodes")
        nodes = {(row.tree_no, row.node_no): row for row in rows}

        def build_tree(node: Row) -> Tree:
            if node.feature == "leaf":
                return node.node_value
            children = [
                build_tree(nodes[node.tree_no, i])
                for i in (node.left_no, node.right_no)
            ]
            return Split(node.feature, node.node_value, node.null_left, *children)

        return tuple(build_tree(nodes[key]) for key in sorted(nodes) if key[1] == 0)


def _new_id() -> int:
    """Generate a random positive 63-bit ID to avoid collisions across concurrent or failed jobs."""
    return uuid.uuid4().int >> 65


def _node_rows(ensemble: TreeEnsemble) -> Iterator[tuple]:
    """Yield each node's ``tree_nodes`` columns from ``tree_no`` onward, in breadth-first order."""
    for tree_no, root in enumerate(ensemble.trees):
        queue = [root]
        for node_no, node in enumerate(queue):
            if isinstance(node, Split):
                children = (len(queue), len(queue) + 1)
                yield (
                    tree_no,
                    node_no,
                    node.feature,
                    node.below,
                    *children,
                    node.null_left,
                )
                queue += [node.left, node.right]
            else:
                yield (tree_no, node_no, "leaf", node, -1, -1, False)
