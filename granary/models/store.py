"""Persist fitted models so that a later session or a resumed build can score without refitting."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, xxhash64

from granary import __version__
from granary.models.estimators import LinearModel, Model, TreeModel
from granary.models.forest import TREES_PER_GROUP
from granary.models.preparation import FeatureScale
from granary.models.trees import NODES_SCHEMA, TreeEnsemble
from granary.operators.sets import create_literal_df
from granary.sources import filesystem
from granary.sources.editions import get_latest_version, new_edition
from granary.sources.exports import read_json, write_json
from granary.sources.tables import table_path
from granary.workspace import choose_partition_count

log = logging.getLogger(__name__)

T = TypeVar("T")

_FINGERPRINT_SCHEMA = (
    "version string, settings string, n_train bigint, rows_digest string"
)
_MODEL_SCHEMA = (
    "scales array<struct<feature: string, median: double, mean: double, deviation: double>>, link string, "
    "coefficients array<double>, fills_gaps boolean, start_from string"
)


def write_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write a model's training statistics and coefficients as JSON, and any trees as a Parquet table of nodes."""
    if isinstance(model, TreeModel):
        _unpack_nodes(spark, model).write.parquet(table_path(folder, "nodes"))
        model_fields = None, model.fills_gaps, model.start_from
    else:
        model_fields = model.coefficients, True, None
    record = list(map(asdict, model.scales)), model.link, *model_fields
    write_json(create_literal_df(spark, [record], _MODEL_SCHEMA), f"{folder}/model")


def read_model(spark: SparkSession, folder: str) -> Model:
    """Load a model saved by ``write_model``. Its predictions are identical to those of the original."""
    record = read_json(spark, f"{folder}/model", _MODEL_SCHEMA).first()
    scales = [FeatureScale(*scale) for scale in record.scales]
    if record.coefficients is not None:
        return LinearModel(scales, record.coefficients, record.link)
    tree_groups = _pack_tree_groups(
        spark.read.schema(NODES_SCHEMA).parquet(table_path(folder, "nodes"))
    )
    return TreeModel(
        scales, tree_groups, record.link, record.fills_gaps, record.start_from
    )


def _unpack_nodes(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Deserialise a model's nodes into a DataFrame. This runs on executors because a forest has millions of nodes."""
    tree_groups = model.shared_groves
    offsets = [
        0,
        *accumulate(len(TreeEnsemble.unpack(group).left) for group in model.groves),
    ]

    def unpack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id in (
            group_id for batch in batches for group_id in batch["id"].to_pylist()
        ):
            yield from TreeEnsemble.unpack(tree_groups.value[group_id]).to_table(
                offsets[group_id]
            ).to_batches()

    n_partitions = min(len(model.groves), choose_partition_count(spark, offsets[-1]))
    return spark.range(len(model.groves), numPartitions=n_partitions).mapInArrow(
        unpack_groups, NODES_SCHEMA
    )


def _pack_tree_groups(nodes_df: DataFrame) -> list[bytes]:
    """Serialise each group of trees on the executors and collect the results in group order."""

    def pack_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "grove": group["grove"][:1],
                "packed": [TreeEnsemble.from_table(group).pack()],
            }
        )

    grouped = nodes_df.withColumn("grove", expr(f"tree div {TREES_PER_GROUP}")).groupBy(
        "grove"
    )
    return [
        bytes(packed)
        for _, packed in sorted(
            grouped.applyInArrow(pack_group, "grove bigint, packed binary").collect()
        )
    ]


@dataclass(frozen=True)
class ModelStore:
    """A versioned store of named models under ``root``. If ``root`` is None, nothing is persisted.

    Each version records a fingerprint of the settings, the library version and a digest of the training rows. The
    digest depends only on row values, not on row order or source.
    """

    spark: SparkSession
    root: str | None

    def fit_once(
        self,
        name: str,
        train_df: DataFrame,
        settings: object,
        fit: Callable[[], T],
        write: Callable[[SparkSession, T, str], None] = write_model,
        read: Callable[[SparkSession, str], T] = read_model,
    ) -> T:
        """Return the latest saved model if its fingerprint matches; otherwise fit and save a new version."""
        if self.root is None:
            return fit()
        fingerprint = __version__, repr(settings), *_compute_rows_digest(train_df)
        marker = f"_BASIS-{hashlib.sha256(repr(fingerprint).encode()).hexdigest()}"
        latest_dir = get_latest_version(self.spark, f"{self.root}/{name}")
        if latest_dir and filesystem.exists(self.spark, f"{latest_dir}/{marker}"):
            log.info("Model %s reused from %s", name, latest_dir)
            return read(self.spark, latest_dir)
        model = fit()
        with new_edition(self.spark, f"{self.root}/{name}") as version_dir:
            write(self.spark, model, version_dir)
            write_json(
                create_literal_df(self.spark, [fingerprint], _FINGERPRINT_SCHEMA),
                f"{version_dir}/basis",
            )
            filesystem.touch(self.spark, f"{version_dir}/{marker}")
        return model

    def load(self, name: str) -> Model:
        """Load the latest version of a named model, without needing its training rows or settings."""
        latest_dir = self.root and get_latest_version(self.spark, f"{self.root}/{name}")
        if not latest_dir:
            raise FileNotFoundError(f"No model {name} has been saved in {self.root}.")
        return read_model(self.spark, latest_dir)

    def names(self, task: str) -> list[str]:
        """List the names of a task's models that have a fully written version."""
        candidates = (
            filesystem.list_directory(self.spark, f"{self.root}/{task}")
            if self.root
            else []
        )
        return [
            name
            for name in candidates
            if get_latest_version(self.spark, f"{self.root}/{task}/{name}")
        ]


def _compute_rows_digest(df: DataFrame) -> tuple[int, str]:
    # xxhash64 skips nulls, so include null flags to distinguish which of two adjacent columns holds a value.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38)"))
    ).first()
    return row_count, str(hash_sum)
