"""Model persistence: bundle table rows, and directories written by training jobs and loaded by scoring jobs."""

import hashlib
import logging
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tabrisk.errors import BundleNotFoundError, UnusableBundleError
from tabrisk.frames import iter_row_batches
from tabrisk.operators.encoding import (
    FeatureEncoding,
    InlineEncoder,
    Scaler,
    TableEncoder,
)
from tabrisk.operators.scoring import ModelBundle
from tabrisk.rules import LEVEL_COLUMN, FeatureSet, Target
from tabrisk.sources.releases import get_latest_release, new_release

logger = logging.getLogger(__name__)

SERVED_BUNDLE_NAME = "current"

_BUNDLE_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_-]{0,63}")


def bundle_from_row(row: Row, features: FeatureSet) -> ModelBundle:
    """Validate a bundle table row and deserialise it into a ``ModelBundle``."""
    if any(
        entry is None or None in entry or None in entry.classes
        for entry in row.encoders
    ):
        raise UnusableBundleError("the bundle's encoders hold a null")
    encoders = {
        entry.field: InlineEncoder(tuple(entry.classes))
        for entry in reversed(row.encoders)
    }
    if LEVEL_COLUMN not in encoders:
        raise UnusableBundleError(f"the bundle has no encoder for {LEVEL_COLUMN}")
    feature_encoders = {
        name: encoders[name] for name in features.categories if name in encoders
    }
    encoding = FeatureEncoding(
        features, feature_encoders, Scaler(row.scaler["mean"], row.scaler["std"])
    )
    return ModelBundle(encoding, tuple(row.features), tuple(row.weights), row.intercept)


def find_bundle(bundles_df: DataFrame, name: str, features: FeatureSet) -> ModelBundle:
    row = bundles_df.filter(col("bundle_name") == name).head()
    if row is None:
        raise BundleNotFoundError(f"the bundle table has no model named {name!r}")
    return bundle_from_row(row, features)


def iter_usable_bundles(
    bundles_df: DataFrame, features: FeatureSet, batch_size: int = 16
) -> Iterator[dict[str, ModelBundle]]:
    """Yield batches of valid models from a bundle table, keyed by name. Invalid models are logged and skipped."""
    for batch in iter_row_batches(bundles_df, batch_size):
        valid_bundles = {}
        for row in batch:
            try:
                valid_bundles[row.bundle_name] = bundle_from_row(row, features)
            except UnusableBundleError as error:
                logger.warning("model %r is refused: %s", row.bundle_name, error)
        if valid_bundles:
            yield valid_bundles


@dataclass(frozen=True)
class BundleStore:
    """A directory of named models, each saved as JSON, with Parquet tables for high-cardinality encoders.

    Overwriting a model and switching the served model are both atomic operations.
    Nothing is pickled.
    """

    spark: SparkSession
    folder: str

    def _folder_of(self, name: str) -> str:
        dir_name = (
            name
            if _BUNDLE_NAME_PATTERN.fullmatch(name)
            else f"named.{hashlib.sha256(name.encode()).hexdigest()}"
        )
        return f"{self.folder}/bundles/{dir_name}"

    def save(self, name: str, bundle: ModelBundle) -> None:
        encoding = bundle.encoding
        encoder_tables = {
            field: enc.codes
            for field, enc in encoding.encoders.items()
            if isinstance(enc, TableEncoder)
        }
        inline_classes = {
            field: enc.classes
            for field, enc in encoding.encoders.items()
            if field not in encoder_tables
        }
        with new_release(self.spark, self._folder_of(name)) as release:
            release.write(**encoder_tables)
            release.notes.update(
                name=name,
                features=bundle.terms,
                weights=bundle.weights,
                intercept=bundle.intercept,
                scaler=asdict(encoding.scaler),
                encoders=inline_classes,
                label=bundle.target.column,
                levels=bundle.target.levels,
                fills=dict(encoding.fills),
                inputs=asdict(encoding.features),
            )

    def load(self, name: str) -> ModelBundle:
        release = get_latest_release(self.spark, self._folder_of(name))
        if release is None:
            raise BundleNotFoundError(
                f"no model named {name!r} is stored in {self.folder}"
            )
        metadata = release.notes
        inputs = metadata["inputs"]
        features = FeatureSet(
            tuple(inputs["names"]), tuple(inputs["categories"]), inputs["number"]
        )
        encoders = {
            field: InlineEncoder(tuple(classes))
            for field, classes in metadata["encoders"].items()
        }
        encoders |= {
            field: TableEncoder(release.read(field)) for field in release.schemas
        }
        encoding = FeatureEncoding(
            features, encoders, Scaler(**metadata["scaler"]), metadata["fills"]
        )
        target = Target(metadata.get("label", LEVEL_COLUMN), *metadata["levels"])
        return ModelBundle(
            encoding,
            tuple(metadata["features"]),
            tuple(metadata["weights"]),
            metadata["intercept"],
            target,
        )

    def serve(self, name: str) -> None:
        """Mark a stored model as the one that scoring jobs use."""
        self.load(name)
        with new_release(self.spark, f"{self.folder}/served") as release:
            release.notes["name"] = name

    def served_name(self) -> str | None:
        release = get_latest_release(self.spark, f"{self.folder}/served")
        return release.notes["name"] if release else None
