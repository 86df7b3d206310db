"""Partitioned Parquet tables that support appends and upserts, for Spark sessions without a table format."""

import json
import uuid
from collections import Counter
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeroclime.functions.text import comma_join
from aeroclime.operators.frames import summarize
from aeroclime.operators.lookup import Lookup
from aeroclime.sources.fileio import Folder

MAX_LAYERS = 8

# Maps each partition path to its layers as (name, size in bytes), oldest first.
Layers = dict[str, list[tuple[str, int]]]


def _format_version_filename(version: int) -> str:
    return f"version-{version:06d}.json"


class VersionedTable:
    """A single-writer, merge-on-read table stored as layers of Parquet files.

    Each write puts only its own rows in a new folder, then commits by adding a small manifest of the active layers.
    A failure before the commit leaves the table unchanged, and earlier versions stay readable. If the table has
    `keys`, a layer's rows supersede all older rows with the same keys. When a partition exceeds `MAX_LAYERS`, its
    small, recent layers are compacted to keep reads fast and the manifest small.

    The table is partitioned by the `folders` columns, which support partition pruning, and by `partition`, a SQL
    expression that yields a short string. Both must be determined by the keys. An existing table keeps the layout it
    was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition: str = "'all'",
        keys: Sequence[str] = (),
        folders: Sequence[str] = (),
    ):
        self.spark, self.folder = spark, Folder(folder)
        self._layout = {
            "partition": partition,
            "keys": list(keys),
            "folders": list(folders),
        }
        self._layout = self._state(self.version())["layout"]
        self.keys, self._folders = self._layout["keys"], self._layout["folders"]
        self._part = f"coalesce(CAST({self._layout['partition']} AS STRING), 'none')"

    def version(self) -> int:
        """Return the latest committed version, or 0 for a new table. Uses binary search instead of listing files."""
        latest, step = 0, 1
        while self.folder.has(_format_version_filename(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self.folder.has(_format_version_filename(latest + step))
        return latest

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot as of `version`."""
        manifest = self._state(self.version() if version is None else version)
        if manifest["schema"] is None:
            raise FileNotFoundError(f"No table is stored in {self.folder.address}")
        return self._current(manifest, manifest["layers"])

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that `df` would be written to. For a new table, return no rows with `df`'s schema."""
        manifest = self._state(self.version())
        if manifest["schema"] is None:
            return df.filter("false")
        path = comma_join(
            [
                *(f"'{name}=', {name}, '/'" for name in self._folders),
                "'part='",
                self._part,
            ]
        )
        affected_paths = {
            path for (path,) in df.selectExpr(f"concat({path})").distinct().collect()
        }
        return self._current(
            manifest,
            {
                path: entries
                for path, entries in manifest["layers"].items()
                if path in affected_paths
            },
        )

    def add(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Commit `df` as a new layer and return the written rows. Keys in `cleared` are deleted using tombstones."""
        version, schema = self.version(), df.schema
        manifest = self._state(version)
        if (
            manifest["schema"]
            and StructType.fromJson(manifest["schema"]).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"The table in {self.folder.address} has other columns than {df.columns}"
            )
        if cleared is not None:
            df = df.unionByName(
                cleared.selectExpr(*self.keys, "true AS is_cleared"),
                allowMissingColumns=True,
            )
        manifest["schema"], new_layers = schema.jsonValue(), self._write(df, version)
        for path, entries in new_layers.items():
            manifest["layers"].setdefault(path, []).extend(entries)
        self._merge_layers(manifest, version)
        if self.version() != version:
            raise RuntimeError(
                f"Another writer changed {self.folder.address} in the meantime"
            )
        with self.folder.create(_format_version_filename(version + 1)) as stream:
            stream.write(json.dumps(manifest).encode())
        return self._current(manifest, new_layers)

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version does not reference.

        They are safe to delete as long as no write or read of an older version is in progress.
        """
        active_paths = set(self._paths(self._state(self.version())["layers"]))
        return sorted(
            {f"{self.folder.address}/{path}" for path in self._sizes(self.folder.path)}
            - active_paths
        )

    def _state(self, version: int) -> dict:
        if not version:
            return {"schema": None, "layout": self._layout, "layers": {}}
        with self.folder.open(_format_version_filename(version)) as stream:
            return json.loads(stream.read())

    def _paths(self, layers: Layers) -> list[str]:
        return [
            f"{self.folder.address}/layer={name}/{path}"
            for path, entries in layers.items()
            for name, _ in entries
        ]

    def _sizes(self, root: str) -> Counter[str]:
        sizes = Counter()
        for file in self.folder.system.get_file_info(
            fs.FileSelector(root, allow_not_found=True, recursive=True)
        ):
            if file.is_file and file.extension == "parquet":
                sizes[
                    file.path.removeprefix(f"{root}/").rpartition("/")[0]
                ] += file.size
        return sizes

    def _write(self, df: DataFrame, version: int) -> Layers:
        name = f"{version + 1:012d}-{uuid.uuid4().hex}"
        partition_cols = [*self._folders, "part"]
        partitioned_df = df.selectExpr("*", f"{self._part} AS part").hint(
            "rebalance", *partition_cols
        )
        partitioned_df.write.partitionBy(*partition_cols).parquet(
            f"{self.folder.address}/layer={name}"
        )
        return {
            path: [(name, n_bytes)]
            for path, n_bytes in self._sizes(f"{self.folder.path}/layer={name}").items()
        }

    def _scan(self, manifest: dict, layers: Layers) -> DataFrame:
        schema = (
            StructType.fromJson(manifest["schema"])
            .add("is_cleared", "boolean")
            .add("layer", "string")
        )
        reader = self.spark.read.schema(schema.add("part", "string")).option(
            "basePath", self.folder.address
        )
        return reader.parquet(*self._paths(layers)).select(schema.names).drop("part")

    def _unhidden(self, manifest: dict, layers: Layers) -> DataFrame:
        """Read `layers`, dropping rows that are superseded by a newer layer.

        Only keys from the delta layers are aggregated, which avoids shuffling the base layer for a few updates.
        """
        df = self._scan(manifest, layers)
        delta_layers = {path: entries[1:] for path, entries in layers.items()}
        if self.keys and any(delta_layers.values()):
            latest_layers = Lookup(
                summarize(
                    self._scan(manifest, delta_layers),
                    self.keys,
                    "max(layer) AS newest_layer",
                ),
                salted=False,
            )
            df = latest_layers.join(df, self.keys, "left").filter(
                "newest_layer IS NULL OR newest_layer = layer"
            )
        return df.drop("layer", "newest_layer")

    def _current(self, manifest: dict, layers: Layers) -> DataFrame:
        return (
            self._unhidden(manifest, layers)
            .filter("is_cleared IS NULL")
            .drop("is_cleared")
        )

    def _merge_layers(self, manifest: dict, version: int) -> None:
        """Compact the newest layers of each partition that exceeds `MAX_LAYERS`.

        To limit write amplification, an older layer is included only if the newer ones total at least half its size.
        """
        layers_to_compact = {}
        for path, entries in manifest["layers"].items():
            if len(entries) > MAX_LAYERS:
                selected = [entries.pop(), entries.pop()]
                while entries and entries[-1][1] <= 2 * sum(
                    n_bytes for _, n_bytes in selected
                ):
                    selected.append(entries.pop())
                layers_to_compact[path] = selected[::-1]
        if layers_to_compact:
            for path, new_entries in self._write(
                self._unhidden(manifest, layers_to_compact), version
            ).items():
                manifest["layers"][path].extend(new_entries)
