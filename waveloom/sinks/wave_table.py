"""A panel stored as plain Parquet, partitioned by wave and updated by overwriting whole partitions."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from waveloom.errors import RequestError
from waveloom.runtime.bounded import collect_metadata, create_metadata_df
from waveloom.runtime.storage import Storage

_WAVE_PARTITION_PREFIX = "wave="
_STARTED = "_STARTED"
_PENDING = "_pending"
_READY = "_READY"
_APPLIED = "_APPLIED"


def collect_waves(rows: DataFrame) -> list[int]:
    """Return the sorted distinct waves in ``rows``, raising if any is null."""
    waves = [
        row.wave for row in collect_metadata(rows.select("wave").distinct(), "waves")
    ]
    if None in waves:
        raise RequestError(
            "rows without a wave cannot be stored in a table divided by wave"
        )
    return sorted(waves)


def is_initialized(spark: SparkSession, path: str) -> bool:
    """Return whether the table's initial write completed. An interrupted write may leave incomplete partitions."""
    return Storage(spark).exists(f"{path}/{_STARTED}")


def stored_waves(spark: SparkSession, path: str) -> list[int]:
    """Return the waves in the table at ``path``, or an empty list if it does not exist."""
    names = Storage(spark).names(path)
    return sorted(
        int(name.removeprefix(_WAVE_PARTITION_PREFIX))
        for name in names
        if name.startswith(_WAVE_PARTITION_PREFIX)
    )


def stored_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the column types of the table at ``path``, or an empty dict if it has no partitions."""
    return dict(spark.read.parquet(path).dtypes) if stored_waves(spark, path) else {}


class WaveTable:
    """A table with ``wave=N`` partitions, readable by any Parquet reader. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self.path = path
        self.schema = schema

    def _folder(self, wave: int) -> str:
        return f"{self.path}/{_WAVE_PARTITION_PREFIX}{wave}"

    def waves(self) -> list[int]:
        """Return the waves currently in the table."""
        return stored_waves(self._spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        if not self._storage.exists(self.path):
            return create_metadata_df(self._spark, [], self.schema.toDDL())
        return (
            self._spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def _overwrite(self, rows: DataFrame, waves: Iterable[int]) -> None:
        previous_files = {
            wave: self._storage.names(self._folder(wave)) for wave in waves
        }
        writer = rows.select(self.schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="wave")
        for wave, names in previous_files.items():
            # Dynamic overwrite skips partitions with no incoming rows, so clear their stale rows explicitly.
            if names and names == self._storage.names(self._folder(wave)):
                rows.drop("wave").limit(0).write.parquet(
                    self._folder(wave), mode="overwrite"
                )

    def replace(self, rows: DataFrame, waves: Iterable[int]) -> None:
        """Overwrite the partitions for ``waves`` with ``rows``. Other partitions are neither read nor written."""
        self.finish_interrupted_update()
        self._overwrite(rows, waves)
        self._storage.write_text(f"{self.path}/{_STARTED}", "")

    def update(
        self, waves: Iterable[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite ``waves`` with the result of applying ``transform`` to their rows. This may add new waves.

        The table holds the only copy of the existing rows, so the result is fully staged before any are overwritten.
        If the run is interrupted during the overwrite, the next write completes it first.
        """
        self.finish_interrupted_update()
        waves = list(waves)
        updated_df = transform(self.read().filter(col("wave").isin(waves)))
        if not any(self._storage.exists(self._folder(wave)) for wave in waves):
            self._overwrite(updated_df, waves)
            return
        with self._storage.work_folder(
            f"{self.path}/{_PENDING}", "update"
        ) as staging_dir:
            updated_df.write.parquet(f"{staging_dir}/rows")
            self._storage.write_text(f"{staging_dir}/waves", " ".join(map(str, waves)))
            self._storage.write_text(f"{staging_dir}/{_READY}", "")
            self._apply(staging_dir)

    def _apply(self, staging_dir: str) -> None:
        waves = map(int, self._storage.read_text(f"{staging_dir}/waves").split())
        self._overwrite(
            self._spark.read.schema(self.schema).parquet(f"{staging_dir}/rows"), waves
        )
        self._storage.write_text(f"{staging_dir}/{_APPLIED}", "")

    def finish_interrupted_update(self) -> None:
        """Complete any update that was staged but not fully applied."""
        for name in self._storage.names(f"{self.path}/{_PENDING}"):
            staging_dir = f"{self.path}/{_PENDING}/{name}"
            markers = self._storage.names(staging_dir)
            if _READY in markers and _APPLIED not in markers:
                self._apply(staging_dir)
