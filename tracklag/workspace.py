"""The output folder for job tables, exports, rejected records and checkpoints."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracklag.session import new_scratch_path, create_small_dataframe
from tracklag.sources.paths import glob_relative_paths
from tracklag.sources.tables import CsvExport, Table

_REJECT_FIELDS = {
    "train_no": "string",
    "stage": "string",
    "source": "string",
    "kind": "string",
    "row_pos": "int",
    "reason": "string",
}
_REJECTS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _REJECT_FIELDS.items()
)


@dataclass(frozen=True)
class Workspace:
    """A folder accessible to all executors that holds everything a job needs to resume."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> "Workspace":
        """Return the workspace at `folder`, defaulting to a new one in shared scratch storage."""
        return cls(spark, str(folder or new_scratch_path(spark, "workspace")))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def csv_export(self, name: str) -> CsvExport:
        return CsvExport(self.spark, self.path(f"exports/{name}"))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = Table(self.spark, self.path(name), df.schema)
        table.replace(df)
        return table.read()

    def quarantine(self, stage: str, rejects: DataFrame, label: str = "") -> None:
        """Store a stage's rejected records (`train_no`, `source`, `kind`, `row_pos`, `reason`).

        Missing columns are filled with nulls. Reruns are idempotent: a micro-batch is identified
        by its `label`, and unlabeled rejects are deduplicated against existing records.
        """
        with_stage = rejects.withColumn("stage", lit(stage))
        df = with_stage.select(
            [
                (col(name) if name in with_stage.columns else lit(None))
                .cast(data_type)
                .alias(name)
                for name, data_type in _REJECT_FIELDS.items()
            ]
        )
        table = self.table(f"rejects/{stage}", _REJECTS_SCHEMA)
        if not label and table.exists():
            df = df.subtract(table.read())
            if df.isEmpty():
                return
        table.append(df, label)

    def rejects(self) -> DataFrame:
        """Return the quarantined records from all stages."""
        markers = glob_relative_paths(self.spark, self.path("rejects"), "*/*/_SUCCESS")
        stages = sorted({marker.partition("/")[0] for marker in markers})
        tables = (
            self.table(f"rejects/{stage}", _REJECTS_SCHEMA).read() for stage in stages
        )
        return reduce(
            DataFrame.unionByName,
            tables,
            create_small_dataframe(self.spark, [], _REJECTS_SCHEMA),
        )
