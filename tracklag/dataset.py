"""Access to a folder of input tables and the cleaned views that most jobs start from."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracklag.operators.catalog import decode_catalogs, get_catalog_trains
from tracklag.operators.history import (
    LOAD_ORDER,
    RUN_KEY,
    STOP_KEY,
    TRAIN_KEY,
    WEATHER_KEY,
    current_delays,
    get_current_weather,
    final_delays,
)
from tracklag.operators.stations import build_station_directory, parse_station_features
from tracklag.schemas import DAILY_WEATHER_SCHEMA, DELAYS_SCHEMA, MEASURES
from tracklag.sources.inputs import (
    compute_input_fingerprint,
    read_input,
    read_input_for_shuffle,
)
from tracklag.sources.tables import MonthlyTable

# Schema, date column and sort key of each materialized view.
_LAYOUTS = {
    "delays": (DELAYS_SCHEMA, "run_date", STOP_KEY),
    "runs": ("train_no string, run_date date, final_delay double", "run_date", RUN_KEY),
    "weather": (DAILY_WEATHER_SCHEMA, "obs_date", WEATHER_KEY),
}


@dataclass(frozen=True)
class Dataset:
    """The tables in `schemas.INPUT_SCHEMAS`, stored in the layout described in `sources.inputs`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.folder, name)

    def catalogs(self) -> DataFrame:
        """Return one row per decoded train catalog."""
        return decode_catalogs(self.table("catalog_files"))

    def trains(self) -> DataFrame:
        """Return one row per train listed in the catalogs."""
        return get_catalog_trains(self.catalogs())

    def stations(self) -> DataFrame:
        """Return one row per station code."""
        return build_station_directory(
            parse_station_features(self.table("station_files"))
        )

    def delay_loads(self) -> DataFrame:
        """Read all of `delay_history`, in partitions sized to shuffle without spilling."""
        return read_input_for_shuffle(self.spark, self.folder, "delay_history")

    def delays(
        self, with_station: bool = True, by: Sequence[str] = TRAIN_KEY
    ) -> DataFrame:
        """Return the most recently loaded row for each stop of each run.

        Set `with_station=False` to avoid reading `station`. For `by`, see `current_delays`.
        """
        drop_cols = [] if with_station else ["station"]
        if self._is_current("delays", "delay_history"):
            return self._stored("delays").read().drop(*drop_cols)
        history_df = self.delay_loads().drop(*drop_cols)
        return current_delays(history_df, by=by).drop(*LOAD_ORDER)

    def runs(self) -> DataFrame:
        """Return one row per run that has a final delay."""
        if self._is_current("runs", "delay_history"):
            return self._stored("runs").read()
        return final_delays(self.delays(with_station=False))

    def weather(self, *measures: str) -> DataFrame:
        """Return the most recently loaded `measures` (default: all) for each train and day."""
        measures = measures or MEASURES
        if self._is_current("weather", "train_weather"):
            return self._stored("weather").read().select(*WEATHER_KEY, *measures)
        return get_current_weather(self.table("train_weather"), measures)

    def refresh(self) -> None:
        """Materialize `delays`, `runs` and `weather` under `<folder>/current`, by month and train.

        Deduplicating overlapping loads is the largest shuffle in nearly every report. The
        materialized views avoid it until the files of the two history tables change.
        """
        fingerprint = compute_input_fingerprint(
            self.spark, self.folder, "delay_history"
        )
        self._stored("delays").replace(self.delays(), fingerprint)
        self._stored("runs").replace(self.runs(), fingerprint)
        fingerprint = compute_input_fingerprint(
            self.spark, self.folder, "train_weather"
        )
        self._stored("weather").replace(self.weather(), fingerprint)

    def _stored(self, view: str) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.folder}/current/{view}", *_LAYOUTS[view]
        )

    def _is_current(self, view: str, source_table: str) -> bool:
        writes = self._stored(view).writes()
        if not writes:
            return False
        return writes[-1].label == compute_input_fingerprint(
            self.spark, self.folder, source_table
        )
