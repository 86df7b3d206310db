"""Access to a data folder's tables and the intermediate results shared across queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aeroclime.jobs.inputs import STATION_LISTS, InputFolder
from aeroclime.operators import classic, corrected
from aeroclime.operators.lookup import Lookup
from aeroclime.operators.stations import select_airport_stations
from aeroclime.operators.zones import resolve_airport_zones, with_timezone
from aeroclime.session import new_scratch_folder
from aeroclime.sources.folders import unpack_files
from aeroclime.sources.lists import write_list
from aeroclime.sources.tables import read_table


@dataclass(frozen=True)
class Dataset:
    """A data folder bound to a Spark session.

    A data folder is a snapshot that stores the CSV reference files, download folder and staging folder as tables. The
    `restore_` methods write them back out to new scratch folders so that the file-based jobs can run on them.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table from the data folder."""
        return read_table(self.spark, self.folder, name)

    def new_folder(self, purpose: str) -> str:
        """Return the path of a new scratch folder."""
        return new_scratch_folder(self.spark, purpose)

    def restore_lists(self, *table_names: str) -> str:
        """Write the named tables as CSV files to a new scratch folder and return its path."""
        folder = self.new_folder("inputs")
        for name in table_names:
            write_list(self.table(name), folder, name)
        return folder

    def restore_archives(self, folder: str | None = None) -> str:
        """Restore the station archives to a download folder and return its path."""
        return unpack_files(
            self.table("station_archives"),
            "file_bytes",
            folder or self.new_folder("archives"),
        )

    def restore_inputs(self) -> InputFolder:
        """Restore all input files required by the archive jobs."""
        inputs = InputFolder(
            self.spark, self.restore_lists(*STATION_LISTS), zone_folder=self.folder
        )
        self.restore_archives(inputs.archives)
        return inputs

    def restore_staging(self) -> str:
        """Restore the staging folder written by earlier runs and return its path."""
        return unpack_files(
            self.table("staged_files"), "file_text", self.new_folder("staging")
        )

    def raw(self) -> DataFrame:
        """Return the raw reports for the whole network, with fields as unparsed strings."""
        return self.table("raw_observations")

    def airport_lists(self) -> tuple[DataFrame, DataFrame]:
        """Return the target airports and the airport lookup table."""
        return self.table("airport_dim"), self.table("airports")

    def stations(self, nulls_match: bool = True) -> DataFrame:
        """Return the stations at the target airports."""
        return select_airport_stations(
            *self.airport_lists(), self.table("station_catalog"), nulls_match
        )

    def zoned_stations(self) -> DataFrame:
        """Return the stations at the target airports, each with its own time zone."""
        return with_timezone(self.stations(), self.table("zone_polygons"))

    def classic_offsets(self) -> DataFrame:
        """Return the fixed UTC offsets for each target airport."""
        return classic.get_airport_offsets(
            self.zoned_stations(), self.table("zone_offsets")
        )

    def station_offsets(self) -> Lookup:
        """Build the classic tables' lookup from station to airport and fixed UTC offsets."""
        return classic.station_offsets(self.stations(), self.classic_offsets())

    def classic_reports(self) -> DataFrame:
        """Return the cleaned reports for the target airports."""
        return classic.airport_reports(self.raw(), self.stations())

    def classic_distinct_reports(self) -> DataFrame:
        """Return cleaned, deduplicated reports from one station per airport and year."""
        return classic.get_distinct_reports(self.raw(), self.stations())

    def station_lookup(self, with_zones: bool) -> Lookup:
        """Build the corrected tables' lookup from station to airport and, optionally, time zone."""
        polygons = self.table("zone_polygons") if with_zones else None
        return corrected.station_lookup(self.stations(nulls_match=False), polygons)

    def airport_reports(self) -> DataFrame:
        """Return the raw reports for the target airports, enriched with their airport."""
        return corrected.join_station_lookup(
            self.raw(), self.station_lookup(with_zones=False)
        )

    def zoned_reports(self) -> DataFrame:
        """Return the raw reports for the target airports, enriched with their airport and time zone."""
        return corrected.join_station_lookup(
            self.raw(), self.station_lookup(with_zones=True)
        )

    def airport_hours(self) -> DataFrame:
        """Compute corrected means per airport and UTC hour."""
        return corrected.hourly_means(
            corrected.deduplicate_airport_readings(self.airport_reports())
        )

    def local_airport_hours(self) -> DataFrame:
        """Compute corrected hourly means with local time derived from each airport's time zone rules."""
        zones = Lookup(
            resolve_airport_zones(
                self.stations(nulls_match=False), self.table("zone_polygons")
            )
        )
        return corrected.localize_hourly(self.airport_hours(), zones)

    def airport_days(self) -> DataFrame:
        """Compute corrected extremes per airport and local day."""
        return corrected.daily_extremes(
            corrected.get_readings_with_local_date(self.zoned_reports())
        )
