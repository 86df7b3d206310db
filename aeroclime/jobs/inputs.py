"""Access to the input folder used by the archive jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aeroclime.operators.stations import select_airport_stations
from aeroclime.operators.zones import build_offset_table, with_timezone
from aeroclime.sources.fileio import Folder, qualify_path
from aeroclime.sources.lists import read_list
from aeroclime.sources.tables import read_table

STATION_LISTS = ("airport_dim", "airports", "station_catalog")


@dataclass(frozen=True)
class InputFolder:
    """A folder containing the three CSV lists, the `archives` download folder and the time zone tables.

    The time zone tables are `zone_polygons.parquet` and, optionally, `zone_offsets.parquet`. They rarely change, so
    they can be stored in a separate `zone_folder`. Polygons are not required if the catalog has a `timezone` column.
    """

    spark: SparkSession
    folder: str
    zone_folder: str | None = None

    @property
    def archives(self) -> str:
        """Fully qualified path of the download folder."""
        return f"{qualify_path(self.folder)}/archives"

    def stations(self, nulls_match: bool = True) -> DataFrame:
        """Return the stations at the requested airports."""
        return select_airport_stations(
            *(read_list(self.spark, self.folder, name) for name in STATION_LISTS),
            nulls_match,
        )

    def zone_polygons(self) -> DataFrame | None:
        """Read the time zone polygons, or return None if the table does not exist."""
        zone_folder = Folder(self.zone_folder or self.folder)
        return (
            read_table(self.spark, zone_folder.address, "zone_polygons")
            if zone_folder.has("zone_polygons.parquet")
            else None
        )

    def zone_offsets(self, year: int) -> DataFrame:
        """Read the UTC offset table if it exists, otherwise build it from the stations' time zones for `year`."""
        zone_folder = Folder(self.zone_folder or self.folder)
        if zone_folder.has("zone_offsets.parquet"):
            return read_table(self.spark, zone_folder.address, "zone_offsets")
        station_zones_df = with_timezone(self.stations(), self.zone_polygons())
        return build_offset_table(
            station_zones_df.selectExpr("timezone AS tz_name"), year
        )
