"""Validation and decoding of the raw record feed."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.functions.records import FIXED_FIELDS, OPTIONAL_FIELDS
from aeroclime.jobs.loading import validate_record_feed
from aeroclime.operators.decoding import decode
from aeroclime.operators.wide_records import read_layouts, decode_wide_records
from aeroclime.plans.dataset import Dataset


def decode_mandatory_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's station, time, position and measure fields as raw strings."""
    return decode(
        Dataset(spark, data_dir).table("record_feed"), ["line_id"], list(FIXED_FIELDS)
    )


def decode_optional_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's precipitation and sky-cover fields, ignoring false matches in the remarks."""
    return decode(
        Dataset(spark, data_dir).table("record_feed"),
        ["line_id"],
        list(OPTIONAL_FIELDS),
    )


def decode_all_optional_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records into wide rows with columns for each optional group present, such as gusts and cloud layers."""
    return decode_wide_records(
        Dataset(spark, data_dir).table("record_feed"), ["line_id"]
    )


def decode_detailed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode detailed records into wide rows using the group layouts in the `group_fields` table."""
    dataset = Dataset(spark, data_dir)
    layouts = read_layouts(dataset.table("group_fields"))
    return decode_wide_records(
        dataset.table("detailed_records"), ["line_id"], list(layouts), layouts
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output valid lines, quarantine invalid lines with a reason, and return the status of each line."""
    dataset = Dataset(spark, data_dir)
    return validate_record_feed(
        dataset.table("record_feed"),
        dataset.table("station_catalog"),
        dataset.new_folder("output"),
    )
