"""An archive that stores one version of each downloaded file, with an incrementally updated scan report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit

from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import stage
from meterloom.plans.archive import audit_download
from meterloom.plans.scan import scan_meter_files
from meterloom.sources.meter_files import SUFFIX, stage_meter_lines
from meterloom.sources.standing import DEFAULT_NUM_SHARDS, create_sharded_table
from meterloom.sources.store import Store
from meterloom.sources.tables import SCHEMAS

_REPORT_SCHEMA = (
    "file_name string, download int, line_count bigint, actual_bytes bigint, first_status string, status string, "
    "records bigint, missing_hours bigint, negatives bigint, spikes bigint, zero_runs bigint"
)


class StoredArchive:
    """Sharded tables for the latest version of each file: its ``lines`` and a ``report`` of size and scan results."""

    def __init__(self, store: Store, shards: int = DEFAULT_NUM_SHARDS):
        self.lines = create_sharded_table(
            store, "archive_lines", SCHEMAS["file_lines"], "file_name", shards
        )
        self.report = create_sharded_table(
            store, "archive_report", _REPORT_SCHEMA, "file_name", shards
        )

    def take_in(
        self, download_number: int, file_lines: DataFrame, landed_files: DataFrame
    ) -> None:
        """Overwrite and scan each file in a download, skipping files stored from the same or a later download.

        The report is written last and acts as the commit marker, so an interrupted run is safe to retry.
        """
        stored_versions = self.report.read().selectExpr(
            "file_name", "download AS held", "first_status"
        )
        incoming_files = audit_download(file_lines, landed_files).select(
            "file_name", "line_count", "actual_bytes"
        )
        pending_files = stage(
            incoming_files.join(stored_versions, "file_name", "left").filter(
                isnull("held") | (col("held") < download_number)
            )
        )
        file_names = pending_files.select("file_name")
        affected_partitions = self.lines.partitions_of(file_names)
        if not affected_partitions:
            return
        new_lines = join_lookup(
            file_lines, file_names, "file_name", "left_semi", spread_by="line_no"
        )
        unchanged_lines = join_lookup(
            self.lines.read(affected_partitions),
            file_names,
            "file_name",
            "left_anti",
            spread_by="line_no",
        )
        self.lines.replace(unchanged_lines.unionByName(new_lines), affected_partitions)

        scan_report = scan_meter_files(stage_meter_lines(new_lines), file_names).report
        updates = pending_files.join(
            scan_report.withColumn("file_name", concat("node", lit(SUFFIX))),
            "file_name",
            "left",
        )
        updates = updates.withColumns(
            {
                "download": lit(download_number),
                "first_status": coalesce("first_status", "status"),
            }
        )
        self.report.upsert(updates, ["file_name"])
