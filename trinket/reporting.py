"""Logging and reporting for jobs. All messages go to the ``trinket`` logger."""

import logging

from pyspark.sql import DataFrame

from trinket.sources.tables import write_with_schema
from trinket.storage.location import Location
from trinket.storage.scratch import create_scratch_folder

log = logging.getLogger("trinket")


def report(
    findings: DataFrame, description: str, output_dir: Location | None = None
) -> None:
    """Write the findings, if any, to a table and log a warning with the row count and path.

    If ``output_dir`` is omitted, the table is written to the shared scratch folder.
    """
    if count := findings.count():
        output_dir = (
            output_dir
            or create_scratch_folder(findings.sparkSession, "report") / "findings"
        )
        write_with_schema(findings, output_dir)
        log.warning("%s: %d, all listed in %s", description, count, output_dir)
