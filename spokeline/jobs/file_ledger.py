"""Track which version of each source file was loaded into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.scratch import checkpoint
from spokeline.sources.tables import Namespace, Table

_MAX_NAMES_IN_ERROR = 5


class FileLedger:
    """Content digests of loaded files, used to allow identical reloads and reject modified files."""

    def __init__(self, namespace: Namespace, name: str):
        self.table = Table(namespace, name, "file_name STRING, digest BIGINT")

    def admit(self, records: DataFrame) -> None:
        """Register the source files of `records`.

        Raises ValueError and registers nothing if a previously registered file has changed.
        Call this before writing any records, so that partially failed loads are also tracked.
        """
        # Hash rows as JSON so that nulls in different columns are distinguishable.
        digests = records.groupBy("file_name").agg(
            F.bit_xor(F.xxhash64(F.to_json(F.struct("*")))).alias("digest")
        )
        stored_digests = self.table.create().scan().withColumnRenamed("digest", "known")
        new_or_changed_files = checkpoint(
            digests.join(stored_digests, "file_name", "left").filter(
                "NOT digest <=> known"
            )
        )
        sample_rows = new_or_changed_files.orderBy(
            F.col("known").isNull(), "file_name"
        ).take(_MAX_NAMES_IN_ERROR)
        if changed_names := [
            row.file_name for row in sample_rows if row.known is not None
        ]:
            raise ValueError(
                f"Already loaded with other content: {', '.join(changed_names)}"
            )
        if sample_rows:
            self.table.append(new_or_changed_files)
