"""Export of recommendations as a Hive-compatible, tab-delimited text table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, nullif, split

from coplay import files
from coplay.functions.days import utc_day
from coplay.sinks.receipts import IngestionManifest
from coplay.sinks.tables import PartitionedTable
from coplay.sources.ratings import NULL_MARKER
from coplay.sources.schemas import (
    RECOMMENDATIONS,
    STRING,
    conform_to_schema,
    build_schema,
)
from coplay.staging import run_concurrently

FIELDS = {"userid": "string", "itemid": "string", "pref": "float"}

# The line reader strips a BOM at the start of a file. Lines that begin with one are written to
# the ``marked=true`` partition, which is read in ``wholetext`` mode to preserve it.
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class TextTable:
    """A text table with one line per recommendation and no header or quoting, partitioned by export and run day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.lines = PartitionedTable(
            spark,
            f"{path}/lines",
            build_schema(value=STRING),
            "text",
            ["run_day", "marked"],
        )
        self.quarantine = PartitionedTable(spark, f"{path}/quarantine", RECOMMENDATIONS)
        self.receipts = IngestionManifest(spark, f"{path}/receipts")

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Append ``rows`` as a new export, quarantining rows whose ids the format can't represent.

        A file's rows for each run day are exported once, even if the file is resubmitted or moved.
        If ``name`` is given, all rows are exported, replacing any earlier export with that name.
        """
        self.receipts.take_in(
            conform_to_schema(rows, RECOMMENDATIONS),
            self._store,
            name,
            portion=utc_day(col("ts")),
        )

    def read(self) -> DataFrame:
        """Parse all exported lines into userid, itemid and pref."""
        bom_lines = self._files(marked=True).select(
            explode(split("value", "\n")).alias("value")
        )
        lines = self._files(marked=False).union(bom_lines.filter(col("value") != ""))
        fields = split("value", "\t")
        values = (
            nullif(fields[index], lit(NULL_MARKER)).cast(dtype)
            for index, dtype in enumerate(FIELDS.values())
        )
        return lines.select(*values).toDF(*FIELDS)

    def _store(self, name: str, rows: DataFrame) -> None:
        invalid_userid, invalid_itemid = (
            col(key).rlike(r"[\t\r\n]") | (col(key) == NULL_MARKER)
            for key in ("userid", "itemid")
        )
        is_invalid = coalesce(invalid_userid | invalid_itemid, lit(False))
        fields = (
            coalesce(col(key).cast(dtype).cast("string"), lit(NULL_MARKER))
            for key, dtype in FIELDS.items()
        )
        lines = rows.filter(~is_invalid).select(
            concat_ws("\t", *fields).alias("value"),
            utc_day(col("ts")).alias("run_day"),
            col("userid").startswith(_BYTE_ORDER_MARK).eqNullSafe(True).alias("marked"),
        )
        run_concurrently(
            self.spark,
            lambda: self.lines.part(f"export={name}").replace(lines),
            lambda: self.quarantine.part(f"export={name}").replace(
                rows.filter(is_invalid)
            ),
        )

    def _files(self, marked: bool) -> DataFrame:
        patterns = (
            f"{version}/*/marked={str(marked).lower()}"
            for version in self.lines.parts().values()
        )
        matching_patterns = [
            pattern for pattern in patterns if files.has_match(self.spark, pattern)
        ]
        return self.spark.read.text(
            matching_patterns, wholetext=marked, recursiveFileLookup=True
        )
