"""A checkpointed ingest that can be interrupted at any point and resumed on the same folders.

Exports are processed in numbered steps. A step writes its clean CSV, rebuilds the tables of its
waves, and only then commits its files as finished. The next step takes the first uncommitted step
number, so it overwrites any partial output from an interrupted step.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from waveloom.functions.waves import extract_table_name
from waveloom.operators.delivery import Delivery
from waveloom.operators.repair import REPORT_SCHEMA, successful_exports
from waveloom.plans.ingest import (
    Repair,
    load_clean_exports,
    repair_delivery,
    write_report,
)
from waveloom.sources.exports import list_exports
from waveloom.sources.folders import list_child_names, create_folder, materialise, store
from waveloom.sources.small_tables import create_dataframe
from waveloom.sources.wave_tables import SOURCE_FILE, WaveTables
from waveloom.spec import IngestRules


class IngestRun:
    """A single attempt at ingesting a folder. Creating an instance records that the run has started."""

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        rules: IngestRules,
    ) -> None:
        self.spark = spark
        self.input_folder = input_folder
        self.rules = rules
        self.tables = WaveTables(spark, f"{output_folder}/tables")
        self._steps = f"{output_folder}/steps"
        self.number = len(list_child_names(spark, f"{self._steps}/runs")) + 1
        create_folder(spark, f"{self._steps}/runs/{self.number}")

    def _next_step(self) -> int:
        return len(list_child_names(self.spark, f"{self._steps}/finished"))

    def finished_files(self) -> DataFrame:
        """Return the report for every export finished by any run, including `finished_in_run`."""
        schema = f"{REPORT_SCHEMA}, finished_in_run int"
        report_paths = [
            f"{self._steps}/reports/step={step}" for step in range(self._next_step())
        ]
        return (
            self.spark.read.schema(schema).parquet(*report_paths)
            if report_paths
            else create_dataframe(self.spark, [], schema)
        )

    def pending_files(self) -> DataFrame:
        """Return the `wave` and `file_path` of the exports that no run has finished."""
        pending_df = list_exports(self.spark, self.input_folder).join(
            self.finished_files(), "file_path", "left_anti"
        )
        return materialise(pending_df.select("wave", "file_path"), "pending")

    def begin_step(self, files_df: DataFrame) -> Repair:
        """Repair a batch of pending files and write their clean CSV."""
        step = self._next_step()
        delivery = Delivery.from_folder(
            self.spark, self.input_folder, [row.file_path for row in files_df.collect()]
        )
        repair = repair_delivery(
            delivery, self.rules, f"{self._steps}/repairs/step={step}"
        )
        repair.write_csv(f"{self._steps}/clean/step={step}")
        return repair

    def finish_step(self, repair: Repair) -> None:
        """Rebuild this step's wave tables from the clean CSV of all steps, then commit its files as finished."""
        step = self._next_step()
        table_names_df = (
            successful_exports(repair.report)
            .select(extract_table_name("file_path"))
            .distinct()
        )
        table_names = [name for (name,) in table_names_df.collect()]
        load_clean_exports(f"{self._steps}/clean", self.tables, table_names)
        store(
            repair.report.withColumn("finished_in_run", lit(self.number)),
            f"{self._steps}/reports/step={step}",
        )
        create_folder(self.spark, f"{self._steps}/finished/{step}")


def resume_ingest(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: IngestRules,
    waves_per_step: int = 16,
) -> DataFrame:
    """Ingest the exports that earlier runs have not finished; failed exports count as finished.

    Returns the combined report of all runs, with each export's `rows_loaded` counted from the wave tables.
    An interruption loses at most one step of work.
    """
    run = IngestRun(spark, input_folder, output_folder, rules)
    pending_df = run.pending_files()
    for wave_batch in batched(
        sorted(wave for (wave,) in pending_df.select("wave").distinct().collect()),
        waves_per_step,
    ):
        run.finish_step(run.begin_step(pending_df.where(col("wave").isin(*wave_batch))))
    report_df = run.finished_files()
    write_report(report_df, f"{output_folder}/report")
    loaded_counts_df = (
        run.tables.scan([SOURCE_FILE])
        .groupBy(col(SOURCE_FILE).alias("file_path"))
        .count()
    )
    return report_df.join(loaded_counts_df, "file_path", "left").select(
        *report_df.columns, zeroifnull("count").alias("rows_loaded")
    )
