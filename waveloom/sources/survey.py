"""Input tables for one survey: raw interviews and manually maintained reference tables."""

from collections.abc import Callable
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from waveloom.schemas import LOOKUPS
from waveloom.sources.folders import exists
from waveloom.spec import STANDARD_SPEC, ColumnRoles, SurveySpec

# Manually maintained CSV files must match the declared header and column types.
_STRICT_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    "escape": '"',
}

TableSource = DataFrame | Callable[[], DataFrame]

# The columns of `raw_waves` are survey-specific, so its schema is inferred from its files.
INPUT_SCHEMAS = {
    "raw_waves": None,
    "export_lines": "file_path string, line_no bigint, line_bytes binary",
    "delivery_notes": "note_id bigint, wave_name string, expected_rows bigint",
    "wave_columns": "table_name string, table_catalog string, column_name string, ordinal_position bigint",
    "column_spec": "column_name string, column_role string",
    "attribute_codes": "attribute_name string, provider string, attribute_code string, attribute_label string",
    "allowed_labels": "attribute_name string, attribute_label string",
    "population_targets": "attribute_name string, attribute_label string, population bigint",
    **{lookup.name: lookup.ddl for lookup in LOOKUPS},
}


class AmbiguousWaveError(ValueError):
    """Raised when the registry lists the same wave name under multiple providers."""


class Survey:
    """A survey's input tables, accessed by name, as in `survey["codebook"]`.

    Each keyword argument supplies a DataFrame or a factory function that returns one. Other tables are
    read from `<folder>/<name>.parquet`, falling back to `<name>.csv`. Tables are loaded lazily on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        spec: SurveySpec = STANDARD_SPEC,
        **tables: TableSource,
    ) -> None:
        if unknown_tables := sorted(tables.keys() - INPUT_SCHEMAS.keys()):
            raise ValueError(f"unknown survey tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        elif not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        """Return whether a table was passed in or exists in the folder."""
        paths = (
            self.path(name, extension)
            for extension in ("parquet", "csv")
            if self.folder is not None
        )
        return name in self._tables or any(exists(self.spark, path) for path in paths)

    def _read(self, name: str) -> DataFrame:
        if (schema := INPUT_SCHEMAS[name]) is None:
            return self.spark.read.parquet(self.path(name))
        reader = self.spark.read.schema(schema)
        if not exists(self.spark, self.path(name)) and exists(
            self.spark, self.path(name, "csv")
        ):
            return reader.options(**_STRICT_CSV_OPTIONS).csv(self.path(name, "csv"))
        return reader.parquet(self.path(name))

    def path(self, name: str, extension: str = "parquet") -> str:
        """Return the storage path of a table."""
        if self.folder is None:
            raise KeyError(
                f"{name} was not given, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.{extension}"

    def replace(self, **tables: TableSource) -> Self:
        """Return a copy of this survey with the given tables replaced."""
        return type(self)(self.spark, self.folder, self.spec, **(self._tables | tables))

    @cached_property
    def waves(self) -> DataFrame:
        """The `wave_registry` table, validated for joins on `name`.

        A name with two providers would duplicate its respondents, so it raises `AmbiguousWaveError`.
        """
        providers: dict[str, str] = {}
        for name, provider in (
            self["wave_registry"]
            .select("name", "provider")
            .dropna(subset="name")
            .collect()
        ):
            if providers.setdefault(name, provider) != provider:
                raise AmbiguousWaveError(
                    f"{name} is registered for both {providers[name]} and {provider}"
                )
        return self["wave_registry"]

    @cached_property
    def roles(self) -> ColumnRoles:
        """The column names in `column_spec`, grouped by role and sorted."""
        spec_rows = self["column_spec"].collect()

        def get_columns(role: str) -> tuple[str, ...]:
            return tuple(
                sorted(
                    {row.column_name for row in spec_rows if row.column_role == role}
                )
            )

        return ColumnRoles(
            get_columns("attribute"),
            get_columns("answer"),
            get_columns("sensitive"),
            get_columns("reserved"),
        )
