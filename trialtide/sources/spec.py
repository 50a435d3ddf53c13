"""Table specs that declare an input's columns, types and row filters."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from importlib import resources
from pathlib import Path

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.functions.names import quoted
from trialtide.functions.parsing import PARSERS, parse_time
from trialtide.operators.frames import filter_by


class SpecError(ValueError):
    """Raised when a spec is malformed or an input does not match its spec."""


@dataclass(frozen=True)
class ColumnSpec:
    """Spec for a single column. See `specs.yml` for the available settings."""

    name: str
    type: str
    source: str
    required: bool = False
    keep: object = None
    fractions: bool = False

    @classmethod
    def from_settings(cls, name: str, settings: Mapping[str, object]) -> "ColumnSpec":
        """Parse and validate a column entry from a spec file."""
        if not isinstance(settings, Mapping) or settings.get("type") not in PARSERS:
            raise SpecError(
                f"column {name!r} needs a type among {list(PARSERS)}, not {settings}"
            )
        if unknown := set(settings) - {
            "type",
            "source",
            "required",
            "keep",
            "fractions",
        }:
            raise SpecError(f"column {name!r} has unknown settings {sorted(unknown)}")
        return cls(name=name, **{"source": name, **settings})

    def typed(self, source_type: str) -> Column:
        """Cast the source column to the declared type. Invalid values become null."""
        source = F.col(quoted(self.source))
        parse = (
            partial(parse_time, fractions=self.fractions)
            if self.type == "timestamp_ntz"
            else PARSERS[self.type]
        )
        value = parse(source) if source_type == "string" else source.try_cast(self.type)
        return value.alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """Declared schema and row filters for an input, either raw CSV strings or a typed table."""

    columns: tuple[ColumnSpec, ...]

    @classmethod
    def from_settings(cls, columns: Mapping[str, Mapping[str, object]]) -> "TableSpec":
        """Parse and validate a table entry from a spec file."""
        return cls(tuple(ColumnSpec.from_settings(*entry) for entry in columns.items()))

    @property
    def sources(self) -> list[str]:
        """The distinct source columns that the spec reads."""
        return list(dict.fromkeys(column.source for column in self.columns))

    @property
    def needs_typed_value(self) -> bool:
        """Whether any non-string column is required or filtered on, which always excludes blank lines."""
        return any(
            column.type != "string" and (column.required or column.keep is not None)
            for column in self.columns
        )

    def check_present(self, input_columns: Collection[str]) -> None:
        """Raise `SpecError` if any source column is missing from the input."""
        if missing := [name for name in self.sources if name not in input_columns]:
            raise SpecError(
                f"the input lacks columns {missing}; it has {list(input_columns)}"
            )

    def apply(self, df: DataFrame, carry: Collection[str] = ()) -> DataFrame:
        """Select, cast and filter `df`. Columns in `carry` pass through unchanged."""
        source_types = dict(df.dtypes)
        self.check_present(source_types)
        typed_df = df.select(
            *(column.typed(source_types[column.source]) for column in self.columns),
            *carry,
        )
        for column in self.columns:
            if column.keep is not None:
                typed_df = filter_by(typed_df, column.name, column.keep)
            elif column.required:
                typed_df = typed_df.filter(F.isnotnull(quoted(column.name)))
        return typed_df


def load_specs(path: str | None = None) -> dict[str, TableSpec]:
    """Load specs from a YAML file, keyed by input name. Defaults to the bundled `specs.yml`."""
    spec_file = Path(path) if path else resources.files(__package__) / "specs.yml"
    tables = yaml.safe_load(spec_file.read_text(encoding="utf-8"))
    return {name: TableSpec.from_settings(columns) for name, columns in tables.items()}
