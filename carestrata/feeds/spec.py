"""Declarative feed specification covering bronze columns, cleaning rules and the silver schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column
from pyspark.sql.types import StructType

from carestrata.functions.keys import business_key, key_text
from carestrata.functions.parsing import DATE_FORMATS, may_parse
from carestrata.functions.text import apply_case_rule, null_if_token
from carestrata.operators.columns import column, cast_value, apply_renames

LINEAGE_COLUMNS = {
    "source_code": "string",
    "source_data": "string",
    "load_timestamp": "timestamp",
}

_LIST_SETTINGS = (
    "null_tokens",
    "recency",
    "tie_breakers",
    "date_formats",
    "strict_columns",
    "delivered_columns",
)
_PLAIN_SETTINGS = {
    "folder": str,
    "key_year": str,
    "strict": bool,
    "unambiguous_key": bool,
}


@dataclass(frozen=True)
class Field:
    """A source column mapped to its silver name and type."""

    source: str
    name: str
    dtype: str = "string"
    source_type: str = "string"


@dataclass(frozen=True)
class Derived:
    """A silver column derived from source columns. Null tokens become null first unless `sees_tokens` is set."""

    name: str
    dtype: str
    function: Callable[..., Column]
    sources: tuple[str, ...]
    sees_tokens: bool = False


@dataclass(frozen=True)
class Feed:
    """Specification of a bronze-to-silver transformation. Use `dataclasses.replace` to create a variant.

    Attributes:
        columns: fields in source order, with derived columns at their silver positions.
        key: silver columns hashed to form the business key.
        null_tokens: placeholder strings treated as null when they match the entire value.
        case_rules: `upper`, `lower` or `proper` per silver column, applied before keys are hashed.
        layout: silver column order; defaults to the order of `columns`.
        recency: bronze columns used to select the latest row per key during deduplication.
        tie_breakers: silver columns that break recency ties, highest first; source fields break remaining ties.
        lineage: lineage columns present in bronze.
        key_year: regex whose first group extracts a year from the key string, used to partition merged tables.
        unambiguous_key: encode keys so that nulls and separators can't cause collisions.
        strict: fail on unparseable numbers and dates instead of returning null.
        strict_columns: silver columns that `strict` applies to; defaults to all.
        folder: landing zone subfolder containing the feed's files; defaults to the feed name.
        delivered_columns: source columns retained in bronze, if it keeps more than silver needs.
    """

    name: str
    columns: tuple[Field | Derived, ...]
    key: tuple[str, ...]
    null_tokens: tuple[str, ...] = ()
    case_rules: Mapping[str, str] = field(default_factory=dict, hash=False)
    layout: tuple[str, ...] = ()
    recency: tuple[str, ...] = ("load_timestamp", "source_data")
    lineage: tuple[str, ...] = tuple(LINEAGE_COLUMNS)
    key_year: str | None = None
    date_formats: tuple[str, ...] = DATE_FORMATS
    unambiguous_key: bool = False
    strict: bool = False
    strict_columns: tuple[str, ...] = ()
    tie_breakers: tuple[str, ...] = ()
    folder: str = ""
    delivered_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        names = [spec.name for spec in self.columns]
        if len(set(names)) < len(names) or sorted(self.layout or names) != sorted(
            names
        ):
            raise ValueError(f"feed {self.name} must name each silver column once")
        if not self.key or not set(self.key) <= set(names):
            raise ValueError(
                f"the key of feed {self.name} must consist of its silver columns"
            )
        if unknown := {*self.tie_breakers, *self.strict_columns} - set(names):
            raise ValueError(
                f"feed {self.name} has no silver columns {sorted(unknown)}"
            )

    @classmethod
    def from_config(
        cls, config: Mapping[str, Any], schema: StructType | None = None
    ) -> Feed:
        """Build a feed from a config mapping (e.g. parsed JSON) for landed files or a table with the given schema.

        `name`, `columns` and `key` are required; `renames`, `types` and the other attributes are optional, except
        `layout` and `lineage`, which aren't accepted. Selected columns must exist; rules for absent columns are ignored.
        """
        allowed_keys = {
            "name",
            "columns",
            "key",
            "renames",
            "case_rules",
            "types",
            *_LIST_SETTINGS,
            *_PLAIN_SETTINGS,
        }
        if unknown := set(config) - allowed_keys:
            raise ValueError(f"unknown feed settings: {sorted(unknown)}")
        if mistyped := [
            name
            for name, type_ in _PLAIN_SETTINGS.items()
            if not isinstance(config.get(name, type_()), type_)
        ]:
            raise ValueError(f"feed settings of the wrong type: {mistyped}")
        if schema is None:
            source_types = (
                dict.fromkeys(
                    config.get("delivered_columns", config["columns"]), "string"
                )
                | LINEAGE_COLUMNS
            )
        else:
            source_types = {
                schema_field.name: schema_field.dataType.simpleString()
                for schema_field in schema
            }
        if missing := [
            source for source in config["columns"] if source not in source_types
        ]:
            raise ValueError(f"missing columns: {missing}")
        names = {
            source: apply_renames(source, config.get("renames", {}))
            for source in config["columns"]
        }
        types = config.get("types", {})
        return cls(
            name=config["name"],
            columns=tuple(
                Field(s, name, types.get(name, source_types[s]), source_types[s])
                for s, name in names.items()
            ),
            key=tuple(config["key"]),
            case_rules=dict(config.get("case_rules", {})),
            lineage=tuple(name for name in LINEAGE_COLUMNS if name in source_types),
            **{
                option: tuple(config[option])
                for option in _LIST_SETTINGS
                if option in config
            },
            **{
                option: config[option] for option in _PLAIN_SETTINGS if option in config
            },
        )

    @property
    def fields(self) -> list[Field]:
        return [spec for spec in self.columns if isinstance(spec, Field)]

    @property
    def sources(self) -> list[str]:
        """Source column names, in order."""
        return [spec.source for spec in self.fields]

    @property
    def precedence(self) -> list[str]:
        """Ordering columns for deduplicating keyed bronze rows; the highest row per key is kept."""
        return list(dict.fromkeys([*self.recency, *self.tie_values, *self.sources]))

    @property
    def tie_values(self) -> dict[str, Column]:
        return {f"_tie_{name}": self.values[name] for name in self.tie_breakers}

    @property
    def strict_fields(self) -> list[Field]:
        return [
            spec
            for spec in self.fields
            if self.strict and spec.name in (self.strict_columns or self.types)
        ]

    @property
    def hash_column(self) -> str:
        return f"{self.name}_bk_hash"

    @property
    def surrogate_column(self) -> str:
        return f"{self.name}_sk"

    @property
    def types(self) -> dict[str, str]:
        """Data types of the business columns, in silver column order."""
        types = {spec.name: spec.dtype for spec in self.columns}
        return {name: types[name] for name in self.layout or types}

    @property
    def silver_schema(self) -> StructType:
        lineage = {
            name: dtype
            for name, dtype in LINEAGE_COLUMNS.items()
            if name != "source_code" or name in self.lineage
        }
        columns = {
            self.surrogate_column: "bigint",
            self.hash_column: "string",
            **self.types,
            **lineage,
        }
        return StructType.fromDDL(
            ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        )

    def text(self, source: str) -> Column:
        """Return a source string column with null tokens replaced by null."""
        return null_if_token(column(source), self.null_tokens)

    @cached_property
    def values(self) -> dict[str, Column]:
        """Aliased expressions that compute each business column from bronze, in silver column order."""
        specs_by_name = {spec.name: spec for spec in self.columns}
        return {
            name: self._value(specs_by_name[name]).alias(name) for name in self.types
        }

    @cached_property
    def key_text(self) -> Column:
        return key_text(
            [self.values[name] for name in self.key], unambiguous=self.unambiguous_key
        )

    @cached_property
    def key_hash(self) -> Column:
        key_columns = [self.values[name] for name in self.key]
        return business_key(key_columns, unambiguous=self.unambiguous_key).alias(
            self.hash_column
        )

    def _value(self, spec: Field | Derived) -> Column:
        case_rule = self.case_rules.get(spec.name)
        if isinstance(spec, Derived):
            value = spec.function(
                *map(column if spec.sees_tokens else self.text, spec.sources)
            )
            return (
                apply_case_rule(value, case_rule) if spec.dtype == "string" else value
            )
        source_col = column(spec.source)
        strict = spec in self.strict_fields
        if spec.source_type == "string":
            # Skip tokens that already parse to null, keeping the generated code small enough to JIT-compile.
            tokens = [
                token
                for token in self.null_tokens
                if strict or may_parse(token, spec.dtype)
            ]
            source_col = apply_case_rule(null_if_token(source_col, tokens), case_rule)
        return cast_value(
            source_col,
            spec.source_type,
            spec.dtype,
            date_formats=self.date_formats,
            strict=strict,
        )
