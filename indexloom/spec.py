"""Index mapping definitions: which record fields are searchable and how they are indexed."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from enum import StrEnum

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from indexloom.readings import Readings

# Formats accepted by DATE fields.
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "epoch_millis")
# Analyzed sub-field that a backend can use for sorting and grouping.
SORTABLE_SUB_FIELD = "pinyin_raw"
# Default interval before a change becomes visible.
REFRESH_INTERVAL_MS = 1000


class MappingError(ValueError):
    """Raised when a mapping is inconsistent or does not match the source records."""


class FieldType(StrEnum):
    """The indexed type of a field, independent of its type in the record schema."""

    KEYWORD = "KEYWORD"
    TEXT = "TEXT"
    DATE = "DATE"
    BOOLEAN = "BOOLEAN"
    INTEGER = "INTEGER"
    FLOAT = "FLOAT"
    DOUBLE = "DOUBLE"
    LIST = "LIST"
    OBJECT = "OBJECT"


class Analyzer(StrEnum):
    """Analyzers for TEXT fields, applied by `functions.analyzers`."""

    DEFAULT = "DEFAULT"
    STANDARD = "STANDARD"
    RAW_LOWER = "RAW_LOWER"
    PINYIN = "PINYIN"
    PINYIN_RAW = "PINYIN_RAW"

    @property
    def needs_readings(self) -> bool:
        return self in (Analyzer.PINYIN, Analyzer.PINYIN_RAW)

    @property
    def sub_fields(self) -> dict[str, "Analyzer"]:
        """Analyzers by sub-field name. Sub-fields are indexed in addition to the field's tokens and exact value."""
        if self == Analyzer.PINYIN:
            analyzers = (Analyzer.PINYIN, Analyzer.PINYIN_RAW, Analyzer.RAW_LOWER)
            return {"text": Analyzer.STANDARD} | {
                analyzer.lower(): analyzer for analyzer in analyzers
            }
        return {} if self == Analyzer.DEFAULT else {"text": self}


@dataclass(frozen=True)
class Field:
    """A searchable field. The type defaults to KEYWORD, regardless of the record schema.

    `fields` declares the nested fields of an OBJECT or a LIST of objects.
    `copy_to` names a catch-all field and only applies to TEXT fields with the default analyzer.
    """

    name: str
    type: FieldType = FieldType.KEYWORD
    analyzer: Analyzer = Analyzer.DEFAULT
    copy_to: str | None = None
    sort_default: bool = False
    fields: tuple["Field", ...] = ()

    def __post_init__(self) -> None:
        # Coerce the strings and lists used in mapping files to enums and tuples.
        object.__setattr__(self, "type", FieldType(self.type))
        object.__setattr__(self, "analyzer", Analyzer(self.analyzer))
        object.__setattr__(self, "fields", tuple(self.fields))
        if self.analyzer != Analyzer.DEFAULT and self.type != FieldType.TEXT:
            raise MappingError(
                f"{self.name}: only TEXT can be analysed, not {self.type}"
            )
        if self.fields and self.type not in (FieldType.LIST, FieldType.OBJECT):
            raise MappingError(f"{self.name}: {self.type} has no member fields")
        if self.type == FieldType.OBJECT and not self.fields:
            raise MappingError(f"{self.name}: an OBJECT must declare its member fields")

    @property
    def copy_target(self) -> str | None:
        """The catch-all field that receives this field's tokens, or None if `copy_to` does not apply."""
        is_copied = (
            self.copy_to
            and self.type == FieldType.TEXT
            and self.analyzer == Analyzer.DEFAULT
        )
        return self.copy_to if is_copied else None

    @classmethod
    def from_dict(cls, data: dict) -> "Field":
        return cls(
            **data
            | {"fields": [cls.from_dict(child) for child in data.get("fields", ())]}
        )


@dataclass(frozen=True)
class IndexMapping:
    """A record schema with its searchable fields and ID field.

    Columns of `record` that are not listed in `fields` are stored in the document unchanged.
    `readings` is required if any field uses a pinyin analyzer.
    """

    record: StructType
    fields: tuple[Field, ...]
    id_field: str | None = None
    readings: Readings | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "fields", tuple(self.fields))
        _validate_fields(self.fields, self.record, prefix="")
        if self.id_field is not None and self.id_field not in self.record.names:
            raise MappingError(f"the id field {self.id_field} is not in the record")
        targets = {field.copy_target for _, field in _walk_fields(self.fields)}
        if invalid_targets := targets & (
            set(self.record.names) - set(self.text_paths())
        ):
            raise MappingError(
                f"text cannot be copied to {min(invalid_targets)}, which is not TEXT"
            )

    def field(self, path: str) -> Field:
        """Return the field definition at `path`, using dot notation for fields nested in objects and lists."""
        fields_by_path = dict(_walk_fields(self.fields))
        if path not in fields_by_path:
            raise MappingError(f"{path} is not declared")
        return fields_by_path[path]

    @property
    def sort_field(self) -> Field | None:
        return next((field for field in self.fields if field.sort_default), None)

    def copied_to(self, target: str) -> list[str]:
        """Return the names of the top-level fields copied to a catch-all field, in declaration order."""
        return [field.name for field in self.fields if field.copy_target == target]

    def text_paths(self) -> list[str]:
        return [
            path
            for path, field in _walk_fields(self.fields)
            if field.type == FieldType.TEXT
        ]

    def transliterated_paths(self) -> list[str]:
        return [
            path
            for path, field in _walk_fields(self.fields)
            if field.analyzer.needs_readings
        ]

    def with_readings(self, readings: Readings) -> "IndexMapping":
        return replace(self, readings=readings)

    def with_fields(self, *overrides: Field) -> "IndexMapping":
        """Return a copy of this mapping with the given fields added or replaced by name."""
        fields_by_name = {field.name: field for field in (*self.fields, *overrides)}
        return replace(self, fields=tuple(fields_by_name.values()))

    def only(self, *names: str) -> "IndexMapping":
        """Return a copy of this mapping restricted to the given record columns."""
        return replace(
            self,
            record=StructType([self.record[name] for name in names]),
            fields=tuple(field for field in self.fields if field.name in names),
            id_field=self.id_field if self.id_field in names else None,
        )

    def extend(self, parent: "IndexMapping") -> "IndexMapping":
        """Inherit from `parent`. This mapping's fields come first, and its ID field takes precedence."""
        inherited_columns = [
            column for column in parent.record if column.name not in self.record.names
        ]
        return replace(
            self,
            record=StructType([*self.record, *inherited_columns]),
            fields=(*self.fields, *parent.fields),
            id_field=self.id_field or parent.id_field,
            readings=self.readings or parent.readings,
        )

    def check_source(self, schema: StructType) -> None:
        """Raise MappingError if a record column is missing from the source schema or has a different type."""
        for column in self.record:
            if column.name not in schema.names:
                raise MappingError(f"the source has no column {column.name}")
            expected = column.dataType.simpleString()
            actual = schema[column.name].dataType.simpleString()
            if expected != actual:
                raise MappingError(
                    f"{column.name} is declared as {expected}, but the source has {actual}"
                )

    def to_dict(self) -> dict:
        return {
            "record": self.record.jsonValue(),
            "fields": [asdict(field) for field in self.fields],
            "id_field": self.id_field,
            "readings": self.readings.by_character if self.readings else None,
        }

    @classmethod
    def from_dict(cls, data: dict) -> "IndexMapping":
        """Deserialize the output of `to_dict`. In hand-written files, `record` may also be a DDL string."""
        record = data["record"]
        readings = data.get("readings")
        return cls(
            record=(
                StructType.fromDDL(record)
                if isinstance(record, str)
                else StructType.fromJson(record)
            ),
            fields=tuple(Field.from_dict(field) for field in data["fields"]),
            id_field=data.get("id_field"),
            readings=None if readings is None else Readings(readings),
        )


def _walk_fields(
    fields: tuple[Field, ...], prefix: str = ""
) -> Iterator[tuple[str, Field]]:
    for field in fields:
        yield prefix + field.name, field
        yield from _walk_fields(field.fields, f"{prefix}{field.name}.")


def _validate_fields(
    fields: tuple[Field, ...], schema: StructType, prefix: str
) -> None:
    for name, count in Counter(field.name for field in fields).items():
        if count > 1:
            raise MappingError(f"{prefix}{name} is declared {count} times")
        if name not in schema.names:
            raise MappingError(f"{prefix}{name} is not in the record")
    for field in fields:
        _validate_field_type(field, schema[field.name].dataType, prefix + field.name)


def _validate_field_type(field: Field, data_type: DataType, path: str) -> None:
    mismatch_error = MappingError(
        f"{path}: {data_type.simpleString()} does not fit the declared {field.type}"
    )
    if field.type == FieldType.LIST:
        if not isinstance(data_type, ArrayType):
            raise mismatch_error
        data_type = data_type.elementType
    if isinstance(data_type, ArrayType | MapType) or isinstance(
        data_type, StructType
    ) != bool(field.fields):
        raise mismatch_error
    if field.fields:
        _validate_fields(field.fields, data_type, prefix=f"{path}.")
