"""Convert a mapping to a search backend's JSON index definition."""

from indexloom.spec import (
    DATE_FORMATS,
    REFRESH_INTERVAL_MS,
    SORTABLE_SUB_FIELD,
    Field,
    FieldType,
    IndexMapping,
)


def index_definition(
    mapping: IndexMapping, refresh_interval_ms: int = REFRESH_INTERVAL_MS
) -> dict:
    """Build a create-index request body. Analyzers other than `standard` must be installed in the backend."""
    return {
        "settings": {"refresh_interval": f"{refresh_interval_ms}ms"},
        "mappings": _build_object_mapping(mapping.fields),
    }


def _build_object_mapping(fields: tuple[Field, ...]) -> dict:
    return {
        "properties": {
            field.name: (
                _build_object_mapping(field.fields)
                if field.fields
                else _build_field_mapping(field)
            )
            for field in fields
        }
    }


def _build_field_mapping(field: Field) -> dict:
    field_type = FieldType.KEYWORD if field.type == FieldType.LIST else field.type
    field_mapping = {
        "type": field_type.lower(),
        "format": "||".join(DATE_FORMATS) if field_type == FieldType.DATE else None,
        "copy_to": field.copy_target,
        "fields": _build_sub_fields(field) if field_type == FieldType.TEXT else None,
    }
    return {key: value for key, value in field_mapping.items() if value is not None}


def _build_sub_fields(field: Field) -> dict:
    sub_fields = {
        name: {"type": "text", "analyzer": analyzer.lower()}
        for name, analyzer in field.analyzer.sub_fields.items()
    }
    if SORTABLE_SUB_FIELD in sub_fields:
        sub_fields[SORTABLE_SUB_FIELD]["fielddata"] = True
    return {"raw": {"type": "keyword"}} | sub_fields
