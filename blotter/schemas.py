"""Explicit schema definitions. The library never infers a schema from data."""

# Incident fields in CSV export order, as (column name, data type, JSON property).
_INCIDENT_FIELDS = (
    ("id", "string", "ID"),
    ("case_number", "string", "Case_Number"),
    ("occurred_at", "timestamp_ntz", "Date"),
    ("block", "string", "Block"),
    ("iucr", "string", "IUCR"),
    ("primary_type", "string", "Primary_Type"),
    ("description", "string", "Description"),
    ("location_description", "string", "Location_Description"),
    ("arrest", "boolean", "Arrest"),
    ("domestic", "boolean", "Domestic"),
    ("beat", "string", "Beat"),
    ("district", "string", "District"),
    ("ward", "string", "Ward"),
    ("community_area", "string", "Community_Area"),
    ("fbi_code", "string", "FBI_Code"),
)

INCIDENT_COLUMNS = tuple(column for column, _, _ in _INCIDENT_FIELDS)
INCIDENT_TYPES = {column: data_type for column, data_type, _ in _INCIDENT_FIELDS}
MESSAGE_PROPERTIES = {
    column: json_property for column, _, json_property in _INCIDENT_FIELDS
}

# These columns must be non-null for the district report to count a record.
REQUIRED_COLUMNS = ("occurred_at", "primary_type", "arrest", "domestic")

INCIDENT_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in INCIDENT_TYPES.items()
)

MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition int, partition_offset bigint, arrived_at timestamp_ntz, "
    "message_key string, payload string"
)
ARRIVAL_ORDER = ("arrived_at", "message_id")

TABLE_SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "incident_lines": "line_id bigint, file_name string, line string",
    "incident_messages": MESSAGE_SCHEMA,
    "offense_codes": (
        "iucr string, primary_description string, secondary_description string, index_code string, active boolean"
    ),
    "offense_code_lines": "line_id bigint, line string",
    "offense_code_editions": "line_id bigint, valid_from date, line string",
}
