"""Builders for the synthetic incidents, export lines and messages used in tests."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.schemas import MESSAGE_PROPERTIES, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

at = datetime.fromisoformat

_DEFAULT_INCIDENT = {
    "id": "1",
    "case_number": "C1",
    "occurred_at": at("2023-01-10 12:00"),
    "block": "010XX N OAK ST",
    "iucr": "0110",
    "primary_type": "THEFT",
    "description": "PLAIN",
    "location_description": "STREET",
    "arrest": False,
    "domestic": False,
    "beat": "0111",
    "district": "001",
    "ward": "1",
    "community_area": "2",
    "fbi_code": "06",
}


def make_incident(**overrides):
    """Build an ``incidents`` row. ``occurred_at`` may be an ISO 8601 string."""
    row = {**_DEFAULT_INCIDENT, **overrides}
    if isinstance(row["occurred_at"], str):
        row["occurred_at"] = at(row["occurred_at"])
    return row


def make_line(**overrides):
    """Build a CSV export line. Values are written verbatim, without quoting or escaping."""
    defaults = {
        **_DEFAULT_INCIDENT,
        "occurred_at": "01/10/2023 12:00:00 PM",
        "arrest": "false",
        "domestic": "false",
    }
    return ",".join({**defaults, **overrides}.values())


def make_payload(without=(), **overrides):
    """Build a JSON message payload, omitting the properties listed in ``without``."""
    defaults = {
        MESSAGE_PROPERTIES[column]: value for column, value in _DEFAULT_INCIDENT.items()
    }
    record = {**defaults, "Date": "2023-01-10 12:00:00", **overrides}
    return json.dumps(
        {name: value for name, value in record.items() if name not in without}
    )


def make_message(message_id, arrived_at, payload, key="001"):
    """Build an ``incident_messages`` row. ``arrived_at`` may be an ISO 8601 string."""
    arrived_at = at(arrived_at) if isinstance(arrived_at, str) else arrived_at
    metadata = {
        "message_id": message_id,
        "topic_partition": 0,
        "partition_offset": message_id,
    }
    return {
        **metadata,
        "arrived_at": arrived_at,
        "message_key": key,
        "payload": payload,
    }


def _make_arrow_table(schema, rows):
    columns = (
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    )
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def make_incidents_df(spark, *rows):
    """Create an incidents DataFrame from per-row overrides of the default incident. IDs are numbered from 1 by default."""
    return make_df(
        spark,
        "incidents",
        [make_incident(**{"id": str(i), **row}) for i, row in enumerate(rows, 1)],
    )


def codes(spark):
    """Create an offense code lookup table in which the default incident's code is an index offense and 0220 is not."""
    return make_df(
        spark, "iucr string, index_code string", [("0110", "I"), ("0220", "N")]
    )


def write_dataset(folder, **tables):
    """Write each table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_message_file(input_dir, messages):
    """Atomically add a Parquet file of messages to ``input_dir`` so running streams never see a partial file."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        _make_arrow_table("incident_messages", messages), input_dir / "_landing"
    )
    (input_dir / "_landing").rename(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )
