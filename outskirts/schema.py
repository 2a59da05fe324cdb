"""Schemas for network connection records."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from outskirts.model import FeatureSpec

# The 42 fields of a connection record, in raw CSV column order. All are nullable.
_RECORD_FIELDS = """
    duration int, protocol_type string, service string, flag string, src_bytes int, dst_bytes int,
    land int, wrong_fragment int, urgent int, hot int, num_failed_logins int, logged_in int,
    num_compromised int, root_shell int, su_attempted int, num_root int, num_file_creations int,
    num_shells int, num_access_files int, num_outbound_cmds int, is_host_login int, is_guest_login int,
    count int, srv_count int, serror_rate double, srv_serror_rate double, rerror_rate double,
    srv_rerror_rate double, same_srv_rate double, diff_srv_rate double, srv_diff_host_rate double,
    dst_host_count int, dst_host_srv_count int, dst_host_same_srv_rate double, dst_host_diff_srv_rate double,
    dst_host_same_src_port_rate double, dst_host_srv_diff_host_rate double, dst_host_serror_rate double,
    dst_host_srv_serror_rate double, dst_host_rerror_rate double, dst_host_srv_rerror_rate double,
    label string
"""
_TYPES = {"int": IntegerType(), "double": DoubleType(), "string": StringType()}

RECORD_SCHEMA = StructType(
    [
        StructField(name, _TYPES[type_name])
        for name, type_name in map(str.split, _RECORD_FIELDS.split(","))
    ]
)

# A record as stored by the collector, with a connection ID, destination host ID and two timezone-naive UTC timestamps.
CONNECTION_SCHEMA = StructType(
    [
        StructField("conn_id", LongType()),
        StructField("host_id", LongType()),
        StructField("started_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *RECORD_SCHEMA,
    ]
)

CONNECTION_FEATURES = FeatureSpec.from_schema(
    RECORD_SCHEMA, categorical=("protocol_type", "service", "flag"), drop=("label",)
)

# The label for benign traffic. Any other value is an attack type; null means unlabelled.
BENIGN_LABEL = "benign"
