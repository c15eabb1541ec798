"""Domain constants and declared table schemas.

The values below define the telemetry domain: sensor channels, their
physically valid ranges, the known failure states and how they fold into
three health classes, and the remaining-life bands the scoring rules use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sensor channels of the telemetry table, in model order.
CHANNELS = ["vibration_mm_s", "temperature_c", "pressure_psi", "flow_rate_m3_h"]

# Physically valid range per channel, inclusive (mm/s, degC, psi, m3/h).
VALID_RANGES = {
    "vibration_mm_s": (0.0, 15.0),
    "temperature_c": (40.0, 130.0),
    "pressure_psi": (80.0, 160.0),
    "flow_rate_m3_h": (140.0, 270.0),
}

# Display names of the channels, as used in logged model inputs and diagnosis text.
CHANNEL_DISPLAY = {
    "vibration_mm_s": "Vibration_mm_s",
    "temperature_c": "Temperature_C",
    "pressure_psi": "Pressure_psi",
    "flow_rate_m3_h": "Flow_Rate_m3_h",
}

# Raw failure states in their reporting order.
KNOWN_STATES = ["Normal", "Warning", "Critical", "Bearing_Failure", "Motor_Failure", "Seal_Failure"]
TERMINAL_STATES = ["Bearing_Failure", "Motor_Failure", "Seal_Failure"]
AT_RISK_STATES = ["Warning", "Critical", "Bearing_Failure", "Motor_Failure", "Seal_Failure"]

# Three health classes and their ids.
HEALTH_CLASSES = ["Normal", "Warning", "Critical"]

# Named faults the diagnosis can return; the three specific ones zero the RUL of a Critical row.
SPECIFIC_FAULTS = ["Bearing_Failure", "Motor_Failure", "Seal_Failure"]
UNKNOWN_FAULT = "Unknown_Critical_Fault"

# Remaining-life band per predicted state, hours (inclusive).
RUL_BANDS = {"Normal": (51.0, 500.0), "Warning": (11.0, 50.0), "Critical": (0.0, 10.0)}

# Maintenance severity thresholds on remaining life, hours.
CRITICAL_RUL_HOURS = 24.0
WARNING_RUL_HOURS = 360.0

# Time zone used in maintenance reports.
REPORT_TIME_ZONE = "Asia/Kolkata"
REPORT_TIME_SUFFIX = " IST"

# Rolling windows (rows) and lags (rows) of the feature set.
ROLLING_ROWS = (4, 12, 24)
LAG_ROWS = (1, 2, 3)

# Interaction products: output name -> (left channel, right channel).
INTERACTIONS = {
    "temp_x_pressure": ("temperature_c", "pressure_psi"),
    "vibration_x_temp": ("vibration_mm_s", "temperature_c"),
    "vibration_x_pressure": ("vibration_mm_s", "pressure_psi"),
    "flow_x_pressure": ("flow_rate_m3_h", "pressure_psi"),
}

# Column layout of the raw labelled telemetry.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("reading_ts", T.TimestampType()),
        T.StructField("machine_model", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("vibration_mm_s", T.DoubleType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("pressure_psi", T.DoubleType()),
        T.StructField("flow_rate_m3_h", T.DoubleType()),
        T.StructField("rul_hours", T.DoubleType()),
        T.StructField("failure_state", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("machine_model", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("vibration", T.StringType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("pressure", T.StringType()),
        T.StructField("flow_rate", T.StringType()),
    ]
)

# Upload cell columns -> telemetry channel columns.
UPLOAD_CHANNELS = {
    "vibration": "vibration_mm_s",
    "temperature": "temperature_c",
    "pressure": "pressure_psi",
    "flow_rate": "flow_rate_m3_h",
}

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One reading inside a JSON prediction request; every key may be absent.
REQUEST_READING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("machine_model", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("vibration_mm_s", T.DoubleType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("pressure_psi", T.DoubleType()),
        T.StructField("flow_rate_m3_h", T.DoubleType()),
    ]
)
REQUEST_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("readings", T.ArrayType(REQUEST_READING_SCHEMA))]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("logged_at", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("input_features", T.StringType()),
        T.StructField("predicted_class", T.IntegerType()),
        T.StructField("predicted_state", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("rul_hours", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("inference_latency_ms", T.DoubleType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

# Logged model inputs: JSON object with capitalised channel keys plus model and site.
AUDIT_INPUT_SCHEMA = T.StructType(
    [
        T.StructField("Vibration_mm_s", T.DoubleType()),
        T.StructField("Temperature_C", T.DoubleType()),
        T.StructField("Pressure_psi", T.DoubleType()),
        T.StructField("Flow_Rate_m3_h", T.DoubleType()),
        T.StructField("Machine_Model", T.StringType()),
        T.StructField("Location", T.StringType()),
    ]
)

BATCH_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("reading_ts", T.TimestampType()),
        T.StructField("machine_model", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("failure_state_predicted", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("rul_hours_predicted", T.DoubleType()),
        T.StructField("diagnosed_fault", T.StringType()),
        T.StructField("model_version", T.StringType()),
    ]
)

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("machine_model", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("vibration", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("flow_rate", T.DoubleType()),
        T.StructField("operating_hours", T.IntegerType()),
        T.StructField("health_status", T.StringType()),
        T.StructField("remaining_useful_life_hours", T.IntegerType()),
        T.StructField("fault_type", T.StringType()),
    ]
)

REGISTRY_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("dataset_version", T.StringType()),
        T.StructField("commit_hash", T.StringType()),
        T.StructField("metrics", T.StringType()),
    ]
)

ASSETS_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("machine_model", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("commissioned_at", T.TimestampType()),
        T.StructField("rated_flow_m3_h", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "pump_readings": READINGS_SCHEMA,
    "reading_uploads": UPLOADS_SCHEMA,
    "reading_requests": REQUESTS_SCHEMA,
    "prediction_audit": AUDIT_SCHEMA,
    "batch_predictions": BATCH_PREDICTIONS_SCHEMA,
    "fault_survey": SURVEY_SCHEMA,
    "registry_events": REGISTRY_EVENTS_SCHEMA,
    "pump_assets": ASSETS_SCHEMA,
}
