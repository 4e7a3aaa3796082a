"""Column names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

DATETIME = "datetime"
CITY = "city"
COUNTRY = "country"
LATITUDE = "latitude"
LONGITUDE = "longitude"
TEMPERATURE = "temperature"
HUMIDITY = "humidity"
PRESSURE = "pressure"
WIND_DIRECTION = "wind_direction"
WIND_SPEED = "wind_speed"
WEATHER_CONDITION = "weather_condition"
DESCRIPTION = "description"
LABEL = "label"
FEATURES = "features"
SCALED_FEATURES = "scaled_features"
PREDICTED = "predicted_weather_condition"

# The five wide numeric measure tables, in the order their values sit in an observation row.
MEASURES = [TEMPERATURE, HUMIDITY, PRESSURE, WIND_DIRECTION, WIND_SPEED]
# The wide text table holding the free-text sky condition.
DESCRIPTION_TABLE = "weather_description"
WIDE_TABLES = MEASURES + [DESCRIPTION_TABLE]
STATION_TABLE = "city_attributes"
REPORTS_TABLE = "station_reports"
LANDING_TABLE = "landing_files"

# Model feature order; it differs from the table order, and saved models depend on it.
NUMERIC_FEATURES = [HUMIDITY, PRESSURE, TEMPERATURE, WIND_DIRECTION, WIND_SPEED, LATITUDE, LONGITUDE]

OBSERVATION_COLUMNS = [
    DATETIME, CITY, COUNTRY, LATITUDE, LONGITUDE,
    TEMPERATURE, HUMIDITY, PRESSURE, WIND_DIRECTION, WIND_SPEED, WEATHER_CONDITION,
]
OBSERVATION_SCHEMA = T.StructType([
    T.StructField(DATETIME, T.TimestampNTZType()),
    T.StructField(CITY, T.StringType()),
    T.StructField(COUNTRY, T.StringType()),
    T.StructField(LATITUDE, T.DoubleType()),
    T.StructField(LONGITUDE, T.DoubleType()),
    T.StructField(TEMPERATURE, T.DoubleType()),
    T.StructField(HUMIDITY, T.DoubleType()),
    T.StructField(PRESSURE, T.DoubleType()),
    T.StructField(WIND_DIRECTION, T.DoubleType()),
    T.StructField(WIND_SPEED, T.DoubleType()),
    T.StructField(WEATHER_CONDITION, T.StringType()),
])
NUMERIC_OBSERVATION_COLUMNS = [LATITUDE, LONGITUDE] + MEASURES
TEXT_OBSERVATION_COLUMNS = [CITY, COUNTRY, WEATHER_CONDITION]

REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField(TEMPERATURE, T.DoubleType()),
    T.StructField(HUMIDITY, T.DoubleType()),
    T.StructField(PRESSURE, T.DoubleType()),
    T.StructField(WIND_DIRECTION, T.DoubleType()),
    T.StructField(WIND_SPEED, T.DoubleType()),
    T.StructField(DESCRIPTION, T.StringType()),
])
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
