"""Declared schemas of every input table and of the stored JSON messages.

Reading with a declared schema avoids a schema-inference pass over the data
and pins the types that the operators rely on.
"""

from pyspark.sql import types as T

BAND = T.StructType(
    [
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("lo_closed", T.BooleanType()),
        T.StructField("hi_closed", T.BooleanType()),
    ]
)

VEHICLE_FRAMES = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("rowkey", T.StringType()),
        T.StructField("sending_time", T.StringType()),
        T.StructField("vehicle_bir", T.DoubleType()),
        T.StructField("vehicle_total_current", T.DoubleType()),
        T.StructField("vehicle_total_voltage", T.DoubleType()),
        T.StructField("vol_units", T.ArrayType(T.IntegerType())),
        T.StructField("temp_units", T.ArrayType(T.ShortType())),
        T.StructField("batt_total_cells", T.IntegerType()),
        T.StructField("total_pb_probes", T.IntegerType()),
        T.StructField("extreme_max_vofcells", T.DoubleType()),
        T.StructField("extreme_min_vofcells", T.DoubleType()),
        T.StructField("vehicle_mileage", T.DoubleType()),
        T.StructField("vehicle_charging_status", T.IntegerType()),
        T.StructField("dr_motor_voltage", T.DoubleType()),
        T.StructField("vehicle_soc", T.IntegerType()),
        T.StructField("car_type", T.StringType()),
        T.StructField("pkg_type", T.StringType()),
        T.StructField("declare_type", T.StringType()),
        T.StructField("pt", T.StringType()),
    ]
)

RAW_FRAMES = T.StructType(
    [T.StructField("rowkey", T.StringType()), T.StructField("json", T.StringType())]
)

SOC_HISTORY = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("startMileage", T.DoubleType()),
        T.StructField("endMileage", T.DoubleType()),
        T.StructField("num", T.LongType()),
        T.StructField("delta_soc", T.ArrayType(T.DoubleType())),
        T.StructField("car_type", T.StringType()),
        T.StructField("pt", T.StringType()),
    ]
)

PROBE_COLUMNS = [f"avg{i}" for i in range(1, 17)]

TEMP_HISTORY = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("startMileage", T.DoubleType()),
        T.StructField("endMileage", T.DoubleType()),
        T.StructField("num", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in PROBE_COLUMNS]
    + [T.StructField("pt", T.StringType())]
)

VEHICLE_INFO = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ["vin", "car_type", "declare_type", "pkg_type", "battery_pack_code", "pt"]
    ]
)

VEHICLE_LOCATIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["vin", "province", "city", "pt"]]
)

OCV_CURVES = T.StructType(
    [
        T.StructField("curve_id", T.StringType()),
        T.StructField("knot", T.IntegerType()),
        T.StructField("ocv_v", T.DoubleType()),
        T.StructField("soc_pct", T.DoubleType()),
    ]
)

MODEL_CURVES = T.StructType(
    [T.StructField("declare_type", T.StringType()), T.StructField("curve_id", T.StringType())]
)

MODEL_RULES = T.StructType(
    [
        T.StructField("declare_type", T.StringType()),
        T.StructField("chemistry", T.StringType()),
        T.StructField("capacity_ah", T.DoubleType()),
        T.StructField("resistance_bands", T.ArrayType(BAND)),
        T.StructField("soc_bands", T.ArrayType(BAND)),
        T.StructField("voltage_bands", T.ArrayType(BAND)),
    ]
)

TABLES = {
    "vehicle_frames": VEHICLE_FRAMES,
    "raw_frames": RAW_FRAMES,
    "raw_frames_multi": RAW_FRAMES,
    "soc_history": SOC_HISTORY,
    "temp_history": TEMP_HISTORY,
    "vehicle_info": VEHICLE_INFO,
    "vehicle_locations": VEHICLE_LOCATIONS,
    "ocv_curves": OCV_CURVES,
    "model_curves": MODEL_CURVES,
    "model_rules": MODEL_RULES,
}

# The combined voltage-and-temperature message schema of the key-value export.
# Numeric telemetry is declared DOUBLE so that a value written as 12.0 instead
# of 12 still decodes; a field of the wrong kind marks the message corrupt.
CORRUPT_FIELD = "_corrupt_record"

TELEMETRY_MESSAGE = T.StructType(
    [
        T.StructField("Vin", T.StringType()),
        T.StructField("sendingTime", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
        T.StructField("bir", T.DoubleType()),
        T.StructField("total_current", T.DoubleType()),
        T.StructField("total_voltage", T.DoubleType()),
        T.StructField("max_vofcells", T.DoubleType()),
        T.StructField("min_vofcells", T.DoubleType()),
        T.StructField(
            "pbpv_data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("units", T.ArrayType(T.DoubleType())),
                        T.StructField("cells", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "pbpt_data",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("units", T.ArrayType(T.DoubleType())),
                        T.StructField("totalPBProbes", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("rowkey", T.StringType()),
        T.StructField("mileage", T.DoubleType()),
        T.StructField("charging_status", T.DoubleType()),
        T.StructField(
            "driveMotorData",
            T.StructType(
                [
                    T.StructField(
                        "dataList",
                        T.ArrayType(
                            T.StructType([T.StructField("drivingMotorVoltage", T.DoubleType())])
                        ),
                    )
                ]
            ),
        ),
        T.StructField("totalPBProbes", T.DoubleType()),
        T.StructField("cells", T.DoubleType()),
        T.StructField("SOC", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)
