"""Declared schemas of the source tables and of the dimensions.

Sources are always read with these schemas, never inferred from data, so a
reader on any connector returns the same column names and types.
"""

from pyspark.sql import types as T

EMR_SITES = T.StructType([
    T.StructField("mfl_code", T.LongType()),
    T.StructField("facility_name", T.StringType()),
    T.StructField("sub_county", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("emr", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("sdp", T.StringType()),
    T.StructField("sdp_agency", T.StringType()),
])

PATIENT_REGISTER = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("patient_pk", T.LongType()),
    T.StructField("site_code", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("nupi", T.StringType()),
    T.StructField("patient_type", T.StringType()),
    T.StructField("patient_source", T.StringType()),
])

WHO_BASELINES = T.StructType([
    T.StructField("patient_pk", T.LongType()),
    T.StructField("site_code", T.LongType()),
    T.StructField("e_who", T.IntegerType()),
    T.StructField("e_who_date", T.DateType()),
    T.StructField("b_who", T.IntegerType()),
    T.StructField("b_who_date", T.DateType()),
])

PATIENT_VISITS = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("patient_pk", T.LongType()),
    T.StructField("site_code", T.LongType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("visit_type", T.StringType()),
    T.StructField("next_appointment_date", T.DateType()),
    T.StructField("date_imported", T.TimestampNTZType()),
])

UPLOAD_MANIFESTS = T.StructType([
    T.StructField("manifest_id", T.LongType()),
    T.StructField("site_code", T.LongType()),
    T.StructField("date_received", T.TimestampNTZType()),
    T.StructField("emr_name", T.StringType()),
    T.StructField("emr_version", T.StringType()),
    T.StructField("upload_mode", T.StringType()),
    T.StructField("patient_count", T.IntegerType()),
])

PATIENT_EXITS = T.StructType([
    T.StructField("exit_id", T.LongType()),
    T.StructField("patient_pk", T.LongType()),
    T.StructField("site_code", T.LongType()),
    T.StructField("exit_date", T.DateType()),
    T.StructField("exit_reason", T.StringType()),
    T.StructField("date_imported", T.TimestampNTZType()),
])

SOURCE_SCHEMAS = {
    "emr_sites": EMR_SITES,
    "patient_register": PATIENT_REGISTER,
    "who_baselines": WHO_BASELINES,
    "patient_visits": PATIENT_VISITS,
    "upload_manifests": UPLOAD_MANIFESTS,
    "patient_exits": PATIENT_EXITS,
}

# The source each table lives in: site list, register, baselines and visits come
# from the operational store; upload manifests from the central upload service.
SOURCE_OF_TABLE = {
    "emr_sites": "ods",
    "patient_register": "ods",
    "who_baselines": "ods",
    "patient_visits": "ods",
    "upload_manifests": "central",
    "patient_exits": "ods",
}

# The numeric column by whose ranges a database returns each table in slices.
SLICE_COLUMNS = {
    "emr_sites": "mfl_code",
    "patient_register": "patient_pk",
    "who_baselines": "patient_pk",
    "patient_visits": "visit_id",
    "upload_manifests": "manifest_id",
    "patient_exits": "exit_id",
}

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("calendar_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("calendar_quarter", T.IntegerType()),
    T.StructField("fiscal_quarter", T.IntegerType()),
    T.StructField("load_date", T.DateType()),
])

DIM_FACILITY = T.StructType([
    T.StructField("mfl_code", T.LongType()),
    T.StructField("facility_name", T.StringType()),
    T.StructField("sub_county", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("emr", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("last_visit_date_key", T.IntegerType()),
    T.StructField("last_upload_date_key", T.IntegerType()),
    T.StructField("load_date", T.DateType()),
])

DIM_PATIENT = T.StructType(
    list(PATIENT_REGISTER.fields) + [
        T.StructField("e_who", T.IntegerType()),
        T.StructField("e_who_date", T.DateType()),
        T.StructField("b_who", T.IntegerType()),
        T.StructField("b_who_date", T.DateType()),
    ]
)

DIM_PARTNER = T.StructType([
    T.StructField("partner_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
])

DIM_AGENCY = T.StructType([T.StructField("agency_name", T.StringType())])

DIM_ART_OUTCOME = T.StructType([
    T.StructField("art_outcome", T.StringType()),
    T.StructField("art_outcome_description", T.StringType()),
    T.StructField("load_date", T.DateType()),
])

DIMENSION_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_facility": DIM_FACILITY,
    "dim_patient": DIM_PATIENT,
    "dim_partner": DIM_PARTNER,
    "dim_agency": DIM_AGENCY,
    "dim_art_outcome": DIM_ART_OUTCOME,
}

BASELINE_COLUMNS = ["e_who", "e_who_date", "b_who", "b_who_date"]
