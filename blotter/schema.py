"""Column names of the complaint record and its typed view."""

from pyspark.sql import types as T

# The 24 columns of a complaint record, in the order of the source file.
COLUMNS = [
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm", "rpt_dt",
    "ky_cd", "ofns_desc", "pd_cd", "pd_desc", "crm_atpt_cptd_cd", "law_cat_cd", "juris_desc",
    "boro_nm", "addr_pct_cd", "loc_of_occur_desc", "prem_typ_desc", "parks_nm", "hadevelopt",
    "x_coord_cd", "y_coord_cd", "latitude", "longitude", "lat_lon",
]

# The source file's header names for the same columns, in the same order.
HEADER_NAMES = [
    "CMPLNT_NUM", "CMPLNT_FR_DT", "CMPLNT_FR_TM", "CMPLNT_TO_DT", "CMPLNT_TO_TM", "RPT_DT",
    "KY_CD", "OFNS_DESC", "PD_CD", "PD_DESC", "CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "JURIS_DESC",
    "BORO_NM", "ADDR_PCT_CD", "LOC_OF_OCCUR_DESC", "PREM_TYP_DESC", "PARKS_NM", "HADEVELOPT",
    "X_COORD_CD", "Y_COORD_CD", "Latitude", "Longitude", "Lat_Lon",
]

HEADER_LINE = ",".join(HEADER_NAMES)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in COLUMNS])

# The typed view of a cleaned record: (name, type, source column).
TYPED_COLUMNS = [
    ("cmplnt_num", T.StringType(), "cmplnt_num"),
    ("from_date", T.DateType(), "cmplnt_fr_dt"),
    ("from_time", T.StringType(), "cmplnt_fr_tm"),
    ("to_date", T.DateType(), "cmplnt_to_dt"),
    ("to_time", T.StringType(), "cmplnt_to_tm"),
    ("report_date", T.DateType(), "rpt_dt"),
    ("offense_code", T.IntegerType(), "ky_cd"),
    ("offense", T.StringType(), "ofns_desc"),
    ("detail_code", T.IntegerType(), "pd_cd"),
    ("detail", T.StringType(), "pd_desc"),
    ("status", T.StringType(), "crm_atpt_cptd_cd"),
    ("law_category", T.StringType(), "law_cat_cd"),
    ("jurisdiction", T.StringType(), "juris_desc"),
    ("borough", T.StringType(), "boro_nm"),
    ("precinct", T.IntegerType(), "addr_pct_cd"),
    ("location", T.StringType(), "loc_of_occur_desc"),
    ("premises", T.StringType(), "prem_typ_desc"),
    ("park", T.StringType(), "parks_nm"),
    ("housing", T.StringType(), "hadevelopt"),
    ("x_coord", T.DoubleType(), "x_coord_cd"),
    ("y_coord", T.DoubleType(), "y_coord_cd"),
    ("latitude", T.DoubleType(), "latitude"),
    ("longitude", T.DoubleType(), "longitude"),
    ("lat_lon", T.StringType(), "lat_lon"),
]

TYPED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in TYPED_COLUMNS])
