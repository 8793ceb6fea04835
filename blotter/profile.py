"""Allowed values, numeric bounds and year range of the complaint checks."""

# Values accepted exactly (case and spaces matter) by the list checks.
STATUS_VALUES = ["ATTEMPTED", "COMPLETED"]
LAW_CATEGORY_VALUES = ["FELONY", "MISDEMEANOR", "VIOLATION"]
BOROUGH_VALUES = ["BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND"]
LOCATION_VALUES = ["FRONT OF", "INSIDE", "OPPOSITE OF", "OUTSIDE", "REAR OF"]

# The one value rejected by the deny-list checks (jurisdiction and premises).
CATCH_ALL_VALUE = "OTHER"

# Inclusive range of report years the date checks accept.
FIRST_YEAR = 2006
LAST_YEAR = 2016

# Inclusive bounds and failure labels of the coordinate checks.
COORDINATE_BOUNDS = {
    "x_coord_cd": (909900.0, 1067600.0, "INVALID X-COORDINATE"),
    "y_coord_cd": (117500.0, 275000.0, "INVALID Y-COORDINATE"),
    "latitude": (40.0, 41.0, "INVALID LATITUDE"),
    "longitude": (-75.0, -73.0, "INVALID LONGITUDE"),
}

# Labels a check can give.
VALID = "VALID"
INVALID = "INVALID"
EMPTY_VALUE = "EMPTY VALUE"
TYPE_INVALID = "TYPE INVALID"
FORMATTING_ERROR = "FORMATTING ERROR"
NULL_LABEL = "NULL"

# The city map viewport used by the point reports: latitude and longitude, inclusive.
MAP_LATITUDE = (40.49, 40.93)
MAP_LONGITUDE = (-74.28, -73.69)

# Parts of the day by the hour the offense began (inclusive hour ranges); other hours are night.
DAYPARTS = [("morning", 4, 11), ("afternoon", 12, 16), ("evening", 17, 20)]
NIGHT = "night"
