"""A built-in continent lookup for feeds that use ISO 3166-1 alpha-2 codes."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Country codes per continent, ordered by country name. Unlisted codes map to "Other".
ISO_CODES = {
    "Asia": """
        AF BH BD BN KH CN IN ID IR IQ IL JP JO KZ KR KW KG LA LB MY MV MM NP OM PK PH QA SA SG LK
        SY TW TJ TH TR TM AE UZ VN YE
    """,
    "Europe": """
        AL AD AT BY BE BA BG HR CY CZ DK EE FI FR DE GR HU IS IE IT LV LI LT LU MT MD MC ME NL NO
        PL PT RO RU SM RS SK SI ES SE CH UA GB VA
    """,
    "Africa": """
        DZ AO BJ BW BF BI CM CV CF TD KM CD DJ EG GQ ER ET GA GM GH GN GW CI KE LS LR LY MG MW ML
        MR MU MA MZ NA NE NG RW ST SN SC SL SO ZA SS SD TZ TG TN UG EH ZM ZW
    """,
    "North America": "AG BS BB BZ CA CR CU DM DO SV GD GT HT HN JM MX NI PA KN LC VC TT US",
    "South America": "AR BO BR CL CO EC GY PY PE SR UY VE",
    "Oceania": "AU FJ NZ PG",
}


def iso_continents(spark: SparkSession) -> DataFrame:
    """Return the lookup table with ``country_code`` and ``continent`` columns."""
    rows = [
        {"country_code": code, "continent": continent}
        for continent, codes in ISO_CODES.items()
        for code in codes.split()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
