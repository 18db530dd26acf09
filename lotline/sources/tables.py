"""Declared schemas of the input tables and a reader that applies them.

Inputs are always read with a declared schema, never an inferred one, so that a column that is
empty in one file or typed differently in another fails loudly instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order and types of the parcel assessment table, as stored.
PARCELS_DDL = (
    "id BIGINT, parcelid BIGINT, airconditioningtypeid INT, architecturalstyletypeid INT, "
    "basementsqft DOUBLE, bathroomcnt DOUBLE, bedroomcnt DOUBLE, buildingclasstypeid INT, "
    "buildingqualitytypeid DOUBLE, calculatedbathnbr DOUBLE, decktypeid DOUBLE, "
    "finishedfloor1squarefeet DOUBLE, calculatedfinishedsquarefeet DOUBLE, finishedsquarefeet12 DOUBLE, "
    "fips DOUBLE, fireplacecnt DOUBLE, fullbathcnt DOUBLE, garagecarcnt DOUBLE, garagetotalsqft DOUBLE, "
    "hashottuborspa STRING, heatingorsystemtypeid INT, latitude DOUBLE, longitude DOUBLE, "
    "lotsizesquarefeet DOUBLE, poolcnt DOUBLE, propertycountylandusecode STRING, propertylandusetypeid INT, "
    "propertyzoningdesc STRING, rawcensustractandblock DOUBLE, regionidcity DOUBLE, regionidcounty DOUBLE, "
    "regionidneighborhood DOUBLE, regionidzip DOUBLE, roomcnt DOUBLE, storytypeid INT, "
    "threequarterbathnbr DOUBLE, typeconstructiontypeid INT, unitcnt DOUBLE, yardbuildingsqft17 DOUBLE, "
    "yearbuilt DOUBLE, numberofstories DOUBLE, structuretaxvaluedollarcnt DOUBLE, taxvaluedollarcnt DOUBLE, "
    "assessmentyear DOUBLE, landtaxvaluedollarcnt DOUBLE, taxamount DOUBLE, taxdelinquencyflag STRING, "
    "taxdelinquencyyear DOUBLE, censustractandblock DOUBLE"
)

# One logged estimate error per recorded sale; the date is kept as text and parsed downstream.
PREDICTIONS_DDL = "id BIGINT, parcelid BIGINT, logerror DOUBLE, transactiondate STRING"

UNIQUE_PROPERTIES_DDL = "parcelid BIGINT"

# The seven code lookups: table name -> (code column, description column).
LOOKUPS = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}

SCHEMAS: dict[str, str] = {
    "parcels": PARCELS_DDL,
    "predictions": PREDICTIONS_DDL,
    "unique_properties": UNIQUE_PROPERTIES_DDL,
    **{name: f"{code} INT, {desc} STRING" for name, (code, desc) in LOOKUPS.items()},
}

# The tables of the parcel data set, in the order reports list them.
TABLE_NAMES = ["parcels", "predictions", "unique_properties", *LOOKUPS]


def schema_of(name: str) -> T.StructType:
    """The declared schema of a table as a StructType."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    """Location of a table inside a data folder: one Parquet file or folder per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Integer and floating-point columns of a frame, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def text_columns(df: DataFrame) -> list[str]:
    """String columns of a frame, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
