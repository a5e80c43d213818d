"""Schema definitions for the landed inputs and the de-identified persons table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(**types: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _annotated_field(
    name: str, data_type: DataType, comment: str, *, masked: bool = False
) -> StructField:
    return StructField(
        name, data_type, metadata={"comment": comment, "is_masked": masked}
    )


ADDRESS_SCHEMA = struct_of(
    id=BIGINT,
    street=STRING,
    streetname=STRING,
    buildingnumber=STRING,
    city=STRING,
    zipcode=STRING,
    country=STRING,
    country_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

# A person record as returned by the API.
RAW_PERSON_SCHEMA = struct_of(
    id=BIGINT,
    firstname=STRING,
    lastname=STRING,
    email=STRING,
    phone=STRING,
    birthday=STRING,
    gender=STRING,
    address=ADDRESS_SCHEMA,
    website=STRING,
    image=STRING,
)

# The body of an API response.
ENVELOPE_SCHEMA = struct_of(
    status=STRING,
    code=BIGINT,
    total=BIGINT,
    message=STRING,
    data=ArrayType(RAW_PERSON_SCHEMA),
)

RAW_RECORDS_SCHEMA = StructType(
    [
        *struct_of(record_id=BIGINT, fetched_at=TIMESTAMP, landed_at=TIMESTAMP),
        *RAW_PERSON_SCHEMA,
    ]
)

JSON_LINES_SCHEMA = struct_of(line_id=BIGINT, landed_at=TIMESTAMP, payload=STRING)

RUNS_SCHEMA = struct_of(
    run_id=BIGINT,
    scheduled_at=TIMESTAMP,
    total_persons=INT,
    gender=STRING,
    birthday_start=STRING,
)

# With no response, http_status is null and network_error holds the cause (null for timeouts).
RESPONSES_SCHEMA = struct_of(
    response_id=BIGINT,
    run_id=BIGINT,
    page_no=INT,
    attempt=INT,
    fetched_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    elapsed_ms=INT,
    http_status=INT,
    body=STRING,
    network_error=STRING,
)

DIRECTORY_SCHEMA = struct_of(
    entry_id=BIGINT,
    full_name=STRING,
    gender=STRING,
    birth_date=DATE,
    country=STRING,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

COUNTRIES_SCHEMA = struct_of(country_code=STRING, country=STRING, world_region=STRING)

FIELD_CATALOG_SCHEMA = struct_of(
    field_name=STRING,
    field_no=INT,
    data_type=STRING,
    field_note=STRING,
    is_masked=BOOLEAN,
)

# Direct identifiers, which are always masked in the persons table.
IDENTIFIERS = (
    "firstname",
    "lastname",
    "phone",
    "street",
    "streetname",
    "buildingnumber",
    "zipcode",
    "image",
    "website",
)

PERSONS_SCHEMA = StructType(
    [
        _annotated_field("gender", STRING, "As received"),
        _annotated_field("country", STRING, "As received"),
        _annotated_field("city", STRING, "As received"),
        _annotated_field("country_code", STRING, "As received"),
        _annotated_field("email", STRING, "The provider alone, such as example.com"),
        _annotated_field("birthday", STRING, "A ten-year age band, such as [30-40]"),
        _annotated_field("latitude", FloatType(), "Degrees north, blurred"),
        _annotated_field("longitude", FloatType(), "Degrees east, blurred"),
        *(
            _annotated_field(name, STRING, "Direct identifier", masked=True)
            for name in IDENTIFIERS
        ),
    ]
)

# Maps column names to the API's JSON keys where the two differ.
_JSON_FIELD_NAMES = {"streetname": "streetName", "buildingnumber": "buildingNumber"}


def json_key(column: str) -> str:
    """Return the JSON key for a column name."""
    return _JSON_FIELD_NAMES.get(column, column)


def persons_schema_with_keys(**keys: DataType) -> StructType:
    """Return the persons schema prefixed with lineage keys that link each row to its source."""
    return StructType([*struct_of(**keys), *PERSONS_SCHEMA])
