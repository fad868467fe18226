"""The film record schema. Records are always read with this explicit schema, never with schema inference."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
REAL = DoubleType()


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def list_of(**fields: DataType) -> ArrayType:
    return ArrayType(struct_of(**fields))


# The web service's record format. Cast and crew entries both start with these person fields.
_PERSON = {
    "adult": FLAG,
    "gender": INT,
    "id": LONG,
    "known_for_department": TEXT,
    "name": TEXT,
    "original_name": TEXT,
    "popularity": REAL,
    "profile_path": TEXT,
}
RECORD_SCHEMA = struct_of(
    adult=FLAG,
    backdrop_path=TEXT,
    belongs_to_collection=struct_of(
        id=LONG, name=TEXT, poster_path=TEXT, backdrop_path=TEXT
    ),
    budget=LONG,
    genres=list_of(id=INT, name=TEXT),
    homepage=TEXT,
    id=LONG,
    imdb_id=TEXT,
    origin_country=ArrayType(TEXT),
    original_language=TEXT,
    original_title=TEXT,
    overview=TEXT,
    popularity=REAL,
    poster_path=TEXT,
    production_companies=list_of(
        id=INT, logo_path=TEXT, name=TEXT, origin_country=TEXT
    ),
    production_countries=list_of(iso_3166_1=TEXT, name=TEXT),
    release_date=TEXT,
    revenue=LONG,
    runtime=INT,
    spoken_languages=list_of(english_name=TEXT, iso_639_1=TEXT, name=TEXT),
    status=TEXT,
    tagline=TEXT,
    title=TEXT,
    video=FLAG,
    vote_average=REAL,
    vote_count=LONG,
    credits=struct_of(
        cast=list_of(**_PERSON, cast_id=INT, character=TEXT, credit_id=TEXT, order=INT),
        crew=list_of(**_PERSON, credit_id=TEXT, department=TEXT, job=TEXT),
    ),
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

# The fields of an error response, and the status code returned for an unknown id.
ERROR_FIELDS = ("success", "status_code", "status_message")
NOT_FOUND_CODE = 34


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the given dotted ``paths``, such as ``credits.cast.name``.

    Readers skip the other fields without materializing them.
    """
    return _prune_data_type(schema, [path.split(".") for path in paths])


def _prune_data_type(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_data_type(data_type.elementType, paths))
    subpaths = defaultdict(list)
    for name, *rest in paths:
        subpaths[name].append(rest)
    return struct_of(
        **{
            name: _prune_data_type(data_type[name].dataType, rest)
            for name, rest in subpaths.items()
        }
    )


def leaf_paths(data_type: DataType, prefix: str = "") -> list[str]:
    """Return the dotted paths of all scalar fields in ``data_type``."""
    if isinstance(data_type, ArrayType):
        return leaf_paths(data_type.elementType, prefix)
    if isinstance(data_type, StructType):
        child_prefix = f"{prefix}." if prefix else ""
        return [
            path
            for field in data_type
            for path in leaf_paths(field.dataType, child_prefix + field.name)
        ]
    return [prefix]
