"""Find films by genre, cast and director."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwright.catalog.films import film_columns, load_films
from reelwright.functions.columns import ColumnOrName, make_struct, with_stored
from reelwright.functions.lists import SEPARATOR, join_names
from reelwright.operators.ranking import rank_all
from reelwright.operators.skew import shuffle_partitions, task_rows
from reelwright.sources.tables import TABLE_SCHEMAS, read_table

log = logging.getLogger(__name__)

SEARCHED_COLUMNS = ("genres", "cast", "director")
# Within these limits on count and total JSON length, searches are inlined in the plan and evaluated on every film.
MAX_INLINE_SEARCHES = 500
MAX_INLINE_CHARACTERS = 1_000_000

_ANCHOR_LENGTHS = (8, 4, 2, 1)


@dataclass(frozen=True)
class Search:
    """Film search criteria.

    A film matches if its genres contain at least one of ``any_genres`` and all of ``all_genres``, its cast
    contains ``cast_text`` and its directors contain ``director_text``. Matching is by literal substring, and only
    genres are case-sensitive. Empty criteria always match.
    """

    any_genres: Sequence[str] = ()
    all_genres: Sequence[str] = ()
    cast_text: str | None = None
    director_text: str | None = None

    def condition(self, *columns: ColumnOrName, whole_names: bool = False) -> Column:
        """Build the match predicate over genre, cast and director columns, given as delimited strings or arrays.

        Set ``whole_names`` to exclude partial name matches.
        """
        search = F.from_json(
            F.lit(json.dumps(asdict(self))), TABLE_SCHEMAS["saved_searches"]
        )
        delimiter = SEPARATOR if whole_names else ""
        return _match_condition(
            _terms(search, delimiter), _texts(*(columns or SEARCHED_COLUMNS), delimiter)
        )


SCIENCE_FICTION_ACTION = Search(
    ["Science Fiction", "Sci-Fi"], ["Action"], cast_text="dorvath kelzimor"
)
ACTOR_WITH_DIRECTOR = Search(
    cast_text="ysolme vrandith", director_text="quovrin thaxelby"
)


def _wrap_with_delimiter(text: ColumnOrName, delimiter: str) -> Column:
    """Add ``delimiter`` to both ends of ``text``. Null or empty text becomes the empty string."""
    if delimiter:
        text = F.concat(F.lit(delimiter), F.nullif(text, F.lit("")), F.lit(delimiter))
    return F.coalesce(text, F.lit(""))


def _texts(
    genres: ColumnOrName,
    cast: ColumnOrName,
    director: ColumnOrName,
    delimiter: str = "",
) -> Column:
    genres, cast, director = (
        _wrap_with_delimiter(F.concat_ws(SEPARATOR, names), delimiter)
        for names in (genres, cast, director)
    )
    return make_struct(genres=genres, cast=F.lower(cast), director=F.lower(director))


def _build_search_columns(films: DataFrame) -> list[Column]:
    """Return the search columns as strings. Arrays are joined as in the catalog, with null names left empty."""
    is_array = {
        field.name: isinstance(field.dataType, ArrayType) for field in films.schema
    }
    return [
        join_names(name) if is_array[name] else F.col(name) for name in SEARCHED_COLUMNS
    ]


def _terms(search: Column, delimiter: str = "") -> Column:
    """Normalize a search by dropping null and empty terms and lowercasing the cast and director terms."""

    def normalize_genres(name: str) -> Column:
        return F.array_remove(
            F.transform(
                F.coalesce(search[name], F.array()),
                lambda term: _wrap_with_delimiter(term, delimiter),
            ),
            "",
        )

    return make_struct(
        search_id=search["search_id"],
        any_genres=normalize_genres("any_genres"),
        all_genres=normalize_genres("all_genres"),
        cast=F.lower(_wrap_with_delimiter(search["cast_text"], delimiter)),
        director=F.lower(_wrap_with_delimiter(search["director_text"], delimiter)),
    )


def _match_condition(terms: Column, texts: Column) -> Column:
    def has_genre(term: Column) -> Column:
        return texts["genres"].contains(term)

    return (
        texts["director"].contains(terms["director"])
        & F.forall(terms["all_genres"], has_genre)
        & (
            (F.size(terms["any_genres"]) == 0)
            | F.exists(terms["any_genres"], has_genre)
        )
        & texts["cast"].contains(terms["cast"])
    )


def match_searches(
    films: DataFrame, searches: DataFrame, max_inline: int = MAX_INLINE_SEARCHES
) -> DataFrame:
    """Return one row per film and matching search, with its ``search_id``. ``films`` may be a streaming DataFrame.

    A small set of searches is inlined as a literal to avoid a shuffle. Larger sets use a join.
    """
    terms = searches.select(_terms(F.struct("*")).alias("_terms"))
    films_with_texts = with_stored(
        films, "_texts", _texts(*_build_search_columns(films))
    )
    terms_json = [
        row[0] for row in terms.select(F.to_json("_terms")).take(max_inline + 1)
    ]
    if (
        len(terms_json) <= max_inline
        and sum(map(len, terms_json)) <= MAX_INLINE_CHARACTERS
    ):
        inlined = F.from_json(
            F.lit(f"[{','.join(terms_json)}]"),
            ArrayType(terms.schema["_terms"].dataType),
        )
        matched = F.filter(
            inlined, lambda search: _match_condition(search, F.col("_texts"))
        )
        return films_with_texts.select(
            *films.columns, F.explode(matched["search_id"]).alias("search_id")
        )
    return _join_on_anchors(films_with_texts, terms).select(
        *films.columns, "_terms.search_id"
    )


def _join_on_anchors(films: DataFrame, searches: DataFrame) -> DataFrame:
    """Join film n-grams to search anchors to find candidate pairs, then apply the full match condition.

    An anchor is a prefix of a term that every match must contain, so no matches are lost. The join key is skewed:
    common anchors occur in most films, and an empty search matches all of them. Films are therefore salted into
    evenly sized buckets, and the searches are replicated to every bucket.
    """
    terms, texts = F.col("_terms"), F.col("_texts")

    def build_anchor(field: str, term: Column) -> Column:
        length = F.coalesce(
            *(
                F.when(F.char_length(term) >= length, length)
                for length in _ANCHOR_LENGTHS
            )
        )
        return F.when(
            term != "", make_struct(field=F.lit(field), piece=F.left(term, length))
        )

    def extract_ngrams(field: str, length: int) -> Column:
        ngrams = F.regexp_extract_all(
            texts[field], F.lit(f"(?s)(?=(.{{{length}}}))"), 1
        )
        return F.transform(
            F.array_distinct(ngrams),
            lambda ngram: make_struct(field=F.lit(field), piece=ngram),
        )

    wildcard = make_struct(field=F.lit(""), piece=F.lit(""))
    required_anchor = F.coalesce(
        build_anchor("director", terms["director"]),
        build_anchor("cast", terms["cast"]),
        build_anchor("genres", F.get(terms["all_genres"], 0)),
        F.when(F.size(terms["any_genres"]) == 0, wildcard),
    )
    any_genre_anchors = F.array_distinct(
        F.transform(terms["any_genres"], lambda term: build_anchor("genres", term))
    )
    keyed_searches = searches.withColumn(
        "_anchor",
        F.explode(
            F.when(required_anchor.isNull(), any_genre_anchors).otherwise(
                F.array(required_anchor)
            )
        ),
    )

    ngram_spec = F.struct("_anchor.field", F.char_length("_anchor.piece"))
    anchor_count, ngram_specs = keyed_searches.agg(
        F.count("*"), F.sort_array(F.collect_set(ngram_spec))
    ).first()
    # Use one salt bucket per task, or fewer if the replicated searches would exceed the per-task row limit.
    num_tasks = shuffle_partitions(films.sparkSession)
    num_buckets = max(
        1,
        min(
            num_tasks, num_tasks * task_rows(films.sparkSession) // max(anchor_count, 1)
        ),
    )
    salted_searches = keyed_searches.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    salted_films = films.withColumn(
        "_block", F.pmod(F.hash(*films.drop("_texts").columns), F.lit(num_buckets))
    )
    ngram_arrays = [
        extract_ngrams(field, length) if field else F.array(wildcard)
        for field, length in ngram_specs
    ]
    keyed_films = salted_films.withColumn("_anchor", F.explode(F.concat(*ngram_arrays)))
    # Deduplicate films that match several ``any_genres`` terms by keeping only the first matching term's anchor.
    first_matched_genre = F.get(
        F.filter(terms["any_genres"], lambda term: texts["genres"].contains(term)), 0
    )
    is_first = F.col("_anchor") == F.coalesce(
        required_anchor, build_anchor("genres", first_matched_genre)
    )
    return keyed_films.join(salted_searches, ["_anchor", "_block"]).filter(
        _match_condition(terms, texts) & is_first
    )


def rank_matches(matches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a ``position`` to ``matches`` by descending rating, nulls last, and log the match count."""
    ranked, count = rank_all(
        matches, [F.desc_nulls_last("vote_average"), "id"], group_cols
    )
    log.info("%d matches found", count)
    return ranked


def search_films(
    films: DataFrame, search: Search, *output_cols: str, whole_names: bool = False
) -> DataFrame:
    """Return matching films ranked by descending rating, with ``output_cols`` (all by default) and the rating."""
    matches = films.filter(
        search.condition(*_build_search_columns(films), whole_names=whole_names)
    )
    return _format_search_results(
        matches, *(output_cols or (name for name in films.columns if name != "id"))
    )


def _format_search_results(matches: DataFrame, *output_cols: str) -> DataFrame:
    columns = list(dict.fromkeys([*output_cols, "vote_average"]))
    return rank_matches(matches.select("id", *columns)).select(
        "id", "position", *columns
    )


def _run_search(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None,
    search: Search,
    *output_cols: str,
) -> DataFrame:
    """Run ``search``. Archive records are evaluated before deduplication by id to avoid shuffling cast arrays."""
    is_match = search.condition(
        *(SEARCHED_COLUMNS if catalog else film_columns(*SEARCHED_COLUMNS))
    )
    return _format_search_results(
        load_films(
            spark, data_dir, *output_cols, catalog=catalog, is_match=is_match
        ).filter("is_match"),
        *output_cols,
    )


def search_genre_cast(
    spark: SparkSession,
    data_dir: str,
    actor: str = SCIENCE_FICTION_ACTION.cast_text,
    catalog: str | None = None,
) -> DataFrame:
    """Find science fiction action films with the given actor, ranked by descending rating."""
    search = Search(
        SCIENCE_FICTION_ACTION.any_genres, SCIENCE_FICTION_ACTION.all_genres, actor
    )
    return _run_search(
        spark,
        data_dir,
        catalog,
        search,
        "title",
        "genres",
        "vote_average",
        "revenue_musd",
    )


def search_cast_director(
    spark: SparkSession,
    data_dir: str,
    actor: str = ACTOR_WITH_DIRECTOR.cast_text,
    director: str = ACTOR_WITH_DIRECTOR.director_text,
    catalog: str | None = None,
) -> DataFrame:
    """Find films with the given actor and director, ranked by descending rating."""
    search = Search(cast_text=actor, director_text=director)
    return _run_search(
        spark,
        data_dir,
        catalog,
        search,
        "title",
        "director",
        "vote_average",
        "revenue_musd",
    )


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches and rank each search's results by rating."""
    films = load_films(spark, data_dir, "title", "vote_average", *SEARCHED_COLUMNS)
    matches = match_searches(films, read_table(spark, data_dir, "saved_searches"))
    ranked = rank_matches(
        matches.select("search_id", "id", "title", "vote_average"), ["search_id"]
    )
    return ranked.select("search_id", "id", "position", "title", "vote_average")
