"""JSON access on landed response bodies.

Bodies are parsed once into ``VARIANT`` with ``try_parse_json`` (null when the
text is not JSON) and fields are read with ``try_variant_get``.  ``VARIANT``
tells a JSON ``null`` from a missing key and keeps array order, which the feeds
need: a field may hold an object or a list, and an explicit null differs from
an absent key.  Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names.Name entries: a language code and the text under "$".
NAME_ENTRY_TYPE = "array<struct<`@LanguageCode`:string,`$`:string>>"
# Meta.Link entries: a relation and the target URL.
LINK_ENTRY_TYPE = "array<struct<`@Rel`:string,`@Href`:string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(c: Column | str) -> Column:
    """Parse JSON text to ``VARIANT``; null for null or invalid text."""
    return F.try_parse_json(_col(c))


def with_parsed_body(df: DataFrame, body: str = "body", alias: str = "_v") -> DataFrame:
    """Add the parsed body as a column that is computed exactly once per row.

    Filters on a parsed value would otherwise be pushed below the projection
    that parses it, with the parse copied into every predicate; a
    one-element ``explode`` keeps the parsed value a real column, so filters
    on it stay above and parsing happens once.
    """
    return df.select("*", F.explode(F.array(parse_body(F.col(body)))).alias(alias))


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    """Field at a JSON path, cast to ``type_``; null when missing or not castable."""
    return F.try_variant_get(v, F.lit(path), type_)


def variant_type(v: Column) -> Column:
    """Type name of a variant value (``OBJECT<..>``, ``ARRAY<..>``, ``BIGINT`` ...)."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True when the value is present and is a JSON ``null``."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    """True for a JSON object (a cast to an empty struct succeeds only for objects)."""
    return F.try_variant_get(v, F.lit("$"), "struct<>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, F.lit("$"), "array<variant>").isNotNull()


def is_number(v: Column) -> Column:
    """True for a JSON number (integral, decimal or floating)."""
    return F.coalesce(variant_type(v).rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.lit(False))


def is_integral(v: Column) -> Column:
    """True for a JSON number without a fraction part that fits an ``INT``."""
    t = variant_type(v)
    fits = F.try_variant_get(v, F.lit("$"), "int").isNotNull()
    return F.coalesce(t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)$") & fits, F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when ``v`` is an object holding ``key`` (its value may be JSON null)."""
    return F.coalesce(vget(v, f"$['{key}']").isNotNull(), F.lit(False))


def as_element_array(v: Column) -> Column:
    """The elements at a record path: a list as is, a lone value as one element.

    Missing (SQL null) or JSON ``null`` gives an empty array.
    """
    arr = F.try_variant_get(v, F.lit("$"), "array<variant>")
    return (
        F.when(v.isNull() | is_json_null(v), F.array().cast("array<variant>"))
        .when(arr.isNotNull(), arr)
        .otherwise(F.array(v))
    )


def localized_name(names: Column, accept_lists: bool = True) -> Column:
    """Name text from a ``Names.Name`` variant.

    A list gives the ``$`` of its first entry whose ``@LanguageCode`` equals
    ``en`` in any case (null when that entry has no ``$``; later entries are
    not tried).  An object gives its ``$`` in any language.  With
    ``accept_lists=False`` a list gives null, as the airline and aircraft feeds
    expect.
    """
    entries = F.try_variant_get(names, F.lit("$"), NAME_ENTRY_TYPE)
    first_en = F.get(F.filter(entries, lambda e: F.lower(e["@LanguageCode"]) == F.lit("en")), 0)
    from_object = F.when(is_object(names), vget(names, "$['$']", "string"))
    if not accept_lists:
        return from_object
    return F.when(is_array(names), first_en["$"]).otherwise(from_object)


def next_link(links: Column) -> Column:
    """``@Href`` of the first ``Meta.Link`` entry whose ``@Rel`` is exactly ``next``.

    An object-valued ``Link`` (a lone link) counts as no list and gives null.
    """
    entries = F.try_variant_get(links, F.lit("$"), LINK_ENTRY_TYPE)
    first_next = F.get(F.filter(entries, lambda e: e["@Rel"] == F.lit("next")), 0)
    return F.when(is_array(links), first_next["@Href"])
